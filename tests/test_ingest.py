"""What the backfills, fetches and exports leave on disk. The failed responses are made up for the tests."""

import json
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, octet_length

from coldspot.plans.ingest.extracts import paged_export, read_page
from coldspot.plans.ingest.history import backfill_gas_price, backfill_gas_storage
from coldspot.plans.ingest.lookback import fetch_gas_storage
from coldspot.plans.ingest.packing import pack_raw_files
from coldspot.sources.landing import LandingZone
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import API_PAGES
from tests.support import (
    day,
    read_visible_files,
    fridays,
    write_landing_file,
    page_text,
    collect_rows,
    stored,
)


def make_pull_pages(
    pull_id: int, source: str, series_id: str, *bodies: str | None
) -> list[tuple]:
    return [
        (pull_id, source, series_id, 5000 * n, 200, "2026-03-27 08:00", body)
        for n, body in enumerate(bodies)
    ]


def test_backfill_writes_complete_pull_verbatim_as_single_array(
    spark, tables, output_dir, landing_dir
):
    elements = [
        f'{{"period": "2026-3-{n}", "value": {n}.10, "area": {{"n\\u00e4me": [null]}}}}'
        for n in range(1, 13)
    ]
    pages = [
        *make_pull_pages(
            1, "gas_price", "P", page_text('{"older": "pull"}'), page_text()
        ),
        *make_pull_pages(
            2,
            "gas_price",
            "P",
            *map(page_text, elements),
            page_text(),
            page_text('{"stray": 1}'),
        )
        * 2,
        *make_pull_pages(
            3, "gas_price", "P", page_text("{}", "{}"), '{"response": {"da'
        ),
        *make_pull_pages(4, "gas_price", "Q", page_text("{}")),
    ]
    input_dir = tables(api_pages=pages)
    for _ in range(2):
        landed_df = backfill_gas_price(
            spark, input_dir, output_dir=output_dir, landing_dir=landing_dir
        )
        assert collect_rows(landed_df, "pull_id", "record_no") == [
            (2, record_no) for record_no in range(1, 13)
        ]
        expected_path = "gas_price/P/gas_price_backfill_1997-01-07_to_2026-03-27.txt"
        assert read_visible_files(landing_dir) == {
            expected_path: f"[{','.join(elements)}]".encode()
        }
        failures = stored(
            output_dir, "failed_pulls", "pull_id, failed_offset, reason, records_lost"
        )
        assert failures == [(3, 5000, "bad_body", 2), (4, 5000, "missing_page", 1)]


def test_backfill_selects_latest_pull_even_if_empty(spark, tables, landing_dir):
    pages = make_pull_pages(
        1, "gas_storage", "S", page_text("{}"), page_text()
    ) + make_pull_pages(2, "gas_storage", "S", page_text())
    landed_df = backfill_gas_storage(
        spark, tables(api_pages=pages), landing_dir=landing_dir
    )
    assert collect_rows(landed_df, "pull_id", "records", "value_sum") == [(2, 0, None)]
    assert read_visible_files(landing_dir) == {
        "gas_storage/S/gas_storage_backfill_2010-01-01_to_2026-03-27.txt": b"[]"
    }


def test_fetch_writes_latest_current_records_for_run_date(spark, tables, landing_dir):
    initial_records = [
        (n, "S", friday, n, "2025-02-01")
        for n, friday in enumerate(fridays("2024-12-27", 7))
    ]
    revisions = [
        (10, "S", "2025-01-24", None, "2025-02-02"),
        (11, "S", "2025-01-17", 0, "2025-02-01"),
    ]
    input_dir = tables(
        observations=initial_records + revisions,
        series_catalog=[("S", "gas_storage"), ("idle", "gas_storage")],
    )
    for _ in range(2):
        fetch_gas_storage(
            spark, input_dir, landing_dir=landing_dir, run_date=day("2025-01-31")
        )
    landed_files = {
        path: json.loads(content)
        for path, content in read_visible_files(landing_dir).items()
    }
    filename = "gas_storage_2025-01-03_to_2025-01-31.txt"
    assert [
        (element["period"], element["value"])
        for element in landed_files.pop(f"gas_storage/S/{filename}")
    ] == [
        ("2025-01-31", "5.000000"),
        ("2025-01-24", None),
        ("2025-01-17", "0.000000"),
        ("2025-01-10", "2.000000"),
    ]
    assert landed_files == {f"gas_storage/idle/{filename}": []}


def test_unsafe_names_round_trip_without_path_traversal(spark, tmp_path, landing_dir):
    names = [
        "..",
        "../../up",
        "/root",
        "_hidden",
        ".dot",
        "a:b",
        "100%",
        "%41",
        "a+b c",
        "é*[x]?",
        "x.gz",
        "a\nb",
    ]
    names += ["", "%empty", "%+", "n" * 255, "n" * 256, "." * 600, "🔥/" * 70]
    landing = LandingZone(Warehouse(spark, tmp_path), landing_dir)
    df = spark.createDataFrame([(name,) for name in names], "name string")
    written_df = landing.write(
        df, [lit("gas_price"), "name", "name"], concat("name", lit("\r\n"))
    )
    assert (
        len(read_visible_files(landing_dir))
        == len(read_visible_files(tmp_path))
        == len(names)
    )
    listing_df = landing.list("gas_price")
    assert collect_rows(listing_df, *written_df.columns) == collect_rows(written_df)
    assert collect_rows(landing.open(listing_df), "series_id", "content") == sorted(
        (name, f"{name}\r\n") for name in names
    )


def test_file_deleted_after_listing_is_skipped(spark, tmp_path, landing_dir):
    write_landing_file(landing_dir, "gas_price/P/stays.txt", "[]")
    write_landing_file(landing_dir, "gas_price/P/goes.txt", "[]")
    landing = LandingZone(Warehouse(spark, tmp_path), landing_dir)
    listing_df = landing.list("gas_price")
    (landing_dir / "gas_price/P/goes.txt").unlink()
    assert collect_rows(landing.open(listing_df), "path") == [
        ("/data/raw/gas_price/P/stays.txt",)
    ]


def test_pack_raw_files_adds_each_file_once_with_content_and_timestamp(
    spark, output_dir, landing_dir
):
    write_landing_file(landing_dir, "gas_price/P/a.txt", "[]", "2026-03-01 12:00")
    pack_raw_files(spark, output_dir, landing_dir=landing_dir, output_dir=output_dir)
    write_landing_file(
        landing_dir, "degree_days/a/1997/week.DAT", "é\r\x0c", "2026-03-02"
    )
    summary_df = pack_raw_files(
        spark, output_dir, landing_dir=landing_dir, output_dir=output_dir
    )
    assert collect_rows(summary_df) == [("degree_days", 1, 4), ("gas_price", 1, 2)]
    feed_row = (
        "/data/raw/gas_price/P/a.txt",
        "gas_price",
        "P",
        datetime(2026, 3, 1, 12),
        "[]",
    )
    report_row = (
        "/data/raw/degree_days/a/1997/week.DAT",
        "a",
        datetime(2026, 3, 2),
        "é\r\x0c",
    )
    assert (stored(output_dir, "feed_files"), stored(output_dir, "report_files")) == (
        [feed_row],
        [report_row],
    )


def test_paged_export_contains_each_record_once_in_order(spark, tables, output_dir):
    keys = [
        (day("2026-03-27") - timedelta(days=days_ago), series_id)
        for days_ago in range(3400)
        for series_id in "ABC"
    ]
    records = [
        (i, series_id, period, i, "2026-03-27")
        for i, (period, series_id) in enumerate(keys)
    ]
    input_dir = tables(
        observations=records[::-1],
        series_catalog=[(series_id, "gas_price") for series_id in "ABC"],
    )
    pages_df = paged_export(spark, input_dir, output_dir=output_dir)
    assert collect_rows(pages_df, "page_offset", "records") == [
        (0, 5000),
        (5000, 5000),
        (10_000, 200),
    ]
    exported_pages = (
        read_page(spark, output_dir, "gas_price", offset).collect()
        for offset in range(0, 20_000, 5000)
    )
    assert [
        (row.period, row.series_id) for page in exported_pages for row in page
    ] == keys


def test_scan_handles_multi_gigabyte_row_group(spark, tmp_path):
    bodies = pa.table(
        {"body": pa.chunked_array([pa.array(["x" * 1_000_000] * 10)] * 300)}
    )
    pq.write_table(
        bodies, tmp_path / "api_pages.parquet", use_dictionary=False, compression="zstd"
    )
    pages_df = Warehouse(spark, tmp_path).read(API_PAGES)
    assert collect_rows(pages_df.agg(F.sum(octet_length("body")))) == [(3 * 10**9,)]
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"


def test_backfill_shuffles_only_selected_bodies_once_without_broadcasting_them(
    spark, tables, monkeypatch
):
    def capture_plan(landing, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        assert df.count() == 2

    plans = []
    monkeypatch.setattr(LandingZone, "write", capture_plan)
    pages = [
        *make_pull_pages(1, "gas_price", "P", page_text()),
        *make_pull_pages(2, "gas_price", "P", page_text("{}"), page_text()) * 50,
    ]
    backfill_gas_price(spark, tables(api_pages=pages))
    probe_plan, build_plan = plans[0].split("BroadcastExchange", 1)
    assert (
        "BuildRight" in probe_plan
        and "Exchange" not in probe_plan
        and not re.search(r"\bbody#", build_plan)
    )
