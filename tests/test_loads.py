"""The loads' bookkeeping, reruns and recovery. The broken files and the failures are made up for the tests."""

from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from coldspot.operators.constraints import ConstraintError
from coldspot.plans.audit.keys import warehouse_key_audit
from coldspot.plans.load import schema
from coldspot.plans.load.incremental import (
    load_degree_days,
    load_gas_price,
    resume_interrupted_load,
)
from coldspot.plans.load.refresh import (
    RefreshError,
    incremental_price_refresh,
    scheduled_refresh,
    upsert_change_log,
)
from coldspot.plans.load.regions import build_dim_region, register_series
from coldspot.plans.load.repair import repair_lost_loads
from coldspot.plans.load.schema import (
    backfill_warehouse,
    create_warehouse,
    rebuild_warehouse,
)
from coldspot.sources import landing, seeds
from coldspot.sources.warehouse import Warehouse
from coldspot.streaming.file_loads import stream_feed_file_loads
from tests.support import (
    day,
    feed_text,
    read_visible_files,
    write_landing_file,
    listing_text,
    page_text,
    report_text,
    collect_rows,
    stored,
)

FRIDAY = day("2026-03-06")
NEXT_FRIDAY = day("2026-03-13")
MARKET_TABLES = dict(
    dim_region=[(1, "East", "E", 2), (2, "National", "N")],
    series_catalog=[
        ("P", "gas_price", 2),
        ("S", "gas_storage", 1),
        ("new", "gas_price", None, " West ", "W"),
    ],
    state_weights=[("a", "OHIO", 1, 1), ("a", "MAINE", 1, 3)],
)
PRICE_FILES = [
    ("done", "gas_price", "P", "2026-03-25", feed_text({"2026-03-06": "9"})),
    (
        "early",
        "gas_price",
        "P",
        "2026-03-10",
        feed_text({"2026-03-06": "2", "1997-01-07": "1"}),
    ),
    (
        "a late one",
        "gas_price",
        "P",
        "2026-03-20",
        feed_text({"2026-03-06": "3", "2026-03-13": "4"}),
    ),
    ("cut", "gas_price", "P", "2026-03-21", '[{"period": "2026-03-06", "value": "5"}'),
    ("homeless", "gas_price", "new", "2026-03-21", feed_text({"2026-03-06": "6"})),
]
REPORT_FILES = [
    (
        "report",
        "a",
        "2026-03-08",
        report_text("MAR  7, 2026", ("OHIO", 100), ("MAINE", 202)),
    )
]


@pytest.fixture
def market(tables) -> str:
    existing_tables = dict(
        file_ledger=[("gas_price", " done\n")], fact_gas_price=[(FRIDAY, 1, 2)]
    )
    return tables(
        **MARKET_TABLES,
        **existing_tables,
        feed_files=PRICE_FILES,
        report_files=REPORT_FILES,
    )


def prices(warehouse_dir) -> list[tuple]:
    return stored(warehouse_dir, "fact_gas_price", "date, price_region, gas_price")


def ledger_paths(warehouse_dir) -> list[str]:
    return [path for (path,) in stored(warehouse_dir, "file_ledger", "path")]


def test_load_tracks_every_file_and_is_idempotent(spark, market, output_dir):
    assert collect_rows(
        load_gas_price(spark, market, output_dir=output_dir), "outcome"
    ) == [("inserted",), ("updated",)]
    assert prices(output_dir) == [(FRIDAY, 2, 3), (NEXT_FRIDAY, 2, 4)]
    assert stored(output_dir, "quarantined_files", "path, reason") == [
        ("cut", "bad_json")
    ]
    rejected_rows = stored(output_dir, "rejected_rows", "path, value, reason")
    assert rejected_rows == [
        ("early", 1, "before_calendar"),
        ("homeless", 6, "no_region"),
    ]
    assert ledger_paths(output_dir) == [
        " done\n",
        "a late one",
        "cut",
        "early",
        "homeless",
    ]

    files_before = read_visible_files(output_dir)
    assert (
        collect_rows(load_gas_price(spark, market, output_dir=output_dir), "outcome")
        == [("untouched",)] * 2
    )
    assert read_visible_files(output_dir) == files_before


def test_fact_table_is_not_written_when_no_rows_change(spark, tables, output_dir):
    input_dir = tables(
        **MARKET_TABLES, report_files=REPORT_FILES, fact_degree_days=[(FRIDAY, 177, 1)]
    )
    loaded_df = load_degree_days(spark, input_dir, output_dir=output_dir)
    assert collect_rows(loaded_df) == [(FRIDAY, 1, 177, Decimal("176.50"), "unchanged")]
    assert not (output_dir / "fact_degree_days.parquet").exists()
    assert ledger_paths(output_dir) == ["report"]


def test_files_stay_pending_when_fact_write_fails(
    spark, market, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Warehouse, "apply", Mock(side_effect=OSError("disk full")))
        load_gas_price(spark, market, output_dir=output_dir)
    assert not (output_dir / "file_ledger.parquet").exists()
    load_gas_price(spark, market, output_dir=output_dir)
    assert prices(output_dir) == [(FRIDAY, 2, 3), (NEXT_FRIDAY, 2, 4)]
    assert stored(output_dir, "quarantined_files", "path") == [("cut",)]


def test_resuming_interrupted_load_creates_no_duplicates(spark, tables, output_dir):
    files = [
        (f"{name} {run}", "gas_storage", "S", landed_at, content)
        for run, landed_at in enumerate(
            ["2026-03-06 23:59", "2026-03-07", "2026-03-21"], 1
        )
        for name, content in (
            ("bad", "["),
            ("good", feed_text({"2026-03-06": run, "2062-01-06": run})),
        )
    ]
    resumed_df = resume_interrupted_load(
        spark, tables(**MARKET_TABLES, feed_files=files), output_dir=output_dir
    )
    assert collect_rows(resumed_df) == [(FRIDAY, 1, 3)]
    assert stored(output_dir, "quarantined_files", "path") == [
        ("bad 1",),
        ("bad 2",),
        ("bad 3",),
    ]
    assert stored(output_dir, "rejected_rows", "path") == [
        ("good 1",),
        ("good 2",),
        ("good 3",),
    ]
    assert ledger_paths(output_dir) == sorted(path for path, *_ in files)
    processed_at = dict(stored(output_dir, "file_ledger", "path, processed_at"))
    assert processed_at["good 1"] < processed_at["good 2"] == processed_at["good 3"]


def test_empty_reissue_supersedes_report_unless_prefer_non_null_is_set(spark, tables):
    input_dir = tables(
        **MARKET_TABLES,
        report_files=[
            *REPORT_FILES,
            ("reissue", "a", "2026-03-09", report_text("MAR  7, 2026")),
        ],
    )
    assert collect_rows(load_degree_days(spark, input_dir)) == []
    assert collect_rows(
        load_degree_days(spark, input_dir, prefer_non_null=True), "degree_days"
    ) == [(177,)]


def test_reload_changed_reprocesses_overwritten_file(
    spark, tables, output_dir, landing_dir
):
    write_landing_file(
        landing_dir,
        "gas_price/P/today.txt",
        feed_text({"2026-03-06": "2"}),
        "2026-03-20 18:00",
    )
    input_dir = tables(
        **MARKET_TABLES,
        file_ledger=[
            ("gas_price", "/data/raw/gas_price/P/today.txt", "2026-03-20 06:00")
        ],
    )
    options = dict(output_dir=output_dir, landing_dir=landing_dir)
    assert collect_rows(load_gas_price(spark, input_dir, **options)) == []
    assert collect_rows(
        load_gas_price(spark, input_dir, reload_changed=True, **options)
    ) == [(FRIDAY, 2, 2, "inserted")]
    assert collect_rows(
        load_gas_price(spark, input_dir, reload_changed=True, **options)
    ) == [(FRIDAY, 2, 2, "untouched")]


def test_new_warehouse_refreshes_in_place_from_flat_directories(
    spark, output_dir, landing_dir
):
    write_landing_file(
        landing_dir, "gas_price/prices.txt", feed_text({"2026-03-06": "3.10"})
    )
    report = report_text(
        "MAR  7, 2026",
        ("NEW YORK", 200),
        ("DELAWARE", 100),
        ("TEXAS", 5),
        line_end="\r\n",
    )
    write_landing_file(landing_dir, "degree_days/week.dat", report)
    for _ in range(2):
        assert collect_rows(create_warehouse(spark, output_dir), "region_name") == [
            ("East",),
            ("National",),
        ]
    options = dict(output_dir=output_dir, landing_dir=landing_dir, strict=True)
    assert collect_rows(scheduled_refresh(spark, output_dir, **options)) == [
        ("degree_days", 0, 0, 1, 1, 0, 0, 1),
        ("gas_price", 0, 0, 1, 1, 0, 0, 1),
        ("gas_storage", 0, 0, 0, 0, 0, 0, 0),
    ]
    assert stored(
        output_dir, "fact_degree_days", "date, degree_day_region, degree_days"
    ) == [(FRIDAY, 1, 195)]
    rerun_df = scheduled_refresh(spark, output_dir, **options)
    assert collect_rows(rerun_df, "files_skipped", "files_accepted", "rows_after") == [
        (0, 0, 0),
        (1, 0, 1),
        (1, 0, 1),
    ]
    assert sum(seeds.EAST_POPULATIONS.values()) == 135_410_896


def test_source_failure_is_reported_without_blocking_other_sources(
    spark, market, tmp_path, output_dir
):
    (tmp_path / "tables" / "state_weights.parquet").write_text("not Parquet")
    with pytest.raises(RefreshError, match="degree_days"):
        scheduled_refresh(spark, market, output_dir=output_dir, strict=True)
    report = stored(
        output_dir, "run_reports", "source, error IS NOT NULL, rows_inserted"
    )
    assert report == [
        ("degree_days", True, 0),
        ("gas_price", False, 1),
        ("gas_storage", False, 0),
    ]
    assert "report" not in ledger_paths(output_dir)


def test_price_refresh_stages_files_in_landing_zone(
    spark, tables, output_dir, landing_dir
):
    records = [
        (1, "P", FRIDAY, 5, FRIDAY),
        (2, "P", FRIDAY, 0, NEXT_FRIDAY),
        (3, "new", FRIDAY, 1, FRIDAY),
    ]
    input_dir = tables(
        **MARKET_TABLES,
        observations=records,
        fact_gas_price=[(FRIDAY, 5, 2), ("2020-01-03", 7, 2)],
    )
    options = dict(output_dir=output_dir, landing_dir=landing_dir)
    assert collect_rows(incremental_price_refresh(spark, input_dir, **options)) == [
        (FRIDAY, 2, 0, 5, "updated")
    ]
    assert prices(output_dir) == [(day("2020-01-03"), 2, 7), (FRIDAY, 2, 0)]
    assert ledger_paths(output_dir) == sorted(
        f"/data/raw/{path}" for path in read_visible_files(landing_dir)
    )

    fact_files_before = read_visible_files(output_dir / "fact_gas_price.parquet")
    assert collect_rows(incremental_price_refresh(spark, input_dir, **options)) == [
        (FRIDAY, 2, 0, 0, "unchanged")
    ]
    assert (
        read_visible_files(output_dir / "fact_gas_price.parquet") == fact_files_before
    )
    assert stored(output_dir, "rejected_rows", "reason") == [("no_region",)]


def test_upsert_logs_each_change_once(spark, tables, output_dir):
    records = [(1, "P", FRIDAY, 5, "2026-03-07"), (2, "S", FRIDAY, 900, "2026-03-07")]
    input_dir = tables(
        **MARKET_TABLES, observations=records, fact_gas_price=[(FRIDAY, 4, 2)]
    )
    changes = [
        ("gas_price", 2, FRIDAY, "update", 4, 5, 1),
        ("gas_storage", 1, FRIDAY, "insert", None, 900, 2),
    ]
    assert (
        collect_rows(upsert_change_log(spark, input_dir, output_dir=output_dir))
        == changes
    )
    assert (
        collect_rows(upsert_change_log(spark, input_dir, output_dir=output_dir)) == []
    )
    assert stored(output_dir, "change_log") == changes
    assert (
        prices(output_dir),
        stored(output_dir, "fact_gas_storage", "gas_total"),
    ) == ([(FRIDAY, 2, 5)], [(900,)])


def test_rebuild_performs_full_reload_on_every_run(spark, market, output_dir):
    input_files_before = read_visible_files(market)
    for _ in range(2):
        rebuilt_df = rebuild_warehouse(spark, market, output_dir=output_dir)
        assert collect_rows(rebuilt_df, "source", "value") == [
            ("degree_days", 177),
            ("gas_price", 4),
            ("gas_price", 9),
        ]
        assert prices(output_dir) == [(FRIDAY, 2, 9), (NEXT_FRIDAY, 2, 4)]
        assert ledger_paths(output_dir) == [
            "a late one",
            "cut",
            "done",
            "early",
            "homeless",
            "report",
        ]
        assert stored(output_dir, "quarantined_files", "path") == [("cut",)]
    assert stored(output_dir, "dim_date", "min(date), max(date)") == [
        (day("1997-01-10"), day("2028-03-27"))
    ]
    assert stored(output_dir, "dim_region", "region_key") == [(1,), (2,)]
    assert read_visible_files(market) == input_files_before


@pytest.mark.parametrize("job", [rebuild_warehouse, build_dim_region])
def test_duplicate_dimension_key_raises_constraint_error(
    spark, tables, output_dir, job
):
    with pytest.raises(ConstraintError, match="dim_region"):
        job(spark, tables(dim_region=[(1, "East"), (1, "West")]), output_dir=output_dir)
    assert not (output_dir / "file_ledger.parquet").exists()


def test_backfill_loads_raw_responses_into_fact_tables(spark, tables):
    pulls = [
        ("gas_price", "P", 27, 3),
        ("gas_price", "P", 26, 2),
        ("gas_storage", "S", 27, 900),
    ]
    pages = [
        (pull_id, source, series_id, offset, 200, datetime(2026, 3, day_of_month), body)
        for pull_id, (source, series_id, day_of_month, value) in enumerate(pulls)
        for offset, body in (
            (0, page_text(f'{{"period": "2026-03-06", "value": {value}}}')),
            (5000, page_text()),
        )
    ]
    bodies_by_url = {
        "r/": listing_text("2026/"),
        "r/2026/": listing_text("w.txt"),
        "r/2026/w.txt": REPORT_FILES[0][-1],
    }
    fetches = [
        (n, "a", url, n == 0, 200, "2026-03-27", body)
        for n, (url, body) in enumerate(bodies_by_url.items())
    ]
    facts_df = backfill_warehouse(
        spark, tables(**MARKET_TABLES, api_pages=pages, archive_fetches=fetches)
    )
    assert collect_rows(facts_df) == [
        ("degree_days", FRIDAY, 1, 177, "East", 1522),
        ("gas_price", FRIDAY, 2, 3, "National", 1522),
        ("gas_storage", FRIDAY, 1, 900, "East", 1522),
    ]


def land_edge_case_files(landing_dir) -> None:
    write_landing_file(landing_dir, "gas_price/P/empty.txt", "")
    write_landing_file(
        landing_dir, "gas_price/P/_x.txt", feed_text({"2026-03-06": "2"})
    )
    write_landing_file(
        landing_dir, "gas_price/P/.deep/down/here/.y", feed_text({"2026-03-13": "3"})
    )
    write_landing_file(landing_dir, "gas_price/P/.coldspot-unfinished-0", "[")
    write_landing_file(landing_dir, "degree_days/a/2026/empty.txt", "")


def test_every_landed_file_is_tracked_and_read_once(
    spark, tables, tmp_path, output_dir, landing_dir, no_broadcast, monkeypatch
):
    def read_and_log(filesystem, path):
        with open(read_log_path, "a") as log_file:
            print(path, file=log_file)
        return original_read_text(filesystem, path)

    read_log_path = tmp_path / "opened"
    original_read_text = landing._read_text
    monkeypatch.setattr(landing, "_read_text", read_and_log)
    land_edge_case_files(landing_dir)
    scheduled_refresh(
        spark,
        tables(**MARKET_TABLES),
        output_dir=output_dir,
        landing_dir=landing_dir,
        strict=True,
    )
    assert prices(output_dir) == [(FRIDAY, 2, 2), (NEXT_FRIDAY, 2, 3)]
    assert stored(output_dir, "quarantined_files", "reason") == [
        ("bad_json",),
        ("no_date_line",),
    ]
    assert (
        len(ledger_paths(output_dir))
        == len(read_log_path.read_text().splitlines())
        == 4
    )


def test_stream_loads_files_skipped_by_file_source(
    spark, tables, output_dir, landing_dir
):
    land_edge_case_files(landing_dir)
    stream_feed_file_loads(
        spark, tables(**MARKET_TABLES), output_dir=output_dir, landing_dir=landing_dir
    )
    assert prices(output_dir) == [(FRIDAY, 2, 2), (NEXT_FRIDAY, 2, 3)]
    assert stored(output_dir, "quarantined_files", "reason") == [("bad_json",)]


@pytest.mark.parametrize(
    "jobs",
    [
        (load_gas_price, stream_feed_file_loads),
        (stream_feed_file_loads, load_gas_price),
    ],
)
def test_mixing_batch_and_streaming_loads_on_same_fact_table_raises(
    spark, market, output_dir, jobs
):
    jobs[0](spark, market, output_dir=output_dir)
    prices_before = prices(output_dir)
    with pytest.raises(Exception, match="either in batches or as a stream"):
        jobs[1](spark, market, output_dir=output_dir)
    assert prices(output_dir) == prices_before


def test_rebuild_preserves_output_when_key_validation_fails(
    spark, market, output_dir, monkeypatch
):
    load_gas_price(spark, market, output_dir=output_dir)
    files_before = read_visible_files(output_dir)
    monkeypatch.setattr(
        schema, "star_violations", lambda _: spark.sql("SELECT 1 AS violations")
    )
    with pytest.raises(ConstraintError):
        rebuild_warehouse(spark, market, output_dir=output_dir)
    assert {
        path: data
        for path, data in read_visible_files(output_dir).items()
        if not path.startswith("dim_region")
    } == files_before


def test_failed_source_reports_actual_row_count_and_excludes_late_arriving_file(
    spark, tables, output_dir, landing_dir, monkeypatch
):
    def write_late_file_and_fail(*_):
        write_landing_file(landing_dir, "gas_price/P/late.txt", "[]")
        raise OSError("disk full")

    for name in ("done", "new"):
        write_landing_file(
            landing_dir, f"gas_price/P/{name}", feed_text({"2026-03-06": "2"})
        )
    existing_tables = dict(
        file_ledger=[("gas_price", "/data/raw/gas_price/P/done")],
        fact_gas_price=[(FRIDAY, 1, 2), (FRIDAY, 1, 1)],
    )
    monkeypatch.setattr(Warehouse, "apply", write_late_file_and_fail)
    report_df = scheduled_refresh(
        spark,
        tables(**MARKET_TABLES, **existing_tables),
        output_dir=output_dir,
        landing_dir=landing_dir,
    )
    assert collect_rows(report_df)[1] == ("gas_price", 1, 0, 0, 0, 0, 0, 2)


def test_load_uses_and_extends_stored_calendar(spark, output_dir, landing_dir):
    create_warehouse(
        spark, output_dir, run_date=day("2023-01-01"), calendar_start=day("1997-01-07")
    )
    write_landing_file(
        landing_dir,
        "gas_price/prices.txt",
        feed_text({"1997-01-06": "1", "1997-01-07": "2", "2026-03-06": "3"}),
    )
    load_gas_price(spark, output_dir, output_dir=output_dir, landing_dir=landing_dir)
    assert prices(output_dir) == [(day("1997-01-07"), 2, 2), (FRIDAY, 2, 3)]
    assert set(collect_rows(warehouse_key_audit(spark, output_dir), "violations")) == {
        (0,)
    }
