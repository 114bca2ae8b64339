"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest

from coldspot import crosscheck
from coldspot.streaming.deliveries import stream_delivery_counts
from coldspot.streaming.file_loads import stream_feed_file_loads, stream_report_loads
from coldspot.streaming.monitors import (
    stream_price_storage_weeks,
    stream_revision_alerts,
    stream_weekly_prices,
)
from coldspot.tables import FEED_FILES, OBSERVATIONS, REPORT_FILES, SERIES_CATALOG
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    INPUT_TABLES,
    connect_duckdb,
    read_visible_files,
    write_landing_file,
    report_text,
    collect_rows,
    sorted_rows,
    stored,
    write_rows,
)

STREAMS = {
    stream_feed_file_loads: FEED_FILES,
    stream_report_loads: REPORT_FILES,
    stream_weekly_prices: OBSERVATIONS,
    stream_revision_alerts: OBSERVATIONS,
    stream_price_storage_weeks: OBSERVATIONS,
    stream_delivery_counts: OBSERVATIONS,
}


def delete_checkpoint_commit(output_dir: Path, batch: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.glob("_progress/*/commits")
    (commits_dir / str(batch)).unlink()
    (commits_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS)
def test_result_is_unaffected_by_arrival_order_restarts_and_replays(
    spark, odd_dir, tmp_path, output_dir, job
):
    input_dir = tmp_path / "tables"
    source_table = STREAMS[job]
    rows_by_table = make_edge_case_tables()
    for table in INPUT_TABLES:
        if table is not source_table:
            write_rows(
                input_dir / f"{table.name}.parquet", table, rows_by_table[table.name]
            )
    shuffled_rows = Random(6).sample(
        rows_by_table[source_table.name], len(rows_by_table[source_table.name])
    )
    expected = sorted_rows(
        connect_duckdb(odd_dir)
        .execute(crosscheck.load_sql_statements()[job.__name__])
        .fetchall()
    )

    write_rows(
        input_dir / f"{source_table.name}.parquet" / "first.parquet",
        source_table,
        shuffled_rows[::2],
    )
    assert collect_rows(job(spark, input_dir, output_dir=output_dir)) != expected
    write_rows(
        input_dir / f"{source_table.name}.parquet" / "second.parquet",
        source_table,
        shuffled_rows[1::2],
    )
    assert collect_rows(job(spark, input_dir, output_dir=output_dir)) == expected

    delete_checkpoint_commit(output_dir, batch=1)
    assert collect_rows(job(spark, input_dir, output_dir=output_dir)) == expected
    files_before = read_visible_files(output_dir)
    job(spark, input_dir, output_dir=output_dir)
    assert read_visible_files(output_dir) == files_before


def test_revision_alert_is_retracted_when_value_returns_within_threshold(
    spark, tmp_path, output_dir
):
    def publish_and_get_alerts(obs_id: int, *values: int) -> list[tuple]:
        records = [
            (obs_id + n, "P", "2026-03-06", value, "2026-03-07")
            for n, value in enumerate(values)
        ]
        write_rows(
            tmp_path / "observations.parquet" / f"{obs_id}.parquet",
            OBSERVATIONS,
            records,
        )
        return collect_rows(
            stream_revision_alerts(spark, tmp_path, output_dir=output_dir),
            "first_value",
            "revision",
        )

    assert publish_and_get_alerts(10, 100, 106) == [(100, 6)]
    assert publish_and_get_alerts(20, 105) == []
    assert publish_and_get_alerts(0, 0) == [(0, 105)]


def test_landing_dir_stream_ignores_late_stale_report(
    spark, tables, output_dir, landing_dir
):
    input_dir = tables(dim_region=[(1, "East")], state_weights=[("a", "OHIO", 1, 5)])

    def run_stream() -> list[tuple]:
        loaded_df = stream_report_loads(
            spark,
            input_dir,
            output_dir=output_dir,
            landing_dir=landing_dir,
            files_per_batch=1,
        )
        return collect_rows(loaded_df, "degree_days", "path")

    write_landing_file(
        landing_dir,
        "degree_days/a/2026/new.txt",
        report_text("MAR  7, 2026", ("OHIO", 2)),
        "2026-03-20",
    )
    # Synthetic corrupt report.
    write_landing_file(
        landing_dir, "degree_days/a/2026/bad.dat", "\x00\x01", "2026-03-21"
    )
    assert run_stream() == [(2, "/data/raw/degree_days/a/2026/new.txt")]
    write_landing_file(
        landing_dir,
        "degree_days/a/2026/old.txt",
        report_text("MAR  7, 2026", ("OHIO", 1)),
        "2020-01-01",
    )
    write_landing_file(
        landing_dir,
        "degree_days/a/2019/old.txt",
        report_text("DEC 28, 2019", ("OHIO", 3)),
        "2020-01-01",
    )
    assert run_stream() == [
        (2, "/data/raw/degree_days/a/2026/new.txt"),
        (3, "/data/raw/degree_days/a/2019/old.txt"),
    ]
    assert stored(output_dir, "quarantined_files", "reason") == [("no_date_line",)]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, output_dir):
    source_dir = tmp_path / "observations.parquet"
    write_rows(
        tmp_path / "series_catalog.parquet", SERIES_CATALOG, [("P", "gas_price")]
    )
    write_rows(
        source_dir / "first.parquet",
        OBSERVATIONS,
        [(1, "P", "2026-03-02", 3, "2026-03-03")],
    )
    write_rows(
        source_dir / "_unfinished",
        OBSERVATIONS,
        [(2, "P", "2026-03-03", 5, "2026-03-04")],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_weekly_prices,
            spark,
            tmp_path,
            output_dir=output_dir,
            interval="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert stored(output_dir, "live_weekly_prices", "days, mean_price") == [
                (1, 3)
            ]
            (source_dir / "_unfinished").rename(source_dir / "second.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result(), "days", "mean_price") == [(2, 4)]


def test_stream_leaves_session_state_unchanged(spark, odd_dir):
    conf_before = spark.conf.getAll
    stream_weekly_prices(spark, odd_dir)
    assert (spark.conf.getAll, spark.streams.active) == (conf_before, [])
