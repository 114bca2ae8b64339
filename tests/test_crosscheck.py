"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

import math
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark import TaskContext

from coldspot import crosscheck
from coldspot.cli import find_jobs
from coldspot.operators.crowding import CROWDED_ABOVE
from coldspot.runtime import session_settings
from tests.odd_tables import make_edge_case_tables
from tests.support import NO_BROADCAST, connect_duckdb, sorted_rows

JOBS = find_jobs()
STATEMENTS = crosscheck.load_sql_statements()


def run_selected_jobs(request, spark, input_dir: str) -> dict[str, Future]:
    """Run the jobs for the selected tests concurrently, since each is too small to saturate the cores."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), JOBS[name])
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with session_settings(spark, NO_BROADCAST):
        return run_selected_jobs(request, spark, odd_dir)


def is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(actual: pa.Table, name: str, input_dir: str) -> None:
    expected = connect_duckdb(input_dir).sql(STATEMENTS[name]).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected) > 0
    row_lists = (
        sorted_rows([tuple(row.values()) for row in table.to_pylist()])
        for table in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(*row_lists, strict=True) if not all(map(is_close, *pair))
    ]
    assert mismatches[:3] == []


@pytest.mark.parametrize(
    "name", ["scheduled_refresh", "incremental_price_refresh", "paged_export"]
)
def test_task_retries_are_idempotent(spark, odd_dir, monkeypatch, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoint(df.mapInArrow(fail_first_attempt, df.schema)),
    )
    assert_matches_sql(JOBS[name](spark, odd_dir).toArrow(), name, odd_dir)


@pytest.mark.parametrize("name", ["region_snapshot", "storage_weekly_change"])
def test_matches_sql_with_daily_storage_readings(spark, tables, name):
    readings = [(f"2026-03-{day:02}", day**2, 1) for day in range(1, 31)]
    input_dir = tables(dim_region=[(1, "East")], fact_gas_storage=readings)
    assert_matches_sql(JOBS[name](spark, input_dir).toArrow(), name, input_dir)


@pytest.mark.parametrize("name", ["latest_values", "revision_history"])
def test_matches_sql_with_skewed_key(spark, tables, name):
    records = make_edge_case_tables()["observations"]
    revisions = [
        (10_000 + n, "P1", "2026-03-06", n // 9000 % 2, "2026-03-07")
        for n in range(CROWDED_ABOVE)
    ]
    input_dir = tables(observations=records + revisions * 2)
    assert_matches_sql(JOBS[name](spark, input_dir).toArrow(), name, input_dir)
