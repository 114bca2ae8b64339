"""Tests for warehouse upserts, appends and directory handling."""

from itertools import count
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import rand

from coldspot.runtime import checkpoint, literal_rows, run_concurrently
from coldspot.sources import warehouse as warehouse_module
from coldspot.sources.location import Location
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DEGREE_DAYS, DIM_REGION
from tests.support import day, read_visible_files, fridays, collect_rows, stored

OLD, NEW = day("2025-01-03"), day("2026-01-02")
COLUMNS = ", ".join(DEGREE_DAYS.columns)


def make_fact_df(spark, *rows):
    return literal_rows(
        spark,
        DEGREE_DAYS,
        [dict(zip(DEGREE_DAYS.columns, row, strict=True)) for row in rows],
    )


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "current_date() as date", "id as degree_day_region", "1 div id as degree_days"
    )


@pytest.fixture
def warehouse(spark, output_dir):
    """Return a warehouse that is updated in place, seeded with one fact table spanning two years."""
    warehouse = Warehouse(spark, output_dir, output_dir)
    warehouse.upsert(
        DEGREE_DAYS,
        make_fact_df(
            spark, (OLD, 1, 1), (NEW, 2, 1), (NEW, None, 2), (NEW, 4, 3), (NEW, 5, 4)
        ),
    )
    return warehouse


def test_upsert_classifies_rows_by_outcome(spark, warehouse):
    upsert = warehouse.prepare(
        DEGREE_DAYS,
        make_fact_df(spark, (NEW, 2, 1), (NEW, 3, 2), (NEW, 0, 3), (NEW, 6, 5)),
    )
    warehouse.apply(upsert)
    assert collect_rows(warehouse.with_outcomes(upsert)) == [
        (OLD, 1, 1, "untouched"),
        (NEW, 1, 2, "unchanged"),
        (NEW, 2, 3, "updated"),
        (NEW, 3, 0, "updated"),
        (NEW, 4, 5, "untouched"),
        (NEW, 5, 6, "inserted"),
    ]


def test_upsert_rewrites_only_changed_year_partitions(spark, warehouse, output_dir):
    files_before = read_visible_files(output_dir)
    warehouse.upsert(DEGREE_DAYS, make_fact_df(spark, (OLD, 1, 1), (NEW, 2, 1)))
    assert read_visible_files(output_dir) == files_before
    warehouse.upsert(DEGREE_DAYS, make_fact_df(spark, (OLD, 1, 1), (NEW, 9, 1)))
    assert {
        name.split("/")[1]
        for name in read_visible_files(output_dir).keys() ^ files_before.keys()
    } == {"year=2026"}


def test_successive_upserts_keep_latest_value_per_key(spark, output_dir):
    rng = Random(5)
    warehouse = Warehouse(spark, output_dir, output_dir)
    expected = {}
    keys = [
        (week, region)
        for week in fridays("2020-01-03", 200)[::25]
        for region in range(2)
    ]
    for _ in range(4):
        batch = {key: rng.choice([None, 1, 2]) for key in rng.sample(keys, 6)}
        warehouse.upsert(
            DEGREE_DAYS,
            make_fact_df(
                spark, *((week, v, region) for (week, region), v in batch.items())
            ),
        )
        expected |= batch
        rows = stored(output_dir, DEGREE_DAYS.name, COLUMNS)
        assert (
            len(rows) == len(expected)
            and {(week, region): value for week, value, region in rows} == expected
        )


@pytest.mark.parametrize(
    "rows", [[(NEW, 7, 9), (NEW, 7, 9)], [(NEW, 7, None)], [(None, 7, 9)]]
)
def test_upsert_rejects_duplicate_or_null_keys(spark, warehouse, output_dir, rows):
    files_before = read_visible_files(output_dir)
    with pytest.raises(
        PySparkException, match="null or repeated key in fact_degree_days"
    ):
        warehouse.upsert(DEGREE_DAYS, make_fact_df(spark, *rows))
    assert read_visible_files(output_dir) == files_before


def test_upsert_to_separate_output_writes_full_table_and_preserves_input(
    spark, tables, output_dir
):
    input_dir = tables(fact_degree_days=[(OLD, 1, 1), (NEW, 2, 1)])
    files_before = read_visible_files(input_dir)
    Warehouse(spark, input_dir, output_dir).upsert(
        DEGREE_DAYS, make_fact_df(spark, (NEW, 3, 1))
    )
    assert stored(output_dir, DEGREE_DAYS.name, COLUMNS) == [(OLD, 1, 1), (NEW, 3, 1)]
    assert read_visible_files(input_dir) == files_before


@pytest.mark.parametrize(
    "write", [Warehouse.upsert, Warehouse.append, Warehouse.replace]
)
def test_rejects_writes_to_externally_written_table(spark, tables, write):
    input_dir = tables(fact_degree_days=[(OLD, 1, 1)])
    files_before = read_visible_files(input_dir)
    with pytest.raises(FileExistsError, match="not written by coldspot"):
        write(
            Warehouse(spark, input_dir, input_dir),
            DEGREE_DAYS,
            make_fact_df(spark, (NEW, 3, 1)),
        )
    assert read_visible_files(input_dir) == files_before


def test_failed_initial_write_does_not_shadow_input_table(spark, tables, output_dir):
    warehouse = Warehouse(spark, tables(fact_degree_days=[(OLD, 1, 1)]), output_dir)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.replace(DEGREE_DAYS, make_failing_df(spark))
    assert collect_rows(warehouse.read(DEGREE_DAYS)) == [(OLD, 1, 1)]


def test_append_skips_existing_keys(spark, tables, output_dir):
    warehouse = Warehouse(spark, tables(dim_region=[(1, "kept")]), output_dir)
    regions_df = literal_rows(
        spark, DIM_REGION, [dict(region_key=key, region_name="added") for key in (1, 2)]
    )
    warehouse.append(DIM_REGION, regions_df)
    files_before = read_visible_files(output_dir)
    warehouse.append(DIM_REGION, regions_df)
    assert read_visible_files(output_dir) == files_before
    assert stored(output_dir, DIM_REGION.name, "region_key, region_name") == [
        (1, "kept"),
        (2, "added"),
    ]


def test_checkpoints_and_default_outputs_use_shared_dir(spark, tables):
    checkpointed_df = checkpoint(spark.range(3).select(rand()))
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_rows(checkpointed_df) == collect_rows(checkpointed_df)
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert Warehouse(spark, tables()).output_dir.startswith(shared_dir)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_upsert_rewrites_only_files_of_changed_months(spark, warehouse, output_dir):
    warehouse.upsert(
        DEGREE_DAYS,
        make_fact_df(spark, *((week, 1, 7) for week in fridays("2026-01-02", 52))),
    )
    files_before = read_visible_files(output_dir)
    warehouse.upsert(
        DEGREE_DAYS,
        make_fact_df(spark, (day("2026-03-06"), 2, 7), (day("2026-04-03"), 1, 7)),
    )
    changed_files = read_visible_files(output_dir).keys() ^ files_before.keys()
    assert len(changed_files) == 2 and all(
        "year=2026/month-03-" in name for name in changed_files
    )
    assert stored(output_dir, DEGREE_DAYS.name, "count(*), sum(degree_days)") == [
        (57, 65)
    ]


def test_upsert_rewrites_large_files_only_if_they_contain_updated_rows(
    spark, warehouse, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "SMALL_FILE_BYTES", 0)
    files_before = read_visible_files(output_dir)
    warehouse.upsert(DEGREE_DAYS, make_fact_df(spark, (NEW, 1, 8), (NEW, 1, 9)))
    warehouse.upsert(DEGREE_DAYS, make_fact_df(spark, (NEW, 2, 9), (NEW, 2, 1)))
    assert (
        files_before.items() < read_visible_files(output_dir).items()
        and len(read_visible_files(output_dir)) == len(files_before) + 1
    )
    assert stored(output_dir, DEGREE_DAYS.name, "count(*), sum(degree_days)") == [
        (7, 15)
    ]


def test_initial_upsert_rejects_duplicate_keys(spark, output_dir):
    with pytest.raises(PySparkException, match="null or repeated key"):
        Warehouse(spark, output_dir, output_dir).upsert(
            DEGREE_DAYS, make_fact_df(spark, (NEW, 7, 9), (NEW, 8, 9))
        )


def test_failed_replace_leaves_table_unchanged(spark, warehouse, output_dir):
    files_before = read_visible_files(output_dir)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.replace(DEGREE_DAYS, make_failing_df(spark))
    assert read_visible_files(output_dir) == files_before


@pytest.mark.parametrize(
    ("write", "moves_done"),
    [
        (Warehouse.upsert, 1),
        (Warehouse.upsert, 3),
        (Warehouse.replace, 1),
        (Warehouse.replace, 2),
    ],
)
def test_next_writer_completes_interrupted_swap(
    spark, warehouse, output_dir, monkeypatch, write, moves_done
):
    def rename_or_fail(source, target):
        if next(rename_counter) > moves_done:
            raise OSError("a crash made up for the test")
        original_rename(source, target)

    rename_counter = count()
    original_rename = Location.rename_to
    rows = [(OLD, 9, 1), (NEW, None, 2), (NEW, 4, 3), (NEW, 5, 4), (NEW, 9, 1)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Location, "rename_to", rename_or_fail)
        write(
            warehouse,
            DEGREE_DAYS,
            make_fact_df(spark, *(rows if write is Warehouse.replace else rows[::4])),
        )
    with pytest.raises(OSError, match="being swapped"):
        Warehouse(spark, output_dir)
    assert (
        collect_rows(Warehouse(spark, output_dir, output_dir).read(DEGREE_DAYS)) == rows
    )
