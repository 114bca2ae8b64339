"""Test that an incremental dashboard refresh matches a full refresh."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from coldspot.plans.analysis.alignment import weekly_panel
from coldspot.plans.analysis.dashboard import dashboard_extract, region_snapshot
from coldspot.runtime import literal_rows
from coldspot.sources import fingerprints
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DIM_REGION, FACTS, GAS_STORAGE
from tests.support import (
    day,
    read_visible_files,
    fridays,
    collect_rows,
    stored,
    write_rows,
)

TABLES = ("dashboard_weeks", "dashboard_prices", "dashboard_periods", "region_snapshot")
WEEKS = fridays("2021-12-17", 200)


def make_market_tables(weeks=WEEKS, revised=None) -> dict[str, list[tuple]]:
    return dict(
        dim_region=[(1, "East", "E", 2), (2, "National", "N")],
        fact_degree_days=[(week, week.month, 1) for week in weeks],
        fact_gas_storage=[
            (week, 7 if week == revised else 1000 + week.day, 1) for week in weeks
        ],
        fact_gas_price=[(week, week.day, 2) for week in weeks],
    )


def read_dashboard_tables(output_dir) -> list[list[tuple]]:
    return [stored(output_dir, table) for table in TABLES]


def refreshed_years(summary_df) -> list[int]:
    return [
        year
        for (year,) in collect_rows(
            summary_df.filter("refreshed and table_name = 'dashboard_weeks'"), "year"
        )
    ]


def test_revision_refreshes_affected_and_following_year(
    spark, tables, tmp_path, output_dir
):
    input_dir = tables(**make_market_tables())
    assert refreshed_years(
        dashboard_extract(spark, input_dir, output_dir=output_dir)
    ) == list(range(2021, 2026))
    columns = (
        "region_key",
        "week_end",
        "degree_days",
        "gas_total",
        "draw",
        "mean_price",
    )
    assert stored(output_dir, "dashboard_weeks", ", ".join(columns)) == collect_rows(
        weekly_panel(spark, input_dir), *columns
    )
    files_before = read_visible_files(output_dir / "dashboard_weeks.parquet")
    assert (
        refreshed_years(dashboard_extract(spark, input_dir, output_dir=output_dir))
        == []
    )

    input_dir = tables(**make_market_tables(revised=day("2022-12-30")))
    assert refreshed_years(
        dashboard_extract(spark, input_dir, output_dir=output_dir)
    ) == [2022, 2023]
    rewritten_files = (
        read_visible_files(output_dir / "dashboard_weeks.parquet").keys()
        ^ files_before.keys()
    )
    assert {name.split("/")[0] for name in rewritten_files} == {
        "year=2022",
        "year=2023",
    }
    dashboard_extract(spark, input_dir, output_dir=tmp_path / "full")
    assert read_dashboard_tables(output_dir) == read_dashboard_tables(tmp_path / "full")


def test_refresh_removes_years_without_facts(spark, tables, output_dir):
    dashboard_extract(spark, tables(**make_market_tables()), output_dir=output_dir)
    dashboard_extract(
        spark,
        tables(**make_market_tables([week for week in WEEKS if week.year > 2021])),
        output_dir=output_dir,
    )
    assert [stored(output_dir, table, "min(year)") for table in TABLES[:3]] == [
        [(2022,)]
    ] * 3


def test_interrupted_refresh_triggers_full_refresh(
    spark, tables, output_dir, monkeypatch
):
    def truncate_then_fail(warehouse, table, df, years):
        warehouse.replace(table, df.limit(0))
        raise OSError("made up for the test")

    dashboard_extract(spark, tables(**make_market_tables()), output_dir=output_dir)
    input_dir = tables(**make_market_tables(revised=WEEKS[-1]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Warehouse, "replace_years", truncate_then_fail)
        dashboard_extract(spark, input_dir, output_dir=output_dir)
    dashboard_extract(spark, input_dir, output_dir=output_dir)
    assert stored(output_dir, "dashboard_weeks", "week_end") == [
        (week,) for week in WEEKS
    ]


def test_snapshot_overwrites_previous_snapshot(spark, tables, output_dir):
    input_dir = tables(**make_market_tables())
    for run_date in (WEEKS[5], WEEKS[9]):
        region_snapshot(spark, input_dir, output_dir=output_dir, run_date=run_date)
        rows = stored(
            output_dir, "region_snapshot", "region_key, storage_date, price_date"
        )
        assert rows == [(1, run_date, run_date), (2, None, run_date)]


def test_only_partitions_with_changed_files_are_rehashed(
    spark, tables, output_dir, monkeypatch
):
    def refresh() -> tuple[list[int], list[tuple]]:
        return (
            refreshed_years(dashboard_extract(spark, input_dir, output_dir=output_dir)),
            hash_spy.call_args.args[1],
        )

    input_dir = tables(**make_market_tables())
    hash_spy = Mock(wraps=fingerprints._hash_rows)
    monkeypatch.setattr(fingerprints, "_hash_rows", hash_spy)
    warehouse = Warehouse(spark, input_dir, output_dir)
    for fact in FACTS:
        warehouse.adopt(fact)
    refresh()
    assert refresh() == ([], [])
    revision = dict(date=WEEKS[-1], gas_total=Decimal(1), storage_region=1)
    warehouse.upsert(GAS_STORAGE, literal_rows(spark, GAS_STORAGE, [revision]))
    assert refresh() == ([2025], [(GAS_STORAGE.name, 2025)])
    write_rows(
        Path(input_dir, "dim_region.parquet"),
        DIM_REGION,
        [*make_market_tables()["dim_region"], (3, "West")],
    )
    assert refresh()[0] == [] and len(stored(output_dir, "region_snapshot")) == 3
