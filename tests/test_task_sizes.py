"""Tests that analysis task counts scale with fact table size, regardless of the session's shuffle partition count."""

import re

import pytest

from coldspot.plans.analysis import correlations
from coldspot.plans.models.price_direction import _build_samples
from coldspot.runtime import session_settings
from coldspot.sources import star
from tests.support import fridays, explain_plan, collect_rows

WEEKS = fridays("2024-03-01", 60)


@pytest.fixture(params=[5, 10])
def market(request, tables, monkeypatch) -> tuple[str, int]:
    """Configure one fact row per task and return the input directory and the row count of each fact table."""
    monkeypatch.setattr(star, "COUNTED_FROM_BYTES", 0, raising=False)
    monkeypatch.setattr(star, "FACT_ROWS_PER_TASK", 1, raising=False)
    rows = [
        (week, week.day, region) for region in range(request.param) for week in WEEKS
    ]
    regions = [(region, "name", "code", 0) for region in range(request.param)]
    return tables(
        dim_region=regions,
        fact_degree_days=rows,
        fact_gas_storage=rows,
        fact_gas_price=rows,
    ), len(rows)


def get_shuffle_partition_counts(df, *keys: str) -> set[int]:
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return set(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({keys_pattern}(\d+)\)", explain_plan(df)
            ),
        )
    )


def test_rolling_correlation_partitions_scale_with_fact_rows(spark, market):
    input_dir, row_count = market
    assert get_shuffle_partition_counts(
        correlations.rolling_correlation(spark, input_dir), "region_key"
    ) == {2 * row_count}


def test_rank_correlation_partitions_scale_with_fact_rows(spark, market):
    input_dir, row_count = market
    assert get_shuffle_partition_counts(
        correlations.rank_correlation(spark, input_dir), "region_key"
    ) == {2 * row_count}


@pytest.mark.parametrize(("broadcast_bytes", "salt"), [("-1", ["_salt"]), ("2000", [])])
def test_weekly_price_and_join_partitions_scale_with_fact_rows(
    spark, tables, monkeypatch, broadcast_bytes, salt
):
    rows = [
        (week, week.day * (region + week.month), region)
        for region in range(20)
        for week in WEEKS
    ]
    regions = [
        (region, "name", "code", region % 2 if region else None) for region in range(20)
    ]
    input_dir = tables(
        dim_region=regions,
        fact_degree_days=rows,
        fact_gas_storage=rows,
        fact_gas_price=rows,
    )
    expected = collect_rows(correlations.rank_correlation(spark, input_dir))
    monkeypatch.setattr(star, "COUNTED_FROM_BYTES", 0)
    monkeypatch.setattr(star, "FACT_ROWS_PER_TASK", len(rows) // 10)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        result_df = correlations.rank_correlation(spark, input_dir)
        assert get_shuffle_partition_counts(result_df, "benchmark_key") == {10}
        assert (
            get_shuffle_partition_counts(result_df, "benchmark_key", "week_end", *salt)
            == get_shuffle_partition_counts(result_df, "region_key")
            == {20}
        )
        assert len(expected) == 19 and collect_rows(result_df) == [
            pytest.approx(row) for row in expected
        ]


def test_market_feature_partitions_scale_with_fact_rows(spark, market):
    input_dir, row_count = market
    samples_df = _build_samples(star.Star.load(spark, input_dir))
    assert get_shuffle_partition_counts(samples_df, "region_key") == {2 * row_count}
    assert get_shuffle_partition_counts(samples_df, "benchmark_key", "week_end") == {
        row_count
    }
