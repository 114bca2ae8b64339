"""Tests for the correlation and regression jobs, using datasets small enough to verify by hand."""

import pytest

from coldspot.plans.analysis import correlations
from coldspot.plans.models.regional_fits import draw_price_regression
from tests.examples import REGIONS, figures, make_storage_rows, make_weekly_rows


def test_pearson_requires_three_weeks_with_a_price_change(spark, tables):
    input_dir = tables(
        dim_region=[*REGIONS, (2, "Short", "S", 9), (3, "Flat", "F", 9)],
        fact_degree_days=make_weekly_rows([7, 1, 2, 3], first=-1)
        + make_weekly_rows([1, 2, None], 2)
        + make_weekly_rows([5, 5, 5], 3),
        fact_gas_storage=make_storage_rows([0, 1, 3, 2], first=-1)
        + make_storage_rows([1, 3, 2], 2)
        + make_storage_rows([1, 3, 2], 3),
        fact_gas_price=make_weekly_rows([0, 3, 2, 1], 9, first=-1),
    )
    assert figures(correlations.demand_storage_price_correlation(spark, input_dir)) == [
        (1, 3, 0.5, -1, -0.866025, -0.866025),
        (2, 2, None, None, None, None),
        (3, 3, None, None, None, -0.866025),
    ]


def test_rank_correlation_assigns_average_rank_to_ties(spark, tables):
    input_dir = tables(
        dim_region=[*REGIONS, (2, "Short", "S", 9)],
        fact_degree_days=make_weekly_rows([1, 20, 300]) + make_weekly_rows([1, 2], 2),
        fact_gas_storage=make_storage_rows([5, 5, 900]) + make_storage_rows([1, 2], 2),
        fact_gas_price=make_weekly_rows([1, 70, 2], 9),
    )
    assert figures(correlations.rank_correlation(spark, input_dir)) == [
        (1, 3, 0.866025, 0.5, 0),
        (2, 2, None, None, None),
    ]


def test_monthly_correlation_requires_eight_fridays_across_years(spark, tables):
    input_dir = tables(
        dim_region=[*REGIONS, (2, "Short", "S", 9)],
        fact_degree_days=make_weekly_rows([1, 2, 3, 4, 5])
        + make_weekly_rows([6, 7, 8], first=52)
        + make_weekly_rows([1, 2, 3, 4, 5], 2)
        + make_weekly_rows([6, 7], 2, first=52),
        fact_gas_storage=[
            row
            for key in (1, 2)
            for row in make_storage_rows([2, 4, 6, 8, 10], key)
            + make_storage_rows([12, 14, 16], key, 52)
        ],
        fact_gas_price=make_weekly_rows([3] * 60, 9, first=-1),
    )
    assert figures(correlations.monthly_correlation(spark, input_dir)) == [
        (1, 1, 8, 1, None)
    ]


def test_lagged_correlation_uses_lags_up_to_eight_calendar_weeks(spark, tables):
    input_dir = tables(
        dim_region=REGIONS,
        fact_degree_days=make_weekly_rows([1, 2, ..., 3])
        + make_weekly_rows([1, 2, 3], 5),
        fact_gas_storage=make_storage_rows([4, 4, 4], 5, first=2),
        fact_gas_price=make_weekly_rows([1, 3, 9, 2, 5], 9, first=8),
    )
    assert figures(correlations.lagged_correlation(spark, input_dir)) == [
        (1, "price", 8, 3, 0.5),
        (5, "draw", 2, 3, None),
    ]


def test_rolling_window_spans_52_weeks_and_requires_26_pairs(spark, tables):
    input_dir = tables(
        fact_degree_days=make_weekly_rows([*range(25), *[...] * 26, 51, ..., 53])
        + make_weekly_rows([*range(25), *[...] * 27, 52], 2),
        fact_gas_storage=[
            row
            for key in (1, 2)
            for row in make_storage_rows([-2 * i for i in range(54)], key)
        ],
    )
    ((region, week_end, pair_count, correlation),) = figures(
        correlations.rolling_correlation(spark, input_dir)
    )
    assert (region, str(week_end), pair_count, correlation) == (1, "2025-12-26", 26, -1)


def test_regression_requires_ten_weeks_and_non_collinear_predictors(spark, tables):
    demand = [0, 1, 2, 3, 4] * 2
    draws = [0] * 5 + [1] * 5
    price_changes = [
        1 + 2 * degree_days - 3 * draw for degree_days, draw in zip(demand, draws)
    ]
    input_dir = tables(
        dim_region=[*REGIONS, (2, "Collinear", "C", 9), (3, "Short", "S", 9)],
        fact_degree_days=make_weekly_rows(demand)
        + make_weekly_rows(demand, 2)
        + make_weekly_rows(demand[:9], 3),
        fact_gas_storage=make_storage_rows(draws)
        + make_storage_rows(demand, 2)
        + make_storage_rows(draws, 3),
        fact_gas_price=make_weekly_rows(
            [sum(price_changes[:i]) for i in range(11)], 9, first=-1
        ),
    )
    exact_fit, collinear_fit = figures(draw_price_regression(spark, input_dir))
    assert exact_fit == pytest.approx((1, 10, 1, 2, -3, 1)) and collinear_fit == (
        2,
        10,
        None,
        None,
        None,
        None,
    )
