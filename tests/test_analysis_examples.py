"""Edge-case tests for the price, storage and weather jobs, with hand-computed expected results."""

from coldspot.plans.analysis import alignment, prices, storage, weather
from tests.examples import REGIONS, figures, make_storage_rows, week, make_weekly_rows
from tests.support import day


def test_as_of_join_matches_readings_up_to_13_days_old(spark, tables):
    input_dir = tables(
        dim_region=REGIONS,
        fact_gas_price=[(week(0, days), 3, 9) for days in (-1, 0, 13, 14, 15)],
        fact_gas_storage=make_weekly_rows([500, None]),
        fact_degree_days=[(week(0, 1), 80, 1)],
    )
    assert figures(alignment.daily_price_context(spark, input_dir)) == [
        (1, week(0), 3, week(0), 500, None, None),
        (1, week(0, 13), 3, week(0), 500, week(0, 1), 80),
        (1, week(0, 14), 3, None, None, week(0, 1), 80),
    ]


def test_calendar_rollup_requires_match_in_both_dimensions(spark, tables):
    readings = [
        ("1997-01-09", 9, 1),
        ("1997-01-10", 1, 1),
        ("1997-03-31", 2, 1),
        ("1997-04-01", None, 1),
        ("1997-04-01", 9, 7),
    ]
    input_dir = tables(
        dim_region=REGIONS, fact_degree_days=[*readings, ("2028-03-28", 9, 1)]
    )
    assert [
        row[2:] for row in figures(alignment.star_calendar_rollup(spark, input_dir))
    ] == [
        ("month", day("1997-01-01"), "East", 1, 1, 1, 1, 1),
        ("month", day("1997-03-01"), "East", 1, 2, 2, 2, 2),
        ("quarter", day("1997-01-01"), "East", 2, 3, 1, 2, 1.5),
        ("year", day("1997-01-01"), "East", 2, 3, 1, 2, 1.5),
    ]


def test_weekly_rollup_starts_on_saturday_and_rounds_mean_away_from_zero(spark, tables):
    input_dir = tables(
        fact_gas_price=[
            (week(0), 4, 9),
            (week(0, 1), 0, 9),
            (week(0, 3), "-0.000001", 9),
            (week(1), None, 9),
        ]
    )
    assert figures(prices.weekly_price_rollup(spark, input_dir)) == [
        (9, week(0), 1, 4, 4, 4, 4, 4),
        (9, week(1), 2, -0.000001, -0.000001, 0, 0, -0.000001),
    ]


def test_smoothing_skips_weeks_without_a_price(spark, tables):
    smoothed_df = prices.smoothed_weekly_price(
        spark, tables(fact_gas_price=make_weekly_rows([10, 20, None, ..., 2], 9))
    )
    assert figures(smoothed_df) == [
        (9, week(0), 10, None, 10),
        (9, week(1), 20, 10, 12),
        (9, week(4), 2, 12, 10),
    ]


def test_volatility_starts_at_22nd_positive_price(spark, tables):
    """Twenty returns of 0 and one of log(2) have a standard deviation of log(2) / sqrt(21)."""
    input_dir = tables(fact_gas_price=make_weekly_rows([1, 0, -1, None, *[2] * 22], 9))
    assert figures(prices.price_volatility(spark, input_dir)) == [
        (9, week(24), 0, 0.151257),
        (9, week(25), 0, 0),
    ]


def test_top_ten_price_moves_include_coldest_region_of_week(spark, tables):
    input_dir = tables(
        dim_region=[*REGIONS, (2, "West", "W", 9), (3, "Other", "O")],
        fact_gas_price=[
            (week(-9), 8, 9),
            (week(-1, 1), 3, 9),
            *make_weekly_rows([8] * 10, 9, first=1),
        ],
        fact_degree_days=[
            (week(0), value, region)
            for region, value in {1: 40, 2: 50, 9: 50, 3: 99}.items()
        ],
    )
    moves = figures(prices.largest_price_moves(spark, input_dir))
    assert moves[:2] == [
        (9, 1, week(-1, 1), week(-9), 3, -5, 2, 50),
        (9, 2, week(1), week(-1, 1), 8, 5, None, None),
    ]
    assert moves[9:] == [(9, 10, week(9), week(8), 8, 0, None, None)]


def test_basis_requires_both_prices_and_breaks_widest_ties_by_earliest_date(
    spark, tables
):
    regional = {-6: 1, -5: 5, -4: 4, -3: 99, -2: None}
    benchmark = {-6: 3, -5: 3, -4: 3, -2: 3}
    price_rows = [
        (week(0, days), price, key)
        for key, series in ((1, regional), (9, benchmark))
        for days, price in series.items()
    ]
    input_dir = tables(
        dim_region=REGIONS,
        fact_gas_price=price_rows,
        fact_degree_days=make_weekly_rows([70]),
    )
    assert figures(prices.regional_basis(spark, input_dir)) == [
        (1, week(0), 3, 0.333333, -2, week(0, -6), 70)
    ]


def test_weekly_storage_change_is_null_across_gaps(spark, tables):
    input_dir = tables(
        fact_gas_storage=make_weekly_rows([10, 7, 7, 9, ..., 5, None])
        + make_weekly_rows([14], first=52)
    )
    assert figures(
        storage.storage_weekly_change(spark, input_dir),
        "date",
        "draw",
        "year_change",
        "direction",
    ) == [
        (week(0), None, None, None),
        (week(1), 3, None, "withdrawal"),
        (week(2), 0, None, "flat"),
        (week(3), -2, None, "injection"),
        (week(5), None, None, None),
        (week(6), None, None, None),
        (week(52), None, 4, None),
    ]


def test_five_year_band_looks_back_exactly_five_364_day_years(spark, tables):
    readings = [
        (week(-312), 99, 1),
        (week(-260), 10, 1),
        (week(-104, 1), 1, 1),
        (week(-52), 100, 1),
        (week(0), 10, 1),
    ]
    assert figures(
        storage.storage_five_year_band(spark, tables(fact_gas_storage=readings))
    ) == [
        (1, week(-260), 10, 1, 99, 99, 99, "below"),
        (1, week(-52), 100, 2, 10, 99, 54.5, "above"),
        (1, week(0), 10, 2, 10, 100, 55, "within"),
    ]


def test_market_surplus_excludes_regions_without_a_baseline(spark, tables):
    input_dir = tables(
        dim_region=[*REGIONS, (2, "New", "W", 9)],
        fact_gas_storage=[(week(-52), 100, 1), (week(0), 90, 1), (week(0), 500, 2)],
        fact_gas_price=make_weekly_rows([3], 9),
    )
    assert figures(storage.market_storage_surplus(spark, input_dir)) == [
        (9, week(0), 1, 90, 100, -0.1, 3)
    ]


def test_outliers_exceed_factor_of_three_and_require_three_readings_in_window(
    spark, tables
):
    readings = (
        make_weekly_rows([91, 30, 30])
        + make_weekly_rows([90, 30, 30, 10], 2)
        + make_weekly_rows([30, 9, 40, 50], 3)
    )
    readings += [(week(0, -1), 91, 4), *make_weekly_rows([30, 30], 4, first=1)]
    outliers = figures(
        storage.storage_outliers(spark, tables(fact_gas_storage=readings))
    )
    assert outliers == [(1, week(0), 91, 30, 3, "high"), (3, week(1), 9, 30, 4, "low")]


def test_gaps_are_linearly_interpolated_between_fridays(spark, tables):
    input_dir = tables(
        fact_gas_storage=[
            *make_weekly_rows([None, 10, None, ..., 4, None]),
            (week(2, -1), 999, 1),
        ]
    )
    assert figures(storage.fill_weekly_gaps(spark, input_dir)) == [
        (1, week(1), 10, False, 0),
        (1, week(2), 8, True, 2),
        (1, week(3), 6, True, 2),
        (1, week(4), 4, False, 0),
    ]


def test_market_degree_days_weights_reporting_regions_and_rounds_half_even(
    spark, tables
):
    input_dir = tables(
        dim_region=[*REGIONS, (2, "West", "W", 9), (3, "Empty", "X", 9)],
        state_weights=[
            ("a", "OHIO", 1, 3),
            ("b", "OHIO", 1, 4),
            ("a", "UTAH", 2, 1),
            ("a", "IOWA", 3, 0),
        ],
        fact_degree_days=make_weekly_rows([10, None])
        + make_weekly_rows([11, 20], 2)
        + make_weekly_rows([99, ..., 99], 3),
    )
    markets = figures(weather.market_degree_days(spark, input_dir))
    assert markets == [
        (9, week(0), 3, 8, 10.12),
        (9, week(1), 1, 1, 20),
        (9, week(2), 1, 0, None),
    ]


def test_season_weeks_start_on_january_1_and_are_capped_at_52(spark, tables):
    readings = {
        "2023-01-07": 10,
        "2023-01-08": 5,
        "2023-12-23": 7,
        "2023-12-24": 1,
        "2024-01-01": 20,
        "2024-12-31": 2,
    }
    input_dir = tables(fact_degree_days=[(*reading, 1) for reading in readings.items()])
    anomalies = [
        row[3:] for row in figures(weather.degree_day_anomalies(spark, input_dir))
    ]
    assert anomalies == [
        (1, 2, 15, -5),
        (2, 1, 5, 0),
        (51, 1, 7, 0),
        (52, 2, 1.5, -0.5),
        (1, 2, 15, 5),
        (52, 2, 1.5, 0.5),
    ]


def test_heating_season_spans_november_through_march(spark, tables):
    def make_boundary_rows(values: list[int], region: int) -> list[tuple]:
        return [
            (*row, region)
            for row in zip(
                ["2024-10-31", "2024-11-01", "2025-03-31", "2025-04-01"], values
            )
        ]

    input_dir = tables(
        dim_region=REGIONS,
        fact_degree_days=[
            *make_boundary_rows([99, 10, 20, 99], 1),
            ("2024-01-05", 30, 1),
            ("2023-01-06", 29, 1),
        ],
        fact_gas_storage=make_boundary_rows([1, 900, 400, 1], 1),
        fact_gas_price=make_boundary_rows([50, 2, 5, 50], 9),
    )
    assert figures(weather.heating_season_summary(spark, input_dir)) == [
        (1, 2022, 1, 29, 3, None, None, None, None, None),
        (1, 2023, 1, 30, 1, None, None, None, None, None),
        (1, 2024, 2, 30, 1, 900, 400, 500, 3.5, 5),
    ]


def test_cold_snap_threshold_is_discrete_90th_percentile(spark, tables):
    """The threshold is the 18th smallest value for both 19 and 20 weeks. Ties are included."""
    input_dir = tables(
        dim_region=REGIONS,
        fact_degree_days=make_weekly_rows([1, 50, 50, 60, ..., 70, *[1] * 15])
        + make_weekly_rows([40, 50, 60, 70, *[1] * 16], 2)
        + make_weekly_rows([40, 50, 60, 70, *[1] * 15], 3)
        + make_weekly_rows([0, 0], 4),
        fact_gas_storage=make_weekly_rows([900, ..., ..., 750]),
        fact_gas_price=[
            (week(0), 99, 9),
            (week(0, 1), 6, 9),
            (week(3), 5, 9),
            (week(3, 1), 99, 9),
        ],
    )
    assert figures(weather.cold_snaps(spark, input_dir)) == [
        (1, week(1), week(3), 3, 50, 160, 150, 6),
        (2, week(1), week(3), 3, 50, 180, None, None),
        (3, week(2), week(3), 2, 60, 130, None, None),
    ]


def test_cold_week_price_response_uses_baseline_three_weeks_earlier(spark, tables):
    input_dir = tables(
        dim_region=REGIONS,
        fact_degree_days=make_weekly_rows([90, 90])
        + make_weekly_rows([5, 1], first=25),
        fact_gas_price=make_weekly_rows(
            [2, 3, ..., 4, ..., ..., ..., 1, 9], 9, first=-3
        )
        + make_weekly_rows([1, ..., ..., 4], 9, first=23),
    )
    assert figures(weather.cold_week_price_response(spark, input_dir)) == [
        (1, -2, 1, 1.5),
        (1, 0, 2, 3),
        (1, 4, 1, 0.5),
    ]


def test_demand_bands_are_50_degree_days_wide(spark, tables):
    input_dir = tables(
        dim_region=REGIONS,
        fact_degree_days=make_weekly_rows([0, 49, 50, -1, 10]),
        fact_gas_storage=make_storage_rows([0, 5, 7, -3, 9]),
        fact_gas_price=make_weekly_rows([2, 3, 4, 5], 9),
    )
    bands = figures(weather.demand_band_response(spark, input_dir))
    assert bands == [(1, -50, 1, 0, -3, 5), (1, 0, 2, 1, 2.5, 2.5), (1, 50, 1, 1, 7, 4)]
