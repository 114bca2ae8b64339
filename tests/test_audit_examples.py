"""Edge-case tests for the audits, extracts and monitors, with hand-computed expected results.

The failed responses and malformed reports are synthetic test data.
"""

from datetime import datetime, timedelta

from coldspot.plans.audit import coverage, keys, revisions
from coldspot.plans.ingest import archives, extracts, history, lookback
from coldspot.plans.load.incremental import load_gas_storage
from coldspot.plans.load.regions import build_dim_region
from coldspot.plans.parse import report_files
from coldspot.settings import RUN_DATE
from coldspot.streaming import deliveries, monitors
from tests.examples import REGIONS, figures, week, make_weekly_rows
from tests.support import day, feed_text, page_text, report_text

CATALOG = [("P", "gas_price", 9), ("S", "gas_storage", 1)]
NOON = datetime(2025, 1, 6, 12)
NIGHT = datetime(2025, 1, 6, 23)


def with_obs_ids(*records: tuple) -> list[tuple]:
    return [(obs_id, *record) for obs_id, record in enumerate(records)]


def test_primary_key_violations_are_scoped_to_one_publication(spark, tables):
    values = [
        (week(0), 1),
        (week(0), 1),
        (week(1), 1),
        (week(1), None),
        (week(2), 1),
        (None, 1),
    ]
    input_dir = tables(
        observations=with_obs_ids(
            *(("P", *value, NOON) for value in values), ("P", week(2), 2, NIGHT)
        )
    )
    violations = [
        row[2:] for row in figures(keys.primary_key_violations(spark, input_dir))
    ]
    assert violations == [
        (None, "null_key", 1, 1),
        (week(0), "repeated", 2, 1),
        (week(1), "conflicting", 2, 2),
    ]


def test_foreign_key_violations_at_calendar_boundaries(spark, tables):
    records = with_obs_ids(
        ("P", "1997-01-09"),
        ("P", "1997-01-10"),
        ("N", "2028-03-27"),
        ("?", "2028-03-28"),
        ("U", None),
    )
    catalog = [*CATALOG, ("N", "gas_price"), ("U", "gas_price", 7)]
    violations_df = keys.foreign_key_violations(
        spark,
        tables(observations=records * 2, series_catalog=catalog, dim_region=REGIONS),
    )
    assert figures(violations_df, "obs_id", "reason") == [
        (0, "before_calendar"),
        (2, "no_region"),
        (3, "after_calendar"),
        (3, "unlisted_series"),
        (4, "unknown_region"),
    ]


def test_latest_publication_is_selected_and_reverted_value_is_new_version(
    spark, tables
):
    publications = [(0, NIGHT), (None, NIGHT), (0, NOON), (0, NOON), (2, NOON)]
    input_dir = tables(
        observations=with_obs_ids(*(("P", week(0), *record) for record in publications))
        * 2
    )
    assert figures(revisions.latest_values(spark, input_dir)) == [
        ("P", week(0), 1, NIGHT, None, 0, 5)
    ]
    assert [
        row[2:] for row in figures(revisions.revision_history(spark, input_dir))
    ] == [
        (1, 0, NOON, NOON, 2),
        (2, 2, NOON, NIGHT, 1),
        (3, 0, NIGHT, NIGHT, 1),
        (4, None, NIGHT, None, 1),
    ]


def test_point_in_time_values_use_records_published_by_end_of_friday(spark, tables):
    records = with_obs_ids(
        ("P", "2026-03-10", 1, "2026-03-13 23:59"),
        ("P", "2026-03-10", 2, "2026-03-14"),
        ("P", "2026-03-09", 3, "2026-03-19"),
        ("P", "2026-03-21", 4, "2026-03-01"),
    )
    as_of_values = [
        row[1:]
        for row in figures(
            revisions.point_in_time_values(spark, tables(observations=records))
        )
    ]
    assert as_of_values == [
        (day("2026-03-13"), day("2026-03-10"), 1, 3),
        (day("2026-03-20"), day("2026-03-10"), 2, 10),
        (day("2026-03-27"), day("2026-03-21"), 4, 6),
    ]


def test_lookback_is_21_days_for_prices_and_28_for_storage(spark, tables):
    publications = [("P", 1, 21), ("P", 2, 22), ("S", 1, 28), ("S", 1, 40)]
    records = [
        (series, week(0), value, week(0, days)) for series, value, days in publications
    ]
    input_dir = tables(
        observations=with_obs_ids(*records, ("S", week(1), 5, week(1, 29))),
        series_catalog=CATALOG,
    )
    missed = figures(revisions.lookback_missed_revisions(spark, input_dir))
    assert missed == [
        ("P", week(0), "gas_price", 1, 2, 1),
        ("S", week(1), "gas_storage", None, 5, 1),
    ]
    profile = figures(revisions.revision_lag_profile(spark, input_dir))
    assert profile == [
        ("gas_price", 22, 1, 1, False),
        ("gas_storage", 28, 1, 0.5, True),
        ("gas_storage", 29, 1, 1, False),
    ]


def test_observed_weeks_are_densely_ranked(spark, tables):
    records = [
        ("P", "1997-01-03"),
        ("S", "1997-01-04"),
        ("S", "1997-01-10"),
        ("S", "1997-01-10"),
        ("P", "1997-01-25"),
    ]
    input_dir = tables(
        observations=with_obs_ids(
            *((*record, 1) for record in records), ("P", "1997-01-11", None)
        )
    )
    assert figures(coverage.observed_week_numbers(spark, input_dir)) == [
        ("P", day("1996-12-28"), 0, 1, 1, 1),
        ("P", day("1997-01-25"), 4, 3, 2, 1),
        ("S", day("1997-01-04"), 1, 2, 1, 2),
    ]


def test_gaps_freshness_and_coverage_of_irregular_series(spark, tables):
    readings = [
        *make_weekly_rows([None, 5, None, ..., 5, 5, ..., 5, None]),
        (week(3, -1), 5, 1),
    ]
    input_dir = tables(fact_gas_storage=readings, series_catalog=CATALOG[:1])
    gaps = [row[2:] for row in figures(coverage.series_gaps(spark, input_dir))]
    assert gaps == [(week(2), week(3), 2), (week(6), week(6), 1)]
    assert figures(coverage.source_freshness(spark, input_dir)) == [
        ("gas_price", 9, True, 0, 0, 0, None, None, None),
        ("gas_storage", 1, False, 8, 3, 1, week(1), week(7), 399),
    ]
    covered_dates = figures(
        coverage.calendar_coverage(spark, input_dir).filter("gas_storage_regions = 1"),
        "date",
    )
    assert covered_dates == [
        (week(1),),
        (week(3, -1),),
        (week(4),),
        (week(5),),
        (week(7),),
    ]


def test_api_pull_fails_at_first_invalid_page(spark, tables):
    first_page = page_text("{}", "{}")
    second_responses = {
        1: (200, page_text()),
        2: (None, None),
        3: (503, page_text()),
        4: (200, "{}"),
    }
    pages = [
        (pull_id, "gas_price", "P", 0, 200, NOON, first_page) for pull_id in range(1, 6)
    ]
    pages += [
        (pull_id, "gas_price", "P", 5000, status, NOON, body)
        for pull_id, (status, body) in second_responses.items()
    ]
    failed_df = history.failed_api_pulls(
        spark, tables(api_pages=[*pages, (5, "gas_price", "P", 10_000, 500, NOON)] * 2)
    )
    assert figures(
        failed_df, "pull_id", "failed_offset", "reason", "status", "records_lost"
    ) == [
        (2, 5000, "no_response", None, 2),
        (3, 5000, "http_error", 503, 2),
        (4, 5000, "bad_body", 200, 2),
        (5, 5000, "missing_page", None, 2),
    ]


def test_download_outcome_depends_on_latest_fetch(spark, tables):
    attempts = [
        ("a", 500, ""),
        ("a", 200, ""),
        ("b", 200, ""),
        ("b", 200, None),
        ("c", None, None),
        ("d", 200, ""),
    ]
    fetches = with_obs_ids(
        *(("x", url, False, status, NOON, body) for url, status, body in attempts)
    )
    failures = figures(
        archives.failed_downloads(spark, tables(archive_fetches=fetches)),
        "url",
        "attempts",
        "failures",
        "outcome",
    )
    assert failures == [
        ("a", 2, 1, "recovered"),
        ("b", 2, 1, "lost"),
        ("c", 1, 1, "never_fetched"),
    ]


def test_price_fetch_looks_back_21_days_and_keeps_at_most_21_records(spark, tables):
    daily_prices = [
        ("P", RUN_DATE - timedelta(days), days, NOON) for days in range(-1, 22)
    ]
    records = with_obs_ids(
        *daily_prices,
        ("Q", "2026-03-06", 1, NOON),
        ("Q", "2026-03-06", None, NIGHT),
        ("Q", "2026-03-05", 1, NOON),
    )
    fetched_df = lookback.fetch_gas_prices(
        spark,
        tables(observations=records, series_catalog=[*CATALOG, ("Q", "gas_price")]),
    )
    assert figures(fetched_df, "series_id", "record_no", "value") == [
        *(("P", n + 1, n) for n in range(21)),
        ("Q", 1, None),
    ]


def test_extract_covers_full_feed_history_in_pages_of_5000(spark, tables):
    boundary_keys = [
        ("P", "1997-01-06"),
        ("P", "1997-01-07"),
        ("S", "2009-12-31"),
        ("S", "2010-01-01"),
    ]
    daily_keys = [("P", RUN_DATE - timedelta(days)) for days in range(-1, 5000)]
    input_dir = tables(
        observations=with_obs_ids(
            *((*key, 1, NOON) for key in boundary_keys + daily_keys)
        ),
        series_catalog=CATALOG,
    )
    records = figures(
        extracts.series_range_extract(spark, input_dir),
        "series_id",
        "record_no",
        "page_offset",
        "period",
    )
    assert records[0] == ("P", 1, 0, RUN_DATE) and records[4999][:3] == ("P", 5000, 0)
    assert records[5000:] == [
        ("P", 5001, 5000, day("1997-01-07")),
        ("S", 1, 0, day("2010-01-01")),
    ]


def test_new_regions_get_surrogate_keys_after_max_key_in_name_order(spark, tables):
    region_names = [
        ("west", None),
        (" West ", "X"),
        ("West", "W"),
        ("East ", "E"),
        (" ", "B"),
    ]
    catalog = [
        (str(i), "gas_price", None, *names) for i, names in enumerate(region_names)
    ]
    regions_df = build_dim_region(
        spark, tables(dim_region=REGIONS, series_catalog=catalog)
    )
    assert figures(regions_df)[2:] == [
        (10, "West", "W", None, True),
        (11, "west", None, None, True),
    ]


def test_storage_load_preserves_dates_and_breaks_ties_by_path(spark, tables):
    feed_files = [
        (
            "b",
            "gas_storage",
            "S",
            NOON,
            feed_text({str(week(0)): "5", str(week(1)): "6", str(week(2, -1)): "7"}),
        ),
        ("a", "gas_storage", "S", NOON, feed_text({str(week(0)): "9"})),
    ]
    input_dir = tables(
        dim_region=REGIONS,
        series_catalog=CATALOG,
        feed_files=feed_files,
        fact_gas_storage=make_weekly_rows([5, None, 8]),
    )
    assert figures(
        load_gas_storage(spark, input_dir), "date", "gas_total", "outcome"
    ) == [
        (week(0), 5, "unchanged"),
        (week(1), 6, "updated"),
        (week(2, -1), 7, "inserted"),
        (week(2), 8, "untouched"),
    ]


def test_detects_reissued_reports_missing_states_and_format_drift(spark, tables):
    duplicate_state_report = report_text(
        "JAN  4, 2025", ("OHIO", 1), ("OHIO", 2), ("MAINE", 3)
    )
    empty_report = report_text("JAN  4, 2025", line_end="\r\n")
    files = [
        ("r/1.TXT", NOON, duplicate_state_report),
        ("r/2.txt", NOON, duplicate_state_report),
        ("r.d/0", NIGHT, empty_report),
        ("r/9", NIGHT, "\x0c\r \n"),
    ]
    weights = [("a", "OHIO", 1, 3), ("a", "MAINE", 1, 4)]
    input_dir = tables(
        report_files=[(path, "a", *rest) for path, *rest in files],
        state_weights=weights,
    )
    assert figures(report_files.report_last_wins(spark, input_dir)) == [
        ("a", week(0), 3, 2, "r.d/0", 0, "r/2.txt")
    ]
    assert figures(
        report_files.state_coverage(spark, input_dir),
        "path",
        "state",
        "state_lines",
        "region_population",
    ) == [
        ("r.d/0", "MAINE", 0, 7),
        ("r.d/0", "OHIO", 0, 7),
        ("r/1.TXT", "OHIO", 2, 7),
        ("r/2.txt", "OHIO", 2, 7),
    ]
    assert figures(report_files.report_format_drift(spark, input_dir)) == [
        (0, "", "mixed", 1, 1, 1, 1, 1),
        (2025, "", "crlf", 1, 1, 0, 0, 0),
        (2025, "txt", "lf", 2, 1, 0, 0, 0),
    ]


def test_deliveries_are_deduplicated_and_marked_late_beyond_feed_lookback(
    spark, tables
):
    series_lags = [("P", 21), ("P", 22), ("S", 28), ("S", 29), ("?", 22)]
    records = with_obs_ids(
        *((series, week(0, -days), 1, week(0)) for series, days in series_lags),
        ("?", None, 1, week(0)),
    )
    assert figures(
        deliveries.stream_delivery_counts(
            spark, tables(observations=records * 2, series_catalog=CATALOG)
        )
    ) == [
        ("gas_price", week(0), 2, 0, 1, week(-3)),
        ("gas_storage", week(0), 2, 0, 1, week(-4)),
        ("unlisted", week(0), 2, 1, 1, week(0, -22)),
    ]


def test_friday_storage_joins_latest_price_since_saturday(spark, tables):
    storage_rows = [("S", week(i), 100 + i, NOON) for i in range(3)] + [
        ("S", week(1, -1), 9, NIGHT)
    ]
    price_rows = [
        ("P", week(0, 1), 2, NOON),
        ("P", week(0, 1), 3, NIGHT),
        ("P", week(0, -1), 4, NIGHT),
        ("P", week(0), 5, NOON),
    ]
    input_dir = tables(
        observations=with_obs_ids(*storage_rows, *price_rows),
        series_catalog=CATALOG,
        dim_region=REGIONS,
    )
    weeks = figures(monitors.stream_price_storage_weeks(spark, input_dir))
    assert weeks == [(1, week(0), 100, week(0), 5), (1, week(1), 101, week(0, 1), 3)]
