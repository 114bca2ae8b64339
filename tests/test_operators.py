"""Test the reusable operators against brute-force Python reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from coldspot.operators import joins
from coldspot.operators.correlation import with_trailing_correlation
from coldspot.operators.crowding import route_skewed_keys
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.joins import broadcast_if_small, find_hot_keys, lookup_join
from coldspot.operators.numbering import with_row_number
from coldspot.operators.timeseries import build_weekly_leads, with_exponential_mean
from coldspot.operators.traversal import find_reachable_nodes
from coldspot.operators.versions import build_version_history
from coldspot.runtime import session_settings
from tests.support import fridays, explain_plan, collect_rows, sorted_rows


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def skewed_rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id end as key"
    )


def test_deduplicate_keep_last_preserves_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, 1, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", None, 9, "undated"),
        (None, 1, 1, "x"),
    ]
    deduplicated_df = deduplicate_keep_last(
        spark.createDataFrame(rows, "key string, time int, id int, v string"),
        ["key"],
        ["time", "id"],
    )
    assert collect_rows(deduplicated_df) == [(None, 1, 1, "x"), ("a", 2, 2, None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_and_reduces_skew(
    spark, no_broadcast, many_tasks, how
):
    df = skewed_rows(spark)
    lookup_df = spark.range(10_000).selectExpr("id div 2 as key", "id as label")
    joined_df = lookup_join(df, lookup_df, ["key"], how, salt_by="id")
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))
    assert (
        largest_partition_fraction(joined_df)
        < 0.25
        < largest_partition_fraction(df.join(lookup_df, "key", how))
    )


def test_only_hot_keys_are_salted(spark):
    assert collect_rows(find_hot_keys(skewed_rows(spark), "key")) == [
        (None, 22),
        (0, 22),
    ]


def test_broadcast_if_small_respects_size_threshold(spark):
    df = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "BroadcastHashJoin" in explain_plan(
            df.join(broadcast_if_small(df.filter("id < 10")), "id")
        )
        assert "BroadcastHashJoin" not in explain_plan(
            df.join(broadcast_if_small(df.filter("id < 1000")), "id")
        )


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks):
    df = spark.range(4000).selectExpr("least(id % 10, 2) as key", "id")
    numbered_df = with_row_number(df, ["key"], [desc("id")], "place")
    by_key = groupby(sorted(collect_rows(df), reverse=True), key=lambda row: row[0])
    assert collect_rows(numbered_df) == sorted(
        (*row, row_number)
        for _, group in by_key
        for row_number, row in enumerate(group, 1)
    )
    assert largest_partition_fraction(numbered_df) < 0.25


def test_only_skewed_keys_are_routed_to_skew_handler(spark):
    def make_labeler(route: str):
        return lambda df: df.select("key", lit(route).alias("route"))

    routed_df = route_skewed_keys(
        skewed_rows(spark),
        ["key"],
        make_labeler("ordinary"),
        make_labeler("crowded"),
        crowded_above=500,
    )
    assert collect_rows(routed_df.filter("route = 'crowded'"), "key") == [(0,)] * 2000
    assert routed_df.count() == 6000


@pytest.mark.parametrize("crowded_above", [10_000, 20])
def test_version_history_is_independent_of_skew_threshold(
    spark, many_tasks, crowded_above
):
    rng = Random(2)
    keys = [0] * 20 + list(range(1, 20))
    records = [
        (rng.choice(keys), rng.randrange(40), id_, rng.choice([1, 1, 2, None]))
        for id_ in range(400)
    ]
    expected = []
    for key, history in groupby(sorted(records), key=lambda record: record[0]):
        runs = [
            (value, [record[1] for record in run])
            for value, run in groupby(history, key=lambda record: record[3])
        ]
        for version, (value, times) in enumerate(runs, 1):
            expected.append(
                (
                    key,
                    version,
                    value,
                    times[0],
                    runs[version][1][0] if runs[version:] else None,
                    len(times),
                )
            )
    with_duplicates_df = spark.createDataFrame(
        records + records[::3], "key int, time int, id int, value int"
    )
    assert (
        collect_rows(
            build_version_history(
                with_duplicates_df, ["key"], "time", "id", crowded_above
            )
        )
        == expected
    )


def test_traversal_finds_shortest_paths_in_deep_graph(spark):
    edges_df = spark.createDataFrame(
        [(n, n + 1) for n in range(40)] + [(2, 30), (2, 30)], "parent int, child int"
    )
    reachable_df = find_reachable_nodes(
        spark.createDataFrame([(0,), (38,), (99,)], "root int"), edges_df
    )
    first_root_rows = [
        (0, node, node if node < 30 else node - 27) for node in range(41)
    ]
    assert collect_rows(reachable_df) == [
        *first_root_rows,
        (38, 38, 0),
        (38, 39, 1),
        (38, 40, 2),
        (99, 99, 0),
    ]


def test_weekly_leads_use_calendar_week_offsets(spark):
    weeks = fridays("2026-01-02", 9)
    values = {weeks[2]: 1, weeks[3]: 2, weeks[8]: 3}
    df = spark.createDataFrame(
        [(1, *item) for item in values.items()], "key int, week date, v int"
    )
    leads = [
        (1, week, *(values.get(week + timedelta(weeks=n)) for n in range(3)))
        for week in weeks
    ]
    assert collect_rows(build_weekly_leads(df, "key", "week", "v", 2)) == [
        row for row in leads if any(row[2:])
    ]


@pytest.mark.parametrize("alpha", [0.2, 0.99])
def test_exponential_mean_matches_recurrence_on_long_series(spark, alpha):
    values = np.random.default_rng(3).normal(3, 50, 5000).tolist()
    expected = values[:1]
    for value in values[1:]:
        expected.append(alpha * value + (1 - alpha) * expected[-1])
    df = spark.createDataFrame(
        [(1, *row) for row in enumerate(values)], "key int, place int, v double"
    )
    smoothed = collect_rows(
        with_exponential_mean(df, "key", "place", "v", alpha), "place", "smoothed"
    )
    assert [value for _, value in smoothed] == pytest.approx(expected, rel=1e-9)


def test_trailing_correlation_ignores_expired_outliers_and_is_null_for_constant_windows(
    spark,
):
    rng = Random(4)
    samples = [
        (
            1,
            week,
            rng.randrange(200),
            0.1 if 60 <= i < 90 else 1e12 if i == 20 else rng.random() / 1000,
        )
        for i, week in enumerate(fridays("1969-01-03", 150))
        if rng.random() < 0.8 or i == 20
    ]
    expected = []
    for _, week, *_ in samples:
        xs, ys = zip(
            *(
                (x, y)
                for _, sample_week, x, y in samples
                if 0 <= (week - sample_week).days < 70
            ),
            strict=True,
        )
        has_variance = len(set(xs)) > 1 and len(set(ys)) > 1
        expected.append(
            (
                week,
                len(xs),
                (
                    pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-12)
                    if has_variance
                    else None
                ),
            )
        )
    df = spark.createDataFrame(samples, "key int, week date, x int, y double")
    correlation_df = with_trailing_correlation(df, "key", "week", "x", "y", days=70)
    assert collect_rows(correlation_df, "week", "pairs", "correlation") == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("most_words", "most_others"), [(joins.MOST_FILTER_WORDS, 400), (1, 18_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, no_broadcast, monkeypatch, most_words, most_others
):
    monkeypatch.setattr(joins, "MOST_FILTER_WORDS", most_words)
    expected_ids = set(range(-10_000, 10_000, 10))
    filtered_df = joins.apply_bloom_filter(
        spark.range(-10_000, 10_000),
        spark.range(-10_000, 10_000, 10),
        "id",
        len(expected_ids),
    )
    actual_ids = [id_ for (id_,) in collect_rows(filtered_df)]
    assert (
        expected_ids <= set(actual_ids)
        and len(set(actual_ids)) == len(actual_ids) <= len(expected_ids) + most_others
    )
