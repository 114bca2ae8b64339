"""Provider revision audits: latest values, version history and late-arriving revisions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    lead,
    lit,
    size,
    struct,
    when,
)

from coldspot.functions.dates import week_end
from coldspot.operators.crowding import route_skewed_keys
from coldspot.operators.timeseries import explode_weeks, date_window
from coldspot.operators.versions import build_version_history
from coldspot.settings import CALENDAR_START, FEED_SOURCES, FEEDS, RUN_DATE
from coldspot.sources.observations import (
    OBSERVATION_KEY,
    PUBLICATION_ORDER,
    feed_setting,
    has_period_and_value,
    publication_struct,
    published_on,
)
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import OBSERVATIONS, SERIES_CATALOG


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest publication for each series and period.

    Its value may be null, so ``last_known_value`` holds the latest non-null value. Distinct ids are counted
    with ``collect_set`` to avoid a shuffle; only skewed keys need a full distinct count.
    """
    latest = F.max(publication_struct())
    latest_non_null = F.max(when(col("value").isNotNull(), publication_struct()))

    def aggregate_latest(records: DataFrame, distinct_id_count: Column) -> DataFrame:
        return records.groupBy(*OBSERVATION_KEY).agg(
            *(latest[name].alias(name) for name in ("obs_id", "published_at", "value")),
            latest_non_null["value"].alias("last_known_value"),
            distinct_id_count.cast("bigint").alias("records"),
        )

    return route_skewed_keys(
        Warehouse(spark, data_dir).read(OBSERVATIONS).filter(col("period").isNotNull()),
        OBSERVATION_KEY,
        ordinary=lambda records: aggregate_latest(records, size(collect_set("obs_id"))),
        crowded=lambda records: aggregate_latest(records, count_distinct("obs_id")),
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history that an upsert would overwrite: each period's values with their validity intervals.

    Republishing the same value extends a version, while reverting to an earlier value starts a new one. The current
    version has a null ``valid_to``.
    """
    records = (
        Warehouse(spark, data_dir).read(OBSERVATIONS).filter(col("period").isNotNull())
    )
    return build_version_history(records, OBSERVATION_KEY, *PUBLICATION_ORDER)


def point_in_time_values(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each series' latest known value as of every Friday, for backtesting without look-ahead bias.

    Records are first reduced to the latest one that becomes available on each Friday. A running maximum over
    those few rows is then forward-filled until the next update, which avoids joining Fridays to records.
    """
    records = (
        Warehouse(spark, data_dir)
        .read(OBSERVATIONS)
        .filter(has_period_and_value() & (col("period") <= run_date))
    )
    known_from = week_end(greatest("period", published_on(), lit(CALENDAR_START)))
    known_records = records.withColumn("known_from", known_from).filter(
        col("known_from") <= run_date
    )
    latest = F.max(struct("period", *PUBLICATION_ORDER, "value"))
    weekly_updates = known_records.groupBy("series_id", "known_from").agg(
        latest.alias("best")
    )
    series_window = date_window("known_from", "series_id")
    known_until = coalesce(
        date_sub(lead("known_from").over(series_window), 7), lit(run_date)
    )
    intervals = weekly_updates.withColumns(
        {"best": F.max("best").over(series_window), "known_until": known_until}
    )
    age_days = datediff("friday", "best.period").alias("age_days")
    snapshots = intervals.withColumn(
        "friday", explode_weeks("known_from", "known_until")
    )
    return snapshots.select(
        "series_id", "friday", "best.period", "best.value", age_days
    )


def lookback_missed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that arrived or changed outside the fetch lookback window and therefore need a backfill.

    ``seen_value`` is the last value visible to a daily fetch, or null if the first publication was already too late.
    All feeds' lookbacks are evaluated in one aggregation, so only the few late data points are joined to the catalog.
    """
    warehouse = Warehouse(spark, data_dir)
    lag_days = datediff(published_on(), "period")
    by_key = (
        warehouse.read(OBSERVATIONS)
        .filter(has_period_and_value())
        .groupBy(*OBSERVATION_KEY)
    )
    data_points = by_key.agg(
        *(
            F.max(when(lag_days <= feed.lookback_days, publication_struct()))[
                "value"
            ].alias(feed.source)
            for feed in FEEDS
        ),
        F.max(publication_struct())["value"].alias("final_value"),
        F.max(lag_days).alias("age"),
    )
    late_candidates = data_points.filter(
        col("age") > min(feed.lookback_days for feed in FEEDS)
    )
    with_days_late = late_candidates.join(
        warehouse.read(SERIES_CATALOG), "series_id"
    ).select(
        *OBSERVATION_KEY,
        "source",
        feed_setting(lambda feed: col(feed.source)).alias("seen_value"),
        "final_value",
        (col("age") - feed_setting(lambda feed: feed.lookback_days)).alias("days_late"),
    )
    return with_days_late.filter(
        (col("days_late") > 0) & ~col("seen_value").eqNullSafe(col("final_value"))
    )


def revision_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's data points by the number of days from their period to their final revision.

    ``settled_share`` is the cumulative share of final values captured by a lookback of that many days, which shows
    whether the feed's current lookback is long enough.
    """
    warehouse = Warehouse(spark, data_dir)
    versions = build_version_history(
        warehouse.read(OBSERVATIONS).filter(has_period_and_value()),
        OBSERVATION_KEY,
        *PUBLICATION_ORDER,
    )
    days_to_settle = greatest(
        datediff(col("valid_from").cast("date"), "period"), lit(0)
    )
    series_counts = (
        versions.filter("valid_to is null")
        .groupBy("series_id", days_to_settle.alias("days_to_settle"))
        .count()
    )
    feed_series_counts = series_counts.join(
        warehouse.read(SERIES_CATALOG), "series_id"
    ).filter(col("source").isin(*FEED_SOURCES))
    lag_counts = feed_series_counts.groupBy("source", "days_to_settle").agg(
        F.sum("count").alias("figures")
    )
    source_window = Window.partitionBy("source")
    return lag_counts.withColumns(
        {
            "settled_share": F.sum("figures").over(
                source_window.orderBy("days_to_settle")
            )
            / F.sum("figures").over(source_window),
            "within_lookback": col("days_to_settle")
            <= feed_setting(lambda feed: feed.lookback_days),
        }
    )
