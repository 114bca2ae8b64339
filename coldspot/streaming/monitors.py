"""Live monitoring tables built from the stream of published records.

Spark's state store holds fixed-size state per key and emits only the keys updated in each micro-batch. Each
emitted row holds the full aggregate, so upserts are idempotent and a replayed batch is not double-counted.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, struct, when

from coldspot.functions.dates import is_friday, week_end
from coldspot.functions.decimals import weekly_mean
from coldspot.settings import FEED_SOURCES
from coldspot.sources.observations import (
    OBSERVATION_KEY,
    PUBLICATION_ORDER,
    has_period_and_value,
    filter_by_sources,
    publication_struct,
)
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse
from coldspot.streaming.runner import Stream, checkpoint_with_dates
from coldspot.tables import (
    DIFFERENCE,
    GAS_PRICE,
    GAS_STORAGE,
    MEASURE,
    OBSERVATIONS,
    TIMESTAMP,
    Table,
)

WEEKLY_PRICES = Table(
    "live_weekly_prices",
    dict(
        series_id="string",
        week_end="date",
        days="int",
        mean_price=MEASURE,
        high_price=MEASURE,
        last_price=MEASURE,
    ),
    key=("series_id", "week_end"),
    dated_by="week_end",
)
REVISION_ALERTS = Table(
    "live_revision_alerts",
    dict(
        series_id="string",
        period="date",
        first_value=MEASURE,
        latest_value=MEASURE,
        revision=DIFFERENCE,
        first_published_at=TIMESTAMP,
        latest_published_at=TIMESTAMP,
        active="boolean",
    ),
    key=OBSERVATION_KEY,
    dated_by="period",
)
WEEK_READINGS = Table(
    "live_week_readings",
    dict(
        source="string",
        region_key="bigint",
        week_end="date",
        period="date",
        value=MEASURE,
    ),
    key=("source", "region_key", "week_end"),
    dated_by="week_end",
)
ALIGNED_WEEKS = Table(
    "live_price_storage_weeks",
    dict(
        region_key="bigint",
        week_end="date",
        gas_total=MEASURE,
        price_date="date",
        gas_price=MEASURE,
    ),
    key=("region_key", "week_end"),
    dated_by="week_end",
)


def stream_weekly_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the weekly mean, high and last price of each series as prices and revisions arrive.

    The state for a week holds the latest record for each of its seven days, so a revision replaces the
    earlier price within a single aggregation.
    """
    stream = Stream(
        Warehouse(spark, data_dir, output_dir),
        "weekly_prices",
        files_per_batch,
        interval,
    )
    sink = stream.warehouse.outputs()
    days_to_week_end = datediff("week_end", "period")
    latest_prices = [
        F.max(when(days_to_week_end == offset, publication_struct()))["value"]
        for offset in range(7)
    ]
    day_count = sum(price.isNotNull().cast("int") for price in latest_prices)
    by_week = _read_source_records(stream, GAS_PRICE.source).groupBy(*WEEKLY_PRICES.key)
    weekly_df = by_week.agg(
        day_count.alias("days"),
        weekly_mean(
            sum(coalesce(price, lit(0)) for price in latest_prices), day_count
        ).alias("mean_price"),
        greatest(*latest_prices).alias("high_price"),
        coalesce(*latest_prices).alias("last_price"),
    )
    stream.run(weekly_df, lambda batch_df: sink.upsert(WEEKLY_PRICES, batch_df))
    return sink.read_or_empty(WEEKLY_PRICES)


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Maintain alerts for observations whose relative change since first publication exceeds ``tolerance``.

    If a later revision brings the value back within tolerance, ``active`` is set to false and the alert is
    excluded from the result. Observations that never raised an alert are not stored.
    """
    stream = Stream(
        Warehouse(spark, data_dir, output_dir),
        "revision_alerts",
        files_per_batch,
        interval,
    )
    sink = stream.warehouse.outputs()
    first = F.min(publication_struct())
    latest = F.max(publication_struct())
    by_observation = (
        stream.read_table(OBSERVATIONS)
        .filter(has_period_and_value())
        .groupBy(*OBSERVATION_KEY)
    )
    revisions_df = by_observation.agg(
        first["value"].alias("first_value"),
        latest["value"].alias("latest_value"),
        (latest["value"] - first["value"]).alias("revision"),
        first["published_at"].alias("first_published_at"),
        latest["published_at"].alias("latest_published_at"),
    )
    exceeds_tolerance = F.abs("revision") > F.abs("first_value") * lit(tolerance)

    def write_batch(batch_df: DataFrame) -> None:
        batch_df, days = checkpoint_with_dates(REVISION_ALERTS, batch_df)
        existing_alerts_df = sink.read_days(REVISION_ALERTS, days).select(
            *OBSERVATION_KEY, lit(True).alias("alerted")
        )
        updates_df = batch_df.join(
            existing_alerts_df, list(OBSERVATION_KEY), "left"
        ).filter("active or alerted")
        sink.upsert(REVISION_ALERTS, updates_df.drop("alerted"))

    stream.run(revisions_df.withColumn("active", exceeds_tolerance), write_batch)
    return sink.read_or_empty(REVISION_ALERTS).filter("active").drop("active")


def stream_price_storage_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each region's Friday storage level to its benchmark's last price of the week, updating on revisions.

    A stream-stream join cannot retract a row superseded by a revision. Instead, the latest weekly reading from
    each side is stored, and the join is recomputed for the regions and weeks affected by each micro-batch.
    """
    stream = Stream(
        Warehouse(spark, data_dir, output_dir),
        "price_storage_weeks",
        files_per_batch,
        interval,
    )
    sink = stream.warehouse.outputs()
    has_valid_period = (col("source") == GAS_PRICE.source) | is_friday("period")
    records_df = _read_source_records(stream, *FEED_SOURCES).filter(
        has_valid_period & col("region_key").isNotNull()
    )
    latest = F.max(struct("period", *PUBLICATION_ORDER, "value"))
    readings_df = records_df.groupBy(*WEEK_READINGS.key).agg(
        *(latest[name].alias(name) for name in WEEK_READINGS.values)
    )

    def write_batch(batch_df: DataFrame) -> None:
        batch_df, week_ends = checkpoint_with_dates(WEEK_READINGS, batch_df)
        sink.upsert(WEEK_READINGS, batch_df)
        sink.upsert(
            ALIGNED_WEEKS,
            _join_affected_weeks(
                Star(stream.warehouse),
                sink.read_days(WEEK_READINGS, week_ends),
                batch_df,
            ),
        )

    stream.run(readings_df, write_batch)
    return sink.read_or_empty(ALIGNED_WEEKS)


def _read_source_records(stream: Stream, *sources: str) -> DataFrame:
    """Read records from ``sources`` that have a period and value, adding ``source``, ``region_key`` and ``week_end``."""
    records_df = filter_by_sources(
        stream.warehouse,
        stream.read_table(OBSERVATIONS).filter(has_period_and_value()),
        *sources,
    )
    return records_df.withColumn("week_end", week_end("period"))


def _join_affected_weeks(
    star: Star, readings_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Recompute the storage-price join only for regions that were updated or whose benchmark was updated."""
    updated_regions_df = updates_df.select("region_key").distinct()
    dependent_regions_df = (
        star.benchmarks()
        .join(updated_regions_df.toDF("benchmark_key"), "benchmark_key", "left_semi")
        .select("region_key")
    )
    affected_df = readings_df.join(
        updated_regions_df.union(dependent_regions_df), "region_key", "left_semi"
    )
    storage_df = affected_df.filter(
        col("source") == GAS_STORAGE.source
    ).withColumnRenamed("value", "gas_total")
    prices_df = readings_df.filter(
        col("source") == GAS_PRICE.source
    ).withColumnsRenamed(
        {"region_key": "benchmark_key", "period": "price_date", "value": "gas_price"}
    )
    return ALIGNED_WEEKS.conform(
        star.join_by_benchmark(storage_df, prices_df.drop("source"), "week_end")
    )
