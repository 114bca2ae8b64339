"""Exact daily counts for a stream in which duplicates can arrive arbitrarily late.

Deduplicating in the state store would keep a row for every record ever seen and shuffle all of its duplicates to
a single task. Instead, each record sets one bit in a bitmap covering 64 consecutive IDs. Setting a bit is
idempotent, so duplicates collapse before the shuffle and batches are safe to replay.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    datediff,
    lit,
    pmod,
    shiftright,
    when,
)

from coldspot.runtime import checkpoint, run_concurrently
from coldspot.settings import PRICE_FEED
from coldspot.sources.observations import (
    feed_setting,
    has_period_and_value,
    published_on,
    with_source,
)
from coldspot.sources.warehouse import Warehouse
from coldspot.streaming.runner import Stream, checkpoint_with_dates
from coldspot.tables import OBSERVATIONS, Table

DAY_KEY = ("source", "published_on")
COUNT_COLUMNS = ("records", "blanks", "beyond_lookback")

DELIVERY_COUNTS = Table(
    "live_delivery_counts",
    dict(
        source="string",
        published_on="date",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
        newest_period="date",
    ),
    key=DAY_KEY,
    dated_by="published_on",
)
# Same columns as DELIVERY_COUNTS, per ID block, but each count column is a bitmap with one bit per record.
DELIVERY_BITMAPS = Table(
    "live_delivery_marks",
    dict(DELIVERY_COUNTS.columns, id_block="bigint"),
    key=(*DAY_KEY, "id_block"),
    dated_by="published_on",
)


def stream_delivery_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count delivered records, blank records and records older than the lookback window, per feed and day.

    Duplicate deliveries of a record are counted once, no matter how far apart they arrive.
    """
    stream = Stream(
        Warehouse(spark, data_dir, output_dir),
        "delivery_counts",
        files_per_batch,
        interval,
    )
    sink = stream.warehouse.outputs()

    def write_batch(batch_df: DataFrame) -> None:
        new_bitmaps_df, days = checkpoint_with_dates(
            DELIVERY_BITMAPS, _merge_bitmaps(batch_df)
        )
        bitmaps_df = checkpoint(
            _merge_bitmaps(
                new_bitmaps_df.unionByName(sink.read_days(DELIVERY_BITMAPS, days))
            )
        )
        upserts = partial(sink.upsert, DELIVERY_BITMAPS, bitmaps_df), partial(
            sink.upsert, DELIVERY_COUNTS, _count_deliveries(bitmaps_df)
        )
        run_concurrently(spark, *upserts)

    stream.run(
        _to_bitmaps(with_source(stream.warehouse, stream.read_table(OBSERVATIONS))),
        write_batch,
    )
    return sink.read_or_empty(DELIVERY_COUNTS)


def _to_bitmaps(records_df: DataFrame) -> DataFrame:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("obs_id", lit(64)).cast("int")
    )
    lookback_days = coalesce(
        feed_setting(lambda feed: feed.lookback_days), lit(PRICE_FEED.lookback_days)
    )
    return records_df.select(
        "source",
        published_on().alias("published_on"),
        shiftright("obs_id", 6).alias("id_block"),
        bit_mask.alias("records"),
        when(has_period_and_value(), 0).otherwise(bit_mask).alias("blanks"),
        when(datediff(published_on(), "period") > lookback_days, bit_mask)
        .otherwise(0)
        .alias("beyond_lookback"),
        col("period").alias("newest_period"),
    )


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    bitmap_exprs = (bit_or(name).alias(name) for name in COUNT_COLUMNS)
    return bitmaps_df.groupBy(*DAY_KEY, "id_block").agg(
        *bitmap_exprs, F.max("newest_period").alias("newest_period")
    )


def _count_deliveries(bitmaps_df: DataFrame) -> DataFrame:
    count_exprs = (F.sum(bit_count(name)).alias(name) for name in COUNT_COLUMNS)
    return (
        _merge_bitmaps(bitmaps_df)
        .groupBy(*DAY_KEY)
        .agg(*count_exprs, F.max("newest_period").alias("newest_period"))
    )
