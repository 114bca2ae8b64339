"""Price levels, trends and movements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    row_number,
    stddev_samp,
    struct,
    year,
)

from coldspot.functions.dates import week_end
from coldspot.functions.decimals import weekly_mean
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.joins import lookup_join
from coldspot.operators.timeseries import date_window, with_exponential_mean
from coldspot.runtime import checkpoint
from coldspot.sources.star import REGION_WEEK_KEY, Star
from coldspot.tables import DEGREE_DAYS, DIFFERENCE, GAS_PRICE, MEASURE

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of each yearly percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Prices below this limit have at most 15 digits and round-trip through a double without precision loss.
MAX_EXACT_AS_DOUBLE = 10**9


def weekly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices to the Friday-ending weeks used by storage and degree days.

    Returns one row per price region and week with a price. Weekend prices belong to the following Friday. Zero
    and negative prices are valid.
    """
    weekly_prices = Star.load(spark, data_dir).price_weeks("price_region")
    metric_columns = (
        "days",
        "mean_price",
        "low_price",
        "high_price",
        "first_price",
        "last_price",
    )
    return weekly_prices.select("price_region", "week_end", *metric_columns)


def smoothed_weekly_price(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing to each weekly price series and add a one-step-ahead forecast.

    The current week has weight ``alpha``, and its ``forecast`` is the previous row's smoothed price. Weeks without
    a price have no row and cause no decay.
    """
    weekly_prices = Star.load(spark, data_dir).price_weeks("price_region")
    weekly_means = weekly_prices.select(
        "price_region", "week_end", col("price").alias("mean_price")
    )
    smoothed = with_exponential_mean(
        weekly_means, "price_region", "week_end", "mean_price", alpha
    )
    forecast = lag("smoothed").over(
        Window.partitionBy("price_region").orderBy("week_end")
    )
    return smoothed.select(
        *weekly_means.columns, forecast.alias("forecast"), "smoothed"
    )


def price_volatility(
    spark: SparkSession, data_dir: str, *, returns: int = 21
) -> DataFrame:
    """Compute daily log returns and their rolling standard deviation, by default over one trading month.

    Only positive prices are used, and each return is relative to the previous such price regardless of the gap.
    Days without a full window of ``returns`` values are omitted. Volatility is not annualised.
    """
    prices = (
        Star.load(spark, data_dir)
        .readings(GAS_PRICE, "price_region")
        .filter("gas_price > 0")
    )
    region_window = date_window("date", "price_region")
    # Integer millionths are exact as doubles, so equal ratios give identical returns and exactly zero volatility.
    millionths = (col("gas_price") * 1_000_000).cast("bigint")
    log_return = log(col("millionths") / lag("millionths").over(region_window))
    daily_returns = prices.withColumn("millionths", millionths).withColumns(
        {"log_return": log_return, "place": row_number().over(region_window)}
    )
    volatility = stddev_samp("log_return").over(
        region_window.rowsBetween(1 - returns, 0)
    )
    with_volatility = daily_returns.withColumn("volatility", volatility).filter(
        col("place") > returns
    )
    return with_volatility.select("price_region", "date", "log_return", "volatility")


def largest_price_moves(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List each price series' largest day-to-day moves, with the coldest region of its market that week.

    The ``top`` moves are ranked by absolute size, with ties broken by earliest date. A market consists of the price
    region and the regions that use it as their benchmark. Ties for coldest region are broken by lowest region key.
    """
    star = Star.load(spark, data_dir)
    region_window = date_window("date", "price_region")
    moves = star.readings(GAS_PRICE, "price_region").withColumns(
        {
            "previous_date": lag("date").over(region_window),
            "move": col("gas_price") - lag("gas_price").over(region_window),
        }
    )
    rank_window = Window.partitionBy("price_region").orderBy(
        F.abs("move").desc(), "date"
    )
    ranked = moves.filter("move is not null").withColumn(
        "move_rank", row_number().over(rank_window)
    )
    top_moves = checkpoint(
        ranked.filter(col("move_rank") <= top).withColumn("week_end", week_end("date"))
    )

    market_week_key = ["price_region", "week_end"]
    markets = star.regions().withColumn(
        "price_region", explode(array("region_key", "benchmark_key"))
    )
    region_weeks = lookup_join(
        markets,
        top_moves.select(market_week_key),
        ["price_region"],
        salt_by="region_key",
    )
    demand = (
        region_weeks.select(*market_week_key, "region_key")
        .hint("shuffle_hash")
        .join(star.fridays(DEGREE_DAYS), REGION_WEEK_KEY)
    )
    coldest = deduplicate_keep_last(
        demand, market_week_key, ["degree_days", bitwise_not("region_key")]
    )
    return top_moves.join(
        coldest.withColumnRenamed("region_key", "coldest_region"),
        market_week_key,
        "left",
    ).select(
        "price_region",
        "move_rank",
        "date",
        "previous_date",
        "gas_price",
        "move",
        "coldest_region",
        "degree_days",
    )


def regional_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's weekly basis (regional price minus benchmark price), joined with its degree days.

    The other analyses use the benchmark as the region's price; this shows when it is a poor proxy.
    """
    star = Star.load(spark, data_dir)
    benchmark_prices = star.readings(GAS_PRICE, "benchmark_key").withColumnRenamed(
        "gas_price", "benchmark_price"
    )
    joined = star.join_by_benchmark(star.readings(GAS_PRICE), benchmark_prices, "date")
    daily_basis = joined.withColumn("basis", col("gas_price") - col("benchmark_price"))
    widest_basis = F.min(struct(-F.abs("basis"), "date", "basis"))
    weekly_basis = daily_basis.groupBy(
        "region_key", week_end("date").alias("week_end")
    ).agg(
        count("*").cast("int").alias("days"),
        weekly_mean(F.sum("basis"), count("*"), DIFFERENCE).alias("mean_basis"),
        widest_basis["basis"].alias("widest_basis"),
        widest_basis["date"].alias("widest_date"),
    )
    return weekly_basis.join(star.fridays(DEGREE_DAYS), REGION_WEEK_KEY, "left")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price percentiles across all regions using mergeable sketches, avoiding a full sort.

    Every estimate is an observed price. The sketches store doubles, so estimates large enough to lose precision
    are joined back to the original prices. Data skipping normally eliminates the scan for such large values.
    """
    readings = Star.load(spark, data_dir).readings(GAS_PRICE)
    prices = readings.withColumns(
        {"year": year("date"), "estimate": col("gas_price").cast("double")}
    )
    estimates = percentile_approx(
        "estimate", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    yearly_stats = prices.groupBy("year").agg(
        count("*").alias("prices"), estimates.alias("estimates")
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    quantiles = yearly_stats.select(
        "year", "prices", explode(percentile_map).alias("percentile", "estimate")
    )
    large_prices = prices.filter(
        ~col("gas_price").between(-MAX_EXACT_AS_DOUBLE, MAX_EXACT_AS_DOUBLE)
    )
    exact_prices = large_prices.groupBy("year", "estimate").agg(
        F.min("gas_price").alias("original")
    )
    price = coalesce("original", col("estimate").try_cast(MEASURE)).alias("price")
    joined = quantiles.join(exact_prices, ["year", "estimate"], "left")
    return joined.select("year", "percentile", "prices", price)
