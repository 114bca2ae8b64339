"""Analysis views of the star schema: facts with null measures removed, aligned to weeks ending on Friday.

Each fact has one row per region and date, so the calendar bounds the size of any per-region window or group.
Any number of regions can share a benchmark, so benchmark prices are added with a skew-aware join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from coldspot.functions.dates import is_friday, week_end
from coldspot.functions.decimals import weekly_mean
from coldspot.operators.dimensions import build_date_dimension
from coldspot.operators.joins import is_small_on_disk, lookup_join, join_with_partitions
from coldspot.operators.sets import union_by_name
from coldspot.operators.timeseries import value_at_day_offset, date_window
from coldspot.runtime import estimated_bytes, shuffle_partitions
from coldspot.settings import Calendar
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import (
    DEGREE_DAYS,
    DIM_DATE,
    DIM_REGION,
    FACTS,
    GAS_PRICE,
    GAS_STORAGE,
    Fact,
)

# Divisible by every day count from 1 to 7, so a weekly mean scaled by this factor is an exact decimal.
MEAN_SCALE = 420
REGION_WEEK_KEY = ["region_key", "week_end"]
# A task buffers its rows once per aggregation and sort in its stage, which AQE does not account for.
FACT_ROWS_PER_TASK = 500_000
# Skip the row count for facts smaller than this on disk.
COUNTED_FROM_BYTES = 2 << 20


@dataclass(frozen=True)
class Star:
    """Views of a warehouse's fact tables, optionally filtered to ``years`` or to dates on or after ``since``."""

    warehouse: Warehouse
    years: frozenset[int] | None = None
    since: date | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(Warehouse(spark, data_dir))

    def tables(self, run_date: date) -> dict[str, DataFrame]:
        """Return all five tables by name, building the date dimension from ``run_date`` if none is stored."""
        warehouse = self.warehouse
        calendar = Calendar.of_run(run_date)
        dim_date_df = (
            warehouse.read(DIM_DATE)
            if warehouse.has(DIM_DATE)
            else build_date_dimension(warehouse.spark, calendar)
        )
        fact_dfs = {fact.name: self._read(fact) for fact in FACTS}
        return {DIM_DATE.name: dim_date_df, DIM_REGION.name: self.regions(), **fact_dfs}

    def regions(self) -> DataFrame:
        return self.warehouse.read(DIM_REGION)

    def benchmarks(self) -> DataFrame:
        """Return ``region_key`` and ``benchmark_key`` for regions that have a benchmark."""
        return self.regions().select("region_key", "benchmark_key").dropna()

    def facts(self, *facts: Fact) -> DataFrame:
        """Union the given facts into a common schema of ``source``, ``region_key``, ``date`` and ``value``."""
        return union_by_name(fact.to_common(self._read(fact)) for fact in facts)

    def readings(self, fact: Fact, key: str = "region_key") -> DataFrame:
        """Return fact rows with a non-null measure, aliasing the region column to ``key``."""
        readings_df = self._read(fact).filter(col(fact.measure).isNotNull())
        return readings_df.select(col(fact.region).alias(key), "date", fact.measure)

    def fridays(self, fact: Fact) -> DataFrame:
        """Return the Friday readings of a weekly fact, with ``date`` renamed to ``week_end``."""
        return (
            self.readings(fact)
            .filter(is_friday("date"))
            .withColumnRenamed("date", "week_end")
        )

    def price_weeks(self, key: str = "benchmark_key") -> DataFrame:
        """Aggregate daily prices by price region (aliased to ``key``) and ``week_end``.

        ``mean_price`` is rounded for display. ``price`` and ``price_change`` are unrounded doubles derived
        from the exact ``scaled_price``, so equal means and equal changes compare equal. Spark prunes any
        columns the caller does not use.
        """
        day_count = count("*").cast("int")
        price_sum = F.sum("gas_price")
        daily_df = self.readings(GAS_PRICE, key)
        if num_partitions := self._more_tasks([GAS_PRICE]):
            daily_df = daily_df.repartition(num_partitions, key)
        by_week = daily_df.groupBy(key, week_end("date").alias("week_end"))
        weekly_df = by_week.agg(
            day_count.alias("days"),
            weekly_mean(price_sum, day_count).alias("mean_price"),
            F.min("gas_price").alias("low_price"),
            F.max("gas_price").alias("high_price"),
            min_by("gas_price", "date").alias("first_price"),
            max_by("gas_price", "date").alias("last_price"),
            (price_sum * (MEAN_SCALE / day_count).cast("int"))
            .cast("decimal(21,6)")
            .alias("scaled_price"),
        )
        scaled_price = col("scaled_price")
        scaled_change = scaled_price - value_at_day_offset(
            scaled_price, date_window("week_end", key), -7
        )
        return weekly_df.withColumns(
            {"price": _unscaled(scaled_price), "price_change": _unscaled(scaled_change)}
        )

    def join_by_benchmark(
        self,
        rows: DataFrame,
        metrics_df: DataFrame,
        period: str,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join rows keyed by region and ``period`` to their benchmark's metrics for the same period.

        Each (benchmark, period) key matches one row per region, so skew only arises with very many regions.
        """
        benchmarks_df = self.benchmarks()
        join_keys = ["benchmark_key", period]
        keyed_df = join_with_partitions(rows, benchmarks_df, ["region_key"], how, tasks)
        if is_small_on_disk(benchmarks_df):
            return join_with_partitions(keyed_df, metrics_df, join_keys, how, tasks)
        return lookup_join(
            keyed_df,
            metrics_df,
            join_keys,
            how,
            salt_by="region_key",
            counted_in=benchmarks_df,
            tasks=tasks,
        )

    def benchmark_weeks(self, *price_cols: str) -> DataFrame:
        """Select ``price_cols`` from ``price_weeks``, keyed by ``benchmark_key`` and ``week_end``."""
        return self.price_weeks().select("benchmark_key", "week_end", *price_cols)

    def with_prices(
        self, weeks: DataFrame, *price_cols: str, how: str = "inner"
    ) -> DataFrame:
        """Add the benchmark's ``price_cols`` to rows keyed by region and ``week_end``."""
        return self._join_prices(weeks, self.benchmark_weeks(*price_cols), how)

    def region_weeks(self, prices_df: DataFrame | None = None) -> DataFrame:
        """Return ``degree_days``, ``gas_total`` and ``draw`` per region and Friday. Any of them may be null.

        Weeks with degree days also get their benchmark's weekly prices from ``prices_df``, if given. The result is
        partitioned by region. A shuffle join would undo that, so prices too large to broadcast are joined first.
        """
        demand_df = self.fridays(DEGREE_DAYS)
        if prices_df is None:
            return self._with_storage(demand_df)
        if is_small_on_disk(prices_df):
            return self._join_prices(self._with_storage(demand_df), prices_df, "left")
        return self._with_storage(self._join_prices(demand_df, prices_df, "left"))

    def priced_weeks(self, *price_cols: str) -> DataFrame:
        """Return the region weeks where degree days and the benchmark's ``price_cols`` are all non-null."""
        return self.region_weeks(self.benchmark_weeks(*price_cols)).dropna(
            subset=["degree_days", *price_cols]
        )

    def samples(self, *price_cols: str) -> DataFrame:
        """Return samples for analysis: weeks with non-null degree days, ``draw`` (as a double) and ``price_cols``."""
        weekly_df = (
            self.priced_weeks(*price_cols) if price_cols else self.region_weeks()
        )
        return weekly_df.dropna(subset=["degree_days", "draw"]).withColumn(
            "draw", col("draw").cast("double")
        )

    def deal(self, rows: DataFrame, facts: Sequence[Fact], *keys: str) -> DataFrame:
        """Repartition rows by ``keys``, scaling the partition count with the size of their source ``facts``."""
        num_partitions = self._tasks(facts)
        if num_partitions is None:
            return rows.repartition(*keys)
        return rows.repartition(
            max(num_partitions, self.warehouse.spark.sparkContext.defaultParallelism),
            *keys,
        )

    def _tasks(self, facts: Sequence[Fact]) -> int | None:
        """Return the number of tasks needed for ``facts``, or None if they are too small to justify a row count."""
        facts_df = union_by_name(self._read(fact) for fact in facts)
        if estimated_bytes(facts_df) < COUNTED_FROM_BYTES:
            return None
        return math.ceil(facts_df.count() / FACT_ROWS_PER_TASK)

    def _more_tasks(self, facts: Sequence[Fact]) -> int | None:
        """Return the task count for ``facts`` if it exceeds the session's shuffle partition count, else None."""
        num_tasks = self._tasks(facts)
        return (
            num_tasks
            if num_tasks and num_tasks > shuffle_partitions(self.warehouse.spark)
            else None
        )

    def _join_prices(
        self, weeks: DataFrame, prices_df: DataFrame, how: str
    ) -> DataFrame:
        return self.join_by_benchmark(
            weeks,
            prices_df,
            "week_end",
            how,
            self._more_tasks([DEGREE_DAYS, GAS_PRICE]),
        )

    def _read(self, fact: Fact) -> DataFrame:
        df = self.warehouse.read(fact, self.years)
        return df.filter(col("date") >= self.since) if self.since else df

    def _with_storage(self, weeks: DataFrame) -> DataFrame:
        """Full outer join rows keyed by region and ``week_end`` with that Friday's ``gas_total`` and ``draw``.

        A single shuffle by region covers the join, the draw calculation and any later grouping or ranking by region.
        """
        combined_df = self.deal(
            union_by_name([weeks, self.fridays(GAS_STORAGE)]),
            [DEGREE_DAYS, GAS_STORAGE],
            "region_key",
        )
        agg_exprs = (
            F.max(name).alias(name)
            for name in combined_df.columns
            if name not in REGION_WEEK_KEY
        )
        return with_draw(
            combined_df.groupBy(*REGION_WEEK_KEY).agg(*agg_exprs), *REGION_WEEK_KEY
        )


def with_draw(storage_df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Add ``previous_total`` (the storage level exactly one week earlier) and ``draw`` (the decrease since then)."""
    lagged_df = storage_df.withColumn(
        "previous_total",
        value_at_day_offset("gas_total", date_window(date_col, key), -7),
    )
    return lagged_df.withColumn("draw", col("previous_total") - col("gas_total"))


def _unscaled(scaled: Column) -> Column:
    return scaled.cast("double") / MEAN_SCALE
