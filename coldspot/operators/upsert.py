"""Upsert with change detection: insert new keys, update changed rows, and never delete."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    greatest,
    lit,
    raise_error,
    struct,
    trunc,
    when,
)

from coldspot.operators.constraints import has_null_key
from coldspot.operators.sets import union_by_name
from coldspot.tables import Table

OUTCOMES = INSERTED, UPDATED, UNCHANGED, UNTOUCHED = (
    "inserted",
    "updated",
    "unchanged",
    "untouched",
)

# Takes the stored and incoming non-key columns as structs and returns whether to update the stored row.
UpdateCondition = Callable[[Column, Column], Column]


def differs(stored: Column, incoming: Column) -> Column:
    return ~stored.eqNullSafe(incoming)


def is_change() -> Column:
    return col("outcome").isin(INSERTED, UPDATED)


def merge(
    table: Table,
    stored: DataFrame,
    incoming: DataFrame,
    should_update: UpdateCondition = differs,
) -> DataFrame:
    """Return the result of upserting into a date-keyed table, with one row per key from either side.

    The key and value columns are followed by any extra columns from either side, the row's ``outcome``, and its
    previous values in the ``stored`` struct. As with a primary key constraint, evaluating the result fails if
    either side has a null or duplicate key.
    """
    extra_cols = [
        name
        for name in (*incoming.columns, *stored.columns)
        if name not in table.columns
    ]
    before, after = col("stored"), col("incoming")
    error_message = concat(
        lit(f"null or repeated key in {table.name}: "),
        struct(*table.key).cast("string"),
    )
    outcome = (
        when((col("copies") > 1) | has_null_key(table), raise_error(error_message))
        .when(after.isNull(), UNTOUCHED)
        .when(before.isNull(), INSERTED)
        .when(should_update(before, after), UPDATED)
        .otherwise(UNCHANGED)
    )
    classified = _full_outer_join_via_union(
        table, stored, incoming, extra_cols
    ).withColumn("outcome", outcome)
    merged_cols = (
        when(is_change(), after[name]).otherwise(before[name]).alias(name)
        for name in table.values
    )
    return classified.select(*table.key, *merged_cols, *extra_cols, "outcome", "stored")


def _full_outer_join_via_union(
    table: Table, stored: DataFrame, incoming: DataFrame, extra_cols: list[str]
) -> DataFrame:
    """Compute the full outer join of both sides by aggregating their union.

    Unlike a join, an aggregation can reuse range partitioning. That produces balanced partitions that each cover
    a few months and adjacent keys, so the same shuffle also determines the table's file layout.
    """
    is_incoming = col("_is_new")

    def aggregate_side(condition: Column) -> Column:
        values = (
            F.max(when(condition, col(name))).alias(name) for name in table.values
        )
        return when(count_if(condition) > 0, struct(*values))

    unioned = union_by_name(
        [
            stored.withColumn("_is_new", lit(False)),
            incoming.withColumn("_is_new", lit(True)),
        ]
    )
    partition_cols = [
        "_month",
        *(name for name in table.key if name != table.dated_by),
        table.dated_by,
    ]
    partitioned = unioned.withColumn(
        "_month", trunc(table.dated_by, "month")
    ).repartitionByRange(*partition_cols)
    return partitioned.groupBy(*partition_cols).agg(
        aggregate_side(~is_incoming).alias("stored"),
        aggregate_side(is_incoming).alias("incoming"),
        greatest(count_if(is_incoming), count_if(~is_incoming)).alias("copies"),
        *(F.max(name).alias(name) for name in extra_cols),
    )
