"""Pairwise comparison within arbitrarily large groups, in bounded-size tiles and without materialising the pairs."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least

from coldspot.llm.batches import group_bounds, rebatch_by_group
from coldspot.llm.stages import join_key_totals
from coldspot.runtime import register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

# Takes the two blocks of a tile (the same object when a block is compared with itself) and returns result columns.
CompareFn = Callable[[pa.RecordBatch, pa.RecordBatch], dict[str, np.ndarray]]

_TILE_KEYS = ("group", "left_block", "right_block")


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: CompareFn,
    schema: str,
    capacity: int,
) -> DataFrame:
    """Compare each ``active`` member of a ``group`` with every other member of that group exactly once.

    Members have a ``weight`` and an ``id``, the join key to ``payloads``. A group's active and inactive members are
    hashed into separate blocks with a total weight of about ``capacity``. Each pair of blocks with at least one
    active block forms a tile. This splits a large group across many tasks, and payloads are only shuffled once the
    tiles have been assigned.
    """

    def block_count_sql(predicate: str) -> str:
        return f"least(count_if({predicate}), ceil(sum(if({predicate}, weight, 0)) / {capacity}))"

    totals = members.groupBy("group").agg(
        count("*").alias("count"),
        expr(block_count_sql("active")).alias("active_blocks"),
        expr(block_count_sql("not active")).alias("other_blocks"),
    )
    with_totals = join_key_totals(
        members, totals.filter("count > 1 and active_blocks > 0"), "group", salt_by="id"
    )
    block_sql = "if(active, pmod(xxhash64(id), active_blocks), active_blocks + pmod(xxhash64(id), other_blocks))"
    partner_sql = (
        "explode(sequence(0, active_blocks + if(active, other_blocks, 0) - 1))"
    )
    exploded = with_totals.withColumn("block", expr(block_sql)).withColumn(
        "partner", expr(partner_sql)
    )
    tile_cols = least("block", "partner").alias("left_block"), greatest(
        "block", "partner"
    ).alias("right_block")
    joined = exploded.select("group", "id", "block", *tile_cols).join(
        payloads.hint("merge"), "id"
    )
    # A tile's size in bytes does not reflect its compute cost, so AQE must not coalesce these partitions.
    tiles = joined.repartition(
        shuffle_partitions(members.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "block")
    return tiles.mapInArrow(partial(_compare_tiles, compare), schema)


def _compare_tiles(
    compare: CompareFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        block, left_block, right_block = (
            batch[name].to_numpy() for name in ("block", *_TILE_KEYS[1:])
        )
        results = []
        for start, end in pairwise(group_bounds(batch, _TILE_KEYS)):
            split = start + np.count_nonzero(block[start:end] == left_block[start])
            left = batch[start:split]
            right = (
                left if left_block[start] == right_block[start] else batch[split:end]
            )
            if len(left) and len(right):
                results.append(compare(left, right))
        if results:
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )
