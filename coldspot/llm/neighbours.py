"""Sort signatures so that similar sets are adjacent, then split the sorted entries into small leaves."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_SIZE = 32
# A path encodes the signature after its region prefix, using a few bits of each subsequent MinHash value.
DIGIT_BITS = 4
PATH_DIGITS = 64 // DIGIT_BITS


def find_neighbours(entries: DataFrame) -> DataFrame:
    """Return the entries that may share a region with another entry, each assigned to a ``leaf``.

    Expects the columns ``region``, ``path``, ``id`` and ``size``. Entries are range-partitioned and sorted by region
    and path, so a large region spreads across many tasks. Each region is split only until its leaves have about
    ``LEAF_SIZE`` entries. A leaf is identified by its smallest id, and entries with a null path get a null leaf.
    """
    sort_keys = "region", "path", xxhash64("region", "id")
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_entries.mapInArrow(
        _assign_leaves, "region long, id long, size long, leaf long"
    )


def common_prefix_lengths(regions: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the number of leading path digits each entry shares with the next, or -1 if their regions differ."""
    diff_bits = (paths[1:] ^ paths[:-1]).view(np.uint64)
    digit_values = np.uint64(1) << np.arange(0, 64, DIGIT_BITS, dtype=np.uint64)
    return np.where(
        regions[1:] == regions[:-1],
        PATH_DIGITS - np.searchsorted(digit_values, diff_bits, "right"),
        -1,
    )


def leaf_starts(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return the start index of each leaf, given the longest common prefix (LCP) lengths of adjacent entries.

    A node that is still too large at maximum depth is split into fixed-size chunks. A singleton leaf is merged
    with the neighbour that shares the longest prefix with it.
    """
    prev_lcp = np.r_[-1, prefix_lengths]
    next_lcp = np.r_[prefix_lengths, -1]
    is_start = prev_lcp < 0
    for depth in range(PATH_DIGITS):
        node_ids = np.cumsum(is_start) - 1
        is_start |= (np.bincount(node_ids)[node_ids] > LEAF_SIZE) & (prev_lcp == depth)
    indices = np.arange(len(is_start))
    is_start = (indices - np.maximum.accumulate(indices * is_start)) % LEAF_SIZE == 0
    singletons = np.flatnonzero(
        is_start & np.r_[is_start[1:], True] & (np.maximum(prev_lcp, next_lcp) >= 0)
    )
    is_start[singletons + (next_lcp[singletons] > prev_lcp[singletons])] = False
    return np.flatnonzero(is_start)


def _assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        regions = batch["region"].to_numpy()
        # Always keep the first and last entries, since their regions may continue in another batch.
        same_region = np.r_[True, regions[1:] == regions[:-1], True]
        candidates = batch.filter(same_region[:-1] | same_region[1:])
        starts = leaf_starts(
            common_prefix_lengths(
                candidates["region"].to_numpy(),
                candidates["path"].fill_null(0).to_numpy(),
            )
        )
        leaf_ids = np.repeat(
            np.minimum.reduceat(candidates["id"].to_numpy(), starts),
            np.diff(starts, append=len(candidates)),
        )
        has_no_path = candidates["path"].is_null().to_numpy(zero_copy_only=False)
        yield candidates.select(["region", "id", "size"]).append_column(
            "leaf", pa.array(leaf_ids, mask=has_no_path)
        )
