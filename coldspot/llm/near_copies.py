"""Near-duplicate document detection using an LSH forest over MinHash signatures."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldspot.llm.batches import split_batches_by_size
from coldspot.llm.corpus import pack_row, row_key, unpack_row
from coldspot.llm.neighbours import DIGIT_BITS, PATH_DIGITS
from coldspot.llm.shingles import Sets, to_list_array, band_keys
from coldspot.llm.similar_spans import (
    DESCENDED_ORDERS,
    SPAN_SCHEMA,
    Similarity,
    cluster_spans,
    select_keyed_texts,
)
from coldspot.llm.stages import repartition_if_small
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum common prefix length for two signatures to form a candidate pair.
MIN_DEPTH = 4


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), *, miss_rate: float = 1e-5
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Each tree in the forest sorts the corpus by a different rotation of the signature. Documents with the longest
    common prefixes are compared first, at a depth that grows with the size of their region. Unresolved candidates
    are then compared back up to ``MIN_DEPTH``. The tree count is chosen so that a pair exactly at the threshold is
    missed with probability below ``miss_rate``. Every match is verified with the exact Jaccard index, and
    ``component_id`` is the smallest id in the resulting connected component.

    A text shorter than a shingle counts as one shingle, and null or blank texts match nothing. Rows are matched by
    text, so duplicate rows get the same result. A row with a null id is matched normally but never supplies a
    component id. Other columns are ignored. Empty input returns an empty result.
    """
    return _cluster_documents(docs, similarity, miss_rate).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first_doc").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), *, miss_rate: float = 1e-5
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns, deduplicated by id and text."""
    dropped_keys = (
        _cluster_documents(docs, similarity, miss_rate)
        .filter("not kept")
        .select("key")
        .distinct()
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    deduplicated = deduplicate_keep_last(
        pack_row(docs, key=row_key()), ["key"], [tiebreaker]
    )
    return unpack_row(deduplicated.join(dropped_keys.hint("merge"), "key", "left_anti"))


def required_tree_count(threshold: float, miss_rate: float) -> int:
    if not 0 < miss_rate < 1:
        raise ValueError("miss_rate must lie between 0 and 1")
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**MIN_DEPTH)))
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, miss_rate: float
) -> DataFrame:
    texts = select_keyed_texts(docs)
    compute_signatures = partial(
        _minhash_documents,
        similarity.shingle_words,
        required_tree_count(similarity.threshold, miss_rate),
    )
    clustered = cluster_spans(
        texts,
        repartition_if_small(texts, "key").mapInArrow(compute_signatures, SPAN_SCHEMA),
        similarity,
    )
    return clustered.withColumn("kept", col("key.doc_id").eqNullSafe(col("first_doc")))


def _minhash_documents(
    shingle_words: int, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        shingle_sets = Sets.of_texts(batch["text"], shingle_words)
        signatures = shingle_sets.min_hashes(trees * MIN_DEPTH)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "start": np.zeros(len(batch), np.int64),
                "end": pc.binary_length(batch["text"]).cast(pa.int64()),
                "size": shingle_sets.sizes,
                "fingerprint": shingle_sets.fingerprints(),
                "regions": to_list_array(band_keys(signatures, MIN_DEPTH)),
                "paths": to_list_array(
                    _build_tree_paths(signatures, min(trees, DESCENDED_ORDERS))
                ),
            }
        )


def _build_tree_paths(signatures: np.ndarray, trees: int) -> np.ndarray:
    """Build each tree's path from the top bits of the MinHash values after the first ``MIN_DEPTH`` in its rotation."""
    digits = signatures >> (64 - DIGIT_BITS)
    path_offsets = (np.arange(trees) + 1) * MIN_DEPTH
    paths = np.zeros((len(signatures), trees), np.uint64)
    for depth in range(PATH_DIGITS):
        paths = paths << DIGIT_BITS | digits.take(
            path_offsets + depth, axis=1, mode="wrap"
        )
    return paths
