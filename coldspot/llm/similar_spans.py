"""Cluster near-duplicate text spans (documents or paragraphs) from their signatures.

Spans with identical shingle sets are deduplicated before comparison. Every edge is verified against the full sets,
which are built only for spans that share a region with another span.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    max_by,
    monotonically_increasing_id,
    struct,
)

from coldspot.llm.batches import split_batches_by_size
from coldspot.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
    with_component_minimum,
)
from coldspot.llm.corpus import row_key, text_or_empty
from coldspot.llm.crowds import split_large_groups
from coldspot.llm.neighbours import find_neighbours
from coldspot.llm.shingles import Sets
from coldspot.llm.stages import join_key_totals, store, checkpoint_with_summary
from coldspot.llm.tiles import compare_in_tiles
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
# A span is a byte range in the text identified by its key. It has one region (LSH bucket) per sort order, and for
# the first few orders a path that subdivides that region.
SPAN_SCHEMA = f"key {KEY_TYPE}, start long, end long, size long, fingerprint binary, regions array<long>, paths array<long>"
# Comparing within the leaves of this many orders connects nearly all similar spans. More would mostly recheck edges.
DESCENDED_ORDERS = 8

_BLOCK_SHINGLES = 1 << 18
_BLOCK_SPANS = 512


@dataclass(frozen=True)
class Similarity:
    """Match criteria for spans: Jaccard similarity >= ``threshold`` on shingles of ``shingle_words`` words."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )


def cluster_spans(
    texts: DataFrame, spans: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each span's ``key``, ``start``, ``end``, ``size`` and ``first_doc``, its cluster's smallest doc_id.

    The first pass compares spans within each leaf. The second resolves regions that still have multiple components.
    The largest component is already connected, so only members outside it are compared against their possible
    matches in the region. No match within a region is missed, regardless of the region's size.
    """
    spans = store(spans.withColumn("id", monotonically_increasing_id()))
    by_fingerprint = spans.filter("size > 0").groupBy("fingerprint")
    signature_aggs = (first(name).alias(name) for name in ("size", "regions", "paths"))
    signatures = by_fingerprint.agg(F.min("id").alias("id"), *signature_aggs)
    entries = signatures.select(
        inline(arrays_zip("regions", "paths")).alias("region", "path"), "id", "size"
    )
    neighbours = store(find_neighbours(entries))
    sets = store(
        _compute_shingle_sets(
            spans.join(neighbours.select("id").distinct(), "id", "left_semi"),
            texts,
            similarity,
        )
    )

    leaf_members = neighbours.filter("leaf is not null").selectExpr(
        "leaf as group", "id", "size", "true as active"
    )
    components = connected_components(
        _verify_candidate_pairs(store(leaf_members.distinct()), sets, similarity)
    )
    unresolved = split_large_groups(
        store(_find_unresolved_members(neighbours, components)),
        sets,
        similarity.threshold,
    )
    new_edges, n_new_edges = checkpoint_with_summary(
        _verify_candidate_pairs(unresolved, sets, similarity), count("*")
    )
    if n_new_edges:
        components = connected_components(components.unionByName(new_edges))

    distinct_df = by_fingerprint.agg(
        F.min("id").alias("id"),
        F.min("key.doc_id").alias("doc_id"),
        count("*").alias("count"),
    )
    clusters = with_component_minimum(distinct_df, components, "doc_id").filter(
        "count > 1 or minimum is not null"
    )
    clusters = clusters.select(
        "fingerprint", "count", coalesce("minimum", "doc_id").alias("first_doc")
    )
    clustered_df = join_key_totals(spans, clusters, "fingerprint", "left", salt_by="id")
    return clustered_df.select(
        "key",
        "start",
        "end",
        "size",
        coalesce("first_doc", "key.doc_id").alias("first_doc"),
    )


def _compute_shingle_sets(
    spans: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    spans_by_key = spans.groupBy("key").agg(
        collect_list(struct("id", "start", "end")).alias("spans")
    )
    extract_span = "s -> struct(s.id, substring(text, int(s.start) + 1, int(s.end - s.start)) as text)"
    joined_df = texts.join(spans_by_key.hint("shuffle_hash"), "key")
    span_texts = joined_df.selectExpr(
        f"inline(transform(spans, {extract_span}))"
    ).dropDuplicates(["id"])
    return span_texts.mapInArrow(
        partial(_shingle_batches, similarity.shingle_words),
        "id long, shingles array<long>",
    )


def _find_unresolved_members(neighbours: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of regions with multiple components, grouping regions by their largest component."""
    labelled_df = with_component(neighbours, components)
    largest_component = max_by("component", struct("members", -col("component")))
    component_sizes = labelled_df.groupBy("region", "component").agg(
        count("*").alias("members")
    )
    regions = component_sizes.groupBy("region").agg(
        largest_component.alias("group"),
        F.sum("members").alias("count"),
        count("*").alias("parts"),
    )
    members = join_key_totals(
        labelled_df, regions.filter("parts > 1").drop("parts"), "region", salt_by="id"
    )
    return members.selectExpr(
        "group", "id", "size", "component != group as active"
    ).distinct()


def _verify_candidate_pairs(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    weighted_df = members.withColumn(
        "weight", col("size") + _BLOCK_SHINGLES // _BLOCK_SPANS
    ).drop("size")
    compare = partial(_link_tile, Fraction(similarity.threshold).limit_denominator())
    return compare_in_tiles(
        weighted_df, sets, compare, "id long, component long", _BLOCK_SHINGLES
    ).filter("id != component")


def _shingle_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        yield pa.record_batch(
            {
                "id": batch["id"],
                "shingles": Sets.of_texts(batch["text"], shingle_words).to_arrow(),
            }
        )


def _link_tile(
    threshold: Fraction, left: pa.RecordBatch, right: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Return one edge per matched span in a tile, preserving connectivity without emitting every pair."""
    tile = left if right is left else pa.concat_batches([left, right])
    rows = slice(len(left))
    columns = slice(len(tile) - len(right), None)
    sets = Sets.from_arrow(tile["shingles"])
    ids = tile["id"].to_numpy()
    intersection_sizes = sets.intersections(rows, columns)
    union_sizes = (
        np.add.outer(sets.sizes[rows], sets.sizes[columns]) - intersection_sizes
    )
    row_idx, col_idx = np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return dict(
        zip(
            ("id", "component"),
            local_connected_components(ids[rows][row_idx], ids[columns][col_idx]),
        )
    )
