"""Find near-duplicate embeddings with an exact pigeonhole similarity join over low-dimensional subspaces."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from coldspot.llm.components import (
    connected_components,
    local_connected_components,
    with_component_minimum,
)
from coldspot.llm.stages import join_key_totals, store, checkpoint_with_summary
from coldspot.llm.subspaces import Subspaces
from coldspot.llm.tiles import compare_in_tiles
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ROUTING_BATCH_SIZE = 1024
_COMPARISON_BATCH_SIZE = 1 << 19


def find_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    block_size: int = 8,
    cell_vectors: int = 8192,
    tile_numbers: int = 1 << 20,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Rows match if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``; there are
    no false negatives. Each block of coordinates is range-joined on a grid with about ``cell_vectors`` vectors per
    cell (see ``Subspaces``), and a pair is verified in the first block where it is a candidate. Oversized cells are
    split into tiles with about ``tile_numbers`` coordinates per side. A tile emits one row per matched vector
    rather than one per pair.

    Identical vectors, including those from duplicate rows, are compared once and match each other. Vectors that are
    null, empty or zero, or contain a null or non-finite value, never match, nor do vectors of different dimensions.
    A row with a null id is matched normally but never supplies the component id. Other columns are ignored, and
    empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or min(block_size, cell_vectors, tile_numbers) < 1:
        raise ValueError(
            "the threshold must be a cosine, and the sizes must be positive"
        )
    is_valid = "forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    fingerprint = struct(
        xxhash64("embedding").alias("low"), xxhash64(lit(1), "embedding").alias("high")
    )
    hashed_df = vectors.select(
        "vec_id", "embedding", when(expr(is_valid), fingerprint).alias("fingerprint")
    )
    by_fingerprint = hashed_df.filter("fingerprint is not null").groupBy("fingerprint")
    distinct_df = by_fingerprint.agg(
        count("*").alias("count"),
        F.min("vec_id").alias("vec_id"),
        first("embedding").alias("vector"),
    )
    distinct_df, total = checkpoint_with_summary(
        distinct_df.withColumn("id", monotonically_increasing_id()), count("*")
    )

    join = _PigeonholeJoin(
        threshold,
        block_size,
        halvings=(max(math.ceil(total / cell_vectors), 1) - 1).bit_length(),
    )
    members = distinct_df.select("id", "vector").mapInArrow(
        join.route, "group long, id long, active boolean, weight long"
    )
    payload_df = distinct_df.select("id", "count", "vector")
    schema = "id long, component long, partners long"
    edges = store(
        compare_in_tiles(members, payload_df, join.link_tile, schema, tile_numbers)
    )

    match_counts = edges.groupBy("id").agg(F.sum("partners").alias("partners"))
    matched_df = (
        distinct_df.drop("vector")
        .join(match_counts, "id", "left")
        .filter("count > 1 or partners > 0")
    )
    clusters = with_component_minimum(
        matched_df, connected_components(edges), "vec_id"
    ).selectExpr(
        "fingerprint",
        "count",
        "count - 1 + coalesce(partners, 0) as n_links",
        "coalesce(minimum, vec_id) as first_id",
    )
    return join_key_totals(
        hashed_df, clusters, "fingerprint", "left", salt_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(first_id, vec_id) as component_id",
        "vec_id <=> coalesce(first_id, vec_id) as kept",
    )


class _PigeonholeJoin:
    """Executor-side routing and comparison steps. A group key encodes the vector dimension, grid cell and block."""

    _LENGTH_SHIFT = 42

    def __init__(self, threshold: float, block_size: int, halvings: int):
        self._threshold = threshold
        self._block_size = block_size
        self._halvings = halvings
        self._by_length: dict[int, Subspaces] = {}

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                same_dim_batch = batch.filter(dims == dim)
                for start in range(0, len(same_dim_batch), _ROUTING_BATCH_SIZE):
                    yield from self._route_alike(
                        same_dim_batch[start : start + _ROUTING_BATCH_SIZE], dim
                    )

    def link_tile(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        tile = left if right is left else pa.concat_batches([left, right])
        ids = tile["id"].to_numpy()
        row_counts = tile["count"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        nodes = ids[:0]
        roots = ids[:0]
        for rows, columns, matches in self._links(
            tile, len(left), len(tile) - len(right)
        ):
            match_counts[rows] += matches @ row_counts[columns]
            match_counts[columns] += row_counts[rows] @ matches
            row_idx, col_idx = np.nonzero(matches)
            nodes, roots = local_connected_components(
                np.r_[nodes, rows[row_idx]], np.r_[roots, columns[col_idx]]
            )
        return {
            "id": ids[nodes],
            "component": ids[roots],
            "partners": match_counts[nodes],
        }

    def _route_alike(self, batch: pa.RecordBatch, dim: int) -> Iterator[pa.RecordBatch]:
        subspaces = self._space(dim)
        points = subspaces.rotated(_to_scaled_matrix(batch))
        for block in range(len(subspaces.blocks)):
            rows, cells, is_primary = subspaces.cells(points, block)
            groups = (dim << self._LENGTH_SHIFT) + cells * len(subspaces.blocks) + block
            weights = np.full(len(rows), dim)
            yield pa.record_batch(
                {
                    "group": groups,
                    "id": batch["id"].take(rows),
                    "active": is_primary,
                    "weight": weights,
                }
            )

    def _links(
        self, tile: pa.RecordBatch, left_end: int, right_start: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Compare a tile in chunks, yielding left indices, subsequent right indices and their match matrix."""
        vectors = _to_scaled_matrix(tile)
        subspaces = self._space(vectors.shape[1])
        norms = np.linalg.norm(vectors, axis=1)
        block = (
            tile["group"][0].as_py() % (1 << self._LENGTH_SHIFT) % len(subspaces.blocks)
        )
        points = subspaces.rotated(vectors)
        left_factor, right_factor = subspaces.factors(points, block)
        chunk_size = max(_COMPARISON_BATCH_SIZE // (len(tile) - right_start), 1)
        for start in range(0, left_end, chunk_size):
            col_start = max(right_start, start)
            candidates = (
                left_factor[start : min(start + chunk_size, left_end)]
                @ right_factor[:, col_start:]
                >= 0
            )
            if col_start == start:
                candidates[:, : len(candidates)] = np.triu(
                    candidates[:, : len(candidates)], 1
                )
            rows, columns, candidates = _drop_empty_rows_and_columns(
                start + np.arange(len(candidates)),
                np.arange(col_start, len(tile)),
                candidates,
            )
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            rows, columns, matches = _drop_empty_rows_and_columns(
                rows, columns, candidates & (cosines >= self._threshold)
            )
            if len(rows):
                for prev_block in range(block):
                    matches &= ~subspaces.are_close(
                        points[rows], points[columns], prev_block
                    )
                yield rows, columns, matches

    def _space(self, dim: int) -> Subspaces:
        if dim not in self._by_length:
            self._by_length = {
                dim: Subspaces(dim, self._threshold, self._block_size, self._halvings)
            }
        return self._by_length[dim]


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors as a float64 matrix, scaling each losslessly by a power of two to avoid overflow."""
    vectors = (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns where ``mask`` is all false."""
    row_mask = mask.any(axis=1)
    column_mask = mask.any(axis=0)
    return rows[row_mask], columns[column_mask], mask[np.ix_(row_mask, column_mask)]
