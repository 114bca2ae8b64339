"""Exact detection of word windows that appear verbatim in an earlier document, shuffling only a few of the windows.

Each window has an anchor: of its n-grams about two thirds as long as the window, the one with the smallest hash
(winnowing). Equal windows have equal anchors, and adjacent windows usually share one. An anchor's context is the span
of all windows containing it. If an earlier document has the same context, all those windows are duplicates. Windows
are only compared individually when an anchor occurs in different contexts, such as at the ends of a copied passage.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    struct,
    when,
)

from coldspot.llm.batches import iter_chunk_slices
from coldspot.llm.hashing import chain
from coldspot.llm.shingles import Words, hash_ngrams
from coldspot.llm.similar_spans import KEY_TYPE
from coldspot.llm.stages import repartition_if_small, store
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SPAN_COLUMNS = ("key", "start", "end")
_MARKED_SCHEMA = f"key {KEY_TYPE}, start int, end int, anchor long, context long, is_later boolean, is_copy boolean, varies boolean"


def find_exact_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Find the windows of ``width`` words that also occur in a document with a smaller id.

    Returns spans (``key``, ``start``, ``end``) that cover exactly those windows.
    """
    contexts = _flag_duplicate_spans(
        repartition_if_small(texts, "key"), partial(_extract_contexts, width)
    )
    candidates = store(merge_spans(contexts.filter("is_copy or varies"), "is_copy"))
    unresolved = (
        candidates.filter("not is_copy")
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    segments_sql = "inline(transform(spans, s -> struct(s.start, substring(text, s.start + 1, s.end - s.start) as text)))"
    segments = texts.join(unresolved.hint("shuffle_hash"), "key").selectExpr(
        "key", segments_sql
    )
    windows = _flag_duplicate_spans(segments, partial(_extract_windows, width))
    return (
        candidates.filter("is_copy")
        .select(*_SPAN_COLUMNS)
        .union(windows.filter("is_copy").select(*_SPAN_COLUMNS))
    )


def merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping spans that have the same ``key`` and the same values in ``group_cols``."""
    window_spec = Window.partitionBy("key", *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.withColumn(
        "opens_at", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    forward_filled = with_starts.withColumn(
        "opens_at", F.max("opens_at").over(window_spec)
    )
    return forward_filled.groupBy(
        "key", *group_cols, col("opens_at").alias("start")
    ).agg(F.max("end").alias("end"))


def _flag_duplicate_spans(
    texts: DataFrame, cut: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Flag spans that duplicate their anchor's first context (``is_copy``) or whose anchor has several (``varies``).

    Only the first document with an anchor in each batch is compared across batches, so an anchor that occurs in
    every document does not become a hot key.
    """
    flagged = texts.mapInArrow(partial(_compare_within_batches, cut), _MARKED_SCHEMA)
    doc_id = col("key.doc_id")
    context = col("context")
    by_anchor = Window.partitionBy("anchor", when(col("is_later"), doc_id))
    is_copy = (doc_id > F.min(doc_id).over(by_anchor)) & (
        context == min_by(context, doc_id).over(by_anchor)
    )
    varies = bool_or("varies").over(by_anchor) | (
        F.min(context).over(by_anchor) != F.max(context).over(by_anchor)
    )
    return flagged.select(
        *_SPAN_COLUMNS,
        (col("is_copy") | is_copy).alias("is_copy"),
        varies.alias("varies"),
    )


def _compare_within_batches(
    cut: Callable[[pa.RecordBatch], pa.RecordBatch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = pa.concat_batches(
            [cut(batch[chunk]) for chunk in iter_chunk_slices(batch["text"])]
        )
        if len(spans):
            doc_ids = spans["key"].field("doc_id").to_numpy()
            anchors = spans["anchor"].to_numpy()
            contexts = spans["context"].to_numpy()
            order = np.lexsort((doc_ids, anchors))
            is_new_anchor = np.r_[True, np.diff(anchors[order]) != 0]
            first_idx = np.empty_like(order)
            first_idx[order] = order[is_new_anchor][np.cumsum(is_new_anchor) - 1]
            is_later = doc_ids > doc_ids[first_idx]
            context_differs = contexts != contexts[first_idx]
            varies = (
                np.bincount(first_idx[context_differs], minlength=len(first_idx))[
                    first_idx
                ]
                > 0
            )
            flags = {
                "is_later": is_later,
                "is_copy": is_later & ~context_differs,
                "varies": varies,
            }
            yield pa.record_batch(dict(zip(spans.column_names, spans.columns)) | flags)


def _extract_contexts(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    ngram_size = width // 3
    ngrams = hash_ngrams(words.hashes, ngram_size)
    max_offset = width - 2 * ngram_size
    ranks = ngrams[:-ngram_size] >> 1 | 1
    min_ranks = np.where(
        _window_start_mask(words, width),
        _sliding_reduce(np.minimum, ranks, max_offset + 1),
        0,
    )
    selected_ranks = _sliding_reduce(
        np.maximum, np.pad(min_ranks, max_offset), max_offset + 1
    )
    anchors = np.flatnonzero(selected_ranks[: len(ranks)] == ranks)

    text_idx = np.searchsorted(words.text_bounds, anchors, side="right") - 1
    first = np.maximum(anchors - max_offset, words.text_bounds[text_idx])
    last = np.minimum(anchors, words.text_bounds[text_idx + 1] - width)
    # The first and last windows overlap, so their hashes and the distance between them identify the whole context.
    boundary_hashes = chain(
        _hash_windows_at(first, width, ngrams, ngram_size),
        _hash_windows_at(last, width, ngrams, ngram_size),
    )
    contexts = chain(boundary_hashes, (last - first).astype(np.uint64))
    _, start, end = words.locate(first, last + width)
    return _spans(
        batch["key"].take(text_idx),
        start,
        end,
        _hash_windows_at(anchors, 2 * ngram_size, ngrams, ngram_size),
        contexts,
    )


def _extract_windows(width: int, stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Return one span per window, using the window as its own anchor and its first third as a secondary hash."""
    words = Words(stretches["text"])
    ngram_size = width // 3
    ngrams = hash_ngrams(words.hashes, ngram_size)
    positions = np.flatnonzero(_window_start_mask(words, width))
    text_idx, start, end = words.locate(positions, positions + width)
    offset = stretches["start"].to_numpy()[text_idx]
    hashes = _hash_windows_at(positions, width, ngrams, ngram_size)
    return _spans(
        stretches["key"].take(text_idx),
        start + offset,
        end + offset,
        hashes,
        ngrams[positions],
    )


def _window_start_mask(words: Words, width: int) -> np.ndarray:
    """Return a mask of the start positions whose window of ``width`` words lies within a single text."""
    positions = np.arange(len(words.hashes) - width + 1)
    return (
        positions + width
        <= np.repeat(words.text_bounds[1:], np.diff(words.text_bounds))[
            : len(positions)
        ]
    )


def _hash_windows_at(
    positions: np.ndarray, width: int, ngrams: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the ``width`` words starting at each position by combining the hashes of shorter n-grams."""
    offsets = [*range(0, width - ngram_size, ngram_size), width - ngram_size]
    return reduce(chain, (ngrams[positions + offset] for offset in offsets))


def _spans(
    key: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    anchor: np.ndarray,
    context: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        key,
        start.astype(np.int32),
        end.astype(np.int32),
        anchor.view(np.int64),
        context.view(np.int64),
    ]
    return pa.record_batch(columns, names=[*_SPAN_COLUMNS, "anchor", "context"])


def _sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(values) - width + 1, 0)
    return reduce(
        combine, (values[offset : offset + n_windows] for offset in range(width))
    )
