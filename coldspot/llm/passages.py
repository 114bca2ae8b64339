"""Passage deduplication across documents, using MinHash banding of paragraphs."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from coldspot.functions.binding import let, with_column_once
from coldspot.llm.batches import split_batches_by_size
from coldspot.llm.corpus import pack_row, row_key, unpack_row
from coldspot.llm.shingles import Sets, Words, to_list_array, band_keys
from coldspot.llm.similar_spans import (
    DESCENDED_ORDERS,
    SPAN_SCHEMA,
    Similarity,
    cluster_spans,
    select_keyed_texts,
)
from coldspot.llm.stages import repartition_if_small, store
from coldspot.llm.verbatim import merge_spans, find_exact_duplicate_spans
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def drop_duplicate_passages(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    min_words: int = 50,
    recall: float = 0.999,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that appear in a document with a smaller ``doc_id``.

    Each line is treated as a paragraph. Paragraphs that collide in a band are compared by exact Jaccard index,
    matches are grouped into connected components, and each component is kept only in its first document. The bands
    are tuned so that a pair exactly at the threshold collides with probability ``recall``.

    Paragraph matching misses passages embedded in other text or split across short lines. To catch these, every
    span of at least ``min_words`` words that appears verbatim in an earlier document is also removed, from its first
    word to its last, regardless of position. Shorter spans are kept. Words are compared with A-Z lowercased.

    Adds ``removed``, the byte ranges removed from the original UTF-8, and ``n_chars_removed``. These replace columns
    of the same name; other columns pass through. Whitespace around removed spans, null and empty texts, and repeats
    within a document are preserved. Rows that share an id count as one document, and rows with a null id keep all
    their passages. Empty input returns an empty result.
    """
    if min_words < 3:
        raise ValueError("a passage needs at least three words")
    texts = select_keyed_texts(docs.filter(col("doc_id").isNotNull()))
    repartitioned = repartition_if_small(texts, "key")
    compute_signatures = partial(
        _minhash_paragraphs,
        similarity.shingle_words,
        min_words,
        *tune_bands(similarity.threshold, recall),
    )
    duplicate_paragraphs = cluster_spans(
        texts, repartitioned.mapInArrow(compute_signatures, SPAN_SCHEMA), similarity
    ).filter("key.doc_id > first_doc")
    spans = merge_spans(
        duplicate_paragraphs.select("key", "start", "end").union(
            find_exact_duplicate_spans(texts, min_words)
        )
    )
    removed = sort_array(collect_list(struct("start", "end"))).alias("removed")
    return _remove_spans(docs, store(spans.groupBy("key").agg(removed)))


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 128
) -> tuple[int, int]:
    """Return the bands and rows per band that reach ``recall`` at the threshold. More rows reduce false positives."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    best = None
    for rows in range(1, max_hashes + 1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )
    return best


def _minhash_paragraphs(
    shingle_words: int,
    min_words: int,
    bands: int,
    rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        words = Words(batch["text"])
        bounds = words.line_bounds()
        has_min_words = np.diff(bounds) >= min_words
        first_words = bounds[:-1][has_min_words]
        end_words = bounds[1:][has_min_words]
        text_indices, starts, ends = words.locate(first_words, end_words)
        shingle_sets = Sets.of_ranges(
            words.hashes, first_words, end_words, shingle_words
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "start": starts,
                "end": ends,
                "size": shingle_sets.sizes,
                "fingerprint": shingle_sets.fingerprints(),
                "regions": to_list_array(
                    band_keys(shingle_sets.min_hashes(bands * rows), rows)
                ),
                # Bands have no tree depth, so an oversized bucket is simply split into fixed-size chunks.
                "paths": to_list_array(
                    np.zeros(
                        (len(text_indices), min(bands, DESCENDED_ORDERS)), np.uint64
                    )
                ),
            }
        )


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    def join_kept_segments(text_bytes: Column) -> Column:
        starts = array_prepend(col("removed.end"), lit(0).cast("long")).alias("start")
        ends = array_append(
            col("removed.start"), length(text_bytes).cast("long")
        ).alias("end")

        def slice_bytes(span: Column) -> Column:
            return substring(
                text_bytes,
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            )

        return array_join(
            transform(
                arrays_zip(starts, ends), lambda span: slice_bytes(span).cast("string")
            ),
            "",
        )

    text = col("row.text").cast("string")
    empty_spans = array().cast(spans.schema["removed"].dataType)
    joined = pack_row(docs, key=row_key()).join(
        spans.hint("shuffle_hash"), "key", "left"
    )
    cleaned_text = when(col("removed").isNull(), text).otherwise(
        let(text.cast("binary"), join_kept_segments)
    )
    return unpack_row(
        with_column_once(joined, "rest", cleaned_text),
        text=col("rest"),
        removed=coalesce("removed", empty_spans),
        n_chars_removed=coalesce(length(text) - length("rest"), lit(0)).cast("long"),
    )
