"""Document quality scoring with a factorisation machine over word, structure and metadata features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, pmod, xxhash64

from coldspot.llm.batches import as_bytes, iter_chunk_slices
from coldspot.llm.corpus import pack_row, row_key, unpack_row
from coldspot.llm.factorisation import FactorisationMachine, SparseRow
from coldspot.llm.stages import repartition_if_small
from coldspot.llm.text_features import WORD_BUCKETS, TextFeatures
from coldspot.llm.training import SampleLimit, collect_labelled_sample, logistic
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A metadata field is any low-cardinality SQL expression. These two give the text's size bucket and a non-ASCII flag.
FILE_METADATA = (
    "floor(log2(nvl(octet_length(text), 0) + 1))",
    "nvl(octet_length(text) > length(text), false)",
)

_METADATA_BUCKETS = 1 << 10
# Each statistic is standardised and interpolated between two adjacent knots, so the model can fit non-linear effects.
_KNOTS = 9


class QualityScorer:
    """The executor-side part of the model, which scores a text together with its metadata buckets."""

    def __init__(
        self,
        texts: pa.Array,
        metadata: list[list[int]],
        labels: np.ndarray,
        n_fields: int,
        rank: int,
    ):
        features = [TextFeatures.of(text) for text in as_bytes(texts)]
        statistics = np.array(
            [
                text_features.statistics
                for text_features in features or [TextFeatures.of(b"")]
            ]
        )
        self._centre = statistics.mean(axis=0)
        self._spread = statistics.std(axis=0) + 1e-3
        self._first_knots = (
            WORD_BUCKETS
            + n_fields * _METADATA_BUCKETS
            + _KNOTS * np.arange(len(self._centre))
        )
        rows = [
            self._sparse(features.pop(), buckets) for buckets in reversed(metadata)
        ][::-1]
        self.machine = FactorisationMachine.fit(
            rows, labels, self._first_knots[-1] + _KNOTS, rank
        )

    def scores(self, texts: pa.Array, metadata: pa.Array) -> np.ndarray:
        pairs = (
            pair
            for chunk in iter_chunk_slices(texts)
            for pair in zip(as_bytes(texts[chunk]), metadata[chunk].to_pylist())
        )
        logits = [
            self.machine.logit(*self._sparse(TextFeatures.of(text), buckets))
            for text, buckets in pairs
        ]
        return logistic(np.array(logits, float))

    def _sparse(self, text_features: TextFeatures, metadata: list[int]) -> SparseRow:
        position = np.clip(
            (text_features.statistics - self._centre) / self._spread + _KNOTS // 2,
            0,
            _KNOTS - 1,
        )
        lower_knot = np.minimum(position.astype(int), _KNOTS - 2)
        knot_ids = self._first_knots + lower_knot
        feature_ids = np.concatenate(
            [
                text_features.buckets,
                WORD_BUCKETS + np.array(metadata, int),
                knot_ids,
                knot_ids + 1,
            ]
        )
        values = np.concatenate(
            [
                text_features.values,
                np.ones(len(metadata)),
                1 - (position - lower_knot),
                position - lower_knot,
            ]
        )
        return feature_ids.astype(np.int32), values


@dataclass(frozen=True)
class QualityModel:
    scorer: QualityScorer
    metadata: Sequence[str]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = FILE_METADATA,
    rank: int = 7,
    sample_limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Fit a quality model on a sample of the labelled documents, capped by ``sample_limit``.

    A ``label`` of 1 is good and 0 is bad. Features come only from the text and the ``metadata`` expressions. With
    no labels, the model scores every document 0.5.
    """
    sample = collect_labelled_sample(
        docs, labels, sample_limit, metadata=_metadata_buckets(metadata)
    )
    texts = sample["text"].combine_chunks()
    buckets = sample["metadata"].to_pylist()
    targets = sample["label"].to_numpy()
    return QualityModel(
        QualityScorer(texts, buckets, targets, len(metadata), rank), metadata
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each document's full text, replacing any column of that name.

    Null texts are scored as empty, and null metadata is its own category. Duplicate rows get the same score, and
    other columns pass through. Empty input returns an empty result.
    """
    scorer = model.scorer

    @arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return (pa.array(scorer.scores(texts, metadata)) for texts, metadata in batches)

    packed = repartition_if_small(
        pack_row(docs, key=row_key(), metadata=_metadata_buckets(model.metadata)), "key"
    )
    # Mark the UDF as non-deterministic so that a filter on the score does not evaluate it twice.
    return unpack_row(
        packed,
        score=score.asNondeterministic()(col("row.text").cast("string"), "metadata"),
    )


def _metadata_buckets(expressions: Sequence[str]) -> Column:
    """Hash each metadata field into its own range of buckets."""
    hashes = (
        pmod(xxhash64(expr(expression).cast("string")), _METADATA_BUCKETS)
        for expression in expressions
    )
    return array(
        *(bucket + field * _METADATA_BUCKETS for field, bucket in enumerate(hashes))
    ).cast("array<int>")
