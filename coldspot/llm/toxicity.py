"""Document toxicity scoring with per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    least,
    lit,
    pmod,
    struct,
    when,
)

from coldspot.llm.convolution import (
    MIN_VOTES,
    MAX_EMBEDDINGS,
    ConvolutionalClassifier,
    score_stems,
    count_stem_votes,
)
from coldspot.llm.corpus import pack_row, row_key, unpack_row
from coldspot.llm.stages import repartition_if_small, store, checkpoint_with_summary
from coldspot.llm.training import train_averaged_epoch, build_labelled_shards

# Given enough examples of both classes, one document in five is held out from training to calibrate the thresholds.
_CALIBRATION_STRIDE = 5
_MIN_DOCS_FOR_HOLDOUT = 200
_MIN_DOCS_PER_LANGUAGE = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier and its thresholds. The score depends only on the text; the language selects the threshold."""

    network: ConvolutionalClassifier
    thresholds: dict[str, float]
    default_threshold: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3, epochs: int = 2
) -> ToxicityModel:
    """Fit a model on all documents with a ``label`` of 0 or 1, without collecting their texts to the driver.

    A ``threshold`` of 0.3 means a false negative costs 0.7 and a false positive 0.3. Each language gets the
    threshold that minimises this cost on held-out documents. Languages with few labels fall back to
    ``threshold``. If there are no toxic examples, the model rejects nothing.
    """
    is_toxic = col("label") == 1
    is_holdout = pmod(F.hash("doc_id"), _CALIBRATION_STRIDE) == 0
    counts = struct(
        count("*"),
        count_if(is_toxic),
        count_if(~is_holdout),
        count_if(is_toxic & ~is_holdout),
    )
    labelled = build_labelled_shards(docs, labels, lang=col("lang").cast("string"))
    shards, (n_texts, n_toxic, *train_counts) = checkpoint_with_summary(
        labelled, counts
    )
    if min(n_toxic, n_texts - n_toxic) < _MIN_DOCS_FOR_HOLDOUT:
        return ToxicityModel(
            _fit_network(shards, n_texts, n_toxic, epochs), {}, threshold
        )
    network = _fit_network(shards.filter(~is_holdout), *train_counts, epochs)
    return ToxicityModel(
        network,
        _calibrate_thresholds(shards.filter(is_holdout), network, threshold),
        threshold,
    )


def find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, default: float, counts: np.ndarray | int = 1
) -> float:
    """Return the lowest-cost threshold among ``default`` and 0.01, 0.02, ..., 0.99.

    Ties go to the candidate closest to ``default``. ``counts`` weights each score by its number of documents.
    """
    candidates = _candidate_thresholds(default)
    rejected = scores >= candidates[:, None]
    false_pos, false_neg = (
        (mask * counts).sum(axis=1)
        for mask in (rejected & (labels == 0), ~rejected & (labels == 1))
    )
    costs = default * false_pos + (1 - default) * false_neg
    return float(candidates[np.lexsort((abs(candidates - default), costs))[0]])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, its language's ``threshold``, and a ``rejected`` flag.

    Null text is scored as empty, a null or unknown language uses the default threshold, and a score equal to the
    threshold is rejected. Duplicate rows get the same score. The three output columns overwrite existing columns
    of the same name, other columns pass through, and empty input gives empty output.
    """
    return unpack_row(
        _with_predictions(docs, model),
        **{name: col(name) for name in ("score", "threshold", "rejected")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` does not reject, unchanged."""
    return unpack_row(_with_predictions(docs, model).filter("not rejected"))


def _fit_network(
    shards: DataFrame, n_texts: int, n_toxic: int, epochs: int
) -> ConvolutionalClassifier:
    network = ConvolutionalClassifier(*_choose_stems(shards, n_texts, n_toxic))
    optimisers = network.optimisers()
    for _ in range(epochs):
        train_averaged_epoch(
            shards, n_texts, optimisers, partial(network.train, steps=optimisers)
        )
    return network


def _choose_stems(
    shards: DataFrame, n_texts: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select stems to embed by their votes across all shards. Return their sorted hashes and toxicity associations."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems, votes, toxic_votes = count_stem_votes(
                batch["text"], batch["label"].to_numpy()
            )
            yield pa.record_batch(
                {"stem": stems.view(np.int64), "votes": votes, "marked": toxic_votes}
            )

    partial_counts = shards.select("text", "label").mapInArrow(
        count_votes, "stem long, votes long, marked long"
    )
    totals = partial_counts.groupBy("stem").agg(
        F.sum("votes").alias("votes"), F.sum("marked").alias("marked")
    )
    totals = store(totals.filter(col("votes") >= MIN_VOTES))
    # Safe to collect: the number of distinct vote counts grows only with the square root of the total votes.
    histogram = totals.groupBy("votes").count().toArrow().sort_by("votes")
    vote_counts = histogram["votes"].to_numpy()
    n_stems_at_least = histogram["count"].to_numpy()[::-1].cumsum()[::-1]

    def score_and_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems, votes, toxic_votes = (column.to_numpy() for column in batch.columns)
            frequency_ranks = n_stems_at_least[np.searchsorted(vote_counts, votes)]
            qualifies, association = score_stems(
                votes, toxic_votes, frequency_ranks, n_texts, n_toxic
            )
            yield pa.record_batch(
                {"stem": stems, "votes": votes, "association": association}
            ).filter(qualifies)

    candidates = totals.mapInArrow(
        score_and_filter, "stem long, votes long, association double"
    )
    top_stems = (
        candidates.orderBy(desc("association"), desc("votes"), "stem")
        .limit(MAX_EMBEDDINGS)
        .toArrow()
    )
    hashes = top_stems["stem"].to_numpy().view(np.uint64)
    return np.sort(hashes), top_stems["association"].to_numpy()[np.argsort(hashes)]


def _calibrate_thresholds(
    holdout: DataFrame, network: ConvolutionalClassifier, default: float
) -> dict[str, float]:
    """Choose a threshold per language from a histogram of holdout scores.

    Scores between adjacent candidates are classified identically by every candidate, so bin counts are sufficient.
    """
    bin_edges = lit([0.0, *_candidate_thresholds(default).tolist()])
    lower_edge = array_max(
        F.filter(bin_edges, lambda edge: edge <= col("score"))
    ).alias("floor")
    scored = holdout.dropna(subset="lang").withColumn(
        "score", _score(network, col("text"))
    )
    bins = (
        scored.select("lang", "label", lower_edge)
        .groupBy("lang", "label", "floor")
        .count()
    )
    n_minority = least(
        *(
            F.sum(when(col("label") == label, col("count")).otherwise(0))
            for label in (0, 1)
        )
    )
    histograms = bins.groupBy("lang").agg(
        collect_list(struct("floor", "label", "count")), n_minority.alias("rarer")
    )
    thresholds = {}
    for language, histogram, _ in sorted(
        histograms.filter(col("rarer") >= _MIN_DOCS_PER_LANGUAGE).collect()
    ):
        scores, labels, counts = map(np.array, zip(*histogram, strict=True))
        thresholds[language] = find_min_cost_threshold(scores, labels, default, counts)
    return thresholds


def _candidate_thresholds(default: float) -> np.ndarray:
    return np.append(np.arange(1, 100) / 100, default)


def _score(network: ConvolutionalClassifier, text: Column) -> Column:
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(network.scores(texts)) for texts in batches)

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    return score.asNondeterministic()(text.cast("string"))


def _with_predictions(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    lang_thresholds = (
        when(col("row.lang") == lang, threshold)
        for lang, threshold in model.thresholds.items()
    )
    scored = repartition_if_small(pack_row(docs, key=row_key()), "key").select(
        "row",
        _score(model.network, col("row.text")).alias("score"),
        coalesce(*lang_thresholds, lit(model.default_threshold)).alias("threshold"),
    )
    return scored.withColumn("rejected", col("score") >= col("threshold"))
