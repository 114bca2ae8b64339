"""Classifier training utilities: sharding and bounded sampling of labelled documents, and gradient descent."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from coldspot.llm.corpus import text_or_empty
from coldspot.llm.stages import shuffle_cleanup, store, checkpoint_with_summary
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.joins import apply_bloom_filter
from coldspot.operators.sets import union_by_name
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate limits on the training data per task. Larger datasets get more shards.
SHARD_ROWS = 10_000
SHARD_BYTES = 8 << 20
# Parameter deltas are summed as integer multiples of this step, so the result does not depend on task order.
_DELTA_QUANTISATION_STEP = 2.0**-32


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes of a training sample."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, **columns: Column
) -> pa.Table:
    """Collect the full ``text``, ``label`` and extra ``columns`` of a sample selected and ordered by ``doc_id`` hash.

    Labels other than 0 and 1 and rows with a null id are dropped. A document with several labels gets the maximum,
    and rows are deduplicated by id.
    """
    matched_labels = _known(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("rank", xxhash64("doc_id"))
        .orderBy("rank")
        .limit(limit.rows)
    )
    extra_cols = (column.alias(name) for name, column in columns.items())
    df = docs.select("doc_id", text_or_empty().alias("text"), *extra_cols).join(
        broadcast(sampled_labels), "doc_id"
    )
    df = store(deduplicate_keep_last(df, ["doc_id"], [xxhash64("text", *columns)]))
    df = df.withColumn("bytes", octet_length("text")).filter(
        col("bytes") <= limit.text_bytes
    )
    sizes = df.select("rank", "bytes").toArrow().sort_by("rank")
    ranks_over_limit = sizes["rank"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > limit.text_bytes
    ]
    sample = (
        df.filter(col("rank") < int(ranks_over_limit[0]))
        if len(ranks_over_limit)
        else df
    )
    return sample.toArrow().sort_by("rank").select(["text", "label", *columns])


def build_labelled_shards(
    docs: DataFrame, labels: DataFrame, **columns: Column
) -> DataFrame:
    """Return ``doc_id``, full ``text``, ``label`` and extra ``columns`` of all labelled documents, split into shards.

    Each partition is one shard. Documents are hash-partitioned by ``doc_id``, so the shards are independent of the
    file layout and the cluster. Invalid or duplicate labels and ids are handled as in ``collect_labelled_sample``.

    Joining to a large label table would shuffle the whole corpus, so texts are matched to labels within each shard
    instead. Labelled texts are shuffled once, and almost all others are filtered out beforehand.
    """
    sizes = docs.select("doc_id", octet_length(text_or_empty()).alias("bytes")).join(
        _known(labels), "doc_id"
    )
    doc_labels, (n_rows, n_bytes) = checkpoint_with_summary(
        sizes, struct(count("*"), F.sum("bytes"))
    )
    n_shards = max(n_rows // SHARD_ROWS, (n_bytes or 0) // SHARD_BYTES) + 1
    extra_cols = (column.alias(name) for name, column in columns.items())
    texts = apply_bloom_filter(
        docs.select("doc_id", text_or_empty().alias("text"), *extra_cols),
        doc_labels,
        "doc_id",
        n_rows,
    )
    df = union_by_name([texts, doc_labels.drop("bytes")])
    sharded = df.withColumn(
        "shard", pmod(xxhash64("doc_id"), n_shards).cast("int")
    ).repartitionById(n_shards, "shard")
    rank = when(col("text").isNotNull(), xxhash64("text", *columns))
    merged = sharded.groupBy("shard", "doc_id").agg(
        max_by(struct("text", *columns), rank).alias("winner"),
        F.max("label").alias("label"),
    )
    return merged.filter(col("label").isNotNull()).select("doc_id", "winner.*", "label")


def train_averaged_epoch(
    shards: DataFrame,
    n_rows: int,
    steps: Sequence["Adagrad"],
    train_fn: Callable[[pa.Array, np.ndarray], None],
) -> None:
    """Train one epoch with parameter averaging, updating the optimisers in ``steps`` in place.

    Each shard runs ``train_fn`` on its texts and labels with its own copy of the optimisers, and is weighted by its
    fraction of ``n_rows``. Spark sums the deltas, so the driver receives only one per parameter.
    """

    def flatten_state() -> np.ndarray:
        return np.concatenate(
            [values.ravel() for optimiser in steps for values in optimiser.state]
        )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            shard = pa.concat_batches(buffered).sort_by("doc_id")
            initial_state = flatten_state()
            buffered.clear()
            train_fn(shard["text"], shard["label"].to_numpy())
            delta = np.rint(
                (flatten_state() - initial_state)
                * len(shard)
                / n_rows
                / _DELTA_QUANTISATION_STEP
            ).astype(np.int64)
            yield pa.record_batch(
                {"place": np.flatnonzero(delta), "change": delta[delta != 0]}
            )

    deltas = shards.select("doc_id", "text", "label").mapInArrow(
        train_shard, "place long, change long"
    )
    with shuffle_cleanup(shards.sparkSession):
        total_delta = (
            deltas.groupBy("place").agg(F.sum("change").alias("change")).toArrow()
        )
    state = flatten_state()
    state[total_delta["place"].to_numpy()] += (
        total_delta["change"].to_numpy() * _DELTA_QUANTISATION_STEP
    )
    for values in (values for optimiser in steps for values in optimiser.state):
        values[:], state = (
            state[: values.size].reshape(values.shape),
            state[values.size :],
        )


def mini_batches(
    n_rows: int, batch_size: int, epochs: int, least_steps: int
) -> Iterator[np.ndarray]:
    """Yield batches of row indices, shuffled with a fixed seed. Add epochs if needed to reach ``least_steps``."""
    rng = np.random.default_rng(0)
    steps_per_epoch = -(-n_rows // batch_size)
    for _ in range(max(epochs, -(-least_steps // steps_per_epoch)) if n_rows else 0):
        yield from np.array_split(rng.permutation(n_rows), steps_per_epoch)


class Adagrad:
    """In-place Adagrad optimiser for one parameter array. Sparse updates skip rows that a batch does not touch."""

    def __init__(self, parameters: np.ndarray, rate: float, damping: float):
        self._parameters, self._rate = parameters, rate
        self._squares = np.full(parameters.shape, damping)

    @property
    def state(self) -> tuple[np.ndarray, np.ndarray]:
        """The arrays that ``step`` mutates: the parameters and the accumulated squared gradients."""
        return self._parameters, self._squares

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._parameters[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, with add-one smoothing to keep it finite when a class is missing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _known(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
