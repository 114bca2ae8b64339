"""Mix sources to target weights by Poisson resampling of their documents."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from coldspot.functions.binding import with_column_once
from coldspot.llm.corpus import pack_row, row_key, unpack_row, text_or_empty
from coldspot.llm.stages import join_key_totals, checkpoint_with_summary


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each source has its target share, and return them in a random global order.

    Each document's copy count is drawn from a Poisson distribution whose mean is its source's ``rate`` (see
    ``source_rates``). The draw hashes the seed, id and text, so it is deterministic across retries and partitionings.
    The result has a zero-based ``copy`` index and is sorted by ``shuffle_key``; both replace columns of the same name.

    Rows with null ids or texts are sampled normally, and duplicate rows each get the same number of copies. The
    result is empty if the input is empty or no source has a positive weight.
    """
    rates = source_rates(docs, weights, smoothing=smoothing, epochs=epochs)
    packed = pack_row(docs, group=struct("source"), draw=xxhash64(lit(seed), row_key()))
    with_rates = join_key_totals(
        packed,
        rates.select(struct("source").alias("group"), "count", "rate"),
        "group",
        salt_by="draw",
    )
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    sampled = with_column_once(
        with_rates, "copies", poisson_quantile(col("rate"), uniform)
    ).filter("copies > 0")
    copies = sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    return unpack_row(
        copies, copy=col("copy"), shuffle_key=xxhash64("draw", "copy")
    ).orderBy("shuffle_key")


def source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the row ``count``, ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    Sizes are UTF-8 bytes plus one per document, and the target size is ``epochs`` times the corpus size. Shares are
    proportional to ``weights``, with unlisted sources weighted zero. Without weights they are proportional to
    ``size ** smoothing`` (1 keeps the corpus proportions, 0 makes them uniform), and null counts as its own source.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, smoothing, *(weights or {}).values())
    ):
        raise ValueError(
            "weights, smoothing and epochs must be finite and not negative"
        )
    if weights is None:
        weight = F.pow("size", smoothing)
    else:
        weight_cases = (
            when(col("source") == source, float(value))
            for source, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    by_source = docs.groupBy("source")
    sizes = by_source.agg(
        F.count("*").alias("count"),
        F.sum(octet_length(text_or_empty()) + 1).alias("size"),
    )
    weighted = sizes.withColumn("weight", weight)
    sizes, (total_size, total_weight) = checkpoint_with_summary(
        weighted, struct(F.sum("size"), F.sum("weight"))
    )
    share = col("weight") / (total_weight or 1.0)
    return sizes.withColumns(
        {"share": share, "rate": share * epochs * (total_size or 0) / col("size")}
    ).drop("weight")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability is at least ``probability``.

    Terms are computed in log space, so means in the thousands do not underflow. The sum is truncated where the
    remaining tail is negligible at double precision.
    """

    def make_state(log_term: Column, total: Column, count: Column) -> Column:
        return struct(
            log_term.alias("log_term"), total.alias("total"), count.alias("count")
        )

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + log(mean / count)
        next_state = make_state(log_term, acc["total"] + exp(log_term), count)
        return when(acc["total"] >= probability, acc).otherwise(next_state)

    counts = sequence(lit(1).cast("long"), ceil(mean + 9 * sqrt(mean) + 16))
    return aggregate(
        counts, make_state(-mean, exp(-mean), lit(0).cast("long")), add_term
    )["count"]
