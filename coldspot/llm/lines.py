"""Line deduplication across documents, checking each batch against sorted runs of line hashes."""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from coldspot.functions.binding import let, with_column_once
from coldspot.llm.corpus import pack_row, row_key, unpack_row, text_or_empty
from coldspot.llm.sorted_runs import SortedRuns
from coldspot.llm.stages import store
from coldspot.operators.sets import union_by_name
from coldspot.runtime import get_shared_dir, shuffle_partitions

MIN_KEY_LENGTH = 10
_HASH_BYTES = 16


def drop_duplicate_lines(
    docs: DataFrame,
    *,
    min_length: int = MIN_KEY_LENGTH,
    batches: int = 3,
    fanout: int = 2,
) -> DataFrame:
    """Drop lines that appear in a document with a smaller ``doc_id``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared by key: the line trimmed of ASCII whitespace, with A-Z lowercased.
    Lines with keys shorter than ``min_length`` are always kept, and the first document containing a key keeps all
    its occurrences. The corpus is processed in ``batches`` id ranges against a new set of sorted runs. The number
    of batches does not affect the result.

    A null or empty text counts as one empty line and is unchanged. Rows that share an id count as one document but
    are cleaned individually. Rows with a null id are excluded from matching and keep all their lines. Other columns
    pass through, but the two counts replace columns of the same name. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    runs = SortedRuns(
        spark,
        f"{get_shared_dir(spark)}/line-runs-{uuid.uuid4().hex}",
        shuffle_partitions(spark),
        fanout,
    )
    lines = store(_hash_lines(docs, min_length))
    batch_id = sum(
        ((col("doc_id") > bound).cast("int") for bound in _id_bounds(docs, batches)),
        lit(0),
    )
    first_occurrences = [
        runs.add(i, _min_doc_id_per_hash(lines.filter(batch_id == i)))
        for i in range(batches)
    ]
    return _keep_first_occurrences(docs, lines, union_by_name(first_occurrences))


def drop_duplicate_lines_incremental(
    docs: DataFrame,
    runs: SortedRuns,
    batch_id: int,
    *,
    min_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate one batch of a growing corpus like ``drop_duplicate_lines``. Earlier batches take precedence."""
    lines = store(_hash_lines(docs, min_length))
    return _keep_first_occurrences(
        docs, lines, runs.add(batch_id, _min_doc_id_per_hash(lines))
    )


def _id_bounds(docs: DataFrame, batches: int) -> list[int]:
    if batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [i / batches for i in range(1, batches + 1)]
    return (
        docs.agg(percentile_approx(col("doc_id").cast("long"), quantiles)).first()[0]
        or []
    )[:-1]


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.filter(col("doc_id").isNotNull()).select(
        row_key().alias("key"), text_or_empty().alias("text")
    )
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = with_column_once(lines, "stripped", btrim("line", lit(string.whitespace)))
    # For ASCII input, lower is equivalent to translate and several times faster.
    lowercased = when(
        length("stripped") == octet_length("stripped"), lower("stripped")
    ).otherwise(translate("stripped", string.ascii_uppercase, string.ascii_lowercase))
    digest = substring(unhex(sha2(lowercased, 256)), 1, _HASH_BYTES)
    return lines.filter(length("stripped") >= min_length).select(
        "key.*", "position", digest.alias("hash")
    )


def _min_doc_id_per_hash(lines: DataFrame) -> DataFrame:
    return lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))


def _keep_first_occurrences(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Drop lines first seen in another document. The join key includes the id, so common lines do not cause skew."""
    duplicates = lines.join(first_occurrences, ["doc_id", "hash"], "left_anti")
    dropped_by_row = duplicates.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        collect_set("position").alias("dropped")
    )
    joined = pack_row(docs, key=row_key()).join(
        dropped_by_row.hint("shuffle_hash"), "key", "left"
    )

    def join_kept_lines(text_lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(text_lines) - 1), "dropped")
        return array_join(
            transform(kept_positions, lambda position: text_lines[position]), "\n"
        )

    text = col("row.text").cast("string")
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unpack_row(
        joined,
        text=when(col("dropped").isNull(), text).otherwise(
            let(split(text, "\n"), join_kept_lines)
        ),
        n_lines=coalesce(n_line_feeds, lit(0)).cast("long") + 1,
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )
