"""Jobs that run each corpus operator over the full tables in a data directory, with production parameters.

Where a job's result can be expressed in SQL, an independent DuckDB reference query follows it.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from coldspot.llm.bpe import encode_documents
from coldspot.llm.corpus import (
    read_documents,
    read_embeddings,
    read_labels,
    text_or_empty,
)
from coldspot.llm.exact_copies import find_exact_duplicates
from coldspot.llm.lines import drop_duplicate_lines
from coldspot.llm.mixing import mix_sources
from coldspot.llm.near_copies import find_near_duplicates
from coldspot.llm.passages import drop_duplicate_passages
from coldspot.llm.quality import fit_quality, score_quality
from coldspot.llm.shards import write_training_shards
from coldspot.llm.similar_vectors import find_similar_vectors
from coldspot.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from coldspot.llm.vocabulary import load_vocabulary
from coldspot.runtime import get_shared_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
# (num_folds, fold_index): a document is held out from training if crc32(doc_id) % num_folds == fold_index.
QUALITY_FOLD = 3, 1
TOXICITY_FOLD = 4, 2


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical raw text, keeping the largest id in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equals AS (PARTITION BY coalesce(text, ''))
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in a document with a smaller id; return line counts and a hash of the remaining text."""
    deduped_df = drop_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS lost FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.75 on 5-word shingles, keeping each cluster's smallest id."""
    return find_near_duplicates(read_documents(spark, data_dir))


MINHASH_DEDUP_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in a document with a smaller id."""
    deduped_df = drop_duplicate_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = size("removed").cast("long").alias("n_passages_removed")
    return deduped_df.select("doc_id", n_removed, "n_chars_removed", "removed", "text")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95, keeping each cluster's smallest id."""
    return find_similar_vectors(read_embeddings(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one third of the labels held out, then score every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality(
        docs,
        read_labels(spark, data_dir, "quality").filter(~_is_held_out(*QUALITY_FOLD)),
    )
    return score_quality(docs, model).select(
        *_prediction_columns(QUALITY_FOLD, QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``predicted`` uses a global threshold, ``rejected`` a per-language one."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    scored_df = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored_df.select(
        *_prediction_columns(TOXICITY_FOLD, TOXICITY_THRESHOLD), "threshold", "rejected"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, with one quarter held out."""
    train_labels = read_labels(spark, data_dir, "toxic").filter(
        ~_is_held_out(*TOXICITY_FOLD)
    )
    return fit_toxicity(
        read_documents(spark, data_dir), train_labels, threshold=TOXICITY_THRESHOLD
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, smoothing: float = 0.5, seed: int = 0
) -> DataFrame:
    """Resample and shuffle the corpus at its original size, weighting each source by a power of its size."""
    return mix_sources(read_documents(spark, data_dir), smoothing=smoothing, seed=seed)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return its token count and hashes of the token ids and decoded bytes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded_df = encode_documents(
        docs, load_vocabulary(VOCABULARY, tokenizer_dir), decode=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: str = "epoch 0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a new directory as shuffled 2048-token sequences, and return their index."""
    folder = output_dir or f"{get_shared_dir(spark)}/shards-{uuid.uuid4().hex}"
    vocabulary = load_vocabulary(VOCABULARY, tokenizer_dir)
    return write_training_shards(
        read_documents(spark, data_dir), vocabulary, folder, key=key
    )


def _is_held_out(num_folds: int, fold_index: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
