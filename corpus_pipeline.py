"""Corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal, source mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last
preserve their input columns. See the operator that each stage calls for its handling of nulls, duplicate rows and
empty tables.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from coldspot.llm.bpe import encode_documents
from coldspot.llm.corpus import pack_row, read_documents, unpack_row, text_or_empty
from coldspot.llm.lines import drop_duplicate_lines
from coldspot.llm.mixing import mix_sources
from coldspot.llm.near_copies import drop_near_duplicates
from coldspot.llm.queries import VOCABULARY, toxicity_model
from coldspot.llm.stages import shuffle_cleanup
from coldspot.llm.toxicity import drop_toxic
from coldspot.llm.vocabulary import load_vocabulary
from coldspot.runtime import get_shared_dir


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document and recompute ``n_chars`` for the affected documents."""
    deduped_df = drop_duplicate_lines(
        pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(deduped_df, text=col("text"), n_chars=n_chars)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to upweight smaller sources and shuffle the row order. Copies of a document share its id."""
    return unpack_row(
        mix_sources(
            pack_row(docs, doc_id=col("doc_id"), text=col("text"), source=col("source"))
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed ``token_ids`` and flag whether they decode to the original text."""
    texts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    encoded_df = encode_documents(texts_df, load_vocabulary(VOCABULARY), decode=True)
    round_trips = sha2("decoded", 256) == col("text_sha256")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as ``NAME.parquet`` under a new ``output_dir`` and read back by the next stage.
    By default, ``output_dir`` is created in the cluster's shared directory.
    """
    run_dir = output_dir or f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{run_dir}/{name}.parquet")
    return docs
