"""Corpus table readers and column helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has at least ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 column ``name`` from the labels table, aliasing the latter as ``label``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col(name).alias("label")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, which has at least ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a non-null key for joining results back to input rows. It distinguishes texts that share an id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct built by ``pack_row`` and add ``columns``, replacing input columns of the same name."""
    input_names = rows.schema["row"].dataType.names
    new_names = [name for name in columns if name not in map(str.lower, input_names)]
    return rows.select(
        *(
            columns.get(name.lower(), col("row")[name]).alias(name)
            for name in input_names + new_names
        )
    )
