"""Structured Streaming helpers for reading tables and landing directories and writing to a warehouse."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, make_valid_utf8
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from coldspot.runtime import checkpoint_with_metrics, scan_large_rows, session_settings
from coldspot.sources.landing import FILE_SCAN_OPTIONS, FILE_SCAN_SCHEMA, LandingZone
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import Table

MAX_BYTES_PER_BATCH = 256 << 30
AQE_SETTING = "spark.sql.adaptive.enabled"

# State grows with key cardinality, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A named streaming query that writes to a warehouse. Checkpoints and state are stored beside its output tables."""

    warehouse: Warehouse
    name: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read_table(self, table: Table) -> DataFrame:
        """Read the table's Parquet files as a streaming DataFrame."""
        if not self.warehouse.has(table):
            raise FileNotFoundError(f"{self.warehouse.path(table)} does not exist")
        # The file source requires a directory or a glob; using a glob also supports single-file tables.
        parent_dir, _, name = self.warehouse.path(table).rpartition("/")

        def scan(spark: SparkSession) -> DataFrame:
            return (
                self._reader(spark)
                .schema(table.schema)
                .parquet(f"{parent_dir}/{{{name}}}")
            )

        return (
            scan_large_rows(self.warehouse.spark, scan)
            if table.large_rows
            else scan(self.warehouse.spark)
        )

    def read_landing(self, landing_dir: str, *sources: str) -> DataFrame:
        """Stream the raw landing files of the given sources, with ``content`` decoded as UTF-8."""
        landing = LandingZone(self.warehouse, landing_dir)
        reader = (
            self._reader(self.warehouse.spark)
            .format("binaryFile")
            .options(**FILE_SCAN_OPTIONS)
        )
        files_df = reader.schema(FILE_SCAN_SCHEMA).load(
            f"{landing.folder}/{{{','.join(sources)}}}"
        )
        text = make_valid_utf8(col("content").cast("string"))
        return landing.describe_scan(files_df).withColumn("content", text)

    def run(self, df: DataFrame, write_batch: Callable[[DataFrame], None]) -> None:
        """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent under replay."""
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, _: int) -> None:
            # Stateful streaming disables AQE, but the writes need it to size output files and handle skew.
            with session_settings(
                batch_df.sparkSession, {AQE_SETTING: spark.conf.get(AQE_SETTING)}
            ):
                write_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.output_dir}/_progress/{self.name}",
            )
            .trigger(**trigger)
        )
        query = _start_query(spark, writer)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        """Build a rate-limited reader, overriding the one-week ``maxFileAge`` that would skip backfilled files."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def checkpoint_with_dates(
    table: Table, updates_df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Checkpoint a batch for a date-partitioned table and collect its distinct dates, which have low cardinality."""
    return checkpoint_with_metrics(updates_df, collect_set(table.dated_by))


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, temporarily defaulting unset state store options since it copies the session config on start."""
    with _start_lock:
        state_conf = {
            name: spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        with session_settings(spark, state_conf):
            return writer.start()
