"""An append-only set of hashes, stored as LSM-style sorted runs of bucketed Parquet."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldspot.operators.sets import union_by_name
from coldspot.runtime import session_settings
from coldspot.sources.location import Location

# Without this setting, Spark re-sorts already sorted buckets before a sort-merge join.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class SortedRuns:
    """Index of the ``hash`` values seen in numbered batches, each with the ``doc_id`` of its first occurrence.

    Each batch writes one level-0 run, and ``fanout`` runs at one level are compacted into a single run at the next,
    so the number of runs to check grows logarithmically with the batch count. All runs share the same bucketing and
    sort order: a batch is shuffled once and sort-merge joined with each run, and lookups never shuffle the history.

    The live runs are determined by the batch id alone, and each run is committed atomically. Any session can
    therefore resume from the same folder, and a batch can be retried after a crash. Compacted runs are not deleted.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fanout: int = 4

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError("fanout must be at least 2")

    def add(self, batch_id: int, hashes: DataFrame) -> DataFrame:
        """Store and return the hashes not seen in earlier batches. Input must be distinct; batch ids start at 0."""
        current_run = range(batch_id, batch_id + 1)
        if not self._place(current_run).exists():
            for previous_run in self.runs_before(batch_id):
                hashes = hashes.join(
                    self._compacted(previous_run).hint("merge"), "hash", "left_anti"
                )
            self._write(
                current_run,
                hashes if batch_id else hashes.repartition(self.buckets, "hash"),
            )
        return self._read(current_run)

    def runs_before(self, batch_id: int) -> list[range]:
        """Return the batch range covered by each live run, oldest and largest first.

        The number of runs at each level is the corresponding digit of ``batch_id`` in base ``fanout``.
        """
        runs, run_size = [], 1
        while batch_id:
            if batch_id % (run_size * self.fanout):
                runs.insert(0, range(batch_id - run_size, batch_id))
                batch_id -= run_size
            else:
                run_size *= self.fanout
        return runs

    def _compacted(self, batch_ids: range) -> DataFrame:
        if not self._place(batch_ids).exists():
            if len(batch_ids) == 1:
                raise FileNotFoundError(
                    f"batch {batch_ids[0]} was not added to {self.folder} in {self.buckets} buckets"
                )
            child_size = len(batch_ids) // self.fanout
            child_runs = [
                self._compacted(range(start, start + child_size))
                for start in batch_ids[::child_size]
            ]
            self._write(
                batch_ids, union_by_name(child_runs).repartition(self.buckets, "hash")
            )
        return self._read(batch_ids)

    def _place(self, batch_ids: range) -> Location:
        return Location(
            self.spark,
            f"{self.folder}/buckets-{self.buckets}/run-{batch_ids[0]}-{batch_ids[-1]}",
        )

    def _write(self, batch_ids: range, hashes: DataFrame) -> None:
        table_name = _generate_table_name()
        staging_dir = Location(
            self.spark, f"{self.folder}/buckets-{self.buckets}/_{table_name}"
        )
        writer = (
            hashes.select("hash", "doc_id")
            .write.bucketBy(self.buckets, "hash")
            .sortBy("hash")
        )
        with session_settings(self.spark, SORTED_BUCKET_SCAN_CONF):
            writer.saveAsTable(
                table_name, format="parquet", path=staging_dir.qualified()
            )
        self.spark.sql(f"DROP TABLE {table_name}")
        staging_dir.rename_to(self._place(batch_ids))

    def _read(self, batch_ids: range) -> DataFrame:
        """Read a run through a short-lived external table, since Spark gets bucket metadata only from the catalog."""
        table_name = _generate_table_name()
        path = (
            self._place(batch_ids).qualified().replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} (hash binary, doc_id bigint) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        run_df = self.spark.table(table_name).select("hash", "doc_id")
        self.spark.sql(f"DROP TABLE {table_name}")
        return run_df


def _generate_table_name() -> str:
    return f"coldspot_run_{uuid.uuid4().hex}"
