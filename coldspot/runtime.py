"""Spark session utilities: the shared directory, reliable checkpoints and concurrent actions."""

import sys
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from coldspot.tables import Table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Below this many on-disk bytes per core, a scan may have fewer row groups than there are cores.
REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 << 20
MAX_TASKS_PER_CORE = 4
# Spark decodes 4096 rows per batch into one buffer per column, which overflows with megabyte-sized rows.
LARGE_ROWS_PER_BATCH = 32
# A Python worker holds several copies of a batch and does not release that memory. A task may have two workers.
PYTHON_BATCH_BYTES = 1 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="coldspot-"))
    return spark.sparkContext.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and observe a small aggregate in the same pass, avoiding a separate job."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, metric.alias("summary"))),
        observation.get["summary"],
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input with a high per-row cost across all cores. Large inputs are returned unchanged.

    Raw text compresses so well that a single Parquet row group can take minutes to parse. It compresses far less
    in a shuffle, so inputs that are already well partitioned are not reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
    return (
        df.repartition(cores, *keys)
        if is_small and not _is_well_partitioned(df, keys, cores)
        else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallel_tasks(spark: SparkSession) -> int:
    """Return a task count of a few per core, for small but compute-heavy stages that AQE would coalesce."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, min(shuffle_partitions(spark), cores * MAX_TASKS_PER_CORE))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all of them before raising the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scan_large_rows(
    spark: SparkSession, scan_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Create a Parquet scan or stream that uses a small reader batch size whenever it is executed.

    A scan keeps the settings of the session that created it, so using a cloned session avoids slowing other scans.
    """
    cloned_session = _clone_session_with_conf(
        spark, "spark.sql.parquet.columnarReaderBatchSize", LARGE_ROWS_PER_BATCH
    )
    return _bind_to_session(spark, scan_fn(cloned_session))


def checkpoint_large_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` using small Arrow batches, for plans that pass whole files or responses to Python.

    The plan runs in a cloned session, so concurrent jobs keep their own batch size.
    """
    cloned_session = _clone_session_with_conf(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        PYTHON_BATCH_BYTES,
    )
    return _bind_to_session(
        df.sparkSession, checkpoint(_bind_to_session(cloned_session, df))
    )


def literal_rows(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` from a few rows, such as run metrics. Missing fields are null."""
    columns = {name: [row.get(name) for row in rows] for name in table.columns}
    return spark.createDataFrame(pa.table(columns), table.schema)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_well_partitioned(df: DataFrame, keys: Sequence[str], cores: int) -> bool:
    """Check whether ``df`` is already distributed across all cores.

    True for a sort-merge join on ``keys`` with at least one shuffle partition per core, or for a file scan in which
    no file exceeds ``1 / cores`` of the total size.
    """
    node = df._jdf.queryExecution().sparkPlan()
    while (node_type := node.getClass().getSimpleName()) in (
        "ProjectExec",
        "FilterExec",
    ):
        node = node.child()
    if node_type == "SortMergeJoinExec":
        join_keys = [key.sql() for key in _scala_seq_to_list(node.leftKeys())]
        return join_keys == list(keys) and shuffle_partitions(df.sparkSession) >= cores
    if node_type == "FileSourceScanExec":
        file_sizes = [
            file.getLen()
            for file in _scala_seq_to_list(node.relation().location().allFiles())
        ]
        return max(file_sizes, default=0) * cores <= sum(file_sizes)
    return False


def _scala_seq_to_list(sequence: Any) -> list:
    """Convert a Scala sequence to a Python list."""
    return [sequence.apply(i) for i in range(sequence.size())]


def _clone_session_with_conf(spark: SparkSession, key: str, value: int) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(key, value)
    return cloned_session


def _bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )
