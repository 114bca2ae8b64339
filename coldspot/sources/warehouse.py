"""A directory of Parquet tables with explicit schemas and file-level updates."""

import threading
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_format,
    expr,
    lit,
    struct,
    trunc,
    when,
)

from coldspot.operators.joins import null_safe_anti_join
from coldspot.operators.sets import union_by_name
from coldspot.operators.upsert import (
    OUTCOMES,
    UNTOUCHED,
    UPDATED,
    UpdateCondition,
    differs,
    is_change,
    merge,
)
from coldspot.runtime import checkpoint_with_metrics, scan_large_rows, get_shared_dir
from coldspot.sources.location import Location
from coldspot.sources.swaps import (
    finish_swap,
    new_version_dir,
    check_no_pending_swap,
    swap,
)
from coldspot.tables import Table

# Files below this size are compacted when their month changes, so small files do not accumulate.
SMALL_FILE_BYTES = 8 << 20
# An upsert that changes more months than this is a backfill. Its files are split only by year and task.
MAX_MONTH_RANGES = 12

# Concurrent loads share metadata tables, so appends to the same directory must be serialized.
_append_locks: dict[str, threading.Lock] = {}


@dataclass(frozen=True)
class Upsert:
    """A prepared merge of incoming rows into the part of a table they can affect, selected by ``in_scope``.

    ``rows`` is the result of ``merge``. It is checkpointed, so it stays valid when the table changes.
    """

    table: Table
    rows: DataFrame
    in_scope: Column
    changed_months: frozenset[date]
    outdated_files: frozenset[str]
    outcomes: dict[str, int]


class Warehouse:
    """Table storage for one job: ``NAME.parquet`` is read from ``data_dir`` and written to ``output_dir``.

    Once a table exists in ``output_dir``, that copy takes precedence. Use the same directory for both to
    update a warehouse in place, or separate directories to leave the input untouched. ``output_dir`` defaults
    to a new path under the cluster's shared directory. Only one job may write to a directory at a time, and
    tables not written by this class are never modified. New files are fully written to a staging directory
    before being swapped in, and any swap left incomplete by an earlier job is completed first.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.output_dir = str(
            output_dir or f"{get_shared_dir(spark)}/coldspot-{uuid.uuid4().hex}"
        ).rstrip("/")
        if output_dir:
            finish_swap(spark, self.output_dir)
        if self.data_dir != self.output_dir:
            check_no_pending_swap(spark, self.data_dir)

    def outputs(self) -> "Warehouse":
        """Return a warehouse over the output directory only, for tables that must start empty."""
        return Warehouse(self.spark, self.output_dir, self.output_dir)

    def draft(self) -> "Warehouse":
        """Return an empty staging warehouse for building and validating tables before ``take_over``."""
        staging_dir = f"{self.output_dir}/{new_version_dir()}"
        return Warehouse(self.spark, staging_dir, staging_dir)

    def take_over(self, staging: "Warehouse", tables: Collection[Table]) -> None:
        """Replace ``tables`` with their versions from a staging warehouse in a single swap."""
        staging_dir = staging.output_dir.removeprefix(f"{self.output_dir}/")
        table_dirs = [self._claim(table) for table in tables]
        old_paths = [
            table_dir
            for table_dir, table in zip(table_dirs, tables, strict=True)
            if self._is_written(table)
        ]
        swap(
            self.spark,
            self.output_dir,
            old_paths,
            {f"{staging_dir}/{table_dir}": table_dir for table_dir in table_dirs},
        )

    def path(self, table: Table) -> str:
        """Return the path the table is read from."""
        return (
            self._target(table)
            if self._is_written(table)
            else f"{self.data_dir}/{table.name}.parquet"
        )

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def read(self, table: Table, years: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruning a date-partitioned table to the given ``years``."""
        return self._scan(table, years).select(*table.columns)

    def read_or_empty(
        self, table: Table, years: Collection[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        if self.has(table):
            return self.read(table, years)
        return table.conform(
            self.spark.range(1).withColumns(dict.fromkeys(table.columns, lit(None)))
        ).limit(0)

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the given days from a date-partitioned table, skipping files outside their years and month range."""
        df = self.read_or_empty(table, {day.year for day in days}).filter(
            _in_date_range(table, days)
        )
        return df.filter(
            _null_safe_isin(table.dated_by, [f"date '{day}'" for day in days])
        )

    def replace(
        self, table: Table, rows: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Overwrite a derived table in full and return the stored result.

        Set ``clustered`` to skip the shuffle when the rows are already clustered by the partition columns.
        """
        self._write_whole(
            table,
            rows if clustered or not table.partitions else _rebalance(table, rows),
        )
        return self.read(table)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Like ``replace``, but infer the table schema from ``rows``."""
        return self.replace(Table(name, dict(rows.dtypes)), rows)

    def adopt(self, table: Table) -> DataFrame:
        """Copy an input table to the output directory if it is not already there, and return it."""
        if not self._is_written(table):
            self._write_whole(table, self.read(table))
        return self.read(table)

    def replace_years(
        self, table: Table, rows: DataFrame, years: Collection[int]
    ) -> None:
        """Overwrite the given year partitions of an existing output table. Years absent from ``rows`` end up empty."""
        table_dir, staging_dir = self._stage(
            table, _partitioned_writer(table, _rebalance(table, rows))
        )
        old_paths = [
            f"{table_dir}/{partition}"
            for partition in self._children(table_dir)
            if partition in {f"year={year}" for year in years}
        ]
        staged_moves = {
            f"{staging_dir}/{partition}": f"{table_dir}/{partition}"
            for partition in self._children(staging_dir)
        }
        swap(self.spark, self.output_dir, old_paths, staged_moves)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. If the table has a key, rows with existing keys are skipped, making retries idempotent."""
        rows = table.conform(rows)
        with _append_locks.setdefault(self._target(table), threading.Lock()):
            if table.key and self.has(table):
                rows, new_row_count = self._with_new_keys(table, rows)
                if self._is_written(table) and not new_row_count:
                    return
            if self._is_written(table):
                _partitioned_writer(table, _rebalance(table, rows)).mode(
                    "append"
                ).parquet(f"{self.output_dir}/{self._claim(table)}")
            else:
                self._write_whole(
                    table, _rebalance(table, self.read_or_empty(table).union(rows))
                )

    def upsert(
        self, table: Table, rows: DataFrame, replaces: UpdateCondition = differs
    ) -> None:
        """Upsert rows (one per key) into a date-partitioned table, evaluating them once, as micro-batches require."""
        self.apply(self.prepare(table, rows, replaces))

    def prepare(
        self, table: Table, rows: DataFrame, replaces: UpdateCondition = differs
    ) -> Upsert:
        """Prepare an upsert: merge the rows with existing data for the same months, without modifying the table."""
        self._check_writer(table)
        month = trunc(table.dated_by, "month")
        rows, months = checkpoint_with_metrics(rows, collect_set(month))
        in_scope = _in_months(table, months)
        merged_df = merge(
            table, self._with_files(table, months).filter(in_scope), rows, replaces
        )

        needs_rewrite = (col("outcome") == UPDATED) | col("_is_small")
        metrics = struct(
            collect_set(when(is_change(), month)),
            collect_set(when(needs_rewrite, struct(month, "_file"))),
            struct(
                *(
                    count_if(col("outcome") == outcome).alias(outcome)
                    for outcome in OUTCOMES
                )
            ),
        )
        merged_df, (changed_months, candidate_files, outcome_counts) = (
            checkpoint_with_metrics(merged_df, metrics)
        )
        outdated_files = frozenset(
            file
            for month_start, file in candidate_files
            if month_start in changed_months
        )
        return Upsert(
            table,
            merged_df.drop("_is_small"),
            in_scope,
            frozenset(changed_months),
            outdated_files,
            outcome_counts.asDict(),
        )

    def apply(self, upsert: Upsert) -> None:
        """Commit a prepared upsert: write new rows and rewrite only the files that need updating or compacting.

        Each changed month gets its own files. Other months in the rewritten files are copied without a shuffle.
        """
        table = upsert.table
        if not upsert.changed_months:
            return
        if not self._is_written(table):
            self._write_whole(
                table,
                union_by_name(
                    [upsert.rows, _rebalance(table, self._out_of_scope(upsert))]
                ),
            )
            return
        outdated_files = sorted(upsert.outdated_files)
        output_df = upsert.rows.filter(
            is_change()
            | _null_safe_isin("_file", [f"'{file}'" for file in outdated_files])
        )
        if outdated_files:
            paths = (f"{self._target(table)}/{file}" for file in outdated_files)
            outdated_df = self.spark.read.schema(table.schema).parquet(*paths)
            output_df = union_by_name([output_df, outdated_df.filter(~upsert.in_scope)])
        months = (
            upsert.changed_months
            if len(upsert.changed_months) <= MAX_MONTH_RANGES
            else []
        )
        file_prefix = when(
            _in_months(table, months), date_format(table.dated_by, "'month'-MM")
        ).otherwise("mixed")
        labelled_df = table.conform(output_df).withColumn(
            "files", concat_ws("_", F.year(table.dated_by), file_prefix)
        )
        table_dir, staging_dir = self._stage(
            table, labelled_df.write.partitionBy("files")
        )
        staged_moves = {}
        for partition in self._children(staging_dir):
            year, label = partition.removeprefix("files=").split("_")
            for file in self._children(f"{staging_dir}/{partition}"):
                staged_moves[f"{staging_dir}/{partition}/{file}"] = (
                    f"{table_dir}/year={year}/{label}-{file}"
                )
        swap(
            self.spark,
            self.output_dir,
            [f"{table_dir}/{file}" for file in outdated_files],
            staged_moves,
        )

    def with_outcomes(self, upsert: Upsert) -> DataFrame:
        """Return the full table as it stands after the upsert, with each row's merge ``outcome``."""
        untouched_df = self._out_of_scope(upsert).withColumn("outcome", lit(UNTOUCHED))
        return union_by_name([upsert.rows.drop("stored", "_file"), untouched_df])

    def _scan(self, table: Table, years: Collection[int] | None) -> DataFrame:
        def read_parquet(spark: SparkSession) -> DataFrame:
            return spark.read.schema(table.schema).parquet(self.path(table))

        df = (
            scan_large_rows(self.spark, read_parquet)
            if table.large_rows
            else read_parquet(self.spark)
        )
        if years is None:
            return df
        return df.filter(
            _null_safe_isin(
                "year" if "year" in df.columns else f"year({table.dated_by})", years
            )
        )

    def _with_files(self, table: Table, months: Collection[date]) -> DataFrame:
        """Read the date range spanning ``months``, adding each row's source ``_file`` and its ``_is_small`` flag."""
        if not (months and self.has(table)):
            return (
                self.read_or_empty(table)
                .limit(0)
                .selectExpr("*", "'' as _file", "false as _is_small")
            )
        file_expr = f"concat('year=', year({table.dated_by}), '/', _metadata.file_name) as _file"
        df = self._scan(table, {month.year for month in months}).filter(
            _in_date_range(table, months)
        )
        return df.selectExpr(
            *table.columns,
            file_expr,
            f"_metadata.file_size < {SMALL_FILE_BYTES} as _is_small",
        )

    def _with_new_keys(self, table: Table, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the rows with new keys and their count, skipping files outside the incoming key range."""
        key_ranges = (struct(F.min(name), F.max(name)) for name in table.key)
        rows, (row_count, *key_ranges) = checkpoint_with_metrics(
            rows, struct(count("*"), *key_ranges)
        )
        if not row_count:
            return rows, 0
        existing_df = self.read(table)
        for name, bounds in zip(table.key, key_ranges, strict=True):
            lower, upper = (
                lit(bound if bound is None else str(bound)).cast(table.columns[name])
                for bound in bounds
            )
            existing_df = existing_df.filter(
                col(name).between(lower, upper) | col(name).isNull()
            )
        return checkpoint_with_metrics(
            null_safe_anti_join(rows, existing_df, table.key), count("*")
        )

    def _out_of_scope(self, upsert: Upsert) -> DataFrame:
        return self.read_or_empty(upsert.table).filter(~upsert.in_scope)

    def _target(self, table: Table) -> str:
        return f"{self.output_dir}/{table.name}.parquet"

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.output_dir}/{path}")

    def _children(self, path: str) -> list[str]:
        return self._at(path).children()

    def _is_written(self, table: Table) -> bool:
        return Location(self.spark, self._target(table)).exists()

    def _check_writer(self, table: Table) -> bool:
        """Return whether coldspot manages the table. Raise if its recorded load mode (batch or stream) differs."""
        marker = self._at(f"_managed/{table.name}")
        if not marker.exists():
            return False
        if (marker.read_text() == "stream") != table.streamed:
            raise FileExistsError(
                f"{self._target(table)} may be loaded either in batches or as a stream, not both"
            )
        return True

    def _claim(self, table: Table) -> str:
        """Mark the table as managed and return its directory name. Raise if an unmanaged table occupies that path."""
        if not self._check_writer(table):
            if self._is_written(table):
                raise FileExistsError(
                    f"{self._target(table)} was not written by coldspot; use another output folder"
                )
            self._at(f"_managed/{table.name}").write_text(
                "stream" if table.streamed else "batch"
            )
        return f"{table.name}.parquet"

    def _stage(self, table: Table, writer: DataFrameWriter) -> tuple[str, str]:
        """Write to a staging directory. Return the table and staging paths, both relative to ``output_dir``."""
        table_dir = self._claim(table)
        staging_dir = new_version_dir()
        writer.parquet(f"{self.output_dir}/{staging_dir}")
        return table_dir, staging_dir

    def _write_whole(self, table: Table, rows: DataFrame) -> None:
        table_dir, staging_dir = self._stage(table, _partitioned_writer(table, rows))
        if self._is_written(table):
            swap(self.spark, self.output_dir, [table_dir], {staging_dir: table_dir})
        else:
            self._at(staging_dir).rename_to(self._at(table_dir))


def _null_safe_isin(expression: str, literals: Collection[int | str]) -> Column:
    """Build an ``IN`` predicate that is never null. Using SQL text keeps it fast to build for hundreds of values."""
    in_list = ", ".join(map(str, literals))
    return (
        expr(f"{expression} is not null and {expression} in ({in_list})")
        if literals
        else lit(False)
    )


def _in_months(table: Table, month_starts: Collection[date]) -> Column:
    return _null_safe_isin(
        f"trunc({table.dated_by}, 'month')", [f"date '{day}'" for day in month_starts]
    )


def _in_date_range(table: Table, days: Collection[date]) -> Column:
    """Match dates from the earliest day through the latest day's month end, enabling Parquet min/max file skipping."""
    return expr(
        f"{table.dated_by} between date '{min(days)}' and last_day('{max(days)}')"
        if days
        else "false"
    )


def _with_partition_columns(table: Table, rows: DataFrame) -> DataFrame:
    rows = table.conform(rows)
    return rows.withColumn("year", F.year(table.dated_by)) if table.dated_by else rows


def _rebalance(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows so that small partitions produce one file each and large ones are split across tasks."""
    return _with_partition_columns(table, rows).hint("rebalance", *table.partitions)


def _partitioned_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    return _with_partition_columns(table, rows).write.partitionBy(*table.partitions)
