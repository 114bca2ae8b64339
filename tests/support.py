"""Helpers for building small test inputs and inspecting results."""

import json
import os
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from coldspot import tables

INPUT_TABLES = (
    tables.OBSERVATIONS,
    tables.API_PAGES,
    tables.FEED_FILES,
    tables.REPORT_FILES,
    tables.ARCHIVE_FETCHES,
    tables.FILE_LEDGER,
    tables.SERIES_CATALOG,
    tables.STATE_WEIGHTS,
    tables.DIM_REGION,
    *tables.FACTS,
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    tables.TIMESTAMP: pa.timestamp("us"),
    tables.MEASURE: pa.decimal128(18, 6),
}
# Tests can specify dates, timestamps and decimal measures as strings.
TYPE_PARSERS = {
    "date": date.fromisoformat,
    tables.TIMESTAMP: datetime.fromisoformat,
    tables.MEASURE: Decimal,
}

# Disable automatic broadcast joins so small test tables use the same join strategies as large tables on a cluster.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

day = date.fromisoformat


def fridays(start_date: str, count: int) -> list[date]:
    assert day(start_date).weekday() == 4
    return [day(start_date) + timedelta(weeks=week) for week in range(count)]


def write_rows(path: Path, table: tables.Table, rows: list[tuple]) -> None:
    """Write tuples in the table's column order to Parquet, filling missing trailing values with nulls."""
    columns = {}
    for i, (name, data_type) in enumerate(table.columns.items()):
        values = [row[i] if i < len(row) else None for row in rows]
        if data_type in TYPE_PARSERS:
            values = [
                None if value is None else TYPE_PARSERS[data_type](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    for table in INPUT_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def write_landing_file(
    folder: Path, name: str, content: str, landed_at: str = "2026-03-20"
) -> None:
    """Write a raw file to a landing directory and set its modification time to ``landed_at`` (UTC)."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    mtime = datetime.fromisoformat(landed_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def feed_text(readings: dict[str, object]) -> str:
    return json.dumps(
        [{"period": period, "value": value} for period, value in readings.items()],
        indent=1,
    )


def page_text(*elements: str) -> str:
    return '{"response": {"data": [' + ", ".join(elements) + "]}}"


def report_text(
    report_date: str, *state_values: tuple[str, object], line_end: str = "\n"
) -> str:
    """Build a report with the date on line 2 and the given states from line 4, after the start marker."""
    body = [
        f" {state:<17}{value:>5}    12"
        for state, value in [("ALABAMA", 1), *state_values]
    ]
    return line_end.join(
        [
            "WEEKLY HEATING",
            f" LAST DATE OF THE WEEK IS {report_date}",
            *body,
            " REGION",
            "",
        ]
    )


def listing_text(*links: str | tuple[str, str]) -> str:
    """Build an HTML directory listing. Each link is an href or an ``(href, text)`` pair."""
    pairs = [(link, link) if isinstance(link, str) else link for link in links]
    return (
        "<html><body>"
        + "".join(f'<a href="{href}">{text}</a>\n' for href, text in pairs)
        + "</body></html>"
    )


def sorted_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Float columns are compared last because they may differ by rounding error."""
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=lambda i: i in float_indices)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return sorted_rows(
        [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    )


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by its final physical plan."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def stored(folder: Path | str, table: str, columns: str = "*") -> list[tuple]:
    """Read a stored table with DuckDB, as an external consumer would, and return its sorted rows."""
    return sorted_rows(
        duckdb.execute(
            f"SELECT {columns} FROM '{folder}/{table}.parquet/**/*.parquet'"
        ).fetchall()
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def read_visible_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of all files under ``folder`` by relative path, skipping those Spark treats as hidden."""
    relative_paths = (
        file.relative_to(folder) for file in Path(folder).rglob("*") if file.is_file()
    )
    visible_paths = (
        path
        for path in relative_paths
        if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (Path(folder) / path).read_bytes() for path in visible_paths}
