"""Schemas, keys and partition layouts of the tables shared across jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

MEASURE = "decimal(18,6)"
DIFFERENCE = "decimal(19,6)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by the ``split_by`` columns and the year of ``dated_by``.

    ``large_rows`` marks tables in which a single value can be megabytes in size. ``streamed`` marks tables with
    columns that only their streaming job populates, so batch jobs must not write to them.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    split_by: tuple[str, ...] = ()
    large_rows: bool = False
    streamed: bool = False

    @property
    def partitions(self) -> tuple[str, ...]:
        return (*self.split_by, "year") if self.dated_by else self.split_by

    @property
    def values(self) -> tuple[str, ...]:
        """The names of the non-key columns."""
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"cast(`{name}` as {dtype}) as `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def with_columns(self, **columns: str):
        """Return a copy of this definition with extra columns, which readers using the base schema do not see."""
        return replace(self, columns=self.columns | columns)


@dataclass(frozen=True, kw_only=True)
class Fact(Table):
    """A star schema fact table with one ``measure`` per date and ``region``, loaded from a single ``source``."""

    source: str
    measure: str
    region: str

    def to_common(self, df: DataFrame) -> DataFrame:
        """Convert fact rows to the common schema, which uses ``source``, ``region_key`` and ``value``."""
        renamed_df = df.withColumnsRenamed(
            {self.region: "region_key", self.measure: "value"}
        )
        return renamed_df.withColumns(
            {"value": col("value").cast(MEASURE), "source": lit(self.source)}
        )

    def from_common(self, df: DataFrame) -> DataFrame:
        """Filter common-schema rows to this fact's source and restore its column names and measure type."""
        source_df = df.filter(col("source") == self.source).drop("source")
        typed_df = source_df.withColumn(
            "value", col("value").cast(self.columns[self.measure])
        )
        return typed_df.withColumnsRenamed(
            {"region_key": self.region, "value": self.measure}
        )


def _make_fact(source: str, measure: str, dtype: str, region: str) -> Fact:
    columns = {"date": "date", measure: dtype, region: "bigint"}
    return Fact(
        f"fact_{source}",
        columns,
        ("date", region),
        "date",
        source=source,
        measure=measure,
        region=region,
    )


# Every record as the provider published or republished it. Rows with the same obs_id are duplicates.
OBSERVATIONS = Table(
    "observations",
    dict(
        obs_id="bigint",
        series_id="string",
        period="date",
        value=MEASURE,
        published_at=TIMESTAMP,
    ),
)
# One API response per page of a historical pull. The status is null if no response was received.
API_PAGES = Table(
    "api_pages",
    dict(
        pull_id="bigint",
        source="string",
        series_id="string",
        page_offset="int",
        status="int",
        fetched_at=TIMESTAMP,
        body="string",
    ),
    large_rows=True,
)
# Landed JSON files and fixed-width reports, one whole file per row.
FEED_FILES = Table(
    "feed_files",
    dict(
        path="string",
        source="string",
        series_id="string",
        modification_time=TIMESTAMP,
        content="string",
    ),
    key=("path",),
    large_rows=True,
)
REPORT_FILES = Table(
    "report_files",
    dict(
        path="string", archive="string", modification_time=TIMESTAMP, content="string"
    ),
    key=("path",),
    large_rows=True,
)
# Request log for the report archives. fetch_id increases over time; is_root marks a top-level listing.
ARCHIVE_FETCHES = Table(
    "archive_fetches",
    dict(
        fetch_id="bigint",
        archive="string",
        url="string",
        is_root="boolean",
        status="int",
        fetched_at=TIMESTAMP,
        body="string",
    ),
    key=("fetch_id",),
    large_rows=True,
)

# Reference tables: the series to ingest and the weights for aggregating states into regions.
SERIES_CATALOG = Table(
    "series_catalog",
    dict(
        series_id="string",
        source="string",
        region_key="bigint",
        region_name="string",
        region_code="string",
        units="string",
    ),
    key=("series_id",),
    split_by=("source",),
)
STATE_WEIGHTS = Table(
    "state_weights",
    dict(archive="string", state="string", region_key="bigint", population="bigint"),
    key=("archive", "state"),
)

# Star schema dimension and fact tables.
DIM_DATE = Table(
    "dim_date",
    dict(
        date="date",
        week_number="int",
        month_number="int",
        quarter_number="int",
        year="int",
        day_name="string",
        month_name="string",
        start_of_week="date",
        start_of_month="date",
        start_of_quarter="date",
        start_of_year="date",
    ),
    key=("date",),
)
DIM_REGION = Table(
    "dim_region",
    dict(
        region_key="bigint",
        region_name="string",
        region_code="string",
        benchmark_key="bigint",
    ),
    key=("region_key",),
)
GAS_PRICE = _make_fact("gas_price", "gas_price", MEASURE, "price_region")
GAS_STORAGE = _make_fact("gas_storage", "gas_total", MEASURE, "storage_region")
DEGREE_DAYS = _make_fact("degree_days", "degree_days", "int", "degree_day_region")
FACTS = (GAS_PRICE, GAS_STORAGE, DEGREE_DAYS)

# Ingestion audit tables.
FILE_LEDGER = Table(
    "file_ledger",
    dict(
        source="string",
        path="string",
        modification_time=TIMESTAMP,
        length="bigint",
        processed_at=TIMESTAMP,
    ),
    split_by=("source",),
)
QUARANTINE = Table(
    "quarantined_files",
    dict(
        source="string",
        path="string",
        modification_time=TIMESTAMP,
        reason="string",
        position="int",
    ),
    key=("source", "path", "modification_time"),
)
REJECTED_ROWS = Table(
    "rejected_rows",
    dict(
        source="string",
        path="string",
        region_key="bigint",
        date="date",
        value=MEASURE,
        reason="string",
        modification_time=TIMESTAMP,
    ),
    key=("source", "path", "region_key", "date"),
)
