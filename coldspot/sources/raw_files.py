"""Read raw files from either a landing folder or the file tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coldspot.functions.text import size_in_bytes
from coldspot.operators.joins import broadcast_if_small
from coldspot.operators.sets import union_by_name
from coldspot.runtime import repartition_if_small
from coldspot.sources import ledger
from coldspot.sources.landing import LandingZone
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DEGREE_DAYS, FEED_FILES, REPORT_FILES


def with_listing_columns(files: DataFrame) -> DataFrame:
    """Add the ``source`` and ``length`` columns of a folder listing to file table rows."""
    if "source" not in files.columns:
        files = files.withColumn("source", lit(DEGREE_DAYS.source))
    return files.withColumn("length", size_in_bytes("content"))


def feed_files(warehouse: Warehouse) -> DataFrame:
    """Read the feed file table and prepare it for parsing."""
    return with_listing_columns(
        repartition_if_small(warehouse.read(FEED_FILES), "path")
    )


def report_files(warehouse: Warehouse) -> DataFrame:
    """Read the report file table and prepare it for parsing."""
    return with_listing_columns(
        repartition_if_small(warehouse.read(REPORT_FILES), "path")
    )


def list_landed_files(warehouse: Warehouse) -> DataFrame:
    """List the files in both file tables, with ``file_kind`` set to ``feed`` or ``report``."""
    return union_by_name(
        with_listing_columns(warehouse.read(table)).select(
            lit(kind).alias("file_kind"),
            "path",
            "source",
            "modification_time",
            "length",
        )
        for kind, table in (("feed", FEED_FILES), ("report", REPORT_FILES))
    )


class RawFileSource:
    """Provides a load's input files from ``landing_dir`` if given, otherwise from the file tables.

    Each source's listing is cached, so files that arrive later are ignored until the next run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing_dir: str | None = None,
        reload_changed: bool = False,
    ):
        self._warehouse = warehouse
        self._landing = LandingZone(warehouse, landing_dir) if landing_dir else None
        self._reload_changed = reload_changed
        self._listed: dict[str, DataFrame] = {}

    def files(self, source: str) -> DataFrame:
        """Return all files for a source."""
        if source not in self._listed:
            self._listed[source] = (
                self._landing.list(source) if self._landing else self._packed(source)
            )
        return self._listed[source]

    def feeds_and_reports(self) -> tuple[DataFrame, DataFrame]:
        """Split all files into feeds and reports. Any non-report file is a feed, even if no job loads its source."""
        if not self._landing:
            return tuple(
                with_listing_columns(self._warehouse.read(table))
                for table in (FEED_FILES, REPORT_FILES)
            )
        files = self._landing.list()
        is_report = col("source") == DEGREE_DAYS.source
        return files.filter(~is_report), files.filter(is_report)

    def pending(self, source: str) -> DataFrame:
        """Return the unprocessed files, plus those changed since processing if ``reload_changed`` is set."""
        files = self.files(source)
        if not self._reload_changed:
            return ledger.filter_unprocessed(self._warehouse, files)
        return files.join(
            broadcast_if_small(self._new_or_changed(files)), "path", "left_semi"
        )

    def skipped_paths(self, source: str) -> DataFrame:
        """Return the paths of files that are not pending according to the current ledger."""
        files = self.files(source)
        if not self._reload_changed:
            return files.select("path").join(
                ledger.recorded_paths(self._warehouse), "path", "left_semi"
            )
        return files.select("path").join(
            self._new_or_changed(files), "path", "left_anti"
        )

    def processed(self, source: str) -> DataFrame:
        """Return the files recorded in the ledger."""
        return ledger.filter_processed(self._warehouse, self.files(source))

    def open(self, files: DataFrame) -> DataFrame:
        """Return the given files with their ``content``."""
        return (
            self._landing.open(files)
            if self._landing
            else repartition_if_small(files, "path")
        )

    def _packed(self, source: str) -> DataFrame:
        table = REPORT_FILES if source == DEGREE_DAYS.source else FEED_FILES
        return with_listing_columns(self._warehouse.read(table)).filter(
            col("source") == source
        )

    def _new_or_changed(self, files: DataFrame) -> DataFrame:
        listing = files.select("path", "modification_time", "length")
        return ledger.filter_new_or_changed(self._warehouse, listing).select("path")
