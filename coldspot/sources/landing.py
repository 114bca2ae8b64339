"""The landing zone: raw files under ``SOURCE/SERIES/NAME`` and ``degree_days/ARCHIVE/YEAR/NAME``.

A single-market deployment may also store files directly under ``SOURCE``; these belong to the seeded series.

Spark's writers choose their own file names, and its listing runs on one machine and skips empty and hidden files.
Tasks therefore write, list and read these files directly through Arrow's file systems. The folder must be
accessible from every executor.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    replace,
    size,
    split,
    substr,
    transform,
    try_url_decode,
    when,
)

from coldspot.functions.dates import as_utc
from coldspot.runtime import (
    PYTHON_BATCH_BYTES,
    checkpoint,
    checkpoint_large_rows,
    parallel_tasks,
    register_pickle_by_value,
)
from coldspot.settings import RAW_ROOT
from coldspot.sources.location import Location
from coldspot.sources.seeds import FLAT_FOLDER_DEFAULT_IDS
from coldspot.sources.warehouse import Warehouse

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

FILE_SCAN_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_SCAN_OPTIONS = {"recursiveFileLookup": True, "ignoreMissingFiles": True}

# Characters that would allow path traversal, break a Hadoop path, or hide the file from Spark's listing.
_UNSAFE_CHARS_PATTERN = re.compile(r"[%/:\\\x00-\x1f]|\A[._]")
_MAX_NAME_BYTES = 255
# Neither marker can occur in an escaped name. The first joins the path segments that a long name is split into.
_CONTINUATION_MARKER = "%+/+"
_EMPTY_NAME = "%empty"
_TEMP_FILE_PREFIX = ".coldspot-unfinished-"
_FILE_SCHEMA = "stored_as string, modificationTime timestamp, length bigint"
# The listing is redistributed across tasks at each folder level: source, series or archive, and year.
_LISTING_LEVELS = 3
_FILES_PER_BATCH = 1000


class LandingZone:
    """Writes, lists and reads raw files. The folder defaults to ``raw`` under the job's output folder.

    The file metadata columns are ``stored_as`` (path relative to the folder), ``path`` (the ledger key),
    ``source``, ``series_id`` or ``archive``, ``modification_time`` and ``length``.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        self.spark = warehouse.spark
        self.folder = str(folder or f"{warehouse.output_dir}/raw").rstrip("/")
        self._tasks = parallel_tasks(self.spark)
        self._location = Location(self.spark, self.folder)
        self._uri = self._location.uri()

    def write(
        self, rows: DataFrame, names: Sequence[Column | str], text: Column, *order: str
    ) -> DataFrame:
        """Write ``text`` to the path whose segments are ``names``, and return the written files' metadata.

        Rows with the same names are streamed into one file, sorted by ``order``. Each file is renamed to its
        final name only when complete, so task retries and reruns are safe.
        """
        self._location.make_folder()
        by_file = rows.withColumn("names", array(*names)).repartition(
            self._tasks, "names"
        )
        parts = by_file.sortWithinPartitions("names", *order).select(
            "names", text.alias("text")
        )
        return _with_file_metadata(
            checkpoint_large_rows(
                parts.mapInArrow(partial(_write_files, self._uri), _FILE_SCHEMA)
            )
        )

    def list(self, source: str = "") -> DataFrame:
        """List the files of one source or the whole folder, including hidden and empty ones, without opening them."""
        if not self._location.exists():
            raise FileNotFoundError(f"the landing folder {self.folder} does not exist")
        null_columns = expr("timestamp(null) as modificationTime"), expr(
            "bigint(null) as length"
        )
        entries = self.spark.range(0, 1, numPartitions=1).select(
            lit(source).alias("stored_as"), *null_columns
        )
        for level in range(1 if source else 0, _LISTING_LEVELS + 1):
            partitioned = (
                entries.repartition(self._tasks, "stored_as") if level > 1 else entries
            )
            entries = partitioned.mapInArrow(
                partial(_list_folders, self._uri, level == _LISTING_LEVELS),
                _FILE_SCHEMA,
            )
        return _with_file_metadata(checkpoint(entries))

    def skipped_by_scans(self, source: str) -> DataFrame:
        """List the files that Spark's file sources skip: empty files and those with a hidden path segment."""
        return self.list(source).filter(
            (col("length") == 0) | col("stored_as").rlike(r"/[._]|\._COPYING_(/|\z)")
        )

    def open(self, files: DataFrame) -> DataFrame:
        """Add ``content`` to a file listing. Filter the listing first to avoid reading unneeded files.

        Files that are missing or lack read permission are logged and skipped, so they stay pending for the next run.
        """
        schema = files.withColumn("content", lit(None).cast("string")).schema
        with_content = files.repartition(self._tasks, "path").mapInArrow(
            partial(_read_files, self._uri), schema
        )
        return with_content.filter(col("content").isNotNull())

    def describe_scan(self, scan: DataFrame) -> DataFrame:
        """Add the file metadata columns to a ``binaryFile`` scan or stream over this folder."""
        relative_path = substr("path", lit(len(self._location.qualified()) + 2))
        return _with_file_metadata(scan.withColumn("stored_as", relative_path))


def _with_file_metadata(files: DataFrame) -> DataFrame:
    escaped_names = split(replace("stored_as", lit(_CONTINUATION_MARKER)), "/")
    files = files.withColumn("names", transform(escaped_names, _unescape))
    names = col("names")
    default_id = coalesce(
        *(
            when(names[0] == source, seed_id)
            for source, seed_id in FLAT_FOLDER_DEFAULT_IDS.items()
        )
    )
    series_or_archive = when(size(names) > 2, names[1]).otherwise(default_id)
    metadata_columns = {
        "path": concat_ws("/", lit(RAW_ROOT), names),
        "source": names[0],
        "series_id": series_or_archive,
        "archive": series_or_archive,
        "modification_time": as_utc("modificationTime"),
    }
    return files.withColumns(metadata_columns).drop("names", "modificationTime")


def _unescape(name: Column) -> Column:
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name == _EMPTY_NAME, "").otherwise(coalesce(decoded, name))


def _escape(name: str) -> str:
    """Percent-encode unsafe characters, since names come from remote listings. The encoding is lossless."""
    escaped = (
        _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", name)
        or _EMPTY_NAME
    )
    if len(escaped.encode()) <= _MAX_NAME_BYTES:
        return escaped
    chunk_size = (_MAX_NAME_BYTES - len(_CONTINUATION_MARKER)) // max(
        len(char.encode()) for char in escaped
    )
    return _CONTINUATION_MARKER.join(
        escaped[i : i + chunk_size] for i in range(0, len(escaped), chunk_size)
    )


def _to_listing_batches(
    root: str, file_infos: Iterator[FileInfo]
) -> Iterator[pa.RecordBatch]:
    """Yield ``_FILE_SCHEMA`` batches. Folders have null length; times have millisecond precision, as in Spark scans."""
    while infos := list(islice(file_infos, _FILES_PER_BATCH)):
        microseconds = [(info.mtime_ns or 0) // 10**6 * 1000 for info in infos]
        yield pa.record_batch(
            {
                "stored_as": [info.path.removeprefix(f"{root}/") for info in infos],
                "modificationTime": pa.array(microseconds, pa.timestamp("us", "UTC")),
                "length": pa.array(
                    [info.size if info.is_file else None for info in infos], pa.int64()
                ),
            }
        )


def _list_folders(
    uri: str, to_any_depth: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and expand each folder row into its contents."""
    fs, root = FileSystem.from_uri(uri)
    file_types = (
        {FileType.File} if to_any_depth else {FileType.File, FileType.Directory}
    )
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        folders = batch.filter(batch["length"].is_null())["stored_as"].to_pylist()
        selectors = (
            FileSelector(f"{root}/{name}", allow_not_found=True, recursive=to_any_depth)
            for name in folders
        )
        file_infos = (
            info
            for selector in selectors
            for info in fs.get_file_info(selector)
            if info.type in file_types
        )
        committed = (
            info
            for info in file_infos
            if not info.base_name.startswith(_TEMP_FILE_PREFIX)
        )
        yield from (
            entries.cast(batch.schema)
            for entries in _to_listing_batches(root, committed)
        )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def write_file(names: list[str], parts: Iterator[dict]) -> FileInfo:
        target_path = "/".join([root, *map(_escape, names)])
        folder = target_path.rpartition("/")[0]
        temp_path = f"{folder}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for part in parts:
                stream.write(part["text"].encode())
        fs.move(temp_path, target_path)
        return fs.get_file_info(target_path)

    rows = (row for batch in batches for row in batch.to_pylist())
    return _to_listing_batches(
        root,
        (write_file(*group) for group in groupby(rows, key=lambda row: row["names"])),
    )


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        contents, buffered_size = [], 0
        for files_read, stored_as in enumerate(batch["stored_as"].to_pylist(), start=1):
            contents.append(_read_text(fs, f"{root}/{stored_as}"))
            buffered_size += len(contents[-1] or "")
            if buffered_size >= PYTHON_BATCH_BYTES or files_read == len(batch):
                chunk = batch.slice(files_read - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.string()))
                contents, buffered_size = [], 0


def _read_text(files: FileSystem, path: str) -> str | None:
    try:
        with files.open_input_stream(path, compression=None) as stream:
            return stream.read().decode(errors="replace")
    except (FileNotFoundError, PermissionError) as error:
        log.warning("skipping %s: %s", path, error)
        return None
