"""Crash-safe replacement of existing files with staged files.

All moves are recorded in a journal before any is applied, and the next writer completes any pending journal.
Replaced files are not deleted: they are retained under ``_versions`` until their owner expires them.
"""

import json
import threading
import uuid

from pyspark.sql import SparkSession

from coldspot.sources.location import Location

_PENDING_SWAP_FILE = "_pending_swap.json"
_lock = threading.RLock()


def new_version_dir() -> str:
    """Return a unique directory path, relative to the warehouse, for staged or replaced files."""
    return f"_versions/{uuid.uuid4().hex}"


def swap(
    spark: SparkSession,
    base_dir: str,
    old_paths: list[str],
    staged_moves: dict[str, str],
) -> None:
    """Archive ``old_paths``, then apply ``staged_moves`` (source to target). Paths are relative to ``base_dir``."""
    version_dir = new_version_dir()
    moves = [
        *((path, f"{version_dir}/{path}") for path in old_paths),
        *staged_moves.items(),
        (_PENDING_SWAP_FILE, f"{version_dir}/swap.json"),
    ]
    with _lock:
        finish_swap(spark, base_dir)
        temp_journal = Location(spark, f"{base_dir}/{version_dir}/draft.json")
        temp_journal.write_text(json.dumps(moves))
        temp_journal.rename_to(Location(spark, f"{base_dir}/{_PENDING_SWAP_FILE}"))
        finish_swap(spark, base_dir)


def finish_swap(spark: SparkSession, base_dir: str) -> None:
    with _lock:
        journal = Location(spark, f"{base_dir}/{_PENDING_SWAP_FILE}")
        for source, target in (
            json.loads(journal.read_text()) if journal.exists() else []
        ):
            destination = Location(spark, f"{base_dir}/{target}")
            if not destination.exists():
                Location(spark, f"{base_dir}/{source}").rename_to(destination)


def check_no_pending_swap(spark: SparkSession, base_dir: str) -> None:
    """Raise ``OSError`` if a swap is pending. Readers must not complete it, as the writer may still be running."""
    with _lock:
        if Location(spark, f"{base_dir}/{_PENDING_SWAP_FILE}").exists():
            raise OSError(
                f"tables in {base_dir} are being swapped; if their writer has died, run it again"
            )
