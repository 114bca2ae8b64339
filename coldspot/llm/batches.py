"""Helpers for splitting a task's Arrow batches into size-bounded chunks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CHUNK_BYTES = 1 << 20


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices covering ``texts``. Each is smaller than ``max_bytes``, excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], col_name: str, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to roughly ``max_bytes`` of column ``col_name``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch[col_name], max_bytes)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start index of each run of equal ``keys``, followed by the end index of the last run."""
    key_changed = np.logical_or.reduce(
        [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so no ``keys`` group is split, flushing complete groups once ``min_rows`` are buffered."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            combined = pa.concat_batches(buffered)
            last_group_start = group_bounds(combined, keys)[-2]
            if last_group_start:
                yield combined[:last_group_start]
            buffered = [combined[last_group_start:]]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)
