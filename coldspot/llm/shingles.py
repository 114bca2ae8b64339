"""Words, shingle sets and MinHash signatures for a batch of texts, stored as flat arrays of 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from coldspot.llm.batches import as_bytes
from coldspot.llm.hashing import chain, hash_words, splitmix64_mix
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_WORDS_PER_BATCH = 1 << 18
_SHINGLES_PER_BATCH = 4096


class Words:
    """Flattened word hashes for a batch of texts, split on ASCII whitespace with only A-Z lowercased.

    ``text_bounds`` holds the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        text_bytes = as_bytes(texts)
        joined = b"\n".join(text_bytes).lower()
        self._bytes = np.frombuffer(joined, np.uint8)
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in text_bytes)])
        is_word_byte = (self._bytes != 0x20) & (
            (self._bytes < 0x09) | (self._bytes > 0x0D)
        )
        word_bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        self._starts = word_bounds[::2]
        self._ends = word_bounds[1::2]
        batch_bounds = [
            0,
            *self._starts[_WORDS_PER_BATCH::_WORDS_PER_BATCH],
            len(joined),
        ]
        self.hashes = np.concatenate(
            [
                hash_words(joined[start:end].split())
                for start, end in pairwise(batch_bounds)
            ]
        )
        self.text_bounds = np.searchsorted(self._starts, self._text_starts)

    def line_bounds(self) -> np.ndarray:
        """Return the index of each line's first word across all texts, followed by the total word count."""
        return np.r_[
            0,
            np.searchsorted(self._starts, np.flatnonzero(self._bytes == 0x0A)),
            len(self.hashes),
        ]

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word range's text index and its start and end byte offsets within that text."""
        index = np.searchsorted(self.text_bounds, starts, side="right") - 1
        return (
            index,
            self._starts[starts] - self._text_starts[index],
            self._ends[ends - 1] - self._text_starts[index],
        )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each sequence of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = chain(hashes, word_hashes[offset : offset + count])
    return splitmix64_mix(hashes)


@dataclass(frozen=True)
class Sets:
    """Sorted sets of shingle hashes, flattened into ``values`` and delimited by ``offsets``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_ranges(
        cls, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> "Sets":
        """Build the shingle set for each word range. A range with fewer than ``width`` words is a single shingle."""
        shingles = hash_ngrams(word_hashes, width)
        range_shingles = [
            (
                np.sort(shingles[a : b - width + 1])
                if b - a >= width
                else hash_ngrams(word_hashes[a:b], b - a)
            )
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        values = np.concatenate([shingles[:0], *range_shingles])
        offsets = np.cumsum([0, *map(len, range_shingles)])
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first)
        return cls(
            values[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Sets":
        words = Words(texts)
        return cls.of_ranges(
            words.hashes, words.text_bounds[:-1], words.text_bounds[1:], width
        )

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Sets":
        offsets = list_array.offsets.to_numpy()
        return cls(
            list_array.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets).astype(np.int64)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each set, or null for an empty set."""
        ranges = pairwise(self.offsets.tolist())
        return pa.array(
            [
                xxhash.xxh3_128_digest(self.values[a:b]) if a < b else None
                for a, b in ranges
            ],
            pa.binary(),
        )

    def min_hashes(self, num_perm: int) -> np.ndarray:
        """Return one MinHash signature per set, using ``num_perm`` fixed permutations. Empty sets get zeros."""
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        # Multiplying by an odd number permutes the odd 32-bit integers.
        shingles = (self.values >> 32).astype(np.uint32) | 1
        multipliers = (
            splitmix64_mix(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.zeros((len(non_empty), num_perm), np.uint64)
        if len(starts):
            signatures[non_empty] = np.stack(
                [np.minimum.reduceat(shingles * m, starts) for m in multipliers], 1
            )
        return splitmix64_mix(signatures)

    def intersections(self, rows: slice, columns: slice) -> np.ndarray:
        """Return the exact intersection size of each set in ``rows`` with every other set in ``columns``.

        Computed as a product of binary incidence matrices, restricted to shingles that occur more than once.
        """
        order = np.argsort(self.values)
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        is_duplicate = np.r_[False, np.diff(self.values[order]) == 0, False]
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        set_ids = set_ids[is_shared]
        shingle_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
        n_shared = shingle_ids[-1] + 1 if len(shingle_ids) else 0
        counts = np.zeros((len(self.sizes[rows]), len(self.sizes[columns])), np.int64)
        for start in range(0, n_shared, _SHINGLES_PER_BATCH):
            batch_slice = slice(
                *np.searchsorted(shingle_ids, [start, start + _SHINGLES_PER_BATCH])
            )
            incidence = np.zeros(
                (len(self.sizes), min(n_shared - start, _SHINGLES_PER_BATCH)),
                np.float32,
            )
            incidence[set_ids[batch_slice], shingle_ids[batch_slice] - start] = 1
            counts += (incidence[rows] @ incidence[columns].T).astype(np.int64)
        return counts


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` MinHash values, seeded per band so keys do not match across bands."""
    keys = splitmix64_mix(
        np.arange(signatures.shape[1] // rows_per_band, dtype=np.uint64)
    )
    for row in range(rows_per_band):
        keys = chain(keys, signatures[:, row::rows_per_band])
    return keys


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix of hashes to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
