"""A keyed permutation of ``range(size)`` for any size, computed element-wise without a lookup table."""

import hashlib
from dataclasses import dataclass

import numpy as np

from coldspot.llm.hashing import splitmix64_mix
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A balanced Feistel network over the next power of four, with cycle-walking down to ``size``.

    An out-of-range result is re-encrypted until it is in range, which takes fewer than four steps on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
