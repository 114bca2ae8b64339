"""Hashing utilities for arrays of unsigned 64-bit integers."""

from collections.abc import Sequence

import numpy as np
import xxhash

from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def chain(so_far: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with its next element's hash. The multiplier is 2**64 divided by the golden ratio."""
    return (so_far ^ so_far >> 29) * np.uint64(0x9E3779B97F4A7C15) + following


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
