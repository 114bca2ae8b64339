"""Feature extraction for the quality model: hashed bag-of-words features and structural text statistics."""

import string
from dataclasses import dataclass

import numpy as np

from coldspot.llm.hashing import hash_words
from coldspot.llm.shingles import hash_ngrams
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BUCKETS = 1 << 16

# The fraction of bytes in each character class is a feature: uppercase, digits, prose punctuation, "!?", other symbols.
_PROSE_MARKS = ".,;:'\"()-"
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_MARKS,
    "!?",
    set(string.punctuation) - set(_PROSE_MARKS + "!?"),
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


@dataclass(frozen=True)
class TextFeatures:
    """A text's sparse, L2-normalised word vector (``buckets`` and ``values``) and its structural ``statistics``."""

    buckets: np.ndarray
    values: np.ndarray
    statistics: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "TextFeatures":
        word_hashes = hash_words(text.lower().split())
        unique_hashes, counts = np.unique(word_hashes, return_counts=True)
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        n_bytes = max(len(text), 1)
        n_words = max(len(word_hashes), 1)
        n_lines = max(len(lines), 1)
        ratios = [
            *(
                _CHAR_CLASS_MASKS
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / n_bytes
            ),
            1 - len(unique_hashes) / n_words,
            counts.max(initial=0) / n_words,
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
            np.count_nonzero(np.diff(np.sort(hash_ngrams(word_hashes, 3))) == 0)
            / n_words,
            1 - len(set(lines)) / n_lines,
            sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
        ]
        statistics = np.r_[
            np.log([n_words, n_bytes / n_words, n_words / n_lines]), np.sqrt(ratios)
        ]
        buckets, bucket_counts = np.unique(
            word_hashes % WORD_BUCKETS, return_counts=True
        )
        return cls(
            buckets.astype(np.int32), np.sqrt(bucket_counts / n_words), statistics
        )
