"""A convolutional text classifier: hashed word embeddings, filters of several widths, and max pooling."""

import re
import string
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa

from coldspot.llm.batches import as_bytes, iter_chunk_slices
from coldspot.llm.hashing import hash_words
from coldspot.llm.training import Adagrad, logistic, mini_batches
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
EMBEDDING_SIZE = 8
# The k in k-max pooling. Keeping several activations per filter distinguishes one-off matches from repeated ones.
MAXIMA = 2
# Prefix lengths in bytes. A word's embedding is the sum over its prefixes, so unseen forms of a known stem still count.
STEM_LENGTHS = (None, 7, 5, 4)
MAX_EMBEDDINGS = (1 << 16) - 1
# Stems with fewer votes are excluded from both scoring and frequency ranking.
MIN_VOTES = 2

_MAX_WIDTH = max(WIDTHS)
_COMMON_SHARE = 0.02
# A text gives a stem one vote per distinct word with that stem, up to this limit.
_VOTES_PER_TEXT = 3
_WORDS_PER_BATCH = 1 << 13
_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode() + b"\0", b" " * (len(string.punctuation) + 1)
)
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_PADDING = b"\0"


@dataclass(frozen=True)
class WordSequence:
    """Concatenated texts as dictionary-encoded word ``codes``, with one row of stem ``hashes`` per distinct word.

    Every text is right-padded, so no filter spans two texts and an empty text still has a position.
    """

    codes: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordSequence":
        words, bounds = [], [0]
        for text in as_bytes(texts):
            if not text.isascii():
                text = (
                    _OTHER_PUNCTUATION.sub(" ", text.decode(errors="replace"))
                    .lower()
                    .encode()
                )
            words += text.lower().translate(_PUNCTUATION).split()
            words += [_PADDING] * (_MAX_WIDTH - 1)
            bounds.append(len(words))
        encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        distinct_words = as_bytes(encoded.dictionary)
        stems = [
            hash_words([word[:length] for word in distinct_words]) + i
            for i, length in enumerate(STEM_LENGTHS)
        ]
        return cls(
            encoded.indices.to_numpy(), np.stack(stems, axis=1), np.array(bounds)
        )

    def texts(self) -> list[np.ndarray]:
        return [self.codes[start:end] for start, end in pairwise(self.bounds)]


class ConvolutionalClassifier:
    """Text CNN that convolves filters over the whole text, then applies k-max pooling and a logistic output layer.

    Max pooling lets one word or phrase determine the prediction regardless of text length. It also means that only
    the top positions receive gradients, and rare words would seldom be among them. To compensate, the first embedding
    dimension is initialized to the stem's association with label 1, and one filter per width is initialized to read it.
    """

    def __init__(self, stems: np.ndarray, association: np.ndarray):
        rng = np.random.default_rng(0)
        n_filters = len(WIDTHS) * FILTERS_PER_WIDTH
        self.stems = stems
        # The last row is shared by all out-of-vocabulary (OOV) stems and stays zero.
        self.embeddings = np.zeros((len(stems) + 1, EMBEDDING_SIZE))
        self.embeddings[:-1] = np.column_stack(
            [association, rng.normal(0, 0.05, (len(stems), EMBEDDING_SIZE - 1))]
        )
        self._spans = (
            np.arange(_MAX_WIDTH) < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
        )[:, :, None]
        self.filters = (
            rng.normal(0, 0.2, (n_filters, _MAX_WIDTH, EMBEDDING_SIZE)) * self._spans
        )
        self.filters[::FILTERS_PER_WIDTH, 0, 0] = 1
        self.weights = np.full((n_filters, MAXIMA), 0.1)
        self.weights[::FILTERS_PER_WIDTH] = 1.25
        self.bias = np.array([-4.0])

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, epochs: int = 2
    ) -> "ConvolutionalClassifier":
        """Fit a model on in-memory texts in a single process."""
        stems, counts, positive_counts = count_stem_votes(texts, labels)
        stems, counts, positive_counts = (
            column[counts >= MIN_VOTES] for column in (stems, counts, positive_counts)
        )
        frequency_ranks = len(counts) - np.searchsorted(np.sort(counts), counts)
        is_eligible, association = score_stems(
            counts, positive_counts, frequency_ranks, len(labels), labels.sum()
        )
        selected = np.flatnonzero(is_eligible)
        selected = np.sort(
            selected[
                np.lexsort((-counts[selected], -association[selected]))[:MAX_EMBEDDINGS]
            ]
        )
        model = cls(stems[selected], association[selected])
        model.train(texts, labels, model.optimisers(), epochs)
        return model

    def optimisers(self) -> list[Adagrad]:
        return [
            Adagrad(params, 0.2, 1.0)
            for params in (self.embeddings, self.filters, self.weights, self.bias)
        ]

    def train(
        self, texts: pa.Array, labels: np.ndarray, steps: list[Adagrad], epochs: int = 1
    ) -> None:
        """Continue training from the current parameters. ``steps`` is the list returned by ``optimisers``."""
        examples = []
        for chunk in iter_chunk_slices(texts):
            words = WordSequence.of(texts[chunk])
            stem_ids = self._rows(words.hashes)
            examples += [stem_ids[codes] for codes in words.texts()]
        for batch in mini_batches(len(examples), 32, epochs, least_steps=30 * epochs):
            self._learn([examples[i] for i in batch], labels[batch], *steps)

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = [np.zeros(0)]
        for chunk in iter_chunk_slices(texts):
            words = WordSequence.of(texts[chunk])
            vectors = self.embeddings[self._rows(words.hashes)].sum(axis=1)
            pooled = np.array([self._pooled(vectors, codes) for codes in words.texts()])
            logits.append(self._logits(pooled))
        return logistic(np.concatenate(logits))

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.stems, hashes)
        is_known = np.append(self.stems, np.uint64(0))[indices] == hashes
        return np.where(is_known, indices, len(self.stems)).astype(np.uint16)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the activation of every filter at every position of a text's padded word vectors."""
        n_positions = len(vectors) - _MAX_WIDTH + 1
        return sum(
            self.filters[:, shift] @ vectors[shift : shift + n_positions].T
            for shift in range(_MAX_WIDTH)
        )

    def _pooled(self, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each filter's top-k activations in ascending order, with ReLU applied."""
        pooled = np.zeros(self.weights.shape)
        for start in range(0, len(codes) - _MAX_WIDTH + 1, _WORDS_PER_BATCH):
            activations = self._responses(
                vectors[codes[start : start + _WORDS_PER_BATCH + _MAX_WIDTH - 1]]
            )
            pooled = np.sort(np.hstack([pooled, _k_max_pool(activations)[1]]))[
                :, -MAXIMA:
            ]
        return pooled

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return (pooled * self.weights).sum(axis=(1, 2)) + self.bias

    def _learn(
        self, texts: list[np.ndarray], labels: np.ndarray, *steps: Adagrad
    ) -> None:
        """Take one gradient step on the log loss. Gradients flow only to the words selected by max pooling."""
        oov_id = len(self.stems)
        top_stem_ids = np.full(
            (len(texts), *self.weights.shape, _MAX_WIDTH, len(STEM_LENGTHS)), oov_id
        )
        pooled = np.zeros(top_stem_ids.shape[:3])
        for i, stem_ids in enumerate(texts):
            if len(stem_ids) >= _MAX_WIDTH:
                indices, values = _k_max_pool(
                    self._responses(
                        sum(self.embeddings.take(ids, axis=0) for ids in stem_ids.T)
                    )
                )
                top_stem_ids[i], pooled[i] = stem_ids[
                    indices[..., None] + np.arange(_MAX_WIDTH)
                ], np.maximum(values, 0)
        errors = logistic(self._logits(pooled)) - labels
        grad_maxima = errors[:, None, None] * self.weights * (pooled > 0)
        grad_filters = np.einsum(
            "tfm,tfmwe->fwe", grad_maxima, self.embeddings[top_stem_ids].sum(axis=-2)
        )
        grad_words = np.einsum("tfm,fwe->tfmwe", grad_maxima, self.filters)
        active_ids, indices = np.unique(top_stem_ids, return_inverse=True)
        grad_stems = np.zeros((len(active_ids), EMBEDDING_SIZE))
        np.add.at(
            grad_stems, indices.reshape(top_stem_ids.shape), grad_words[..., None, :]
        )

        embedding_opt, filter_opt, weight_opt, bias_opt = steps
        embedding_opt.step(grad_stems * (active_ids != oov_id)[:, None], active_ids)
        filter_opt.step(grad_filters * self._spans)
        weight_opt.step(np.tensordot(errors, pooled, 1))
        bias_opt.step(errors.sum(keepdims=True))


def _k_max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top k in ascending order. Modifies ``activations`` in place."""
    rows = np.arange(len(activations))
    indices = np.empty((len(rows), MAXIMA), int)
    values = np.empty((len(rows), MAXIMA))
    for rank in reversed(range(MAXIMA)):
        indices[:, rank] = max_indices = activations.argmax(axis=1)
        values[:, rank], activations[rows, max_indices] = (
            activations[rows, max_indices],
            -np.inf,
        )
    return indices, values


def score_stems(
    counts: np.ndarray,
    positive_counts: np.ndarray,
    frequency_ranks: np.ndarray,
    n_texts: int,
    n_positive: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each stem is eligible for an embedding, and its association with label 1 on a 0 to 1 scale.

    A stem is eligible if it is common or significantly associated with label 1, correcting for multiple comparisons
    by its frequency rank (the number of stems at least as frequent). Other rare stems would only cause overfitting.
    """
    base_rate = (n_positive + 0.5) / (n_texts + 1)
    rate = np.clip(positive_counts / counts, base_rate, 1 - 1e-9)
    log_likelihood_ratio = counts * (
        rate * np.log(rate / base_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
    )
    effect_size = (rate - base_rate) / (1 - base_rate)
    association = np.where(
        log_likelihood_ratio > np.log(frequency_ranks),
        effect_size**2 * counts / (counts + _VOTES_PER_TEXT),
        0,
    )
    return (association > 0) | (counts >= max(_COMMON_SHARE * n_texts, 10)), association


def count_stem_votes(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted stem hashes, their total vote counts and their vote counts from texts with label 1."""
    sequences = [WordSequence.of(texts[chunk]) for chunk in iter_chunk_slices(texts)]
    stems, counts, positive_counts = map(
        np.concatenate,
        zip(
            *(
                _count_votes_for_length(sequences, labels, i)
                for i in range(len(STEM_LENGTHS))
            )
        ),
    )
    order = np.argsort(stems, kind="stable")
    return stems[order], counts[order], positive_counts[order]


def _count_votes_for_length(
    sequences: list[WordSequence], labels: np.ndarray, length_index: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``count_stem_votes``, but for a single stem length."""
    votes, empty = [], np.zeros(0, np.uint64)
    for words in sequences:
        for codes in words.texts():
            votes.append(
                _cap_repeats(
                    words.hashes[
                        _cap_repeats(codes[: 1 - _MAX_WIDTH], 1), length_index
                    ],
                    _VOTES_PER_TEXT,
                )
            )
    stems, counts = np.unique(np.concatenate([empty, *votes]), return_counts=True)
    positive_votes = np.sort(np.concatenate([empty, *compress(votes, labels)]))
    return (
        stems,
        counts,
        np.searchsorted(positive_votes, stems, "right")
        - np.searchsorted(positive_votes, stems),
    )


def _cap_repeats(values: np.ndarray, max_repeats: int) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate(
        [
            values[:max_repeats],
            values[max_repeats:][values[max_repeats:] != values[:-max_repeats]],
        ]
    )
