"""A factorisation machine for binary classification over sparse features."""

from collections.abc import Sequence

import numpy as np

from coldspot.llm.training import Adagrad, logistic, mini_batches, prior_logit
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A row's unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


class FactorisationMachine:
    """A second-order factorisation machine with a linear weight and ``rank`` latent factors per feature.

    Pairs are weighted by the dot product of their factors and summed in linear time as
    (square of the sum - sum of the squares) / 2.
    """

    def __init__(self, n_features: int, rank: int):
        self.bias = np.zeros(1)
        # Each row holds a feature's linear weight, followed by its latent factors.
        self.table = (
            np.random.default_rng(0)
            .normal(0, 0.02, (n_features, 1 + rank))
            .astype(np.float32)
        )
        self.table[:, 0] = 0

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int = 1,
    ) -> "FactorisationMachine":
        """Fit a model by minimising log loss. Parameters of features unseen in training are set to zero."""
        model = cls(n_features, rank)
        model.bias += prior_logit(labels)
        table_optimiser = Adagrad(model.table, 0.2, 1.0)
        bias_optimiser = Adagrad(model.bias, 0.2, 1.0)
        seen = np.zeros(n_features, bool)
        for (row_index,) in mini_batches(len(rows), 1, epochs, least_steps=2000):
            features, values = rows[row_index]
            error = logistic(model.logit(features, values)) - labels[row_index]
            table_optimiser.step(error * model._slopes(features, values), features)
            bias_optimiser.step(error)
            seen[features] = True
        model.table[~seen] = 0
        return model

    def logit(self, features: np.ndarray, values: np.ndarray) -> float:
        terms = self.table.take(features, axis=0) * values[:, None]
        sums = terms.sum(axis=0)
        return (
            self.bias[0]
            + sums[0]
            + (np.square(sums[1:]).sum() - np.square(terms[:, 1:]).sum()) / 2
        )

    def _slopes(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the gradient of the logit with respect to the table rows of ``features``."""
        terms = self.table.take(features, axis=0) * values[:, None]
        gradients = terms.sum(axis=0) - terms
        gradients[:, 0] = 1
        return gradients * values[:, None]
