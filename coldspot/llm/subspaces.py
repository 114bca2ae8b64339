"""Geometry for the pigeonhole similarity join: rotated unit vectors, coordinate blocks, and a grid per block."""

import math
from statistics import NormalDist

import numpy as np

from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Fixed-point scale: coordinates are quantised to multiples of 1 / _SCALE. Dot products are then exact in a double,
# so all tasks agree on the blocks in which a pair is close, regardless of summation order.
_SCALE = 1 << 20


class Subspaces:
    """Splits vectors of a fixed length into blocks of about ``block_size`` coordinates.

    Unit vectors with cosine similarity ``threshold`` have a squared distance of 2 - 2 * threshold. This budget is
    divided among the blocks in proportion to their size, so such a pair is within budget in at least one block.
    A fixed random rotation first spreads the variance evenly, which makes all blocks equally selective.
    """

    def __init__(self, length: int, threshold: float, block_size: int, halvings: int):
        self.blocks = np.array_split(np.arange(length), math.ceil(length / block_size))
        self._length, self._halvings = length, halvings
        self._rotation = np.rint(
            np.linalg.qr(np.random.default_rng(0).normal(size=(length, length)))[0]
            * _SCALE
        )
        # The second term is an upper bound on the rounding error of a distance.
        radius = math.sqrt(2 - 2 * threshold) * _SCALE + 4 * length
        self._budgets = [radius**2 * len(block) / length for block in self.blocks]

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(np.rint(unit_vectors * _SCALE) @ self._rotation / _SCALE)

    def cells(
        self, points: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point to its home grid cell and to every higher-numbered cell within its distance budget.

        Returns row indices, cell ids and a home-cell mask. Two points that are close in the block are compared
        exactly once, in the higher-numbered of their home cells.
        """
        axes = self.blocks[block]
        rows = np.arange(len(points))
        sq_distances = np.zeros(len(points))
        cells = home_cells = np.zeros(len(points), np.int64)
        for axis_idx, axis in enumerate(axes[: self._halvings]):
            n_bins = 1 << len(range(axis_idx, self._halvings, len(axes)))
            distribution = NormalDist(sigma=_SCALE / math.sqrt(self._length))
            bin_edges = [
                round(distribution.inv_cdf(i / n_bins)) for i in range(1, n_bins)
            ]
            coords = points[rows, axis, None]
            gaps = coords - np.clip(coords, [-np.inf, *bin_edges], [*bin_edges, np.inf])
            totals = sq_distances[:, None] + gaps**2
            row_idx, bin_idx = np.nonzero(totals <= self._budgets[block])
            rows = rows[row_idx]
            cells = cells[row_idx] * n_bins + bin_idx
            sq_distances = totals[row_idx, bin_idx]
            home_cells = home_cells * n_bins + np.searchsorted(
                bin_edges, points[:, axis]
            )
        mask = cells >= home_cells[rows]
        return rows[mask], cells[mask], (cells == home_cells[rows])[mask]

    def factors(self, points: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return left and right matrices whose product is the block's budget minus the pairwise squared distances."""
        coords = points[:, self.blocks[block]]
        sq_norms = (coords**2).sum(axis=1)
        ones = np.ones(len(coords))
        left = np.column_stack(
            [2 * coords, math.ceil(self._budgets[block]) - sq_norms, -ones]
        )
        return left, np.vstack([coords.T, ones, sq_norms])

    def are_close(
        self, points: np.ndarray, other_points: np.ndarray, block: int
    ) -> np.ndarray:
        return (
            self.factors(points, block)[0] @ self.factors(other_points, block)[1] >= 0
        )
