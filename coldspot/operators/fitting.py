"""Per-series numeric model fitting.

Spark groups the samples by key and distributes the groups across tasks. A series has at most one sample per week,
so a task holds only a few thousand values at a time, regardless of the number of series.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date
from pyspark.sql.pandas.types import from_arrow_schema

from coldspot.runtime import parallel_tasks, register_pickle_by_value

register_pickle_by_value(__name__)

FitFn = Callable[[int, np.ndarray, np.ndarray], tuple]

_FITS_PER_BATCH = 1000
_MAX_STEPS = 100
_TOLERANCE = 1e-12
# Rounding error of a sum relative to its terms. For collinear points, this is the only source of error.
_ROUNDING_TOLERANCE = 16 * np.finfo(float).eps
# Resample in chunks of about this many draws so that each chunk fits in the CPU cache.
_DRAWS_PER_CHUNK = 15_000


def fit_series(
    samples: DataFrame,
    key: str,
    date: str,
    x: str,
    y: str,
    fit: FitFn,
    *result_cols: str,
) -> DataFrame:
    """Return each key's sample count as ``weeks`` and the output of ``fit(key, x, y)`` as doubles in ``result_cols``.

    Samples are passed to ``fit`` in date order, so results do not depend on storage order. They are sent as
    one sorted Arrow stream per task, because transferring each series separately would cost more than fitting it.
    """
    schema = pa.schema(
        [
            (key, pa.int64()),
            ("weeks", pa.int64()),
            *((name, pa.float64()) for name in result_cols),
        ]
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (series_key, len(xs), *fit(series_key, xs, ys))
            for series_key, xs, ys in _iter_series(batches)
        )
        while rows := list(islice(results, _FITS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    by_key = samples.repartition(
        parallel_tasks(samples.sparkSession), key
    ).sortWithinPartitions(key, unix_date(date))
    fit_inputs = by_key.select(key, col(x).cast("double"), col(y).cast("double"))
    return fit_inputs.mapInArrow(fit_partition, from_arrow_schema(schema))


def fit_lad_regression(
    x: np.ndarray, y: np.ndarray
) -> tuple[float, float | None, float]:
    """Fit a least absolute deviations line and return its intercept, slope (None for constant x) and total error.

    For a given slope, the optimal intercept is the median residual, and the error is the sum of the upper half of
    the residuals minus the sum of the lower half. The error is convex in the slope, so the intersection of a
    descending (left) and an ascending (right) tangent is a lower bound on it. This cutting-plane search evaluates
    the intersection at each step and stops once the error there reaches the bound.
    """
    if not np.ptp(x):
        return np.median(y), None, np.abs(y - np.median(y)).sum()
    half = len(x) // 2

    def compute_tangent(residuals: np.ndarray) -> tuple[float, float]:
        order = np.argpartition(residuals, half)
        lower, upper = order[:half], order[-half:]
        return (y[upper] - y[lower]).sum(), (x[lower] - x[upper]).sum()

    left = compute_tangent(x)
    right = compute_tangent(-x)
    x_norm, y_norm = np.abs(x).sum(), np.abs(y).sum()
    for _ in range(_MAX_STEPS):
        slope = (left[0] - right[0]) / (right[1] - left[1])
        offset, gradient = tangent = compute_tangent(y - slope * x)
        error = offset + gradient * slope
        lower_bound = left[0] + left[1] * slope
        rounding_error = _ROUNDING_TOLERANCE * (y_norm + abs(slope) * x_norm)
        if gradient == 0 or error - lower_bound <= max(
            _TOLERANCE * abs(error), rounding_error
        ):
            break
        left, right = (tangent, right) if gradient < 0 else (left, tangent)
    else:
        raise ArithmeticError(
            f"the line of least absolute deviations was not found in {_MAX_STEPS} steps"
        )
    residuals = y - slope * x
    intercept = np.median(residuals)
    return intercept, slope, np.abs(residuals - intercept).sum()


def bootstrap_correlation(
    x: np.ndarray, y: np.ndarray, num_resamples: int, seed: int
) -> tuple:
    """Return the Pearson correlation and its 95% percentile bootstrap interval; all None if x or y is constant.

    Resamples in which x or y is constant are excluded. They are detected using sums of integer ranks, which are exact.
    """
    if not (np.ptp(x) and np.ptp(y)):
        return None, None, None
    n = len(x)
    ranks = [np.unique(values, return_inverse=True)[1] for values in (x, y)]
    columns = np.column_stack([x - np.median(x), y - np.median(y), *ranks])
    terms = np.column_stack([columns, columns**2, columns[:, 0] * columns[:, 1]])
    sums = _resampled_sums(terms, num_resamples, np.random.default_rng(seed % 2**64))
    scaled_var = n * sums[:, 4:8] - sums[:, :4] ** 2
    is_valid = (scaled_var > 0).all(axis=1)
    sums = sums[is_valid]
    scaled_var = scaled_var[is_valid]
    correlations = (n * sums[:, 8] - sums[:, 0] * sums[:, 1]) / np.sqrt(
        scaled_var[:, 0] * scaled_var[:, 1]
    )
    ci_lower, ci_upper = np.percentile(correlations.clip(-1, 1), [2.5, 97.5])
    return np.corrcoef(x, y)[0, 1], ci_lower, ci_upper


def _iter_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the key, x and y of each series from batches sorted by key. A series may span several batches."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            keys, *values = (column.to_numpy() for column in batch.columns)
            unique_keys, offsets = np.unique(keys, return_index=True)
            yield from zip(
                unique_keys.tolist(),
                np.hsplit(np.stack(values), offsets)[1:],
                strict=True,
            )

    for series_key, chunks in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        yield series_key, *np.hstack([values for _, values in chunks])


def _resampled_sums(
    terms: np.ndarray, num_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the column sums of each bootstrap resample, as the matrix product of its draw counts and ``terms``."""
    n = len(terms)
    chunk_size = max(_DRAWS_PER_CHUNK // n, 1)
    sums = []
    for start in range(0, num_resamples, chunk_size):
        size = min(chunk_size, num_resamples - start)
        indices = rng.integers(n, size=(size, n)) + n * np.arange(size)[:, None]
        sums.append(
            np.bincount(indices.ravel(), minlength=size * n)
            .reshape(size, n)
            .astype(float)
            @ terms
        )
    return np.concatenate(sums)
