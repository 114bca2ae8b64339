"""Handle data skew by routing hot keys away from plans that process all rows of a key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from coldspot.runtime import checkpoint_with_metrics

TransformFn = Callable[[DataFrame], DataFrame]

CROWDED_ABOVE = 50_000
# Expected number of sampled rows for a key at the skew threshold, which is enough to detect skewed keys.
_SAMPLED_ROWS = 100
_MAX_BROADCAST_KEYS = 500_000


def route_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: TransformFn,
    crowded: TransformFn,
    crowded_above: int = CROWDED_ABOVE,
) -> DataFrame:
    """Apply ``crowded`` to non-null keys with more than about ``crowded_above`` rows, and ``ordinary`` to the rest.

    Both transforms must give the same result: ``ordinary`` is the fast path, while ``crowded`` distributes a key
    across the cluster. Sampling only decides which path a key takes, and every row takes exactly one.
    """
    fraction = min(_SAMPLED_ROWS / crowded_above, 1.0)
    key_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    skewed_keys, n_skewed = checkpoint_with_metrics(
        key_counts.filter(col("count") > crowded_above * fraction).drop("count"),
        count("*"),
    )
    if not n_skewed:
        return ordinary(df)
    if n_skewed <= _MAX_BROADCAST_KEYS:
        skewed_keys = broadcast(skewed_keys)
    regular_df, skewed_df = (
        df.join(skewed_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return ordinary(regular_df).unionByName(crowded(skewed_df))
