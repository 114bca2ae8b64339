import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from coldspot.llm.batches import rebatch_by_group
from coldspot.llm.components import connected_components, local_connected_components
from coldspot.llm.tiles import compare_in_tiles
from coldspot.runtime import session_settings
from tests.llm.corpora import smallest_reachable
from tests.support import collect_rows


@pytest.mark.parametrize("seed", range(20))
def test_local_components_match_reference(seed):
    endpoints = np.random.default_rng(seed).integers(-60, 60, (2, 5 * seed))
    assert dict(zip(*local_connected_components(*endpoints))) == smallest_reachable(
        endpoints.ravel(), endpoints.T
    )


def test_distributed_components_on_path_star_and_random_graphs(spark, no_broadcast):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-200, 200), 400)),
        *((2000, leaf) for leaf in range(1000, 3000)),
    ]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ] * 2
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_rows(
            connected_components(
                spark.createDataFrame(edges, "id long, component long")
            )
        )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert actual == sorted(pair for pair in expected.items() if pair[0] != pair[1])


def test_groups_are_not_split_across_batches():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    )
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ] == [[1, 1, 1, 1, 2], [3, 3], [4]]


def test_tiles_have_bounded_size_and_compare_each_candidate_pair_once(
    spark, no_broadcast
):
    def list_pairs(left, right):
        left_ids = left["id"].to_pylist()
        right_ids = right["id"].to_pylist()
        assert max(len(left_ids), len(right_ids)) <= 30
        pairs = (
            combinations(left_ids, 2)
            if right is left
            else ((a, b) for a in left_ids for b in right_ids)
        )
        return dict(
            zip(
                "ab",
                np.array([sorted(pair) for pair in pairs], np.int64).reshape(-1, 2).T,
            )
        )

    members = [(0 if n < 120 else n % 7, n, n % 3 == 0, 1) for n in range(150)]
    df = spark.createDataFrame(
        members, "group long, id long, active boolean, weight long"
    )
    actual = Counter(
        collect_rows(
            compare_in_tiles(
                df, spark.range(150), list_pairs, "a long, b long", capacity=10
            )
        )
    )
    assert actual == Counter(
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] or b[2])
    )
