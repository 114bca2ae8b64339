import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coldspot.llm.similar_vectors import find_similar_vectors
from coldspot.llm.subspaces import Subspaces
from tests.llm.corpora import CONFLICTING_COLUMNS, smallest_reachable
from tests.support import collect_rows


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "vector", "fingerprint")}
    )


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit_vector * (orthogonal @ unit_vector)
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.mark.parametrize(
    ("length", "block_size", "halvings"),
    [(64, 8, 0), (64, 8, 11), (10, 4, 7), (2, 8, 5)],
)
def test_pairs_at_threshold_match_in_some_block_and_share_one_home_cell(
    length, block_size, halvings
):
    rng = np.random.default_rng(length)
    subspaces = Subspaces(length, 0.95, block_size, halvings)
    vectors = rng.normal(size=(150, length))
    points = subspaces.rotated(
        np.array(
            [
                *vectors,
                *(make_vector_at_cosine(vector, 0.95, rng) for vector in vectors),
            ]
        )
    )
    matched = np.zeros(150, bool)
    for block in range(len(subspaces.blocks)):
        rows, cells, is_home = subspaces.cells(points, block)
        for pair_index in np.flatnonzero(
            subspaces.are_close(points[:150], points[150:], block).diagonal()
        ):
            home_cells = set(cells[is_home & (rows % 150 == pair_index)])
            assert (
                len(
                    home_cells
                    & set(cells[rows == pair_index])
                    & set(cells[rows == pair_index + 150])
                )
                == 1
            )
            matched[pair_index] = True
    assert matched.all()


@pytest.mark.parametrize("sizes", [{}, dict(cell_vectors=60, tile_numbers=64 * 40)])
def test_neighbour_counts_and_components_match_brute_force(spark, no_broadcast, sizes):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(300, 64)))
    vectors += [
        7 * make_vector_at_cosine(vectors[n], 0.95 + (1e-9 if n % 2 else -1e-9), rng)
        for n in range(200)
    ]
    vectors += [
        make_vector_at_cosine(vectors[0], rng.uniform(0.95, 1), rng) for _ in range(250)
    ]
    vectors += [vectors[510]] * 40 + [3 * vectors[1], -vectors[1]]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.96, rng))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = smallest_reachable(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_similar_vectors(
        embeddings(spark, enumerate(np.array(vectors).tolist())), **sizes
    )
    assert collect_rows(result_df) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_edge_case_vectors_with_task_retries(spark, failing_first_attempts):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1.0]),
        (None, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [1.0]),
    ]
    assert collect_rows(
        find_similar_vectors(embeddings(spark, [*enumerate(invalid_vectors), *rows]))
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_empty_input(spark):
    assert collect_rows(find_similar_vectors(embeddings(spark, []))) == []
