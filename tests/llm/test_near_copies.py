from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coldspot.llm import crowds, similar_spans
from coldspot.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicates,
    required_tree_count,
)
from coldspot.llm.neighbours import LEAF_SIZE, common_prefix_lengths, leaf_starts
from coldspot.llm.shingles import Sets
from coldspot.runtime import session_settings
from tests.llm.corpora import (
    are_similar,
    documents,
    replace_random_words,
    random_text,
    shingles,
    smallest_reachable,
    random_words,
)
from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "ONE",
    "one two three four",
    "one\ttwo\x0bthree\r\nfour ",
    "one two three",
]
EDGE_CASE_TEXTS += ["É", "é", "a\xa0b", "a b", "la " * 5, "la " * 500, "la " * 4]


def reference_near_dedup(texts: list[str | None]) -> list[tuple]:
    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b])
    ]
    return [
        (n, len(sets[n]), component_id, n == component_id)
        for n, component_id in smallest_reachable(range(len(sets)), edges).items()
    ]


def test_set_sizes_and_intersections_are_exact():
    base = random_text("base", 6000)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        replace_random_words(base, 1, 40),
        replace_random_words(base, 2, 900),
        None,
    ]
    sets = Sets.of_texts(pa.array(texts), 5)
    expected = list(map(shingles, texts))
    intersection_sizes = sets.intersections(slice(None), slice(None))
    assert sets.sizes.tolist() == list(map(len, expected))
    assert all(
        intersection_sizes[a, b] == len(expected[a] & expected[b])
        for a, b in combinations(range(len(texts)), 2)
    )


def test_minhash_collisions_are_independent_and_match_jaccard_similarity():
    texts = [
        " ".join(random_words(pair, 74)[shift : shift + 64])
        for pair in range(2000)
        for shift in (0, 10)
    ]
    signatures = Sets.of_texts(pa.array(texts), 5).min_hashes(124)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    jaccard = 50 / 70
    assert match_counts.mean() == pytest.approx(124 * jaccard, rel=0.01)
    assert match_counts.var() == pytest.approx(124 * jaccard * (1 - jaccard), rel=0.15)
    assert (1 - 0.75**4) ** required_tree_count(0.75, 1e-5) < 1e-5


def test_only_oversized_regions_are_split():
    sparse = [0, 1 << 60, 2 << 60]
    low = [1 << 56] * 20
    high = [2 << 56] * (LEAF_SIZE + 5)
    outlier = [5 << 60]
    paths = np.array([*sparse, *low, *high, *outlier, 0])
    regions = np.array([1] * 3 + [2] * (len(paths) - 4) + [3])
    assert np.diff(
        leaf_starts(common_prefix_lengths(regions, paths)), append=len(paths)
    ).tolist() == [3, 20, LEAF_SIZE, 6, 1]


@pytest.mark.parametrize("crowded_above", [0, crowds.CROWDED_ABOVE])
def test_components_match_brute_force(spark, no_broadcast, monkeypatch, crowded_above):
    base = random_text("base", 120)
    long_text = random_text("long", 40_000)
    shared_prefix = random_text("shared", 50)
    variants = [replace_random_words(base, seed, 1 + seed % 5) for seed in range(300)]
    chain = [
        " ".join(random_words("chain", 400)[start : start + 100])
        for start in range(0, 300, 10)
    ]
    borderline = [
        random_text((pair, "edge"), length)
        for pair in range(10)
        for length in (104, 79 - pair % 2)
    ]
    boilerplate = [f"{shared_prefix} {random_text(seed, 20)}" for seed in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        *borderline,
        *boilerplate,
        *[variants[7]] * 60,
        long_text,
        replace_random_words(long_text, 0, 300),
    ]
    monkeypatch.setattr(similar_spans, "_BLOCK_SHINGLES", 4096)
    monkeypatch.setattr(crowds, "CROWDED_ABOVE", crowded_above)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert collect_rows(
            find_near_duplicates(documents(spark, enumerate(texts)))
        ) == reference_near_dedup(texts)


@pytest.mark.parametrize("active", [range(0, 600, 2), range(0, 600, 13)])
def test_split_large_groups_keeps_similar_pairs_and_drops_boilerplate_matches(
    spark, monkeypatch, active
):
    rng = np.random.default_rng(0)
    sets = [
        {*rng.choice(40, rng.integers(28, 41), False), *rng.integers(40, 900, n % 12)}
        for n in range(300)
    ]
    sets += [{*range(30), *range(1000 * n, 1000 * n + 15)} for n in range(1, 301)]
    members = [
        (0, n, len(shingle_set), n in active) for n, shingle_set in enumerate(sets)
    ]
    monkeypatch.setattr(crowds, "CROWDED_ABOVE", 2)
    subgroups = crowds.split_large_groups(
        spark.createDataFrame(
            members, "group long, id long, size long, active boolean"
        ),
        spark.createDataFrame(
            pa.table({"id": range(600), "shingles": list(map(sorted, sets))})
        ),
        0.75,
    ).toPandas()
    groups_by_id = defaultdict(set, subgroups.groupby("id")["group"].agg(set).to_dict())
    similar_pairs = [
        (a, b)
        for a in active
        for b in range(600)
        if a != b and are_similar(sets[a], sets[b])
    ]
    assert similar_pairs and all(
        groups_by_id[a] & groups_by_id[b] for a, b in similar_pairs
    )
    assert subgroups["id"].max() < 300


def test_duplicate_rows_and_null_ids(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (5, text, "en"),
        (5, text, "fr"),
        (None, replace_random_words(text, 1, 1)),
        (9, replace_random_words(text, 2, 1)),
        (9, other_text),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    assert collect_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
        (9, 5, False),
        (9, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text", "lang") == [
        (None, None, None),
        (5, text, "fr"),
        (9, other_text, None),
    ]


def test_empty_input(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []
