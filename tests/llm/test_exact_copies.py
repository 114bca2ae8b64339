import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, trim, xxhash64

from coldspot.llm.exact_copies import find_exact_duplicates
from tests.llm.corpora import documents, random_text, sha256
from tests.support import collect_rows

LONG_TEXT = random_text("long", 60_000)
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    LONG_TEXT,
    LONG_TEXT + ".",
    LONG_TEXT,
    *["hot"] * 150,
]
TEXTS += [
    f"{'a header that is longer than the leading bytes':<60}{n % 40}"
    for n in range(100)
]


def reference_exact_dedup(texts: list[str | None], pick) -> list[tuple]:
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    ]
    return [
        (n, pick(group), len(group), n == pick(group), sha256(texts[n]))
        for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force_reference(spark, keep, pick):
    assert collect_rows(
        find_exact_duplicates(documents(spark, enumerate(TEXTS)), keep=keep)
    ) == reference_exact_dedup(TEXTS, pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda name: lit(0) if name == "content" else original_hash(name)
    )
    assert collect_rows(
        find_exact_duplicates(documents(spark, enumerate(TEXTS)))
    ) == reference_exact_dedup(TEXTS, min)


def test_text_is_normalised_before_comparison_and_hashing(spark):
    result_df = find_exact_duplicates(
        documents(spark, enumerate(["B ", "b", "c"])),
        normalise=lambda text: lower(trim(text)),
    )
    assert collect_rows(result_df) == reference_exact_dedup(["b", "b", "c"], min)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(4, "a"), (4, "a"), (None, "a"), (None, "b"), (None, "b")])
    )
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 4, 3, False),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]


def test_empty_input(spark):
    assert collect_rows(find_exact_duplicates(documents(spark, []))) == []
