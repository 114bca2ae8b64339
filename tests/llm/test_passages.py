from itertools import combinations

import pytest

from coldspot.llm.passages import drop_duplicate_passages, tune_bands
from coldspot.runtime import session_settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    are_similar,
    documents,
    replace_random_words,
    random_text,
    shingles,
    smallest_reachable,
)
from tests.support import NO_BROADCAST, collect_rows

PASSAGE = random_text("passage", 50)
BASE = random_text("base", 60)
LONG = random_text("long", 30_000)


def make_near_duplicate(seed: int) -> str:
    """Return a variant of ``BASE`` with a unique word near the middle to prevent exact passage matches."""
    words = replace_random_words(BASE, seed, seed % 3).split()
    words[28 + seed % 4] = f"é{seed}"
    return " ".join(words)


PARAGRAPHS = {doc_id: make_near_duplicate(doc_id) for doc_id in range(100, 190)}
TEXTS_WITH_SHARED_PASSAGE = {
    doc_id: f"{random_text(doc_id, doc_id)} {PASSAGE} {random_text(-doc_id, 333 - doc_id)}"
    for doc_id in range(200, 300)
}
TEXTS = {
    1: None,
    2: "",
    3: f"{random_text(3, 80)}\n{random_text('short', 49)}",
    4: f"{random_text('short', 49)}\n{random_text(4, 80)}",
    5: "\n".join([random_text(5, 70)] * 3),
    6: PASSAGE,
    7: PASSAGE.upper().replace(" ", "\n"),
    8: LONG,
    9: f"Früh\n{LONG}\nspät",
    **{
        doc_id: f"Über {doc_id}\n{paragraph}\n{random_text(doc_id, 55)}"
        for doc_id, paragraph in PARAGRAPHS.items()
    },
    **TEXTS_WITH_SHARED_PASSAGE,
}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [*TEXTS.items(), (6, PASSAGE), (None, PASSAGE)]
    with session_settings(
        spark, NO_BROADCAST | {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        return (
            drop_duplicate_passages(documents(spark, rows[::-1], "removed", "rest"))
            .toArrow()
            .to_pylist()
        )


@pytest.fixture(scope="module")
def texts(cleaned):
    return {row["doc_id"]: row["text"] for row in cleaned}


def test_keeps_similar_paragraphs_only_in_first_document_of_component(texts):
    sets = {doc_id: shingles(paragraph) for doc_id, paragraph in PARAGRAPHS.items()}
    component_ids = smallest_reachable(
        sets,
        [(a, b) for a, b in combinations(sets, 2) if are_similar(sets[a], sets[b])],
    )
    assert 10 < len(set(component_ids.values())) < 60
    for doc_id, paragraph in PARAGRAPHS.items():
        assert texts[doc_id] == (
            TEXTS[doc_id]
            if component_ids[doc_id] == doc_id
            else TEXTS[doc_id].replace(paragraph, "")
        )


def test_removes_entire_passage_within_paragraphs_and_across_lines(texts):
    assert texts[7] == ""
    for doc_id in TEXTS_WITH_SHARED_PASSAGE:
        assert texts[doc_id] == TEXTS_WITH_SHARED_PASSAGE[doc_id].replace(PASSAGE, "")


def test_preserves_first_occurrences_short_duplicates_and_edge_case_rows(
    cleaned, texts
):
    assert all(texts[doc_id] == TEXTS[doc_id] for doc_id in (1, 2, 3, 4, 5, 6, 8))
    assert [row["text"] for row in cleaned if row["doc_id"] in (None, 6)] == [
        PASSAGE
    ] * 3
    assert all(
        row[name] == name for row in cleaned for name in (*CONFLICTING_COLUMNS, "rest")
    )


def test_removed_spans_reproduce_cleaned_text(cleaned, texts):
    assert texts[9] == "Früh\n\nspät"
    for row in cleaned:
        original = TEXTS.get(row["doc_id"], PASSAGE) or ""
        remaining = bytearray(original.encode())
        for span in reversed(row["removed"]):
            del remaining[span["start"] : span["end"]]
        assert remaining.decode() == (row["text"] or "") and row[
            "n_chars_removed"
        ] == len(original) - len(remaining.decode())


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.75, 0.999), (0.5, 0.99), (0.9, 0.9999), (1, 0.9)]
)
def test_tune_bands_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = tune_bands(threshold, recall)
    assert (1 - threshold**rows) ** bands <= 1 - recall < (1 - threshold**rows) ** (
        bands - 1
    ) and bands * rows <= 128


@pytest.mark.parametrize(
    "rows", [[], [(1, "too short"), (2, random_text(2, 20)), (3, random_text(3, 40))]]
)
def test_input_without_candidates_is_unchanged(spark, rows):
    assert (
        collect_rows(drop_duplicate_passages(documents(spark, rows)), "doc_id", "text")
        == rows
    )
