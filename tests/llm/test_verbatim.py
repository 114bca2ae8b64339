import random
import re
from collections import defaultdict

import pytest

from coldspot.llm.similar_spans import select_keyed_texts
from coldspot.llm.verbatim import find_exact_duplicate_spans
from coldspot.runtime import session_settings
from tests.llm.corpora import documents, ascii_lower, random_words


def make_overlapping_text(seed: int) -> str:
    """Interleave random slices of a few shared texts, including periodic ones, with seed-specific words."""
    rng, words = random.Random(seed), []
    for segment in range(rng.randint(0, 4)):
        shared_words = rng.choice(
            [
                random_words("one", 150),
                random_words("other", 90),
                ["Früh", "spät", "spät"] * 40,
                ["la"] * 90,
            ]
        )
        start = rng.randrange(len(shared_words))
        words += shared_words[start : start + rng.randint(1, 110)] + random_words(
            (seed, segment), rng.choice([0, 1, 30])
        )
    return "".join(word + rng.choice("   \n\t") for word in words)


def find_repeated_byte_offsets(
    texts: dict[int, str], window_size: int
) -> dict[int, set[int]]:
    first_doc_by_ngram = {}
    offsets_by_doc = defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        word_matches = list(re.finditer(rb"\S+", ascii_lower(text).encode()))
        for window in zip(*(word_matches[shift:] for shift in range(window_size))):
            if (
                first_doc_by_ngram.setdefault(tuple(word[0] for word in window), doc_id)
                < doc_id
            ):
                offsets_by_doc[doc_id].update(
                    range(window[0].start(), window[-1].end())
                )
    return offsets_by_doc


@pytest.mark.parametrize(
    ("width", "rows_per_batch"), [(50, 1), (50, 7), (50, 1000), (5, 7), (3, 7)]
)
def test_span_byte_offsets_match_brute_force(spark, width, rows_per_batch):
    texts = {i * 37 % 301: make_overlapping_text(i % 260) for i in range(300)}
    offsets_by_doc = defaultdict(set)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        for span in find_exact_duplicate_spans(
            select_keyed_texts(documents(spark, texts.items())), width
        ).collect():
            offsets_by_doc[span.key.doc_id].update(range(span.start, span.end))
    assert 50 < len(offsets_by_doc) < 290
    assert offsets_by_doc == find_repeated_byte_offsets(texts, width)
