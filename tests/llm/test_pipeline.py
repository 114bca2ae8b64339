"""The word ``snarglewort`` is nonsense, made up for the test to stand for an insult."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, replace_random_words, random_text

FOOTER = "All rights are reserved."
TOXIC = set(range(0, 200, 5))
NEAR_COPIES = {301, 302}
ROWS = [
    (
        n,
        f"{random_text(n, 60)}{' snarglewort' * (n in TOXIC)}\n{FOOTER}",
        "en",
        "web" if n > 30 else "books",
        -1,
    )
    for n in range(200)
]
ROWS += [
    (n, replace_random_words(random_text("copied", 200), n, 1), None, "web")
    for n in (300, 301, 302)
]
ROWS += [
    (400, None),
    (401, ""),
    (402, "twice"),
    (402, "twice"),
    (None, "no id"),
    (403, random_text("long", 50_000), "en", "web"),
]


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows, "n_lines", "copy", "score", "token_ids").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labelled_ids = [n for n, *_ in rows[:150]]
    labels = {
        "doc_id": pa.array(labelled_ids, pa.int64()),
        "toxic": pa.array([int(n in TOXIC) for n in labelled_ids], pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, write_corpus(spark, data_dir, ROWS), str(data_dir))
    return [
        pq.read_table(data_dir / f"{name}.parquet")
        for name in ("documents", *dict(corpus_pipeline.STAGES))
    ]


def test_intermediate_stages_preserve_schema_and_extra_columns(results):
    for table in results[1:-1]:
        assert (table.schema.names, table.schema.types) == (
            results[0].schema.names,
            results[0].schema.types,
        )
        assert all(
            set(table[name].to_pylist()) == {name} for name in table.schema.names[5:]
        )


def test_filters_are_applied_in_order(results):
    input_rows, filtered, trimmed, deduplicated = (
        table.to_pylist() for table in results[:4]
    )
    assert sorted(filtered, key=str) == sorted(
        (row for row in input_rows if row["doc_id"] not in TOXIC), key=str
    )
    assert len(trimmed) == len(filtered) and [
        row["doc_id"] for row in trimmed if FOOTER in (row["text"] or "")
    ] == [1]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in trimmed
        if row["doc_id"] in range(2, 200)
    )
    assert sorted(map(str, deduplicated)) == sorted(
        {str(row) for row in trimmed if row["doc_id"] not in NEAR_COPIES}
    )


def test_tokenizes_every_row_of_resampled_mix(results, encoding):
    deduplicated, mixed, tokenized = (table.to_pylist() for table in results[3:])
    assert set(map(str, mixed)) <= set(map(str, deduplicated))
    assert sum(row["source"] == "books" for row in mixed) > 2 * sum(
        row["source"] == "books" for row in deduplicated
    )
    expected = [
        (row["doc_id"], encoding.encode_ordinary(row["text"] or ""), True)
        for row in mixed
    ]
    actual = [
        (
            row["doc_id"],
            np.frombuffer(row["token_ids"], "<u4").tolist(),
            row["round_trips"],
        )
        for row in tokenized
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
