import random

import pytest
from pyspark.sql.functions import col, md5, unhex

from coldspot.llm.lines import drop_duplicate_lines_incremental, drop_duplicate_lines
from coldspot.llm.sorted_runs import SORTED_BUCKET_SCAN_CONF, SortedRuns
from coldspot.runtime import session_settings
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, ascii_lower
from tests.support import explain_plan, collect_rows, sorted_rows

LINES = ["", "nine long", "ten long..", " \tTEN long..\r", "ten long..\xa0"]
LINES += ["ÉCOLE du soir", "école du soir", "École DU soir", "😀" * 9, "😀" * 10]
LINES += [
    "\x0b\x0c a menu bar \x0c",
    "a menu bar",
    *(f"line number {n}" for n in range(40)),
]


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines in pure Python. The first document in ``rows`` that contains a line keeps it."""
    first_doc_ids, results = {}, []
    for doc_id, text in rows:
        keyed_lines = [
            (line, ascii_lower(line.strip(" \t\n\x0b\x0c\r")))
            for line in (text or "").split("\n")
        ]
        kept_lines = [
            line
            for line, key in keyed_lines
            if doc_id is None
            or len(key) < 10
            or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(keyed_lines),
                len(keyed_lines) - len(kept_lines),
            )
        )
    return sorted_rows(results)


def corpus(doc_ids: range) -> list[tuple]:
    rng = random.Random(doc_ids[0])
    return [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randint(1, 6))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_reference_regardless_of_batch_count(spark, no_broadcast, batches):
    long_text = "\n".join(
        f"one of very many lines: {n % 20_000}" for n in range(50_000)
    )
    edge_cases = [
        (100, None),
        (101, ""),
        (102, "\n"),
        (103, long_text),
        (104, long_text),
        (None, "a menu bar"),
    ]
    duplicate_id_rows = [(105, "only in this one\na menu bar")] * 2 + [
        (105, "a menu bar\nonly in this one")
    ]
    rows = corpus(range(-20, 60)) + edge_cases + duplicate_id_rows
    deduped_df = drop_duplicate_lines(
        documents(spark, rows[::-1], "n_lines", "dropped"), batches=batches
    )
    assert collect_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(rows)
    assert deduped_df.columns[5:] == [
        *CONFLICTING_COLUMNS,
        "n_lines",
        "dropped",
        "n_dropped",
    ]


def test_incremental_dedup_resumes_from_disk_and_is_idempotent(spark, tmp_path):
    batches = [corpus(range(start, start + 8)) for start in (50, 10, 30)]
    expected = reference_line_dedup([row for batch in batches for row in batch])
    for batch_id in (0, 1, 2, 1):
        runs = SortedRuns(
            spark, str(tmp_path / "the corpus's runs"), buckets=3, fanout=2
        )
        deduped_df = drop_duplicate_lines_incremental(
            documents(spark, batches[batch_id]), runs, batch_id
        )
        texts_by_id = dict(batches[batch_id])
        assert collect_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == [
            row for row in expected if row[0] in texts_by_id
        ]
    assert sorted(run.name for run in tmp_path.glob("*/buckets-3/*")) == [
        "run-0-0",
        "run-0-1",
        "run-1-1",
        "run-2-2",
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_raises_if_previous_batch_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="batch 0"):
        drop_duplicate_lines_incremental(
            documents(spark, []), SortedRuns(spark, str(tmp_path), buckets=2), 1
        )


def test_sort_merge_join_does_not_shuffle_or_sort_stored_run(
    spark, tmp_path, no_broadcast
):
    hashes_df = spark.range(50).select(
        unhex(md5(col("id").cast("string"))).alias("hash"), col("id").alias("doc_id")
    )
    run_df = SortedRuns(spark, str(tmp_path), buckets=8).add(0, hashes_df)
    with session_settings(spark, SORTED_BUCKET_SCAN_CONF):
        plan = explain_plan(hashes_df.join(run_df, "hash", "left_anti"))
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == plan.count("Sort [") == 1
    )


@pytest.mark.parametrize(
    ("batch", "sizes"),
    [(0, []), (3, [1, 1, 1]), (4, [4]), (27, [16, 4, 4, 1, 1, 1]), (64, [64])],
)
def test_active_runs_cover_previous_batches_by_compaction_level(batch, sizes):
    runs = SortedRuns(None, "", buckets=1, fanout=4).runs_before(batch)
    assert list(map(len, runs)) == sizes and [
        batch_id for run in runs for batch_id in run
    ] == list(range(batch))


def test_empty_input(spark):
    assert collect_rows(drop_duplicate_lines(documents(spark, []))) == []
