"""Validate jobs on the sample tables against reference SQL, an independent tokenizer or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coldspot.llm import queries
from tests.llm.corpora import sha256
from tests.support import collect_rows, sorted_rows

CLASSIFIERS = [
    (queries.quality_scores, "quality", 3, 1, 0.5, 0.97),
    (queries.toxicity_scores, "toxic", 4, 2, 0.3, 0.92),
]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.minhash_dedup, queries.MINHASH_DEDUP_SQL),
    ],
    ids=["exact", "lines", "minhash"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    actual = job(spark, sample_dir).toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_token_digests(spark, sample_dir, encoding):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = np.array(encoding.encode_ordinary(row["text"]), "<u4")
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                sha256(row["text"]),
            )
        )
    assert collect_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "threshold", "accuracy"), CLASSIFIERS
)
def test_classifiers_meet_held_out_accuracy_without_leakage(
    spark, sample_dir, tmp_path, job, label, folds, fold, threshold, accuracy
):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    scored = job(spark, sample_dir).toPandas().sort_values("doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold
        for doc_id in sorted(docs.doc_id)
    ]
    assert list(scored.predicted) == list(scored.score >= threshold)
    held_out = scored[scored.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).mean() >= accuracy

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table(docs.assign(lang="xx", source="other")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert list(
        job(spark, str(tmp_path)).toPandas().sort_values("doc_id").score
    ) == list(scored.score)
