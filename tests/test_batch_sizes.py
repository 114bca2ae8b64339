"""Python gets whole files and responses a few at a time. Their contents here are filler, made up for the tests."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lit, rpad

from coldspot.functions.json_text import member_verbatim
from coldspot.plans.ingest.history import backfill_gas_storage
from coldspot.sources import api
from coldspot.sources.landing import LandingZone, _read_files
from coldspot.sources.warehouse import Warehouse
from tests.support import (
    read_visible_files,
    write_landing_file,
    page_text,
    collect_rows,
)

FILLER_BYTES = 600_000


def test_files_are_written_from_small_batches(spark, tables, landing_dir):
    @arrow_udf("string")
    def batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([f"{len(texts)} "] * len(texts))

    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    parts_df = spark.range(20).withColumn(
        "body", rpad(col("id").cast("string"), FILLER_BYTES, "x")
    )
    LandingZone(Warehouse(spark, tables()), landing_dir).write(
        parts_df, [lit("a"), lit("b")], batch_size("body"), "id"
    )
    assert read_visible_files(landing_dir) == {"a/b": b"2 " * 20}
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_files_are_read_in_small_batches(tmp_path):
    contents = {f"{i}.txt": str(i) * FILLER_BYTES for i in range(5)}
    for name, content in contents.items():
        write_landing_file(tmp_path, name, content)
    batches = list(
        _read_files(
            tmp_path.as_uri(), iter([pa.record_batch({"stored_as": list(contents)})])
        )
    )
    assert [len(batch) for batch in batches] == [2, 2, 1]
    assert {
        row["stored_as"]: row["content"]
        for batch in batches
        for row in batch.to_pylist()
    } == contents


def test_large_api_pull_is_processed_in_small_batches(
    spark, tables, landing_dir, monkeypatch
):
    @arrow_udf("string")
    def check_batch_size(bodies: pa.Array) -> pa.Array:
        if len(bodies) > 2:
            raise MemoryError(f"{len(bodies)} pages at once")
        return bodies

    monkeypatch.setattr(
        api,
        "member_verbatim",
        lambda body, *path: member_verbatim(check_batch_size(body), *path),
    )
    elements = [
        f'{{"period": "2026-3-6", "value": {n}, "note": "{"x" * FILLER_BYTES}"}}'
        for n in range(6)
    ]
    bodies = [*map(page_text, elements), page_text()]
    pages = [
        (1, "gas_storage", "S", 5000 * n, 200, "2026-03-27", body)
        for n, body in enumerate(bodies)
    ]
    result_df = backfill_gas_storage(
        spark, tables(api_pages=pages), landing_dir=landing_dir
    )
    assert collect_rows(result_df, "records", "value_sum") == [(6, 15)]
    assert list(read_visible_files(landing_dir).values()) == [
        f"[{','.join(elements)}]".encode()
    ]
