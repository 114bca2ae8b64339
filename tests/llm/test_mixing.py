import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col

from coldspot.llm.mixing import mix_sources, poisson_quantile, source_rates
from tests.llm.corpora import CONFLICTING_COLUMNS, documents
from tests.support import explain_plan, collect_rows

ROWS = [
    (doc_id, "x" * 9, "en", "web" if doc_id < 9000 else "books")
    for doc_id in range(10_000)
]


def test_poisson_quantile_matches_reference(spark):
    def reference_quantile(mean: float, probability: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)
            if mean
            else 0
        )

    cases = [
        (mean, probability)
        for mean in (0.0, 0.01, 1.0, 3.5, 2000.0)
        for probability in (1e-9, 0.37, 0.9, 1 - 1e-9)
    ]
    df = spark.createDataFrame(cases, "mean double, probability double")
    result_df = df.withColumn("k", poisson_quantile(col("mean"), col("probability")))
    assert sorted(collect_rows(result_df)) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_mix_has_target_proportions_poisson_counts_and_random_order(spark):
    mixed = mix_sources(
        documents(spark, ROWS), {"web": 1, "books": 3, "absent": 5}, epochs=2
    ).toPandas()
    assert Counter(mixed.source) == pytest.approx(
        {"web": 5000, "books": 15_000}, rel=0.04
    )
    copy_counts = np.bincount(mixed.doc_id, minlength=10_000)
    assert (copy_counts[:9000].var(), copy_counts[9000:].var()) == pytest.approx(
        (5 / 9, 15), rel=0.12
    )
    assert (
        not mixed.duplicated(["doc_id", "copy"]).any()
        and (mixed["copy"] < copy_counts[mixed.doc_id]).all()
    )
    assert (
        mixed.shuffle_key.is_monotonic_increasing
        and abs(np.corrcoef(mixed.doc_id, mixed.index)[0, 1]) < 0.03
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, no_broadcast):
    docs = documents(spark, ROWS[8500:9500])
    baseline, repartitioned, reseeded = (
        mix_sources(df, seed=seed).select("doc_id", "copy").collect()
        for df, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded


def test_rates_use_smoothed_sizes_and_include_null_source(spark):
    docs = documents(spark, [(1, "é" * 4, "en", "web"), (2, None, "en", None)])
    assert collect_rows(source_rates(docs)) == [
        (None, 1, 1, 0.25, 2.5),
        ("web", 1, 9, 0.75, 7.5 / 9),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_broadcast):
    rows = [
        (None, None),
        (1, ""),
        (2, "long " * 200_000, None, "big"),
        (3, "twice"),
        (3, "twice"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows, "copy", "copies"), smoothing=1, epochs=12
    )
    assert "Python" not in explain_plan(mixed_df)
    assert mixed_df.columns[5:] == [
        *CONFLICTING_COLUMNS,
        "copy",
        "copies",
        "shuffle_key",
    ]
    row_counts = Counter(collect_rows(mixed_df, "doc_id", "copy", "count", "copies"))
    assert {
        (row[0], occurrences, *row[2:]) for row, occurrences in row_counts.items()
    } == {
        (doc_id, occurrences, "count", "copies")
        for doc_id, occurrences in ((None, 1), (1, 1), (2, 1), (3, 2))
    }


def test_empty_input_and_non_positive_weights(spark):
    assert collect_rows(mix_sources(documents(spark, []))) == []
    assert collect_rows(mix_sources(documents(spark, ROWS[:5]), {"web": 0})) == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, []), {"web": -1})
