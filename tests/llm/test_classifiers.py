"""The marked words here are nonsense, made up for the tests to stand for insults."""

import random
import re
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when, xxhash64

from coldspot.llm.convolution import ConvolutionalClassifier
from coldspot.llm.factorisation import FactorisationMachine
from coldspot.llm.quality import fit_quality, score_quality
from coldspot.llm.toxicity import (
    find_min_cost_threshold,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from coldspot.llm.training import (
    SampleLimit,
    collect_labelled_sample,
    build_labelled_shards,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, random_words
from tests.support import explain_plan, collect_rows

LEXICON = random_words("lexicon", 300)


def make_sentence(seed: int, *injected_phrases: str, length: int = 40) -> str:
    rng = random.Random(seed)
    words = rng.choices(LEXICON, k=length)
    for phrase in injected_phrases:
        words.insert(rng.randrange(length), phrase)
    return " ".join(words) + "."


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def test_sample_respects_limits_without_truncating_text(spark):
    docs = documents(
        spark,
        [
            *((doc_id, "é" * 50) for doc_id in range(40)),
            (0, "é" * 50),
            (40, "x" * 2000),
            (None, ""),
        ],
    )
    labels = make_labels_df(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(99)), (3, None), (None, 1), (5, 7)],
    )
    by_rows = collect_labelled_sample(
        docs.filter("doc_id < 40"), labels, SampleLimit(rows=7), number=col("doc_id")
    )
    by_bytes = collect_labelled_sample(
        docs.repartition(5), labels, SampleLimit(text_bytes=750), number=col("doc_id")
    )
    assert len(by_rows) == 7 and by_rows.to_pylist() == by_bytes.to_pylist()
    assert all(
        row["text"] == "é" * 50 and row["label"] == row["number"] % 2
        for row in by_rows.to_pylist()
    )


def test_wide_convolution_filters_learn_word_order():
    texts = pa.array(
        make_sentence(n, *(["grum blat"] if n % 2 else ["blat grum"]), length=8)
        for n in range(3000)
    )
    labels = np.arange(3000) % 2
    scores = ConvolutionalClassifier.fit(texts[:2500], labels[:2500], epochs=4).scores(
        texts[2500:]
    )
    assert ((scores >= 0.5) == labels[2500:]).mean() > 0.97


@pytest.fixture(scope="module")
def toxicity(spark):
    insults = ["snarglewort", "snarglefish", "Blürgh!"]
    rows = [
        (
            n,
            make_sentence(n, *[insults[n % 3]] * (n % 4 == 0)),
            "en" if n % 50 else "rare",
        )
        for n in range(1000)
    ]
    return fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(1000))),
    )


def test_detects_single_toxic_word_anywhere_in_long_text(spark, toxicity):
    long_text = make_sentence(1, length=100_000)
    toxic = [
        f"{long_text} snarglewort",
        f"«BLÜRGH» {long_text}",
        "snargleton",
        *["a snarglefish"] * 2,
    ]
    clean = [None, "", "...", long_text]
    docs = documents(spark, [(None, text) for text in toxic + clean], "score")
    scored_df = score_toxicity(docs, toxicity)
    assert scored_df.columns[5:] == [
        *CONFLICTING_COLUMNS,
        "score",
        "threshold",
        "rejected",
    ]
    assert all(
        0 < row.score < 1 and row.rejected == (row.text in toxic)
        for row in scored_df.collect()
    )
    assert drop_toxic(docs, toxicity).dtypes == docs.dtypes
    assert [
        text for (text,) in collect_rows(drop_toxic(docs, toxicity), "text")
    ] == clean


def test_toxicity_trains_on_all_labelled_documents_regardless_of_partitioning(spark):
    """The toxic word and the ``de`` language occur only in the documents that come last in sampling order."""
    ids_df = spark.range(24_000).toDF("doc_id")
    is_sampled_last = xxhash64("doc_id") > int(0.8 * 2**63)
    is_toxic = is_sampled_last & (col("doc_id") % 2 == 0)
    text = when(is_toxic, "what a snarglewort").otherwise("what a day")
    docs = ids_df.withColumns(
        {"text": text, "lang": when(is_sampled_last, "de").otherwise("en")}
    )
    labels = ids_df.withColumn("label", is_toxic.cast("int"))
    model = fit_toxicity(docs, labels)
    retrained = fit_toxicity(docs.union(docs.limit(9)).repartition(3), labels)
    test_texts = pa.array(["what a snarglewort", "what a day"])
    toxic_score, clean_score = model.network.scores(test_texts)
    assert (
        list(model.thresholds) == ["de"]
        and toxic_score > 0.9 > model.thresholds["de"] > 0.1 > clean_score
    )
    assert (
        retrained.network.scores(test_texts).tolist() == [toxic_score, clean_score]
        and retrained.thresholds == model.thresholds
    )
    sizes = [
        size
        for _, size in collect_rows(
            build_labelled_shards(docs, labels).groupBy(spark_partition_id()).count()
        )
    ]
    assert (len(sizes), sum(sizes)) == (3, 24_000)


def test_text_is_shuffled_once_when_labels_are_not_broadcast(spark, no_broadcast):
    docs = documents(
        spark,
        [
            *((n, f"text {n}") for n in range(3000)),
            (0, "text 0"),
            (-10, None),
            (None, "no id"),
        ],
    )
    labels = make_labels_df(
        spark,
        [
            *((n, 0) for n in range(-20, 3000, 10)),
            (10, 1),
            (1, None),
            (2, 7),
            (None, 1),
        ],
    )
    shards_df = build_labelled_shards(docs, labels)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(shards_df, "formatted")
    )
    assert sum("text#" in columns for columns in exchange_inputs) == 1
    assert collect_rows(shards_df) == [
        (-10, "", 0),
        *((n, f"text {n}", int(n == 10)) for n in range(0, 3000, 10)),
    ]


def test_language_affects_threshold_but_not_score(spark, toxicity):
    assert list(toxicity.thresholds) == ["en"]
    docs = documents(spark, [(1, "calm", language) for language in (None, "de", "en")])
    scored_rows = collect_rows(
        score_toxicity(docs, replace(toxicity, thresholds={"de": 0.0})),
        "lang",
        "threshold",
        "rejected",
        "score",
    )
    assert [row[:3] for row in scored_rows] == [
        (None, 0.3, False),
        ("de", 0.0, True),
        ("en", 0.3, False),
    ]
    assert len({row[3] for row in scored_rows}) == 1


@pytest.mark.parametrize(
    ("scores", "expected"),
    [([0.1, 0.2, 0.8], 0.3), ([0.1, 0.555, 0.8], 0.56), ([0.01, 0.02, 0.125], 0.12)],
)
def test_selects_min_cost_threshold_closest_to_default(scores, expected):
    assert (
        find_min_cost_threshold(np.array(scores), np.array([0, 0, 1]), 0.3) == expected
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    model = FactorisationMachine(20, 3)
    features = np.array([1, 4, 5, 17])
    values = np.array([0.5, 1, -2, 3])
    model.table = np.random.default_rng(0).normal(size=(20, 4))
    terms = model.table[features] * values[:, None]
    expected = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )
    assert model.logit(features, values) == pytest.approx(expected)


def test_quality_learns_text_metadata_interaction(spark):
    """Uppercase text is normal in one format and low quality in the other, which a linear model cannot express."""
    rows = [
        (n, make_sentence(n).upper() if n % 2 else make_sentence(n))
        for n in range(1200)
    ]
    docs = documents(spark, rows).withColumn(
        "format", expr("if(doc_id % 4 < 2, 'telegram', null)")
    )
    labels = make_labels_df(spark, ((n, int(n % 4 in (1, 2))) for n in range(1000)))
    scored_df = score_quality(
        docs.filter("doc_id >= 1000"), fit_quality(docs, labels, metadata=["format"])
    )
    assert all(
        (score >= 0.5) == (n % 4 in (1, 2))
        for n, score in collect_rows(scored_df, "doc_id", "score")
    )


def test_quality_scores_full_text_and_handles_edge_cases(spark):
    spam = "BUY!! NOW!! " * 20
    rows = [
        (n, make_sentence(n, length=20 + n) if n % 3 else spam * (1 + n // 40))
        for n in range(300)
    ]
    model = fit_quality(
        documents(spark, rows),
        make_labels_df(spark, ((n, int(n % 3 > 0)) for n in range(300))),
    )
    edge_cases = [
        (None, None),
        (1, ""),
        (2, make_sentence(2)),
        (2, make_sentence(2)),
        (3, make_sentence(3, length=300) + spam * 5000),
    ]
    scores = [
        score
        for _, score in collect_rows(
            score_quality(documents(spark, edge_cases, "score", "metadata"), model),
            "doc_id",
            "score",
        )
    ]
    assert 0 < scores[0] == scores[1] < 1 and scores[2] == scores[3] > 0.5 > scores[4]


def test_models_handle_empty_labels_and_empty_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some text")])
    quality = fit_quality(empty_df, make_labels_df(spark, []))
    toxicity = fit_toxicity(empty_df, make_labels_df(spark, []))
    assert collect_rows(score_quality(single_doc_df, quality), "score") == [(0.5,)]
    assert collect_rows(score_toxicity(single_doc_df, toxicity), "rejected") == [
        (False,)
    ]
    assert (
        collect_rows(score_quality(empty_df, quality))
        == collect_rows(score_toxicity(empty_df, toxicity))
        == []
    )
