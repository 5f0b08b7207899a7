import math
import re
from collections import Counter

import pytest

from orderloom.llm import importance, queries
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support.samples import assert_same_rows, collect_rows


def reference_ngrams(text):
    tokens = re.findall(
        r"[A-Za-z0-9\x80-\U0010ffff]+|[^A-Za-z0-9\x80-\U0010ffff\x20\x09-\x0D]+",
        text or "",
    )
    return tokens + [
        () if prev == curr else (prev, curr)
        for prev, curr in zip([None, *tokens], tokens)
    ]


def test_weights_match_target_to_raw_likelihood_ratio(spark):
    texts = [
        "the cat sat, the cat.",
        "the dög sat",
        "buy!!! buy buy buy now now",
        "",
        "the cat " * 20,
    ]
    docs = make_documents(spark, texts)
    raw_counts, target_counts = (
        Counter(ngram for text in subset for ngram in reference_ngrams(text))
        for subset in (texts, texts[:2])
    )
    interpolation_weight = target_counts.total() / (
        target_counts.total() + importance.SMOOTHING * importance.BUCKETS
    )

    def estimate_probability(ngram, counts):
        return (
            interpolation_weight * counts[ngram] / counts.total()
            + (1 - interpolation_weight) / importance.BUCKETS
        )

    actual = collect_by_id(
        importance.resample(docs, docs.filter("doc_id < 2"), 0.6, example_tokens=10)
    )
    for doc_id, text in enumerate(texts):
        ngrams = reference_ngrams(text)
        log_ratio = sum(
            math.log(
                estimate_probability(ngram, target_counts)
                / estimate_probability(ngram, raw_counts)
            )
            for ngram in ngrams
        )
        assert actual[doc_id]["log_weight"] == pytest.approx(
            log_ratio * 10 / max(len(ngrams) / 2, 10)
        )
    ranked = sorted(actual.values(), key=lambda row: -row["priority"])
    assert [row["kept"] for row in ranked] == [True, True, True, False, False]


def test_small_sample_is_proportional_to_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'even', 'odd') AS text"
    )
    sampled = collect_rows(
        importance.resample(docs, docs.filter("text = 'even' OR doc_id < 20000"), 0.05)
    )
    selected_counts = Counter(row["doc_id"] % 2 for row in sampled if row["kept"])
    weights = {row["doc_id"] % 2: math.exp(row["log_weight"]) for row in sampled}
    assert selected_counts.total() == 2000 and weights[0] > 2 * weights[1]
    assert selected_counts[0] / selected_counts[1] == pytest.approx(
        weights[0] / weights[1], rel=0.15
    )


def test_classifies_held_out_documents(spark, corpus, corpus_dir):
    docs, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    actual = collect_by_id(
        importance.resample(
            docs, *importance.labelled_targets(docs, labels.filter("doc_id % 4 > 0"))
        )
    )
    held_out = [
        (actual[row["doc_id"]], row["quality"])
        for row in corpus["labels"]
        if row["doc_id"] % 4 == 0
    ]
    positives, negatives = (
        [row for row, quality in held_out if quality == label] for label in (1, 0)
    )
    assert (
        all(row["kept"] for row in positives)
        and sum(row["kept"] for row in negatives) < len(negatives) / 2
    )
    assert min(row["priority"] for row in positives) > max(
        row["priority"] for row in negatives
    )
    assert queries.quality_sample(spark, corpus_dir).count() == len(corpus["documents"])


@pytest.mark.parametrize("quality", [0, 1])
def test_sample_fraction_ignores_labels_of_missing_documents(
    spark, corpus_dir, quality
):
    docs, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs = docs.join(labels.filter(f"quality = {quality}"), "doc_id", "left_semi")
    sampled = collect_rows(
        importance.resample(docs, *importance.labelled_targets(docs, labels))
    )
    assert {row["kept"] for row in sampled} == {quality == 1}


def test_filters_low_quality_documents_despite_unlabelled_duplicates(spark):
    # The low-quality texts and the spam are synthetic test data.
    low_quality_texts = [generate_prose(seed, 20).upper() for seed in range(80, 100)]
    spam = "buy!!! now!!! " * 60
    docs = make_documents(
        spark,
        [
            *(generate_prose(seed) for seed in range(80)),
            *low_quality_texts,
            *[spam] * 50,
        ],
    )
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id < 80) AS quality")
    selected_df = importance.keep_resampled(
        docs, *importance.labelled_targets(docs, labels)
    )
    assert set(collect_by_id(selected_df)) == set(range(80))


def test_handles_edge_cases_missing_labels_and_empty_input(spark, odd_docs, no_docs):
    targets_df = make_documents(spark, [generate_prose(seed) for seed in range(50)])
    sampled = collect_rows(importance.resample(odd_docs, targets_df, 0.5))
    assert len(sampled) == len(make_edge_case_rows()) and sum(
        row["kept"] for row in sampled
    ) in (10, 11)
    assert all(row["log_weight"] == 0 for row in sampled if row["doc_id"] in (0, 1, 2))
    selected_df = importance.keep_resampled(odd_docs.repartition(4), targets_df, 0.5)
    assert_same_rows(
        selected_df.select("doc_id", "kept"),
        [{"doc_id": r["doc_id"], "kept": "extra"} for r in sampled if r["kept"]],
    )

    null_labels_df = spark.createDataFrame(
        [(3, None), (None, None)], "doc_id long, quality int"
    )
    unlabelled_sample_df = importance.resample(
        odd_docs, *importance.labelled_targets(odd_docs, null_labels_df)
    )
    assert all(row["kept"] for row in collect_rows(unlabelled_sample_df))
    assert importance.resample(no_docs, targets_df, 0.5).isEmpty()
