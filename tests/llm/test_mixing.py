import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from orderloom.llm import mixing, queries
from tests.llm.corpora import make_documents, make_edge_case_rows, split_words
from tests.support.samples import assert_same_rows, collect_rows


def reference_targets(sizes, weight_cycle=(5, 2, 1)):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[index % len(weight_cycle)]
        for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: Fraction(remaining * weights[source], total_weight)
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_balanced(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            float(target), rel=2e-5, abs=0.3
        )
        max_size = max(
            sum(
                other["size"]
                for other in source_rows
                if other["doc_id"] == row["doc_id"]
            )
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max_size / 2
        log_rates_per_word = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-200 < row["rate"] < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word), abs=1e-12
        )


def run_mixing(docs):
    sizes = mixing.document_sizes(docs)
    recipe = mixing.build_mix_recipe(sizes, mixing.cycled_weights(sizes, (5, 2, 1)))
    return collect_rows(mixing.allocate_copies(sizes, recipe)), mixing.mixed_documents(
        docs, recipe
    )


def test_caps_small_sources_and_redistributes_excess(spark):
    rng = random.Random(1)
    counts = {
        "B": 2,
        "a": 30,
        "b": 400,
        "z": 12,
        "é": 60,
        "～": 40,
        "😀": 25,
        None: 20,
        "": 3,
    }
    rows = [
        (source, int(rng.lognormvariate(4, 1.2)))
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate([*rows, ("blank", 0)])
    ]
    allocations, _ = run_mixing(make_documents(spark, rows))
    assert_balanced(allocations)
    assert (
        len(
            {
                row["source"]
                for row in allocations
                if row["target"] == 3 * row["source_size"] > 0
            }
        )
        > 1
    )
    assert_same_rows(
        run_mixing(make_documents(spark, rows[::-1]).repartition(5))[0], allocations
    )


def test_source_mix_query_balances_corpus(spark, corpus, corpus_dir):
    mix_df = queries.source_mix(spark, corpus_dir)
    assert_balanced(collect_rows(mix_df))
    expected_sizes = [
        {"doc_id": row["doc_id"], "size": len(split_words(row["text"]))}
        for row in corpus["documents"]
    ]
    assert_same_rows(mix_df.select("doc_id", "size"), expected_sizes)


def test_unweighted_source_gets_zero_copies_and_unreachable_share_is_capped(spark):
    sizes = mixing.document_sizes(
        make_documents(spark, [(1, "a b", "en", "kept"), (2, "c", "en", "left out")])
    )
    weights = spark.createDataFrame(
        [("kept", 1), ("absent", 9)], "source string, weight int"
    )
    allocations = mixing.allocate_copies(
        sizes, mixing.build_mix_recipe(sizes, weights, share=10, max_copies=4)
    )
    assert_same_rows(
        allocations.select("doc_id", "copies"),
        [{"doc_id": 1, "copies": 4}, {"doc_id": 2, "copies": 0}],
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    allocations, docs = run_mixing(odd_docs)
    assert (
        len(allocations) == len(make_edge_case_rows())
        and docs.columns == odd_docs.columns
    )
    assert_balanced(allocations)
    expected = [
        {"doc_id": row["doc_id"], "copies": "extra"}
        for row in allocations
        for _ in range(row["copies"])
    ]
    assert_same_rows(docs.select("doc_id", "copies"), expected)
    allocations, docs = run_mixing(no_docs)
    assert allocations == [] and docs.isEmpty()
