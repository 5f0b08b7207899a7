import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm import quality_rules, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support.samples import assert_same_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return dict(
        zip(
            BASE_COLUMNS,
            (
                doc_id,
                len(words),
                len("".join(words)),
                n_symbols,
                len(lines) - len(set(lines)),
                n_repeated,
                failed,
            ),
        )
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + ["a b c d e f g h"] * 2
        + ["a " * 8, "a " * 9, "a b c d", "e f g h"]
    )
    texts += [
        "".join(rng.choices(["a ", "é ", "<#>\n", "\n", " \n"], k=rng.randint(1, 200)))
        for _ in range(60)
    ]
    scored_df = quality_rules.score_quality(make_documents(spark, texts))
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        [reference_base_metrics(*row) for row in enumerate(texts)],
    )


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.85, 0.82])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.95, 0.3])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = quality_rules.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_scoring_is_robust_to_one_noisy_rule(spark):
    junk = [
        " ".join(f"{word.upper()}!!###" for word in split_words(generate_prose(seed)))
        for seed in range(20)
    ]
    rules = (
        *quality_rules.RULES,
        quality_rules.Rule("coin", "word_chars % 2 = 0", "word_chars % 2 = 1"),
    )
    scored = collect_by_id(
        quality_rules.score_quality(
            make_documents(spark, [generate_prose(seed) for seed in range(80)] + junk),
            rules,
        )
    )
    assert {doc_id for doc_id, row in scored.items() if row["kept"]} == set(range(80))
    assert any(-1 in scored[doc_id]["votes"] for doc_id in range(80))


def test_single_class_corpus_is_entirely_kept_or_dropped(spark):
    clean = [generate_prose(seed, 25 + 7 * seed, line=30) for seed in range(100)]
    assert all(
        row["kept"]
        for row in collect_by_id(
            quality_rules.score_quality(make_documents(spark, clean))
        ).values()
    )
    junk = [
        " ".join(f"{word.upper()}!!###" for word in split_words(text)) for text in clean
    ]
    assert not any(
        row["kept"]
        for row in collect_by_id(
            quality_rules.score_quality(make_documents(spark, junk))
        ).values()
    )


def test_predictions_match_held_out_labels(spark, corpus, corpus_dir):
    scored = collect_by_id(queries.rule_verdicts(spark, corpus_dir))
    labeled_results = [
        (scored[row["doc_id"]], row["quality"]) for row in corpus["labels"]
    ]
    assert (
        np.mean(
            [
                result["kept"] == label
                for result, label in labeled_results
                if not result["base_failed"]
            ]
        )
        > 0.99
    )
    assert not any(row["kept"] and row["base_failed"] for row in scored.values())


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scored_df = quality_rules.score_quality(odd_docs)
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        [reference_base_metrics(*row[:2]) for row in make_edge_case_rows()],
    )
    assert scored_df.filter("kept = base_failed").isEmpty()
    assert quality_rules.score_quality(no_docs).isEmpty()
