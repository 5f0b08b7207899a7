import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from orderloom.llm import context_tree, lookups, queries
from orderloom.llm.arrays import normalize_words
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    ascii_lower,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support.samples import assert_same_rows, collect_rows


def get_bit_events(text, depth):
    """Yield (bit prefix within the byte, context bytes from most recent, bit) for each bit of the text."""
    data = (
        b"\xff" * depth
        + "".join(f"{word} " for word in split_words(ascii_lower(text))).encode()
        + b"\xff"
    )
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], bits[i]) for i in range(8)
        )


def weighted_probability(events, level, depth):
    """Compute the context tree weighting (CTW) probability from its definition, using exact fractions."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            weighted_probability(child, level + 1, depth) for child in children.values()
        )
    ) / 2


def reference_score(text, train_texts, depth):
    trees = defaultdict(list)
    for prefix, *event in (
        bit_event
        for train_text in train_texts
        for bit_event in get_bit_events(train_text, depth)
    ):
        trees[prefix].append(event)
    train_probs = {
        prefix: weighted_probability(events, 0, depth)
        for prefix, events in trees.items()
    }
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], event], 0, depth)
            / train_probs.get(prefix, 1)
        )
        for prefix, *event in get_bit_events(text, depth)
    )


def reference_baseline(rows, is_train):
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_train(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "mean": fmean(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        }
        for doc_id, tokens in tokenized_docs
    ]


def select_baseline(scored_df):
    return scored_df.selectExpr(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score / n_tokens AS mean"
    )


@pytest.mark.parametrize("depth, broadcast_keys", [(0, 0), (2, 1000), (5, 6)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(context_tree, "_GRAMS_PER_GROUP", 10)
    texts = [
        "Abab abab  ABAB abc",
        "the cat\nthe hat é",
        "",
        "abab the",
        "new words ü",
        None,
        "abab the",
    ]
    scored_by_id = collect_by_id(
        context_tree.score_texts(
            make_documents(spark, texts), F.col("doc_id") < 4, depth
        )
    )
    for doc_id, text in enumerate(texts):
        row = scored_by_id[doc_id]
        assert row["score"] == pytest.approx(
            reference_score(text, texts[:4], depth), rel=1e-9
        )
        assert row["bits_per_byte"] * row["n_bytes"] == pytest.approx(
            -row["score"] / math.log10(2)
        )


@pytest.mark.parametrize("held_bytes", [0, 20_000])
def test_key_counts_are_exact_regardless_of_flush_threshold(
    spark, monkeypatch, held_bytes
):
    monkeypatch.setattr(lookups, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(lookups, "_HELD_BYTES", held_bytes)
    texts = [
        generate_prose(seed, syllables=["ka", "to", "mi", "ren", "sol"])
        for seed in range(90)
    ]
    docs = make_documents(spark, texts).withColumn("learned", F.col("doc_id") < 40)
    total_counts, train_counts = (
        Counter(word for text in subset for word in split_words(ascii_lower(text)))
        for subset in (texts, texts[:40])
    )

    def extract_words(batch):
        words, by_text = normalize_words(batch)
        return words.to_binary().cast("binary"), by_text

    counts_df = lookups.count_keys(docs, extract_words, "binary").withColumn(
        "key", F.expr("trim(string(key))")
    )
    assert_same_rows(
        counts_df,
        [
            {"key": word, "seen": total_counts[word], "count": train_counts[word]}
            for word in total_counts
        ],
    )


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_text(spark):
    texts = [generate_prose(seed, 300) for seed in range(40)]
    texts += ["".join(random.Random(1).sample(texts[-1], len(texts[-1])))]
    scored_by_id = collect_by_id(
        context_tree.score_texts(
            make_documents(spark, texts), F.col("doc_id") < 39, depth=3
        )
    )
    assert (
        scored_by_id[39]["bits_per_byte"] < 2.2 < 6 < scored_by_id[40]["bits_per_byte"]
    )


def test_query_holds_out_ten_percent_and_matches_reference_baseline(
    spark, corpus, corpus_dir
):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    scored_df = queries.language_model_scores(spark, corpus_dir)
    rows = [(row["doc_id"], row["text"]) for row in corpus["documents"]]
    assert_same_rows(select_baseline(scored_df), reference_baseline(rows, is_train))
    assert all(
        row["held_out"] != is_train(row["doc_id"]) for row in collect_rows(scored_df)
    )
    assert (
        fmean(
            row["bits_per_byte"] for row in collect_rows(scored_df) if row["held_out"]
        )
        < 3
    )


def test_handles_edge_cases_and_empty_training_set(odd_docs, no_docs):
    scored_df = context_tree.score_texts(odd_docs, F.col("doc_id") > 4, depth=1)
    assert_same_rows(
        select_baseline(scored_df),
        reference_baseline(make_edge_case_rows(), lambda doc_id: (doc_id or 0) > 4),
    )
    assert all(-math.inf < row["score"] < 0 for row in collect_rows(scored_df))
    untrained_scores = collect_rows(
        context_tree.score_texts(odd_docs, F.lit(False), depth=1)
    )
    assert [row["bits_per_byte"] for row in untrained_scores] == pytest.approx(
        [8] * len(make_edge_case_rows())
    )
    assert context_tree.score_texts(no_docs, F.lit(True), depth=2).isEmpty()
