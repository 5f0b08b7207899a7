"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is coded as eight binary decisions. Each decision, identified by the preceding bits, has a tree
of contexts: the last byte, the last two, and so on. A node's weighted probability is the average of
its own Krichevsky-Trofimov (KT) probability and the product of its children's weighted probabilities.
The prediction mixes the estimates at all depths, weighting each context by how well it fits the corpus.

An *n-gram* packs a byte and its context into one integer, with that byte most significant and the
oldest context byte least significant. The model is frozen during scoring, so a byte's code length
depends only on its n-gram. Spark counts the n-grams, weights the tree bottom-up two levels at a time,
and sums the code lengths per document.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray, byte_windows, normalize_words
from orderloom.llm.lookups import Lookup, count_keys, sum_lookups
from orderloom.scratch import materialize

MAX_CONTEXT_DEPTH = 6

# Terminates each text and pads the context before its start. This byte never occurs in UTF-8.
END_OF_TEXT = 0xFF

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_GRAMS_PER_GROUP = 50_000
_BITS = range(8)


def score_texts(docs: DataFrame, learn_from: Column, depth: int = 5) -> DataFrame:
    """Score all documents with a model trained on those where ``learn_from`` is true (null counts as false).

    Each text is normalized to ASCII-lowercased words with one trailing space each, followed by an
    end-of-text marker. Null or blank text is just the marker. ``depth`` is the maximum context in bytes.

    ``score`` is the log10 probability of those ``n_bytes`` and ``bits_per_byte`` is their mean code
    length. As a baseline, ``base_score`` is the unigram log10 probability of the ``n_tokens`` tokens
    (words plus marker), of which ``n_known`` occur among the ``train_tokens`` training tokens.
    ``learned`` flags the training documents. With no training data, each byte costs 8 bits.
    """
    if not 0 <= depth <= MAX_CONTEXT_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_CONTEXT_DEPTH}")
    texts = docs.select(
        "doc_id", F.coalesce(learn_from, F.lit(False)).alias("learned"), "text"
    )

    token_counts = count_keys(texts, _tokenize, "binary")
    total, vocab_size = token_counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    unigram_prob = (F.col("count") + BASE_SMOOTHING) / (
        total + BASE_SMOOTHING * (vocab_size + 1)
    )
    token_metrics = {
        "n_known": F.expr("int(count > 0)"),
        "base_score": F.log10(unigram_prob),
    }

    extract_ngrams = partial(_extract_ngrams, depth=depth)
    code_lengths_df = materialize(
        code_lengths(count_keys(texts, extract_ngrams, "long"), depth), "lengths"
    )
    lookups = [
        Lookup(
            _tokenize,
            token_counts.withColumns(token_metrics),
            list(token_metrics),
            counted_as="n_tokens",
        ),
        Lookup(extract_ngrams, code_lengths_df, ["bits"], counted_as="n_bytes"),
    ]
    return sum_lookups(texts, lookups).selectExpr(
        "doc_id",
        "learned",
        "n_tokens",
        "bigint(n_known)",
        f"bigint({total}) AS train_tokens",
        "base_score",
        "-bits * log10(2) AS score",
        "n_bytes",
        "bits / n_bytes AS bits_per_byte",
    )


def code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each n-gram ``key`` from the training ``count`` of all n-grams."""
    bits = -sum(F.log2(f"mixed_{bit}") for bit in _BITS)
    return _mixtures(ngrams, depth, depth).select("key", "seen", bits.alias("bits"))


def _mixtures(ngrams: DataFrame, depth: int, leaf_depth: int) -> DataFrame:
    """Compute the contribution of the levels up to ``depth`` to each bit probability of each n-gram.

    ``mixed`` is that contribution and ``rest`` is the weight remaining for longer contexts. A two-level
    subtree has at most 256 x 256 n-grams, which bounds task size regardless of data skew.
    """
    min_depth = max(depth - 1, 0)
    subtree_key = F.shiftright(F.col("key") % (1 << 8 * depth), 8 * (depth - min_depth))
    group_id = F.pmod(F.xxhash64(subtree_key), ngrams.count() // _GRAMS_PER_GROUP + 1)
    fields = [
        f"{name}_{bit} double" for bit in _BITS for name in ("mixed", "rest", "below")
    ]
    weighted_df = (
        ngrams.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(
            lambda table: _weight_subtrees(table, depth, min_depth, leaf_depth),
            ", ".join(["key long, seen long, count long", *fields]),
        )
    )
    weighted_df = materialize(weighted_df, "contexts")
    if min_depth == 0:
        return weighted_df

    parent_key = F.shiftright("key", 16)
    sums = [
        F.sum(name).alias(name)
        for name in ("seen", "count", *[f"below_{bit}" for bit in _BITS])
    ]
    parent_df = _mixtures(
        materialize(weighted_df.groupBy(parent_key.alias("key")).agg(*sums), "grams"),
        min_depth - 1,
        leaf_depth,
    )
    parent_df = parent_df.select(
        F.col("key").alias("shorter"), F.struct("*").alias("above")
    )
    return weighted_df.join(parent_df, parent_key == F.col("shorter")).selectExpr(
        "key",
        "seen",
        *[
            f"above.mixed_{bit} + above.rest_{bit} * mixed_{bit} AS mixed_{bit}"
            for bit in _BITS
        ],
        *[f"above.rest_{bit} * rest_{bit} AS rest_{bit}" for bit in _BITS],
    )


def _weight_subtrees(
    ngrams: pa.Table, depth: int, min_depth: int, leaf_depth: int
) -> pa.Table:
    """Weight complete subtrees bottom-up, from ``depth`` to ``min_depth``.

    The ``below`` columns pass a node's weighted log probability to its parent. It is stored on one of
    the node's n-grams and is 0 on the others, so summing over the parent's n-grams gives the log of
    the product of its children's probabilities.
    """
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    byte = keys >> 8 * depth
    context = keys & (1 << 8 * depth) - 1
    columns = {name: ngrams[name] for name in ("key", "seen", "count")}
    for bit in _BITS:
        is_one = (byte >> 7 - bit) & 1
        child_log_probs = (
            ngrams[f"below_{bit}"].to_numpy() if depth < leaf_depth else None
        )
        mixture, remaining_weight = 0.0, 1.0
        for level in range(depth, min_depth - 1, -1):
            node_keys = (context >> 8 * (depth - level)) << 8 | (byte >> 8 - bit)
            _, first_idx, node_idx = np.unique(
                node_keys, return_index=True, return_inverse=True
            )
            total = np.bincount(node_idx, counts)
            ones = np.bincount(node_idx, counts * is_one)
            log_kt = (
                _log_gamma(ones + 0.5)
                + _log_gamma(total - ones + 0.5)
                - _log_gamma(total + 1)
                - math.log(math.pi)
            )
            if level == leaf_depth:
                log_weighted = log_kt
                kt_weight = np.ones(len(keys))
            else:
                log_sum = np.logaddexp(log_kt, np.bincount(node_idx, child_log_probs))
                log_weighted = log_sum - math.log(2)
                kt_weight = np.exp(log_kt - log_sum)[node_idx]
            estimate = (
                np.where(is_one, ones[node_idx], (total - ones)[node_idx]) + 0.5
            ) / (total[node_idx] + 1)
            mixture = kt_weight * estimate + (1 - kt_weight) * mixture
            remaining_weight = (1 - kt_weight) * remaining_weight
            child_log_probs = np.zeros(len(keys))
            child_log_probs[first_idx] = log_weighted
        columns |= {
            f"mixed_{bit}": mixture,
            f"rest_{bit}": remaining_weight,
            f"below_{bit}": child_log_probs,
        }
    return pa.table(columns)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        np.searchsorted(distinct, values)
    ]


def _tokenize(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words followed by an end-of-text marker, which is the only empty token."""
    words, text_offsets = normalize_words(texts)
    offsets = np.insert(
        words.offsets, text_offsets[1:], words.offsets[text_offsets[1:]]
    )
    return RaggedArray(words.values, offsets).to_binary().cast(
        pa.binary()
    ), text_offsets + np.arange(len(text_offsets))


def _extract_ngrams(texts: RaggedArray, depth: int) -> tuple[pa.Array, np.ndarray]:
    words, text_offsets = normalize_words(texts)
    byte_offsets = words.offsets[text_offsets]
    marker_counts = np.arange(len(text_offsets))
    # Separate texts with one end-of-text marker plus `depth` bytes of context padding for the next text.
    padded = np.insert(words.values, np.repeat(byte_offsets, depth + 1), END_OF_TEXT)[
        1:
    ]
    lengths = np.column_stack(
        [np.diff(byte_offsets) + 1, np.full(len(byte_offsets) - 1, depth)]
    )
    is_coded = np.repeat(np.tile([True, False], len(lengths)), lengths.ravel())
    return (
        pa.array(
            byte_windows(padded, depth + 1)[: len(is_coded)][is_coded].view(np.int64)
        ),
        byte_offsets + marker_counts,
    )
