"""Data selection by importance resampling (Xie et al., 2023): sample documents similar to a target set.

Two hashed n-gram generative models are fitted, one on the target documents and one on the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    is_ascii_letter,
    is_between,
    is_space,
    ragged,
    row_sums,
    find_runs,
    span_hashes,
)
from orderloom.llm.corpus import (
    KEY_BYTES,
    split_batches,
    document_key,
    map_column,
    uniform_draw,
    row_struct,
)
from orderloom.operators.running import sum_before, with_running
from orderloom.scratch import materialize
from orderloom.skew import broadcast_if_small, distinct_keys

# Both models use a fixed number of hash buckets, which bounds the broadcast size for any corpus.
_BUCKET_BITS = 16
BUCKETS = 1 << _BUCKET_BITS

# Additive smoothing: pseudocount added to the target count in every bucket.
SMOOTHING = 100

# Lower-tail fraction of the good documents. Its priority range sets the threshold's minimum margin below them.
_TAIL_SHARE = 0.1


def resample(
    docs: DataFrame,
    targets: DataFrame,
    share: float | DataFrame,
    *,
    example_tokens: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``log_weight``, ``priority`` (log weight plus Gumbel noise) and ``kept`` flag.

    ``targets`` provides the target ``text``; `labelled_targets` builds it from labels. ``share`` is the
    fraction of rows to keep, by descending priority. Duplicate rows have the same priority and are kept
    or dropped together. If ``share`` is a labels DataFrame, the priority threshold is chosen to separate
    good documents from bad ones. Labels for documents outside ``docs`` are ignored, and all rows are
    kept unless some threshold rejects more documents labelled bad than good.

    Weights are not comparable across text lengths, so the log weight of a text longer than
    ``example_tokens`` is normalized to that length. A null or blank text has log weight 0.
    If there are no targets, all log weights are 0 and the sample is uniform.
    """
    return _with_resampling_columns(
        docs, targets, share, example_tokens, seed
    ).selectExpr("key.doc_id", "* EXCEPT (key)")


def keep_resampled(
    docs: DataFrame,
    targets: DataFrame,
    share: float | DataFrame,
    *,
    example_tokens: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Filter ``docs`` to the documents selected by `resample`."""
    rejected = (
        _with_resampling_columns(docs, targets, share, example_tokens, seed)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    rejected = broadcast_if_small(materialize(rejected, "rejected"), str(KEY_BYTES))
    return (
        docs.select(document_key(), row_struct())
        .join(rejected, "key", "left_anti")
        .select("row.*")
    )


def labelled_targets(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the target documents (``quality`` = 1) and the non-null labels to pass as ``share``."""
    non_null_labels = labels.filter("quality IS NOT NULL").select("doc_id", "quality")
    good_ids = broadcast_if_small(labels.filter("quality = 1").select("doc_id"), "32")
    return (
        docs.select("doc_id", "text").join(good_ids, "doc_id", "left_semi"),
        non_null_labels,
    )


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Return the log ratio of target probability to corpus probability for each bucket.

    Both models are interpolated with the uniform distribution in the same proportion. This downweights
    rare n-grams, which a small target set may miss by chance; the effect shrinks as the target set grows.
    """
    raw_counts = _bucket_counts(docs)
    target_counts = _bucket_counts(targets)
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + SMOOTHING) / (expected_counts + SMOOTHING))


def _with_resampling_columns(
    docs: DataFrame,
    targets: DataFrame,
    share: float | DataFrame,
    example_tokens: int,
    seed: int,
) -> DataFrame:
    use_labels = isinstance(share, DataFrame)
    if not use_labels and not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    ratios = log_ratios(docs, targets)

    def compute_log_weights(texts: RaggedArray) -> dict[str, np.ndarray]:
        unigrams, bigrams, offsets = _hashed_ngrams(texts)
        totals = row_sums(ratios[unigrams] + ratios[bigrams], offsets)
        return {
            "log_weight": totals
            * example_tokens
            / np.maximum(np.diff(offsets), example_tokens)
        }

    weighted = map_column(
        docs.select(document_key(), "text"),
        "text",
        compute_log_weights,
        "log_weight double",
    )
    gumbel = -F.log(-F.log(uniform_draw(seed, "key")))
    weighted = materialize(
        weighted.withColumn("priority", F.col("log_weight") + gumbel), "weights"
    )
    threshold = (
        _threshold_from_labels(weighted, share)
        if use_labels
        else _threshold_from_share(weighted, share)
    )
    return weighted.withColumn("kept", F.col("priority") >= threshold)


def _threshold_from_share(weighted: DataFrame, share: float) -> float:
    by_priority = weighted.groupBy(
        F.lit(0).alias("all"), F.expr("-priority AS order")
    ).count()
    ranked = with_running(by_priority, ["all"], ["order"], before=sum_before("count"))
    threshold = (
        ranked.filter(F.col("before") < round(share * weighted.count()))
        .selectExpr("-max(order)")
        .first()[0]
    )
    return math.inf if threshold is None else threshold


def _threshold_from_labels(weighted: DataFrame, labels: DataFrame) -> float:
    """Return the midpoint of the lowest priority gap that minimizes the number of misclassified labelled rows.

    Documents labelled good are also the targets, so they score slightly higher than equally good unlabelled
    ones. If the gap is too narrow to absorb this bias, the threshold is lowered to favour recall.
    """
    labels = broadcast_if_small(distinct_keys(labels, "doc_id", "quality"), "32")
    labelled = weighted.select("key.doc_id", "priority").join(labels, "doc_id")
    counts = F.expr("count_if(quality = 1) AS good"), F.expr(
        "count_if(quality != 1) AS bad"
    )
    by_priority = labelled.groupBy(F.lit(0).alias("all"), "priority").agg(*counts)
    ranked = with_running(
        by_priority,
        ["all"],
        ["priority"],
        good_below=sum_before("good"),
        bad_below=sum_before("bad"),
    )
    ranked = materialize(
        ranked.withColumn("gain", F.expr("bad_below + bad - good_below - good")), "cuts"
    )

    best_split_expr = (
        "max_by(priority, struct(gain, -priority)) FILTER (WHERE gain > 0)"
    )
    last_bad, n_good = ranked.selectExpr(best_split_expr, "sum(good)").first()
    if last_bad is None:
        return -math.inf
    good_above = ranked.filter((F.col("good") > 0) & (F.col("priority") > last_bad))
    tail_priority = F.when(
        F.col("good_below") <= _TAIL_SHARE * n_good, F.col("priority")
    )
    first_good, tail_end = good_above.agg(
        F.min("priority"), F.coalesce(F.max(tail_priority), F.min("priority"))
    ).first()
    if first_good is None:
        return math.nextafter(last_bad, math.inf)
    return first_good - max((first_good - last_bad) / 2, tail_end - first_good)


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for chunk in split_batches(batches, "text"):
            unigrams, bigrams, _ = _hashed_ngrams(ragged(chunk["text"]))
            counts += np.bincount(unigrams, minlength=BUCKETS) + np.bincount(
                bigrams, minlength=BUCKETS
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    return np.bincount(buckets.to_numpy(), sums.to_numpy(), BUCKETS)


def _hashed_ngrams(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unigram and bigram buckets for each token, and the token offsets for each text.

    Tokens are runs of alphanumerics or of punctuation, and a bigram pairs a token with the previous one.
    Bigrams of identical tokens share one bucket because each is too rare on its own to signal repetitive text.
    """
    data = texts.values
    is_word_byte = is_ascii_letter(data) | is_between(data, "0", "9") | (data > 127)
    starts, ends, offsets = find_runs(
        (~is_space(data)).view(np.uint8) + is_word_byte, texts.offsets
    )
    tokens = span_hashes(data, starts, ends)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[offsets[offsets < len(tokens)]] = 0
    bigrams = np.where(
        tokens == prev_tokens, 0, prev_tokens * GOLDEN_RATIO_64 + tokens * np.uint64(3)
    )
    return (
        (tokens >> 64 - _BUCKET_BITS).view(np.int64),
        (bigrams >> 64 - _BUCKET_BITS).view(np.int64),
        offsets,
    )
