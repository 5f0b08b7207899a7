"""Quality rules combined by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes for a document, against it, or abstains. Expectation-maximisation estimates each
rule's accuracy from the agreement between rules alone, and documents are filtered on their posterior
probability of being good. One unreliable rule therefore cannot reject a document by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    RaggedArray,
    is_any_of,
    is_ascii_letter,
    is_between,
    is_space,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_runs,
)
from orderloom.llm.corpus import map_column
from orderloom.scratch import materialize

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in 8-word windows that the text has twice or more",
    "n_lines": "lines that have a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_plain_words": "words that begin and end with a letter and have no capital at the end",
    "n_pauses": "words that end with a full stop or a comma",
    "n_capitals": "letters A-Z",
    "n_exclamations": "exclamation marks",
}

# The model is fitted on counts of distinct vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# Prior accuracy shared by all rules, and its weight as a pseudo-count of documents.
_PRIOR_ACCURACY, _PRIOR_DOCUMENTS = 0.8, 2.0


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the `SIGNALS`. The rule abstains if neither holds; ``bad`` takes precedence."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 8 * n_words",
        "word_chars > 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.2 * n_words"),
    Rule(
        "repeated_lines",
        "n_dup_lines < 0.1 * n_lines AND n_lines > 2",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_distinct_words < least(0.3 * n_words, 100)",
    ),
    Rule("stutter", "n_stutters < 0.05 * n_words", "n_stutters > 0.2 * n_words"),
    Rule(
        "plain_words", "n_plain_words > 0.7 * n_words", "n_plain_words < 0.55 * n_words"
    ),
    Rule("sentences", "n_pauses > 0.06 * n_words", "n_pauses < 0.02 * n_words"),
    Rule("shouting", "n_capitals < 0.15 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "exclaiming",
        "n_exclamations < 0.03 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
)

# Hard filter that overrides the votes: the text is too short to score or highly repetitive.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's positive and negative vote weights."""
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.log(on_good / (1 - on_bad)), np.log((1 - on_good) / on_bad)

    def probability(self, votes: Column) -> Column:
        prior, pos_weights, neg_weights = self.evidence()
        terms = (
            F.when(votes[i] > 0, pos_weight)
            .when(votes[i] < 0, neg_weight)
            .otherwise(0.0)
            for i, (pos_weight, neg_weight) in enumerate(
                zip(pos_weights.tolist(), neg_weights.tolist())
            )
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(prior))))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each document's `SIGNALS`, ``base_failed``, ``kept``, ``quality`` and rule ``votes`` (1, 0, -1).

    ``quality`` is the posterior probability of being good. A document is kept if that reaches the
    threshold, unless it matches `BASE_FAILURE`, as null and empty texts do. The model is fitted on
    all rows, including duplicates.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    with_votes = materialize(text_signals(docs), "signals").withColumn(
        "votes", F.array(*[rule.vote() for rule in rules])
    )
    patterns = with_votes.groupBy("votes").count().toArrow()
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    quality = fit_label_model(votes, patterns["count"].to_numpy()).probability(
        F.col("votes")
    )
    scored = with_votes.withColumns(
        {"base_failed": F.expr(BASE_FAILURE), "quality": quality}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit a label model by expectation-maximisation on distinct vote patterns, weighted by ``counts``.

    Rules are constrained to accept most good documents, and to reject bad ones at least as often as
    good ones. This prevents label switching, even in a corpus that contains only one class.
    """
    positive = (votes > 0).astype(float)
    negative = (votes < 0).astype(float)

    def estimate_accuracy(
        doc_weights: np.ndarray, correct_votes: np.ndarray
    ) -> np.ndarray:
        total_votes = doc_weights @ (positive + negative)
        return (doc_weights @ correct_votes + _PRIOR_ACCURACY * _PRIOR_DOCUMENTS) / (
            total_votes + _PRIOR_DOCUMENTS
        )

    posterior = 0.25 ** negative.sum(axis=1)
    for _ in range(max_iterations):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        on_good = np.maximum(estimate_accuracy(good_counts, positive), _PRIOR_ACCURACY)
        on_bad = np.maximum(estimate_accuracy(bad_counts, negative), 1 - on_good)
        model = LabelModel(
            (good_counts.sum() + 1) / (counts.sum() + 2), on_good, on_bad
        )
        prior, pos_weights, neg_weights = model.evidence()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + positive @ pos_weights + negative @ neg_weights))
        )
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return model


def text_signals(docs: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` for each document. All are 0 for a text without words."""
    return map_column(
        docs.select("doc_id", "text"),
        "text",
        _compute_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def _compute_signals(texts: RaggedArray) -> dict[str, np.ndarray]:
    data, offsets = texts
    in_word = ~is_space(data)
    in_line = data != ord("\n")
    words = find_runs(in_word, offsets)
    lines = find_runs(in_line, offsets)
    word_ids = _factorize(
        RaggedArray(
            data[in_word], lengths_to_offsets(words.ends - words.starts)
        ).to_binary()
    )
    line_ids = _factorize(
        RaggedArray(
            data[in_line], lengths_to_offsets(lines.ends - lines.starts)
        ).to_binary()
    )
    word_ids = _factorize_pairs(offsets_to_row_indices(words.offsets), word_ids)
    line_ids = _factorize_pairs(offsets_to_row_indices(lines.offsets), line_ids)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    first = data[words.starts]
    last = data[words.ends - 1]
    is_plain = (is_ascii_letter(first) | (first > 127)) & (
        is_between(last, "a", "z") | (last > 127)
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": row_sums(is_any_of(data, b"#*$%&|<>"), offsets),
        "n_dup_lines": row_sums(
            has_word & ~_is_first_occurrence(line_ids), lines.offsets
        ),
        "n_repeat_words": row_sums(_in_repeated_window(word_ids), words.offsets),
        "n_lines": row_sums(has_word, lines.offsets),
        "n_distinct_words": row_sums(_is_first_occurrence(word_ids), words.offsets),
        "n_stutters": row_sums(np.diff(word_ids, prepend=-1) == 0, words.offsets),
        "n_plain_words": row_sums(is_plain, words.offsets),
        "n_pauses": row_sums(is_any_of(last, b".,"), words.offsets),
        "n_capitals": row_sums(is_between(data, "A", "Z"), offsets),
        "n_exclamations": row_sums(data == ord("!"), offsets),
    }


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, starting from 0 in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left << 32 | right))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated 8-grams, built by doubling. Texts share no word ids, so repeats are per text."""
    window_ids = word_ids
    for width in (1, 2, 4):
        window_ids = _factorize_pairs(window_ids[:-width], window_ids[width:])
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    covered = np.zeros(len(word_ids), bool)
    for shift in range(8):
        covered[shift : shift + len(window_ids)] |= is_repeated
    return covered
