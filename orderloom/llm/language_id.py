"""Language identification with span-level labels for multilingual text.

A word is a run of letters in one script. The script determines the candidate languages, and each
candidate scores the word by its hashed character n-grams. Viterbi decoding then finds the best
label sequence for a text's words, with a penalty for each language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    RaggedArray,
    Runs,
    ragged,
    offsets_to_row_indices,
    row_sums,
    find_runs,
)
from orderloom.llm.corpus import CHUNK_SIZE, split_batches, map_column

UNDETERMINED = "und"

# Recognized Unicode scripts. Letters from all other scripts are grouped into one catch-all script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Syriac Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Cherokee Khmer Mongolian "
    "Hiragana Katakana Han"
).split()
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = len(SCRIPTS) + 2

# A language is a candidate for a script if at least this fraction of its letters use that script.
MIN_SCRIPT_SHARE = 0.01

# The model stores two bytes per (language, bucket) pair, so these limits cap its size at 64 MB.
MAX_LANGUAGES = 512
BUCKETS = 1 << 16

# Scores are fixed-point integers so that ties are exact. The scale is split across a letter's three n-grams.
_UNITS_PER_NAT = 300
_EXCLUDED_SCORE = -(1 << 40)
_WORDS_PER_LANE = 128


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to script ID (0 unless a letter or mark) and lowercase code point."""

    scripts: np.ndarray
    lower: np.ndarray

    @classmethod
    def from_unicode(cls) -> Alphabet:
        lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        all_chars = lower.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        scripts = np.zeros(len(lower), np.uint8)
        patterns = {_MARK: r"\p{M}", _OTHER_SCRIPT: r"\p{L}"}
        patterns |= {
            script_id: rf"[\p{{Script={name}}}&&\p{{L}}]"
            for script_id, name in enumerate(SCRIPTS, start=1)
        }
        for script_id, pattern in patterns.items():
            for match in regex.finditer(f"(?V1){pattern}+", all_chars):
                scripts[match.start() : match.end()] = script_id
        for upper_char in regex.findall(r"\p{Lu}", all_chars):
            lower[ord(upper_char)] = ord(upper_char.lower()[0])
        return cls(scripts, lower)

    def read(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each character's script ID and three n-gram buckets, and the character offsets for each text."""
        code_points = np.frombuffer(
            texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = texts.offsets - np.searchsorted(
            np.flatnonzero(texts.values & 0xC0 == 0x80), texts.offsets
        )
        scripts = self.scripts[code_points]
        marks = find_runs(scripts == _MARK, offsets)
        base_scripts = np.where(
            np.isin(marks.starts, offsets), 0, scripts[marks.starts - 1]
        )
        scripts[scripts == _MARK] = np.repeat(base_scripts, marks.ends - marks.starts)

        letters = self.lower[code_points] * (scripts > 0)
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[offsets[offsets < len(code_points)]] = next_letters[
            offsets[offsets > 0] - 1
        ] = 0
        unigrams = letters * np.uint32(0x9E3779B1)
        bigrams = (unigrams + prev_letters + 1) * np.uint32(0x85EBCA6B)
        trigrams = (bigrams + next_letters + 1) * np.uint32(0xC2B2AE35)
        return (
            scripts,
            (np.stack([unigrams, bigrams, trigrams]) >> 16).astype(np.intp),
            offsets,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket scores and script masks, with the most frequent language first."""

    alphabet: Alphabet
    languages: list[str]
    scores: np.ndarray
    written_in: np.ndarray


def train_languages(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of every ``text`` with a non-null ``lang``."""
    alphabet = Alphabet.from_unicode()
    n_features = BUCKETS + _MARK
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model tells at most {MAX_LANGUAGES} languages apart")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = np.zeros(n_features, np.int64)
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["lang"], language))], "text"
                ):
                    scripts, buckets, _ = alphabet.read(ragged(chunk["text"]))
                    counts[:BUCKETS] += np.bincount(
                        buckets.compress(scripts > 0, axis=1).ravel(), minlength=BUCKETS
                    )
                    counts[BUCKETS + 1 :] += np.bincount(scripts, minlength=_MARK)[1:]
                cells = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(cells)),
                        "cell": cells,
                        "n": counts[cells],
                    }
                )

    cells = (
        labelled.mapInArrow(count_partition, "lang string, cell long, n long")
        .groupBy("lang", "cell")
        .agg(F.expr("sum(n) n"))
    )
    by_language = (
        cells.groupBy("lang")
        .agg(F.collect_list(F.struct("cell", "n")).alias("cells"))
        .toArrow()
    )
    counts = np.zeros((by_language.num_rows, n_features))
    for i, sparse_counts in enumerate(by_language["cells"]):
        indices, values = sparse_counts.values.flatten()
        counts[i, indices.to_numpy()] = values.to_numpy()
    names = by_language["lang"].to_pylist()
    order = sorted(range(len(names)), key=lambda i: (-counts[i].sum(), names[i]))
    ngrams, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts[order], [BUCKETS], axis=1)
    )
    # Use one probability floor for unseen n-grams so that languages with more training text are not penalized.
    scores = np.round(
        np.log(0.99 * ngrams + 0.01 / BUCKETS) * _UNITS_PER_NAT / 3
    ).astype(np.int16)
    script_mask = (scripts >= MIN_SCRIPT_SHARE) | (scripts > 0) & (
        scripts < MIN_SCRIPT_SHARE
    ).all(axis=0)
    return LanguageModel(alphabet, [names[i] for i in order], scores, script_mask)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Predict each document's language ``spans`` and its dominant language by letter count, ``lang_pred``.

    Each span has a ``lang`` and the code point offsets ``start`` and ``end``. A language switch costs
    ``switch_penalty`` nats. ``score`` is the fraction of letters in the dominant language times that
    language's posterior probability on those letters. Ties go to the language with more training text.
    Texts without letters get ``und``, score 0 and no spans, as do all texts if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.scores, model.written_in)
    )
    alphabet = model.alphabet
    names = pa.array([*model.languages, UNDETERMINED])
    penalty = round(switch_penalty * _UNITS_PER_NAT)

    def predict_batch(texts: RaggedArray) -> dict:
        scripts, buckets, offsets = alphabet.read(texts)
        words = find_runs(scripts * (len(names) > 1), offsets)
        scores = _word_scores(words, scripts, buckets, *broadcast_model.value)
        labels = viterbi_decode(scores, words.offsets, penalty)
        language, score = _predict_document_languages(words, scores, labels)
        span_starts, span_ends, span_offsets = find_runs(labels + 1, words.offsets)
        text_starts = offsets[offsets_to_row_indices(span_offsets)]
        fields = [
            words.starts[span_starts] - text_starts,
            words.ends[span_ends - 1] - text_starts,
            names.take(labels[span_starts]),
        ]
        spans = pa.LargeListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        )
        return {"lang_pred": names.take(language), "score": score, "spans": spans}

    return map_column(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text")),
        "text",
        predict_batch,
        "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>",
        chunk_size=min(CHUNK_SIZE, 16 * CHUNK_SIZE // len(names)),
    )


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the Viterbi path for each text, given a score matrix of shape (languages, words)."""
    n_words = scores.shape[1]
    if n_words == 0:
        return np.zeros(0, np.int64)
    is_text_start = np.zeros(n_words, bool)
    is_text_start[offsets[offsets < n_words]] = True
    path_scores = _viterbi_forward(scores, is_text_start, penalty)
    best_language = path_scores.argmax(axis=0)
    # A path switches in from the best language wherever its previous score trailed by more than the penalty.
    span_starts = np.maximum.accumulate(
        (is_text_start | (np.roll(path_scores, 1, axis=1) < -penalty))
        * np.arange(n_words),
        axis=1,
    )

    span_labels = np.full(n_words, -1)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    while len(last):
        first = span_starts[best_language[last], last]
        span_labels[first] = best_language[last]
        last = first[~is_text_start[first]] - 1
    return span_labels[np.maximum.accumulate((span_labels >= 0) * np.arange(n_words))]


def _viterbi_forward(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the score of the best path ending in each language at each word, relative to the overall best.

    Words are split into lanes that are processed in lockstep. Each lane starts from a guessed state and is
    recomputed whenever the previous lane ends in a different one. The penalty limits the effect of a wrong
    guess to a few words, so two passes usually give the exact result (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    n_languages, n_words = scores.shape
    padding = -n_words % _WORDS_PER_LANE
    emissions = (
        np.pad(scores, [(0, 0), (0, padding)])
        .reshape(n_languages, -1, _WORDS_PER_LANE)
        .transpose(2, 0, 1)
    )
    floors = (
        np.pad(np.where(is_text_start, 0, -penalty), (0, padding))
        .reshape(-1, _WORDS_PER_LANE)
        .T
    )
    path_scores = np.zeros(emissions.shape, np.int64)
    entry_states = np.zeros(emissions.shape[1:], np.int64)
    active_lanes = np.arange(emissions.shape[2])
    while len(active_lanes):
        state = entry_states[:, active_lanes]
        trellis = emissions.take(active_lanes, axis=2)
        for step_scores, floor in zip(trellis, floors[:, active_lanes]):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, active_lanes] = trellis
        exit_states = np.maximum(np.roll(path_scores[-1], 1, axis=1), floors[0])
        active_lanes = np.flatnonzero((exit_states != entry_states).any(axis=0))
        entry_states = exit_states
    return path_scores.transpose(1, 2, 0).reshape(n_languages, -1)[:, :n_words]


def _word_scores(
    words: Runs,
    scripts: np.ndarray,
    buckets: np.ndarray,
    scores: np.ndarray,
    script_mask: np.ndarray,
) -> np.ndarray:
    """Score each word for each language. Words in a script that no known language uses score 0 for all."""
    candidates = script_mask[:, scripts[words.starts]]
    word_scores = np.tile(
        np.where(candidates.any(axis=0), _EXCLUDED_SCORE, 0), (len(scores), 1)
    )
    for language in np.flatnonzero(candidates.any(axis=1)):
        prefix_sums = np.zeros(len(scripts) + 1, np.int64)
        np.cumsum(
            scores[language].take(buckets).sum(axis=0, dtype=np.int16),
            dtype=np.int64,
            out=prefix_sums[1:],
        )
        np.copyto(
            word_scores[language],
            prefix_sums[words.ends] - prefix_sums[words.starts],
            where=candidates[language],
        )
    return word_scores


def _predict_document_languages(
    words: Runs, scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_languages = len(scores)
    n_texts = len(words.offsets) - 1
    if len(labels) == 0:
        return np.full(n_texts, n_languages), np.zeros(n_texts)
    text_indices = offsets_to_row_indices(words.offsets)
    letter_counts = np.bincount(
        text_indices * n_languages + labels,
        words.ends - words.starts,
        n_texts * n_languages,
    ).reshape(n_texts, -1)
    predicted = letter_counts.argmax(axis=1)
    word_weights = (labels == predicted[text_indices]) / _UNITS_PER_NAT
    log_likelihoods = np.column_stack(
        [row_sums(row * word_weights, words.offsets) for row in scores]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)
    return np.where(coverage > 0, predicted, n_languages), coverage * odds[
        np.arange(n_texts), predicted
    ] / odds.sum(axis=1)
