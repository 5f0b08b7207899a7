"""Corpus-wide deduplication of line runs using winnowing, in pure Spark SQL.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) uses the minimum line hash in each window as a
fingerprint. Here a window is the shortest run starting at a line that is long enough to remove, so two
copies of such a run are guaranteed to share a fingerprint. Only hashes are shuffled. Positions with
the same fingerprint are extended line by line in both directions, up to the range the next fingerprint
covers. Each extension is compared with its earliest match, which avoids generating pairs of positions.
Boilerplate too short to fill a window is detected by the document frequency of each short line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import KEY_BYTES, document_key, row_struct, word_count
from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup, broadcast_if_small

# High enough to avoid chance matches, low enough to catch the full lines in a passage that starts mid-line.
MIN_WORDS = 8


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = MIN_WORDS,
    min_documents: int | None = None,
) -> DataFrame:
    """Return each document's deduplicated ``text``, with its ``removed_runs`` and ``n_removed_lines``.

    A line is removed if it is part of a run of ``min_lines`` lines or ``min_words`` words that also starts
    earlier in the same document or in one with a smaller ID. Lines are split on LF and compared exactly.
    If ``min_documents`` is set, shorter lines found in at least that many documents are also removed,
    except for the first occurrence. Single-word lines are exempt from this because they recur by chance.
    Lines without words are ignored when matching and removed only between two removed lines. Runs are given
    as zero-based ``first`` and ``last`` line numbers. Null text stays null, and fully removed text is empty.
    Different texts with the same ID are ordered by hash; duplicate rows count as a single document.
    """
    n_removed = F.aggregate(
        "removed_runs",
        F.lit(0),
        lambda total, run: total + run["last"] - run["first"] + 1,
    )
    cleaned = _remove_duplicate_runs(
        docs.select("doc_id", "text"), min_lines, min_words, min_documents
    )
    return cleaned.select(
        "row.doc_id",
        "text",
        n_removed.cast("long").alias("n_removed_lines"),
        "removed_runs",
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = MIN_WORDS,
    min_documents: int | None = None,
) -> DataFrame:
    """Return all documents with ``text`` deduplicated as in `dedup_lines`."""
    cleaned = _remove_duplicate_runs(docs, min_lines, min_words, min_documents)
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_runs(
    docs: DataFrame, min_lines: int, min_words: int, min_documents: int | None
) -> DataFrame:
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    hashed = materialize(
        docs.select(document_key(), _hashed_lines().alias("lines")), "lines"
    )
    extended = materialize(
        _extend_matches(
            _shared_positions(hashed, min_lines, min_words), min_lines, min_words
        ),
        "matches",
    )
    duplicates = _find_later_duplicates(extended, F.count("*") > 1)
    if min_documents is not None:
        short_lines = materialize(_short_lines(hashed, min_words), "short")
        duplicates = duplicates.unionByName(
            _find_later_duplicates(
                short_lines, F.count_distinct("key") >= min_documents
            )
        )
    removed_runs = materialize(_merge_overlapping_matches(duplicates), "runs")
    removed_runs = broadcast_if_small(
        removed_runs, f"{KEY_BYTES} + 32 * size(removed_runs)"
    )
    joined = docs.select(document_key(), row_struct()).join(removed_runs, "key", "left")
    text = F.col("row.text")
    runs = F.col("removed_runs")
    cleaned_text = F.when(runs.isNull(), text).otherwise(
        _remove_line_ranges(text, runs)
    )
    return joined.select(
        "row",
        cleaned_text.alias("text"),
        F.coalesce(runs, F.array()).alias("removed_runs"),
    )


def _hashed_lines() -> Column:
    """Hash each line that contains a word. A second hash guards against collisions in very large corpora."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("hash"), F.crc32(line.cast("binary")).alias(
            "checksum"
        )
        return F.struct(
            *hashes, word_count(line).alias("words"), line_number.alias("number")
        )

    return F.filter(
        F.transform(F.split("text", "\n"), hash_line), lambda line: line["words"] > 0
    )


def _slice_lines(first: Column, last: Column) -> Column:
    """Return ``lines`` from ``first`` to ``last`` inclusive, or null if either is out of bounds.

    Inside a lambda, ``slice`` copies the whole array, which would take quadratic time on long documents.
    """
    run = F.transform(
        F.sequence(first, last), lambda position: F.get("lines", position)
    )
    return F.when((first >= 0) & (last < F.size("lines")), run)


def _meets_min_length(run: Column, min_lines: int, min_words: int) -> Column:
    """Check whether a run has at least ``min_lines`` lines or ``min_words`` words."""
    counts = F.transform(
        run,
        lambda line, i: F.when(i + 1 < min_lines, line["words"]).otherwise(min_words),
    )
    return (
        F.aggregate(counts, F.lit(0), lambda total, words: total + words) >= min_words
    )


def _shared_positions(hashed: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return documents with the ``positions`` of their fingerprints that occur more than once in the corpus."""

    def find_min_position(_: Column, start: Column) -> Column:
        candidates = F.array(
            *[_slice_lines(start, start + offset) for offset in range(min_lines)]
        )
        window = F.get(
            F.filter(
                candidates, lambda run: _meets_min_length(run, min_lines, min_words)
            ),
            0,
        )
        indexed_hashes = F.transform(
            window,
            lambda line, i: F.struct(line["hash"], (start + i).alias("position")),
        )
        return F.array_min(indexed_hashes)["position"]

    def fingerprint_at(position: Column) -> Column:
        return F.struct(
            position.alias("position"),
            F.get("lines", position)["hash"].alias("fingerprint"),
        )

    min_positions = F.array_compact(
        F.array_distinct(F.transform("lines", find_min_position))
    )
    fingerprints = hashed.select(
        "key", F.inline(F.transform(min_positions, fingerprint_at))
    )
    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = fingerprints.join(
        prepare_skew_join_lookup(shared), "fingerprint", "left_semi"
    )
    return hashed.join(
        prepare_skew_join_lookup(
            matched.groupBy("key").agg(F.collect_set("position").alias("positions"))
        ),
        "key",
    )


def _extend_matches(matched: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Expand each position into all surrounding runs of up to ``min_lines`` lines that meet the minimum length."""
    extents = [
        (left, right) for left in range(min_lines) for right in range(min_lines - left)
    ]

    def extend_match(position: Column, left: int, right: int) -> Column:
        start, end = position - left, position + right
        run = _slice_lines(start, end)
        match = F.struct(
            F.get("lines", position)["hash"].alias("fingerprint"),
            F.xxhash64(
                F.transform(run, lambda line: F.struct(line["hash"], line["checksum"]))
            ).alias("content"),
            start.alias("start"),
            end.alias("end"),
            F.get("lines", start)["number"].alias("first"),
            F.get("lines", end)["number"].alias("last"),
        )
        return F.when(_meets_min_length(run, min_lines, min_words), match)

    extensions = F.transform(
        "positions",
        lambda position: F.array(
            *[extend_match(position, *extent) for extent in extents]
        ),
    )
    return matched.select("key", F.inline(F.array_compact(F.flatten(extensions))))


def _short_lines(hashed: DataFrame, min_words: int) -> DataFrame:
    """Return multi-word lines with fewer than ``min_words`` words as single-line matches."""
    lines = hashed.select("key", F.posexplode("lines").alias("start", "line"))
    return lines.filter(F.col("line.words").between(2, min_words - 1)).selectExpr(
        "key",
        "line.hash AS fingerprint",
        "line.checksum AS content",
        "start",
        "start AS end",
        "line.number AS first",
        "line.number AS last",
    )


def _find_later_duplicates(matches: DataFrame, is_repeated: Column) -> DataFrame:
    """Return all but the first occurrence in each group of equal matches where the aggregate ``is_repeated`` is true."""
    location = F.struct("key", "start")
    groups = matches.groupBy("fingerprint", "content")
    repeated = prepare_skew_join_lookup(
        groups.agg(
            F.min(location).alias("earliest"), is_repeated.alias("repeated")
        ).filter("repeated")
    )
    return matches.join(repeated, ["fingerprint", "content"]).filter(
        location > F.col("earliest")
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into a sorted ``removed_runs`` array per document."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    intervals = matches.select("key", "start", "end", "first", "last").distinct()
    intervals = intervals.withColumn("opens", F.col("start") > prev_max_end + 1)
    numbered = intervals.withColumn("run", F.count_if("opens").over(window))
    runs = numbered.groupBy("key", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed_runs")
    )


def _remove_line_ranges(text: Column, runs: Column) -> Column:
    def build_mask(run: Column, i: Column) -> Column:
        n_kept = run["first"] - F.coalesce(F.get(runs, i - 1)["last"] + 1, F.lit(0))
        n_removed = run["last"] - run["first"] + 1
        return F.concat(
            F.array_repeat(F.lit(False), n_kept), F.array_repeat(F.lit(True), n_removed)
        )

    removal_mask = F.flatten(F.transform(runs, build_mask))
    lines = F.zip_with(
        F.split(text, "\n"),
        removal_mask,
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.array_join(lines, "\n")
