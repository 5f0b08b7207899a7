import random
from collections import Counter

import pytest

import corpus_pipeline
from orderloom.llm import line_dedup, queries
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support.samples import assert_same_rows


def reference_line_dedup(rows, min_lines=3, min_words=8, min_documents=None):
    """Deduplicate by brute force, comparing every run of up to 12 lines with all earlier runs."""
    doc_frequencies = Counter(
        line
        for _, text in rows
        for line in set(text.split("\n"))
        if len(split_words(line)) > 1
    )
    boilerplate = {
        (line,)
        for line, count in doc_frequencies.items()
        if min_documents and count >= min_documents
    }
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        duplicate_positions = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, min(start + 12, len(nonblank_indices)) + 1):
                run = tuple(lines[i] for i in nonblank_indices[start:end])
                if run in seen and (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                ):
                    duplicate_positions.update(range(start, end))
                if run in seen and run in boilerplate:
                    duplicate_positions.add(start)
                seen.add(run)
        removed_indices = {
            i
            for pos in duplicate_positions
            for i in range(
                nonblank_indices[pos],
                nonblank_indices[pos + (pos + 1 in duplicate_positions)] + 1,
            )
        }
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned.append(
            {
                "doc_id": doc_id,
                "text": cleaned_text,
                "n_removed_lines": len(removed_indices),
            }
        )
    return cleaned


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (1, 50), (5, 8), (3, 8)])
def test_removes_only_later_occurrences_of_long_runs(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        "  ",
        *(
            generate_prose(seed, num_words)
            for seed, num_words in enumerate([1, 1, 2, 2, 3, 3, 4, 6, 20, 30, 49, 50])
        ),
    ]
    weights = [3] * 10 + [1] * 4
    rows = [
        (doc_id, "\n".join(rng.choices(lines, weights, k=rng.randint(0, 12))))
        for doc_id in range(120)
    ]
    cleaned_df = line_dedup.dedup_lines(
        make_documents(spark, rows), min_lines, min_words
    )
    assert_same_rows(
        cleaned_df.drop("removed_runs"),
        reference_line_dedup(rows, min_lines, min_words),
    )


def test_removes_duplicate_passage_and_keeps_short_duplicate_line(spark):
    passage = generate_prose(1, 60, line=20)
    texts = [
        f"Home\n{passage}\nend one",
        f"Home\nown line\n{passage}\n\nend two",
        passage,
        "again\n" * 30_000,
    ]
    cleaned = collect_by_id(line_dedup.dedup_lines(make_documents(spark, texts)))
    assert [cleaned[doc_id]["text"] for doc_id in range(4)] == [
        texts[0],
        "Home\nown line\n\nend two",
        "",
        "again\n",
    ]
    assert [cleaned[doc_id]["removed_runs"] for doc_id in (0, 1)] == [
        [],
        [{"first": 2, "last": 4}],
    ]


def test_removes_only_whole_lines_when_passage_starts_and_ends_mid_line(spark):
    head, *middle, tail = generate_prose(1, 56, line=14).split("\n")
    texts = [
        "\n".join(
            [
                f"{generate_prose(seed, 5)} {head}",
                *middle,
                f"{tail} {generate_prose(seed + 2, 5)}",
            ]
        )
        for seed in (2, 3)
    ]
    cleaned = collect_by_id(line_dedup.dedup_lines(make_documents(spark, texts)))
    assert [cleaned[doc_id]["text"] for doc_id in (0, 1)] == [
        texts[0],
        f"{generate_prose(3, 5)} {head}\n{tail} {generate_prose(5, 5)}",
    ]


def test_query_and_pipeline_stage_remove_boilerplate_and_keep_incidental_duplicates(
    spark, tmp_path
):
    # The footers are synthetic test data.
    long_footer = "Sign up for our letter to hear more"
    short_footer = "All rights reserved."
    bodies = [
        f"Of.\n{generate_prose(seed, 20)}" + ("\nThank you." if seed < 4 else "")
        for seed in range(40)
    ]
    texts = [
        f"{text}\nend {n}\n{long_footer if n > 4 else short_footer}"
        for n, text in enumerate(bodies)
    ]
    docs = make_documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        {"doc_id": n, "text": texts[n] if n in (0, 5) else f"{bodies[n]}\nend {n}"}
        for n in range(40)
    ]
    assert_same_rows(
        queries.deduplicated_lines(spark, str(tmp_path)).select("doc_id", "text"),
        expected,
    )
    assert_same_rows(
        corpus_pipeline.dedup_lines(spark, docs, str(tmp_path)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_query_matches_reference_on_corpus(spark, corpus, corpus_dir):
    expected = reference_line_dedup(
        [(row["doc_id"], row["text"]) for row in corpus["documents"]], min_documents=5
    )
    assert_same_rows(
        queries.deduplicated_lines(spark, corpus_dir).drop("removed_runs"), expected
    )


def test_edge_case_rows_without_duplicate_runs_are_unchanged(odd_docs, no_docs):
    assert_same_rows(line_dedup.drop_repeated_lines(odd_docs), odd_docs)
    expected = [
        {"doc_id": doc_id, "text": text, "n_removed_lines": 0}
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(line_dedup.dedup_lines(odd_docs).drop("removed_runs"), expected)
    assert line_dedup.dedup_lines(no_docs).isEmpty()
