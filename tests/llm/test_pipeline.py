from collections import Counter

import pytest

import corpus_pipeline
from orderloom.scratch import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_documents,
    generate_prose,
    split_words,
)
from tests.support.samples import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus where documents 0-59 are clean, 60-79 are low quality, 80-81 share a passage and 82-83 are near duplicates."""
    passage = generate_prose(100, 70)
    long_text = generate_prose(101, 4000)
    texts = [generate_prose(seed, line=25) for seed in range(60)]
    texts += [
        " ".join(f"{word.upper()}!!" for word in split_words(generate_prose(seed)))
        for seed in range(60, 80)
    ]
    texts += [
        f"{generate_prose(80)}\n{passage}",
        f"{passage}\n{generate_prose(81)}",
        long_text,
        f"{long_text} more",
    ]
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]
    make_documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = spark.range(84 * 100).selectExpr(
        "id AS doc_id", "int(id % 84 NOT BETWEEN 60 AND 79) AS quality"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, merge_by_rank):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        stage_outputs.append(collect_rows(docs))
    filtered, cleaned, deduped = (
        {row["doc_id"]: row for row in rows} for rows in stage_outputs[:3]
    )
    assert set(filtered) >= set(range(84)) - set(range(60, 80)) and len(filtered) <= 65
    assert {doc_id for doc_id in filtered if cleaned[doc_id] != filtered[doc_id]} == {
        81
    }
    assert (cleaned[81]["text"], cleaned[81]["n_chars"]) == (
        generate_prose(81),
        len(generate_prose(81)),
    )
    assert set(cleaned) - set(deduped) == {83}

    word_counts = Counter()
    for row in stage_outputs[3]:
        assert row == deduped[row["doc_id"]]
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts["a"] == pytest.approx(
        5 / 8 * sum(len(split_words(row["text"])) for row in deduped.values()), abs=60
    )

    expected = [
        {"doc_id": row["doc_id"], "ids": merge_by_rank.encode_ordinary(row["text"])}
        for row in stage_outputs[3]
    ]
    assert_same_rows(corpus_pipeline.run(spark, folder).drop("n_tokens"), expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, folder)
    rows = collect_rows(result)
    assert rows
    if stage is not corpus_pipeline.encode:
        assert result.dtypes == odd_docs.dtypes
        assert {row[column] for row in rows for column in COLLIDING_COLUMN_NAMES} == {
            "extra"
        }
    assert stage(spark, no_docs, folder).isEmpty()
