import pytest

from orderloom.llm import queries, syncmers
from orderloom.llm.arrays import GOLDEN_RATIO_64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support.samples import collect_rows


def reference_anchors(text, k, s):
    data, anchors = (text or "").encode(), []
    for start in range(len(data) - k + 1):
        smers = [
            int.from_bytes(data[offset : offset + s], "little")
            for offset in range(start, start + k - s + 1)
        ]
        smers = [(smer + 1) * int(GOLDEN_RATIO_64) % 2**64 for smer in smers]
        if min(smers) in (smers[0], smers[-1]):
            anchors.append((start, data[start : start + k]))
    return anchors or [(0, data)] * bool(data)


@pytest.mark.parametrize("k, s", [(20, 5), (2, 1), (13, 8)])
def test_anchors_are_closed_syncmers_with_content_based_hashes(spark, k, s):
    texts = EDGE_CASE_TEXTS + [
        generate_prose(1),
        "A new start. " + generate_prose(1),
        *(generate_prose(2)[:size] for size in range(30)),
    ]
    rows_by_id, hashes = (
        collect_by_id(
            syncmers.fingerprint_documents(make_documents(spark, texts), k, s)
        ),
        set(),
    )
    for doc_id, text in enumerate(texts):
        expected, anchors = reference_anchors(text, k, s), rows_by_id[doc_id]["anchors"]
        assert [anchor["position"] for anchor in anchors] == [
            position for position, _ in expected
        ]
        assert all(
            current[0] - previous[0] <= k - s
            for previous, current in zip(expected, expected[1:])
        )
        hashes |= {
            (content, anchor["hash"]) for (_, content), anchor in zip(expected, anchors)
        }
    assert len(hashes) == len(dict(hashes)) == len({value for _, value in hashes})


def test_similarity_reflects_text_overlap(spark):
    text = generate_prose(1, 600)
    unrelated_text = generate_prose(2, 600)
    cases = {
        "same": (text, text, 1),
        "end replaced": (
            text,
            text[: len(text) * 3 // 4] + unrelated_text[: len(text) // 4],
            0.75,
        ),
        "shifted": (text, unrelated_text + text, 0.67),
        "halves swapped": (text, text[len(text) // 2 :] + text[: len(text) // 2], 1),
        "unrelated": (text, unrelated_text, 0),
        "one letter": ("a" * 500, "a" * 250, 0.65),
        "short": ("hi", "hi", 1),
        "short and unlike": ("hi", "ho", 0),
        "both empty": (None, "", 1),
        "one empty": ("", text, 0),
    }
    rows = [(name, left, right, "extra") for name, (left, right, _) in cases.items()]
    df = spark.createDataFrame(
        rows, "name string, text string, copy string, near_copy string"
    ).coalesce(1)
    for row in collect_rows(syncmers.compare_texts(df, ["copy"])):
        left, right, expected = cases[row["name"]]
        assert row["near_copy"] == pytest.approx(expected, abs=0.04), row["name"]
        assert (
            (row["fingerprint"] == row["copy_fingerprint"])
            == ((left or "") == right)
            == (row["near_copy"] == 1)
        )


def test_duplicate_corpus_texts_have_equal_fingerprints(spark, corpus, corpus_dir):
    rows_by_id = collect_by_id(
        queries.document_fingerprints(spark, corpus_dir).drop("anchors")
    )
    pairs = {
        (row["text"], rows_by_id[row["doc_id"]]["fingerprint"])
        for row in corpus["documents"]
    }
    assert len(pairs) == len(dict(pairs)) < len(rows_by_id)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    digests = [
        row.fingerprint
        for row in syncmers.fingerprint_documents(odd_docs)
        .select("fingerprint")
        .collect()
    ]
    assert len(digests) == len(make_edge_case_rows()) and len(set(digests)) == len(
        {row[1] or "" for row in make_edge_case_rows()}
    )
    assert [
        row.fingerprint
        for row in syncmers.compare_texts(odd_docs, ["source"]).collect()
    ] == digests
    assert (
        syncmers.fingerprint_documents(no_docs).isEmpty()
        and syncmers.compare_texts(no_docs, ["lang"]).isEmpty()
    )
