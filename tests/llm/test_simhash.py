import random

import numpy as np
import pytest
import xxhash

from orderloom.llm import queries, simhash
from tests.llm.corpora import (
    make_documents,
    ascii_lower,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support.samples import assert_same_rows


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 4)
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        }
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    "distance, segments", [(4, None), (4, 2), (4, 5), (0, None), (7, 4)]
)
def test_links_match_brute_force_components_with_fewer_edges(
    spark, monkeypatch, distance, segments
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_SLICE", 150)
    rng = random.Random(distance)
    fingerprints = {
        0,
        2**64 - 1,
        2**63,
        *(0xABCD << 40 | low_bits for low_bits in range(512)),
    }
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(max(distance - 1, 0), distance + 1)
                )
            )
            fingerprints.add(fingerprint)
    signed = [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    links = simhash.fingerprint_links(fingerprints_df, distance, segments).collect()
    pairs = find_close_pairs(signed, distance)
    assert find_connected_components(signed, links) == find_connected_components(
        signed, pairs
    )
    assert (
        all(link.parent < link.node for link in links) and len(links) <= len(pairs) / 5
    )


def test_near_duplicates_query_matches_brute_force(spark, corpus, corpus_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in corpus["documents"]]
    )
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = generate_prose(1, 3000)
    rows = [
        (7, long_text),
        (3, long_text.upper() + " more"),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (9, generate_prose(2)),
    ]
    rows += [(doc_id, generate_prose(3)) for doc_id in range(100, 400)] + [
        (None, generate_prose(4)),
        (11, None),
        (10, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(make_documents(spark, rows)).select(
        "doc_id"
    )
    assert_same_rows(
        deduped_df, [{"doc_id": doc_id} for doc_id in (3, 9, 100, None, 10)]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    groups_df = simhash.near_duplicate_groups(odd_docs)
    hex_df = groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )
    assert_same_rows(hex_df, reference_groups(make_edge_case_rows()))
    assert simhash.near_duplicate_groups(no_docs).isEmpty()
