import hashlib
import random
import struct
import sys
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import byte_bpe, queries, word_cache
from orderloom.llm.arrays import ragged
from tests.llm.corpora import make_edge_case_rows
from tests.support.samples import assert_same_rows

FRAGMENTS = [
    *"abe sA1 .,!'\t\n\r\x0b\x1c\x85\xa0  　﻿é日本😀́—«",
    "'s",
    "'ll",
    "the",
    "ing",
    "  ",
]


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(ranks)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        | st.text(max_size=30),
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(encoder, merge_by_rank, texts):
    cache = word_cache.WordCache(lambda words: [encoder.encode(word) for word in words])
    actual = cache.encode(ragged(pa.array(texts, pa.string()))).to_lists().to_pylist()
    assert actual == [merge_by_rank.encode_ordinary(text) for text in texts]


def test_concatenated_tokens_and_long_runs_match_tiktoken(
    encoder, merge_by_rank, ranks
):
    rng = random.Random(1)
    alpha_tokens = [token.decode() for token in ranks if token.isalpha()]
    texts = ["".join(rng.choices(alpha_tokens, k=4)) for _ in range(20_000)]
    texts += [
        unit * count
        for unit in ("a", "ab", " ", "-", "ha", "語", "0")
        for count in (*range(1, 40), 5000)
    ]
    assert [encoder.encode(text) for text in texts] == [
        merge_by_rank.encode_ordinary(text) for text in texts
    ]
    assert len(encoder.encode("ab" * 200_000)) == 200_000


@pytest.mark.parametrize("unit", [".", "-", "station", "語"])
def test_peak_memory_per_byte_is_bounded_for_long_runs(encoder, unit):
    text = unit * 30_000
    encoder.encode(text[:1000])
    tracemalloc.start()
    try:
        encoder.encode(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(text.encode())


def test_unicode_pretokenization_matches_tiktoken(encoder, merge_by_rank):
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    )
    char_ranges = regex.findall(r"\p{L}+|\p{N}+|\s+", all_chars)
    texts = [
        f"a{char}'s 1{char}'t {char}!"
        for chars in char_ranges
        for char in {*chars[::200], chars[-1]}
    ]
    assert [encoder.encode(text) for text in texts] == [
        merge_by_rank.encode_ordinary(text) for text in texts
    ]


def test_backtracks_when_longest_match_violates_merge_order():
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"ab",
        b"cb",
        b"ac",
        b"bb",
        b"cbb",
        b"aa",
        b"acbb",
        b"aaa",
    ]
    small_ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoder = tiktoken.Encoding(
        "small",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=small_ranks,
        special_tokens={},
    )
    backtracking_encoder = byte_bpe.Encoder(small_ranks)
    for text in map("".join, product("abc", repeat=8)):
        assert backtracking_encoder.encode(text) == reference_encoder.encode_ordinary(
            text
        )
    with pytest.raises(ValueError, match="no merge"):
        byte_bpe.Encoder(small_ranks | {b"xyz": 300})


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 200)
    cache = word_cache.WordCache(lambda words: [encoder.encode(word) for word in words])
    for start in range(0, 100, 10):
        text = " ".join(f"word{i}" for i in range(start, start + 30))
        assert cache.encode(ragged(pa.array([text]))).values.tolist() == encoder.encode(
            text
        )


def test_query_returns_digests_of_token_ids_and_decoded_text(
    spark, corpus, corpus_dir, merge_by_rank
):
    def build_expected_row(row):
        ids = merge_by_rank.encode_ordinary(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }

    assert_same_rows(
        queries.byte_bpe_round_trip(spark, corpus_dir),
        list(map(build_expected_row, corpus["documents"])),
    )


def test_round_trip_handles_edge_cases(spark, odd_docs, no_docs, ranks, merge_by_rank):
    decoded_df = byte_bpe.with_decoded(
        byte_bpe.encode_documents(odd_docs, ranks), ranks
    )
    expected = [
        {
            "doc_id": doc_id,
            "ids": merge_by_rank.encode_ordinary(text or ""),
            "decoded": (text or "").encode(),
        }
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(decoded_df.drop("n_tokens"), expected)
    invalid_ids_df = spark.createDataFrame(
        [(None, 1), ([-1, ranks[b"a"], 10**6], 2)], "ids array<int>, decoded int"
    )
    assert [
        bytes(row.decoded)
        for row in byte_bpe.with_decoded(invalid_ids_df, ranks).collect()
    ] == [b"", "�a�".encode()]
    assert byte_bpe.with_decoded(
        byte_bpe.encode_documents(no_docs, ranks, packed=True), ranks
    ).isEmpty()
