"""Byte-level BPE that backtracks over dictionary matches and produces the same ids as merging by rank.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
that is, encodes to itself (Berglund and van der Merwe, 2023), so the encoder never needs to merge.
An Aho-Corasick automaton finds the longest token ending at each byte. Scanning right to left, the
encoder picks the longest token compatible with its neighbour and backtracks if there is none. Only
one compatible sequence reaches any position, so each is visited once and encoding takes linear time.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from orderloom.llm.arrays import RaggedArray, ragged
from orderloom.llm.corpus import map_column
from orderloom.llm.word_cache import WordCache
from orderloom.storage import Location

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# All Unicode versions in use classify letters, numerals and whitespace identically below this code point.
_FIRST_UNASSIGNED = "\u0378"

_CHUNK_BYTES = 2 << 20

# The pair cache packs two ranks into one key, using an odd base so that both affect its hash.
_REMEMBERED_PAIRS = 1 << 17
_PAIR_BASE = 0x9E3779B1


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read the vocabulary from a ``.tiktoken`` file, which has one Base64 token and its rank per line."""
    fields = Location(spark, path).read_text().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], *, packed: bool = False
) -> DataFrame:
    """Return each document's ``n_tokens`` and ``ids`` (an array, or little-endian 32-bit integers if ``packed``).

    Null or empty text produces no tokens. Special tokens are not recognized and are encoded as ordinary text.
    """
    encoder = Encoder(ranks)
    cache = WordCache(lambda words: [encoder.encode(word) for word in words])

    def encode(texts: RaggedArray) -> dict:
        ids = cache.encode(texts)
        return {
            "n_tokens": np.diff(ids.offsets),
            "ids": ids.to_binary() if packed else ids.to_lists(),
        }

    schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_column(
        docs.select("doc_id", "text"), "text", encode, schema, chunk_size=_CHUNK_BYTES
    )


def with_decoded(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode packed or unpacked ``ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ids decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD.
    """
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [
            tokens_by_rank.get(rank, "�".encode())
            for rank in range(max(tokens_by_rank) + 2)
        ],
        pa.large_binary(),
    )

    def decode(ids: RaggedArray) -> dict:
        if ids.values.dtype == np.uint8:
            ids = RaggedArray(ids.values.view("<u4"), ids.offsets // 4)
        data, token_offsets = ragged(
            vocab.take(np.minimum(ids.values.astype(np.uint64), len(vocab) - 1))
        )
        return {"decoded": RaggedArray(data, token_offsets[ids.offsets]).to_binary()}

    return map_column(
        encoded_df.drop("decoded"), "ids", decode, "decoded binary", keep=True
    )


class Encoder:
    """Encodes one string at a time. Bytes are represented as Latin-1 characters so the automaton can store them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = {
            token.decode("latin-1"): rank
            for token, rank in sorted(ranks.items(), key=lambda x: x[1])
        }
        self._lengths = {rank: len(token) for token, rank in self._ranks.items()}
        self._shorter: dict[int, int | None] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._remembered: dict[int, bool] = {}
        for token, rank in self._ranks.items():
            splits = [
                (self._ranks.get(token[:i]), self._ranks.get(token[i:]))
                for i in range(1, len(token))
            ]
            self._shorter[rank] = next(
                (suffix for _, suffix in splits if suffix is not None), None
            )
            if splits:
                self._add_merge(rank, [pair for pair in splits if None not in pair])

    def encode(self, text: str) -> list[int]:
        ids = []
        for piece in self._split(text):
            piece = piece.encode().decode("latin-1")
            ids += (
                [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
            )
        return ids

    def _backtrack(self, piece: str) -> list[int]:
        # At least one match ends at every byte, longest first. Keep only that one, as there can be many.
        longest_matches = []
        for end, token in self._automaton.iter(piece):
            if end == len(longest_matches):
                longest_matches.append(token)
        is_compatible = self._fits
        lengths = self._lengths
        longest_suffix = self._shorter
        stack, end = [], len(piece) - 1
        token = longest_matches[end]
        while True:
            if token is None:
                popped = stack.pop()
                end = end + lengths[popped]
                token = longest_suffix[popped]
            elif stack and not is_compatible(token, stack[-1]):
                token = longest_suffix[token]
            else:
                stack.append(token)
                end -= lengths[token]
                if end < 0:
                    return stack[::-1]
                token = longest_matches[end]

    def _fits(self, left: int, right: int) -> bool:
        cache_key = left * _PAIR_BASE + right
        is_compatible = self._remembered.get(cache_key)
        if is_compatible is None:
            if len(self._remembered) >= _REMEMBERED_PAIRS:
                self._remembered.clear()
            is_compatible = self._remembered[cache_key] = self._are_compatible(
                left, right
            )
        return is_compatible

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order, checking that no merge across the boundary takes priority."""
        merge_pairs = self._halves
        rank_limit = float("inf")
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _add_merge(self, rank: int, pairs: list[tuple[int, int]]) -> None:
        """Record a token's merge rule: the unique pair its bytes encode to using only earlier tokens."""
        for pair in pairs:
            if all(
                part in self._halves or self._lengths[part] == 1 for part in pair
            ) and self._are_compatible(*pair):
                self._halves[rank], self._merges[pair] = pair, rank
                return
        raise ValueError(f"token {rank} is no merge of earlier tokens")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token, rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        """Build the pre-tokenizer.

        ``regex`` is faster, but classifies some code points as letters that tiktoken and ``tokenizers`` do not.
        """
        fast_split = regex.compile(SPLIT_PATTERN).findall
        exact_split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

        def split(text: str) -> list[str]:
            use_fast_path = text.isascii() or max(text) < _FIRST_UNASSIGNED
            return (
                fast_split(text)
                if use_fast_path
                else [piece for piece, _ in exact_split(text)]
            )

        return split
