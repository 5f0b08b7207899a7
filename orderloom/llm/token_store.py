"""ORC storage of token ids, for training jobs that read stripes in parallel or fetch single documents.

``<path>/tokens`` has one file per shard and one row per document, sorted by ascending id across
files. ORC stores the ids with its integer run-length encoding, and keeps a row index and Bloom
filters on ``doc_id``, so predicate pushdown skips files, stripes and row groups using metadata alone.
``<path>/shards`` holds each shard's start offset in the token stream. It is written last, so a
partially written store cannot be read.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.arrays import RaggedArray, ragged
from orderloom.llm.corpus import CHUNK_SIZE, map_column
from orderloom.llm.word_cache import WordCache
from orderloom.operators.running import sum_before, with_running
from orderloom.skew import broadcast_if_small
from orderloom.storage import Location

ORC_OPTIONS = {
    "compression": "zstd",
    # This format version supports RLE v2, the integer run-length encoding with bit packing.
    "orc.write.format": "0.12",
    "orc.stripe.size": 16 << 20,
    "orc.create.index": True,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}

_WORD_CHUNK_BYTES = 8 << 20
_LATIN = range(0x250)

_TOKENS = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS = "shard int, shard_start long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    by_word: bool = False,
    shard_bytes: int = 256 << 20,
) -> None:
    """Encode documents with a ``tokenizers`` file and write them to ``path``, which must not already hold a store.

    Each document ends with ``eos_id``, the only token for a null or empty text; no other special
    token is added. Rows with duplicate ids are all stored, ordered by text hash, and null ids sort last.
    A shard holds about ``shard_bytes`` of text, or less to keep all cores busy. ``by_word`` is several
    times faster, but only valid for the tokenizers described in `WordCache`.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / shard_bytes)
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )

    encoder = _ShardEncoder(
        Location(spark, tokenizer_file).read_text(), eos_id, by_word
    )
    encoded = map_column(
        sorted_texts.withColumn("shard", F.spark_partition_id()),
        "text",
        encoder.encode,
        "offset long, n_tokens long, ids array<int>",
        chunk_size=_WORD_CHUNK_BYTES if by_word else CHUNK_SIZE,
    )
    encoded.write.options(**ORC_OPTIONS).orc(f"{path}/tokens")

    tokens = spark.read.schema(_TOKENS).orc(f"{path}/tokens")
    shard_sizes = tokens.groupBy(F.lit(0).alias("all"), "shard").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shard_starts = with_running(
        shard_sizes, ["all"], ["shard"], shard_start=sum_before("n_tokens")
    )
    shard_starts.select("shard", "shard_start").write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's token ``ids``, token count, and ``start`` offset in the token stream."""
    shards = broadcast_if_small(spark.read.schema(_SHARDS).orc(f"{path}/shards"), "32")
    tokens = (
        spark.read.schema(_TOKENS).orc(f"{path}/tokens").join(shards, "shard", "left")
    )
    start = F.coalesce(
        F.col("shard_start") + F.col("offset"),
        F.raise_error(f"{path} was not written to its end"),
    )
    return tokens.select("doc_id", start.alias("start"), "n_tokens", "ids")


class _ShardEncoder:
    """Encodes the texts of one shard in order, tracking the running token offset."""

    def __init__(self, tokenizer_json: str, eos_id: int, by_word: bool):
        self._definition = tokenizer_json
        self._end_id = eos_id
        self._written = 0
        self._cache = WordCache(self._encode_words) if by_word else None

    def encode(self, texts: RaggedArray) -> dict:
        ids, offsets = (
            self._cache.encode(texts) if self._cache else self._encode_whole(texts)
        )
        with_eos = RaggedArray(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )
        starts = self._written + with_eos.offsets[:-1]
        self._written += len(with_eos.values)
        return {
            "offset": starts,
            "n_tokens": np.diff(with_eos.offsets),
            "ids": with_eos.to_lists(),
        }

    def _encode_whole(self, texts: RaggedArray) -> RaggedArray:
        strings = [
            text.decode(errors="replace") for text in texts.to_binary().to_pylist()
        ]
        return ragged(pa.array(self._encode_each(strings), pa.large_list(pa.int32())))

    def _encode_each(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, passing plain ones directly to the model because preprocessing costs more than merging."""
        char_map, is_plain = self._plain_letters
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_plain(word)
                else None
            )
            for word in words
        ]
        fallback_ids = iter(
            self._encode_each(
                [word for word, word_ids in zip(words, ids) if word_ids is None]
            )
        )
        return [
            next(fallback_ids) if word_ids is None else word_ids for word_ids in ids
        ]

    @cached_property
    def _plain_letters(self) -> tuple[dict[int, str | None], Callable]:
        """A normalization table for Latin letters the tokenizer does not split on, and a matcher for words of them.

        No word matches unless the tokenizer strips leading spaces and has no added token that could occur in a word.
        """
        tokenizer = self._tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer is not None
                else text
            )
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        added_tokens = [
            token.content.strip()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            tokenizer.pre_tokenizer is None
            or pre_tokenize(" a") != ["a"]
            or any(map(str.isalpha, added_tokens))
        ):
            return {}, lambda word: False
        probes = {
            letter: pre_tokenize(f"a{letter}a")
            for letter in map(chr, _LATIN)
            if letter.isalpha()
        }
        char_map = {
            letter: pieces[0][1:-1]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        return (
            str.maketrans(char_map | dict.fromkeys(" \n")),
            re.compile(f"[ \n]?[{''.join(char_map)}]+").fullmatch,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
