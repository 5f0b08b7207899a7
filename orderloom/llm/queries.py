"""Entry points that run the operators with production settings on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` assigns some
documents a ``quality`` of 0 or 1. Vocabularies are read from the directory in the ``TOKENIZER_DIR``
environment variable, unless ``tokenizer_dir`` is passed.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    byte_bpe,
    context_tree,
    importance,
    language_id,
    line_dedup,
    mixing,
    quality_rules,
    simhash,
    syncmers,
    token_store,
)
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.corpus import map_column, read_table
from orderloom.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2

# A short line counts as boilerplate if it appears in at least this many documents.
BOILERPLATE_DOCUMENTS = 5


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a vocabulary file local to the driver, regardless of Spark's default file system."""
    return f"file:{Path(tokenizer_dir or os.environ['TOKENIZER_DIR'], name).absolute()}"


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, rule votes, and whether it passes the quality filter."""
    scored = quality_rules.score_quality(read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored.select(*leading_cols, *scored.drop(*leading_cols).columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and code length under a model trained on 90% of the corpus."""
    scored = context_tree.score_texts(
        read_table(spark, data_dir, "documents"), learn_from=_assign_fold(10) != 0
    )
    return scored.selectExpr(
        "doc_id", "NOT learned AS held_out", "* EXCEPT (doc_id, learned)"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, cycling `SOURCE_WEIGHTS` over the sources."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    return mixing.allocate_copies(
        sizes,
        mixing.build_mix_recipe(sizes, mixing.cycled_weights(sizes, SOURCE_WEIGHTS)),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled good, and whether it is sampled."""
    docs = read_table(spark, data_dir, "documents")
    return importance.resample(
        docs, *importance.labelled_targets(docs, read_table(spark, data_dir, "labels"))
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    ranks = byte_bpe.read_ranks(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = byte_bpe.encode_documents(
        read_table(spark, data_dir, "documents"), ranks, packed=True
    )
    digests = "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    return byte_bpe.with_decoded(encoded, ranks).selectExpr(
        "doc_id", "n_tokens", *digests
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a new token store and read back each document's start offset, token count and checksum."""
    path = scratch_path(spark, "tokens")
    vocabulary = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, vocabulary, END_ID, by_word=True
    )
    return map_column(
        token_store.read_token_store(spark, path), "ids", _checksums, "ids_crc32 long"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line runs and boilerplate from each document, and report their positions."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents"), min_documents=BOILERPLATE_DOCUMENTS
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's closed syncmers, their positions, and a digest of both."""
    return syncmers.fingerprint_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3).eqNullSafe(1)
    predictions = language_id.identify_languages(
        docs, language_id.train_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _checksums(ids: RaggedArray) -> dict[str, list[int]]:
    packed = ids.values.astype("<u4")
    return {
        "ids_crc32": [
            zlib.crc32(packed[start:end])
            for start, end in pairwise(ids.offsets.tolist())
        ]
    }
