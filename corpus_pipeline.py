"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``
and ``labels`` tables, and processes the full output of the previous stage. All stages except the last
preserve their input columns. See `orderloom.llm` for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import byte_bpe, importance, line_dedup, mixing, simhash
from orderloom.llm.corpus import read_table
from orderloom.llm.queries import (
    BOILERPLATE_DOCUMENTS,
    BYTE_VOCABULARY,
    SOURCE_WEIGHTS,
    vocabulary_path,
)
from orderloom.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target."""
    return importance.keep_resampled(
        docs, *importance.labelled_targets(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences and boilerplate, keeping the first occurrence, and recompute ``n_chars``.

    Documents that become empty are retained.
    """
    cleaned = line_dedup.drop_repeated_lines(docs, min_documents=BOILERPLATE_DOCUMENTS)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. All texts without words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights, preserving document ids."""
    sizes = mixing.document_sizes(docs)
    return mixing.mixed_documents(
        docs,
        mixing.build_mix_recipe(sizes, mixing.cycled_weights(sizes, SOURCE_WEIGHTS)),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row with byte-level BPE, returning ``doc_id``, ``n_tokens`` and ``ids``."""
    return byte_bpe.encode_documents(
        docs, byte_bpe.read_ranks(spark, vocabulary_path(BYTE_VOCABULARY))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token ids of the cleaned and mixed corpus, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
