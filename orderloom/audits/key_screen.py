"""A persisted Bloom filter of loaded line keys, to cheaply identify staged lines that are definitely new.

The filter is a table of 64-bit words, and each key sets a few bits of one word. It is built with an
aggregation and probed with a join, so it scales to any size without being collected on one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderloom.sources.tables import Layout, Table

BLOOM_KEY_COLUMNS = ["source", "sheet_kind", "order_name", "lineitem_id"]

# 16 bits allocated and 6 bits set per key give a false positive rate of about 1 in 250.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6

_SCHEMA = StructType(
    [StructField(name, LongType(), False) for name in ("word_count", "word", "bits")]
)


class KeyBloomFilter:
    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, Layout(cluster_by=("word",)))

    def rebuild(self, main: DataFrame) -> KeyBloomFilter:
        """Build the filter from the line keys in ``main`` and overwrite the stored filter."""
        keys = main.select(BLOOM_KEY_COLUMNS).dropna()
        word_count = (
            keys.agg(F.approx_count_distinct(F.xxhash64(*BLOOM_KEY_COLUMNS))).first()[0]
            // KEYS_PER_WORD
            + 1
        )
        words = (
            _with_bloom_positions(keys, word_count)
            .groupBy("word")
            .agg(F.bit_or("mask").alias("bits"))
        )
        self.table.replace(words.withColumn("word_count", F.lit(word_count)))
        return self

    def screen(self, typed_rows: DataFrame) -> DataFrame:
        """Return the distinct line keys in ``typed_rows`` with a ``maybe_loaded`` flag (no false negatives)."""
        words = self.table.read()
        first_row = words.select("word_count").first()
        keys = _with_bloom_positions(
            typed_rows.select(BLOOM_KEY_COLUMNS).dropna().distinct(),
            first_row[0] if first_row else 1,
        )
        return keys.join(words, "word", "left").selectExpr(
            *BLOOM_KEY_COLUMNS, "(bits & mask) <=> mask AS maybe_loaded"
        )


def _with_bloom_positions(keys: DataFrame, word_count: int) -> DataFrame:
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(mixed, {6 * index}) & 63))"
        for index in range(BITS_PER_KEY)
    ]
    return (
        keys.withColumn("hashed", F.xxhash64(*BLOOM_KEY_COLUMNS))
        .withColumn("mixed", F.xxhash64("hashed"))
        .selectExpr(
            *BLOOM_KEY_COLUMNS,
            f"pmod(hashed, {word_count}L) AS word",
            f"{' | '.join(bit_exprs)} AS mask",
        )
    )
