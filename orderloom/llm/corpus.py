"""Shared Spark helpers for the operators: word counts, row keys, seeded sampling and batched Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import RaggedArray, ragged
from orderloom.session import apply_defaults

WORD = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's intermediate arrays to have good CPU cache locality.
CHUNK_SIZE = 1 << 20

# In-memory size of a row containing a `document_key`.
KEY_BYTES = 96

Kernel = Callable[[RaggedArray], Mapping[str, np.ndarray | pa.Array]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def document_key() -> Column:
    """Build the ``key`` struct that identifies documents and sorts them by id (nulls last), then by text hash."""
    fields = (
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with added columns; ``row.*`` restores them."""
    return F.struct("*").alias("row")


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by the seed and the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / (
        1 << 52
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``size`` bytes or elements of ``column``, plus one row."""
    for batch in batches:
        starts = ragged(batch[column]).offsets[:-1]
        split_points = np.flatnonzero(np.diff(starts // size, prepend=-1))
        for start, end in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_column(
    df: DataFrame,
    column: str,
    kernel: Kernel,
    schema: str,
    *,
    chunk_size: int = CHUNK_SIZE,
    keep: bool = False,
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, computed in batches by ``kernel``.

    Each task gets its own copy of the kernel and passes its rows to it in order.
    """
    passthrough_fields = [field for field in df.schema if keep or field.name != column]
    passthrough_names = [field.name for field in passthrough_fields]
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column, chunk_size):
            result = kernel(ragged(chunk[column]))
            columns = {
                field.name: pa.array(result[field.name], field.type)
                for field in arrow_schema
            }
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_names} | columns
            )

    return df.mapInArrow(
        apply_kernel, StructType([*passthrough_fields, *result_schema])
    )
