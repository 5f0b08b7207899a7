"""Count the words or n-grams in a corpus, and sum their lookup table values for each text.

The lookup table grows with the corpus, and its key frequencies are heavily skewed. A bounded number
of the most frequent keys are therefore broadcast and looked up map-side. The remaining keys go
through a join, which is small and has no hot keys. The result equals a lookup against the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_offsets,
    ragged,
    row_sums,
)
from orderloom.llm.corpus import split_batches, map_column
from orderloom.scratch import materialize

MAX_BROADCAST_KEYS = 1 << 19
MAX_BROADCAST_KEY_BYTES = 32

# Sized to hold about as many words as are broadcast, since their hash table is rebuilt for every chunk.
_CHUNK_BYTES = 4 << 20

# A task merges its buffered counts when they exceed this size, and flushes them if that frees too little memory.
_HELD_BYTES = 48 << 20

# Integer keys are looked up in blocks of this size so that intermediate arrays fit in the CPU cache.
_KEYS_PER_BLOCK = 1 << 14

# Maps a batch of texts to a flat array of keys and the key offsets for each text.
KeyExtractor = Callable[[RaggedArray], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table`` with one row per ``key`` in the texts, holding its frequency (``seen``) and ``values``.

    ``counted_as`` names the output column for the number of keys in each text.
    """

    keys_of: KeyExtractor
    table: DataFrame
    values: Sequence[str]
    counted_as: str


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in ``text``, across all rows (``seen``) and across ``learned`` rows only (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            for weight, mask in (
                (1, chunk["learned"]),
                (0, pc.invert(chunk["learned"])),
            ):
                keys, _ = extract_keys(ragged(chunk["text"].filter(mask)))
                unique_keys, frequencies = _value_counts(keys)
                buffer.append(
                    pa.record_batch(
                        {
                            "key": unique_keys,
                            "seen": frequencies,
                            "count": pc.multiply(frequencies, weight),
                        }
                    )
                )
            if sum(counts.nbytes for counts in buffer) > _HELD_BYTES:
                buffer = _merge_counts(buffer)
                if sum(counts.nbytes for counts in buffer) > _HELD_BYTES // 2:
                    yield from buffer
                    buffer = []
        yield from _merge_counts(buffer)

    partial_counts = texts.select("text", "learned").mapInArrow(
        count_partition, f"key {key_type}, seen long, count long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(
            F.sum("seen").alias("seen"), F.sum("count").alias("count")
        ),
        "counts",
    )


def sum_lookups(texts: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Replace ``text`` with each lookup's key count and the sums of its values over those keys, as doubles."""
    hot_key_filters = [_is_frequent(lookup.table) for lookup in lookups]
    broadcast_lookups = [
        (
            lookup.keys_of,
            lookup.counted_as,
            _BroadcastLookup(lookup.table.filter(is_hot).select("key", *lookup.values)),
        )
        for lookup, is_hot in zip(lookups, hot_key_filters)
    ]

    def sum_hot_keys(batch: RaggedArray) -> dict:
        columns = {}
        for i, (extract_keys, count_col, broadcast_lookup) in enumerate(
            broadcast_lookups
        ):
            keys, offsets = extract_keys(batch)
            row_indices = broadcast_lookup.find(keys)
            columns[count_col] = np.diff(offsets)
            columns |= {
                name: row_sums(values[row_indices], offsets)
                for name, values in broadcast_lookup.values.items()
            }
            misses = np.flatnonzero(row_indices < 0)
            columns[f"rare_{i}"] = pa.LargeListArray.from_arrays(
                np.searchsorted(misses, offsets), keys.take(misses)
            )
        return columns

    value_cols = [name for lookup in lookups for name in lookup.values]
    count_cols = [lookup.counted_as for lookup in lookups]
    fields = [f"{name} long" for name in count_cols] + [
        f"{name} double" for name in value_cols
    ]
    fields += [
        f"rare_{i} array<{dict(lookup.table.dtypes)['key']}>"
        for i, lookup in enumerate(lookups)
    ]
    partial_sums = map_column(
        texts, "text", sum_hot_keys, ", ".join(fields), chunk_size=_CHUNK_BYTES
    )
    # Materialize the nondeterministic row IDs before using them so that task retries cannot change them.
    partial_sums = materialize(
        partial_sums.withColumn("row_id", F.monotonically_increasing_id()), "sums"
    )

    totals = partial_sums
    for i, (lookup, is_hot) in enumerate(zip(lookups, hot_key_filters)):
        rare_keys = partial_sums.select("row_id", F.explode(f"rare_{i}").alias("key"))
        rare_keys = rare_keys.join(lookup.table.filter(~is_hot), "key")
        rare_sums = rare_keys.groupBy("row_id").agg(
            *[F.sum(name).alias(f"rest_{name}") for name in lookup.values]
        )
        total_exprs = {
            name: F.col(name) + F.zeroifnull(f"rest_{name}") for name in lookup.values
        }
        totals = totals.join(rare_sums, "row_id", "left").withColumns(total_exprs)
    return totals.select(*texts.drop("text").columns, *count_cols, *value_cols)


def _is_frequent(table: DataFrame) -> Column:
    """Return a predicate selecting at most `MAX_BROADCAST_KEYS` short keys from the highest frequency bands."""
    band = F.floor(4 * F.log2("seen"))
    is_short = (
        F.octet_length("key") <= MAX_BROADCAST_KEY_BYTES
        if ("key", "binary") in table.dtypes
        else F.lit(True)
    )
    remaining = MAX_BROADCAST_KEYS
    for level, n_keys in sorted(
        table.filter(is_short).groupBy(band).count().collect(), reverse=True
    ):
        remaining -= n_keys
        if remaining < 0:
            return is_short & (band > level)
    return is_short


def _value_counts(keys: pa.Array) -> Sequence:
    """Return the distinct keys and their counts. Integer keys are sorted, which is faster than hashing them."""
    is_numeric = pa.types.is_integer(keys.type)
    return (
        np.unique(keys.to_numpy(), return_counts=True)
        if is_numeric
        else keys.value_counts().flatten()
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    by_key = pa.Table.from_batches(counts).group_by("key", use_threads=False)
    sums = by_key.aggregate([("seen", "sum"), ("count", "sum")])
    return pa.table(
        {"key": sums["key"], "seen": sums["seen_sum"], "count": sums["count_sum"]}
    ).to_batches()


class _BroadcastLookup:
    """A broadcast lookup table. Integer keys use an index that is built once per task."""

    def __init__(self, df: DataFrame):
        self._shared = df.sparkSession.sparkContext.broadcast(df.toArrow())

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        if not pa.types.is_integer(keys.type):
            return (
                pc.index_in(keys, value_set=self._shared.value["key"].cast(keys.type))
                .fill_null(-1)
                .to_numpy()
            )
        int_keys = keys.to_numpy().view(np.uint64)
        row_indices = np.empty(len(keys), np.int32)
        for start in range(0, len(keys), _KEYS_PER_BLOCK):
            block = slice(start, start + _KEYS_PER_BLOCK)
            row_indices[block] = self._find_numbers(int_keys[block])
        return row_indices

    def _find_numbers(self, int_keys: np.ndarray) -> np.ndarray:
        hashes, row_indices, shift, bucket_offsets = self._index
        probe_hashes = int_keys * GOLDEN_RATIO_64
        slots = bucket_offsets.take((probe_hashes >> shift).view(np.int64)).astype(
            np.intp
        )
        pending = np.flatnonzero(hashes.take(slots) < probe_hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[hashes[slots[pending]] < probe_hashes[pending]]
        return np.where(hashes.take(slots) == probe_hashes, row_indices.take(slots), -1)

    @cached_property
    def values(self) -> dict[str, np.ndarray]:
        """The value columns, each with a trailing 0 so that missing keys (row -1) map to 0."""
        table = self._shared.value
        return {
            name: np.append(table[name].to_numpy(), 0.0)
            for name in table.column_names[1:]
        }

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
        """Sorted collision-free key hashes, their row indices, and the shift and offsets for bucketing by top bits."""
        hashes = self._shared.value["key"].to_numpy().view(np.uint64) * GOLDEN_RATIO_64
        row_indices = np.argsort(hashes)
        bits = len(hashes).bit_length() + 1
        bucket_offsets = lengths_to_offsets(
            np.bincount((hashes >> 64 - bits).view(np.int64), minlength=1 << bits)
        )
        sorted_hashes = np.append(hashes[row_indices], ~np.uint64(0))
        return (
            sorted_hashes,
            np.append(row_indices, -1).astype(np.int32),
            64 - bits,
            bucket_offsets.astype(np.int32),
        )
