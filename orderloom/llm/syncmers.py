"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer of bytes is an anchor if its first or last s-mer has the smallest hash of all its s-mers.
This depends only on the k-mer's own bytes, so an edit affects only the anchors it overlaps, and any
``2k - s`` byte substring shared by two texts contains a common anchor. A fingerprint is the list of
a text's anchors with their positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    byte_windows,
    ragged,
    offsets_to_row_indices,
    mix64,
    span_hashes,
)
from orderloom.llm.corpus import split_batches, map_column

_CHUNK_BYTES = 256 << 10


class Anchors(NamedTuple):
    """Anchor hashes and byte positions for a batch of texts; ``offsets`` marks the text boundaries."""

    hashes: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    def digests(self) -> list[str]:
        pairs = np.column_stack([self.hashes.view(np.int64), self.positions]).astype(
            "<i8"
        )
        return [
            hashlib.sha256(pairs[start:end].tobytes()).hexdigest()
            for start, end in pairwise(self.offsets)
        ]


def fingerprint_documents(docs: DataFrame, k: int = 20, s: int = 5) -> DataFrame:
    """Return each document's ``anchors`` (``hash`` and byte ``position``) and their SHA-256 as ``fingerprint``.

    A text too short to contain a syncmer is treated as a single anchor. A null or empty text has none.
    """
    _check_lengths(k, s)

    def compute_fingerprints(texts: RaggedArray) -> dict:
        syncmers = closed_syncmers(texts, k, s)
        anchors = pa.StructArray.from_arrays(
            [syncmers.hashes.view(np.int64), syncmers.positions], ["hash", "position"]
        )
        return {
            "fingerprint": syncmers.digests(),
            "anchors": pa.LargeListArray.from_arrays(syncmers.offsets, anchors),
        }

    schema = "fingerprint string, anchors array<struct<hash: long, position: long>>"
    return map_column(
        docs.select("doc_id", "text"),
        "text",
        compute_fingerprints,
        schema,
        chunk_size=_CHUNK_BYTES,
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], k: int = 20, s: int = 5
) -> DataFrame:
    """Fingerprint ``text`` and ``other_cols``, and compare ``text`` with each of them row by row.

    Drops the text columns and adds ``fingerprint``, ``<other>_fingerprint`` and ``near_<other>``,
    overwriting any columns with those names. Similarity is the fraction of both texts' anchors that
    match and are aligned: their shift is zero or equals that of an adjacent match. Identical texts,
    including empty ones, score 1.
    """
    _check_lengths(k, s)
    added_cols = {"fingerprint": "string"}
    for other in other_cols:
        added_cols |= {f"{other}_fingerprint": "string", f"near_{other}": "double"}
    df = df.drop(*added_cols)
    schema = df.drop("text", *other_cols).schema
    passthrough_cols = schema.fieldNames()

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in ("text", *other_cols):
            batches = split_batches(
                batches,
                column,
                2 * _CHUNK_BYTES if column in other_cols else _CHUNK_BYTES,
            )
        for chunk in batches:
            left = closed_syncmers(ragged(chunk["text"]), k, s)
            columns = {name: chunk[name] for name in passthrough_cols} | {
                "fingerprint": left.digests()
            }
            for other in other_cols:
                right = closed_syncmers(ragged(chunk[other]), k, s)
                columns |= {
                    f"{other}_fingerprint": right.digests(),
                    f"near_{other}": anchor_similarity(left, right),
                }
            yield pa.record_batch(columns)

    fields = [schema.toDDL()] * bool(passthrough_cols) + [
        f"`{name}` {dtype}" for name, dtype in added_cols.items()
    ]
    return df.mapInArrow(compare_batches, ", ".join(fields))


def closed_syncmers(texts: RaggedArray, k: int, s: int) -> Anchors:
    data, offsets = texts
    smer_hashes = window_min = (byte_windows(data, s) + np.uint64(1)) * GOLDEN_RATIO_64
    window_size = 1
    while window_size <= k - s:
        step = min(window_size, k - s + 1 - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    starts = np.flatnonzero(
        (window_min == smer_hashes[: len(window_min)])
        | (window_min == smer_hashes[k - s :])
    )
    text_idx = offsets_to_row_indices(np.searchsorted(starts, offsets))
    starts = starts[starts + k <= offsets[text_idx + 1]]

    anchor_offsets = np.searchsorted(starts, offsets)
    short_texts = np.flatnonzero(
        (np.diff(anchor_offsets) == 0) & (np.diff(offsets) > 0)
    )
    ends = np.insert(starts + k, anchor_offsets[short_texts], offsets[short_texts + 1])
    starts = np.insert(starts, anchor_offsets[short_texts], offsets[short_texts])
    anchor_offsets = np.searchsorted(starts, offsets)
    return Anchors(
        span_hashes(data, starts, ends),
        starts - offsets[offsets_to_row_indices(anchor_offsets)],
        anchor_offsets,
    )


def anchor_similarity(left: Anchors, right: Anchors) -> np.ndarray:
    """Return the fraction of anchors that match and are aligned for each pair of texts."""
    match_indices = pc.index_in(
        pa.array(_match_keys(left)), value_set=pa.array(_match_keys(right))
    )
    right_idx = match_indices.fill_null(-1).to_numpy()
    matched = np.flatnonzero(right_idx >= 0)
    text_idx = offsets_to_row_indices(left.offsets)[matched]
    shift = left.positions[matched] - right.positions[right_idx[matched]]
    same_shift = (np.diff(text_idx) == 0) & (np.diff(shift) == 0)
    is_aligned = shift == 0
    is_aligned[1:] |= same_shift
    is_aligned[:-1] |= same_shift
    n_anchors = np.diff(left.offsets) + np.diff(right.offsets)
    return np.where(
        n_anchors > 0,
        2
        * np.bincount(text_idx[is_aligned], minlength=len(n_anchors))
        / np.maximum(n_anchors, 1),
        1.0,
    )


def _match_keys(anchors: Anchors) -> np.ndarray:
    """Build join keys that match the nth occurrence of an anchor in a text to the nth in the paired text."""
    keys = (
        anchors.hashes
        + offsets_to_row_indices(anchors.offsets).view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    indices = np.arange(len(keys))
    run_starts = np.maximum.accumulate(
        np.where(sorted_keys != np.roll(sorted_keys, 1), indices, 0)
    )
    keys[order] = sorted_keys + mix64((indices - run_starts).view(np.uint64))
    return keys


def _check_lengths(k: int, s: int) -> None:
    if not 1 <= s <= 8 or k <= s:
        raise ValueError("s must be between 1 and 8, and k greater than s")
