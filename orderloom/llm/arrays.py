"""Executor-side array helpers. A batch of texts is represented as one flat array with row offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

# Byte translation table that lowercases A-Z and maps ASCII whitespace to a space.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


class Runs(NamedTuple):
    """Spans ``starts[j]:ends[j]`` of a flat array, grouped into rows by ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def ragged(column: pa.Array) -> RaggedArray:
    """Convert a string, binary or list column to a ragged array of bytes or elements. Nulls become empty rows."""
    if pa.types.is_nested(column.type):
        return RaggedArray(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def find_runs(classes: np.ndarray, offsets: np.ndarray) -> Runs:
    """Find the maximal runs of the same class within each row, skipping the separator class 0."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    in_run = classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_run)
    ends = np.flatnonzero(is_boundary[1:] & in_run) + 1
    return Runs(starts, ends, np.searchsorted(starts, offsets))


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in byte_values:
        mask |= data == byte
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return is_between(data | 0x20, "a", "z")


def normalize_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return all words, ASCII-lowercased with one trailing space each, and the word offsets of each text."""
    terminated = np.insert(texts.values, texts.offsets[1:], ord(" "))
    data = np.frombuffer(terminated.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = data == ord(" ")
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    text_offsets = texts.offsets + np.arange(len(texts.offsets))
    text_offsets -= np.searchsorted(np.flatnonzero(is_extra_space), text_offsets)
    data = data[~is_extra_space]
    word_offsets = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
    return RaggedArray(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return the zero-padded window of ``width`` (at most 8) bytes at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        (1 << 8 * width) - 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each non-empty ``data[start:end]``."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(data), GOLDEN_RATIO_64)) * (data + np.uint16(1)),
        out=prefix_sums[1:],
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(data), _GOLDEN_RATIO_64_INVERSE))[starts]
    )
