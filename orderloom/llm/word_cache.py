"""A per-task cache that avoids tokenizing the same word repeatedly."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    RaggedArray,
    is_any_of,
    is_ascii_letter,
    is_space,
    ragged,
)

MAX_CACHE_BYTES = 64 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Texts are split before the last character of a whitespace run, and between an ASCII letter and
    one of ``.,;:!?``. This is exact for tokenizers that also split there and encode pieces independently:
    those with the GPT-2 pattern, and those that drop whitespace and split off punctuation.
    Every call scans the whole cache, so a batch should contain about as many words as the cache does.
    """

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        split_offsets = _find_split_offsets(texts)
        dict_encoded = (
            RaggedArray(texts.values, split_offsets).to_binary().dictionary_encode()
        )
        ids, word_offsets = ragged(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return RaggedArray(
            ids, word_offsets[np.searchsorted(split_offsets, texts.offsets)]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        batch_idx = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        cache_misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))

        strings = (
            word.decode(errors="replace")
            for word in cache_misses.to_numpy(zero_copy_only=False)
        )
        encoded = [
            pa.array(self._encode_words(list(words)), self._ids.type)
            for words in batched(strings, 2048)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays([self._ids, *encoded])
        token_ids = self._ids.take(cache_idx)
        # Evict the newest entries, since the words seen first are most likely to be frequent.
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return token_ids


def _find_split_offsets(texts: RaggedArray) -> np.ndarray:
    before = texts.values[:-1]
    after = texts.values[1:]
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[: len(before)] = (
        is_space(before)
        & (after > ord(" "))
        & ~is_any_of(after, _WHITESPACE_LEAD_BYTES)
    )
    is_boundary[1 : len(after) + 1] |= is_ascii_letter(before) & is_any_of(
        after, b".,;:!?"
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
