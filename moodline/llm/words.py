"""Split batches of text into words and cache results per distinct word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodline.llm.arrays import lengths_to_offsets
from moodline.llm.hashing import xxh64

SPACE = 0x20


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of ``raw_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets of a string array without nulls."""
    utf32_bytes = str(raw_bytes(strings)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and each text's offset."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets.astype(np.int64)
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def fold(texts: pa.Array, categories: str = "LMN") -> pa.Array:
    """Lowercase texts and replace characters outside the given Unicode categories with spaces."""
    char_codes, offsets = code_points(texts)
    lookup = np.zeros(char_codes.max(initial=0) + 1, np.uint32)
    lookup[char_codes] = SPACE
    for code in np.flatnonzero(lookup):
        if unicodedata.category(chr(code))[0] in categories:
            lookup[code] = ord(chr(code).lower()[0])
    folded = str(lookup[char_codes], "utf-32-le")
    return pa.array(
        [folded[start:end] for start, end in pairwise(offsets.tolist())], pa.string()
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word. Different seeds give independent hashes."""
    data, offsets = raw_bytes(words)
    return xxh64(data, offsets[:-1], offsets[1:], seed)


class WordCache:
    """Cache a function's results for the first ``capacity`` distinct words of a task.

    Frequent words appear early, so the hit rate is high. Uncached words are computed once per batch.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = 300_000,
        max_bytes: int = 32 << 20,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a lookup table of results and each word's index into it."""
        n_cached = len(self._words)
        unique_words, indices = distinct(pa.concat_arrays([self._words, words]))
        results = pa.concat_arrays(
            [self._results, self._compute(unique_words[n_cached:])]
        )
        new_cache = unique_words[: self._capacity], results[: self._capacity]
        if sum(column.nbytes for column in new_cache) <= self._max_bytes:
            self._words, self._results = new_cache
        return results, indices[n_cached:]
