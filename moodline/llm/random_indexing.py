"""Random-indexing word vectors (Kanerva et al. 2000), pooled into one vector per document.

An *index vector* is a sparse vector derived from a hash. Each word vector has three unit-length
segments:

- context: the sum of the index vectors of the word's neighbours across the corpus;
- shape: the sum of index vectors for its length and its leading and trailing character classes;
- identity: its own index vector, used to measure repetition within a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.arrays import mix64, offsets_to_parent_indices, hash_to_slots
from moodline.llm.batches import Columns, map_text_batches
from moodline.llm.words import distinct, hash_words, raw_bytes, split_words

VECTOR_DIM = 32
CONTEXT_SLOTS = 1 << 15

_N_SEGMENTS = 3
_N_NON_ZEROS = 4
_MAX_SHAPE_LENGTH = 12
# Word shape features, each with its own index vector: length, first byte, last two bytes, last byte.
_SHAPE_FEATURE_MASKS = (0x7F000000, 0x00FF0000, 0x0000FFFF, 0x000000FF)
_WORDS_PER_STEP = 4096
N_MEANS = 2 * VECTOR_DIM
N_FEATURES = N_MEANS + 2 * _N_SEGMENTS + 1


def learn_word_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Learn context vectors by summing each word's contexts across the corpus.

    Words are hashed into ``CONTEXT_SLOTS`` slots, so the table is 4 MB for any vocabulary size.
    Each task pre-aggregates its own texts. The sums are integers, so they are order-independent.
    """
    dim_cols = [f"at_{i}" for i in range(VECTOR_DIM)]
    schema = ", ".join(f"{name} bigint" for name in ["slot", *dim_cols])
    partial_sums_df = map_text_batches(docs, _sum_contexts, schema, text_col)
    slots, *sums = (
        partial_sums_df.groupBy("slot").agg(*map(F.sum, dim_cols)).toArrow().columns
    )
    contexts = np.zeros((CONTEXT_SLOTS, VECTOR_DIM))
    contexts[slots.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return WordVectors(_l2_normalize(contexts).astype(np.float32))


@dataclass(frozen=True)
class WordVectors:
    """Learned context vectors, one per hash slot."""

    contexts: np.ndarray

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return the context, shape and identity vectors as an (n_words, 3, ``VECTOR_DIM``) array."""
        hashes = hash_words(words)
        vectors = np.empty((len(words), _N_SEGMENTS, VECTOR_DIM), np.float32)
        shapes, codes = distinct(pa.array(_word_shapes(words)))
        vectors[:, 0] = self.contexts.take(hash_to_slots(hashes, CONTEXT_SLOTS), axis=0)
        vectors[:, 1] = _shape_vectors(shapes.to_numpy()).take(codes, axis=0)
        vectors[:, 2] = _index_vectors(hashes) * _N_NON_ZEROS**-0.5
        return vectors

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all of each text's word vectors into ``N_FEATURES`` features (zeros if no words).

        The features are the mean context and shape vectors; for each segment, the norm of its mean
        and the mean cosine similarity of adjacent words; and the log word count.
        """
        words, offsets = split_words(texts)
        vocabulary, codes = distinct(words)
        embeddings = self.of_words(vocabulary)
        sums = np.zeros((len(texts), _N_SEGMENTS, VECTOR_DIM))
        similarity_sums = np.zeros((len(texts), _N_SEGMENTS))
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            for chunk_start in range(start, end, _WORDS_PER_STEP):
                vectors = embeddings.take(
                    codes[chunk_start : min(chunk_start + _WORDS_PER_STEP + 1, end)],
                    axis=0,
                )
                sums[row] += vectors[:_WORDS_PER_STEP].sum(axis=0)
                similarity_sums[row] += np.einsum(
                    "wpd,wpd->p", vectors[:-1], vectors[1:]
                )

        n_words = np.diff(offsets)[:, None]
        means = sums / np.maximum(n_words, 1)[:, None]
        segment_stats = [
            np.linalg.norm(means, axis=2),
            similarity_sums / np.maximum(n_words, 1),
        ]
        return np.hstack([means[:, 0], means[:, 1], *segment_stats, np.log1p(n_words)])


def _sum_contexts(batches: Iterator[Columns]) -> Iterator[Columns]:
    sums = np.zeros(CONTEXT_SLOTS * VECTOR_DIM, np.int64)
    for (texts,) in batches:
        words, offsets = split_words(texts)
        vocabulary, codes = distinct(words)
        hashes = hash_words(vocabulary)
        slot_offsets = hash_to_slots(hashes, CONTEXT_SLOTS) * VECTOR_DIM
        is_same_text = np.diff(offsets_to_parent_indices(offsets)) == 0
        left = codes[:-1][is_same_text]
        right = codes[1:][is_same_text]
        target_offsets = slot_offsets[np.r_[left, right]]
        neighbour_hashes = hashes[np.r_[right, left]]
        for positions, signs in _non_zero_entries(neighbour_hashes):
            np.add.at(sums, target_offsets + positions, signs)
    contexts = sums.reshape(CONTEXT_SLOTS, VECTOR_DIM)
    non_zero_slots = np.flatnonzero(contexts.any(axis=1))
    yield [non_zero_slots, *contexts[non_zero_slots].T.copy()]


def _non_zero_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and signs of the non-zero entries, one per quarter of an index vector."""
    block_size = VECTOR_DIM // _N_NON_ZEROS
    for i in range(_N_NON_ZEROS):
        hash_bits = hashes.view(np.int64) >> 8 * i
        yield i * block_size + (hash_bits >> 2 & block_size - 1), (hash_bits & 2) - 1


def _index_vectors(hashes: np.ndarray) -> np.ndarray:
    vectors = np.zeros(len(hashes) * VECTOR_DIM, np.float32)
    row_offsets = np.arange(len(hashes)) * VECTOR_DIM
    for positions, signs in _non_zero_entries(hashes):
        vectors[row_offsets + positions] = signs
    return vectors.reshape(-1, VECTOR_DIM)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Pack each word's length and the classes of its first and last two bytes into four bytes."""
    char_classes = np.arange(256)
    for first, last in ("09", "AZ", "az", "\x80\xff"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    data, offsets = raw_bytes(words)
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)
    first, second_last, last = (
        char_classes[data[indices]] for indices in (starts, ends - 2, ends - 1)
    )
    second_last *= lengths > 1
    return (
        np.minimum(lengths, _MAX_SHAPE_LENGTH) << 24
        | first << 16
        | second_last << 8
        | last
    )


def _shape_vectors(shapes: np.ndarray) -> np.ndarray:
    return _l2_normalize(
        sum(
            _index_vectors(mix64(shapes & mask | mask << 31))
            for mask in _SHAPE_FEATURE_MASKS
        )
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return (
        vectors
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))[:, None]
    )
