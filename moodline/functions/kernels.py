"""NumPy and Arrow kernels that run inside tasks, on one bounded batch of rows at a time.

This module is pickled by value, so executors need NumPy, pandas and Arrow but not this package.
It must therefore import nothing else from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cosines are ranked at this precision, so that parallel vectors tie despite floating-point noise.
_COSINE_DECIMALS = 13
_NEIGHBOURS_SCHEMA = pa.schema(
    {"word": pa.string(), "neighbour": pa.string(), "similarity": pa.float64()}
)

BAGS_SCHEMA = "labels binary, lengths binary, owners binary, columns binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), dim)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def mean_vectors(
    tokens: pa.Array,
    vocabulary: pd.Index,
    embeddings: np.ndarray,
    joined_vectors: pa.Array | None = None,
) -> pa.Array:
    """Return each row's known-token count and mean embedding, treating unknown tokens as zero.

    ``embeddings`` has one row per dimension and one column per vocabulary word. Summing one
    dimension at a time keeps memory proportional to the token count, regardless of vector size.
    ``joined_vectors`` holds, per row, the vectors of additional known tokens not in ``vocabulary``.
    """
    lengths, row_indices, token_ids = _lookup_known_tokens(tokens, vocabulary)
    sums = _sum_by_group(row_indices, embeddings, token_ids, len(tokens))
    n_known = np.bincount(row_indices, minlength=len(tokens)).astype(np.int32)
    if joined_vectors is not None:
        counts = pc.list_value_length(joined_vectors).fill_null(0).to_numpy()
        vectors = to_matrix(pc.list_flatten(joined_vectors), len(embeddings))
        sums[:, counts > 0] += np.add.reduceat(
            vectors, (counts.cumsum() - counts)[counts > 0]
        ).T
        n_known += counts
    means = to_lists((sums / np.maximum(lengths, 1)).T)
    return pa.StructArray.from_arrays([n_known, means], ["n_known", "features"])


def _lookup_known_tokens(
    tokens: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, ...]:
    """Return the list lengths, plus the row index and vocabulary index of each known token."""
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
    encoded = pc.list_flatten(tokens).dictionary_encode()
    distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    token_ids = vocabulary.get_indexer(distinct_tokens)[encoded.indices.to_numpy()]
    row_indices = np.repeat(np.arange(len(tokens)), lengths)
    return lengths, row_indices[token_ids >= 0], token_ids[token_ids >= 0]


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, col_indices: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the matrix columns at ``col_indices`` by group, returning one column per group."""
    sums = np.empty((len(matrix), n_groups))
    for i, row in enumerate(matrix):
        sums[i] = np.bincount(group_ids, row[col_indices], n_groups)
    return sums


def pack_bags(batch: pa.RecordBatch, vocabulary: pd.Index) -> pa.RecordBatch:
    """Serialise a batch's ``label`` and ``pieces`` columns into one ``BAGS_SCHEMA`` row."""
    arrays = batch["label"].to_numpy(), *_lookup_known_tokens(
        batch["pieces"], vocabulary
    )
    packed = [[array.astype(np.int32).tobytes()] for array in arrays]
    return pa.record_batch(packed, ["labels", "lengths", "owners", "columns"])


def _unpack_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [
                np.frombuffer(cell.as_buffer(), np.int32).astype(np.intp)
                for cell in row
            ]


def bag_moments(
    batches: Iterator[pa.RecordBatch], embeddings: np.ndarray
) -> np.ndarray:
    """Sum the outer products of the bags' mean embeddings, each with a constant 1 appended."""
    moments = np.zeros((len(embeddings) + 1, len(embeddings) + 1))
    for _, lengths, row_indices, token_ids in _unpack_bags(batches):
        means = _sum_by_group(
            row_indices, embeddings, token_ids, len(lengths)
        ) / np.maximum(lengths, 1)
        features = np.vstack([means, np.ones(len(lengths))])
        moments += features @ features.T
    return moments


def bag_loss(
    batches: Iterator[pa.RecordBatch], embeddings: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return total log loss, then its gradient. ``model`` holds per-class weights and intercept."""
    word_scores = np.einsum("kd,dw->kw", model[:, :-1], embeddings)
    loss = 0.0
    word_errors = np.zeros_like(word_scores)
    class_errors = np.zeros(len(model))
    for labels, lengths, row_indices, token_ids in _unpack_bags(batches):
        target_indices = (labels, np.arange(len(labels)))
        lengths = np.maximum(lengths, 1)
        scores = (
            _sum_by_group(row_indices, word_scores, token_ids, len(labels)) / lengths
            + model[:, -1:]
        )
        scores -= np.logaddexp.reduce(scores)
        loss -= scores[target_indices].sum()
        errors = np.exp(scores)
        errors[target_indices] -= 1
        class_errors += errors.sum(axis=1)
        word_errors += _sum_by_group(
            token_ids, errors / lengths, row_indices, embeddings.shape[1]
        )
    gradient = np.einsum("kw,dw->kd", word_errors, embeddings)
    return np.append(loss, np.column_stack([gradient, class_errors]))


def nearest_neighbours_in_block(
    words: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return each word's top ``k`` cosine neighbours, excluding itself; break ties by token."""
    if not len(words) or not len(candidates):
        return _NEIGHBOURS_SCHEMA.empty_table()
    candidates = candidates.sort_by("token")
    cosines = _unit_vectors(words) @ _unit_vectors(candidates).T
    cosines.round(_COSINE_DECIMALS, out=cosines)
    self_indices = (
        pc.index_in(words["token"], candidates["token"]).fill_null(-1).to_numpy()
    )
    cosines[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf

    # On ties, argmax picks the token that sorts first. A few scans are far cheaper than a sort.
    rows, tables_by_rank = np.arange(len(words)), []
    for _ in range(k):
        best = cosines.argmax(axis=1)
        columns = [words["token"], candidates["token"].take(best), cosines[rows, best]]
        tables_by_rank.append(
            pa.table(columns, schema=_NEIGHBOURS_SCHEMA).filter(
                cosines[rows, best] > -np.inf
            )
        )
        cosines[rows, best] = -np.inf
    return pa.concat_tables(tables_by_rank)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    matrix = to_matrix(table["embedding"], len(table["embedding"][0]))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def frequent_item_summary(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Compute a Misra-Gries summary of one partition's word lists (Agarwal et al. 2012).

    Yields at most ``capacity`` (``word``, ``n``) rows, each undercounting by at most
    1 / (capacity + 1) of the total word count, plus a row with a null word holding that total.
    """
    schema = pa.schema({"word": pa.string(), "n": pa.int64()})
    counters, n_words = schema.empty_table(), 0
    for batch in batches:
        words = pc.list_flatten(batch.column(0))
        n_words += len(words)
        batch_counts = pa.table(words.value_counts().flatten(), schema=schema)
        merged = pa.concat_tables([counters, batch_counts]).group_by(
            "word", use_threads=False
        )
        merged = merged.aggregate([("n", "sum")])
        counts = merged["n_sum"].to_numpy()
        if len(counts) > capacity:
            counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        counters = pa.table([merged["word"], counts], schema=schema).filter(counts > 0)
    yield from counters.to_batches()
    yield pa.record_batch([[None], [n_words]], schema=schema)
