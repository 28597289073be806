"""Exact top-k by integer inner product, with the no-random-access algorithm (Fagin et al. 2003).

Candidates are partitioned into shards and queries into blocks, both of bounded size, and each
(shard, block) pair is searched in one task. The task builds one list of candidates per dimension,
sorted by value, and scans it from both ends, where values affect the score most. The unread range
gives lower and upper bounds on each candidate's score. A query terminates once no other candidate's
upper bound exceeds the lower bounds of its current top k. Only the top k are then scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from moodline.llm.arrays import concat_ranges

SCALE = 1024
VALUES_PER_SHARD = 1 << 19

_BOUNDS_PER_STEP = 1 << 18
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int = SCALE) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if any is null, NaN or infinite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, id and ``score``.

    Both inputs need an integer id and an integer vector. A candidate with the query's own id is
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped,
    and rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and empty input returns no rows. Arithmetic is exact, and a score
    that overflows 64 bits raises an error.
    """
    queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    shape_aggs = F.count("*"), F.max(size("vector"))
    shapes = [df.agg(*shape_aggs).first() for df in (queries, candidates)]
    rows_per_partition = max(
        values_per_shard // max(width or 1 for _, width in shapes), 1
    )
    n_blocks, n_shards = (
        max(math.ceil(count / rows_per_partition), 1) for count, _ in shapes
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k)

    blocks = _shard_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    shards = _shard_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    matches_df = blocks.cogroup(shards).applyInArrow(
        search, "query_id bigint, id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        col(id_col).cast("bigint"), col(vector_col).cast("array<bigint>")
    )
    return typed_df.toDF("id", "vector").dropna().filter(~exists("vector", isnull))


def _shard_and_replicate(
    df: DataFrame, shard_col: str, n_shards: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Deduplicate and hash-partition by id, then replicate each row ``n_replicas`` times."""
    df = df.groupBy("id").agg(F.min("vector").alias("vector"))
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
    return df.select(
        "*",
        pmod(F.hash("id"), lit(n_shards)).alias(shard_col),
        replica_id.alias(replica_col),
    )


def search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Find a shard's top ``k`` candidates (plus at most one extra) for each query in a block."""
    if not len(block) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    queries, vectors = _exact_matrices(block["vector"], shard["vector"])
    # Fetch one extra candidate because a query may match itself.
    top_indices = _top_k_indices(queries, vectors, min(k + 1, len(shard)))
    scores = np.column_stack(
        [(queries * vectors[indices]).sum(axis=1) for indices in top_indices.T]
    )

    query_ids = np.repeat(block["id"].to_numpy(), top_indices.shape[1])
    ids = shard["id"].to_numpy()[top_indices.ravel()]
    matches = pa.table(
        [query_ids, ids, scores.ravel().astype(np.int64)], schema=_RESULT_SCHEMA
    )
    return matches.filter(query_ids != ids)


def _exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded, equal-width matrices in the fastest dtype that keeps all bounds exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(column_lengths.max()) for column_lengths in lengths)
    matrices = []
    for column, sizes in zip(columns, lengths, strict=True):
        matrix = np.zeros((len(sizes), width), np.int64)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        matrix[rows, concat_ranges(0, sizes)] = pc.list_flatten(column).to_numpy()
        matrices.append(matrix)
    max_abs_values = [
        np.abs(matrix.astype(float)).max(initial=1) for matrix in matrices
    ]
    max_bound = 8 * width * len(matrices[1]) * math.prod(max_abs_values)
    dtype = (
        np.float64 if max_bound < 2**53 else np.int64 if max_bound < 2**63 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _top_k_indices(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each query's top ``k`` vectors. Ties go to the lower index."""
    n_vectors = len(vectors)
    top_indices = np.tile(np.arange(k), (len(queries), 1))
    is_pending = np.full(len(queries), k < n_vectors)
    # Bounds are scaled by the row count so the tie-breaker cannot outweigh a score difference.
    tie_breaker = np.arange(n_vectors)[::-1].astype(vectors.dtype)
    for midpoints, radii in _read_sorted_lists(vectors):
        pending = np.flatnonzero(is_pending)
        if not len(pending):
            break
        for batch in np.array_split(
            pending, math.ceil(len(pending) * n_vectors / _BOUNDS_PER_STEP)
        ):
            weights = queries[batch] * n_vectors
            estimates = weights @ midpoints.T + tie_breaker
            margins = np.abs(weights) @ radii.T
            lower = estimates - margins
            upper = estimates + margins
            batch_top = np.argpartition(lower, -k, axis=1)[:, -k:]
            threshold = np.take_along_axis(lower, batch_top[:, :1], axis=1)
            top_indices[batch], is_pending[batch] = (
                batch_top,
                (upper >= threshold).sum(axis=1) > k,
            )
    return top_indices


def _read_sorted_lists(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the sorted lists, yielding the midpoint and radius of each value's range, both doubled.

    Values already read are exact. Unread values are bounded by the two cursors of their list.
    Each round reads two thirds of the remaining values, until the lists are exhausted.
    """
    sort_order = np.argsort(vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, sort_order, axis=0)
    known_values = np.zeros_like(vectors)
    seen = np.zeros(vectors.shape, bool)
    low, high = 0, len(vectors)
    while low < high:
        depth = math.ceil((high - low) / 3)
        for chunk in (slice(low, low + depth), slice(high - depth, high)):
            np.put_along_axis(
                known_values, sort_order[chunk], sorted_values[chunk], axis=0
            )
            np.put_along_axis(seen, sort_order[chunk], True, axis=0)
        low, high = low + depth, high - depth
        lower_bound = sorted_values[low - 1]
        upper_bound = sorted_values[high]
        yield np.where(seen, 2 * known_values, lower_bound + upper_bound), np.where(
            seen, 0, upper_bound - lower_bound
        )
