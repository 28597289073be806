"""Exact nearest-neighbour search over word vectors by cosine similarity."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)

from moodline.functions.kernels import nearest_neighbours_in_block

DEFAULT_NUM_NEIGHBOURS = 10
BLOCK_ROWS = 2048

_MAX_TASKS_PER_CORE = 8


def _replicate_to_blocks(
    vectors: DataFrame, hash_axis: str, replica_axis: str, n_blocks: dict[str, int]
) -> DataFrame:
    """Assign each vector to one block on ``hash_axis`` and replicate it along ``replica_axis``."""
    return vectors.select(
        "token",
        "embedding",
        pmod(F.hash("token"), lit(n_blocks[hash_axis])),
        explode(sequence(lit(0), lit(n_blocks[replica_axis] - 1))),
    ).toDF("token", "embedding", hash_axis, replica_axis)


def find_nearest_words(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` most similar ``candidates`` for each query word, excluding the word itself.

    Ties are broken by name. Both inputs need a ``token`` and a non-zero ``embedding``. Similarities
    are computed by block matrix multiplication, in blocks of about ``block_rows`` squared. Each
    block emits only its top ``k`` per word, so the full cross join is never materialised and
    neither side has to fit in memory.
    """
    n_blocks = {
        axis: max(1, math.ceil(df.count() / block_rows))
        for axis, df in (("row", queries), ("column", candidates))
    }
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_blocks["row"] * n_blocks["column"], _MAX_TASKS_PER_CORE * n_cores)
    query_blocks, candidate_blocks = (
        _replicate_to_blocks(df, hash_axis, replica_axis, n_blocks)
        .repartition(n_tasks, *n_blocks)
        .groupBy(*n_blocks)
        for df, hash_axis, replica_axis in (
            (queries, "row", "column"),
            (candidates, "column", "row"),
        )
    )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return nearest_neighbours_in_block(query_block, candidate_block, k)

    block_top_k = query_blocks.cogroup(candidate_blocks).applyInArrow(
        search_block, "word string, neighbour string, similarity double"
    )
    rank_window = Window.partitionBy("word").orderBy(desc("similarity"), "neighbour")
    ranked = block_top_k.withColumn("rank_no", row_number().over(rank_window))
    return ranked.filter(col("rank_no") <= k)


def find_sentiment_neighbours(
    vectors: DataFrame, lexicon: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find the nearest neighbours of lexicon words with non-zero vectors, with both valences."""
    nonzero_vectors = vectors.filter(exists("embedding", lambda value: value != 0))
    queries = nonzero_vectors.join(
        lexicon.select(col("word").alias("token")), "token", "left_semi"
    )
    neighbour_valences = lexicon.select(
        col("word").alias("neighbour"), col("valence").alias("neighbour_valence")
    )
    return (
        find_nearest_words(queries, nonzero_vectors, k)
        .join(lexicon, "word")
        .join(neighbour_valences, "neighbour", "left")
        .select(
            "word", "rank_no", "valence", "neighbour", "similarity", "neighbour_valence"
        )
    )
