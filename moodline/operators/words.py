"""Helpers for word counts and skew-aware joins to lookup tables of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from moodline.sources.folders import checkpoint

ROWS_PER_SALT = 5_000_000
STREAM_SALTS = 16

_WORD_HASH_BUCKETS = 1 << 20
_BINS_PER_DOUBLING = 8


def explode_words(rows: DataFrame, words_col: str, *keep_cols: str) -> DataFrame:
    """Explode the array ``words_col`` into rows of ``keep_cols``, ``word`` and ``is_first``.

    ``is_first`` is true once per distinct word in an array, so a single aggregation can count both
    occurrences and the rows containing them, without shuffling by row.
    """
    is_first = ~col("word").eqNullSafe(get("ordered", col("at") - 1))
    # With a non-outer explode, Catalyst adds a size filter that recomputes the column.
    return (
        rows.select(*keep_cols, sort_array(words_col).alias("ordered"))
        .select("*", posexplode_outer("ordered").alias("at", "word"))
        .filter(col("at").isNotNull())
        .select(*keep_cols, "word", is_first.alias("is_first"))
    )


def filter_top_by_weight(rows: DataFrame, weight: Column, max_rows: int) -> DataFrame:
    """Keep rows at or above a positive weight threshold chosen to leave at most ``max_rows``.

    The threshold comes from a log-scale histogram of the weights, which avoids sorting the rows.
    """
    weight_bin = floor(log2(weight) * _BINS_PER_DOUBLING)
    min_bin, remaining = math.inf, max_rows
    for bin_no, n_rows in sorted(
        rows.groupBy(weight_bin).count().collect(), reverse=True
    ):
        if n_rows > remaining:
            break
        min_bin, remaining = bin_no, remaining - n_rows
    return rows.filter(weight_bin >= min_bin)


def join_words(
    rows: DataFrame,
    table: DataFrame,
    how: str,
    table_is_small: bool,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``word`` (inner or left), handling skew in the join key.

    If ``table_is_small``, the table is broadcast. Otherwise the join is salted. Words are first
    counted in a fixed number of hash buckets, which bounds the size of the broadcast counts. Each
    bucket gets one salt per ``rows_per_salt`` rows, so only entries in hot buckets are replicated.
    The salt is derived from the input partition ID, which is stable across task retries. A stream
    cannot be counted in advance, so all its words get ``STREAM_SALTS`` salts.
    """
    if table_is_small:
        return rows.join(broadcast(table), "word", how)
    if rows.isStreaming:
        salted_rows = rows.withColumn("_salt", spark_partition_id() % STREAM_SALTS)
        replicated_table = table.withColumn(
            "_salt", explode(lit(list(range(STREAM_SALTS))))
        )
        return salted_rows.join(replicated_table, ["word", "_salt"], how).drop("_salt")
    bucket = pmod(xxhash64("word"), lit(_WORD_HASH_BUCKETS))
    required_salts = ceil(count("*") / rows_per_salt).alias("_n_salts")
    hot_buckets = checkpoint(
        rows.groupBy(bucket.alias("_slot")).agg(required_salts).filter("_n_salts > 1")
    )
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_n_salts = df.withColumn("_slot", bucket).join(
            broadcast(hot_buckets), "_slot", "left"
        )
        return with_n_salts.withColumn("_salt", salt).drop("_slot", "_n_salts")

    salted_rows = add_salt(rows, spark_partition_id() % n_salts)
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, ["word", "_salt"], how).drop("_salt")


def aggregate_matches(
    rows: DataFrame,
    words_col: str,
    table: DataFrame,
    aggregates: list[Column],
    table_is_small: bool,
) -> DataFrame:
    """Join each row's ``words_col`` array to ``table`` and add aggregates over the matches.

    Use this for tables too large to inline. The aggregates see one row per word occurrence, with
    nulls for unmatched words, and one row of nulls for an empty array. The original columns are
    attached only to a row's first word, so a long text is shuffled once.
    """
    # Checkpoint to keep the generated IDs stable; a retried task could otherwise assign new ones.
    with_ids = checkpoint(
        rows.select(
            monotonically_increasing_id().alias("_id"), struct("*").alias("_row")
        )
    )
    exploded = with_ids.select(
        "*", posexplode_outer(f"_row.{words_col}").alias("_at", "word")
    )
    is_first_word = coalesce("_at", lit(0)) == 0
    exploded = exploded.withColumn("_row", when(is_first_word, col("_row")))
    aggregated = (
        join_words(exploded, table, "left", table_is_small)
        .groupBy("_id")
        .agg(first("_row", ignorenulls=True).alias("_row"), *aggregates)
    )
    return aggregated.select("_row.*", *aggregated.columns[2:])
