"""Shared DataFrame helpers for materialization, row keys and skew-resistant joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from moodline.sources.folders import make_temp_path

N_SALTS = 4096
MAX_BROADCAST_KEYS = 1_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, where it survives executor loss.

    The shuffle files are not needed after the write, so Spark is configured to remove them
    immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    folder = make_temp_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def has_unique_ids(df: DataFrame, id_col: str) -> bool:
    """Return whether ``id_col`` holds unique, non-null integers. Only that column is read."""
    if not isinstance(df.select(id_col).schema[0].dataType, IntegralType):
        return False
    return df.agg(count("*") == count_distinct(id_col)).first()[0]


def row_key(id_col: str, text_col: str, unique_ids: bool) -> Column:
    """Return a 64-bit key for joining results back to their input rows.

    Unique integer ids are used directly. If ids are null, duplicated or not integers, the key is a
    hash of id and text, so that only rows with the same id and text share a key.
    """
    if unique_ids:
        return col(id_col).cast("bigint")
    return xxhash64(isnull(id_col), id_col, isnull(text_col), text_col)


def anti_join_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the single-column DataFrame ``excluded_keys``.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling ``df``.
    """
    keys = stored(excluded_keys.toDF("unwanted_key").distinct(), "unwanted-keys")
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return df.join(keys, key == keys["unwanted_key"], "left_anti")


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per ``key_col`` as ``output_col``, handling skewed keys.

    The minimum is pre-aggregated, then joined back on the key and a salt derived from the value.
    It is replicated only for the salts that occur, so the overhead for small groups is negligible.
    """
    salted = df.withColumn("salt", _salt(value_col))
    minima = salted.groupBy(key_col).agg(
        F.min(value_col).alias(output_col), collect_set("salt").alias("salts")
    )
    replicated = minima.select(key_col, output_col, explode("salts").alias("salt"))
    return salted.join(replicated, [key_col, "salt"]).drop("salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key_col: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting by ``salt_by`` to spread hot keys."""
    salted = df.withColumn("salt", _salt(salt_by))
    replicated = salted.select(key_col, "salt").distinct().join(lookup_df, key_col)
    return salted.join(replicated, [key_col, "salt"], "left").drop("salt")


def _salt(column: str) -> Column:
    return pmod(xxhash64(column), lit(N_SALTS))
