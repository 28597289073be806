"""Tests for salted joins between words and a lookup table that is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from moodline.operators.words import join_words
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def words(spark):
    """Return 900 rows in 12 partitions. A third share a hot key, and one has a null key."""
    word_col = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 1 THEN 'word' || id % 100 END"
    )
    return spark.range(0, 900, 1, 12).withColumn("word", word_col)


@pytest.fixture
def table(spark):
    entries = [("hot", 3), ("word7", -2), ("unspoken", 1)]
    return create_local_df(spark, entries, "word string, valence int")


@pytest.fixture
def shuffled_joins(spark):
    """Prevent Spark from broadcasting the small test tables or coalescing their partitions."""
    conf_overrides = {
        COALESCE_PARTITIONS_KEY: "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(words, table, how):
    salted_df = join_words(words, table, how, table_is_small=False, rows_per_salt=25)
    unsalted_df = words.join(table, "word", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, unsalted_df)


@pytest.mark.usefixtures("shuffled_joins")
def test_salting_distributes_only_hot_keys_across_partitions(words, table):
    joined_df = join_words(
        words, table, "inner", table_is_small=False, rows_per_salt=25
    )
    word_partitions = joined_df.select("word", spark_partition_id()).collect()
    hot_key_partitions = [
        partition_id for word, partition_id in word_partitions if word == "hot"
    ]
    assert (
        max(map(hot_key_partitions.count, set(hot_key_partitions)))
        <= len(hot_key_partitions) / 2
    )
    assert (
        len({partition_id for word, partition_id in word_partitions if word == "word7"})
        == 1
    )
