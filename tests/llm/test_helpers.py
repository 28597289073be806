"""Tests for batching, block shuffles, skewed joins and connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, collect_set, count, spark_partition_id
from xxhash import xxh64_intdigest

from moodline.llm import arrays, blocks, frames, words
from moodline.llm.batches import map_texts, rebatch_by_size
from moodline.llm.components import connected_components
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


def test_splits_words_on_ascii_whitespace_only():
    texts = ["skipped", *(text or "" for text in EDGE_CASE_TEXTS)]
    tokens, offsets = words.split_words(pa.array(texts)[1:])
    assert arrays.to_list_array(tokens, offsets).to_pylist() == [
        split_words(text) for text in texts[1:]
    ]


def test_normalization_keeps_only_letters_marks_and_digits():
    normalized = words.fold(pa.array(["Don’t, É1!", "", "\ufeffİ\u0301"]))
    assert normalized.to_pylist() == ["don t  é1 ", "", " i\u0301"]


def test_hashes_match_xxhash_across_input_lengths():
    data = random.Random(0).randbytes(300)
    values = [data[size : 2 * size] for size in range(150)]
    expected = [xxh64_intdigest(value, 42) for value in values]
    assert words.hash_words(pa.array(values), 42).tolist() == expected
    assert words.hash_words(pa.array([], pa.string())).tolist() == []


def test_empty_lists_sum_to_zero():
    offsets = arrays.lengths_to_offsets([0, 2, 0, 1, 0])
    assert arrays.list_sums(np.array([1, 2, 4]), offsets).tolist() == [0, 3, 0, 4, 0]


def test_full_cache_recomputes_uncached_words():
    cache_misses = []

    def compute_lengths(uncached_words: pa.Array) -> pa.Array:
        cache_misses.extend(uncached_words.to_pylist())
        return pc.utf8_length(uncached_words)

    cache = words.WordCache(compute_lengths, capacity=2)
    for _ in range(2):
        results, indices = cache(pa.array(["a", "bb", "a", "ccc"]))
        assert results.take(indices).to_pylist() == [1, 2, 1, 3]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_rebatches_by_byte_size_without_losing_rows():
    texts = ["x" * size for size in (10, 5000, 0, 0, 300, 300, 300, 300, 1)]
    input_batches = pa.table({"text": texts}).to_batches(max_chunksize=4)
    output_batches = [
        batch["text"].to_pylist() for batch in rebatch_by_size(input_batches, 700)
    ]
    assert output_batches == [texts[:2], texts[2:6], texts[6:]]


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # These bytes are deliberately invalid UTF-8.
    df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    result_df = map_texts(df, lambda texts: [texts], "copy string", "text", ["doc_id"])
    assert_rows(result_df, [(1, "a\ufffdb")])


def test_pack_blocks_groups_records_by_bucket():
    dtype = np.dtype([("value", "u8"), ("note", "u2")])
    records = blocks.to_records(dtype, np.arange(5), np.arange(5))
    bucket_ids, packed = blocks.pack_blocks(
        records, np.array([70_000, 2, 70_000, 0, 2])
    )
    contents = [
        np.frombuffer(block, dtype)["value"].tolist() for block in packed.to_pylist()
    ]
    assert dict(zip(bucket_ids, contents, strict=True)) == {
        0: [3],
        2: [1, 4],
        70_000: [0, 2],
    }


def test_buckets_are_shuffled_once_and_partitioned_evenly(spark):
    n_buckets = blocks.bucket_count(spark, amount=170, per_bucket=10)
    blocks_df = spark.range(5 * n_buckets).selectExpr(
        f"int(id % {n_buckets}) AS bucket", "X'0102' AS block"
    )
    sizes_df = blocks.reduce_buckets(
        blocks_df, lambda _, data: [np.array([len(data)])], "size bigint"
    )
    assert (
        sizes_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    partitions_df = sizes_df.select("size", spark_partition_id())
    assert_rows(partitions_df, [(10, partition_id) for partition_id in range(8)] * 3)


def test_stored_dataframes_are_written_to_checkpoint_dir(spark):
    file_path, *_ = frames.stored(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_skewed_groups_are_spread_across_all_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(5, 8005).withColumn("group", col("id") % 2)
    result_df = frames.with_group_minimum(df, "group", "id", "first")
    stats_df = result_df.groupBy(spark_partition_id()).agg(
        count("*"), collect_set("first")
    )
    assert all(
        size < 1500 and sorted(min_ids) == [5, 6]
        for _, size, min_ids in stats_df.collect()
    )


def test_components_handle_long_chains_self_loops_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:], strict=False), (100, 101), (101, 100), (200, 200)]
    roots_df = connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    assert_rows(roots_df, [*((node, -20) for node in range(-19, 20)), (101, 100)])
