"""Test top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from moodline.llm import queries, top_k
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, data_folder, collect_rows
from tests.llm.corpora import run_reference_sql

SMALL_VECTORS = st.lists(st.integers(-2, 2), max_size=4)


def brute_force_top_k(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(map(math.prod, zip(query, v, strict=False)))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def build_vectors_df(spark, rows):
    vectors_df = create_local_df(
        spark, list(rows), "vec_id bigint, vector array<bigint>"
    )
    return vectors_df.withColumns(
        dict.fromkeys(["id", "score", "rank", "shard"], lit("clash"))
    )


@pytest.mark.parametrize("scale", [1, 2**23 + 1, 2**28 + 1])
@settings(max_examples=150)
@given(st.lists(SMALL_VECTORS, min_size=1, max_size=30), st.integers(1, 5))
def test_shard_search_is_exact_with_ties_and_large_values(scale, rows, k):
    vectors = {
        i: [value * scale + i % 2 for value in row] for i, row in enumerate(rows)
    }
    vector_array = pa.array(vectors.values(), pa.list_(pa.int64()))
    shard = pa.table({"id": list(vectors), "vector": vector_array})
    actual = set(collect_rows(top_k.search_shard(shard, shard, k)))
    assert {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, vectors, k)
    } <= actual


def test_search_stops_early_when_no_unseen_vector_can_qualify(monkeypatch):
    vectors = np.random.default_rng(0).integers(-9, 9, (2000, 8)).astype(float)
    vectors[[5, 700]] = 500
    rounds = list(top_k._read_sorted_lists(vectors))
    remaining_rounds = iter(rounds)
    monkeypatch.setattr(top_k, "_read_sorted_lists", lambda _: remaining_rounds)
    assert sorted(top_k._top_k_indices(np.ones((1, 8)), vectors, 2)[0]) == [5, 700]
    assert len(list(remaining_rounds)) >= len(rounds) - 2 > 0


def test_matches_brute_force_across_shards_and_blocks(spark):
    rng = random.Random(0)
    vectors = {
        i: rng.choices(range(-9, 10), k=6) if i % 3 else [9] * 6 for i in range(300)
    }
    query_vectors = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2}
    input_dfs = build_vectors_df(spark, query_vectors.items()), build_vectors_df(
        spark, vectors.items()
    )
    assert_rows(
        top_k.top_k(*input_dfs, values_per_shard=400),
        brute_force_top_k(query_vectors, vectors, 10),
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, -1]}
    duplicate_and_null_rows = [
        (1, [1, 2]),
        (2, [4]),
        (None, [9]),
        (5, None),
        (6, [None]),
    ]
    df = build_vectors_df(spark, [*valid_vectors.items(), *duplicate_and_null_rows])
    assert_rows(
        top_k.top_k(df, df), brute_force_top_k(valid_vectors, valid_vectors, 10)
    )
    assert (
        top_k.top_k(df.limit(0), df).isEmpty()
        and top_k.top_k(df, df.limit(0)).isEmpty()
    )


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_local_df(
        spark, list(enumerate(embeddings)), "no int, embedding array<float>"
    )
    expected = [(0, [512, -1]), (1, []), *((i, None) for i in range(2, 6))]
    assert_rows(df.select("no", top_k.quantize("embedding")), expected)


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.1")
    assert_rows(
        queries.nearest_embeddings(spark, folder),
        run_reference_sql(folder, "nearest_embeddings"),
    )
