"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from moodline.llm import queries, simhash
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, data_folder, recorded_stages, collect_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table

LONG_TEXT = generate_text("long", 3000)


def to_signed_int64(value: int) -> int:
    return int(np.uint64(value).view(np.int64))


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_fingerprints_match_bitwise_majority_of_shingle_hashes(spark, shingle_words):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "a b c d " * 9, LONG_TEXT]
    fingerprints_df = simhash.fingerprints(
        documents(spark, enumerate(texts)), shingle_words
    )
    assert_rows(
        fingerprints_df,
        enumerate(
            to_signed_int64(plain.simhash(text, shingle_words)) for text in texts
        ),
    )


@pytest.mark.parametrize(("max_distance", "passes"), [(0, 1), (1, 1), (3, 1), (4, 3)])
def test_links_match_brute_force_connected_components(spark, max_distance, passes):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    for _ in range(400):
        bits = rng.sample(rng.choice([range(64), range(54, 64)]), rng.randint(1, 6))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints_df = create_local_df(
        spark,
        [(to_signed_int64(value),) for value in fingerprints],
        "fingerprint bigint",
    )
    links = collect_rows(
        simhash.fingerprint_links(fingerprints_df, max_distance, passes)
    )
    assert len(links) == len(set(links))

    component_ids = [fingerprints.index(value) for value in fingerprints]
    for src, dst in ((src % 2**64, dst % 2**64) for src, dst in links):
        assert 0 < (src ^ dst).bit_count() <= max_distance
        low, high = sorted(
            component_ids[fingerprints.index(node)] for node in (src, dst)
        )
        component_ids = [low if root == high else root for root in component_ids]
    assert component_ids == plain.groups(fingerprints, max_distance)


def test_shuffles_fingerprints_instead_of_variants(spark):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(2000)]
    pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(64), 4)))
        for value in fingerprints
    ]
    rows = [(to_signed_int64(value),) for pair in pairs for value in pair]
    with recorded_stages(spark) as stages:
        links_df = simhash.fingerprint_links(
            create_local_df(spark, rows, "fingerprint bigint")
        )
    assert_rows(
        links_df,
        [(to_signed_int64(max(pair)), to_signed_int64(min(pair))) for pair in pairs],
    )
    # Shuffling all 2,081 variants would write about 20 kB per fingerprint.
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 1000 * len(rows)


def test_chunking_skewed_cell_preserves_links(monkeypatch):
    ball, chunk_sizes = simhash._HammingBall(4), []
    partitioner = simhash._VariantPartitioner(ball, passes=1, buckets=1024)
    original_meet = ball.meet
    # Two identical bit blocks cancel out, so all these fingerprints map to cell 0.
    data = np.array([block << 10 | block for block in range(1024)], np.uint64).view(
        np.uint8
    )
    unchunked_links = sorted(zip(*partitioner.meet(0, data, share=0), strict=True))

    monkeypatch.setattr(simhash, "_VARIANTS_PER_BUCKET", 20_000)
    monkeypatch.setattr(
        ball,
        "meet",
        lambda records: chunk_sizes.append(len(records)) or original_meet(records),
    )
    assert (
        unchunked_links
        and sorted(zip(*partitioner.meet(0, data, share=0), strict=True))
        == unchunked_links
    )
    assert len(chunk_sizes) > 5 and max(chunk_sizes) < 21_000


def make_edge_case_rows() -> list[tuple]:
    near_duplicates = [(20 + i, f"{LONG_TEXT} tail{i}") for i in range(5)]
    exact_duplicates = [
        (100 + i, "the same words in a third of all rows") for i in range(300)
    ]
    null_id_rows = [
        (None, LONG_TEXT),
        (None, "alone, and without an id"),
        (None, "alone, and without an id"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *near_duplicates,
        *exact_duplicates,
        *null_id_rows,
        near_duplicates[0],
        (100, "its id is taken"),
    ]


@pytest.mark.parametrize("passes", [1, simhash.N_PASSES])
def test_edge_case_rows_get_min_id_of_connected_component(spark, passes):
    rows = make_edge_case_rows()
    fingerprints = [plain.simhash(text) for _, text in rows]
    expected = [
        (doc_id, to_signed_int64(value), rows[root][0])
        for (doc_id, _), value, root in zip(
            rows, fingerprints, plain.groups(fingerprints), strict=True
        )
    ]
    assert_rows(
        simhash.near_duplicate_groups(documents(spark, rows), passes=passes), expected
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs, passes=1)
    roots = set(plain.groups([plain.simhash(text) for _, text in rows]))
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), [rows[root] for root in roots])


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, []), passes=1).isEmpty()


def test_query_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    docs = sorted(table(folder, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [plain.simhash(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{value:016x}", docs[root]["doc_id"])
        for doc, value, root in zip(
            docs, fingerprints, plain.groups(fingerprints), strict=True
        )
    ]
    assert_rows(queries.simhash_groups(spark, folder), expected)
