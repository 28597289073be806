"""Near-duplicate detection with SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance 2r if and only if some value is within r bits of both.
Each distinct fingerprint therefore emits all its variants within half the radius, and fingerprints
that share a variant are linked. Variants are partitioned into cells, which are the shuffle key: a
fingerprint is replicated once to each cell containing any of its variants and is expanded there.

Fingerprints are deduplicated first. The number of source fingerprints per variant is then bounded
by the Hamming ball size (2,081 at a radius of 4), so no number of duplicates creates a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct

from moodline.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    duplicate_indices,
    run_start_mask,
    hash_to_slots,
)
from moodline.llm.batches import Columns, map_texts
from moodline.llm.blocks import (
    BLOCKS_SCHEMA,
    bucket_count,
    pack_blocks,
    to_records,
    reduce_buckets,
)
from moodline.llm.components import connected_components
from moodline.llm.frames import (
    has_unique_ids,
    row_key,
    salted_lookup,
    stored,
    with_group_minimum,
    anti_join_keys,
)
from moodline.llm.hashing import xxh64
from moodline.llm.words import raw_bytes, split_words

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
N_PASSES = 4

_SHINGLE_SEED = 42
_FINGERPRINT_BITS = 64
_MAX_SUPPORTED_DISTANCE = 6
# A variant and the index of the flip mask that recovers its source fingerprint.
_VARIANT_DTYPE = np.dtype([("variant", "u8"), ("flip", "u2")])
# Fibonacci hashing multiplier (2^64 / golden ratio): spreads out values that differ in few bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VARIANTS_PER_STEP = 1 << 15
_VARIANTS_PER_BUCKET = 1 << 19
_REPLICAS_PER_BATCH = 1 << 18
_REPLICAS_PER_TASK = 1 << 22


def fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the 64-bit SimHash ``fingerprint`` of its full text.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle. A text that is null or has no words gets fingerprint 0.
    """
    hash_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(docs, hash_batch, "fingerprint bigint", text_col, keep)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    passes: int = N_PASSES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Texts that are
    null or have no words are linked like any others. Duplicate rows are preserved. The minimum
    ignores null ids, so ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    components_df = _with_component_roots(
        fingerprints(texts_df, shingle_words, keep=["id"]), max_distance, passes
    )
    labelled_df = with_group_minimum(components_df, "root", "id", "component_id")
    return labelled_df.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    passes: int = N_PASSES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, ordering nulls last. Ties are broken by a hash of the
    text, and rows with the same id and text are deduplicated.
    """
    unique_ids = has_unique_ids(docs, id_col)
    key = row_key(id_col, text_col, unique_ids)
    sort_cols = isnull(id_col).alias("absent"), col(id_col).alias("own")
    sort_key = struct(*sort_cols, key.alias("key"))
    texts_df = docs.select(sort_key.alias("id"), col(text_col).alias("text"))
    components_df = _with_component_roots(
        fingerprints(texts_df, shingle_words, keep=["id"]), max_distance, passes
    )
    labelled_df = with_group_minimum(components_df, "root", "id", "smallest")
    deduped_df = anti_join_keys(
        docs, key, labelled_df.filter("id.key != smallest.key").select("id.key")
    )
    return deduped_df if unique_ids else deduped_df.dropDuplicates([id_col, text_col])


def fingerprint_links(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, passes: int = N_PASSES
) -> DataFrame:
    """Return distinct (``fingerprint``, ``partner``) pairs within ``max_distance`` bits.

    The result is a subset of all such pairs with the same connected components. Cells are split
    evenly across ``passes`` sequential shuffles. At a radius of 4, the cluster needs scratch disk
    for 79 replicas per fingerprint with a million distinct fingerprints, or 254 with a billion,
    divided by ``passes``.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    spark = fingerprints_df.sparkSession
    ball = _HammingBall(max_distance)
    distinct_df = stored(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    rows_per_pass = distinct_df.count() / passes
    buckets = bucket_count(spark, rows_per_pass * len(ball.flips), _VARIANTS_PER_BUCKET)
    partitioner = _VariantPartitioner(ball, passes, buckets)
    repartitioned_df = distinct_df.repartition(
        max(1, math.ceil(rows_per_pass * len(partitioner.moves) / _REPLICAS_PER_TASK))
    )

    def find_links_for_pass(share: int) -> DataFrame:
        blocks_df = repartitioned_df.mapInArrow(
            partial(partitioner.emit, share=share), BLOCKS_SCHEMA
        )
        reducer = partial(partitioner.meet, share=share)
        links_df = reduce_buckets(
            blocks_df, reducer, "fingerprint bigint, partner bigint"
        )
        return stored(links_df, "fingerprint-links")

    return reduce(DataFrame.union, map(find_links_for_pass, range(passes)))


def _with_component_roots(
    fingerprints_df: DataFrame, max_distance: int, passes: int
) -> DataFrame:
    """Add the connected component ``root`` to each (``id``, ``fingerprint``) row."""
    fingerprints_df = stored(fingerprints_df, "fingerprints")
    roots_df = connected_components(
        fingerprint_links(fingerprints_df, max_distance, passes)
    )
    joined_df = salted_lookup(
        fingerprints_df, roots_df.toDF("fingerprint", "root"), "fingerprint", "id"
    )
    return stored(
        joined_df.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words, offsets = split_words(pc.ascii_lower(texts))
    text_bytes, _ = raw_bytes(
        pc.binary_join(to_list_array(words, offsets[[0, -1]]), " ")
    )
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    hashes = xxh64(
        text_bytes, word_starts[starts], word_starts[ends] - 1, _SHINGLE_SEED
    ).view(np.int64)

    simhashes = np.zeros(len(texts), np.int64)
    shingle_offsets = lengths_to_offsets(n_shingles)
    for bit in range(_FINGERPRINT_BITS):
        bit_counts = list_sums(hashes >> bit & 1, shingle_offsets)
        simhashes |= (2 * bit_counts > n_shingles).astype(np.int64) << bit
    return [simhashes]


class _HammingBall:
    """The bit flip masks that generate a fingerprint's variants.

    An even distance 2r uses all masks of up to r bits. An odd distance 2r + 1 uses up to r + 1
    bits, and a collision counts only if one source fingerprint is within r bits of the variant.
    """

    def __init__(self, max_distance: int) -> None:
        self.max_distance = max_distance
        sizes = range(math.ceil(max_distance / 2) + 1)
        bit_sets = (
            bits
            for size in sizes
            for bits in combinations(range(_FINGERPRINT_BITS), size)
        )
        self.flips = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )

    def meet(self, records: np.ndarray) -> Columns:
        """Link each variant's source fingerprints to its hub, the smallest source within r bits.

        A pair collides on many variants but is emitted only at its midpoint. If that variant has a
        smaller hub, both endpoints are near that hub and, by induction, connected to it.
        """
        collisions = records.take(duplicate_indices(records["variant"].copy()))
        variants = collisions["variant"]
        flips = self.flips[collisions["flip"]]
        sources = variants ^ flips
        is_group_start = run_start_mask(variants)

        is_hub_candidate = np.bitwise_count(flips) <= self.max_distance // 2
        starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        hubs = np.minimum.reduceat(
            np.where(is_hub_candidate, sources, ~np.uint64(0)), starts
        )[group_ids]
        has_hub = np.logical_or.reduceat(is_hub_candidate, starts)[group_ids]

        distances = np.bitwise_count(sources ^ hubs)
        is_match = has_hub & (distances > 0) & (distances <= self.max_distance)
        should_emit = is_match & (variants == self._midpoints(sources, hubs))
        return [sources[should_emit].view(np.int64), hubs[should_emit].view(np.int64)]

    def _midpoints(self, sources: np.ndarray, hubs: np.ndarray) -> np.ndarray:
        """Flip each source's lowest bits that differ from its hub, up to the ball's radius."""
        diff_bits = sources ^ hubs
        for _ in range(math.ceil(self.max_distance / 2)):
            diff_bits &= diff_bits - np.uint64(1)
        return hubs ^ diff_bits


class _VariantPartitioner:
    """Partitions variants into cells so that one fingerprint is shuffled instead of many variants.

    A value's cell is the XOR of its ``width``-bit chunks. Flipping a bit of the value flips one bit
    of its cell, so a ball's flips produce few distinct cell deltas (``moves``): at a radius of 4, a
    ball spans 56 of a thousand cells or 211 of a million. Each cell is one bucket of one pass.
    """

    def __init__(self, ball: _HammingBall, passes: int, buckets: int) -> None:
        self.ball, self.passes = ball, passes
        self.width = max(1, math.ceil(math.log2(passes * buckets)))
        cell_deltas = self._cells_of(ball.flips)
        self.moves, self.n_flips = np.unique(cell_deltas, return_counts=True)
        self.flips_by_move, self.offsets = np.argsort(cell_deltas), lengths_to_offsets(
            self.n_flips
        )

    def emit(
        self, batches: Iterator[pa.RecordBatch], share: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield blocks replicating each fingerprint to the cells its ball spans in pass ``share``."""
        chunk_size = max(1, _REPLICAS_PER_BATCH // len(self.moves))
        for batch in batches:
            simhashes = batch.column(0).to_numpy().view(np.uint64)
            for batch_slice in _split_into_chunks(simhashes, self.passes * chunk_size):
                chunk_results = [
                    self._copies(chunk, share)
                    for chunk in _split_into_chunks(batch_slice, chunk_size)
                ]
                replicas, buckets = map(
                    np.concatenate, zip(*chunk_results, strict=True)
                )
                yield pa.record_batch(
                    pack_blocks(replicas, buckets), names=["bucket", "block"]
                )

    def meet(self, bucket: int, data: np.ndarray, share: int) -> Columns:
        """Return the links for all variants in one cell, given the fingerprints shuffled to it.

        A large near-duplicate group skews a few cells. Their variants are processed in several
        splits to keep memory usage at the level of a typical bucket.
        """
        simhashes = data.view(np.uint64)
        cell = bucket * self.passes + share
        n_variants = int(self.n_flips[self._moves_to(cell, simhashes)].sum())
        chunks = _split_into_chunks(
            simhashes, max(1, _VARIANTS_PER_STEP * len(simhashes) // n_variants)
        )
        n_splits = math.ceil(n_variants / _VARIANTS_PER_BUCKET)
        links = []
        for split in range(n_splits):
            records = np.concatenate(
                [self._variants(chunk, cell, split, n_splits) for chunk in chunks]
            )
            links.append(self.ball.meet(records))
        return [np.concatenate(endpoints) for endpoints in zip(*links, strict=True)]

    def _cells_of(self, values: np.ndarray) -> np.ndarray:
        bit_chunks = (
            values >> shift for shift in range(0, _FINGERPRINT_BITS, self.width)
        )
        return (
            reduce(np.bitwise_xor, bit_chunks) & np.uint64(2**self.width - 1)
        ).view(np.int64)

    def _moves_to(self, cell: int, simhashes: np.ndarray) -> np.ndarray:
        """Return the index in ``moves`` of the delta from each fingerprint's cell to ``cell``."""
        return np.searchsorted(self.moves, self._cells_of(simhashes) ^ cell)

    def _copies(
        self, simhashes: np.ndarray, share: int
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (self._cells_of(simhashes)[:, None] ^ self.moves).ravel()
        selected = np.flatnonzero(cells % self.passes == share)
        return simhashes[selected // len(self.moves)], cells[selected] // self.passes

    def _variants(
        self, simhashes: np.ndarray, cell: int, split: int, n_splits: int
    ) -> np.ndarray:
        move_indices = self._moves_to(cell, simhashes)
        flip_indices = self.flips_by_move[
            concat_ranges(self.offsets[move_indices], self.n_flips[move_indices])
        ]
        variants = (
            np.repeat(simhashes, self.n_flips[move_indices])
            ^ self.ball.flips[flip_indices]
        )
        selected = np.flatnonzero(
            hash_to_slots(variants * _HASH_MULTIPLIER, n_splits) == split
        )
        return to_records(_VARIANT_DTYPE, variants[selected], flip_indices[selected])


def _split_into_chunks(simhashes: np.ndarray, size: int) -> list[np.ndarray]:
    return [simhashes[start : start + size] for start in range(0, len(simhashes), size)]
