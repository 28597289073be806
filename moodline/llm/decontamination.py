"""Detect benchmark contamination in training texts using spaced seeds (Ma et al. 2002).

A text *overlaps* a benchmark item if 16 consecutive words of each match in at least 13 positions.
An item of 8 to 15 words must appear in full, with the same proportion of substitutions allowed.
Words are lowercased runs of letters and digits, so matching ignores case and punctuation.

A seed is the hash of the words selected by the ones in a mask. For any allowed placement of
substitutions, one of the two masks avoids them all, so every overlap shares a seed with its item.
Texts and items are joined on their seeds, and the words around each hit are then compared. A Bloom
filter of the item seeds limits the shuffle to the regions around candidate hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    bit_or,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from moodline.functions.arrays import expand_struct_once
from moodline.llm.arrays import to_list_array, mix64, lengths_to_offsets, concat_ranges
from moodline.llm.batches import Columns, map_texts, map_text_batches
from moodline.llm.frames import has_unique_ids, row_key, stored, anti_join_keys
from moodline.llm.words import fold, hash_words, split_words

SEED_MASKS = ("110111", "11001011")
SPAN_WORDS = 16
MAX_SUBSTITUTIONS = 3
MIN_ITEM_WORDS = 8
MAX_BROADCAST_SEEDS = 1_000_000

_HASHED_SCHEMA = "words array<bigint>, seeds array<struct<seed: bigint, at: int>>"
_N_SALTS = 32
_FILTER_CELLS_PER_SEED = 4
_MAX_FILTER_CELLS = 1 << 22
_FILTER_PROBES = 6
_SEED_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return each aligned span in which a text overlaps a benchmark item (``item_id``, ``text``).

    The output columns are the id, ``item_id``, ``start`` and ``end`` (0-based word positions in the
    text, end exclusive), ``item_start`` and ``n_matched``. Items with identical words are
    deduplicated, keeping the smallest id. Null texts never match, nor do items shorter than
    ``MIN_ITEM_WORDS``, which could occur in any text by chance. Rows with the same id and text are
    reported once.
    """
    key = row_key(id_col, text_col, has_unique_ids(docs, id_col))
    overlaps = _find_overlaps_by_key(
        docs, key, text_col, benchmark, max_broadcast_seeds
    )
    ids = docs.select(key, id_col).toDF("key", "id").distinct()
    return ids.join(overlaps, "key").drop("key").withColumnRenamed("id", id_col)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``contaminated`` flag, ``n_items`` and ``n_matched`` word count.

    The counts aggregate the row's overlaps (see ``find_overlaps``). Ids may be null or duplicated,
    and other columns are ignored. An empty benchmark flags no rows; empty input returns no rows.
    """
    key = row_key(id_col, text_col, has_unique_ids(docs, id_col))
    overlaps = _find_overlaps_by_key(
        docs, key, text_col, benchmark, MAX_BROADCAST_SEEDS
    )
    totals = overlaps.groupBy("key").agg(
        count_distinct(struct("item_id")).alias("items"),
        F.sum("n_matched").alias("words"),
    )
    doc_totals = docs.select(key, id_col).toDF("key", "id").join(totals, "key", "left")
    return doc_totals.select(
        col("id").alias(id_col),
        isnotnull("items").alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        coalesce("words", lit(0)).alias("n_matched"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, preserving all columns."""
    key = row_key(id_col, text_col, has_unique_ids(docs, id_col))
    overlaps = _find_overlaps_by_key(
        docs, key, text_col, benchmark, MAX_BROADCAST_SEEDS
    )
    return anti_join_keys(docs, key, overlaps.select("key"))


def _find_overlaps_by_key(
    docs: DataFrame,
    key: Column,
    text_col: str,
    benchmark: DataFrame,
    max_broadcast_seeds: int,
) -> DataFrame:
    hashed_items = map_texts(
        benchmark, _hash_items, _HASHED_SCHEMA, "text", ["item_id"]
    )
    items = stored(
        hashed_items.filter(size("words") >= MIN_ITEM_WORDS)
        .groupBy(col("words").alias("item_words"), "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("item_words")),
        "benchmark-items",
    )
    item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
        "at", "item_at"
    )
    n_seeds = item_seeds.count()
    join = partial(_join_benchmark, broadcast=n_seeds <= max_broadcast_seeds)

    find_regions = partial(
        _find_candidate_regions, cells=_build_bloom_filter(item_seeds, n_seeds)
    )
    schema = f"key bigint, offset int, {_HASHED_SCHEMA}"
    regions = map_text_batches(docs, find_regions, schema, text_col, key)
    regions = stored(
        regions.withColumn("region", struct("key", "offset")), "seed-regions"
    )
    hits = join(regions.select("region", inline("seeds")), item_seeds, "seed")
    alignments = hits.select(
        "region", "item", (col("at") - col("item_at")).alias("shift")
    )
    candidates = join(alignments.distinct(), items.drop("seeds"), "item")
    return _verify_candidates(
        candidates.join(regions.select("region", "words").distinct(), "region")
    )


def _join_benchmark(
    rows: DataFrame, side: DataFrame, on: str, broadcast: bool
) -> DataFrame:
    """Join a benchmark table, broadcasting or salting to avoid skew from often-quoted items."""
    if broadcast:
        return rows.join(F.broadcast(side), on)
    salted = rows.withColumn("salt", pmod(F.hash("region"), lit(_N_SALTS)))
    replicated = side.withColumn("salt", explode(sequence(lit(0), lit(_N_SALTS - 1))))
    return salted.join(replicated, [on, "salt"]).drop("salt")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Align each item with its region and keep the span that meets the match density threshold."""
    window_size = least(size("item_words"), lit(SPAN_WORDS))
    min_matches = (
        window_size - floor(window_size * MAX_SUBSTITUTIONS / SPAN_WORDS)
    ).cast("int")
    shift, matches = col("shift"), col("matches")

    def position_if_matched(word: Column, position: Column) -> Column:
        return when(word == get("words", position + shift), position + shift)

    def index_if_dense(position: Column, index: Column) -> Column:
        return when(
            get(matches, index + min_matches - 1) - position < window_size, index
        )

    first = array_min("dense")
    last = array_max("dense") + min_matches - 1
    overlap = struct(
        (col("region.offset") + matches[first]).alias("start"),
        (col("region.offset") + matches[last] + 1).alias("end"),
        (matches[first] - shift).alias("item_start"),
        (last - first + 1).alias("n_matched"),
    )
    return (
        candidates.withColumn(
            "matches", array_compact(transform("item_words", position_if_matched))
        )
        .withColumn("dense", transform(matches, index_if_dense))
        .select("region.key", "item_id", expand_struct_once(overlap))
        .filter(isnotnull("n_matched"))
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MB, with all bits of a seed in one 64-bit cell."""
    n_cells = min(
        1 << (n_seeds * _FILTER_CELLS_PER_SEED).bit_length(), _MAX_FILTER_CELLS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {6 * probe} & 63))"
        for probe in range(_FILTER_PROBES)
    )
    cell_index = shiftright("seed", 6 * _FILTER_PROBES).bitwiseAND(n_cells - 1)
    nonzero_cells = seeds.groupBy(cell_index).agg(bit_or(expr(bitmask_sql))).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the filter."""
    bits = cells[seeds >> 6 * _FILTER_PROBES & len(cells) - 1]
    candidates = np.flatnonzero(bits)
    for probe in range(_FILTER_PROBES):
        candidates = candidates[
            bits[candidates] >> (seeds[candidates] >> 6 * probe & 63) & 1 == 1
        ]
    return candidates


def _split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(fold(texts))
    return hash_words(words), offsets


def _extract_seeds(
    words: np.ndarray, offsets: np.ndarray, cells: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the seeds of all masks in text order, with their positions and text indices.

    If ``cells`` is given, only seeds that pass that Bloom filter are returned.
    """
    mask_results = []
    for mask_index, mask in enumerate(SEED_MASKS):
        hashes = np.full(max(len(words) - len(mask) + 1, 0), mask_index, np.uint64)
        for i in (i for i, digit in enumerate(mask) if digit == "1"):
            hashes = hashes * _SEED_HASH_BASE + words[i : i + len(hashes)]
        seeds = mix64(hashes).view(np.int64)
        positions = (
            np.arange(len(seeds))
            if cells is None
            else _probe_bloom_filter(seeds, cells)
        )
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + len(mask) <= offsets[text_indices + 1]
        mask_results.append(
            (seeds[positions[in_bounds]], positions[in_bounds], text_indices[in_bounds])
        )
    seeds, positions, text_indices = map(
        np.concatenate, zip(*mask_results, strict=True)
    )
    order = np.argsort(positions, kind="stable")
    return seeds[order], positions[order], text_indices[order]


def _seed_lists(
    seeds: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays([seeds, positions], ["seed", "at"]), offsets
    )


def _hash_items(texts: pa.Array) -> Columns:
    words, offsets = _split_and_hash_words(texts)
    seeds, positions, text_indices = _extract_seeds(words, offsets)
    seed_lists = _seed_lists(
        seeds, positions - offsets[text_indices], np.searchsorted(positions, offsets)
    )
    return [to_list_array(words.view(np.int64), offsets), seed_lists]


def _find_candidate_regions(
    batches: Iterator[Columns], cells: np.ndarray
) -> Iterator[Columns]:
    """Yield the text regions within ``SPAN_WORDS`` of a Bloom filter hit, with the hits' seeds."""
    for texts, keys in batches:
        words, offsets = _split_and_hash_words(texts)
        seeds, positions, text_indices = _extract_seeds(words, offsets, cells)
        starts = np.maximum(positions - SPAN_WORDS, offsets[text_indices])
        ends = np.minimum(positions + SPAN_WORDS, offsets[text_indices + 1])
        is_region_start = np.ones(len(positions), bool)
        is_region_start[1:] = starts[1:] >= ends[:-1]

        starts, lengths = (
            starts[is_region_start],
            ends[np.roll(is_region_start, -1)] - starts[is_region_start],
        )
        seed_offsets = np.append(np.flatnonzero(is_region_start), len(positions))
        yield [
            keys.take(text_indices[is_region_start]),
            starts - offsets[text_indices[is_region_start]],
            to_list_array(
                words[concat_ranges(starts, lengths)].view(np.int64),
                lengths_to_offsets(lengths),
            ),
            _seed_lists(
                seeds,
                positions - np.repeat(starts, np.diff(seed_offsets)),
                seed_offsets,
            ),
        ]
