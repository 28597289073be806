"""Remove duplicate passages using Rabin-Karp rolling hashes over all word windows.

Each window has two hashes: one selects its bucket, and a second, 64-bit hash is counted within
that bucket. Bucket size is bounded, so the collision probability per window stays below 2^-42
regardless of corpus size.

Windows are deduplicated within each batch before the shuffle. This prevents skew: even a passage
found in a third of all documents contributes only one record per window per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from moodline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    duplicate_indices,
    run_start_mask,
    hash_to_slots,
)
from moodline.llm.batches import Columns, map_text_batches, passthrough_columns
from moodline.llm.blocks import (
    BLOCKS_SCHEMA,
    bucket_count,
    pack_blocks,
    to_records,
    reduce_buckets,
)
from moodline.llm.frames import has_unique_ids, row_key, stored
from moodline.llm.words import (
    distinct,
    from_bytes,
    hash_words,
    is_whitespace,
    raw_bytes,
    split_words,
)

WINDOW_WORDS = 35
N_PASSES = 2

_WINDOW_DTYPE = np.dtype([("hash", "u8"), ("key", "i8"), ("start", "i4")])
_SPAN_DTYPE = np.dtype([("key", "i8"), ("start", "i4"), ("end", "i4")])
# Base of the polynomial hash. Must be odd to be invertible modulo 2^64.
_HASH_BASE = 0xD6E8FEB86659FD93
_TEXT_BYTES_PER_BUCKET = 4 << 20
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    passes: int = N_PASSES,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per
    input row: the ``keep`` columns (default: the id), ``n_words``, ``n_removed``, the merged
    removed ``spans`` (0-based word positions, end exclusive) and ``kept_text``. Each span is
    removed with its trailing whitespace, plus its leading whitespace if it ends the text. The rest
    of the text is unchanged.

    All occurrences are removed, so no copy of a duplicated text is retained. Null texts are treated
    as empty, and texts shorter than a window are unchanged. Ids may be null or duplicated. Output
    columns replace ``keep`` columns of the same name. Empty input returns no rows.

    Windows are shuffled in ``passes`` equally sized passes, each of which rescans the texts. The
    cluster needs 20 bytes of scratch disk per word, divided by ``passes``.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    keep = passthrough_columns([id_col] if keep is None else keep, result_schema.names)
    keep_aliases = [f"carried_{i}" for i in range(len(keep))]
    join_key = row_key(id_col, text_col, has_unique_ids(docs, id_col))
    keyed_df = docs.select(join_key, text_col, *keep).toDF("key", "text", *keep_aliases)

    joined_df = keyed_df.join(
        find_repeated_spans(keyed_df, window_words, passes), "key", "left"
    )
    schema = StructType(docs.select(*keep).schema.fields + result_schema.fields)
    return map_text_batches(
        joined_df,
        _remove_spans,
        schema,
        "text",
        coalesce("spans", array()),
        *keep_aliases,
    )


def find_repeated_spans(
    df: DataFrame, window_words: int, passes: int = N_PASSES
) -> DataFrame:
    """Return the sorted duplicate ``spans`` in ``text`` for each ``key`` that has any."""
    text_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = bucket_count(
        df.sparkSession, text_bytes / passes, _TEXT_BYTES_PER_BUCKET
    )
    shuffle = _WindowShuffle(window_words, passes, n_buckets)
    # Batches must be deterministic, or a retried task would deduplicate different windows map-side.
    df = df.select("key", "text").sortWithinPartitions("key")

    def run_pass(share: int) -> DataFrame:
        window_blocks = map_text_batches(
            df, partial(shuffle.emit, share=share), BLOCKS_SCHEMA, "text", "key"
        )
        span_blocks = reduce_buckets(window_blocks, shuffle.count, BLOCKS_SCHEMA)
        return stored(
            reduce_buckets(
                span_blocks, _reduce_spans, "key bigint, start int, end int"
            ),
            "spans",
        )

    return _merge_spans_across_passes(
        reduce(DataFrame.union, map(run_pass, range(passes)))
    )


def _merge_spans_across_passes(spans: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent spans that different passes found for each key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(window_spec))
        .groupBy("key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def rolling_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the sum of ``values[start + i] * BASE ** i`` over each window, modulo 2^64."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


@dataclass(frozen=True)
class _WindowShuffle:
    """Map and reduce steps of the window hash shuffle."""

    width: int
    passes: int
    buckets: int

    def emit(self, batches: Iterator[Columns], share: int) -> Iterator[Columns]:
        """Yield window blocks for pass ``share``. Negative buckets hold spans resolved map-side."""
        for texts, keys in batches:
            windows, bucket_ids = self._hash(texts, keys.to_numpy(), share)
            duplicates = duplicate_indices(windows["hash"].copy())
            span_bucket_ids, span_blocks = self._spans_by_row(windows.take(duplicates))
            yield [~span_bucket_ids, span_blocks]

            emit_mask = np.ones(len(windows), bool)
            emit_mask[duplicates] = run_start_mask(windows["hash"][duplicates])
            yield pack_blocks(windows.compress(emit_mask), bucket_ids[emit_mask])

    def count(self, bucket: int, data: np.ndarray) -> Columns:
        """Find windows with duplicate hashes in a bucket and rebucket their spans by row key."""
        if bucket < 0:
            resolved_spans = _merge_spans(data.view(_SPAN_DTYPE))
            return pack_blocks(resolved_spans, np.full(len(resolved_spans), ~bucket))
        windows = data.view(_WINDOW_DTYPE)
        return self._spans_by_row(
            windows.take(duplicate_indices(windows["hash"].copy()))
        )

    def _hash(
        self, texts: pa.Array, keys: np.ndarray, share: int
    ) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts)
        vocabulary, codes = distinct(words)
        routing_hashes, counting_hashes = (
            hash_words(vocabulary, seed) for seed in (1, 2)
        )
        n_windows = np.maximum(np.diff(offsets) - self.width + 1, 0)
        starts = concat_ranges(offsets[:-1], n_windows)

        bucket_hashes = rolling_hashes(routing_hashes[codes], starts, self.width)
        bucket_ids = (
            hash_to_slots(bucket_hashes, self.passes * self.buckets)
            - share * self.buckets
        )
        in_pass = np.flatnonzero((bucket_ids >= 0) & (bucket_ids < self.buckets))
        starts = starts[in_pass]
        rows = np.repeat(np.arange(len(keys)), n_windows)[in_pass]
        hashes = rolling_hashes(counting_hashes[codes], starts, self.width)
        return (
            to_records(_WINDOW_DTYPE, hashes, keys[rows], starts - offsets[rows]),
            bucket_ids[in_pass],
        )

    def _spans_by_row(self, windows: np.ndarray) -> Columns:
        starts = windows["start"]
        spans = _merge_spans(
            to_records(_SPAN_DTYPE, windows["key"], starts, starts + self.width)
        )
        return pack_blocks(spans, hash_to_slots(mix64(spans["key"]), self.buckets))


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans for each key."""
    keys, rows = np.unique(spans["key"], return_inverse=True)
    # Pack the row index into the upper 32 bits so spans from different rows never overlap.
    starts, ends = (np.sort(rows << 32 | spans[field]) for field in ("start", "end"))
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return to_records(
        _SPAN_DTYPE, keys[starts >> 32], starts.astype(np.int32), ends.astype(np.int32)
    )


def _reduce_spans(_bucket: int, data: np.ndarray) -> Columns:
    spans = _merge_spans(data.view(_SPAN_DTYPE))
    return [spans[field].copy() for field in _SPAN_DTYPE.names]


def _word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of every word in a batch of texts."""
    is_word_byte = ~is_whitespace(data)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~mid_word[:-1]),
        np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1,
    )


def _remove_spans(batches: Iterator[Columns]) -> Iterator[Columns]:
    for texts, spans, *passthrough in batches:
        data, offsets = raw_bytes(texts)
        word_starts, word_ends = _word_boundaries(data, offsets)
        first_word = np.searchsorted(word_starts, offsets)
        rows = pc.list_parent_indices(spans).to_numpy()
        span_starts, span_ends = (
            field.to_numpy() + first_word[rows] for field in spans.flatten().flatten()
        )

        at_end = span_ends == first_word[rows + 1]
        previous_end = np.where(
            span_starts == first_word[rows], offsets[rows], word_ends[span_starts - 1]
        )
        byte_starts = np.where(at_end, previous_end, word_starts[span_starts])
        byte_ends = np.where(at_end, offsets[rows + 1], word_starts[span_ends - at_end])
        segment_lengths = np.diff(
            np.c_[byte_starts, byte_ends].ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)

        removed_bytes, n_removed = (
            np.bincount(rows, lengths, len(texts)).astype(np.int64)
            for lengths in (byte_ends - byte_starts, span_ends - span_starts)
        )
        kept_texts = from_bytes(
            data[keep_mask], offsets - lengths_to_offsets(removed_bytes), pa.string()
        )
        yield [*passthrough, np.diff(first_word), n_removed, spans, kept_texts]
