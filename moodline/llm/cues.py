"""Select *cues*: words and stems that are significantly overrepresented in toxic texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    length,
    log,
    try_divide,
    when,
)

from moodline.llm.arrays import offsets_to_parent_indices, run_start_mask
from moodline.llm.batches import Columns, map_text_batches
from moodline.llm.frames import stored
from moodline.llm.words import distinct, fold, split_words

# Terms and training windows are collected to the driver, so word length must be bounded.
MAX_TRAINING_WORD_LENGTH = 64

_MAX_CUES = 4096
_SIGNIFICANCE_LEVEL = 0.02
_MAX_COMMON_WORDS = 8192
_MIN_COMMON_TEXTS = 5
_STEM_LENGTH = 5


def select_vocabulary(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the cues and common words of a labelled sample, with a toxicity score for each.

    The score is the log-likelihood ratio for cues and 0 for other words. Cues are selected in two
    passes, the second over the texts that contain no cue from the first. This finds insults in
    underrepresented languages, which are too rare to be significant in the full sample.
    """
    counts = _term_counts(sample, without=[])
    is_common = col("uses") - col("toxic_uses") >= _MIN_COMMON_TEXTS
    common_words = counts.filter(is_common & ~col("term").endswith("*")).orderBy(
        desc("uses"), "term"
    )
    cues = _select_cues(counts)
    cues |= _select_cues(_term_counts(sample, without=list(cues)))
    scores = {row.term: 0.0 for row in common_words.take(_MAX_COMMON_WORDS)} | cues
    return pa.array(list(scores), pa.string()), np.array(list(scores.values()))


def _term_counts(sample: DataFrame, without: list[str]) -> DataFrame:
    """Count the ``uses``, ``toxic_uses`` and ``toxic_texts`` of each word and stem (``term``).

    Each word form counts as one use per text. Texts containing a term in ``without`` are skipped.
    """
    count_cols = "uses", "toxic_uses", "toxic_texts"
    schema = ", ".join(["term string", *(f"{name} bigint" for name in count_cols)])
    count_terms = partial(_count_term_occurrences, pa.array(without, pa.string()))
    counts = map_text_batches(sample, count_terms, schema, "text", "label")
    counts = counts.filter(length("term") <= MAX_TRAINING_WORD_LENGTH).groupBy("term")
    return stored(
        counts.agg(*(F.sum(name).alias(name) for name in count_cols)), "term-counts"
    )


def _select_cues(counts: DataFrame) -> dict[str, float]:
    """Return the terms used mostly in toxic texts, with their log-likelihood ratios.

    The threshold is corrected for the number of terms tested, to keep false positives rare.
    """
    uses = col("uses")
    toxic_uses = col("toxic_uses")
    is_recurring = col("toxic_texts") > 1
    n_tested, toxic_rate = counts.agg(
        count_if(is_recurring), F.sum(toxic_uses) / F.sum(uses)
    ).first()
    expected_toxic = uses * (toxic_rate or 0.0)
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(0)
        for observed, expected in (
            (toxic_uses, expected_toxic),
            (uses - toxic_uses, uses - expected_toxic),
        )
    )
    candidates = counts.filter(
        is_recurring & (toxic_uses > greatest(expected_toxic, uses / 2))
    )
    cues = candidates.select("term", log_likelihood_ratio.alias("evidence"))
    cues = cues.filter(col("evidence") > math.log((n_tested + 1) / _SIGNIFICANCE_LEVEL))
    return dict(cues.orderBy(desc("evidence"), "term").take(_MAX_CUES))


def stem_words(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "*", ""
    )


def _count_term_occurrences(
    without: pa.Array, batches: Iterator[Columns]
) -> Iterator[Columns]:
    for texts, labels in batches:
        words, offsets = split_words(fold(texts))
        unique_words, codes = distinct(words)
        text_indices, codes = _distinct_pairs(offsets_to_parent_indices(offsets), codes)
        stems, stem_codes = distinct(stem_words(unique_words))
        terms = pa.concat_arrays([unique_words, stems])
        text_indices = np.tile(text_indices, 2)
        codes = np.r_[codes, len(unique_words) + stem_codes[codes]]

        is_excluded_term = pc.is_in(terms, without).to_numpy(zero_copy_only=False)
        keep_mask = ~np.isin(text_indices, text_indices[is_excluded_term[codes]])
        is_toxic = keep_mask & (labels.to_numpy()[text_indices] == 1)
        code_subsets = (
            codes[keep_mask],
            codes[is_toxic],
            _distinct_pairs(text_indices[is_toxic], codes[is_toxic])[1],
        )
        counts = [np.bincount(subset, minlength=len(terms)) for subset in code_subsets]
        yield [column.take(np.flatnonzero(counts[0])) for column in (terms, *counts)]


def _distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | codes)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
