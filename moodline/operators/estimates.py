"""Approximate aggregations with known error, for cases where exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from moodline.functions import text
from moodline.functions.draws import SEED, uniform
from moodline.functions.kernels import frequent_item_summary
from moodline.functions.labels import LINE_LABELS, line_label
from moodline.operators.dialogue import filter_complete_lines
from moodline.operators.scoring import LexiconScorer
from moodline.sources.folders import checkpoint

PERCENTILES = (5, 25, 50, 75, 95)


def speaker_score_quantiles(
    dialogue: DataFrame,
    scorer: LexiconScorer,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate line score percentiles per speaker, with relative rank error <= 1 / ``accuracy``."""
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = (
        scorer.score_lines(dialogue)
        .filter(col("n_hits") > 0)
        .groupBy("raw_char")
        .agg(
            count("*").alias("n_lines"),
            percentile_approx("score", probabilities, accuracy).alias("score"),
        )
        .withColumn("pct", lit(list(percentiles)))
    )
    exploded = quantiles.select(
        "raw_char", "n_lines", inline(arrays_zip("pct", "score"))
    )
    return exploded.select("raw_char", "pct", "n_lines", "score")


def speaker_vocabulary_sizes(
    dialogue: DataFrame, scorer: LexiconScorer, log_registers: int = 13
) -> DataFrame:
    """Estimate each speaker's distinct token and lexicon word counts with HyperLogLog.

    The default has a standard error near 1%. These sketches stay sparse and nearly exact for the
    many low-cardinality speakers; ``approx_count_distinct`` would allocate a full array for each.
    """

    def estimate_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, log_registers))

    word = col("word")
    return (
        scorer.token_valences(dialogue)
        .groupBy("raw_char")
        .agg(
            count("*").alias("n_tokens"),
            estimate_distinct(word).alias("n_words"),
            estimate_distinct(when(col("valence").isNotNull(), word)).alias(
                "n_sentiment_words"
            ),
        )
    )


def find_frequent_words(
    dialogue: DataFrame, scorer: LexiconScorer, share: float = 0.001
) -> DataFrame:
    """Find tokens with a relative frequency of at least ``share``, with their valence if any.

    Each task emits a fixed-size summary, so the long tail of rare words is never shuffled.
    Frequencies may be underestimated by up to ``share / 4``, and words within that margin below
    the threshold may also be returned.
    """
    max_error = share / 4
    summarise = partial(frequent_item_summary, capacity=math.ceil(1 / max_error))
    counts = checkpoint(
        filter_complete_lines(dialogue)
        .select(text.tokens("spoken_words", scorer.stop_words).alias("tokens"))
        .mapInArrow(summarise, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n_occurrences"))
    )
    n_tokens = counts.filter(col("word").isNull()).select("n_occurrences").scalar()
    is_frequent = col("n_occurrences") >= n_tokens * (share - max_error)
    return scorer.join(counts.filter(col("word").isNotNull() & is_frequent), "left")


def estimate_label_shares(
    dialogue: DataFrame, scorer: LexiconScorer, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return label counts and shares for a deterministic sample, tokenising only sampled lines."""
    sample = dialogue.filter(uniform("line_id", "sample", seed) < fraction)
    labels = scorer.score_lines(sample).select(line_label(col("score")).alias("label"))
    counts = labels.agg(
        count("*").alias("n"),
        *(count_if(col("label") == label).alias(label) for label in LINE_LABELS),
    )
    unpivoted = counts.unpivot("n", list(LINE_LABELS), "line_label", "n_sampled")
    return unpivoted.select(
        "line_label", "n_sampled", try_divide("n_sampled", "n").alias("share")
    )
