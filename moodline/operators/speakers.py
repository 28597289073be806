"""Sentiment per speaker.

The data may be heavily skewed towards one speaker. Every operator here therefore reduces a
speaker's rows within each task, by partial aggregation or a partial top-k, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    posexplode_outer,
    row_number,
    sqrt,
    try_divide,
    when,
)

from moodline.functions import text
from moodline.functions.labels import LINE_LABELS, line_label, two_class_label
from moodline.functions.utc import utc_month
from moodline.operators.dialogue import filter_complete_lines
from moodline.operators.scoring import LexiconScorer

TOP_SPEAKERS = 30

_MAX_BROADCAST_SPEAKERS = 100_000
_Z_95 = 1.96
_STD_ERROR_EPSILON = 1e-9


def count_lines_per_speaker(dialogue: DataFrame) -> DataFrame:
    """Count lines per speaker, sorted by descending count."""
    counts = (
        filter_complete_lines(dialogue)
        .groupBy("raw_char")
        .agg(F.count("*").alias("n_lines"))
    )
    return counts.orderBy(desc("n_lines"), "raw_char")


def speaker_totals(
    dialogue: DataFrame, scorer: LexiconScorer, *within: str
) -> DataFrame:
    """Count lines, tokens and hits (total, positive, negative) and sum valence per speaker.

    ``within`` names additional grouping columns. This takes one scan and one shuffle of partial
    aggregates, and ``dialogue`` may be a streaming DataFrame.
    """
    candidate_tokens = text.words("spoken_words", text.MIN_TOKEN_LENGTH)
    words = filter_complete_lines(dialogue).select(
        "raw_char", *within, posexplode_outer(candidate_tokens).alias("at", "word")
    )
    # Null out stop words instead of dropping them, since each line is counted by its first row.
    tokens = words.withColumn("word", when(~scorer.is_stop_word("word"), col("word")))
    return (
        scorer.join(tokens, "left")
        .groupBy("raw_char", *within)
        .agg(
            count_if(coalesce("at", lit(0)) == 0).alias("n_lines"),
            F.count("word").alias("n_tokens"),
            F.count("valence").alias("n_hits"),
            count_if(col("valence") > 0).alias("n_positive"),
            count_if(col("valence") < 0).alias("n_negative"),
            coalesce(F.sum("valence"), lit(0)).alias("valence_sum"),
        )
    )


def get_top_speakers(
    totals: DataFrame, count: int = TOP_SPEAKERS, by: str = "n_tokens"
) -> DataFrame:
    """Return the ``count`` speakers with the highest ``by`` value, breaking ties by name."""
    return totals.orderBy(desc(by), "raw_char").limit(count)


def _row_number_by(sort_key: Column) -> Column:
    """Number rows from 1, breaking ties by name.

    The window is unpartitioned, so use this only on the small output of ``get_top_speakers``.
    """
    return row_number().over(Window.orderBy(sort_key, "raw_char"))


def build_leaderboard(totals: DataFrame, count: int = TOP_SPEAKERS) -> DataFrame:
    """Return the top speakers by token count, with their mean hit valence as ``weighted_sum``.

    ``rank_no`` starts at the most positive and ``chart_no`` at the most negative (bar chart order).
    Speakers without hits come last in both.
    """
    top_speakers = get_top_speakers(totals, count).withColumn(
        "weighted_sum", try_divide("valence_sum", "n_hits")
    )
    return top_speakers.withColumns(
        {
            "rank_no": _row_number_by(desc_nulls_last("weighted_sum")),
            "chart_no": _row_number_by(asc_nulls_last("weighted_sum")),
        }
    )


def ranking(leaderboard: DataFrame) -> DataFrame:
    """Sort a leaderboard by rank. Speakers without hits are dropped and not replaced."""
    return (
        leaderboard.filter(col("n_hits") > 0)
        .select("raw_char", "n_tokens", "n_hits", "weighted_sum", "rank_no", "chart_no")
        .orderBy("rank_no")
    )


def rank_by_lines(
    dialogue: DataFrame, scorer: LexiconScorer, count: int = TOP_SPEAKERS
) -> DataFrame:
    """Rank the speakers with the most lines by valence per token, including unmatched tokens."""
    return (
        get_top_speakers(speaker_totals(dialogue, scorer), count, by="n_lines")
        .select("raw_char", "n_lines", "n_tokens", "valence_sum")
        .withColumn("valence_per_token", try_divide("valence_sum", "n_tokens"))
        .withColumn("rank_no", _row_number_by(desc_nulls_last("valence_per_token")))
        .orderBy("rank_no")
    )


def count_tokens_per_speaker(tokens: DataFrame) -> DataFrame:
    """Count rows per speaker in a token table."""
    return tokens.groupBy("raw_char").agg(F.count("*").alias("n_tokens"))


def filter_top_speaker_tokens(
    tokens: DataFrame, count: int = TOP_SPEAKERS
) -> DataFrame:
    """Filter a token table to the ``count`` speakers with the most tokens."""
    top_speakers = get_top_speakers(count_tokens_per_speaker(tokens), count)
    if count <= _MAX_BROADCAST_SPEAKERS:
        top_speakers = broadcast(top_speakers)
    return tokens.join(top_speakers, "raw_char", "left_semi").select(tokens.columns)


def compute_token_profile(
    dialogue: DataFrame, scorer: LexiconScorer, speakers: Iterable[str] | None = None
) -> DataFrame:
    """Compute token counts, lexicon coverage and mean valence for ``speakers`` (default: all)."""
    if speakers is not None:
        dialogue = filter_complete_lines(dialogue).filter(
            col("raw_char").isin(list(speakers))
        )
    return speaker_totals(dialogue, scorer).select(
        "raw_char",
        "n_tokens",
        "n_hits",
        "n_positive",
        "n_negative",
        try_divide("n_hits", "n_tokens").alias("coverage"),
        try_divide("valence_sum", "n_hits").alias("mean_valence"),
    )


def compute_monthly_sentiment(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Compute mean valence per speaker and UTC month, omitting months without hits.

    ``shift`` is the difference from the speaker's overall mean.
    """
    with_month = dialogue.withColumn("month", utc_month("received_at"))
    window = Window.partitionBy("raw_char")
    monthly_mean = col("valence_sum") / col("n_hits")
    overall_mean = F.sum("valence_sum").over(window) / F.sum("n_hits").over(window)
    return (
        speaker_totals(with_month, scorer, "month")
        .filter(col("n_hits") > 0)
        .withColumns(
            {"mean_valence": monthly_mean, "shift": monthly_mean - overall_mean}
        )
        .select("raw_char", "month", "n_lines", "n_hits", "mean_valence", "shift")
    )


def compute_label_distribution(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Count each speaker's lines per label and compute the positive share of scored lines."""
    lines = scorer.score_lines(dialogue).withColumn("label", line_label(col("score")))
    label_counts = lines.groupBy("raw_char").agg(
        F.count("*").alias("n_lines"),
        *(count_if(col("label") == label).alias(f"n_{label}") for label in LINE_LABELS),
    )
    n_scored = col("n_lines") - col("n_unscored")
    return label_counts.withColumn("positive_share", try_divide("n_positive", n_scored))


def _top_n_by_polarity(
    df: DataFrame, value_col: str, tiebreak_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows by absolute ``value_col`` per speaker and ``polarity``.

    Spark applies the ``row_number`` limit within each task before the shuffle.
    """
    with_polarity = df.filter(col(value_col) != 0).withColumn(
        "polarity", two_class_label(col(value_col), 0)
    )
    window = Window.partitionBy("raw_char", "polarity").orderBy(
        F.abs(value_col).desc(), tiebreak_col
    )
    ranked = with_polarity.withColumn("rank_no", row_number().over(window))
    return ranked.filter(col("rank_no") <= count)


def extreme_lines(
    dialogue: DataFrame, scorer: LexiconScorer, count: int = 3
) -> DataFrame:
    """Return each speaker's most positive and most negative lines with their original text."""
    top_lines = _top_n_by_polarity(
        scorer.score_lines(dialogue), "score", "line_id", count
    )
    return top_lines.select(
        "raw_char", "polarity", "rank_no", "line_id", "score", "spoken_words"
    )


def driving_words(
    dialogue: DataFrame, scorer: LexiconScorer, count: int = 5
) -> DataFrame:
    """Return each speaker's words with the largest positive and negative valence contributions."""
    contributions = (
        scorer.hit_rows(dialogue)
        .groupBy("raw_char", "word")
        .agg(F.count("*").alias("n_hits"), F.sum("valence").alias("contribution"))
    )
    top_words = _top_n_by_polarity(contributions, "contribution", "word", count)
    return top_words.select(
        "raw_char", "polarity", "rank_no", "word", "n_hits", "contribution"
    )


def compute_ranking_confidence_intervals(
    dialogue: DataFrame, scorer: LexiconScorer, count: int = TOP_SPEAKERS
) -> DataFrame:
    """Compute 95% confidence intervals for the mean valence of the top speakers by token count.

    Words within a line are not independent, so the standard error is clustered by line. Lines with
    the same hit count and score have the same residual. Pre-aggregating them leaves few rows per
    speaker and avoids the catastrophic cancellation of an expanded sum of squares.
    """
    line_groups = (
        scorer.score_lines(dialogue)
        .groupBy("raw_char", "n_hits", "score")
        .agg(F.count("*").alias("n_lines"), F.sum("n_tokens").alias("n_tokens"))
    )
    n_lines = col("n_lines")
    n_hits = col("n_hits")
    score = col("score")
    mean = col("mean_valence")
    window = Window.partitionBy("raw_char")
    speaker_mean = try_divide(
        F.sum(n_lines * score).over(window), F.sum(n_lines * n_hits).over(window)
    )
    totals = (
        line_groups.withColumn("mean_valence", speaker_mean)
        .groupBy("raw_char", "mean_valence")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(n_lines * F.pow(score - mean * n_hits, 2)).alias("squared_residuals"),
            F.sum(n_lines * n_hits).alias("n_hits"),
        )
    )
    std_error = sqrt("squared_residuals") / n_hits
    std_error = when(std_error < _STD_ERROR_EPSILON, 0.0).otherwise(std_error)
    return (
        get_top_speakers(totals, count)
        .filter(n_hits > 0)
        .select(
            "raw_char",
            "n_hits",
            "mean_valence",
            std_error.alias("std_error"),
            (mean - _Z_95 * std_error).alias("lower_bound"),
            (mean + _Z_95 * std_error).alias("upper_bound"),
        )
    )
