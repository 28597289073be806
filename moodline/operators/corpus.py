"""Build the labelled corpus: one row per distinct cleaned text with a lexicon match.

A text's ``weighted_sum`` is summed over all lines with that text, so a line that occurs n times
gets n times the score. Case and spacing are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from moodline.functions.labels import (
    INCLUSIVE_THRESHOLDS,
    STRICT_THRESHOLDS,
    Thresholds,
    three_class_label,
    two_class_label,
)
from moodline.operators.dialogue import clean_lines
from moodline.operators.scoring import LexiconScorer


def text_totals(dialogue: DataFrame, scorer: LexiconScorer, *within: str) -> DataFrame:
    """Aggregate ``n_lines`` and ``weighted_sum`` by scored text and the ``within`` columns.

    Lines are scored before grouping, so those without a lexicon match are dropped before the
    shuffle, and partial aggregation shuffles a repeated line only once per task.
    """
    return (
        scorer.score_lines(dialogue)
        .filter(col("n_hits") > 0)
        .groupBy(*within, col("cleaned").alias("spoken_words"))
        .agg(count("*").alias("n_lines"), F.sum("score").alias("weighted_sum"))
    )


def score_texts(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Return ``spoken_words`` and ``weighted_sum`` for every scored text, including zero sums."""
    return text_totals(dialogue, scorer).drop("n_lines")


def label_texts(
    scores_df: DataFrame, thresholds: Thresholds = STRICT_THRESHOLDS
) -> DataFrame:
    """Add ``sent_binary``, which splits the texts at their mean score, and ``sent_multi``.

    The mean is a scalar subquery, so it stays in the query plan and reuses the scores' shuffle.
    """
    return label_texts_with_mean(
        scores_df, scores_df.agg(avg("weighted_sum")).scalar(), thresholds
    )


def label_texts_with_mean(
    scores_df: DataFrame, mean: Column, thresholds: Thresholds = STRICT_THRESHOLDS
) -> DataFrame:
    """Add the same labels as ``label_texts``, using a precomputed mean score."""
    score = col("weighted_sum")
    return scores_df.withColumns(
        {
            "sent_binary": two_class_label(score, mean),
            "sent_multi": three_class_label(score, thresholds),
        }
    )


def label_by_both_rules(scores_df: DataFrame) -> DataFrame:
    """Add ``strict_label`` and ``inclusive_label``, which differ for scores equal to a threshold."""
    score = col("weighted_sum")
    return scores_df.withColumns(
        {
            "strict_label": three_class_label(score),
            "inclusive_label": three_class_label(score, INCLUSIVE_THRESHOLDS),
        }
    )


def compare_label_rules(scores_df: DataFrame) -> DataFrame:
    """Return the count and share of texts per (strict, inclusive) label pair; at most five rows."""
    counts_df = (
        label_by_both_rules(scores_df)
        .groupBy("strict_label", "inclusive_label")
        .agg(count("*").alias("n_texts"))
    )
    return counts_df.withColumn(
        "share", col("n_texts") / F.sum("n_texts").over(Window.partitionBy())
    )


def repetition_inflation(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Return scored texts that occur more than once, with their per-occurrence and total scores.

    Most texts occur once, so texts are counted first and only the repeated ones are tokenised.
    """
    repeated_df = (
        clean_lines(dialogue)
        .groupBy("spoken_words")
        .agg(
            count("*").alias("n_lines"), count_distinct("raw_char").alias("n_speakers")
        )
        .filter(col("n_lines") > 1)
    )
    single_score = col("score")
    total_score = col("n_lines") * col("score")
    return (
        scorer.score(repeated_df)
        .filter(col("n_hits") > 0)
        .select(
            "spoken_words",
            "n_lines",
            "n_speakers",
            single_score.alias("single_score"),
            total_score.alias("weighted_sum"),
            three_class_label(single_score).alias("single_label"),
            three_class_label(total_score).alias("corpus_label"),
        )
    )
