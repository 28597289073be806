"""Tests for reports using synthetic data and manually calculated expected results."""

from __future__ import annotations

from datetime import datetime, timezone

from moodline import LexiconScorer
from moodline.operators import lexicon_audit, speakers
from moodline.sources.local_rows import create_local_df
from moodline.sources.schemas import TABLE_SCHEMAS
from tests.helpers import assert_rows


def said(spark, *texts, months=None):
    """Create a single-speaker dialogue DataFrame, timestamped in the last minute of each month."""
    months = months or [1] * len(texts)
    timestamps = (
        datetime(2024, month, 31, 23, 59, tzinfo=timezone.utc) for month in months
    )
    rows = [
        (line_number, "Ada", *line)
        for line_number, line in enumerate(zip(texts, timestamps, strict=True))
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["dialogue"])


def test_ranking_confidence_intervals(spark, sketch_scorer):
    # The mean is 3 / 3, so the two scored lines have residuals of 6 - 2 and -3 - 1.
    standard_error = (4**2 + 4**2) ** 0.5 / 3
    intervals_df = speakers.compute_ranking_confidence_intervals(
        said(spark, "good great", "bad", "table"), sketch_scorer
    )
    assert_rows(
        intervals_df,
        [
            (
                "Ada",
                3,
                1.0,
                standard_error,
                1 - 1.96 * standard_error,
                1 + 1.96 * standard_error,
            )
        ],
    )


def test_driving_words(spark, sketch_scorer):
    dialogue_df = said(spark, "like like good", "great, but sad")
    assert_rows(
        speakers.driving_words(dialogue_df, sketch_scorer, count=2),
        [
            ("Ada", "positive", 1, "like", 2, 4),
            ("Ada", "positive", 2, "good", 1, 3),
            ("Ada", "negative", 1, "sad", 1, -2),
        ],
    )


def test_monthly_sentiment(spark, sketch_scorer):
    dialogue_df = said(spark, "good good", "table", "bad", "chair", months=[1, 1, 3, 5])
    assert_rows(
        speakers.compute_monthly_sentiment(dialogue_df, sketch_scorer),
        [("Ada", "2024-01", 2, 2, 3.0, 2.0), ("Ada", "2024-03", 1, 1, -3.0, -4.0)],
    )


def test_negated_hits(spark, sketch_scorer):
    dialogue_df = said(
        spark, "Not good, never good", "good or not", "I don't like it", "not so bad"
    )
    negated_hits_df = lexicon_audit.count_negated_hits(dialogue_df, sketch_scorer)
    assert_rows(negated_hits_df, [("good", 3, 3, 2, 6), ("like", 2, 1, 1, 2)])


def test_missed_phrases_and_contraction_hits(spark):
    entries = [("ha ha", 2), ("no fun", -3), ("hell", -4), ("wed", 1), ("well", 1)]
    scorer = LexiconScorer(
        create_local_df(spark, entries, TABLE_SCHEMAS["lexicon"]), ["he'll"]
    )
    dialogue_df = said(
        spark, "Ha ha, ha!", "ha ha", "no real fun", "He'll say he'll, we'd, well"
    )
    missed_phrases_df = lexicon_audit.missed_phrases(dialogue_df, scorer)
    assert_rows(missed_phrases_df, [("ha ha", 2, 3, 2, 6), ("no fun", -3, 0, 0, 0)])
    assert_rows(
        lexicon_audit.contraction_hits(dialogue_df, scorer),
        [("he'll", "hell", -4, 2, -8, True), ("we'd", "wed", 1, 1, 1, False)],
    )


def test_gap_words(spark, sketch_scorer):
    dialogue_df = said(spark, "good good cake cake", "sad cake", "cake", "soup")
    assert_rows(
        lexicon_audit.gap_words(dialogue_df, sketch_scorer, 2), [("cake", 4, 3, 2, 2.0)]
    )
