"""Rules that map sentiment scores to class labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"
UNSCORED = "unscored"

CLASSES = (NEGATIVE, NEUTRAL, POSITIVE)
LINE_LABELS = (POSITIVE, NEUTRAL, NEGATIVE, UNSCORED)


@dataclass(frozen=True)
class Thresholds:
    """Bounds of the neutral range. With ``inclusive``, a score equal to a bound is not neutral."""

    low: int = -2
    high: int = 2
    inclusive: bool = False

    def __post_init__(self) -> None:
        if self.low > self.high or (self.inclusive and self.low == self.high):
            raise ValueError(f"the negative and positive ranges overlap: {self}")


STRICT_THRESHOLDS = Thresholds()
INCLUSIVE_THRESHOLDS = Thresholds(inclusive=True)


def three_class_label(
    score: Column, thresholds: Thresholds = STRICT_THRESHOLDS
) -> Column:
    """Label a score positive, neutral or negative using ``thresholds``; nulls stay null."""
    if thresholds.inclusive:
        is_positive = score >= thresholds.high
        is_negative = score <= thresholds.low
    else:
        is_positive = score > thresholds.high
        is_negative = score < thresholds.low
    return (
        when(is_positive, POSITIVE)
        .when(is_negative, NEGATIVE)
        .when(score.isNotNull(), NEUTRAL)
    )


def two_class_label(score: Column, threshold: Column | float) -> Column:
    """Label a score positive if it exceeds ``threshold``, otherwise negative; nulls stay null."""
    return when(score > threshold, POSITIVE).when(score.isNotNull(), NEGATIVE)


def line_label(score: Column) -> Column:
    """Return the strict three-class label, or ``UNSCORED`` if the score is null."""
    return coalesce(three_class_label(score), lit(UNSCORED))
