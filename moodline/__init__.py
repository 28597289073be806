"""Sentiment analytics for spoken lines, on Apache Spark."""

from moodline.functions.labels import Thresholds
from moodline.models.annotators import annotation_chain
from moodline.models.linear import Regression
from moodline.models.sentiment import SentimentModel
from moodline.models.transformer import TransformerEncoder
from moodline.operators.scoring import LexiconScorer

__all__ = [
    "LexiconScorer",
    "Regression",
    "SentimentModel",
    "Thresholds",
    "TransformerEncoder",
    "annotation_chain",
]
