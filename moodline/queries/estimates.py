"""Approximate queries with bounded error. The tests verify the bounds against exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import estimates
from moodline.queries.inputs import Inputs


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each speaker's line scores."""
    inputs = Inputs(spark, data_dir)
    return estimates.speaker_score_quantiles(inputs.dialogue, inputs.scorer)


def approx_speaker_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words and distinct sentiment words per speaker."""
    inputs = Inputs(spark, data_dir)
    return estimates.speaker_vocabulary_sizes(inputs.dialogue, inputs.scorer)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words making up at least 0.1% of tokens, for reviewing the stop words and lexicon."""
    inputs = Inputs(spark, data_dir)
    return estimates.find_frequent_words(inputs.dialogue, inputs.scorer)


def sampled_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class balance and lexicon coverage from a 10% sample of the lines."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_label_shares(inputs.read("dialogue"), inputs.scorer)
