"""Compare sentiment predictions on dialogue across models and against the lexicon."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, count_if, lit, try_divide

from moodline.functions.labels import POSITIVE, line_label
from moodline.models.sentiment import SentimentModel
from moodline.operators.dialogue import filter_complete_lines
from moodline.operators.scoring import LexiconScorer
from moodline.sources.local_rows import create_local_df


def predict_speaker_sentiment(dialogue: DataFrame, model: SentimentModel) -> DataFrame:
    """Return each speaker's line count, predicted positive count and mean positive probability."""
    predictions_df = model.predict(filter_complete_lines(dialogue)).select(
        "raw_char", "predicted_label", model.classifier.probability_of(POSITIVE)
    )
    return predictions_df.groupBy("raw_char").agg(
        count("*").alias("n_lines"),
        count_if(col("predicted_label") == POSITIVE).alias("n_positive"),
        avg("p_positive").alias("mean_p_positive"),
    )


def compute_model_agreement(
    dialogue: DataFrame, models: dict[str, SentimentModel]
) -> DataFrame:
    """Return the count and share of lines per combination of model labels, including zero counts.

    Each model's label is in the column ``<name>_label``.
    """
    label_cols = [f"{name}_label" for name in models]
    lines_df = dialogue.filter(col("spoken_words").isNotNull()).select("spoken_words")
    for name, model in models.items():
        lines_df = model.weigh(lines_df, name)
    for name, model in models.items():
        lines_df = model.classifier.decide(lines_df, name)
        lines_df = lines_df.withColumnRenamed("predicted_label", f"{name}_label")

    zero_count_rows = product(
        *(model.classifier.labels for model in models.values()), [0]
    )
    schema = ", ".join([*(f"{column} string" for column in label_cols), "n_lines int"])
    counts_df = (
        lines_df.select(*label_cols, lit(1).alias("n_lines"))
        .unionByName(
            create_local_df(dialogue.sparkSession, list(zero_count_rows), schema)
        )
        .groupBy(label_cols)
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    total_lines = F.sum("n_lines").over(Window.partitionBy())
    return counts_df.withColumn("share", try_divide("n_lines", total_lines))


def compare_with_lexicon(
    dialogue: DataFrame, model: SentimentModel, scorer: LexiconScorer
) -> DataFrame:
    """Return the line count and mean model confidence per (lexicon label, predicted label) pair."""
    lines_df = scorer.score_lines(dialogue).select(
        "spoken_words", line_label(col("score")).alias("lexicon_label")
    )
    return (
        model.predict(lines_df)
        .groupBy("lexicon_label", "predicted_label")
        .agg(
            count("*").alias("n_lines"),
            avg(array_max("probability")).alias("mean_confidence"),
        )
    )
