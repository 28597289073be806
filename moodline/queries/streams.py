"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.plans.growing_corpus import read_corpus
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs
from moodline.queries.speakers import SENTIMENT_RANKING_SQL
from moodline.sources.folders import make_temp_path
from moodline.streaming import dialogue, requests


def stream_csv_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and score a stream of raw transcript lines, quarantining malformed records."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "line-scoring")
    records_df = inputs.stream("dialogue_csv")
    dialogue.start_line_scoring(
        records_df, inputs.scorer, output_dir
    ).awaitTermination()
    return dialogue.read_line_scores(spark, output_dir)


CSV_LINE_SCORES_SQL = f"""
WITH {sql.build_scoring_ctes(sql.PARSED_DIALOGUE)}
SELECT record_id, file_name, raw_char, score, {sql.label("score")} AS sent_multi
FROM scored JOIN dialogue_csv ON record_id = line_id WHERE n_hits > 0
"""


def stream_speaker_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published ranking of the 30 speakers with the most tokens."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "live-ranking")
    dialogue_df = inputs.stream("dialogue")
    dialogue.start_speaker_ranking(
        dialogue_df, inputs.scorer, output_dir
    ).awaitTermination()
    return dialogue.read_speaker_ranking(spark, output_dir).drop("chart_no")


FINAL_RANKING_SQL = f"SELECT * EXCLUDE (chart_no) FROM ({SENTIMENT_RANKING_SQL})"


def stream_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streaming dialogue into the labelled corpus. The result matches a full batch build."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "live-corpus")
    dialogue_df = inputs.stream("dialogue")
    dialogue.start_corpus_labelling(
        dialogue_df, inputs.scorer, output_dir
    ).awaitTermination()
    return read_corpus(spark, output_dir).drop("n_lines", "last_delivery")


def request_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per valid request, even if it arrives late or more than once."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "live-answers")
    requests_df = inputs.stream("scoring_requests")
    requests.start_request_scoring(
        requests_df, inputs.models(), output_dir
    ).awaitTermination()
    return requests.read_responses(spark, output_dir)


STREAMED_ANSWERS_SQL = f"""
WITH {sql.REQUEST_PREDICTIONS}
SELECT id AS request_id, model_used, predicted_label, p_negative, p_neutral, p_positive
FROM predictions
"""


def stream_hourly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated requests per hour, model and predicted class, including late arrivals."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "live-monitor")
    requests_df = inputs.stream("scoring_requests")
    requests.start_hourly_monitor(
        requests_df, inputs.models(), output_dir
    ).awaitTermination()
    return requests.read_hourly_counts(spark, output_dir)


HOURLY_PREDICTIONS_SQL = f"""
WITH {sql.REQUEST_PREDICTIONS}
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
       model_used, predicted_label, count(*) AS n_requests,
       count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 3600e6) AS n_late
FROM (SELECT DISTINCT * FROM scoring_requests) JOIN predictions ON id = request_id
WHERE requested_at IS NOT NULL GROUP BY ALL
"""
