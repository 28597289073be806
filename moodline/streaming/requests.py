"""Streaming request scoring and hourly prediction counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.utc import utc_date, utc_hour
from moodline.models.requests import answer, is_answerable
from moodline.models.sentiment import SentimentModel
from moodline.plans.concurrency import run_in_parallel
from moodline.sources.sinks import persisted, read_if_present
from moodline.streaming import micro_batches
from moodline.streaming.request_log import RequestLog

LATE_AFTER_SECONDS = 3600

_RESPONSES_SCHEMA = (
    "request_id bigint, model_used string, predicted_label string, "
    "p_negative double, p_neutral double, p_positive double"
)
_QUARANTINE_SCHEMA = (
    "request_id bigint, spoken_words string, model_name string, received_at timestamp"
)
_HOUR_KEY = ("hour_start", "model_used", "predicted_label")
_HOUR_KEY_SCHEMA = "hour_start timestamp, model_used string, predicted_label string"
_COUNTED_REQUESTS_SCHEMA = f"request_id bigint, {_HOUR_KEY_SCHEMA}, is_late boolean"
_HOURLY_SCHEMA = f"{_HOUR_KEY_SCHEMA}, n_requests bigint, n_late bigint"


def start_request_scoring(
    requests: DataFrame,
    models: Mapping[str, SentimentModel],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests with preloaded models, appending one response each to ``folder``/answers.

    Requests missing a text or model name are deduplicated and quarantined in ``folder``/set_aside.
    """
    response_log = RequestLog(f"{folder}/answers", _RESPONSES_SCHEMA)
    quarantine_log = RequestLog(f"{folder}/set_aside", _QUARANTINE_SCHEMA)
    predict = partial(answer, models=models)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            batch_df.withColumn("day", utc_date("received_at").cast("string"))
        ) as df:
            jobs = {
                "answers": partial(
                    response_log.add, df.filter(is_answerable()), batch_id, predict
                ),
                "set_aside": partial(
                    quarantine_log.add, df.filter(~is_answerable()), batch_id
                ),
            }
            run_in_parallel(batch_df.sparkSession, jobs)

    return micro_batches.start(requests, process_batch, folder, interval)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses written so far."""
    return read_if_present(spark, _RESPONSES_SCHEMA, f"{folder}/answers")


def start_hourly_monitor(
    requests: DataFrame,
    models: Mapping[str, SentimentModel],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain request counts by UTC hour, model and predicted label in ``folder``/hourly.

    ``n_late`` counts requests that arrived over an hour after being sent. Each batch's new requests
    are counted in their event-time hour (``requested_at``), no matter how late they arrive.
    """
    counted_log = RequestLog(f"{folder}/counted", _COUNTED_REQUESTS_SCHEMA)
    hourly_table = _get_hourly_counts_table(folder)
    delay_micros = unix_micros("received_at") - unix_micros("requested_at")
    valid_df = requests.filter(
        is_answerable() & col("requested_at").isNotNull()
    ).withColumns(
        {
            "day": utc_date("requested_at").cast("string"),
            "hour_start": utc_hour("requested_at"),
            "is_late": delay_micros > LATE_AFTER_SECONDS * 1_000_000,
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            new_df = counted_log.add(batch_df, batch_id, partial(answer, models=models))
        increments_df = new_df.select(*_HOUR_KEY, lit(1), col("is_late").cast("int"))
        updated_counts_df = (
            hourly_table.read(batch_df.sparkSession, before=batch_id)
            .union(increments_df)
            .groupBy(*_HOUR_KEY)
            .agg(
                F.sum("n_requests").alias("n_requests"), F.sum("n_late").alias("n_late")
            )
        )
        hourly_table.publish(updated_counts_df, batch_id)

    return micro_batches.start(valid_df, process_batch, folder, interval)


def _get_hourly_counts_table(folder: str) -> micro_batches.SnapshotTable:
    return micro_batches.SnapshotTable(f"{folder}/hourly", _HOURLY_SCHEMA)


def read_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of the hourly counts."""
    return _get_hourly_counts_table(folder).read(spark)
