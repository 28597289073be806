"""Tests that streaming matches batch results across micro-batch splits, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from moodline.operators.corpus import label_texts, score_texts
from moodline.queries import corpus, streams
from moodline.sources.schemas import TABLE_SCHEMAS
from moodline.streaming import dialogue, micro_batches, requests
from tests.helpers import assert_matches_sql, assert_rows, collect_rows

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, odd, tmp_path, monkeypatch):
    """Return a generator function that streams a table in interleaved micro-batches.

    It restarts the job for each batch and yields all input received so far. On the second batch
    the job fails after writing its output, so that batch is replayed.
    """
    original_start = micro_batches.start

    def start_and_fail(stream, handle, *args, **kwargs):
        def handle_and_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return original_start(stream, handle_and_fail, *args, **kwargs)

    def feed_batches(table, start_job, batch_slices=None):
        arrow_table = pq.read_table(odd.path(table))
        input_dir = Path(tmp_path, "inbox")
        input_dir.mkdir()
        stream = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(input_dir))
        for part in range(NUM_BATCHES):
            batch_slice = (
                batch_slices[part] if batch_slices else slice(part, None, NUM_BATCHES)
            )
            pq.write_table(arrow_table[batch_slice], input_dir / f"{part}.parquet")
            if part == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(micro_batches, "start", start_and_fail)
                    with pytest.raises(
                        StreamingQueryException, match="stopped on purpose"
                    ):
                        start_job(stream).awaitTermination()
            start_job(stream).awaitTermination()
            yield spark.read.parquet(str(input_dir))

    return feed_batches


def test_line_scores_and_quarantine(spark, odd, feed, folder):
    list(
        feed(
            "dialogue_csv",
            lambda stream: dialogue.start_line_scoring(stream, odd.scorer, folder),
        )
    )
    scores_df = dialogue.read_line_scores(spark, folder)
    assert_matches_sql(scores_df, odd.folder, streams.CSV_LINE_SCORES_SQL)
    quarantined_df = spark.read.parquet(f"{folder}/quarantine").select("record_id")
    assert_rows(quarantined_df, [(9,), (10,), (11,), (12,), (13,)])


def test_each_request_is_scored_or_quarantined_exactly_once(spark, odd, feed, folder):
    models = odd.models()
    list(
        feed(
            "scoring_requests",
            lambda stream: requests.start_request_scoring(stream, models, folder),
        )
    )
    responses_df = requests.read_responses(spark, folder)
    assert_matches_sql(responses_df, odd.folder, streams.STREAMED_ANSWERS_SQL)
    quarantined_df = spark.read.parquet(f"{folder}/set_aside").select("request_id")
    assert_rows(quarantined_df, [(40,), (41,), (42,)])


def test_hourly_counts_are_corrected_for_late_requests(spark, odd, feed, folder):
    models = odd.models()
    list(
        feed(
            "scoring_requests",
            lambda stream: requests.start_hourly_monitor(stream, models, folder),
        )
    )
    counts_df = requests.read_hourly_counts(spark, folder)
    assert_matches_sql(counts_df, odd.folder, streams.HOURLY_PREDICTIONS_SQL)


def test_query_stays_active_with_trigger_interval(spark, odd, folder):
    stream = odd.stream("dialogue_csv")
    query = dialogue.start_line_scoring(
        stream, odd.scorer, folder, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and not dialogue.read_line_scores(spark, folder).isEmpty()
    finally:
        query.stop()


def test_snapshot_table_reuses_directories(spark, folder):
    snapshot_table = micro_batches.SnapshotTable(folder, "id bigint")
    for batch_id in (0, 9, 10):
        snapshot_table.publish(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_rows(snapshot_table.read(spark)) == [(10,)]
    assert collect_rows(snapshot_table.read(spark, before=10)) == [(9,)]
    assert len(list(Path(folder).iterdir())) == 2
