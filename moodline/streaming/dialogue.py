"""Streaming jobs that score, rank and label dialogue. Late-arriving lines are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from moodline.operators import speakers
from moodline.operators.scoring import LexiconScorer, label_lines
from moodline.plans.concurrency import write_all
from moodline.plans.growing_corpus import GrowingCorpus
from moodline.sources.sinks import persisted, read_if_present
from moodline.sources.transcripts import malformed_records, parse_records
from moodline.streaming import micro_batches

_LINE_SCORES_SCHEMA = "record_id bigint, file_name string, raw_char string, score bigint, sent_multi string"
_LEADERBOARD_SCHEMA = (
    "raw_char string, n_tokens bigint, n_hits bigint, valence_sum bigint, "
    "weighted_sum double, rank_no int, chart_no int"
)


def start_line_scoring(
    records_df: DataFrame,
    scorer: LexiconScorer,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse and score raw CSV lines, appending to ``scores`` and ``quarantine`` in ``output_dir``.

    Each micro-batch overwrites its own partition in both tables, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(parse_records(batch_df)) as parsed_df:
            scores_df = (
                label_lines(parsed_df, scorer)
                .filter(col("n_hits") > 0)
                .select("record_id", "file_name", "raw_char", "score", "sent_multi")
            )
            tables = {"scores": scores_df, "quarantine": malformed_records(parsed_df)}
            write_all(
                {f"{name}/batch={batch_id}": df for name, df in tables.items()},
                output_dir,
            )

    return micro_batches.start(records_df, process_batch, output_dir, interval)


def read_line_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the line scores written so far. Lines with no lexicon match are omitted."""
    return read_if_present(spark, _LINE_SCORES_SCHEMA, f"{output_dir}/scores")


def start_speaker_ranking(
    dialogue_df: DataFrame,
    scorer: LexiconScorer,
    output_dir: str,
    top_n: int = speakers.TOP_SPEAKERS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the ranking of the ``top_n`` speakers with the most tokens after each micro-batch.

    The state store holds three counters per speaker, and update mode emits only changed rows.
    Token counts never decrease, so only the previous top speakers and the updated speakers can
    be in the new top N.
    """
    counter_cols = ("n_tokens", "n_hits", "valence_sum")
    totals_df = speakers.speaker_totals(dialogue_df, scorer).select(
        "raw_char", *counter_cols
    )
    leaderboard = _get_leaderboard_table(output_dir)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        previous_df = leaderboard.read(updates_df.sparkSession, before=batch_id).select(
            updates_df.columns
        )
        candidates_df = (
            speakers.get_top_speakers(updates_df, top_n)
            .unionByName(previous_df)
            .groupBy("raw_char")
            .agg(
                *(
                    max_by(col_name, "n_tokens").alias(col_name)
                    for col_name in counter_cols
                )
            )
        )
        leaderboard.publish(speakers.build_leaderboard(candidates_df, top_n), batch_id)

    return micro_batches.start(
        totals_df, process_batch, output_dir, interval, output_mode="update"
    )


def _get_leaderboard_table(output_dir: str) -> micro_batches.SnapshotTable:
    return micro_batches.SnapshotTable(f"{output_dir}/leaders", _LEADERBOARD_SCHEMA)


def read_speaker_ranking(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest complete ranking snapshot, or an empty DataFrame if there is none yet."""
    return speakers.ranking(_get_leaderboard_table(output_dir).read(spark))


def start_corpus_labelling(
    dialogue_df: DataFrame,
    scorer: LexiconScorer,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the ``GrowingCorpus`` in ``output_dir`` as one delivery.

    The corpus grows with the input, so it is stored in files rather than in the state store.
    """
    corpus = GrowingCorpus(dialogue_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch-{batch_id:08d}"
        corpus.merge(
            batch_df.withColumn("delivery", lit(delivery_id)), scorer, [delivery_id]
        )

    return micro_batches.start(dialogue_df, process_batch, output_dir, interval)
