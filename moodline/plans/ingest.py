"""Ingest raw transcripts and word lists, quarantining malformed lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodline.operators.dialogue import rename_speaker_column
from moodline.plans.concurrency import run_in_parallel
from moodline.sources.sinks import save_table, write_parquet
from moodline.sources.transcripts import malformed_records, parse_once
from moodline.sources.word_lists import (
    accepted_entries,
    check_lexicon_lines,
    rejected_lines,
)


def ingest_transcripts(
    records: DataFrame, folder: str, table: str = "ingested_dialogue"
) -> DataFrame:
    """Save well-formed CSV lines as a named table and malformed ones in ``folder``/quarantine.

    Both outputs are overwritten. Returns every record with its ``status`` and fields.
    """
    parsed_df = rename_speaker_column(parse_once(records))
    valid_df = parsed_df.filter(col("status") == "ok").drop("status", "record_text")
    writes = {
        "table": partial(save_table, valid_df, table, f"{folder}/dialogue"),
        "quarantine": partial(
            write_parquet, malformed_records(parsed_df), f"{folder}/quarantine"
        ),
    }
    run_in_parallel(records.sparkSession, writes)
    return parsed_df.drop("record_text")


def load_lexicon(
    lines: DataFrame, folder: str, table: str = "loaded_lexicon"
) -> DataFrame:
    """Save a word list's valid entries as a named table and the rest in ``folder``/quarantine.

    Both outputs are overwritten. Returns every line with its ``status``, ``word`` and ``valence``.
    """
    validated_df = check_lexicon_lines(lines)
    writes = {
        "table": partial(
            save_table, accepted_entries(lines), table, f"{folder}/lexicon"
        ),
        "quarantine": partial(
            write_parquet, rejected_lines(validated_df), f"{folder}/quarantine"
        ),
    }
    run_in_parallel(lines.sparkSession, writes)
    return validated_df.select("line_no", "status", "word", "valence")
