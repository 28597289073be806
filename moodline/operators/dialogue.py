"""Filter, clean and tokenise raw dialogue."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode

from moodline.functions import text


def rename_speaker_column(dialogue: DataFrame) -> DataFrame:
    """Rename the speaker column to ``raw_char``, the name used in all outputs."""
    return dialogue.withColumnRenamed("raw_character_text", "raw_char")


def filter_complete_lines(dialogue: DataFrame) -> DataFrame:
    """Keep rows where both speaker and text are non-null. Empty strings are kept."""
    return rename_speaker_column(dialogue).filter(
        col("raw_char").isNotNull() & col("spoken_words").isNotNull()
    )


def clean_lines(dialogue: DataFrame) -> DataFrame:
    """Return the complete lines with ``spoken_words`` cleaned."""
    return filter_complete_lines(dialogue).withColumn(
        "spoken_words", text.clean_text("spoken_words")
    )


def tokenise_lines(dialogue: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Clean lines and add their tokens with (``word_list``) and without (``wo_stop_words``) stop words."""
    lines_df = filter_complete_lines(dialogue).withColumns(
        {
            "spoken_words": text.clean_text("spoken_words"),
            "word_list": text.word_list("spoken_words"),
        }
    )
    return lines_df.withColumn(
        "wo_stop_words", text.remove_stop_words("word_list", stop_words)
    )


def explode_tokens(
    dialogue: DataFrame,
    stop_words: Iterable[str],
    key_cols: tuple[str, ...] = ("line_id",),
) -> DataFrame:
    """Return one row per token, numbered from 1 within the line identified by ``key_cols``."""
    exploded_df = filter_complete_lines(dialogue).select(
        *key_cols,
        "raw_char",
        posexplode(text.tokens("spoken_words", stop_words)).alias("at", "word"),
    )
    return exploded_df.select(
        *key_cols,
        (col("at") + 1).alias("token_no"),
        "raw_char",
        "word",
        length("word").alias("word_length"),
    )
