"""Build annotation tables and extract embeddings from encoder annotations.

An annotation is a span of raw text. Its offsets are zero-based, measured in code points and
inclusive at both ends. All transformations are row-wise, so nothing is shuffled or sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode_outer,
    position,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    struct,
    substring,
    when,
)

from moodline.functions.arrays import array_to_columns, start_offsets
from moodline.functions.sql_text import is_in_sql

# Leading and trailing punctuation that is split off a word.
EDGE_PUNCTUATION = ".,;:!?*-()\"'"

SNIPPET_LENGTH = 30
PREVIEW_ROWS = 20

_LONG_TEXT_BYTES = 500


def _split_on_whitespace(dialogue: DataFrame) -> DataFrame:
    """Keep non-empty texts, replace whitespace with spaces (``spaced``) and split into ``pieces``.

    Token offsets in short texts are found by scanning from the start. That takes quadratic time,
    so long texts get all their offsets precomputed in ``starts``.
    """
    normalised_text = regexp_replace("spoken_words", r"[\t\n\x0B\f\r]", " ")
    is_long = octet_length("spaced") > _LONG_TEXT_BYTES
    return (
        dialogue.filter(col("spoken_words") != "")
        .withColumn("spaced", normalised_text)
        .withColumn("pieces", split("spaced", " "))
        .withColumn("starts", when(is_long, start_offsets(col("pieces"))))
    )


def _token_start_offset(index: Column) -> Column:
    scanned_offset = (
        length(call_function("substring_index", "spaced", lit(" "), index)) + 1
    )
    return when(index == 0, 0).otherwise(coalesce(get("starts", index), scanned_offset))


def _annotation(kind: str, begin_at: Column, covered_text: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        begin_at.alias("begin_at"),
        covered_text.alias("covered_text"),
    )


def annotation_rows(dialogue: DataFrame) -> DataFrame:
    """Return one 'document' row per non-empty raw text and one 'token' row per token in it.

    Case is preserved. A word's leading and trailing punctuation become separate tokens.
    """
    index, start, token, rest, word = map(
        col, ("number", "start", "piece", "rest", "word")
    )
    n_leading = length(token) - length(rest)
    n_trailing = length(rest) - length(word)
    annotations = array(
        _annotation("document", lit(0), when(index == 0, col("spoken_words"))),
        _annotation("token", start, left(token, n_leading)),
        _annotation("token", start + n_leading, word),
        _annotation("token", start + n_leading + length(word), right(rest, n_trailing)),
    )
    return (
        _split_on_whitespace(dialogue)
        .select("*", posexplode_outer("pieces").alias("number", "piece"))
        .withColumns(
            {
                "start": _token_start_offset(index),
                "rest": ltrim(token, lit(EDGE_PUNCTUATION)),
            }
        )
        .withColumn("word", rtrim(rest, lit(EDGE_PUNCTUATION)))
        .select("line_id", inline(annotations))
        .filter(col("covered_text") != "")
        .withColumn("end_at", col("begin_at") + length("covered_text") - 1)
        .select("line_id", "kind", "begin_at", "end_at", "covered_text")
    )


def clean_token_rows(dialogue: DataFrame, stop_words: Iterable[str] = ()) -> DataFrame:
    """Return one row per token, stripped of non-letters, with the offset of its first letter.

    Tokens without letters are dropped, as are stop words (matched case-insensitively).
    """
    is_valid = f"token != '' AND NOT {is_in_sql('lower(token)', stop_words)}"
    valid_indices = array_compact(
        expr(f"transform(tokens, (token, n) -> if({is_valid}, n, NULL))")
    )
    index = col("number")
    first_letter = substring("clean_token", 1, 1)
    begin_at = (
        _token_start_offset(index) + position(first_letter, get("pieces", index)) - 1
    )
    return (
        _split_on_whitespace(dialogue)
        .withColumn("tokens", split(regexp_replace("spaced", r"[^ \p{L}]+", ""), " "))
        .withColumn("survivors", valid_indices)
        .select("*", posexplode_outer("survivors").alias("at", "number"))
        .filter(index.isNotNull())
        .withColumn("clean_token", get("tokens", index))
        .withColumns({"token_no": col("at") + 1, "begin_at": begin_at})
        .select("line_id", "token_no", "clean_token", "begin_at")
    )


def finish_embeddings(
    encoded_df: DataFrame,
    max_annotations: int = 4,
    storage_level: StorageLevel | None = None,
    id_col: str = "encoded_id",
    text_col: str = "spoken_words",
    label_col: str = "sent_multi",
    input_col: str = "sentence_embeddings",
) -> DataFrame:
    """Unpack an encoder's annotations into the columns ``finished_1``, ``finished_2``...

    Rows that failed to encode are kept, with nulls. ``description`` is a snippet of the text. If
    ``storage_level`` is set, the result is persisted and the caller is responsible for unpersisting.
    """
    vectors = col(input_col).embeddings.cast("array<array<double>>")
    embeddings_df = encoded_df.select(
        id_col,
        substring(text_col, 1, SNIPPET_LENGTH).alias("description"),
        label_col,
        coalesce(array_size(vectors), lit(0)).alias("n_annotations"),
        *array_to_columns(vectors, "finished", max_annotations),
    )
    return (
        embeddings_df if storage_level is None else embeddings_df.persist(storage_level)
    )


def preview_embeddings(
    embeddings_df: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the snippet, label and first embedding for up to ``n_rows`` arbitrary rows."""
    return embeddings_df.select("description", "sent_multi", "finished_1").limit(n_rows)


def extract_valid_features(encoded_df: DataFrame, width: int) -> DataFrame:
    """Keep rows whose first embedding has exactly ``width`` finite values; add it as ``features``."""
    vector = get("sentence_embeddings.embeddings", 0)
    # NaN sorts above infinity and a null element makes array_contains null, so both are rejected.
    all_finite = (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)
    valid_df = encoded_df.filter((size(vector) == width) & all_finite)
    return valid_df.withColumn("features", vector.cast("array<double>")).drop(
        "sentence_embeddings"
    )
