"""Tests comparing cleaning, tokenisation and annotation with plain Python on fixed and random texts."""

from __future__ import annotations

import re
import time
from collections import Counter
from itertools import count

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from moodline.functions import text
from moodline.functions.sql_text import is_in_sql, literal
from moodline.models.stages import WordTokenizer, text_stages
from moodline.operators.annotations import annotation_rows, clean_token_rows
from moodline.operators.words import explode_words
from moodline.sources.local_rows import create_local_df
from tests import plain
from tests.helpers import assert_rows, collect_rows
from tests.odd_tables import STOP_WORDS, TEXTS

ALPHABET = [
    *"abI7'_\"():;,.!?-*\\$’é́Б🙂𝒜  ",
    *plain.WHITESPACE_CHARS,
    "  ",
    "the",
    "The",
]
EDGE_PUNCTUATION = ".,;:!?*-()\"'"

text_lists = st.lists(
    st.lists(st.sampled_from(ALPHABET), max_size=25).map("".join),
    min_size=60,
    max_size=60,
)


def evaluate_columns(spark, texts, *columns):
    df = create_local_df(
        spark, [(raw_text,) for raw_text in texts], "spoken_words string"
    )
    return collect_rows(df.select("spoken_words", *columns))


@given(text_lists)
@example([*TEXTS, "ΟΔΟΣ.ΟΔΟΣ İİ STRAßE"])
def test_cleaning_and_tokenisation_match_reference(spark, texts):
    text_col = col("spoken_words")
    columns = (
        text.clean_text(text_col),
        text.word_list(text_col),
        text.tokens(text_col, STOP_WORDS),
    )
    for raw_text, cleaned, words, tokens in evaluate_columns(spark, texts, *columns):
        assert cleaned == plain.clean(raw_text)
        assert words == plain.word_list(raw_text)
        assert tokens == plain.tokens(raw_text, STOP_WORDS)


@given(text_lists)
def test_cleaning_is_idempotent(spark, texts):
    cleaned_col = text.clean_text("spoken_words")
    assert all(
        a == b
        for _, a, b in evaluate_columns(
            spark, texts, cleaned_col, text.clean_text(cleaned_col)
        )
    )


@given(text_lists)
@example(TEXTS)
def test_pipeline_tokenisation_matches_column_expressions(spark, texts):
    df = create_local_df(
        spark, [(raw_text,) for raw_text in texts], "spoken_words string"
    )
    transformed_df = PipelineModel(text_stages(STOP_WORDS)).transform(df)
    expression = text.remove_stop_words(text.word_list("spoken_words"), STOP_WORDS)
    tokens_df = (
        WordTokenizer(STOP_WORDS)
        .transform(transformed_df)
        .select("wo_stop_words", "pieces", expression)
    )
    assert all(a == b == c for a, b, c in collect_rows(tokens_df))


def test_null_texts_stay_null(spark):
    columns = text.word_list("spoken_words"), text.tokens("spoken_words", STOP_WORDS)
    assert evaluate_columns(spark, [None], *columns) == [(None, None, None)]


def test_empty_stop_word_list_removes_nothing(spark):
    assert evaluate_columns(spark, ["The end"], text.tokens("spoken_words", []))[0][
        1
    ] == ["the", "end"]


def build_dialogue_df(spark, texts):
    """Return dialogue rows and their DataFrame: one line per text, then one long concatenated line."""
    lines = list(enumerate([*texts, "".join(texts) * 3]))
    return lines, create_local_df(spark, lines, "line_id bigint, spoken_words string")


def tokenize_with_offsets(raw_text):
    return [
        (match.start(), match.group())
        for match in re.finditer(f"[^{plain.WHITESPACE_CHARS}]+", raw_text)
    ]


@given(text_lists)
@example(TEXTS)
def test_annotation_offsets_match_source_text(spark, texts):
    lines, dialogue_df = build_dialogue_df(spark, texts)
    expected = [
        (n, "document", 0, len(raw_text) - 1, raw_text)
        for n, raw_text in lines
        if raw_text
    ]
    for line_id, raw_text in lines:
        for start, raw_token in tokenize_with_offsets(raw_text):
            word = raw_token.strip(EDGE_PUNCTUATION)
            for token in filter(None, raw_token.partition(word or raw_token)):
                expected.append(
                    (line_id, "token", start, start + len(token) - 1, token)
                )
                start += len(token)
    assert_rows(annotation_rows(dialogue_df), expected)


@given(text_lists)
@example(TEXTS)
def test_clean_token_offsets_start_at_first_letter(spark, texts):
    lines, dialogue_df = build_dialogue_df(spark, texts)
    expected = []
    for line_id, raw_text in lines:
        positions = count(1)
        for start, raw_token in tokenize_with_offsets(raw_text):
            letters = "".join(filter(str.isalpha, raw_token))
            if letters and letters.lower() not in STOP_WORDS:
                expected.append(
                    (
                        line_id,
                        next(positions),
                        letters,
                        start + raw_token.index(letters[0]),
                    )
                )
    assert_rows(clean_token_rows(dialogue_df, STOP_WORDS), expected)


@pytest.mark.parametrize("annotate", [annotation_rows, clean_token_rows])
def test_annotating_long_text_takes_linear_time(spark, annotate):
    long_text_df = create_local_df(
        spark, [(1, "wörd " * 300_000)], "line_id bigint, spoken_words string"
    )
    start_time = time.monotonic()
    assert annotate(long_text_df).agg(F.max("begin_at")).first()[0] == 5 * 299_999
    # This takes about a second; rescanning from the start for each offset would take many minutes.
    assert time.monotonic() - start_time < 60


def test_explode_words_flags_each_distinct_word_once(spark):
    arrays = [(["b", "a", "b", "", "a", "b", "", "c"],), ([],), (None,)]
    rows = collect_rows(
        explode_words(create_local_df(spark, arrays, "words array<string>"), "words")
    )
    assert Counter(word for word, _ in rows) == {"a": 2, "b": 3, "c": 1, "": 2}
    assert sorted(word for word, is_first in rows if is_first) == ["", "a", "b", "c"]


def test_sql_literals_round_trip_special_characters(spark):
    for value in (
        "it's",
        "back\\u0041",
        "${spark.app.name}",
        "%_\n\0",
        "'); --",
        "зло🙂",
        "",
    ):
        is_in_list = expr(is_in_sql("spoken_words", [value]))
        row = evaluate_columns(
            spark, [value], expr(literal(value)).alias("same"), is_in_list
        )[0]
        assert row == (value, value, True)
