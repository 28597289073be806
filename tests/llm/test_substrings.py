"""Test repeated-passage removal against brute-force counting of word windows."""

from __future__ import annotations

import random

import pytest

from moodline.llm import queries
from moodline.llm.substrings import remove_repeated_passages
from tests.helpers import assert_rows, data_folder, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_sql,
    split_words,
)


def assert_matches_brute_force(spark, rows, width, passes):
    deduped_df = remove_repeated_passages(documents(spark, rows), width, passes)
    remaining_words = plain.remove_repeated_windows([text for _, text in rows], width)
    expected = [
        (doc_id, len(split_words(text)), len(split_words(text)) - len(words), words)
        for (doc_id, text), words in zip(rows, remaining_words, strict=True)
    ]
    assert_rows(
        [(*row[:3], split_words(row[4])) for row in collect_rows(deduped_df)], expected
    )


@pytest.mark.parametrize(("width", "passes"), [(1, 1), (6, 3)])
def test_matches_brute_force_on_random_small_vocabulary_texts(spark, width, passes):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abcde", k=rng.randint(0, 60))) + f" {i}"
        for i in range(90)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), width, passes)


def test_handles_edge_cases_long_texts_and_skew(spark):
    shared_passage = generate_text("shared", 60)
    duplicate_text = generate_text("twice", 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (
                100 + i,
                f"{generate_text(i, 20)}\n{shared_passage} {generate_text(-i, 5)}",
            )
            for i in range(200)
        ),
        (-(2**63), f"{generate_text('huge', 450_000)} {shared_passage} end"),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_text("same id", 80)),
        (None, f"first {shared_passage}"),
        (None, generate_text("no id", 80)),
        (51, "again " * 36),
        (52, "once " * 35),
    ]
    assert_matches_brute_force(spark, rows, 35, 2)


def test_spans_are_maximal_and_remaining_text_keeps_whitespace(spark):
    rows = [
        (1, " Keep\tthis a b c d\nand é\n\nx y  "),
        (2, "a  b"),
        (3, "c d mid x y"),
        (4, "A B"),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), 2, keep=["doc_id", "spans", "key"]
    )
    assert deduped_df.columns == [
        "doc_id",
        "key",
        "n_words",
        "n_removed",
        "spans",
        "kept_text",
    ]
    assert_rows(
        deduped_df.select("doc_id", "key", "spans.start", "spans.end", "kept_text"),
        [
            (1, "clash", [2, 8], [6, 10], " Keep\tthis and é"),
            (2, "clash", [0], [2], ""),
            (3, "clash", [0, 3], [2, 5], "mid"),
            (4, "clash", [], [], "A B"),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert_matches_brute_force(spark, rows, 35, 1)


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.001")
    expected = run_reference_sql(folder, "repeated_passage_removal")
    assert_rows(queries.repeated_passage_removal(spark, folder), expected)
