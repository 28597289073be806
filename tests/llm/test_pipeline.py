"""Test the corpus pipeline: per stage on handcrafted cases, and end to end against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from moodline.llm import queries
from moodline.llm.frames import stored
from moodline.llm.tables import CORPUS_SCHEMAS, tokenizer_file
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, data_folder, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    split_words,
)

FOLDER = data_folder("sf0.001")


def make_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    docs = create_local_df(spark, full_rows, CORPUS_SCHEMAS["documents"]).coalesce(2)
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "has_text"], lit("clash"))
    )


def test_passage_removal_only_modifies_documents_with_duplicates(spark):
    shared_passage = generate_text("shared", 50)
    rows = [
        (1, f"Start.\n{shared_passage}\nEnd."),
        (2, shared_passage),
        (3, " left\talone\n"),
        (4, None),
        (5, ""),
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, rows), FOLDER
    )
    expected = [
        (1, "Start.\nEnd.", 11),
        (3, " left\talone\n", 12),
        (4, None, None),
        (5, "", 0),
    ]
    assert_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]]
)
def test_all_stages_handle_edge_cases_and_empty_input(spark, rows):
    docs = make_documents_df(spark, rows)
    *cleaning_stages, (_, encode) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in cleaning_stages:
        cleaned_df = stored(stage(spark, docs, FOLDER), name)
        assert cleaned_df.dtypes == docs.select(corpus_pipeline.DOCUMENT_COLUMNS).dtypes
        assert set(collect_rows(cleaned_df.select("doc_id", "text"))) <= set(rows)
    assert encode(spark, docs, FOLDER).count() == len(rows)


def test_pipeline_matches_brute_force_end_to_end(spark):
    accepted_ids = {
        row[0] for row in collect_rows(queries.quality_scores(spark, FOLDER)) if row[3]
    }
    texts = {doc["doc_id"]: doc["text"] for doc in table(FOLDER, "documents")}
    sorted_accepted_ids = sorted(accepted_ids)
    component_ids = plain.groups(
        [plain.simhash(texts[doc_id]) for doc_id in sorted_accepted_ids]
    )
    deduped_ids = [sorted_accepted_ids[i] for i in sorted(set(component_ids))]
    remaining_words = plain.remove_repeated_windows(
        [texts[doc_id] for doc_id in deduped_ids]
    )
    deduped_texts = {
        doc_id: " ".join(words)
        for doc_id, words in zip(deduped_ids, remaining_words, strict=True)
        if words
    }
    benchmark_texts = [
        " ".join(split_words(item["text"])) for item in table(FOLDER, "benchmark")
    ]
    clean_texts = {
        doc_id: text
        for doc_id, text in deduped_texts.items()
        if not any(item in text for item in benchmark_texts)
    }
    assert (
        len(texts) > len(sorted_accepted_ids) > len(deduped_ids)
        and len(deduped_texts) > len(clean_texts) > len(texts) / 2
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BPE_FILE))
    expected = [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in clean_texts.items()
    ]
    assert_rows(
        corpus_pipeline.run(spark, FOLDER).select("doc_id", "token_ids"), expected
    )
