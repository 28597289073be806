"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from moodline.queries import annotations as annotated
from moodline.queries import corpus, dialogue, evaluation, lexicon, speakers
from moodline.sources.tables import Tables


@pytest.fixture
def final_plan(spark, tiny):
    """Return a function that runs a query and lists the operators in its final AQE plan."""

    def get_plan_operators(query):
        df = query(spark, tiny.folder)
        df.toArrow()
        operators, initial_plan_depth = [], None
        for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
            operator = line.lstrip(" :+-")
            depth = len(line) - len(operator)
            if initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = depth if operator == "== Initial Plan ==" else None
                operators.append(re.sub(r"^\*\(\d+\) ", "", operator))
        return operators

    return get_plan_operators


def count(plan, pattern):
    return sum(len(re.findall(pattern, operator)) for operator in plan)


def test_ranking_uses_one_pruned_scan_one_broadcast_join_and_one_shuffle(final_plan):
    plan = final_plan(speakers.speaker_sentiment_ranking)
    assert (
        count(plan, r"^FileScan parquet \[raw_character_text#\d+,spoken_words#\d+\]")
        == 1
    )
    assert (
        count(
            plan, r"PushedFilters: \[IsNotNull\(raw_character_text\), IsNotNull\(spoken"
        )
        == 1
    )
    assert count(plan, "^BroadcastHashJoin") == count(plan, "^Exchange") == 1
    assert count(plan, "Python") == 0


@pytest.mark.parametrize(
    "query",
    [
        dialogue.line_scores,
        annotated.token_annotations,
        annotated.clean_token_annotations,
    ],
)
def test_per_line_queries_avoid_shuffles_and_python_udfs(final_plan, query):
    assert count(final_plan(query), "^Exchange|^Sort|Python") == 0


@pytest.mark.parametrize(
    "query",
    [
        corpus.text_scores,
        corpus.score_histogram,
        corpus.score_density,
        corpus.repeated_line_inflation,
        dialogue.dialogue_completeness,
        lexicon.lexicon_gap_words,
        lexicon.lexicon_usage,
        speakers.speaker_extreme_lines,
        speakers.speaker_ranking_uncertainty,
    ],
)
def test_dialogue_is_scanned_and_tokenised_once(final_plan, query):
    plan = final_plan(query)
    assert count(plan, r"^FileScan parquet \[[^]]*spoken_words") == 1
    assert count(plan, r"regexp_extract_all\(") == 1


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (evaluation.roc_auc, "holdout_predictions"),
        (evaluation.roc_curve, "holdout_predictions"),
        (evaluation.best_decision_thresholds, "holdout_predictions"),
        (evaluation.confusion_matrix, "holdout_predictions"),
        (dialogue.dialogue_csv_ingest, "dialogue_csv"),
        (corpus.labelled_corpus_from_files, "dialogue_csv"),
    ],
)
def test_query_reads_input_once_across_all_jobs(spark, tiny, monkeypatch, query, table):
    original_read = Tables.read
    n_rows = tiny.read(table).count()
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def read_and_count(tables, name):
        df = original_read(tables, name)
        return df.mapInArrow(count_rows, df.schema) if name == table else df

    monkeypatch.setattr(Tables, "read", read_and_count)
    query(spark, tiny.folder).toArrow()
    assert n_read.value == n_rows


def test_extreme_lines_applies_window_group_limit_before_shuffle(final_plan):
    assert (
        count(final_plan(speakers.speaker_extreme_lines), "^WindowGroupLimit.*Partial")
        == 1
    )


@pytest.mark.parametrize("query", [evaluation.roc_auc, evaluation.roc_curve])
def test_score_windows_are_partitioned_by_run_and_band(final_plan, query):
    score_windows = [
        node for node in final_plan(query) if re.match(r"Window .*score#\d+ DESC", node)
    ]
    assert score_windows and all(
        re.search(r"\[run_name#\d+, band#\d+\]", node) for node in score_windows
    )
