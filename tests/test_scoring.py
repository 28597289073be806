"""Tests for lexicon scores, labels and speaker statistics on data small enough to check by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from moodline import LexiconScorer, Thresholds
from moodline.operators import corpus, estimates, lexicon_audit, scoring, speakers
from moodline.operators.dialogue import explode_tokens
from moodline.sources.local_rows import create_local_df
from moodline.sources.tables import Tables
from tests.helpers import assert_rows, collect_rows

LEXICON_SCHEMA = "word string, valence int"


def test_rejects_overlapping_thresholds():
    with pytest.raises(ValueError, match="overlap"):
        Thresholds(low=1, high=1, inclusive=True)


def test_score_equal_to_mean_is_labelled_negative(spark):
    scores_df = create_local_df(spark, [(1,), (2,), (3,)], "weighted_sum bigint")
    labelled_df = corpus.label_texts(scores_df).drop("sent_multi")
    assert_rows(labelled_df, [(1, "negative"), (2, "negative"), (3, "positive")])


def test_speakers_are_sorted_by_line_count_descending(sketch):
    counts = collect_rows(speakers.count_lines_per_speaker(sketch))
    assert counts == [("Ada", 3), ("Bo", 3), ("Cy", 2), ("Di", 2)]


def test_token_profile_filters_by_speaker(sketch, sketch_scorer):
    profile_df = speakers.compute_token_profile(sketch, sketch_scorer, ["Bo", "Nobody"])
    assert_rows(profile_df, [("Bo", 4, 2, 1, 1, 0.5, -0.5)])


@pytest.mark.parametrize(
    "operator",
    [
        corpus.text_totals,
        corpus.repetition_inflation,
        scoring.completeness,
        speakers.speaker_totals,
        speakers.extreme_lines,
        speakers.driving_words,
        estimates.speaker_vocabulary_sizes,
        lexicon_audit.entry_usage,
        lexicon_audit.gap_words,
        lexicon_audit.contraction_hits,
        lexicon_audit.missed_phrases,
    ],
)
def test_lexicon_too_large_to_broadcast_gives_same_results(odd, operator):
    size_limits = {"max_inline_entries": 3, "max_broadcast_bytes": 100}
    shuffle_scorer = LexiconScorer(odd.scorer.lexicon, odd.stop_words, **size_limits)
    assert odd.scorer.is_small and not shuffle_scorer.is_small
    assert_rows(
        operator(odd.dialogue, shuffle_scorer), operator(odd.dialogue, odd.scorer)
    )


def test_lexicon_too_large_to_inline_is_broadcast(spark, odd):
    unused_entries_df = spark.range(scoring.MAX_INLINE_ENTRIES).selectExpr(
        "'unused' || id", "1"
    )
    scorer = LexiconScorer(odd.scorer.lexicon.union(unused_entries_df), odd.stop_words)
    assert scorer.is_small
    expected = corpus.text_totals(odd.dialogue, odd.scorer)
    assert_rows(corpus.text_totals(odd.dialogue, scorer), expected)


def test_empty_lexicon_scores_no_lines(spark, sketch):
    scorer = LexiconScorer(create_local_df(spark, [], LEXICON_SCHEMA), stop_words=[])
    assert collect_rows(scoring.completeness(sketch, scorer)) == [
        (12, 1, 1, 10, 8, 0, 0)
    ]


@pytest.mark.parametrize(
    "bounds", [(9, 999), (1, 999), (1, 0)], ids=["plan", "broadcast", "join"]
)
def test_rejects_lexicon_with_duplicate_words(spark, sketch, bounds):
    lexicon_df = create_local_df(spark, [("good", 3), ("good", 1)], LEXICON_SCHEMA)
    with pytest.raises(ValueError, match="twice"):
        LexiconScorer(lexicon_df, [], *bounds).score_lines(sketch)


def test_supports_large_stop_word_list(spark, sketch, sketch_scorer, tmp_path):
    tables = Tables(spark, str(tmp_path))
    stop_words_df = spark.range(25_000).selectExpr(
        "if(id = 24999, 'bad', 'unused' || id) AS word"
    )
    stop_words_df.write.parquet(tables.path("stop_words"))
    long_list_scorer = LexiconScorer(sketch_scorer.lexicon, tables.stop_words)
    short_list_scorer = LexiconScorer(sketch_scorer.lexicon, ["bad"])
    assert_rows(
        corpus.score_texts(sketch, long_list_scorer),
        corpus.score_texts(sketch, short_list_scorer),
    )
    assert_rows(
        explode_tokens(sketch, long_list_scorer.stop_words),
        explode_tokens(sketch, ["bad"]),
    )
