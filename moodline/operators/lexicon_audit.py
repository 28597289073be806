"""Audit a lexicon against the dialogue: entry usage, coverage gaps and false matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    posexplode_outer,
    size,
    when,
)

from moodline.functions import text
from moodline.operators.dialogue import filter_complete_lines
from moodline.operators.scoring import LexiconScorer
from moodline.operators.words import join_words, explode_words

# Words that negate the next word, as spelled after apostrophes are stripped.
NEGATORS = (
    "no",
    "not",
    "never",
    "dont",
    "doesnt",
    "didnt",
    "isnt",
    "wasnt",
    "cant",
    "wont",
)


def entry_usage(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Return hit, line and speaker counts and total valence per entry; zeros for unused entries."""
    usage = (
        explode_words(scorer.score_lines(dialogue), "hits.word", "raw_char")
        .groupBy("word")
        .agg(
            count("*").alias("n_hits"),
            count_if("is_first").alias("n_lines"),
            count_distinct("raw_char").alias("n_speakers"),
        )
    )
    entries = scorer.lexicon.join(usage, "word", "left").fillna(0, usage.columns[1:])
    return entries.withColumn("contribution", col("n_hits") * col("valence"))


def gap_words(
    dialogue: DataFrame, scorer: LexiconScorer, min_count: int = 5
) -> DataFrame:
    """Find frequent tokens missing from the lexicon, with the mean score of their lines."""
    line_score = when(col("is_first"), col("score"))
    frequent_tokens = (
        explode_words(scorer.score_lines(dialogue), "tokens", "score")
        .groupBy("word")
        .agg(
            count("*").alias("n_occurrences"),
            count_if("is_first").alias("n_lines"),
            count(line_score).alias("n_scored_lines"),
            avg(line_score).alias("mean_line_score"),
        )
        .filter(col("n_occurrences") >= min_count)
    )
    return scorer.join(frequent_tokens, "left_anti")


def contraction_hits(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Find hits caused by stripping apostrophes, as when "he'll" becomes "hell".

    If the written form is itself a stop word (``is_stop_word``), the hit is a clear false positive.
    """
    contractions = (
        filter_complete_lines(dialogue)
        .filter(col("spoken_words").contains("'"))
        .select(
            explode(text.extract_apostrophe_words("spoken_words")).alias("written_form")
        )
        .groupBy("written_form")
        .agg(count("*").alias("n_hits"))
        .withColumn("word", text.strip_apostrophes("written_form"))
    )
    return scorer.join(contractions.filter(scorer.is_token("word"))).select(
        "written_form",
        "word",
        "valence",
        "n_hits",
        (col("n_hits") * col("valence")).alias("contribution"),
        scorer.is_stop_word("written_form").alias("is_stop_word"),
    )


def count_negated_hits(
    dialogue: DataFrame, scorer: LexiconScorer, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Count how often each lexicon word directly follows a negator, as in "not good".

    Words that are never negated are omitted. Scoring ignores negation; ``misread_valence`` is the
    total valence of the negated hits.
    """
    previous_word = get("words", col("at") - 1)
    tokens = (
        filter_complete_lines(dialogue)
        .select(text.words("spoken_words").alias("words"))
        .select("*", posexplode_outer("words").alias("at", "word"))
        .select("word", previous_word.isin(list(negators)).alias("is_negated"))
        .filter(scorer.is_token("word"))
    )
    return (
        scorer.join(tokens)
        .groupBy("word", "valence")
        .agg(count("*").alias("n_hits"), count_if("is_negated").alias("n_negated"))
        .filter(col("n_negated") > 0)
        .withColumn("misread_valence", col("n_negated") * col("valence"))
    )


def missed_phrases(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Count occurrences of multi-word lexicon entries, which scoring can never match.

    Candidates are found by joining on the first word of each phrase, then filtered by comparing
    the full phrase. Overlapping matches are all counted.
    """
    phrases = scorer.lexicon.select(
        col("word").alias("entry"), "valence", text.words("word").alias("phrase")
    ).filter(size("phrase") > 1)
    max_length = phrases.agg(F.max(size("phrase"))).scalar()

    ngrams = (
        filter_complete_lines(dialogue)
        .select("line_id", text.words("spoken_words").alias("words"))
        .select("*", posexplode_outer("words").alias("at", "word"))
        .select(
            "line_id",
            "word",
            F.slice("words", col("at") + 1, max_length).alias("ahead"),
        )
    )
    phrases_by_first_word = phrases.select(
        "entry", "phrase", get("phrase", 0).alias("word")
    )
    phrase_counts = (
        join_words(ngrams, phrases_by_first_word, "inner", scorer.is_small)
        .filter(F.slice("ahead", 1, size("phrase")) == col("phrase"))
        .groupBy("entry")
        .agg(
            count("*").alias("n_occurrences"),
            count_distinct("line_id").alias("n_lines"),
        )
    )
    return (
        phrases.join(phrase_counts, "entry", "left")
        .fillna(0, ["n_occurrences", "n_lines"])
        .select(
            col("entry").alias("word"),
            "valence",
            "n_occurrences",
            "n_lines",
            (col("n_occurrences") * col("valence")).alias("missed_valence"),
        )
    )
