"""Score words and lines with a sentiment lexicon.

A *token* is a lower-cased word from cleaned text that has at least three code points and is not a
stop word. A *hit* is a token occurrence that matches a lexicon word. Matching is word by word, so
phrases and negation have no effect.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from moodline.functions import text
from moodline.functions.arrays import total, expand_struct_once
from moodline.functions.labels import STRICT_THRESHOLDS, Thresholds, three_class_label
from moodline.functions.sql_text import is_in_sql
from moodline.operators.dialogue import rename_speaker_column, filter_complete_lines
from moodline.operators.words import aggregate_matches, join_words

MAX_INLINE_ENTRIES = 20_000
MAX_INLINE_CHARACTERS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20

_HASH_TABLE_BYTES_PER_ENTRY = 80


class LexiconScorer:
    """Score text using a lexicon (unique ``word``, ``valence``) and a stop word list.

    The lexicon's size is measured once and selects one of three equivalent strategies. A typical
    lexicon is inlined into the query plan, so lines are scored without a join. A larger one uses a
    broadcast join, and one too large to broadcast uses a shuffle join. Stop words default to
    MLlib's English list.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        stop_words: Iterable[str] | None = None,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        if stop_words is None:
            stop_words = text.english_stop_words()
        self.lexicon = lexicon.select("word", "valence")
        self.stop_words = sorted(set(stop_words))
        self._max_inline_entries = max_inline_entries
        self._max_broadcast_bytes = max_broadcast_bytes

    @cached_property
    def _inline_valences(self) -> dict[str, int] | None:
        entries = self.lexicon.take(self._max_inline_entries + 1)
        n_characters = sum(len(word) for word, _ in entries)
        if (
            len(entries) > self._max_inline_entries
            or n_characters > MAX_INLINE_CHARACTERS
        ):
            return None
        valences = dict(sorted(entries))
        _validate_unique_words(len(entries), len(valences))
        return valences

    @cached_property
    def is_small(self) -> bool:
        """Whether the lexicon is small enough to broadcast. Raises on duplicate words."""
        if self._inline_valences is not None:
            return True
        size = F.sum(octet_length("word") + _HASH_TABLE_BYTES_PER_ENTRY)
        n_bytes, *counts = self.lexicon.agg(
            size, count("*"), count_distinct("word")
        ).first()
        _validate_unique_words(*counts)
        return n_bytes <= self._max_broadcast_bytes

    def is_stop_word(self, column: str) -> Column:
        """Check whether the word in ``column`` is a stop word."""
        return expr(is_in_sql(column, self.stop_words))

    def is_token(self, column: str) -> Column:
        """Check whether the word in ``column`` meets the minimum length and is not a stop word."""
        return (length(column) >= text.MIN_TOKEN_LENGTH) & ~self.is_stop_word(column)

    def join(self, words: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``words`` to the lexicon on ``word`` to look up ``valence``."""
        return join_words(words, self.lexicon, how, self.is_small)

    def score(self, texts: DataFrame) -> DataFrame:
        """Score the ``spoken_words`` of each row independently.

        Adds ``cleaned``, ``tokens``, ``hits`` (structs of ``word`` and ``valence``), ``n_tokens``,
        ``n_hits`` and ``score`` (the sum of the hits' valences, or null if there are no hits).
        """
        not_stop_word_sql = f"NOT {is_in_sql('w', self.stop_words)}"
        df = (
            texts.withColumn(
                "_words", text.words("spoken_words", text.MIN_TOKEN_LENGTH)
            )
            .withColumn("tokens", expr(f"filter(_words, w -> {not_stop_word_sql})"))
            .withColumn("n_tokens", array_size("tokens").cast("bigint"))
        )
        if self._inline_valences is not None:
            df = df.withColumn("hits", self._hits_among("_words"))
        else:
            hit = when(col("valence").isNotNull(), struct("word", "valence"))
            aggregates = [collect_list(hit).alias("hits")]
            df = df.drop("_words")
            df = aggregate_matches(
                df, "tokens", self.lexicon, aggregates, self.is_small
            )
        n_hits = array_size("hits").cast("bigint")
        score = when(n_hits > 0, total("hits.valence"))
        df = df.withColumn(
            "_sums", struct(n_hits.alias("n_hits"), score.alias("score"))
        )
        cleaned = text.clean_text("spoken_words").alias("cleaned")
        return df.select("*", expand_struct_once("_sums"), cleaned).drop(
            "_words", "_sums"
        )

    def score_lines(self, dialogue: DataFrame) -> DataFrame:
        """Apply ``score`` to the dialogue rows that have both a speaker and text."""
        return self.score(filter_complete_lines(dialogue))

    def token_valences(self, dialogue: DataFrame) -> DataFrame:
        """Return one row per token, replacing the text with ``word`` and a nullable ``valence``."""
        candidate_tokens = text.words("spoken_words", text.MIN_TOKEN_LENGTH)
        words = filter_complete_lines(dialogue).withColumn(
            "word", explode(candidate_tokens)
        )
        return self.join(
            words.drop("spoken_words").filter(~self.is_stop_word("word")), "left"
        )

    def hit_rows(self, dialogue: DataFrame) -> DataFrame:
        """Return the ``token_valences`` rows that match a lexicon word."""
        return self.token_valences(dialogue).filter(col("valence").isNotNull())

    def _hits_among(self, words_col: str) -> Column:
        """Look words up in one hash set per valence; a map literal would be searched linearly."""
        stop_words = set(self.stop_words)
        matchable_words = [
            word for word in self._inline_valences if word not in stop_words
        ]
        by_valence = defaultdict(list)
        for word in matchable_words:
            by_valence[self._inline_valences[word]].append(word)
        most_common, *other_valences = sorted(
            by_valence, key=lambda v: -len(by_valence[v])
        ) or [0]
        branches = [
            f"if({is_in_sql('w', by_valence[v])}, {v}, NULL)" for v in other_valences
        ]
        valence_sql = f"coalesce({', '.join([*branches, str(most_common)])})"
        return expr(
            f"transform(filter({words_col}, w -> {is_in_sql('w', matchable_words)}),"
            f" w -> named_struct('word', w, 'valence', {valence_sql}))"
        )


def _validate_unique_words(n_entries: int, n_distinct_words: int) -> None:
    if n_distinct_words < n_entries:
        raise ValueError("the lexicon lists a word twice")


def label_lines(
    dialogue: DataFrame,
    scorer: LexiconScorer,
    thresholds: Thresholds = STRICT_THRESHOLDS,
) -> DataFrame:
    """Score lines and add the three-class label ``sent_multi``, null for unscored lines."""
    label = three_class_label(col("score"), thresholds)
    return scorer.score_lines(dialogue).withColumn("sent_multi", label)


def completeness(dialogue: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Return one row with the number of rows remaining after each stage of scoring.

    The other counts are aggregated while grouping by scored text, so the dialogue is scanned once.
    Rows without a hit share the null key and are partially aggregated before the shuffle.
    """
    has_speaker = col("raw_char").isNotNull()
    has_text = col("spoken_words").isNotNull()
    flagged_lines = rename_speaker_column(dialogue).select(
        has_speaker.alias("has_speaker"),
        has_text.alias("has_text"),
        when(has_speaker & has_text, col("spoken_words"))
        .otherwise("")
        .alias("spoken_words"),
    )
    conditions = {
        "n_rows": lit(True),
        "n_null_speaker": ~col("has_speaker"),
        "n_null_text": ~col("has_text"),
        "n_kept": col("has_speaker") & col("has_text"),
        "n_with_token": col("n_tokens") > 0,
        "n_with_hit": col("n_hits") > 0,
    }
    counts_per_text = (
        scorer.score(flagged_lines)
        .groupBy(when(conditions["n_with_hit"], col("cleaned")).alias("scored_text"))
        .agg(
            *(
                count_if(condition).alias(metric)
                for metric, condition in conditions.items()
            )
        )
    )
    return counts_per_text.agg(
        *(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in conditions),
        count("scored_text").alias("n_scored_texts"),
    )
