"""Text cleaning and tokenisation.

Only ASCII whitespace counts: no-break spaces and other Unicode separators stay inside words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    split,
    when,
)

from moodline.functions.sql_text import filter_array, is_in_sql

# Punctuation marks replaced with spaces during cleaning.
PUNCTUATION = '_"():;,.!?-'
MIN_TOKEN_LENGTH = 3

# An explicit character class compiles to one bit-set lookup; using \s makes it a chain of checks.
_NON_SPACE_SEPARATORS = rf"\t\n\x0B\f\r{PUNCTUATION}"
_SEPARATORS = f" {_NON_SPACE_SEPARATORS}"
_ONLY_SEPARATORS_PATTERN = rf"\A'*+[{_SEPARATORS}]['{_SEPARATORS}]*+\z"


def english_stop_words() -> list[str]:
    """Return MLlib's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def strip_apostrophes(text: Column | str) -> Column:
    """Remove ASCII apostrophes, so that a contraction becomes one word."""
    return replace(text, lit("'"))


def replace_punctuation_with_spaces(text: Column | str) -> Column:
    """Replace each punctuation mark with a space, without trimming or collapsing whitespace."""
    return regexp_replace(text, f"[{PUNCTUATION}]", " ")


def clean_text(text: Column | str) -> Column:
    """Remove apostrophes and replace punctuation with spaces. This is idempotent."""
    return replace_punctuation_with_spaces(strip_apostrophes(text))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Clean and lowercase the text, then extract words of at least ``min_length`` code points.

    Treating punctuation as a delimiter avoids a separate replacement pass. Only text containing a
    capital sigma needs that pass first: its lowercase form depends on whether it ends a word.
    """
    cleaned = when(contains(text, lit("Σ")), clean_text(text)).otherwise(
        strip_apostrophes(text)
    )
    word_pattern = f"[^{_SEPARATORS}]{{{min_length},}}"
    return regexp_extract_all(lower(cleaned), lit(word_pattern), 0)


def remove_stop_words(token_array: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from an array of cleaned tokens, preserving order and duplicates.

    Cleaning has already removed apostrophes, so "don't" is kept as "dont".
    """
    matchable_stop_words = [word for word in stop_words if "'" not in word]
    return filter_array(
        token_array, f"piece -> NOT {is_in_sql('piece', matchable_stop_words)}"
    )


def tokens(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Tokenise raw text for sentiment scoring, dropping short words and stop words."""
    long_stop_words = [word for word in stop_words if len(word) >= MIN_TOKEN_LENGTH]
    return remove_stop_words(words(text, MIN_TOKEN_LENGTH), long_stop_words)


def word_list(text: Column | str) -> Column:
    """Clean raw text and split it like MLlib's ``Tokenizer``, but propagate nulls.

    Every whitespace character is a delimiter. Leading and interior empty tokens are kept and
    trailing ones are dropped, so an empty string yields one empty token and a blank string none.
    """
    # Splitting on a literal space avoids a regex, which ``split`` would recompile for every row.
    normalised = regexp_replace(
        strip_apostrophes(text), f"[{_NON_SPACE_SEPARATORS}]", " "
    )
    token_array = split(rtrim(lower(normalised)), " ")
    return when(rlike(text, lit(_ONLY_SEPARATORS_PATTERN)), array()).otherwise(
        token_array
    )


def extract_letter_tokens(text: Column | str) -> Column:
    """Extract lowercased runs of Unicode letters; digits and combining marks act as delimiters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def extract_apostrophe_words(text: Column | str) -> Column:
    """Extract lowercased words containing an ASCII apostrophe, preserving the apostrophe."""
    return regexp_extract_all(
        lower(replace_punctuation_with_spaces(text)), lit(r"(?<!\S)[^\s']*+'\S*"), 0
    )
