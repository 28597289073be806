"""Interpolated Kneser-Ney character models (Chen and Goodman 1999) stored in sorted hash arrays.

A model predicts each letter of a word, and the end of the word, from the previous three symbols.
The context resets at word boundaries, so a text's likelihood is the product of its word
likelihoods. Each n-gram is packed into a 64-bit integer as four 16-bit symbols, with the predicted
symbol in the lowest bits and 0 marking a word boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from moodline.llm.arrays import lookup_sorted, mix64, lengths_to_offsets
from moodline.llm.words import SPACE, code_points, fold

ORDER = 4
SYMBOL_BITS = 16
N_SYMBOLS = 1 << SYMBOL_BITS


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the lowercased letter runs in all texts, and each text's offset."""
    codepoints, offsets = code_points(fold(texts, "LM"))
    symbols = np.where(codepoints == SPACE, 0, codepoints % (N_SYMBOLS - 1) + 1).astype(
        np.uint64
    )
    symbols = np.insert(symbols, offsets[1:], 0)

    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols != 0
        ngrams |= prev_symbols * in_word << SYMBOL_BITS * lag
    is_valid = ngrams != 0
    return (
        ngrams[is_valid],
        lengths_to_offsets(is_valid)[offsets + np.arange(len(offsets))],
    )


def estimate_discount(n1: int | Column, n2: int | Column) -> float | Column:
    """Estimate one order's discount, in (0, 1), from the numbers of n-grams seen once and twice."""
    return (n1 + 3) / (n1 + 2 * n2 + 4)


@dataclass(frozen=True)
class Level:
    """Discounted probabilities (``shares``) and backoff weights (``leftovers``) for one order."""

    gram_hashes: np.ndarray
    shares: np.ndarray
    history_hashes: np.ndarray
    leftovers: np.ndarray


@dataclass(frozen=True)
class KneserNey:
    """Character model for one language, with levels in ascending n-gram order."""

    levels: list[Level]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Build a smoothed model from the counts of a language's distinct n-grams."""
        levels = []
        for order in range(ORDER, 0, -1):
            levels.insert(0, _build_level(ngrams, counts))
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(_suffix(ngrams, order - 1), return_counts=True)
        return cls(levels)

    def log2_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log2 probability of each n-gram's last symbol given its context."""
        probs = np.full(len(ngrams), 1 / N_SYMBOLS)
        for order, level in enumerate(self.levels, 1):
            suffixes = _suffix(ngrams, order)
            history_hashes = mix64(suffixes >> SYMBOL_BITS)
            probs *= lookup_sorted(
                level.history_hashes, level.leftovers, history_hashes, 1.0
            )
            probs += lookup_sorted(
                level.gram_hashes, level.shares, mix64(suffixes), 0.0
            )
        return np.log2(probs)


def _suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * length) - 1)


def _build_level(ngrams: np.ndarray, counts: np.ndarray) -> Level:
    discount = estimate_discount(
        np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    )
    history_hashes, history_ids = np.unique(
        mix64(ngrams >> SYMBOL_BITS), return_inverse=True
    )
    history_totals = np.bincount(history_ids, counts)
    backoff_weights = discount * np.bincount(history_ids) / history_totals
    hashes = mix64(ngrams)
    discounted_probs = (counts - discount) / history_totals[history_ids]
    sort_idx = np.argsort(hashes)
    return Level(
        hashes[sort_idx], discounted_probs[sort_idx], history_hashes, backoff_weights
    )
