"""Brute-force reference implementations of the deduplication rules in pure Python."""

from __future__ import annotations

from collections import Counter

from xxhash import xxh64_intdigest

from tests.llm.corpora import ascii_lower, split_words


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def groups(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, by Hamming distance."""
    roots = {}
    for root in range(len(fingerprints)):
        component = [] if root in roots else [root]
        for node in component:
            roots[node] = root
            distances = (
                (other ^ fingerprints[node]).bit_count() for other in fingerprints
            )
            neighbours = (
                i for i, distance in enumerate(distances) if distance <= max_distance
            )
            component.extend(set(neighbours) - set(component))
    return [roots[node] for node in range(len(fingerprints))]


def remove_repeated_windows(
    texts: list[str | None], width: int = 35
) -> list[list[str]]:
    """Return each text's words, excluding those in any window that repeats in the corpus."""
    tokenized = [split_words(text) for text in texts]
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for words, doc_windows in zip(tokenized, windows, strict=True):
        duplicate_starts = (
            i for i, window in enumerate(doc_windows) if counts[window] > 1
        )
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        result.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return result
