"""Tests for benchmark overlap detection against a brute-force alignment search."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from moodline.llm import decontamination, queries
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, data_folder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table

BENCHMARK_ITEM = generate_text("item", 30)


def benchmark(spark, items):
    return create_local_df(spark, list(items), "item_id bigint, text string")


def find_alignments(words: list[str], item: list[str]) -> list[tuple]:
    """Return (document start, document end, item start, match count) per overlapping alignment."""
    span, alignments = min(len(item), 16), []
    min_matches = span - span * 3 // 16
    for shift in range(-len(item), len(words)):
        positions = range(max(shift, 0), min(shift + len(item), len(words)))
        matches = [pos for pos in positions if words[pos] == item[pos - shift]]
        span_starts = [
            i
            for i, end in enumerate(matches[min_matches - 1 :])
            if end - matches[i] < span
        ]
        if span_starts and len(item) >= 8:
            first = span_starts[0]
            last = span_starts[-1] + min_matches - 1
            alignments.append(
                (
                    matches[first],
                    matches[last] + 1,
                    matches[first] - shift,
                    last - first + 1,
                )
            )
    return alignments


@pytest.mark.parametrize("length", range(decontamination.MIN_ITEM_WORDS, 17))
def test_seed_masks_cover_all_allowed_substitutions(length):
    pattern = re.compile(
        "|".join(mask.replace("0", ".") for mask in decontamination.SEED_MASKS)
    )
    max_substitutions = (
        length * decontamination.MAX_SUBSTITUTIONS // decontamination.SPAN_WORDS
    )
    for substituted in combinations(range(length), max_substitutions):
        assert pattern.search(
            "".join("0" if i in substituted else "1" for i in range(length))
        )


@pytest.mark.parametrize("max_broadcast_seeds", [10**6, 0])
def test_overlaps_match_brute_force(spark, max_broadcast_seeds):
    rng = random.Random(3)
    items = [
        generate_text(i, length).split()
        for i, length in enumerate([7, 8, 11, 14, 16, 25, 30])
    ]
    texts = []
    for i in range(250):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1, 9]) :]
        mutated = [
            f"x{pos}" if rng.random() < 0.15 else word
            for pos, word in enumerate(excerpt)
        ]
        texts.append(
            [
                *generate_text(-i, rng.choice([0, 30])).split(),
                *mutated,
                *["end"] * (i % 2),
            ]
        )
    expected = [
        (doc_id, item_id, *alignment)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for alignment in find_alignments(words, item)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    item_rows = enumerate(map(" ".join, items))
    overlaps_df = decontamination.find_overlaps(
        docs_df, benchmark(spark, item_rows), max_broadcast_seeds=max_broadcast_seeds
    )
    assert 60 < len(expected) < 200
    assert_rows(overlaps_df, expected)


def test_report_and_filter_agree_on_edge_cases(spark):
    fragments = " ".join(BENCHMARK_ITEM.split()[:10]), " ".join(
        BENCHMARK_ITEM.split()[10:20]
    )
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, *fragments]),
        (None, "no id"),
        (50, "the id of a leak"),
    ]
    obfuscated = BENCHMARK_ITEM.upper().replace(" ", "”,\n“")
    contaminated = [
        (50, BENCHMARK_ITEM),
        (50, BENCHMARK_ITEM),
        (None, obfuscated),
        (51, f"{generate_text(1, 400_000)} {BENCHMARK_ITEM}"),
    ]
    docs_df = documents(spark, clean + contaminated)
    benchmark_df = benchmark(
        spark,
        [
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM.title()),
            (1, None),
            (2, ""),
            (3, "one"),
        ],
    )
    assert_rows(
        decontamination.contamination_report(docs_df, benchmark_df),
        [
            *((doc_id, False, 0, 0) for doc_id, _ in clean),
            *((doc_id, True, 1, 30) for doc_id, _ in contaminated),
        ],
    )
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEM)])
    benchmark_df = benchmark(spark, [(1, BENCHMARK_ITEM)])
    assert_rows(
        decontamination.contamination_report(docs_df, benchmark_df.limit(0)),
        [(1, False, 0, 0)],
    )
    assert decontamination.contamination_report(
        docs_df.limit(0), benchmark_df
    ).isEmpty()


def test_query_flags_contaminated_sample_documents(spark):
    def get_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    folder = data_folder("sf0.01")
    item_ngrams = set().union(
        *(get_ngrams(item["text"]) for item in table(folder, "benchmark"))
    )
    expected = [
        (d["doc_id"], bool(get_ngrams(d["text"]) & item_ngrams))
        for d in table(folder, "documents")
    ]
    report_df = queries.benchmark_contamination(spark, folder)
    assert_rows(report_df.select("doc_id", "contaminated"), expected)
