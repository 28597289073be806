"""Test lattice likelihoods against exhaustive segmentation, and word scores against word counts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from moodline.llm import lattice, queries
from moodline.llm.lattice import SubwordModel
from moodline.llm.lm_scoring import score_documents
from moodline.llm.tables import tokenizer_file
from moodline.operators.words import join_words
from tests.helpers import assert_rows, data_folder, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    assign_fold,
    generate_text,
    run_reference_sql,
    table,
    split_words,
)

WEIGHTS = {
    b" ": 3,
    b" a": 5,
    b"a": 9,
    b"b": 7,
    b"ab": 4,
    b"aba": 2,
    b" ba": 1,
    "é".encode(): 2,
}
ALL_WEIGHTS = {bytes([byte]): 1 for byte in range(256) if not 9 <= byte <= 13} | WEIGHTS
MODEL = SubwordModel.from_weights(WEIGHTS)
WORDS = ["a", "abab", "baba", "ababaab", "zéa", "漢", "\x00"]


def iter_segmentations(data: bytes) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in ALL_WEIGHTS:
            yield from ([data[:end], *rest] for rest in iter_segmentations(data[end:]))


def chance(pieces: list[bytes], per_piece: float = 1.0) -> float:
    return math.prod(
        per_piece * ALL_WEIGHTS[p] / sum(ALL_WEIGHTS.values()) for p in pieces
    )


@pytest.fixture(scope="module")
def vocabulary():
    return SubwordModel.from_sentencepiece(tokenizer_file(queries.SUBWORD_FILE))


@pytest.fixture(params=[1, 2, 5, 4096])
def any_sections(request, monkeypatch):
    """Override the section size so that even short test words are processed in sections."""
    monkeypatch.setattr(lattice, "_SECTION_BYTES", request.param)


def test_forward_algorithm_sums_over_all_segmentations(any_sections):
    expected = [
        sum(map(chance, iter_segmentations(f" {word}".encode()))) for word in WORDS
    ]
    np.testing.assert_allclose(MODEL.log_likelihoods(pa.array(WORDS)), np.log(expected))


def test_expected_counts_are_weighted_by_segmentation_probability(any_sections):
    expected = Counter()
    for occurrences, word in enumerate(WORDS, 1):
        paths = list(iter_segmentations(f" {word}".encode()))
        for path in paths:
            for piece in path:
                expected[piece] += occurrences * chance(path) / sum(map(chance, paths))
    counts = MODEL.expected_counts(pa.array(WORDS), np.arange(1, len(WORDS) + 1))
    pieces_in_node_order = sorted(expected, key=lambda piece: (len(piece), piece))
    np.testing.assert_allclose(
        counts[counts > 0], [expected[piece] for piece in pieces_in_node_order]
    )


def test_long_word_likelihood_does_not_underflow():
    (log_likelihood,) = MODEL.log_likelihoods(pa.array(["z" * 10**6]))
    assert log_likelihood == pytest.approx(
        math.log(chance([b" "])) + 10**6 * math.log(chance([b"z"]))
    )


def test_sentencepiece_model_is_normalized_and_favours_known_words(vocabulary):
    known_score, shuffled_score = vocabulary.log_likelihoods(
        pa.array(["because", "cbsaeue"])
    )
    assert (
        np.exp(vocabulary.log_weights).sum() == pytest.approx(1)
        and known_score > shuffled_score
    )


def test_score_without_training_equals_lattice_marginal(spark):
    scores_df = score_documents(
        documents(spark, [(1, "ABab\n ba"), (2, None)]), MODEL, False
    )
    marginal = sum(
        chance(path, per_piece=0.5) for path in iter_segmentations(b" abab ba")
    )
    expected = [
        (1, 3, 0, 0, 0.0, math.log10(marginal / 2)),
        (2, 1, 0, 0, 0.0, math.log10(0.5)),
    ]
    assert_rows(scores_df, expected)


def test_broadcast_and_join_scores_match_on_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((i, generate_text(i, 50)) for i in range(10, 40)),
    ]
    rows += [
        rows[-1],
        (39, "the same id"),
        (None, "no id at all"),
        (41, generate_text("long", 30_000)),
    ]
    tokenized_docs = [[*split_words(ascii_lower(text)), " "] for _, text in rows]
    train_docs = (
        tokens
        for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True)
        if (doc_id or 0) % 3
    )
    counts = Counter(token for tokens in train_docs for token in tokens)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (doc_id, len(tokens), sum(t in counts for t in tokens), counts.total())
        + (sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),)
        for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True)
    ]
    docs = documents(spark, rows)
    is_training = col("doc_id") % 3 != 0
    broadcast_rows, joined_rows = (
        collect_rows(
            score_documents(docs, MODEL, is_training, 1, max_broadcast_words=limit)
        )
        for limit in (10**6, 5)
    )
    assert_rows([row[:-1] for row in joined_rows], expected)
    assert_rows(joined_rows, broadcast_rows)


def test_salting_hot_key_too_long_to_broadcast_preserves_scores(spark, monkeypatch):
    docs = documents(spark, [(i, f"{'ab' * 50} {'a' * i}") for i in range(12)])
    unsalted_rows = collect_rows(score_documents(docs, MODEL, adaptation_steps=0))
    monkeypatch.setattr(
        "moodline.llm.lm_scoring.join_words", partial(join_words, rows_per_salt=2)
    )
    assert_rows(score_documents(docs, MODEL, adaptation_steps=0), unsalted_rows)


def test_adaptation_increases_held_out_likelihood(spark, vocabulary):
    texts = [generate_text(i, 200) for i in range(60)]
    docs = documents(spark, enumerate([*texts, texts[-1][::-1]]))
    is_training = col("doc_id") < 50
    before, after = (
        {
            row.doc_id: row.score
            for row in score_documents(docs, vocabulary, is_training, steps).collect()
        }
        for steps in (0, 2)
    )
    assert (
        all(after[doc_id] > before[doc_id] for doc_id in range(50, 60))
        and after[59] > after[60]
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), MODEL).isEmpty()


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    ids = [doc["doc_id"] for doc in table(folder, "documents")]
    folds = pa.table(
        {"doc_id": ids, "held_out": [assign_fold(doc_id, 10) == 0 for doc_id in ids]}
    )
    rows = collect_rows(queries.document_likelihoods(spark, folder))
    assert_rows(
        [row[:-1] for row in rows],
        run_reference_sql(folder, "word_unigram_scores", folds=folds),
    )
    assert all(-math.inf < row[-1] < 0 for row in rows)
