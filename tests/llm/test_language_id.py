"""Test Kneser-Ney against a reference recursion, and language ID on synthetic languages."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moodline.llm import queries
from moodline.llm.character_models import StoredModels, build_models
from moodline.llm.kneser_ney import N_SYMBOLS, KneserNey, character_grams
from moodline.llm.language_id import fit_language_models, identify_languages
from moodline.llm.model_files import load_model, save_model
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, data_folder, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    generate_text,
    table,
)

SYLLABLES = {
    "north": "sk ulf yr bj orn kv ist æ".split(),
    "south": "la mi ño ra que ci ón do".split(),
    "east": "жа ко ми ст ро ще ну".split(),
}


def extract_char_ngrams(text: str) -> list[str]:
    return [
        f"   {word} "[i : i + 4] for word in text.split() for i in range(len(word) + 1)
    ]


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / N_SYMBOLS
    backoff_prob = reference_kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(count) for count in (1, 2))
    discount = (n1 + 3) / (n1 + 2 * n2 + 4)
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def fit_kneser_ney(text: str) -> KneserNey:
    ngrams, _ = character_grams(pa.array([text]))
    return KneserNey.from_counts(*np.unique(ngrams, return_counts=True))


def training(spark, rows):
    return create_local_df(spark, list(rows), "lang string, text string").coalesce(3)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (lang, generate_text(i, 10 + i, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(150)
    ]
    edge_case_rows = [(None, "unlabelled words"), ("north", None), ("mute", "123")]
    return training(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def models(corpus):
    return fit_language_models(corpus)


@pytest.fixture(scope="module")
def large_models(corpus):
    return fit_language_models(corpus, max_broadcast_grams=300)


def test_probabilities_match_reference_implementation():
    train_text = generate_text(1, 300)
    test_text = f"{generate_text(2, 15)} xyz"
    log2_probs = fit_kneser_ney(train_text).log2_probabilities(
        character_grams(pa.array([test_text.upper()]))[0]
    )
    counts = Counter(extract_char_ngrams(train_text))
    np.testing.assert_allclose(
        2**log2_probs,
        [
            reference_kneser_ney_probability(counts, ngram)
            for ngram in extract_char_ngrams(test_text)
        ],
    )


def test_conditional_probabilities_sum_to_one():
    model = fit_kneser_ney(generate_text(1, 300))
    symbols = np.arange(N_SYMBOLS, dtype=np.uint64)
    for ngram in character_grams(pa.array(["bade qq"]))[0]:
        probs = 2 ** model.log2_probabilities(ngram >> 16 << 16 | symbols)
        assert probs.sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, models):
    rows = [
        (i, generate_text(-i - 1, 80, syllables))
        for i, syllables in enumerate(SYLLABLES.values())
    ]
    rows.append((3, generate_text(3, 80, "xw pf zz th gh ee".split())))
    rows.append(
        (
            4,
            f"{generate_text(4, 500, SYLLABLES['north'])} {generate_text(4, 50_000, SYLLABLES['south'])}",
        )
    )
    predictions = sorted(identify_languages(documents(spark, rows), models).collect())
    assert [row.language for row in predictions[:4]] == [*SYLLABLES, "und"]
    assert predictions[3].closest in SYLLABLES and predictions[4].closest == "south"
    assert all(row.score > 0.9 for row in predictions[:3])


def test_save_and_load_preserves_predictions(spark, models, folder):
    save_model(spark, models, folder)
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50, SYLLABLES["east"])])
    )
    reloaded = load_model(spark, folder)
    assert_rows(identify_languages(docs, reloaded), identify_languages(docs, models))


def test_models_over_broadcast_limit_match_broadcast_models(
    spark, models, large_models, folder
):
    assert isinstance(large_models.characters, StoredModels)
    assert 0 < large_models.characters.bits.size <= 300
    assert large_models.calibration == models.calibration

    texts = [
        generate_text(-1, 80, syllables)
        for syllables in (*SYLLABLES.values(), "xw pf zz 한 글".split())
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), *[(None, texts[-1])] * 3]
    docs = documents(spark, rows)
    keep_columns = ["doc_id", "count", "salt", "score"]
    save_model(spark, large_models, folder)
    predictions_df = identify_languages(
        docs, load_model(spark, folder), keep=keep_columns
    )
    assert_rows(predictions_df, identify_languages(docs, models, keep=keep_columns))
    assert identify_languages(documents(spark, []), large_models).isEmpty()


def test_join_based_bit_costs_match_reference_implementation(spark):
    train_text = f"{generate_text(1, 300)} 한글한글한"
    test_text = f"{generate_text(2, 15)} xyz 한글한글"
    ngrams, counts = np.unique(
        character_grams(pa.array([train_text]))[0], return_counts=True
    )
    rows = [
        (0, *pair)
        for pair in zip(ngrams.view(np.int64).tolist(), counts.tolist(), strict=True)
    ]
    stored_models = build_models(
        create_local_df(spark, rows, "model int, gram bigint, n bigint"), 2, 0
    )
    n_symbols, bits = stored_models.text_bits(
        documents(spark, [(1, test_text)]), []
    ).first()

    train_counts = Counter(extract_char_ngrams(train_text))
    expected = -np.log2(
        [
            reference_kneser_ney_probability(train_counts, ngram)
            for ngram in extract_char_ngrams(test_text)
        ]
    )
    assert n_symbols == len(expected)
    assert bits == pytest.approx([expected.sum(), n_symbols * np.log2(N_SYMBOLS)])


def test_texts_without_letters_are_undetermined(spark, models):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "\u0301²")]
    predictions_df = identify_languages(
        documents(spark, rows), models, keep=["doc_id", "text", "score"]
    )
    assert predictions_df.count() == len(rows)
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.closest in SYLLABLES) == has_letter == (row.cross_entropy is not None)
        )
        assert (
            0 < row.score <= 1
            if has_letter
            else (row.language, row.score) == ("und", 0)
        )
    assert identify_languages(documents(spark, []), models).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([("b", "same"), ("a", "same")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, rows, expected):
    models = fit_language_models(training(spark, rows))
    predictions_df = identify_languages(documents(spark, [(1, "same")]), models)
    assert_rows(predictions_df.select("language", "score"), [expected])


def test_query_is_accurate_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    labels = {doc["doc_id"]: doc["lang"] for doc in table(folder, "documents")}
    rows = collect_rows(queries.document_languages(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in sorted(labels)
    ]
    held_out = [row for row in rows if row[1]]
    assert np.mean([row[2] == labels[row[0]] for row in held_out]) >= 0.99
    assert np.mean([row[4] for row in held_out]) <= 0.05
