"""Tests for the quality and toxicity classifiers. Low-quality and toxic texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from moodline.llm import (
    learning,
    quality,
    queries,
    random_indexing,
    recurrent,
    toxicity,
)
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

INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id bigint, label int")


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 40 + seed % 100).split()
    return ["$$$ ".join(words), " | ".join(words), " ".join(sorted(words[:3] * 20))][
        seed % 3
    ]


def generate_toxic_text(seed: int, n_words: int) -> str:
    words = generate_text(seed, n_words).split()
    words.insert(random.Random(seed).randrange(n_words), INSULTS[seed % 3])
    return " ".join(words)


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        generate_text(i, 40 + i % 100) if i % 4 else generate_low_quality_text(i)
        for i in range(240)
    ]
    labels_df = make_labels_df(spark, ((i, int(i % 4 > 0)) for i in range(240)))
    return quality.fit_quality_model(
        documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])), labels_df
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        generate_text(i, 90) if i % 4 else generate_toxic_text(i, 90)
        for i in range(240)
    ] + EDGE_CASE_TEXTS
    labels_df = make_labels_df(
        spark, ((i, int(i % 4 == 0 and i < 240)) for i in range(len(texts)))
    )
    return toxicity.fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)


def test_labelled_sample_caps_each_class_and_drops_invalid_labels(spark):
    docs_df = documents(
        spark, [*((i, f"text {i}") for i in range(50)), (7, "text 7"), (None, "x")]
    )
    labels = [*((i, 0) for i in range(10, 50)), (7, 1), (7, 1), (99, 1), (None, 1)]
    labels += [(1, None), (2, 5), (3, 0), (3, 1)]
    sample_df = learning.labelled_sample(
        docs_df, make_labels_df(spark, labels), 10, per_class=True
    )
    assert_rows(sample_df.groupBy("label").count(), [(0, 5), (1, 1)])
    assert_rows(sample_df.filter("label = 1").select("text"), [("text 7",)])


def test_labelled_sample_drops_near_duplicates(spark):
    docs_df = documents(
        spark, [(i, f"{generate_text('copied', 2000)} {i}") for i in range(40)]
    )
    labels_df = make_labels_df(spark, [(i, int(i > 0)) for i in range(40)])
    counts = dict(
        collect_rows(
            learning.labelled_sample(docs_df, labels_df, 100).groupBy("label").count()
        )
    )
    assert counts[0] == 1 and 1 <= counts[1] <= 3


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < learning.sigmoid(logits)).astype(int)
    assert learning.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_words_with_same_neighbours_have_same_context_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "under bridge seven", None]
    vectors = random_indexing.learn_word_vectors(documents(spark, enumerate(texts)))
    cat, dog, bridge = vectors.of_words(pa.array(["cat", "dog", "bridge"]))[:, 0]
    assert cat @ dog == pytest.approx(1) and abs(cat @ bridge) < 0.6


def test_pooling_does_not_truncate_long_text(quality_model):
    words = generate_text("long", 10_000).split()
    vectors = quality_model.vectors.of_words(pa.array(words)).astype(float)
    (pooled,) = quality_model.vectors.pool(pa.array([" ".join(words)]))
    np.testing.assert_allclose(pooled[:64], vectors.mean(axis=0)[:2].ravel(), atol=1e-4)
    adjacent_similarity = (vectors[1:] * vectors[:-1]).sum(axis=(0, 2)) / len(words)
    np.testing.assert_allclose(pooled[-4:-1], adjacent_similarity, atol=1e-4)


def test_quality_filter_generalizes_to_unseen_documents(spark, quality_model):
    good_rows = [(i, generate_text(i, 80)) for i in range(1000, 1040)]
    docs_df = documents(
        spark,
        good_rows + [(i, generate_low_quality_text(i)) for i in range(2000, 2040)],
    )
    filtered_df = quality.drop_low_quality(docs_df, quality_model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "clash") for row in good_rows],
    )


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = recurrent.init_network(3, 2, rng)
    network = {
        name: rng.normal(0, 0.5, weights.shape)
        for name, weights in initial_params.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < np.array([5, 2, 1, 0])

    def compute_loss() -> float:
        logits = recurrent.logits(network, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients, d_inputs = recurrent.compute_gradients(network, inputs, mask, labels)
    for values, gradient in [
        (inputs, d_inputs),
        *((network[k], gradients[k]) for k in network),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_padding_does_not_change_logits():
    rng = np.random.default_rng(1)
    network = recurrent.init_network(3, 4, rng)
    inputs = rng.normal(size=(6, 3, 1))
    padded = recurrent.logits(network, inputs, np.arange(6)[:, None] < 4)
    assert padded == pytest.approx(
        recurrent.logits(network, inputs[:4], np.ones((4, 1), bool))
    )


def test_detects_insult_at_every_position(toxicity_model):
    words = generate_text("fresh", 70).split()
    texts = [
        " ".join([*words[:i], "BLOCKHEAD!", *words[i:]]) for i in range(len(words) + 1)
    ]
    assert toxicity_model.probabilities(pa.array(texts)).min() > 0.5


def test_detects_single_insult_at_end_of_long_text(toxicity_model):
    text = generate_text("long", 50_000)
    clean_score, toxic_score = toxicity_model.probabilities(
        pa.array([text, f"{text} nincompoop"])
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    ("fixture", "score"),
    [
        ("quality_model", quality.score_quality),
        ("toxicity_model", toxicity.score_toxicity),
    ],
)
def test_edge_case_scores_depend_only_on_text(spark, request, fixture, score):
    model = request.getfixturevalue(fixture)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one"), (20, "x" * 100_000)]
    scores_df = score(documents(spark, rows), model, keep=["doc_id", "score"])
    expected = [
        (doc_id, float(model.probabilities(pa.array([text or ""]))[0]))
        for doc_id, text in rows
    ]
    assert all(0 <= probability <= 1 for _, probability in expected)
    assert_rows(scores_df, expected, tolerance=1e-5)
    assert score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("fixture", ["quality_model", "toxicity_model"])
def test_save_and_load_preserves_scores(spark, request, fixture, folder):
    model = request.getfixturevalue(fixture)
    texts = pa.array([generate_low_quality_text(1), generate_toxic_text(1, 50), ""])
    save_model(spark, model, folder)
    assert np.all(
        load_model(spark, folder).probabilities(texts) == model.probabilities(texts)
    )


def test_fit_handles_empty_and_single_class_labels(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    texts = pa.array(["", "some words"])
    empty_inputs = documents(spark, []), make_labels_df(spark, [])
    assert quality.fit_quality_model(*empty_inputs).probabilities(texts).tolist() == [
        0.5,
        0.5,
    ]
    assert toxicity.fit_toxicity_model(*empty_inputs).probabilities(texts).max() < 0.5
    negative_labels_df = make_labels_df(spark, [(0, 0), (2, 0)])
    assert (
        quality.fit_quality_model(docs_df, negative_labels_df)
        .probabilities(texts)
        .max()
        < 0.5
    )
    assert (
        toxicity.fit_toxicity_model(docs_df, negative_labels_df)
        .probabilities(texts)
        .max()
        < 0.5
    )


@pytest.mark.parametrize(
    ("query", "column", "fold", "floor"),
    [
        (queries.quality_scores, "quality", (3, 1), 0.98),
        (queries.toxicity_scores, "toxic", (5, 0), 0.9),
    ],
)
def test_queries_meet_minimum_per_class_recall_on_holdout(
    spark, query, column, fold, floor
):
    folder = data_folder("sf0.1")
    labels = {row["doc_id"]: row[column] for row in table(folder, "labels")}
    rows = collect_rows(query(spark, folder))
    correct_by_class = {0: [], 1: []}
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (assign_fold(doc_id, fold[0]) == fold[1]) and predicted == (
            score >= 0.5
        )
        if held_out and doc_id in labels:
            correct_by_class[labels[doc_id]].append(predicted == labels[doc_id])
    assert len(rows) == len(table(folder, "documents"))
    assert min(map(np.mean, correct_by_class.values())) >= floor
