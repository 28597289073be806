"""Tests comparing logistic regression fits with a NumPy implementation of Newton's method."""

from __future__ import annotations

import numpy as np
import pytest

from moodline.models.linear import (
    BINARY,
    HIGH_PRECISION_REGRESSION,
    MULTI,
    LinearClassifier,
    fit_classifier,
)
from moodline.operators.annotations import extract_valid_features
from moodline.plans.experiments import L2_STRENGTHS, search_l2_strength
from moodline.queries import training
from moodline.sources.local_rows import create_local_df
from tests import plain
from tests.helpers import assert_rows, collect_rows

LABEL_TO_INDEX = {"negative": 0, "positive": 1, "neutral": 2}


def build_training_df(spark, target, labels, features):
    rows = list(zip(labels, np.asarray(features, float).tolist(), strict=True))
    return create_local_df(
        spark, rows, f"{target.column} string, features array<double>"
    )


def join_features(result_df, tables):
    valid_features = extract_valid_features(tables.read("encoded_lines"), 48).toPandas()
    merged = result_df.toPandas().merge(
        valid_features, on="encoded_id", suffixes=("", "_given")
    )
    assert set(merged.encoded_id) == set(valid_features.encoded_id)
    return merged


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("query", "target"),
    [
        (training.binary_logistic_fit, BINARY),
        (training.multinomial_logistic_fit, MULTI),
    ],
    ids=["binary", "multinomial"],
)
def test_fit_converges_to_reference_optimum(spark, request, query, target, tables):
    tables = request.getfixturevalue(tables)
    predictions = join_features(query(spark, tables.folder), tables)
    features = np.stack(predictions.features)
    classes = predictions[target.column].map(LABEL_TO_INDEX).to_numpy()
    expected = plain.fit_predict_logistic_proba(
        features, classes, 0.01, target is BINARY, features
    )
    for label, class_index in LABEL_TO_INDEX.items():
        if f"p_{label}" in predictions:
            np.testing.assert_allclose(
                predictions[f"p_{label}"], expected[:, class_index], atol=1e-5
            )
    assert (
        predictions.predicted_label.map(LABEL_TO_INDEX) == expected.argmax(axis=1)
    ).all()


def test_only_complete_finite_vectors_are_valid(spark):
    vectors = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        None,
    ]
    rows = [(row_id, [{"embeddings": vector}]) for row_id, vector in enumerate(vectors)]
    schema = "id int, sentence_embeddings array<struct<embeddings: array<float>>>"
    encoded_df = create_local_df(spark, [*rows, (8, []), (9, None)], schema)
    assert collect_rows(extract_valid_features(encoded_df, width=2)) == [
        (0, [1.0, 2.0])
    ]


def test_fit_is_scale_invariant_and_constant_feature_has_zero_weight(spark):
    rng = np.random.default_rng(6)
    features = np.column_stack([rng.normal(size=(80, 2)), np.full(80, 0.3)])
    labels = np.where(
        features[:, 0] > rng.normal(size=80), "positive", "negative"
    ).tolist()
    unscaled_model, scaled_model = (
        fit_classifier(
            build_training_df(spark, BINARY, labels, features * scale),
            BINARY,
            HIGH_PRECISION_REGRESSION,
        )
        for scale in ([1, 1, 1], [1000, 1, 1])
    )
    np.testing.assert_allclose(
        scaled_model.weights * [1000, 1, 1], unscaled_model.weights, atol=1e-5
    )
    assert not unscaled_model.weights[:, 2].any()


def test_single_class_has_probability_one_after_reload(spark, folder):
    train_df = build_training_df(spark, BINARY, ["positive"] * 2, [[1], [2]])
    fit_classifier(train_df, BINARY).save(spark, folder)
    classifier = LinearClassifier.load(spark, folder)
    probability_columns = classifier.class_probabilities()
    predictions_df = classifier.predict(train_df).select(
        "predicted_label", *probability_columns
    )
    assert collect_rows(predictions_df) == [("positive", 0.0, None, 1.0)] * 2


def test_missing_class_has_zero_probability_and_fit_stays_multinomial(spark):
    features = np.array([[0.0], [1.0], [2.0], [3.0]])
    labels = ["negative", "positive"] * 2
    train_df = build_training_df(spark, MULTI, labels, features)
    label_order = ("neutral", "negative", "positive")
    classifier = fit_classifier(
        train_df, MULTI, HIGH_PRECISION_REGRESSION, labels=label_order
    )
    expected = plain.fit_predict_logistic_proba(
        features, np.array([0, 1, 0, 1]), 0.01, False, features
    )
    actual = classifier.predict(train_df).select("probability")
    assert_rows(
        actual,
        [([0.0, *probabilities],) for probabilities in expected.tolist()],
        tolerance=1e-5,
    )


def test_rejects_unknown_labels(spark):
    with pytest.raises(ValueError, match="outside"):
        fit_classifier(
            build_training_df(spark, BINARY, ["positive", "glad"], [[1], [2]]), BINARY
        )


def test_ties_resolve_to_first_class_and_large_logits_do_not_overflow(spark):
    classifier = LinearClassifier(("b", "a"), np.zeros(2), np.array([[0.0], [1.0]]))
    predictions_df = classifier.predict(
        build_training_df(spark, BINARY, ["", ""], [[0], [5000]])
    )
    expected = [("b", [0.5, 0.5]), ("a", [0.0, 1.0])]
    assert (
        collect_rows(predictions_df.select("predicted_label", "probability"))
        == expected
    )


def test_l2_search_cross_validates_and_saves_best_refit(spark, tiny, folder):
    valid_df = extract_valid_features(tiny.read("encoded_lines"), 48)
    cv_results = join_features(search_l2_strength(valid_df, "encoded_id", folder), tiny)
    assert len(cv_results) == 4 * valid_df.count() and set(cv_results.fold_no) == {
        1,
        2,
        3,
    }
    for (candidate_no, strength), candidate in cv_results.groupby(
        ["candidate_no", "l2_strength"]
    ):
        assert L2_STRENGTHS[candidate_no - 1] == strength
        features = np.stack(candidate.features)
        classes = candidate.sent_multi.map(LABEL_TO_INDEX).to_numpy()
        for fold in (1, 2, 3):
            holdout_mask = (candidate.fold_no == fold).to_numpy()
            probabilities = plain.fit_predict_logistic_proba(
                features[~holdout_mask],
                classes[~holdout_mask],
                strength,
                False,
                features[holdout_mask],
            )
            expected_p_true = probabilities[
                np.arange(holdout_mask.sum()), classes[holdout_mask]
            ]
            np.testing.assert_allclose(
                candidate.p_true[holdout_mask], expected_p_true, atol=0.005
            )
        np.testing.assert_allclose(candidate.cv_loss, -np.log(candidate.p_true).mean())
    assert (
        cv_results.is_best == (cv_results.cv_loss == cv_results.cv_loss.min())
    ).all()

    saved_model = LinearClassifier.load(spark, f"{folder}/classifier")
    best_strength = cv_results.l2_strength[cv_results.is_best].iloc[0]
    refit_probabilities = plain.fit_predict_logistic_proba(
        features, classes, best_strength, False, features
    )
    np.testing.assert_allclose(
        plain.softmax(features @ saved_model.weights.T + saved_model.intercepts),
        refit_probabilities[:, [LABEL_TO_INDEX[label] for label in saved_model.labels]],
        atol=0.005,
    )
