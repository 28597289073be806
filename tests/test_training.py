"""Tests for training jobs, based on held-out accuracy and saved model predictions."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from moodline.operators.corpus import score_texts
from moodline.plans import experiments
from moodline.queries import training
from tests import plain
from tests.helpers import assert_rows, collect_rows

PROBABILITY_COLUMNS = ["p_negative", "p_neutral", "p_positive"]


def held_out(predictions):
    assert 0.66 <= (predictions.split_name == "train").mean() <= 0.74
    return predictions[predictions.split_name == "test"]


def assert_most_likely_class_is_predicted(predictions):
    np.testing.assert_allclose(predictions[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert (
        predictions[PROBABILITY_COLUMNS].idxmax(axis=1)
        == "p_" + predictions.predicted_label
    ).all()


def test_word2vec_classifier_meets_minimum_test_auc(spark, sample):
    predictions = training.word2vec_classifier_training(spark, sample.folder).toPandas()
    assert (
        predictions.sentence_id.is_unique
        and len(predictions) == sample.read("labelled_lines").count()
    )
    assert (
        (predictions.p_positive > 0.5) == (predictions.predicted_label == "positive")
    ).all()
    test_split = held_out(predictions)
    auc = plain.compute_auc(
        test_split.p_positive.to_numpy(),
        (test_split.sent_binary == "positive").to_numpy(),
    )
    assert auc >= 0.85
    np.testing.assert_allclose(predictions.test_auc, auc)


def test_encoder_classifier_meets_minimum_test_accuracy(spark, sample):
    predictions = training.encoder_classifier_training(spark, sample.folder).toPandas()
    assert_most_likely_class_is_predicted(predictions)
    labels_by_frequency = predictions.sent_multi.value_counts().index
    assert (
        labels_by_frequency[predictions.class_index] == predictions.sent_multi
    ).all()
    test_split = held_out(predictions)
    accuracy = (test_split.predicted_label == test_split.sent_multi).mean()
    assert accuracy >= 0.6
    np.testing.assert_allclose(predictions.test_accuracy, accuracy)


def test_feature_families_meet_minimum_binary_and_multiclass_accuracy(spark, sample):
    test_split = held_out(
        training.feature_family_comparison(spark, sample.folder).toPandas()
    )
    for family in ("w2v", "bert"):
        assert (test_split[f"{family}_binary"] == test_split.sent_binary).mean() >= 0.8
        assert (test_split[f"{family}_multi"] == test_split.sent_multi).mean() >= 0.5


def test_label_rules_are_compared_on_test_split(sample, folder):
    scores_df = score_texts(sample.dialogue, sample.scorer)
    comparison = experiments.compare_label_rules(scores_df, sample.encoder(), folder)
    test_split = held_out(comparison.predictions.toPandas())
    confusion = comparison.confusion.toPandas()
    for rule, min_accuracy in (("strict", 0.6), ("inclusive", 0.7)):
        accuracy = (
            test_split[f"{rule}_predicted"] == test_split[f"{rule}_label"]
        ).mean()
        assert accuracy >= min_accuracy
        assert comparison.accuracies[f"{rule}_predicted"] == pytest.approx(accuracy)
        assert confusion.n_rows[confusion.run_name == f"{rule}_predicted"].sum() == len(
            test_split
        )


def test_label_rule_comparison_limits_training_partition_size(
    spark, odd, folder, monkeypatch
):
    max_partition_sizes = []
    original_fit = experiments.fit_classifier

    def measure_and_fit(df, *args, **kwargs):
        max_partition_sizes.append(
            max(n for _, n in collect_rows(df.groupBy(spark_partition_id()).count()))
        )
        return original_fit(df, *args, **kwargs)

    monkeypatch.setattr(experiments, "fit_classifier", measure_and_fit)
    monkeypatch.setattr(experiments, "TEXTS_PER_TASK", 50)
    # Synthetic texts in a single partition.
    scores_df = spark.range(0, 1000, 1, 1).selectExpr(
        "if(id % 9 > 4, 'good ', 'bad ') || id AS spoken_words",
        "id % 9 - 4 AS weighted_sum",
    )
    comparison = experiments.compare_label_rules(scores_df, odd.encoder(), folder)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 50
    assert_rows(
        comparison.predictions.select("spoken_words"), scores_df.select("spoken_words")
    )


@pytest.mark.parametrize(
    "query",
    [
        training.word2vec_classifier_training,
        training.encoder_classifier_training,
        training.binary_logistic_fit,
        training.multinomial_logistic_fit,
        training.regularisation_search,
        training.label_rule_training_comparison,
        training.feature_family_comparison,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty, query):
    result_df = query(spark, empty.folder)
    assert (
        collect_rows(result_df) == [] and "void" not in dict(result_df.dtypes).values()
    )
