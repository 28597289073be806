"""Queries that train and compare classifiers. These have no SQL equivalent."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodline.functions.draws import split_name
from moodline.functions.labels import POSITIVE
from moodline.models.linear import BINARY, MULTI
from moodline.models.sentiment import MODEL_NAMES, load_feature_pipeline
from moodline.operators.annotations import extract_valid_features
from moodline.operators.corpus import score_texts
from moodline.plans import experiments, training
from moodline.queries.inputs import Inputs
from moodline.sources.folders import make_temp_path

# Dimension of the external encoder's embeddings in ``encoded_lines``.
ENCODED_WIDTH = 48


def _load_encoded_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_valid_features(
        Inputs(spark, data_dir).spread("encoded_lines"), ENCODED_WIDTH
    )


def _metric(run: training.TrainingRun, name: str) -> Column:
    return lit(run.metrics.get(name)).cast("double")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled texts to a deterministic train/test split of about 70/30."""
    corpus_df = Inputs(spark, data_dir).read("labelled_lines")
    return corpus_df.select(
        "sentence_id", "sent_multi", split_name("sentence_id").alias("split_name")
    )


def word2vec_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the binary Word2Vec classifier; return predictions and test ROC AUC."""
    inputs = Inputs(spark, data_dir)
    model_dir = make_temp_path(spark, "word2vec-model")
    run = training.train_word2vec_classifier(
        spark,
        inputs.spread("labelled_lines"),
        inputs.stop_words,
        model_dir,
        key="sentence_id",
    )
    return run.predictions.select(
        "sentence_id",
        "sent_binary",
        "split_name",
        run.model.classifier.probability_of(POSITIVE),
        "predicted_label",
        _metric(run, "roc_auc").alias("test_auc"),
    )


def _train_three_class_model(inputs: Inputs, encoder: PipelineModel | str) -> DataFrame:
    spark = inputs.spark
    corpus_df = inputs.spread("labelled_lines")
    model_dir = make_temp_path(spark, "encoder-model")
    run = training.train_encoder_classifier(
        spark, corpus_df, encoder, model_dir, key="sentence_id"
    )
    return run.predictions.select(
        "sentence_id",
        "sent_multi",
        run.model.classifier.class_index("sent_multi").alias("class_index"),
        "split_name",
        *run.model.classifier.class_probabilities(),
        "predicted_label",
        _metric(run, "accuracy").alias("test_accuracy"),
    )


def encoder_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three-class model using the word-vector encoder.

    Return the predictions and test accuracy.
    """
    inputs = Inputs(spark, data_dir)
    return _train_three_class_model(inputs, inputs.encoder())


def transformer_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as in ``encoder_classifier_training``, using the supplied transformer's embeddings."""
    inputs = Inputs(spark, data_dir)
    return _train_three_class_model(inputs, inputs.transformer_folder)


def binary_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit binary logistic regression to convergence on the precomputed embeddings.

    Return the predictions on the training data.
    """
    examples_df = _load_encoded_examples(spark, data_dir)
    classifier = training.fit_on_vectors(
        examples_df, BINARY, make_temp_path(spark, "classifier")
    )
    return classifier.predict(examples_df).select(
        "encoded_id",
        "sent_binary",
        classifier.probability_of(POSITIVE),
        "predicted_label",
    )


def multinomial_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three-class logistic regression to convergence on the precomputed embeddings.

    Return the predictions on the training data.
    """
    examples_df = _load_encoded_examples(spark, data_dir)
    classifier = training.fit_on_vectors(
        examples_df, MULTI, make_temp_path(spark, "classifier")
    )
    return classifier.predict(examples_df).select(
        "encoded_id", "sent_multi", *classifier.class_probabilities(), "predicted_label"
    )


def regularisation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated loss of four L2 strengths and save the best model."""
    examples_df = _load_encoded_examples(spark, data_dir)
    return experiments.search_l2_strength(
        examples_df, "encoded_id", make_temp_path(spark, "search")
    )


def label_rule_training_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored text's labels and predictions under strict and inclusive thresholds."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "label-rules")
    scores_df = score_texts(inputs.dialogue, inputs.scorer)
    return experiments.compare_label_rules(
        scores_df, inputs.encoder(), output_dir
    ).predictions


def feature_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from both feature pipelines for both label sets, using the same split."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "feature-families")
    pipelines = {
        name: load_feature_pipeline(
            inputs.read("model_vectors"), name, inputs.stop_words
        )
        for name in MODEL_NAMES
    }
    corpus_df = inputs.spread("labelled_lines")
    return experiments.compare_feature_families(
        corpus_df, pipelines, output_dir, "sentence_id"
    ).predictions
