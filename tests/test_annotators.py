"""Tests for the annotation pipeline and the queries that use the supplied transformer model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import array_size, col, concat, inline, posexplode

from moodline import annotation_chain
from moodline.models import annotators
from moodline.operators.annotations import annotation_rows, clean_token_rows
from moodline.queries import annotations, features, training
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, collect_rows

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def sentence_vector(tiny):
    """Return a reference encoder that runs each window unpadded and mean-pools all token states."""
    files = dict(collect_rows(tiny.read("transformer_files")))
    tokenizer = tokenizers.Tokenizer.from_buffer(files["tokenizer.json"])
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(files["model.onnx"], options)

    def encode(text):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        hidden_states = []
        for start in range(0, max(len(token_ids), 1), 126):
            ids = np.array([[2, *token_ids[start : start + 126], 3]])
            inputs = {
                "input_ids": ids,
                "attention_mask": ids * 0 + 1,
                "token_type_ids": ids * 0,
            }
            hidden_states.extend(session.run(None, inputs)[0][0])
        return np.mean(hidden_states, axis=0, dtype=float).tolist()

    return encode


def test_reloaded_pipeline_with_custom_columns_matches_row_operators(odd, folder):
    stages = [
        annotators.DocumentAssembler("said", "whole"),
        annotators.TokenAnnotator("whole", "cut"),
        annotators.TokenNormalizer("cut", "letters"),
        annotators.StopWordCleaner(odd.stop_words, "letters", "meant"),
    ]
    PipelineModel(stages).save(folder)
    renamed_df = odd.dialogue.withColumnRenamed("spoken_words", "said")
    annotated_df = PipelineModel.load(folder).transform(renamed_df)

    spans_df = annotated_df.select("line_id", inline(concat("whole", "cut"))).where(
        "result != ''"
    )
    assert_rows(spans_df.drop("embeddings"), annotation_rows(odd.dialogue))
    clean_tokens_df = annotated_df.select("line_id", posexplode("meant"))
    assert_rows(
        clean_tokens_df.select("line_id", col("pos") + 1, "col.result", "col.begin_at"),
        clean_token_rows(odd.dialogue, odd.stop_words),
    )


def test_finisher_keeps_annotations_or_outputs_ml_vectors(spark, tiny):
    rows = [("What a day!", 1), ("", 0), (None, 0)]
    texts_df = create_local_df(spark, rows, "said string, label int").coalesce(1)
    annotated_df = annotation_chain("said", ["a"], tiny.transformer_folder).transform(
        texts_df
    )
    added_columns = [
        "document",
        "token",
        "normalized",
        "clean_tokens",
        "sentence_embeddings",
        "features",
    ]
    assert annotated_df.columns == [*texts_df.columns, *added_columns]
    assert_rows(
        annotated_df.select("clean_tokens.result", array_size("features")),
        [(["What", "day"], 128), ([], 128), (None, None)],
    )

    pipeline = annotation_chain(
        "said", [], tiny.transformer_folder, True, keep_annotations=False
    )
    features_df = pipeline.transform(texts_df)
    assert features_df.columns == [*texts_df.columns, "features"]
    assert (
        LogisticRegression(maxIter=1).fit(features_df.dropna(subset="said")).numFeatures
        == 128
    )


def test_saved_pipeline_annotates_each_request_once(spark, tiny, sentence_vector):
    rows = annotations.saved_annotation_stages(spark, tiny.folder).collect()
    requests_df = (
        tiny.read("scoring_requests")
        .select("request_id", "spoken_words")
        .dropna()
        .distinct()
    )
    assert_rows([row[:2] for row in rows], requests_df)
    for row in rows:
        spans = zip(row.token_begins, row.token_ends, strict=True)
        assert row.tokens == [row.sentence[begin : end + 1] for begin, end in spans]
        normalized = ("".join(filter(str.isalpha, token)) for token in row.tokens)
        assert row.normalized == [word for word in normalized if word]
        assert row.clean_tokens == [
            w for w in row.normalized if w.lower() not in tiny.stop_words
        ]
        np.testing.assert_allclose(
            row.features, sentence_vector(row.sentence), atol=1e-4
        )


def test_sentence_vectors_match_unbatched_inference(spark, tiny, sentence_vector):
    texts = collect_rows(
        tiny.read("labelled_lines").select("sentence_id", "spoken_words")
    )
    expected = [(sentence_id, sentence_vector(text)) for sentence_id, text in texts]
    assert_rows(
        features.transformer_sentence_vectors(spark, tiny.folder), expected, 1e-4
    )


def test_transformer_classifier_beats_majority_baseline_on_test_split(spark, sample):
    predictions = training.transformer_classifier_training(
        spark, sample.folder
    ).toPandas()
    test_split = predictions[predictions.split_name == "test"]
    accuracy = (test_split.predicted_label == test_split.sent_multi).mean()
    assert accuracy > test_split.sent_multi.value_counts(normalize=True).max() + 0.05
    np.testing.assert_allclose(predictions.test_accuracy, accuracy)
