"""Tests for saved models used in inference, with NumPy as the reference and synthetic sentences."""

from __future__ import annotations

from dataclasses import replace

import pytest

from moodline import SentimentModel
from moodline.models.stages import build_word2vec_pipeline


@pytest.fixture(scope="module")
def models(odd):
    return odd.models()


def test_save_rejects_overwriting_model_source_path(spark, models, folder):
    models["w2v"].save(spark, folder)
    with pytest.raises(ValueError, match="would delete"):
        SentimentModel.load(spark, folder).save(spark, f"file:{folder}/")
    assert SentimentModel.load(spark, folder).classifier.labels == (
        "positive",
        "negative",
    )


def test_load_rejects_partially_overwritten_model(spark, models, folder):
    models["w2v"].save(spark, folder)
    models["bert"].features.write().overwrite().save(f"{folder}/features")
    with pytest.raises(ValueError, match="not saved with the features"):
        SentimentModel.load(spark, folder)
