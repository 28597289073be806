"""Document quality classifier: a two-layer network over pooled random-indexing vectors.

Word vectors are learned from the whole corpus. The network is trained on the pooled vectors of a
bounded sample of labelled texts, and its probabilities are calibrated with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodline.functions.kernels import to_lists, to_matrix
from moodline.llm.batches import Columns, map_texts
from moodline.llm.learning import (
    Adam,
    Parameters,
    fit_temperature,
    holdout_mask,
    labelled_sample,
    sigmoid,
)
from moodline.llm.random_indexing import (
    N_FEATURES,
    N_MEANS,
    WordVectors,
    learn_word_vectors,
)

MAX_EXAMPLES = 16_000
THRESHOLD = 0.5

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: word vectors, feature scaling, network weights and temperature."""

    vectors: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    network: Parameters
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row of pooled features."""
        return _forward(self.network, (features - self.centre) / self.scale)[1]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        return sigmoid(self.logits(self.vectors.pool(texts)) / self.temperature)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> QualityModel:
    """Fit the model using all texts and up to ``max_examples`` rows of ``labels`` (id, ``label``).

    Label 1 means high quality, and features come only from the text. If the labels contain a single
    class, the model always predicts that class. With no usable labels, it always returns 0.5.
    """
    vectors = learn_word_vectors(docs, text_col)

    def extract_features(texts: pa.Array) -> Columns:
        return [to_lists(vectors.pool(texts))]

    sample_df = labelled_sample(docs, labels, max_examples, id_col, text_col)
    features_df = map_texts(
        sample_df,
        extract_features,
        "features array<double>",
        "text",
        ["example", "label"],
    )
    examples = features_df.toArrow().sort_by("example")
    features = to_matrix(examples["features"], N_FEATURES)
    targets = examples["label"].to_numpy()

    is_held_out = holdout_mask(targets)
    scaling_data = features if len(features) else np.zeros((1, N_FEATURES))
    mean = scaling_data.mean(axis=0)
    scale = scaling_data.std(axis=0) + 0.01
    # Downweight the mean vectors to count as one feature, or the network would overfit their noise.
    scale[:N_MEANS] *= N_MEANS**0.5
    train_inputs = (features[~is_held_out] - mean) / scale
    network = _train(train_inputs, targets[~is_held_out], np.random.default_rng(seed))
    model = QualityModel(vectors, mean, scale, network)
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_held_out]), targets[is_held_out]
        ),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and a quality score from 0 to 1 for its full text.

    Null text is treated as empty, and identical texts get identical scores. Duplicate rows and null
    ids are preserved, and empty input returns no rows. The score overwrites any ``keep`` column of
    the same name. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return [model.probabilities(texts)]

    return map_texts(docs, score_batch, "score double", text_col, keep)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, with all columns and without a shuffle."""
    passthrough_cols = [f"carried_{i}" for i in range(len(docs.columns))]
    scored_df = score_quality(
        docs.select(text_col, "*").toDF("text", *passthrough_cols),
        model,
        keep=passthrough_cols,
    )
    return scored_df.filter(col("score") >= threshold).drop("score").toDF(*docs.columns)


def _forward(network: Parameters, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ network["hidden"] + network["hidden_bias"], 0)
    return hidden, hidden @ network["output"] + network["output_bias"]


def _train(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Parameters:
    network = {
        "hidden": rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, _HIDDEN_UNITS)),
        "hidden_bias": np.zeros(_HIDDEN_UNITS),
        "output": np.zeros(_HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    optimiser = Adam(network, _LEARNING_RATE, _WEIGHT_DECAY, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(network, inputs[batch_indices])
        d_logits = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        d_hidden = np.outer(d_logits, network["output"]) * (hidden > 0)
        optimiser.step(
            {
                "hidden": inputs[batch_indices].T @ d_hidden,
                "hidden_bias": d_hidden.sum(axis=0),
                "output": d_logits @ hidden,
                "output_bias": d_logits.sum(keepdims=True),
            }
        )
    return network
