"""Shared sampling, optimisation and calibration utilities for the document classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    get,
    split,
    transform,
    when,
    xxhash64,
)

from moodline.llm.batches import sanitize_text
from moodline.llm.frames import stored

Parameters = dict[str, np.ndarray]

_HOLDOUT_INTERVAL = 5


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_class: bool = False,
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts as ``example`` (a hash), ``text`` and ``label``.

    ``labels`` contains the id and a ``label`` of 0 or 1. Other labels, null ids and ids with
    conflicting labels are skipped. With ``per_class``, each class gets up to half of the sample, so
    the minority class stays represented. Sampling is by id hash and shuffles only ids.

    Sampled texts are deduplicated by label and MinHash. Near-duplicates would otherwise count as
    independent evidence for every word they contain.
    """
    texts_df = docs.select(id_col, sanitize_text(text_col)).toDF("id", "text")
    label = col("label")
    labels_df = (
        labels.select(col(id_col).alias("id"), label.cast("int"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
    )
    strata = [[0], [1]] if per_class else [[0, 1]]
    stratum_samples = (
        labels_df.filter(label.isin(stratum))
        .orderBy(xxhash64("id"))
        .limit(max_examples // len(strata))
        for stratum in strata
    )
    sample_df = (
        texts_df.join(broadcast(reduce(DataFrame.union, stratum_samples)), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("words", split("text", " "))
        .withColumn("min_hash", array_min(transform("words", _shingle_hash)))
        .groupBy("min_hash", "label")
        .agg(F.min("text").alias("text"))
    )
    example_id = xxhash64("text", "label").alias("example")
    return stored(sample_df.select(example_id, "text", "label"), "labelled-sample")


def _shingle_hash(word: Column, at: Column) -> Column:
    return xxhash64(
        word, get("words", at + 1), get("words", at + 2), get("words", at + 3)
    )


def holdout_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask selecting every fifth example of each class as the calibration holdout."""
    mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        mask[
            np.flatnonzero(labels == label)[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]
        ] = True
    return mask


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Overflow is ignored because it yields the correct limit, 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of holdout logits (Guo et al. 2017).

    Targets are smoothed as in Platt (1999), since perfectly classified examples would otherwise
    drive the temperature to zero. Returns 1 if there are no examples.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    candidates = np.geomspace(0.05, 20, 241)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t) for t in candidates
    ]
    return float(candidates[np.argmin(losses)])


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter 2019) and in-place updates."""

    def __init__(
        self, parameters: Parameters, rate: float, decay: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._decay = decay
        self._steps = steps
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }
        self._done = 0

    def step(self, gradients: Parameters) -> None:
        """Apply one gradient update, with a learning rate that decays linearly over all steps."""
        lr = self._rate * (1 - self._done / self._steps)
        self._done += 1
        bias_correction = (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            param = self._parameters[name]
            mean = self._means[name]
            mean_sq = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            param -= lr * (
                bias_correction * mean / (np.sqrt(mean_sq) + 1e-8) + self._decay * param
            )
