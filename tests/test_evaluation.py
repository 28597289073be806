"""Tests comparing ROC AUC and confusion metrics with hand-computed, brute-force and MLlib results."""

from __future__ import annotations

import numpy as np
import pytest
from moodline.queries import evaluation
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows

OUTCOMES_SCHEMA = (
    "run_name string, score double, is_positive boolean, said_positive boolean"
)


@pytest.fixture(scope="module")
def runs():
    """Return scores and true labels for runs that are hard to bucket or approximate."""
    rng = np.random.default_rng(3)
    labels = rng.random(3000) < 0.5
    imbalanced_labels = rng.random(3000) < 0.01
    smooth_scores = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    return {
        "smooth": (smooth_scores, labels),
        "narrow": (0.5 + smooth_scores * 1e-9, labels),
        "tied": (np.where(rng.random(3000) < 0.4, 0.5, smooth_scores.round(1)), labels),
        "lopsided": (
            1 / (1 + np.exp(-rng.normal(3 * imbalanced_labels, 1))),
            imbalanced_labels,
        ),
        "tiny": (np.array([0.1, 0.5, 0.5]), np.array([False, True, False])),
    }


def build_outcomes_df(spark, runs):
    rows = [
        (name, score, is_positive, score > 0.5)
        for name, (scores, labels) in runs.items()
        for score, is_positive in zip(scores.tolist(), labels.tolist(), strict=True)
    ]
    return create_local_df(spark, rows, OUTCOMES_SCHEMA)


def test_approx_auc_is_null_for_single_class_run(spark, odd, empty):
    expected = [("one class", 1, 0, None), ("three", 1, 2, 0.5), ("two", 3, 2, 0.75)]
    assert_rows(
        evaluation.approx_roc_auc(spark, odd.folder), expected, tolerance=0.0025
    )
    assert evaluation.approx_roc_auc(spark, empty.folder).isEmpty()
