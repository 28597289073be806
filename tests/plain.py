"""Simple, unoptimised Python and NumPy reference implementations for testing the Spark code."""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np

WHITESPACE_CHARS = " \t\n\x0b\f\r"


def clean(text: str) -> str:
    return "".join(
        " " if char in '_"():;,.!?-' else char for char in text if char != "'"
    )


def word_list(text: str) -> list[str]:
    cleaned = clean(text)
    words = re.split(f"[{WHITESPACE_CHARS}]", cleaned.lower())
    while cleaned and words and not words[-1]:
        words.pop()
    return words


def tokens(text: str, stop_words: list[str]) -> list[str]:
    return [
        word for word in word_list(text) if len(word) > 2 and word not in stop_words
    ]


def extract_alpha_tokens(text: str) -> list[str]:
    return [
        "".join(chars)
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ]


def compute_mean_vector(
    words: list[str], embeddings: dict[str, list[float]]
) -> np.ndarray:
    zeros = np.zeros(len(next(iter(embeddings.values()))))
    return sum((np.array(embeddings.get(word, zeros)) for word in words), zeros) / max(
        len(words), 1
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def compute_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    score_diffs = scores[is_positive][:, None] - scores[~is_positive][None, :]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def fit_predict_logistic_proba(
    features: np.ndarray,
    classes: np.ndarray,
    l2: float,
    binomial: bool,
    test_features: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression and return class probabilities for ``test_features``.

    Uses Newton's method to minimise mean log loss plus an L2 penalty on standardised weights.
    """
    std = features.std(axis=0, ddof=1)

    def build_design_matrix(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows[:, std > 0] / std[std > 0], np.ones(len(rows))])

    x = build_design_matrix(features)
    y_one_hot = np.eye(classes.max() + 1)[classes]
    weights = np.zeros((y_one_hot.shape[1], x.shape[1]))
    trainable = slice(1 if binomial else 0, None)
    penalty = np.tile(
        np.append(np.full(x.shape[1] - 1, l2), 0), len(weights[trainable])
    )
    for _ in range(25):
        probabilities = softmax(x @ weights.T)[:, trainable]
        gradient = ((probabilities - y_one_hot[:, trainable]).T @ x).ravel() / len(x)
        blocks = [
            [
                (x.T * p_i * ((i == j) - p_j)) @ x / len(x)
                for j, p_j in enumerate(probabilities.T)
            ]
            for i, p_i in enumerate(probabilities.T)
        ]
        hessian = np.block(blocks) + np.diag(penalty)
        step = np.linalg.lstsq(
            hessian, gradient + penalty * weights[trainable].ravel(), rcond=1e-12
        )[0]
        weights[trainable] -= step.reshape(weights[trainable].shape)
    return softmax(build_design_matrix(test_features) @ weights.T)
