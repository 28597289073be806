"""Linear classifiers trained with logistic regression and stored as a small table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    exp,
    lit,
    size,
)

from moodline.functions.labels import CLASSES, NEGATIVE, POSITIVE
from moodline.models.bag_regression import solve_on_bags
from moodline.models.stages import MeanWordVector
from moodline.models.word_vectors import multiply
from moodline.sources.local_rows import collect_bounded, create_local_df
from moodline.sources.sinks import write_parquet

logger = logging.getLogger(__name__)

MAX_CLASSES = 100
# Up to this many feature values, letting MLlib cache them is faster than a bag-of-words fit.
MAX_CACHED_VALUES = 50_000_000

_TABLE_SCHEMA = (
    "class_index int, class_label string, intercept double, weights array<double>"
)

# Each training iteration is a Spark job, so give tasks enough values to amortise the overhead.
_VALUES_PER_TASK = 4_000_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class Target:
    """A label column and its allowed classes."""

    column: str
    classes: tuple[str, ...] = CLASSES


BINARY = Target("sent_binary", (NEGATIVE, POSITIVE))
MULTI = Target("sent_multi")


@dataclass(frozen=True)
class Regression:
    """Training hyperparameters. The L2 penalty applies to standardised weights, not intercepts."""

    l2_strength: float = 0.01
    max_iterations: int = 500
    tolerance: float = 1e-6


DEFAULT_REGRESSION = Regression()
HIGH_PRECISION_REGRESSION = Regression(tolerance=1e-10)


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """A softmax classifier with one intercept and one row of weights per class."""

    labels: tuple[str, ...]
    intercepts: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearClassifier:
        """Build from rows of ``class_index``, ``class_label``, ``intercept`` and ``weights``."""
        coefficients_df = table.select(
            "class_index", "class_label", "intercept", "weights"
        )
        rows = sorted(collect_bounded(coefficients_df, MAX_CLASSES, "classes"))
        if not rows:
            raise ValueError("a classifier needs at least one class")
        _, labels, intercepts, weights = zip(*rows, strict=True)
        return cls(labels, np.array(intercepts), np.array(weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearClassifier:
        """Load a classifier written by ``save``."""
        return cls.from_table(spark.read.schema(_TABLE_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the label order, intercepts and weights, overwriting any existing model."""
        classes = zip(
            self.labels, self.intercepts.tolist(), self.weights.tolist(), strict=True
        )
        rows = [(index, *class_params) for index, class_params in enumerate(classes)]
        write_parquet(
            create_local_df(spark, rows, _TABLE_SCHEMA), path, single_file=True
        )

    def predict(self, rows: DataFrame, features: str = "features") -> DataFrame:
        """Add ``predicted_label`` and ``probability``, an array in the order of ``labels``."""
        return self.decide(
            rows.withColumn("_products", self.weigh(features)), "_products"
        )

    def weigh(self, features: Column | str) -> Column:
        """Return the dot product of the features with each class's weights, as an array."""
        return multiply(features, self.weights)

    def decide(self, rows: DataFrame, products_col: str) -> DataFrame:
        """Convert the output of ``weigh`` to prediction columns. Ties go to the first class.

        With several classifiers, make all ``weigh`` calls before any ``decide`` call. Catalyst
        inlines expressions between two Python UDFs, making the code too large for the JVM to compile.
        """
        scores = col("_scores")
        exp_scores = col("_odds")
        indices = range(len(self.labels))
        intercepts = self.intercepts.tolist()
        exp_sum = reduce(add, (exp_scores[i] for i in indices))
        argmax_position = array_position(scores, col("_top")).cast("int")
        column_exprs = {
            "_scores": array(*(col(products_col)[i] + intercepts[i] for i in indices)),
            "_top": array_max(scores),
            "_odds": array(*(exp(scores[i] - col("_top")) for i in indices)),
            "predicted_label": element_at(lit(list(self.labels)), argmax_position),
            "probability": array(*(exp_scores[i] / exp_sum for i in indices)),
        }
        for name, expr in column_exprs.items():
            rows = rows.withColumn(name, expr)
        return rows.drop(products_col, "_scores", "_top", "_odds")

    def class_index(self, label: Column | str) -> Column:
        """Return the zero-based index in ``labels`` of each value in a label column."""
        return _label_index(self.labels, label)

    def probability_of(self, label: str) -> Column:
        """Return the predicted probability as ``p_<label>``; null if the model has no such class."""
        if label not in self.labels:
            return lit(None).cast("double").alias(f"p_{label}")
        return col("probability")[self.labels.index(label)].alias(f"p_{label}")

    def class_probabilities(self) -> list[Column]:
        """Return the ``p_negative``, ``p_neutral`` and ``p_positive`` columns."""
        return [self.probability_of(label) for label in CLASSES]


def _label_index(labels: Sequence[str], label: Column | str) -> Column:
    column = col(label) if isinstance(label, str) else label
    return (array_position(lit(list(labels)), column) - 1).cast("int")


def count_labels(
    rows: DataFrame, target: Target, condition: Column | bool = True
) -> dict[str, int]:
    """Count the rows of each class that satisfy ``condition``.

    Classes are ordered by descending frequency across all rows, with ties broken by name.
    """
    counts_df = rows.groupBy(target.column).agg(count("*"), count_if(lit(condition)))
    counts = {
        label: totals
        for label, *totals in collect_bounded(counts_df, MAX_CLASSES, "labels")
    }
    if unknown_labels := counts.keys() - set(target.classes):
        raise ValueError(
            f"{target.column} holds labels outside {target.classes}: {unknown_labels}"
        )
    counts = dict.fromkeys(target.classes, (0, 0)) | counts
    sorted_labels = sorted(counts, key=lambda label: (-counts[label][0], label))
    return {label: counts[label][1] for label in sorted_labels}


def fit_classifier(
    rows: DataFrame,
    target: Target,
    regression: Regression = DEFAULT_REGRESSION,
    features: str = "features",
    labels: Sequence[str] | None = None,
    counts: dict[str, int] | None = None,
    averaging: MeanWordVector | None = None,
) -> LinearClassifier:
    """Fit logistic regression: binomial for a two-class target, otherwise multinomial.

    ``labels`` sets the class order and defaults to that of ``counts``. Pass ``counts`` to reuse a
    precomputed ``count_labels`` result. A class that never occurs in ``rows`` gets probability 0.
    The features are read twice, so materialise them first if they are expensive to compute.

    If the features are means of broadcast word vectors, pass the ``averaging`` stage and keep its
    input column in ``rows``. Large fits then run on the tokens without caching any features.
    """
    counts = counts or count_labels(rows, target)
    labels = tuple(labels or counts)
    observed_labels = [label for label in labels if counts[label]]
    if not observed_labels:
        logger.warning(
            "no rows to fit %s on; all classes are equally likely", target.column
        )
        return LinearClassifier(
            labels, np.zeros(len(labels)), np.zeros((len(labels), 0))
        )
    n_features = rows.select(size(features)).first()[0]

    # With one class or no features, the model reduces to the class priors.
    intercepts = np.log([counts[label] for label in observed_labels])
    weights = np.zeros((len(observed_labels), n_features))
    if len(observed_labels) > 1 and n_features > 0:
        n_values = sum(counts.values()) * n_features
        binomial = len(target.classes) == 2
        label = (
            _label_index(observed_labels, target.column).cast("double").alias("label")
        )
        if averaging is not None and n_values > MAX_CACHED_VALUES:
            train_df = rows.select(label, col(averaging.getInputCol()).alias("pieces"))
            intercepts, weights = solve_on_bags(
                train_df, averaging.vectors, len(observed_labels), regression, binomial
            )
        else:
            n_tasks = max(_MIN_TASKS, n_values // _VALUES_PER_TASK)
            train_df = rows.select(label, array_to_vector(features).alias("features"))
            intercepts, weights = _fit_coefficients(
                train_df.coalesce(n_tasks), regression, binomial
            )

    is_observed = np.isin(labels, observed_labels)
    all_intercepts = np.full(len(labels), -np.inf)
    all_weights = np.zeros((len(labels), n_features))
    all_intercepts[is_observed], all_weights[is_observed] = intercepts, weights
    return LinearClassifier(labels, all_intercepts, all_weights)


def _fit_coefficients(
    train_df: DataFrame, regression: Regression, binomial: bool
) -> tuple[np.ndarray, np.ndarray]:
    model = LogisticRegression(
        family="binomial" if binomial else "multinomial",
        regParam=regression.l2_strength,
        elasticNetParam=0.0,
        maxIter=regression.max_iterations,
        tol=regression.tolerance,
    ).fit(train_df)
    intercepts = model.interceptVector.toArray()
    weights = model.coefficientMatrix.toArray()
    if binomial:
        # A binomial model uses the first class as the reference, with coefficients fixed at zero.
        return np.insert(intercepts, 0, 0.0), np.insert(weights, 0, 0.0, axis=0)
    return intercepts, weights
