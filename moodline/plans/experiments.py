"""Training experiments that compare L2 strengths, label rules and feature families.

Each experiment computes its features once and reuses them for all of its fits.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, get, lit, ln, posexplode

from moodline.functions.draws import SEED, TRAIN, fold_no, split_name
from moodline.models.linear import (
    BINARY,
    MULTI,
    LinearClassifier,
    Regression,
    Target,
    fit_classifier,
)
from moodline.operators import confusion
from moodline.operators.corpus import label_by_both_rules
from moodline.plans.concurrency import MAX_CONCURRENT_JOBS, run_in_parallel, write_all
from moodline.plans.training import holdout_log
from moodline.sources.folders import checkpoint
from moodline.sources.local_rows import collect_bounded
from moodline.sources.sinks import write_parquet

logger = logging.getLogger(__name__)

L2_STRENGTHS = (0.001, 0.01, 0.1, 1.0)
FOLDS = 3
TEXTS_PER_TASK = 100_000


@dataclass(frozen=True)
class ComparisonResult:
    """Predictions and per-classifier test metrics for classifiers trained on the same split."""

    predictions: DataFrame
    confusion: DataFrame
    accuracies: dict[str, float]


def compare_label_rules(
    scores: DataFrame, encoder: PipelineModel, folder: str, seed: int = SEED
) -> ComparisonResult:
    """Compare three-class models trained with the strict and the inclusive label rule."""
    examples = encoder.transform(
        label_by_both_rules(_repartition_for_encoding(scores))
    ).select(
        "spoken_words",
        "strict_label",
        "inclusive_label",
        split_name("spoken_words", seed=seed).alias("split_name"),
        "features",
    )
    variants = {
        f"{rule}_predicted": ("features", Target(f"{rule}_label"))
        for rule in ("strict", "inclusive")
    }
    return _compare_variants(examples, variants, folder)


def compare_feature_families(
    corpus: DataFrame,
    families: Mapping[str, PipelineModel],
    folder: str,
    key: str = "spoken_words",
    seed: int = SEED,
) -> ComparisonResult:
    """Train ``<family>_binary`` and ``<family>_multi`` classifiers for each feature family."""
    df = _repartition_for_encoding(corpus)
    for family, pipeline in families.items():
        df = pipeline.transform(df).select(*df.columns, col("features").alias(family))
    examples = df.select(
        key,
        BINARY.column,
        MULTI.column,
        split_name(key, seed=seed).alias("split_name"),
        *families,
    )
    variants = {
        f"{family}_{kind}": (family, target)
        for kind, target in (("binary", BINARY), ("multi", MULTI))
        for family in families
    }
    return _compare_variants(examples, variants, folder)


def _repartition_for_encoding(texts: DataFrame) -> DataFrame:
    """Repartition texts evenly to at most about ``TEXTS_PER_TASK`` per task before encoding.

    Spark sizes partitions by input bytes, but features are many times larger than their texts.
    Without this, every task that writes, caches or reads them would get an oversized partition.
    """
    texts, cores = checkpoint(texts), texts.sparkSession.sparkContext.defaultParallelism
    n_texts = texts.count()
    if n_texts <= TEXTS_PER_TASK:
        return texts
    return texts.repartition(cores * math.ceil(n_texts / (cores * TEXTS_PER_TASK)))


def _run_fits(
    df: DataFrame, fits: Mapping[Hashable, Callable[[], LinearClassifier]]
) -> dict[Hashable, LinearClassifier]:
    """Run the fits, concurrently only for small inputs, as each caches its own copy of the data."""
    spark = df.sparkSession
    is_large = df.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    return run_in_parallel(spark, fits, at_once=1 if is_large else MAX_CONCURRENT_JOBS)


def _compare_variants(
    examples: DataFrame, variants: Mapping[str, tuple[str, Target]], folder: str
) -> ComparisonResult:
    """Fit and evaluate each (feature column, target) variant, adding a prediction column per name."""
    df = checkpoint(examples)
    train_df = df.filter(col("split_name") == TRAIN)
    fits = {
        name: partial(fit_classifier, train_df, target, features=features)
        for name, (features, target) in variants.items()
    }
    classifiers = _run_fits(df, fits)
    df = df.withColumns(
        {
            name: classifiers[name].weigh(features)
            for name, (features, _) in variants.items()
        }
    )
    for name, classifier in classifiers.items():
        df = classifier.decide(df, name).withColumnRenamed("predicted_label", name)
    df = df.drop("probability", *(features for features, _ in variants.values()))
    predictions = write_parquet(df, f"{folder}/predictions")

    log = holdout_log(
        predictions, {name: (t.column, name) for name, (_, t) in variants.items()}
    )
    reports = {
        "accuracy": confusion.accuracy(log),
        "confusion": confusion.confusion_matrix(log),
    }
    saved_reports = write_all(reports, folder)
    accuracy_df = saved_reports["accuracy"].select("run_name", "accuracy")
    accuracies = dict(collect_bounded(accuracy_df, len(variants), "accuracies"))
    logger.info("test accuracies in %s: %s", folder, accuracies)
    return ComparisonResult(predictions, saved_reports["confusion"], accuracies)


def search_l2_strength(
    examples: DataFrame,
    key: str,
    folder: str,
    target: Target = MULTI,
    strengths: Sequence[float] = L2_STRENGTHS,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Select the L2 strength by cross-validation, then refit and save the best classifier.

    Returns one row per example and candidate: ``p_true`` is the out-of-fold probability of the
    example's true label, and ``cv_loss`` is the candidate's mean log loss, -ln(p_true).
    ``is_best`` marks the lowest loss, with ties broken in favour of stronger regularisation.
    """
    spark = examples.sparkSession
    df = checkpoint(
        examples.select(
            key, target.column, fold_no(key, folds, seed).alias("fold_no"), "features"
        )
    )
    fits = {
        (strength, fold): partial(
            fit_classifier,
            df.filter(col("fold_no") != fold),
            target,
            Regression(strength),
        )
        for strength in strengths
        for fold in range(1, folds + 1)
    }
    classifiers = _run_fits(df, fits)

    def score_fold(fold: int) -> DataFrame:
        fold_df = df.filter(col("fold_no") == fold)
        models = [classifiers[strength, fold] for strength in strengths]
        return _add_true_class_probabilities(fold_df, models, target).select(
            key, "fold_no", "p_true"
        )

    fold_predictions = reduce(
        DataFrame.unionByName, map(score_fold, range(1, folds + 1))
    )
    held_out = write_parquet(fold_predictions, f"{folder}/held_out")

    losses = _mean_log_losses(held_out, len(strengths))
    best_idx = min(
        range(len(strengths)), key=lambda idx: (losses[idx], -strengths[idx])
    )
    logger.info("cross-validated losses: %s", dict(zip(strengths, losses, strict=True)))
    fit_classifier(df, target, Regression(strengths[best_idx])).save(
        spark, f"{folder}/classifier"
    )

    idx = col("at")
    return held_out.select(
        key, "fold_no", posexplode("p_true").alias("at", "p_true")
    ).select(
        key,
        (idx + 1).alias("candidate_no"),
        get(lit(list(strengths)), idx).alias("l2_strength"),
        "fold_no",
        "p_true",
        get(lit(losses), idx).cast("double").alias("cv_loss"),
        (idx == best_idx).alias("is_best"),
    )


def _add_true_class_probabilities(
    df: DataFrame, classifiers: Iterable[LinearClassifier], target: Target
) -> DataFrame:
    """Add ``p_true``, an array of each classifier's probability for the row's true label."""
    candidates = {
        f"_candidate_{idx}": classifier for idx, classifier in enumerate(classifiers)
    }
    df = df.withColumns(
        {name: candidates[name].weigh("features") for name in candidates}
    )
    for name, classifier in candidates.items():
        true_class_prob = get("probability", classifier.class_index(target.column))
        df = classifier.decide(df, name).withColumn(name, true_class_prob)
    return df.withColumn("p_true", array(*candidates))


def _mean_log_losses(held_out: DataFrame, n_candidates: int) -> list[float]:
    # Spark returns null for ln(0), which avg would ignore, so treat it as an infinite loss.
    losses = (
        coalesce(-ln(get("p_true", i)), lit(math.inf)) for i in range(n_candidates)
    )
    return list(held_out.agg(*map(avg, losses)).first())
