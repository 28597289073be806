"""Queries that evaluate previous model runs from their logged holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.functions.probabilities import prediction_message, round_probabilities
from moodline.operators import confusion, roc
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs

_VALID_PREDICTIONS_CTE = """judged AS (
    SELECT * FROM holdout_predictions WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL
), classes AS (
    SELECT DISTINCT run_name, unnest([true_label, predicted_label]) AS label FROM judged
)"""
_OUTCOMES_SQL = """(
    SELECT run_name, probability[2] AS score, true_label = 'positive' AS is_positive,
           (predicted_label = 'positive')::INTEGER AS decision
    FROM holdout_predictions WHERE true_label IS NOT NULL AND probability IS NOT NULL
)"""


def _read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("holdout_predictions")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC from its probabilities and from its predicted labels."""
    return roc.roc_auc(roc.logged_outcomes(_read_holdout_predictions(spark, data_dir)))


ROC_AUC_SQL = f"""
WITH ranked AS (
    SELECT run_name, is_positive,
           rank() OVER (PARTITION BY run_name ORDER BY score)
               + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS by_score,
           rank() OVER (PARTITION BY run_name ORDER BY decision)
               + (count(*) OVER (PARTITION BY run_name, decision) - 1) / 2 AS by_decision
    FROM {_OUTCOMES_SQL} WHERE decision IS NOT NULL
)
SELECT run_name, count(*) FILTER (is_positive) AS n_positive,
       count(*) FILTER (NOT is_positive) AS n_negative,
       (avg(by_score) FILTER (is_positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
       (avg(by_decision) FILTER (is_positive) - (n_positive + 1) / 2) / nullif(n_negative, 0)
           AS hard_auc
FROM ranked GROUP BY run_name
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve, with precision, at every distinct threshold."""
    return roc.roc_curve(
        roc.logged_outcomes(_read_holdout_predictions(spark, data_dir))
    )


ROC_CURVE_SQL = f"""
SELECT run_name, row_number() OVER from_top AS point_no, score AS threshold,
       (sum(positives) OVER from_top)::BIGINT AS true_positives,
       (sum(negatives) OVER from_top)::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER (PARTITION BY run_name), 0) AS tpr,
       false_positives / nullif(sum(negatives) OVER (PARTITION BY run_name), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS ppv
FROM (
    SELECT run_name, score, count(*) FILTER (is_positive) AS positives,
           count(*) FILTER (NOT is_positive) AS negatives
    FROM {_OUTCOMES_SQL} GROUP BY run_name, score
)
WINDOW from_top AS (PARTITION BY run_name ORDER BY score DESC)
"""


def best_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises Youden's J per run, to compare with the default 0.5."""
    return roc.best_thresholds(roc_curve(spark, data_dir))


BEST_THRESHOLDS_SQL = f"""
SELECT run_name, threshold, tpr, fpr, tpr - fpr AS j_index FROM ({ROC_CURVE_SQL})
WHERE j_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY j_index DESC, threshold DESC) = 1
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.0025 in one pass, with at most 1,000 curve points."""
    return roc.approximate_roc_auc(
        roc.logged_outcomes(_read_holdout_predictions(spark, data_dir))
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and majority-class baseline."""
    return confusion.accuracy(_read_holdout_predictions(spark, data_dir))


ACCURACY_SQL = f"""
WITH {_VALID_PREDICTIONS_CTE}, per_class AS (
    SELECT run_name, count(*) AS n, count(*) FILTER (true_label = predicted_label) AS correct
    FROM judged GROUP BY run_name, true_label
)
SELECT run_name, coalesce(sum(n), 0)::BIGINT AS n_rows, n_logged - n_rows AS n_skipped,
       coalesce(sum(correct), 0)::BIGINT AS n_correct, sum(correct) / sum(n) AS accuracy,
       max(n) / sum(n) AS baseline
FROM (SELECT run_name, count(*) AS n_logged FROM holdout_predictions GROUP BY run_name)
LEFT JOIN per_class USING (run_name) GROUP BY run_name, n_logged
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by true and predicted class, including zero counts."""
    return confusion.confusion_matrix(_read_holdout_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT run_name, true_label, predicted_label, count(prediction_id) AS n_rows
FROM classes AS truths(run_name, true_label)
JOIN classes AS guesses(run_name, predicted_label) USING (run_name)
LEFT JOIN judged USING (run_name, true_label, predicted_label) GROUP BY ALL
"""


def confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 13 classification metrics from each run's confusion matrix."""
    return confusion.confusion_summary(_read_holdout_predictions(spark, data_dir))


CONFUSION_SUMMARY_SQL = f"""
WITH {_VALID_PREDICTIONS_CTE}, outcomes AS (
    SELECT run_name, count(*)::DOUBLE AS n,
           count(*) FILTER (true_label = label AND predicted_label = label) AS tp,
           count(*) FILTER (true_label <> label AND predicted_label = label) AS fp,
           count(*) FILTER (true_label = label AND predicted_label <> label) AS fn,
           count(*) FILTER (true_label <> label AND predicted_label <> label) AS tn,
           tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr,
           tp / nullif(tp + fp, 0) AS hit_rate
    FROM judged JOIN classes USING (run_name) GROUP BY run_name, label
), metrics AS (
    SELECT run_name, sum(tp) / n AS accuracy,
           sum((tp + fn) * (tp + fp)) / (n * n) AS chance,
           (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
           (accuracy - chance) / nullif(sqrt(
               (1 - sum(pow(tp + fn, 2)) / (n * n)) * (1 - sum(pow(tp + fp, 2)) / (n * n))
           ), 0) AS mcc,
           avg(tpr) AS sensitivity, avg(tpr) AS recall, avg(tnr) AS specificity,
           avg(hit_rate) AS ppv, avg(hit_rate) AS "precision", avg(tn / nullif(tn + fn, 0)) AS npv,
           avg(tpr + tnr - 1) AS j_index, avg((tpr + tnr) / 2) AS balanced_accuracy,
           avg((tp + fp) / n) AS detection_prevalence,
           avg(if(tpr + hit_rate = 0, 0, 2 * tpr * hit_rate / (tpr + hit_rate))) AS f1
    FROM outcomes GROUP BY run_name, n
)
SELECT run_name, metric, estimate FROM (SELECT * EXCLUDE (chance) FROM metrics)
UNPIVOT INCLUDE NULLS (estimate FOR metric IN (COLUMNS(* EXCLUDE (run_name))))
"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-facing confidence with observed accuracy per run and confidence bin."""
    return confusion.calibration(_read_holdout_predictions(spark, data_dir))


CALIBRATION_SQL = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT run_name, least(floor(10 * list_max(probability)), 9)::INTEGER AS band, count(*) AS n_rows,
       avg(list_max(probability)) AS mean_confidence,
       avg((true_label = predicted_label)::INTEGER) AS accuracy
FROM judged WHERE probability IS NOT NULL GROUP BY run_name, band
"""


def prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded probabilities and user-facing message for each logged prediction."""
    probability = col("probability")
    return _read_holdout_predictions(spark, data_dir).select(
        "prediction_id",
        round_probabilities(probability).alias("rounded"),
        prediction_message(col("predicted_label"), probability).alias("message"),
    )


PREDICTION_MESSAGES_SQL = f"""
SELECT prediction_id, {sql.ROUNDED_PROBABILITIES}::DOUBLE[] AS rounded, {sql.MESSAGE} AS message
FROM holdout_predictions
"""
