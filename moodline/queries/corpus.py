"""Queries that build the labelled corpus and describe its score distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import corpus, distribution
from moodline.plans import labelling
from moodline.plans.growing_corpus import merge_monthly_deliveries
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs
from moodline.sources.folders import make_temp_path


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled valence sum of each distinct cleaned text with a lexicon match."""
    inputs = Inputs(spark, data_dir)
    return corpus.score_texts(inputs.dialogue, inputs.scorer)


TEXT_SCORES_SQL = (
    f"WITH {sql.SCORING_CTES} SELECT spoken_words, weighted_sum FROM texts"
)


def labelled_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training corpus: distinct scored texts with score and both labels."""
    inputs = Inputs(spark, data_dir)
    folder = make_temp_path(spark, "corpus")
    return labelling.label_corpus(
        spark, inputs.dialogue, inputs.read("lexicon"), folder, inputs.stop_words
    )


LABELLED_CORPUS_SQL = f"""
WITH {sql.SCORING_CTES} SELECT spoken_words, weighted_sum, {sql.CORPUS_LABELS} FROM texts
"""


def labelled_corpus_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus from the raw transcripts and word list, quarantining malformed lines."""
    inputs = Inputs(spark, data_dir)
    return labelling.label_corpus_from_lines(
        spark,
        inputs.read("dialogue_csv"),
        inputs.read("lexicon_lines"),
        make_temp_path(spark, "corpus"),
        inputs.stop_words,
    )


CORPUS_FROM_FILES_SQL = f"""
WITH {sql.build_scoring_ctes(sql.PARSED_DIALOGUE, sql.NEW_LEXICON)}
SELECT spoken_words, weighted_sum, {sql.CORPUS_LABELS} FROM texts
"""


def labelled_corpus_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dialogue into a store in monthly batches and return the resulting corpus."""
    inputs = Inputs(spark, data_dir)
    return merge_monthly_deliveries(
        inputs.dialogue, inputs.scorer, make_temp_path(spark, "corpus")
    )


MERGED_CORPUS_SQL = f"""
WITH {sql.SCORING_CTES}, latest AS (
    SELECT cleaned AS spoken_words,
           strftime(make_timestamp(max(epoch_us(received_at))), '%Y-%m') AS last_month
    FROM lines JOIN dialogue USING (line_id) GROUP BY cleaned
)
SELECT spoken_words, n_lines, weighted_sum, last_month, {sql.CORPUS_LABELS}
FROM texts JOIN latest USING (spoken_words)
"""


def repeated_line_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts whose corpus score is inflated by duplicates, labelled with and without them."""
    inputs = Inputs(spark, data_dir)
    return corpus.repetition_inflation(inputs.read("dialogue"), inputs.scorer)


REPETITION_INFLATION_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT *, {sql.label("single_score")} AS single_label, {sql.label("weighted_sum")} AS corpus_label
FROM (
    SELECT cleaned AS spoken_words, count(*) AS n_lines, count(DISTINCT raw_char) AS n_speakers,
           min(score) AS single_score, sum(score)::BIGINT AS weighted_sum
    FROM scored WHERE n_hits > 0 GROUP BY cleaned HAVING count(*) > 1
)
"""


def label_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts by strict and inclusive label; only the strict rule makes -2 and 2 neutral."""
    return corpus.compare_label_rules(text_scores(spark, data_dir))


THRESHOLD_COMPARISON_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT {sql.label("weighted_sum")} AS strict_label,
       CASE WHEN weighted_sum >= 2 THEN 'positive' WHEN weighted_sum <= -2 THEN 'negative'
            ELSE 'neutral' END AS inclusive_label,
       count(*) AS n_texts, count(*) / (SELECT count(*) FROM texts) AS share
FROM texts GROUP BY 1, 2
"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text score count, mean, stddev, range and quartiles, for choosing thresholds."""
    return distribution.summarise(
        distribution.compute_score_frequencies(text_scores(spark, data_dir))
    )


_SUMMARY = """
SELECT count(*) AS n_texts, avg(score) AS mean_score, stddev_samp(score) AS stddev_score,
       min(score) AS min_score, max(score) AS max_score, quantile_cont(score, 0.25) AS q1,
       quantile_cont(score, 0.5) AS median_score, quantile_cont(score, 0.75) AS q3
FROM (SELECT weighted_sum AS score FROM texts)
"""
SCORE_SUMMARY_SQL = f"WITH {sql.SCORING_CTES} {_SUMMARY}"


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 500-bin density histogram of the text scores."""
    return distribution.compute_histogram(
        distribution.compute_score_frequencies(text_scores(spark, data_dir))
    )


SCORE_HISTOGRAM_SQL = f"""
WITH {sql.SCORING_CTES}, bins AS (
    SELECT n_texts AS n, min_score AS low, max_score - min_score AS span,
           if(span = 0, low - 0.5, low)::DOUBLE AS start, if(span = 0, 1, span / 500) AS width,
           unnest(generate_series(1, if(span = 0, 1, 500))) AS bin
    FROM ({_SUMMARY}) WHERE n_texts > 0
)
SELECT bin::INTEGER AS bin_no, start + (bin - 1) * width AS lower_edge,
       start + bin * width AS upper_edge, count(weighted_sum) AS n_texts,
       count(weighted_sum) / (n * width) AS density
FROM bins LEFT JOIN texts ON (weighted_sum - low) * 500 <= bin * span
    AND (weighted_sum - low) * 500 > if(bin = 1, -1, (bin - 1) * span)
GROUP BY bin, start, width, n
"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of text scores over their full range and over [-10, 10]."""
    return distribution.density(
        distribution.compute_score_frequencies(text_scores(spark, data_dir))
    )


SCORE_DENSITY_SQL = f"""
WITH {sql.SCORING_CTES}, rule AS (
    SELECT *, least(stddev_score, (q3 - q1) / 1.34) AS robust,
           0.9 * pow(n_texts, -0.2) * CASE WHEN robust > 0 THEN robust
               WHEN stddev_score > 0 THEN stddev_score ELSE 1 END AS bandwidth
    FROM ({_SUMMARY}) WHERE n_texts > 0
), grids AS (
    SELECT 'full' AS grid_name, min_score - 3 * bandwidth AS low, max_score + 3 * bandwidth AS high,
           bandwidth FROM rule
    UNION ALL SELECT 'plot', -10, 10, bandwidth FROM rule
), estimates AS (
    SELECT grid_name, point_no, x, bandwidth,
           sum(n * exp(-0.5 * pow((x - weighted_sum) / bandwidth, 2)))
               / (sum(n) * bandwidth * sqrt(2 * pi())) AS estimate
    FROM (
        SELECT *, (step + 1)::INTEGER AS point_no, low + step * (high - low) / 511 AS x
        FROM grids, range(512) AS steps(step)
    ), (SELECT weighted_sum, count(*) AS n FROM texts GROUP BY weighted_sum)
    GROUP BY grid_name, point_no, x, bandwidth
)
SELECT grid_name, point_no, x, if(estimate < 1e-12, 0, estimate) AS density, bandwidth
FROM estimates
"""
