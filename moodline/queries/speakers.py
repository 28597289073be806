"""Queries for per-speaker line counts, token counts and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import speakers
from moodline.operators.dialogue import explode_tokens
from moodline.plans.analysis import rank_speakers
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs
from moodline.sources.folders import make_temp_path
from moodline.sources.sinks import write_parquet


def speaker_sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 30 speakers with the most tokens by the mean valence of their lexicon words."""
    inputs = Inputs(spark, data_dir)
    return rank_speakers(
        spark, inputs.dialogue, inputs.read("lexicon"), inputs.stop_words
    )


SENTIMENT_RANKING_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT raw_char, n_tokens, n_hits, valence_sum / n_hits AS weighted_sum,
       row_number() OVER (ORDER BY weighted_sum DESC, raw_char)::INTEGER AS rank_no,
       row_number() OVER (ORDER BY weighted_sum, raw_char)::INTEGER AS chart_no
FROM {sql.TOP_SPEAKERS} WHERE n_hits > 0
"""


def ranking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ranking as a single Parquet file for a charting tool and read it back."""
    ranking_df = speaker_sentiment_ranking(spark, data_dir)
    return write_parquet(ranking_df, make_temp_path(spark, "ranking"), single_file=True)


def lines_per_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count per speaker, in descending order."""
    return speakers.count_lines_per_speaker(Inputs(spark, data_dir).read("dialogue"))


LINES_PER_SPEAKER_SQL = f"""
WITH {sql.TOKEN_CTES} SELECT raw_char, count(*) AS n_lines FROM lines GROUP BY raw_char
"""


def tokens_per_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count per speaker, omitting speakers with no tokens."""
    inputs = Inputs(spark, data_dir)
    return speakers.count_tokens_per_speaker(
        explode_tokens(inputs.dialogue, inputs.stop_words)
    )


TOKENS_PER_SPEAKER_SQL = f"""
WITH {sql.TOKEN_CTES} SELECT raw_char, count(*) AS n_tokens FROM tokens GROUP BY raw_char
"""


def top_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 speakers by token count, whether or not they use lexicon words."""
    return speakers.get_top_speakers(tokens_per_speaker(spark, data_dir))


TOP_SPEAKERS_SQL = f"{TOKENS_PER_SPEAKER_SQL} ORDER BY n_tokens DESC, raw_char LIMIT 30"


def top_speaker_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all token occurrences for the top 30 speakers by token count."""
    inputs = Inputs(spark, data_dir)
    tokens_df = explode_tokens(inputs.dialogue, inputs.stop_words)
    return speakers.filter_top_speaker_tokens(tokens_df).select(
        "line_id", "raw_char", "word"
    )


TOP_SPEAKER_TOKENS_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT line_id, raw_char, word FROM tokens SEMI JOIN {sql.TOP_SPEAKERS} USING (raw_char)
"""


def speaker_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token counts, lexicon coverage and mean valence per speaker."""
    inputs = Inputs(spark, data_dir)
    return speakers.compute_token_profile(inputs.dialogue, inputs.scorer)


TOKEN_PROFILE_SQL = f"""
WITH {sql.SCORING_CTES}, signs AS (
    SELECT raw_char, count(*) FILTER (valence > 0) AS above, count(*) FILTER (valence < 0) AS below
    FROM hits GROUP BY raw_char
)
SELECT raw_char, n_tokens, n_hits,
       coalesce(above, 0) AS n_positive, coalesce(below, 0) AS n_negative,
       n_hits / nullif(n_tokens, 0) AS coverage, valence_sum / nullif(n_hits, 0) AS mean_valence
FROM speakers LEFT JOIN signs USING (raw_char)
"""


def listed_speaker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token profile of the top 30 speakers by line count.

    The speaker filter is pushed down to the scan, so only their lines are tokenised.
    """
    inputs = Inputs(spark, data_dir)
    top_rows = lines_per_speaker(spark, data_dir).take(speakers.TOP_SPEAKERS)
    return speakers.compute_token_profile(
        inputs.dialogue, inputs.scorer, [row.raw_char for row in top_rows]
    )


LISTED_SPEAKER_PROFILE_SQL = f"""{TOKEN_PROFILE_SQL}
WHERE raw_char IN (SELECT raw_char FROM speakers ORDER BY n_lines DESC, raw_char LIMIT 30)
"""


def speaker_ranking_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 30 speakers with the most lines by valence per token, including unmatched tokens."""
    inputs = Inputs(spark, data_dir)
    return speakers.rank_by_lines(inputs.dialogue, inputs.scorer)


RANKING_BY_LINES_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT raw_char, n_lines, n_tokens, valence_sum,
       valence_sum / nullif(n_tokens, 0) AS valence_per_token,
       row_number() OVER (ORDER BY valence_per_token DESC NULLS LAST, raw_char)::INTEGER AS rank_no
FROM (SELECT * FROM speakers ORDER BY n_lines DESC, raw_char LIMIT 30)
"""


def speaker_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each speaker's monthly mean valence and its deviation from their overall mean."""
    inputs = Inputs(spark, data_dir)
    return speakers.compute_monthly_sentiment(inputs.dialogue, inputs.scorer)


MONTHLY_SENTIMENT_SQL = f"""
WITH {sql.SCORING_CTES}, months AS (
    SELECT raw_char, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month,
           count(*) AS n_lines, sum(n_hits)::BIGINT AS n_hits,
           sum(score) / sum(n_hits) AS mean_valence
    FROM scored JOIN dialogue USING (line_id) GROUP BY 1, 2 HAVING count(score) > 0
)
SELECT months.*, mean_valence - valence_sum / speakers.n_hits AS shift
FROM months JOIN speakers USING (raw_char)
"""


def speaker_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral, negative and unscored lines per speaker."""
    inputs = Inputs(spark, data_dir)
    return speakers.compute_label_distribution(inputs.dialogue, inputs.scorer)


LABEL_DISTRIBUTION_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT raw_char, count(*) AS n_lines,
       count(*) FILTER (score > 2) AS n_positive,
       count(*) FILTER (score BETWEEN -2 AND 2) AS n_neutral,
       count(*) FILTER (score < -2) AS n_negative,
       count(*) FILTER (score IS NULL) AS n_unscored,
       n_positive / nullif(count(score), 0) AS positive_share
FROM scored GROUP BY raw_char
"""


def speaker_extreme_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speaker's three most positive and three most negative lines for manual review."""
    inputs = Inputs(spark, data_dir)
    return speakers.extreme_lines(inputs.dialogue, inputs.scorer)


EXTREME_LINES_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT raw_char, if(score > 0, 'positive', 'negative') AS polarity,
       row_number() OVER (
           PARTITION BY raw_char, score > 0 ORDER BY abs(score) DESC, line_id
       )::INTEGER AS rank_no,
       line_id, score, spoken_words
FROM scored WHERE score <> 0 QUALIFY rank_no <= 3
"""


def speaker_driving_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speaker's top five positive and top five negative words by total valence."""
    inputs = Inputs(spark, data_dir)
    return speakers.driving_words(inputs.dialogue, inputs.scorer)


DRIVING_WORDS_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT raw_char, if(contribution > 0, 'positive', 'negative') AS polarity,
       row_number() OVER (
           PARTITION BY raw_char, contribution > 0 ORDER BY abs(contribution) DESC, word
       )::INTEGER AS rank_no,
       word, n_hits, contribution
FROM (
    SELECT raw_char, word, count(*) AS n_hits, sum(valence)::BIGINT AS contribution
    FROM hits GROUP BY ALL
) WHERE contribution <> 0 QUALIFY rank_no <= 5
"""


def speaker_ranking_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the top speakers' mean valence to assess the ranking."""
    inputs = Inputs(spark, data_dir)
    return speakers.compute_ranking_confidence_intervals(inputs.dialogue, inputs.scorer)


RANKING_UNCERTAINTY_SQL = f"""
WITH {sql.SCORING_CTES}, errors AS (
    SELECT raw_char, top.n_hits, valence_sum / top.n_hits AS mean_valence,
           sqrt(sum(pow(score - valence_sum / top.n_hits * scored.n_hits, 2))) / top.n_hits AS error
    FROM {sql.TOP_SPEAKERS} AS top JOIN scored USING (raw_char)
    WHERE top.n_hits > 0 GROUP BY raw_char, top.n_hits, valence_sum
)
SELECT raw_char, n_hits, mean_valence, if(error < 1e-9, 0, error) AS std_error,
       mean_valence - 1.96 * std_error AS lower_bound,
       mean_valence + 1.96 * std_error AS upper_bound
FROM errors
"""
