"""Queries that ingest, clean, tokenise and score the dialogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import scoring
from moodline.operators.dialogue import clean_lines, filter_complete_lines
from moodline.plans import analysis, ingest
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs
from moodline.sources.folders import make_temp_path


def dialogue_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid and malformed transcript lines separately; return all with status and fields."""
    records = Inputs(spark, data_dir).read("dialogue_csv")
    return ingest.ingest_transcripts(records, make_temp_path(spark, "ingest"))


PARSED_RECORDS_SQL = f"SELECT * FROM {sql.PARSED_RECORDS}"


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned dialogue rows that have both a speaker and a text."""
    lines = filter_complete_lines(Inputs(spark, data_dir).read("dialogue"))
    return lines.select("line_id", "raw_char", "spoken_words")


COMPLETE_LINES_SQL = (
    f"WITH {sql.TOKEN_CTES} SELECT line_id, raw_char, spoken_words FROM lines"
)


def cleaned_dialogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip apostrophes and punctuation from complete lines, giving the text used as a key."""
    lines = clean_lines(Inputs(spark, data_dir).read("dialogue"))
    return lines.select("line_id", "raw_char", "spoken_words")


CLEANED_DIALOGUE_SQL = f"""
WITH {sql.TOKEN_CTES} SELECT line_id, raw_char, cleaned AS spoken_words FROM lines
"""


def tokenised_dialogue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned lines and their token arrays as a named table alongside the lexicon."""
    inputs = Inputs(spark, data_dir)
    return analysis.save_tokenised_dialogue(
        inputs.dialogue.drop("received_at"),
        inputs.scorer,
        folder=make_temp_path(spark, "tokenised"),
    )


TOKENISED_DIALOGUE_SQL = f"""
WITH {sql.TOKEN_CTES}
SELECT * EXCLUDE (stop_list), {sql.remove_stop_words("word_list")} AS wo_stop_words
FROM (
    SELECT line_id, raw_char, cleaned AS spoken_words, {sql.word_list("cleaned")} AS word_list
    FROM lines
), {sql.STOP_LIST}
"""


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the ``dialogue_tokens`` table, with one row per token occurrence."""
    inputs = Inputs(spark, data_dir)
    folder = make_temp_path(spark, "tokens")
    return analysis.save_token_table(inputs.dialogue, inputs.stop_words, folder=folder)


TOKEN_TABLE_SQL = f"""
WITH {sql.TOKEN_CTES}
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY place)::INTEGER AS token_no,
       raw_char, word, length(word)::INTEGER AS word_length
FROM tokens
"""


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token occurrence found in the lexicon, with its valence, to explain scores."""
    inputs = Inputs(spark, data_dir)
    return inputs.scorer.hit_rows(inputs.dialogue).select(
        "line_id", "raw_char", "word", "valence"
    )


LEXICON_HITS_SQL = (
    f"WITH {sql.SCORING_CTES} SELECT line_id, raw_char, word, valence FROM hits"
)


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each line, avoiding inflation from duplicates and keeping unscored lines."""
    inputs = Inputs(spark, data_dir)
    lines = scoring.label_lines(inputs.dialogue, inputs.scorer)
    return lines.select(
        "line_id", "raw_char", "n_tokens", "n_hits", "score", "sent_multi"
    )


LINE_SCORES_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT line_id, raw_char, n_tokens, n_hits, score, {sql.label("score")} AS sent_multi FROM scored
"""


def dialogue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows and the rows remaining after each step of the scoring pipeline."""
    inputs = Inputs(spark, data_dir)
    return scoring.completeness(inputs.dialogue, inputs.scorer)


DIALOGUE_COMPLETENESS_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT count(*) AS n_rows,
       count(*) - count(raw_character_text) AS n_null_speaker,
       count(*) - count(spoken_words) AS n_null_text,
       (SELECT count(*) FROM lines) AS n_kept,
       (SELECT count(DISTINCT line_id) FROM tokens) AS n_with_token,
       (SELECT count(DISTINCT line_id) FROM hits) AS n_with_hit,
       (SELECT count(*) FROM texts) AS n_scored_texts
FROM dialogue
"""


def dialogue_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, lines per speaker, score summary, distribution and speaker ranking."""
    inputs = Inputs(spark, data_dir)
    folder = make_temp_path(spark, "report")
    return analysis.analyse_dialogue(
        spark, inputs.dialogue, inputs.read("lexicon"), folder, inputs.stop_words
    )


ANALYSIS_REPORT_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT 'rows' AS section, 'read' AS item, count(*)::DOUBLE AS amount FROM dialogue
UNION ALL SELECT 'rows', 'kept', count(*) FROM lines
UNION ALL SELECT 'lines', raw_char, n_lines FROM speakers
UNION ALL SELECT 'scores', 'count', count(*) FROM texts
UNION ALL SELECT 'scores', 'mean', avg(weighted_sum) FROM texts
UNION ALL SELECT 'scores', 'stddev', stddev_samp(weighted_sum) FROM texts
UNION ALL SELECT 'scores', 'min', min(weighted_sum) FROM texts
UNION ALL SELECT 'scores', 'max', max(weighted_sum) FROM texts
UNION ALL SELECT 'distribution', weighted_sum::VARCHAR, count(*) FROM texts GROUP BY weighted_sum
UNION ALL SELECT 'ranking', raw_char, valence_sum / n_hits FROM {sql.TOP_SPEAKERS} WHERE n_hits > 0
"""
