"""Queries that load, update and audit the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import lexicon_audit
from moodline.operators.scoring import LexiconScorer
from moodline.plans import ingest, lexicon_update
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs
from moodline.sources.folders import make_temp_path
from moodline.sources.word_lists import accepted_entries


def lexicon_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected lexicon lines separately and return each line with its status."""
    lines_df = Inputs(spark, data_dir).read("lexicon_lines")
    return ingest.load_lexicon(lines_df, make_temp_path(spark, "lexicon"))


CHECKED_LINES_SQL = f"""
SELECT line_no,
       CASE WHEN word IS NULL THEN 'malformed'
            WHEN line_no = min(line_no) OVER (PARTITION BY word) THEN 'ok'
            ELSE 'duplicate' END AS status,
       word, valence
FROM lexicon_lines LEFT JOIN {sql.PARSED_LEXICON_ENTRIES} USING (line_no)
"""


def lexicon_update_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new version into a stored lexicon and return the texts whose score changes."""
    inputs = Inputs(spark, data_dir)
    store_dir = make_temp_path(spark, "editions")
    lexicon_update.create_store(inputs.dialogue, inputs.scorer, store_dir)
    entries_df = accepted_entries(inputs.read("lexicon_lines"))
    return lexicon_update.upsert_lexicon(
        inputs.dialogue, entries_df, inputs.stop_words, store_dir
    )


CHANGED_SCORES_SQL = f"""
WITH {sql.TOKEN_CTES}, per_line AS (
    SELECT line_id, sum(lexicon.valence) AS before,
           sum(coalesce(edition.valence, lexicon.valence)) AS after
    FROM tokens LEFT JOIN lexicon USING (word) LEFT JOIN {sql.NEW_LEXICON} AS edition USING (word)
    GROUP BY line_id
)
SELECT *, {sql.label("old_sum")} AS old_label, {sql.label("new_sum")} AS new_label
FROM (
    SELECT cleaned AS spoken_words, sum(before)::BIGINT AS old_sum, sum(after)::BIGINT AS new_sum
    FROM per_line JOIN lines USING (line_id) GROUP BY cleaned
) WHERE old_sum IS DISTINCT FROM new_sum
"""


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and the total valence contribution of each lexicon entry."""
    inputs = Inputs(spark, data_dir)
    return lexicon_audit.entry_usage(inputs.dialogue, inputs.scorer)


ENTRY_USAGE_SQL = f"""
WITH {sql.TOKEN_CTES}
SELECT word, valence, count(line_id) AS n_hits, count(DISTINCT line_id) AS n_lines,
       count(DISTINCT raw_char) AS n_speakers, count(line_id) * valence AS contribution
FROM lexicon LEFT JOIN tokens USING (word) GROUP BY word, valence
"""


def lexicon_gap_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate entries: frequent out-of-vocabulary words, with their mean line score."""
    inputs = Inputs(spark, data_dir)
    return lexicon_audit.gap_words(inputs.dialogue, inputs.scorer)


GAP_WORDS_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT word, sum(n)::BIGINT AS n_occurrences, count(*) AS n_lines, count(score) AS n_scored_lines,
       avg(score) AS mean_line_score
FROM (SELECT line_id, word, count(*) AS n FROM tokens ANTI JOIN lexicon USING (word) GROUP BY ALL)
JOIN scored USING (line_id)
GROUP BY word HAVING sum(n) >= 5
"""


def contraction_false_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false lexicon matches caused by stripping apostrophes before stop word removal."""
    inputs = Inputs(spark, data_dir)
    return lexicon_audit.contraction_hits(inputs.dialogue, inputs.scorer)


CONTRACTION_HITS_SQL = f"""
WITH {sql.TOKEN_CTES}, forms AS (
    SELECT written_form, replace(written_form, '''', '') AS word
    FROM (SELECT unnest({sql.words(sql.replace_punctuation("spoken_words"))}) AS written_form FROM lines)
    WHERE contains(written_form, '''')
)
SELECT written_form, word, valence, count(*) AS n_hits, count(*) * valence AS contribution,
       written_form IN (SELECT word FROM stop_words) AS is_stop_word
FROM forms JOIN lexicon USING (word) ANTI JOIN stop_words USING (word)
WHERE length(word) >= 3 GROUP BY written_form, word, valence
"""


def negated_lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each lexicon word directly follows a negator. Scoring ignores negation."""
    inputs = Inputs(spark, data_dir)
    return lexicon_audit.count_negated_hits(inputs.dialogue, inputs.scorer)


NEGATED_HITS_SQL = f"""
WITH {sql.SCORING_CTES}
SELECT word, valence, count(*) AS n_hits,
       count(*) FILTER (pieces[place - 1] IN {lexicon_audit.NEGATORS}) AS n_negated,
       n_negated * valence AS misread_valence
FROM hits JOIN lines USING (line_id) GROUP BY word, valence HAVING n_negated > 0
"""


def missed_lexicon_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of multi-word lexicon entries, which scoring can never match."""
    inputs = Inputs(spark, data_dir)
    scorer = LexiconScorer(inputs.read("lexicon"), stop_words=())
    return lexicon_audit.missed_phrases(inputs.dialogue, scorer)


MISSED_PHRASES_SQL = f"""
WITH {sql.TOKEN_CTES}, phrases AS (
    SELECT word, valence, {sql.words(sql.cleaned("word"))} AS phrase FROM lexicon
    WHERE len(phrase) > 1
), stretches AS (
    SELECT line_id, unnest(list_transform(
        generate_series(n_words, len(pieces)), lambda ending: pieces[ending - n_words + 1:ending]
    )) AS phrase
    FROM lines, (SELECT DISTINCT len(phrase) AS n_words FROM phrases)
)
SELECT word, valence, count(line_id) AS n_occurrences, count(DISTINCT line_id) AS n_lines,
       count(line_id) * valence AS missed_valence
FROM phrases LEFT JOIN stretches USING (phrase) GROUP BY word, valence
"""
