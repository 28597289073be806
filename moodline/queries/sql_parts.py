"""SQL fragments shared by the queries' DuckDB statements."""

from __future__ import annotations

# DuckDB's \s excludes the vertical tab, so list the ASCII whitespace characters explicitly.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def replace_punctuation(text: str) -> str:
    """Return SQL that replaces punctuation with spaces."""
    return f"""regexp_replace({text}, '[_"():;,.!?-]', ' ', 'g')"""


def cleaned(text: str) -> str:
    """Return SQL that strips apostrophes and replaces punctuation with spaces."""
    return replace_punctuation(f"replace({text}, '''', '')")


def words(text: str) -> str:
    """Return SQL that splits text on whitespace into lowercase, non-empty tokens."""
    return f"regexp_extract_all(lower({text}), '[^{WHITESPACE_CHARS}]+')"


def word_list(text: str) -> str:
    """Return SQL that splits cleaned, lowercased text at every whitespace character.

    Trailing empty tokens are dropped.
    """
    trimmed = f"regexp_replace(lower({cleaned(text)}), '[{WHITESPACE_CHARS}]+$', '')"
    return (
        f"CASE WHEN regexp_full_match({cleaned(text)}, '[{WHITESPACE_CHARS}]+') THEN [] "
        f"ELSE string_split(regexp_replace({trimmed}, '[{WHITESPACE_CHARS}]', ' ', 'g'), ' ') END"
    )


def remove_stop_words(tokens: str) -> str:
    """Return SQL that drops stop words from a list. The query must select from ``STOP_LIST``."""
    return f"list_filter({tokens}, lambda piece: NOT list_contains(stop_list, piece))"


def extract_letter_tokens(text: str) -> str:
    """Return SQL that extracts runs of letters as a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text}), '\p{{L}}+')"


def label(score: str) -> str:
    """Return SQL that maps a score to a three-class label using strict thresholds."""
    return (
        f"CASE WHEN {score} > 2 THEN 'positive' WHEN {score} < -2 THEN 'negative' "
        f"WHEN {score} IS NOT NULL THEN 'neutral' END"
    )


def build_token_ctes(dialogue: str = "dialogue") -> str:
    """Build the ``lines`` and ``tokens`` CTEs."""
    return f"""
lines AS (
    SELECT line_id, raw_character_text AS raw_char, spoken_words,
           {cleaned("spoken_words")} AS cleaned, {words("cleaned")} AS pieces
    FROM {dialogue} WHERE raw_character_text IS NOT NULL AND spoken_words IS NOT NULL
), tokens AS (
    SELECT * FROM (
        SELECT line_id, raw_char, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place
        FROM lines
    ) WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)
)"""


def build_scoring_ctes(dialogue: str = "dialogue", lexicon: str = "lexicon") -> str:
    """Extend ``build_token_ctes`` with ``hits``, ``scored``, ``speakers`` and ``texts``."""
    return f"""{build_token_ctes(dialogue)}, hits AS (
    SELECT * FROM tokens JOIN {lexicon} USING (word)
), scored AS (
    SELECT lines.*, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_hits, 0) AS n_hits, score
    FROM lines
    LEFT JOIN (SELECT line_id, count(*) AS n_tokens FROM tokens GROUP BY ALL) USING (line_id)
    LEFT JOIN (
        SELECT line_id, count(*) AS n_hits, sum(valence)::BIGINT AS score FROM hits GROUP BY ALL
    ) USING (line_id)
), speakers AS (
    SELECT raw_char, count(*) AS n_lines, sum(n_tokens)::BIGINT AS n_tokens,
           sum(n_hits)::BIGINT AS n_hits, coalesce(sum(score), 0)::BIGINT AS valence_sum
    FROM scored GROUP BY raw_char
), texts AS (
    SELECT cleaned AS spoken_words, count(*) AS n_lines, sum(score)::BIGINT AS weighted_sum
    FROM scored WHERE n_hits > 0 GROUP BY cleaned
)"""


def predictions(input_query: str) -> str:
    """Build the ``predictions`` CTE from a query of ``id``, ``model_name`` and ``spoken_words``."""
    return f"""
cut AS (
    SELECT id, model_name, CASE WHEN model_name = 'w2v'
        THEN {remove_stop_words(word_list("spoken_words"))}
        ELSE {extract_letter_tokens("spoken_words")} END AS pieces
    FROM ({input_query}), {STOP_LIST}
), products AS (
    SELECT id, model_name, class_index, sum(list_dot_product(embedding::DOUBLE[], weights)) AS total
    FROM (SELECT id, model_name, unnest(pieces) AS token FROM cut)
    JOIN model_vectors USING (model_name, token) JOIN model_classes USING (model_name)
    GROUP BY ALL
), margins AS (
    SELECT id, model_name, class_index, class_label,
           intercept + coalesce(total / len(pieces), 0) AS margin
    FROM cut JOIN model_classes USING (model_name)
    LEFT JOIN products USING (id, model_name, class_index)
), chances AS (
    SELECT *, exp(margin) / sum(exp(margin)) OVER (PARTITION BY id, model_name) AS p FROM margins
), predictions AS (
    SELECT id, model_name AS model_used,
           first(class_label ORDER BY margin DESC, class_index) AS predicted_label,
           max(p) FILTER (class_label = 'negative') AS p_negative,
           max(p) FILTER (class_label = 'neutral') AS p_neutral,
           max(p) FILTER (class_label = 'positive') AS p_positive,
           list(p ORDER BY class_index) AS probability
    FROM chances GROUP BY id, model_name
)"""


STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"
TOKEN_CTES = build_token_ctes()
SCORING_CTES = build_scoring_ctes()
TOP_SPEAKERS = "(SELECT * FROM speakers ORDER BY n_tokens DESC, raw_char LIMIT 30)"

CORPUS_LABELS = f"""
    CASE WHEN weighted_sum > avg(weighted_sum) OVER () THEN 'positive' ELSE 'negative' END
        AS sent_binary,
    {label("weighted_sum")} AS sent_multi"""

ROUNDED_PROBABILITIES = (
    "list_transform(probability, lambda p: round(p::DECIMAL(18, 15), 5)::DECIMAL(6, 5))"
)
MESSAGE = (
    "'That sentence is ' || predicted_label || ' with confidence of ' "
    f"|| array_to_string({ROUNDED_PROBABILITIES}, ' ')"
)

PARSED_LEXICON_ENTRIES = r"""(
    SELECT line_no, regexp_extract(line_text, '^[^,\t]+') AS word,
           regexp_extract(line_text, '-?[0-5]$')::INTEGER AS valence
    FROM lexicon_lines WHERE regexp_full_match(line_text, '[^,\t]+[,\t]-?[0-5]')
)"""
NEW_LEXICON = f"""(
    SELECT word, arg_min(valence, line_no) AS valence FROM {PARSED_LEXICON_ENTRIES} GROUP BY word
)"""

_CSV_FIELD = '(?:"((?:[^"]|"")*)"|([^,"]*))'
PARSED_RECORDS = f"""(
    SELECT record_id, file_name, status,
           if(status = 'ok', nullif(replace(f.a, '""', '"') || f.b, ''), NULL) AS raw_char,
           if(status = 'ok', nullif(replace(f.c, '""', '"') || f.d, ''), NULL) AS spoken_words
    FROM (
        SELECT *, CASE WHEN record_text = 'raw_character_text,spoken_words' THEN 'header'
                       WHEN record_text = '' THEN 'blank'
                       WHEN regexp_full_match(record_text, '{_CSV_FIELD},{_CSV_FIELD}') THEN 'ok'
                       ELSE 'malformed' END AS status,
               regexp_extract(record_text, '^{_CSV_FIELD},{_CSV_FIELD}$', ['a', 'b', 'c', 'd']) AS f
        FROM dialogue_csv
    )
)"""
PARSED_DIALOGUE = f"(SELECT record_id AS line_id, raw_char AS raw_character_text, * FROM {PARSED_RECORDS})"

REQUEST_PREDICTIONS = predictions("""
    SELECT DISTINCT request_id AS id, if(model_name = 'w2v', 'w2v', 'bert') AS model_name,
           spoken_words
    FROM scoring_requests WHERE spoken_words IS NOT NULL AND model_name IS NOT NULL
""")
