"""Queries for token offsets and for converting external encoder annotations to plain vectors."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.models.annotators import annotation_chain
from moodline.operators import annotations
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs
from moodline.sources.folders import make_temp_path

_TOKEN_OFFSETS_SQL = f"""(
    SELECT line_id, piece,
           sum(length(piece) + 1) OVER (PARTITION BY line_id ORDER BY place) - length(piece) - 1
               AS start
    FROM (
        SELECT line_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (
            SELECT line_id,
                   string_split(regexp_replace(spoken_words, '[{sql.WHITESPACE_CHARS}]', ' ', 'g'), ' ') pieces
            FROM dialogue
        )
    )
)"""
_EDGE_PUNCTUATION_PATTERN = """[.,;:!?*()"''-]"""


def token_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document and token annotations, with character offsets, for each raw text."""
    return annotations.annotation_rows(Inputs(spark, data_dir).dialogue)


TOKEN_ANNOTATIONS_SQL = f"""
WITH parts AS (
    SELECT line_id, start, regexp_extract(
        piece, '^({_EDGE_PUNCTUATION_PATTERN}*)(.*?)({_EDGE_PUNCTUATION_PATTERN}*)$', ['head', 'body', 'tail']
    ) AS part
    FROM {_TOKEN_OFFSETS_SQL}
), stretches AS (
    SELECT line_id, 'document' AS kind, 0 AS start, spoken_words AS covered_text FROM dialogue
    UNION ALL SELECT line_id, 'token', start, part.head FROM parts
    UNION ALL SELECT line_id, 'token', start + length(part.head), part.body FROM parts
    UNION ALL SELECT line_id, 'token', start + length(part.head || part.body), part.tail FROM parts
)
SELECT line_id, kind, start::INTEGER AS begin_at,
       (start + length(covered_text) - 1)::INTEGER AS end_at, covered_text
FROM stretches WHERE covered_text <> ''
"""


def normalised_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens stripped of non-letters, with their positions, including stop words."""
    return annotations.clean_token_rows(Inputs(spark, data_dir).dialogue)


NORMALISED_TOKENS_SQL = rf"""
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY start)::INTEGER AS token_no,
       clean_token, (start + length(regexp_extract(piece, '^\P{{L}}*')))::INTEGER AS begin_at
FROM (SELECT *, regexp_replace(piece, '\P{{L}}', '', 'g') AS clean_token FROM {_TOKEN_OFFSETS_SQL})
WHERE clean_token <> ''
"""


def clean_token_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens stripped of non-letters, with their positions, excluding stop words."""
    inputs = Inputs(spark, data_dir)
    return annotations.clean_token_rows(inputs.dialogue, inputs.stop_words)


CLEAN_TOKENS_SQL = f"""
{NORMALISED_TOKENS_SQL} AND lower(clean_token) NOT IN (SELECT word FROM stop_words)
"""


def saved_annotation_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise and embed each distinct request sentence with a saved and reloaded pipeline."""
    inputs = Inputs(spark, data_dir)
    folder = make_temp_path(spark, "annotation-stages")
    pipeline = annotation_chain(
        "sentence", inputs.stop_words, inputs.transformer_folder
    )
    pipeline.write().overwrite().save(folder)
    requests = inputs.spread("scoring_requests").withColumnRenamed(
        "spoken_words", "sentence"
    )
    sentences = requests.select("request_id", "sentence").dropna().distinct()
    annotated = PipelineModel.load(folder).transform(sentences)
    return annotated.select(
        "request_id",
        "sentence",
        col("token.result").alias("tokens"),
        col("token.begin_at").alias("token_begins"),
        col("token.end_at").alias("token_ends"),
        col("normalized.result").alias("normalized"),
        col("clean_tokens.result").alias("clean_tokens"),
        "features",
    )


def finished_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the encoder's nested output into vector columns, with a snippet of each text."""
    return annotations.finish_embeddings(Inputs(spark, data_dir).read("encoded_lines"))


FINISHED_EMBEDDINGS_SQL = """
SELECT encoded_id, left(spoken_words, 30) AS description, sent_multi,
       coalesce(len(sentence_embeddings), 0)::INTEGER AS n_annotations,
       sentence_embeddings[1].embeddings::DOUBLE[] AS finished_1,
       sentence_embeddings[2].embeddings::DOUBLE[] AS finished_2,
       sentence_embeddings[3].embeddings::DOUBLE[] AS finished_3,
       sentence_embeddings[4].embeddings::DOUBLE[] AS finished_4
FROM encoded_lines
"""


def embedding_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the snippet, label and first vector of the first 20 lines by ``encoded_id``."""
    return annotations.preview_embeddings(
        finished_embeddings(spark, data_dir).orderBy("encoded_id")
    )


EMBEDDING_PREVIEW_SQL = f"""
SELECT description, sent_multi, finished_1 FROM ({FINISHED_EMBEDDINGS_SQL})
ORDER BY encoded_id LIMIT 20
"""
