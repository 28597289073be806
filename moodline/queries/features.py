"""Queries for word vectors, sentence vectors and the text preprocessing pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.models import skip_gram, stages
from moodline.models.sentiment import WORD2VEC
from moodline.models.transformer import TransformerEncoder
from moodline.operators.neighbours import find_sentiment_neighbours
from moodline.plans import embedding
from moodline.queries import sql_parts as sql
from moodline.queries.inputs import Inputs
from moodline.sources.folders import make_temp_path

_LABELLED_TOKENS_SQL = f"""(
    SELECT sentence_id, {sql.remove_stop_words(sql.word_list("spoken_words"))} AS pieces
    FROM labelled_lines, {sql.STOP_LIST}
)"""


def _mean_vectors_sql(texts_sql: str, key: str, model_name: str) -> str:
    return f"""
WITH vectors AS (SELECT * FROM model_vectors WHERE model_name = '{model_name}'), known AS (
    SELECT {key}, list(embedding::DOUBLE[]) AS found
    FROM (SELECT {key}, unnest(pieces) AS token FROM {texts_sql}) JOIN vectors USING (token)
    GROUP BY {key}
)
SELECT {key}, len(pieces)::INTEGER AS n_pieces, coalesce(len(found), 0)::INTEGER AS n_known,
       list_transform(generate_series(1, width), lambda place: coalesce(
           list_sum(list_transform(found, lambda vector: vector[place])) / len(pieces), 0
       )) AS features
FROM {texts_sql} LEFT JOIN known USING ({key}), (SELECT max(len(embedding)) AS width FROM vectors)
"""


def word2vec_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Word2Vec training vocabulary with word counts, for sizing the model."""
    inputs = Inputs(spark, data_dir)
    tokenised_df = skip_gram.sentences(
        inputs.spread("labelled_lines"), inputs.stop_words
    )
    return skip_gram.vocabulary(tokenised_df)


VOCABULARY_SQL = f"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT sentence_id) AS n_texts
FROM (SELECT sentence_id, unnest(pieces) AS word FROM {_LABELLED_TOKENS_SQL})
GROUP BY word HAVING count(*) >= 5
"""


def word2vec_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and return a skip-gram vector for each word that meets the minimum count."""
    inputs = Inputs(spark, data_dir)
    return embedding.export_word_vectors(
        inputs.spread("labelled_lines"),
        inputs.stop_words,
        inputs.read("lexicon"),
        make_temp_path(spark, "word-vectors"),
    )


def word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sentiment word's ten nearest neighbours in the saved vectors, with valences."""
    inputs = Inputs(spark, data_dir)
    vectors = inputs.read("model_vectors").filter(col("model_name") == WORD2VEC)
    return find_sentiment_neighbours(vectors, inputs.read("lexicon"))


WORD_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT token, embedding::DOUBLE[] AS vector FROM model_vectors
    WHERE model_name = 'w2v' AND list_dot_product(vector, vector) > 0
), nearest AS (
    SELECT word, valence, other.token AS neighbour,
           list_cosine_similarity(own.vector, other.vector) AS similarity
    FROM lexicon JOIN vectors AS own ON own.token = word
    JOIN vectors AS other ON other.token <> word
)
SELECT nearest.word,
       row_number() OVER (
           PARTITION BY nearest.word ORDER BY round(similarity, 13) DESC, neighbour
       )::INTEGER AS rank_no,
       nearest.valence, neighbour, similarity, lexicon.valence AS neighbour_valence
FROM nearest LEFT JOIN lexicon ON lexicon.word = neighbour QUALIFY rank_no <= 10
"""


def word2vec_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a feature vector for each labelled text from the saved word vectors."""
    inputs = Inputs(spark, data_dir)
    pipeline = stages.build_word2vec_pipeline(
        inputs.vectors(WORD2VEC), inputs.stop_words
    )
    embedded_df = pipeline.transform(inputs.spread("labelled_lines"))
    return embedded_df.select("sentence_id", "n_pieces", "n_known", "features")


WORD2VEC_SENTENCE_VECTORS_SQL = _mean_vectors_sql(
    _LABELLED_TOKENS_SQL, "sentence_id", "w2v"
)


def encoder_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save a vector per distinct request text using the embedding lookup encoder."""
    inputs = Inputs(spark, data_dir)
    return embedding.encode_new_texts(
        inputs.read("scoring_requests"),
        inputs.encoder(),
        make_temp_path(spark, "sentence-vectors"),
        outputs=("n_pieces", "n_known", "features"),
    )


ENCODER_SENTENCE_VECTORS_SQL = _mean_vectors_sql(
    f"""(
    SELECT DISTINCT spoken_words, {sql.extract_letter_tokens("spoken_words")} AS pieces
    FROM scoring_requests WHERE spoken_words IS NOT NULL
)""",
    "spoken_words",
    "bert",
)


def transformer_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a case-insensitive vector for each labelled text using the supplied transformer."""
    inputs = Inputs(spark, data_dir)
    encoder = TransformerEncoder(inputs.transformer_folder)
    return encoder.transform(inputs.spread("labelled_lines")).select(
        "sentence_id", "features"
    )


def saved_text_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the encoded lines with a pipeline fitted on labelled lines, saved and reloaded."""
    inputs = Inputs(spark, data_dir)
    folder = make_temp_path(spark, "text-stages")
    pipeline = stages.build_preprocessing_pipeline(inputs.stop_words, "sent_multi")
    pipeline.fit(inputs.read("labelled_lines")).write().overwrite().save(folder)
    loaded_model = PipelineModel.load(folder)
    prepared_df = stages.apply_preprocessing_pipeline(
        loaded_model, inputs.read("encoded_lines")
    )
    return prepared_df.select(
        "encoded_id", "sent_multi", "wo_stop_words", "class_index"
    )


PREPARED_TEXTS_SQL = f"""
SELECT encoded_id, sent_multi,
       {sql.remove_stop_words(sql.word_list("spoken_words"))} AS wo_stop_words, class_index
FROM encoded_lines LEFT JOIN (
    SELECT sent_multi,
           (row_number() OVER (ORDER BY count(*) DESC, sent_multi) - 1)::INTEGER AS class_index
    FROM labelled_lines GROUP BY sent_multi
) USING (sent_multi), {sql.STOP_LIST}
"""
