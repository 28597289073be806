"""Jobs that compute embeddings and store them for reuse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodline.models import skip_gram
from moodline.sources import folders
from moodline.sources.sinks import write_parquet


def export_word_vectors(
    texts: DataFrame,
    stop_words: Iterable[str],
    lexicon: DataFrame,
    folder: str,
    settings: skip_gram.SkipGram = skip_gram.DEFAULT_SKIP_GRAM,
) -> DataFrame:
    """Train word vectors and write them with counts and lexicon valences, overwriting ``folder``.

    Valences are included for evaluation only; training uses neither valences nor labels.
    """
    sentences = skip_gram.sentences(texts, stop_words)
    vocabulary = folders.checkpoint(skip_gram.vocabulary(sentences, settings.min_count))
    vectors = skip_gram.learn_word_vectors(sentences, settings, vocabulary).table
    enriched_vectors = (
        vocabulary.join(vectors.withColumnRenamed("token", "word"), "word")
        .join(lexicon, "word", "left")
        .select(
            "word", "n_occurrences", "valence", col("embedding").cast("array<double>")
        )
    )
    return write_parquet(enriched_vectors, folder)


def encode_new_texts(
    texts: DataFrame,
    encoder: Transformer,
    folder: str,
    outputs: Sequence[str] = ("features",),
) -> DataFrame:
    """Return the encoder's ``outputs`` per distinct text, encoding only texts not in ``folder``.

    Each folder must be used with a single encoder. Every run appends a numbered part; a partially
    written part is ignored and overwritten.
    """
    spark = texts.sparkSession
    distinct_texts = texts.select("spoken_words").dropna().distinct()
    n_parts = folders.get_latest_version(spark, folder) or 0
    paths = [
        folders.get_version_path(folder, version) for version in range(1, n_parts + 2)
    ]

    def encode_and_write(df: DataFrame) -> DataFrame:
        return write_parquet(
            encoder.transform(df).select("spoken_words", *outputs), paths[-1]
        )

    if n_parts == 0:
        return encode_and_write(distinct_texts)
    encode_and_write(
        distinct_texts.join(
            spark.read.parquet(*paths[:-1]), "spoken_words", "left_anti"
        )
    )
    return spark.read.parquet(*paths).join(distinct_texts, "spoken_words", "left_semi")
