"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the labels and the benchmark. All but the last return only the columns of ``documents``.
See the operator docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, size, when

from moodline.llm import bpe, decontamination, quality, simhash, substrings
from moodline.llm.frames import stored
from moodline.llm.queries import quality_model, word_tokenizer
from moodline.llm.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier for ``sf_dir``."""
    return quality.drop_low_quality(
        docs.select(DOCUMENT_COLUMNS), quality_model(spark, sf_dir)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages. Documents with every word removed are dropped; documents with
    no words removed are returned unchanged."""
    deduped_df = substrings.remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS, isnotnull("text").alias("has_text")),
        keep=["doc_id", "has_text", "lang", "source", "n_chars"],
    )
    is_unchanged = col("n_removed") == 0
    return deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words"))).select(
        "doc_id",
        when(col("has_text"), col("kept_text")).alias("text"),
        "lang",
        "source",
        when(is_unchanged, col("n_chars"))
        .otherwise(length("kept_text"))
        .alias("n_chars"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning its id, language, source, token ids and token count."""
    encoded_df = bpe.encode(docs, word_tokenizer(), keep=["doc_id", "lang", "source"])
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all cleaning stages on the documents in ``sf_dir`` and return their token ids.

    Each cleaning stage's output is materialised as Parquet in the shared directory, so losing an
    executor recomputes only part of the current stage and never the upstream stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode) = PIPELINE_STAGES
    for name, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir)
