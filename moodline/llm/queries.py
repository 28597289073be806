"""Queries that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from moodline.llm import (
    bpe,
    decontamination,
    html_text,
    language_id,
    lm_scoring,
    quality,
    simhash,
    substrings,
    top_k,
    toxicity,
)
from moodline.llm.lattice import SubwordModel
from moodline.llm.tables import read_table, tokenizer_file

BPE_FILE = "word_bpe_49k.json"
SUBWORD_FILE = "piece_bpe_32k.model"

# Train/test split for each model, as (number of folds, index of the held-out fold).
_QUALITY_FOLD = (3, 1)
_LIKELIHOOD_FOLD = (10, 0)
_TOXICITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (4, 2)
_QUERY_SAMPLE_INTERVAL = 100


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, plus token id and decoded text digests for auditing."""
    tokenizer = word_tokenizer()
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    decoded_df = bpe.decode(encoded_df, tokenizer, keep=encoded_df.columns)
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, excluding boilerplate such as menus and ads."""
    texts_df = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how much each document overlaps the benchmark, including fuzzy matches."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of labels."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        quality.score_quality(docs, quality_model(spark, data_dir)), _QUALITY_FOLD
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and a digest of the rest."""
    deduped_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's subword lattice and unigram log10 probability, holding out a tenth."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(*_LIKELIHOOD_FOLD)
    vocabulary = SubwordModel.from_sentencepiece(tokenizer_file(SUBWORD_FILE))
    scores_df = lm_scoring.score_documents(docs, vocabulary, ~is_held_out)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", _TOXICITY_FOLD)
    )
    return _to_predictions(toxicity.score_toxicity(docs, model), _TOXICITY_FOLD)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by quantized inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantize("embedding").alias("vector")
    )
    return top_k.top_k(
        vectors_df.filter(col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0), vectors_df
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejected predictions, holding out a quarter."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(*_LANGUAGE_FOLD)
    models = language_id.fit_language_models(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        (col("language") != col("closest")).alias("rejected"),
    )


def word_tokenizer() -> bpe.BpeTokenizer:
    """Load the tokenizer used to encode the corpus."""
    return bpe.BpeTokenizer.from_file(tokenizer_file(BPE_FILE))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the documents and training labels in ``data_dir``."""
    labels_df = _read_training_labels(spark, data_dir, "quality", _QUALITY_FOLD)
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"), labels_df
    )


def duckdb_statement(name: str) -> str:
    """Return the reference SQL used to check a query's result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == held_out_fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold_spec: tuple[int, int]
) -> DataFrame:
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out(*fold_spec))
    return labels_df.select("doc_id", col(label_col).alias("label"))


def _to_predictions(scores_df: DataFrame, fold_spec: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id",
        _is_held_out(*fold_spec).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
