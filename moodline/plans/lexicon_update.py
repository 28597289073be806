"""Keep a stored lexicon and its labelled corpus in sync.

A store has one numbered folder per version, containing its ``lexicon``, its ``corpus`` and the
``changes`` from the previous version. A version is visible only once it is marked complete, so an
interrupted run never exposes a lexicon with a corpus labelled by a different one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from moodline.functions.labels import three_class_label
from moodline.operators.corpus import label_texts, score_texts
from moodline.operators.scoring import LexiconScorer
from moodline.plans.concurrency import write_all
from moodline.sources import folders
from moodline.sources.local_rows import create_local_df
from moodline.sources.schemas import TABLE_SCHEMAS
from moodline.sources.sinks import write_parquet

_CORPUS_SCHEMA = (
    "spoken_words string, weighted_sum bigint, sent_binary string, sent_multi string"
)
_CHANGES_SCHEMA = "spoken_words string, old_sum bigint, new_sum bigint, old_label string, new_label string"


def create_store(dialogue: DataFrame, scorer: LexiconScorer, folder: str) -> None:
    """Write the lexicon and its corpus as version 1, unless a complete version already exists."""
    if folders.get_latest_version(dialogue.sparkSession, folder) is None:
        version_path = folders.get_version_path(folder, 1)
        _write_version(scorer.lexicon, score_texts(dialogue, scorer), version_path)


def read_latest_version(
    spark: SparkSession, folder: str
) -> tuple[int, DataFrame, DataFrame]:
    """Return the version number, lexicon and labelled corpus of the latest complete version."""
    version = folders.get_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete edition")
    version_path = folders.get_version_path(folder, version)
    lexicon = spark.read.schema(TABLE_SCHEMAS["lexicon"]).parquet(
        f"{version_path}/lexicon"
    )
    return (
        version,
        lexicon,
        spark.read.schema(_CORPUS_SCHEMA).parquet(f"{version_path}/corpus"),
    )


def upsert_lexicon(
    dialogue: DataFrame, entries: DataFrame, stop_words: Iterable[str], folder: str
) -> DataFrame:
    """Upsert ``entries`` into the stored lexicon, relabel the corpus and return the changed texts.

    ``dialogue`` and ``stop_words`` must match those used to create the store. A score is a sum of
    valences, so scoring with the valence deltas gives the score delta; only lines containing a
    changed word are shuffled. If no entry has changed, nothing is written.
    """
    spark = dialogue.sparkSession
    version, lexicon, corpus = read_latest_version(spark, folder)
    old, new = col("old"), col("new")
    joined_df = lexicon.toDF("word", "old").join(
        entries.select("word", col("valence").alias("new")), "word", "full"
    )
    valence_deltas = folders.checkpoint(
        joined_df.filter(new.isNotNull() & ~new.eqNullSafe(old)).select(
            "word", (new - coalesce(old, lit(0))).alias("valence")
        )
    )
    if valence_deltas.isEmpty():
        return create_local_df(spark, [], _CHANGES_SCHEMA)

    version_path = folders.get_version_path(folder, version + 1)
    score_deltas = score_texts(dialogue, LexiconScorer(valence_deltas, stop_words))
    changes = write_parquet(
        _find_score_changes(corpus, score_deltas), f"{version_path}/changes"
    )
    scores = corpus.join(changes, "spoken_words", "full").select(
        "spoken_words", coalesce("new_sum", "weighted_sum").alias("weighted_sum")
    )
    _write_version(
        joined_df.select("word", coalesce(new, old).alias("valence")),
        scores,
        version_path,
    )
    return changes


def _find_score_changes(corpus: DataFrame, score_deltas: DataFrame) -> DataFrame:
    old_sum = col("old_sum")
    new_sum = coalesce(old_sum, lit(0)) + col("weighted_sum")
    old_scores = corpus.select("spoken_words", col("weighted_sum").alias("old_sum"))
    return (
        score_deltas.join(old_scores, "spoken_words", "left")
        .filter(~new_sum.eqNullSafe(old_sum))
        .select(
            "spoken_words",
            old_sum,
            new_sum.alias("new_sum"),
            three_class_label(old_sum).alias("old_label"),
            three_class_label(new_sum).alias("new_label"),
        )
    )


def _write_version(lexicon: DataFrame, scores: DataFrame, version_path: str) -> None:
    write_all({"lexicon": lexicon, "corpus": label_texts(scores)}, version_path)
    folders.mark_complete(lexicon.sparkSession, version_path)
