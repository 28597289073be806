"""Language model scoring of documents using the marginal likelihood over subword lattices.

The subword pieces and their initial weights come from a pretrained vocabulary, which is never
modified. The weights are adapted to the training texts by expectation maximisation (EM) over their
word counts. Pieces never cross word boundaries, so each distinct word's lattice is evaluated once,
in whichever partition holds it.

The most frequent words are broadcast and scored map-side. The rest use a shuffle join, so there is
no limit on vocabulary size. Hot keys that are too long to broadcast are salted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    octet_length,
)

from moodline.llm.arrays import to_list_array, list_sums, lengths_to_offsets
from moodline.llm.batches import Columns, map_texts, map_text_batches
from moodline.llm.frames import has_unique_ids, row_key, stored
from moodline.llm.lattice import SubwordModel
from moodline.llm.words import distinct, split_words
from moodline.operators.words import filter_top_by_weight, join_words

ADAPTATION_STEPS = 2
MAX_BROADCAST_WORDS = 1 << 18
SMOOTHING = 0.1

# Strength of the pretrained vocabulary's prior, as an equivalent number of training pieces.
_PRIOR_PIECES = 10_000
_MAX_BROADCAST_WORD_LENGTH = 64
_BATCH_BYTES = 8 << 20
_WORD_SCORE_COLUMNS = ("known", "base", "lattice")


def score_documents(
    docs: DataFrame,
    vocabulary: SubwordModel,
    is_training: Column | bool = True,
    adaptation_steps: int = ADAPTATION_STEPS,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    A text's tokens are its words (split on ASCII whitespace, A-Z lowercased) plus an end-of-text
    token. Returns one row per input row, with its id and:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training total);
    - ``score``: the log10 probability of the text, marginalised over all subword segmentations;
    - ``base_score``: its log10 probability under a word unigram model with additive ``SMOOTHING``.

    With no adaptation steps or no training rows, the vocabulary's scores are used unchanged. Null
    text is treated as empty. Ids may be null or duplicated, and every duplicate row counts in
    training. Other columns are ignored, and empty input returns no rows.
    """
    unique_ids = has_unique_ids(docs, id_col)
    training_flag = coalesce(lit(is_training), lit(False))
    keyed_df = docs.select(
        row_key(id_col, text_col, unique_ids), id_col, text_col, training_flag
    )
    keyed_df = keyed_df.toDF("key", "id", "text", "training")

    counts_df = count_words(keyed_df)
    n_end_tokens = keyed_df.filter("training").count()
    train_counts_df = counts_df.filter("n_training > 0")
    n_words, n_distinct = train_counts_df.agg(F.sum("n_training"), count("*")).first()
    train_tokens = (n_words or 0) + n_end_tokens
    smoothed_total = train_tokens + SMOOTHING * (n_distinct + (n_end_tokens > 0) + 1)
    model, n_pieces = adapt_subword_model(vocabulary, train_counts_df, adaptation_steps)
    # Model a text as a sequence of pieces that can terminate after any piece.
    end_prob = (n_end_tokens + 1) / (max(n_pieces + n_end_tokens, train_tokens) + 2)
    continuation_model = SubwordModel(
        model.steps, model.log_weights + math.log1p(-end_prob)
    )

    scores_df = _compute_word_scores(counts_df, continuation_model, smoothed_total)
    sums_df = _sum_word_scores(keyed_df, scores_df, max_broadcast_words, unique_ids)
    return sums_df.select(
        col("id").alias(id_col),
        (col("n_words") + 1).alias("n_tokens"),
        (col("known").cast("bigint") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("base") + math.log10((n_end_tokens + SMOOTHING) / smoothed_total)).alias(
            "base_score"
        ),
        (col("lattice") + math.log10(end_prob)).alias("score"),
    )


def count_words(df: DataFrame) -> DataFrame:
    """Count each ``word`` in ``text``, overall (``n``) and in ``training`` rows (``n_training``)."""
    schema = "word string, n bigint, n_training bigint"
    partial_counts_df = map_text_batches(
        df,
        _count_words_in_batches,
        schema,
        "text",
        "training",
        batch_bytes=_BATCH_BYTES,
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n", "n_training"))
    return stored(partial_counts_df.groupBy("word").agg(*sum_exprs), "word-counts")


def adapt_subword_model(
    vocabulary: SubwordModel, counts_df: DataFrame, steps: int
) -> tuple[SubwordModel, float]:
    """Run EM on ``word`` and ``n_training``; return the model and total expected piece count."""
    model = vocabulary
    expected_counts = np.zeros(len(vocabulary.log_weights))
    for _ in range(steps):
        e_step = partial(_compute_expected_counts, model)
        partial_counts_df = map_text_batches(
            counts_df, e_step, "node int, n double", "word", "n_training"
        )
        node_counts = partial_counts_df.groupBy("node").agg(F.sum("n")).toArrow()
        expected_counts = np.bincount(
            node_counts[0].to_numpy(), node_counts[1].to_numpy(), len(expected_counts)
        )
        model = vocabulary.reweighted(expected_counts, _PRIOR_PIECES)
    return model, float(expected_counts.sum())


def _compute_word_scores(
    counts_df: DataFrame, model: SubwordModel, smoothed_total: float
) -> DataFrame:
    def score_batch(words: pa.Array) -> Columns:
        return [model.log_likelihoods(words) / math.log(10)]

    scores_df = map_texts(
        counts_df, score_batch, "lattice double", "word", counts_df.columns
    )
    is_known = (col("n_training") > 0).cast("double")
    base_score = log10((col("n_training") + SMOOTHING) / smoothed_total)
    return stored(scores_df, "word-scores").withColumns(
        {"known": is_known, "base": base_score}
    )


def _sum_word_scores(
    keyed_df: DataFrame,
    scores_df: DataFrame,
    max_broadcast_words: int,
    unique_keys: bool,
) -> DataFrame:
    """Return each row's ``id``, ``n_words`` and the sum of each word score column."""
    short_words_df = scores_df.filter(
        octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    frequent_df = filter_top_by_weight(
        short_words_df, col("n"), max_broadcast_words
    ).select("word", *_WORD_SCORE_COLUMNS)
    score_batch = partial(
        _sum_frequent_word_scores, frequent_df.toArrow().combine_chunks()
    )
    schema = ", ".join(f"{name} double" for name in _WORD_SCORE_COLUMNS)
    schema += ", n_words bigint, rare array<string>"
    partial_sums_df = stored(
        map_texts(keyed_df, score_batch, schema, "text", ["key", "id"], _BATCH_BYTES),
        "sums",
    )

    rare_df = partial_sums_df.select("key", "rare")
    rare_df = rare_df if unique_keys else rare_df.distinct()
    rare_df = rare_df.select("key", explode("rare").alias("word"))
    joined_df = join_words(rare_df, scores_df, "inner", table_is_small=False)
    rare_sums_df = joined_df.groupBy("key").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _WORD_SCORE_COLUMNS)
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0))
        for name in _WORD_SCORE_COLUMNS
    }
    return partial_sums_df.join(rare_sums_df, "key", "left").withColumns(totals)


def _count_words_in_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
    for texts, is_training in batches:
        words, offsets = split_words(pc.ascii_lower(texts))
        unique_words, codes = distinct(words)
        train_codes = codes[
            np.repeat(is_training.to_numpy(zero_copy_only=False), np.diff(offsets))
        ]
        yield [
            unique_words,
            *(
                np.bincount(subset, minlength=len(unique_words))
                for subset in (codes, train_codes)
            ),
        ]


def _compute_expected_counts(
    model: SubwordModel, batches: Iterator[Columns]
) -> Iterator[Columns]:
    expected_counts = np.zeros(len(model.log_weights))
    for words, word_counts in batches:
        expected_counts += model.expected_counts(words, word_counts.to_numpy())
    yield [np.flatnonzero(expected_counts), expected_counts[expected_counts > 0]]


def _sum_frequent_word_scores(frequent: pa.Table, texts: pa.Array) -> Columns:
    words, offsets = split_words(pc.ascii_lower(texts))
    indices = pc.index_in(words, frequent["word"]).fill_null(-1).to_numpy()
    score_columns = (
        np.append(frequent[name].to_numpy(), 0.0) for name in _WORD_SCORE_COLUMNS
    )
    sums = [list_sums(column[indices], offsets) for column in score_columns]
    rare_words = to_list_array(
        words.filter(indices < 0), lengths_to_offsets(indices < 0)[offsets]
    )
    return [*sums, np.diff(offsets), rare_words]
