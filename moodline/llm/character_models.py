"""Score texts in bits (negative log2 likelihood) under Kneser-Ney character models of any size.

Models within the broadcast limit are sent to every task in full. Larger ones are smoothed in Spark
and kept in shared storage: tasks receive the costs of the frequent n-grams and the rest are looked
up with a join. No counts are pruned, so both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    zip_with,
)

from moodline.functions.kernels import to_lists, to_matrix
from moodline.llm.arrays import (
    to_list_array,
    list_sums,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
)
from moodline.llm.batches import Columns, map_texts
from moodline.llm.frames import salted_lookup, stored
from moodline.llm.kneser_ney import (
    N_SYMBOLS,
    ORDER,
    SYMBOL_BITS,
    KneserNey,
    character_grams,
    estimate_discount,
)
from moodline.llm.words import WordCache, distinct, split_words
from moodline.operators.words import filter_top_by_weight
from moodline.sources.folders import make_temp_path

_COSTS_SCHEMA = "n_symbols bigint, bits array<double>"
_LEVELS_SCHEMA = "model int, gram bigint, share double, leftover double, length int"


def build_models(
    counts: DataFrame, n_models: int, max_broadcast_grams: int
) -> CharacterModels:
    """Build smoothed models from rows of ``model`` (0-based), ``gram`` and positive count ``n``."""
    if counts.count() <= max_broadcast_grams:
        return ResidentModels.from_counts(counts, n_models)
    return StoredModels.from_counts(counts, n_models, max_broadcast_grams // n_models)


@dataclass(frozen=True)
class ResidentModels:
    """Models held fully in memory by every task, so scoring needs no shuffle."""

    models: list[KneserNey]

    @classmethod
    def from_counts(cls, counts: DataFrame, n_models: int) -> ResidentModels:
        """Collect and smooth the counts. The caller must check that they fit on the driver."""
        table, models = counts.toArrow(), []
        for model_id in range(n_models):
            model_counts = table.filter(pc.field("model") == model_id)
            grams = model_counts["gram"].to_numpy().view(np.uint64)
            models.append(KneserNey.from_counts(grams, model_counts["n"].to_numpy()))
        return cls(models)

    def text_bits(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score each ``text``; return ``keep`` columns, ``n_symbols`` and per-model ``bits``."""
        cache = WordCache(self._word_bits)
        width = len(self.models) + 1

        def score_batch(texts: pa.Array) -> Columns:
            words, offsets = split_words(texts)
            word_scores, indices = cache(words)
            columns = to_matrix(word_scores, width).T
            sums = np.column_stack(
                [list_sums(column.take(indices), offsets) for column in columns]
            )
            return [sums[:, 0], to_lists(sums[:, 1:])]

        return map_texts(df, score_batch, _COSTS_SCHEMA, "text", keep)

    def _word_bits(self, words: pa.Array) -> pa.Array:
        grams, offsets = character_grams(words)
        unique_grams, codes = distinct(pa.array(grams))
        costs = (
            -model.log2_probabilities(unique_grams.to_numpy())[codes]
            for model in self.models
        )
        bits = [list_sums(cost, offsets) for cost in costs]
        return to_lists(np.column_stack([np.diff(offsets).astype(float), *bits]))


@dataclass(frozen=True)
class StoredModels:
    """Models with all levels on disk and the bits of frequent n-grams in memory, sorted by hash."""

    folder: str
    hashes: np.ndarray
    bits: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: DataFrame, n_models: int, max_frequent: int
    ) -> StoredModels:
        """Smooth counts in Spark, and collect the costs of at most ``max_frequent`` n-grams."""
        folder = make_temp_path(counts.sparkSession, "character-models")
        _write_levels(counts, folder)

        totals = counts.groupBy("model").agg(F.sum("n").alias("total"))
        weight = F.sum(col("n") / col("total")).alias("weight")
        weights = counts.join(broadcast(totals), "model").groupBy("gram").agg(weight)
        frequent_grams = filter_top_by_weight(
            stored(weights, "gram-weights"), col("weight"), max_frequent
        )
        table = _gram_bits(frequent_grams, folder, n_models).toArrow()
        hashes = mix64(table["gram"].to_numpy())
        order = np.argsort(hashes)
        return cls(
            folder, hashes[order], to_matrix(table["bits"], n_models)[order].T.copy()
        )

    def text_bits(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score each ``text``; return ``keep`` columns, ``n_symbols`` and per-model ``bits``."""
        score_batch = partial(_sum_frequent_gram_bits, self.hashes, self.bits)
        partial_scores = map_texts(
            df, score_batch, f"{_COSTS_SCHEMA}, rare array<bigint>", "text", keep
        )
        # Materialize the generated row ids; a retried task could otherwise assign different ones.
        partial_scores = stored(
            partial_scores.withColumn("row", monotonically_increasing_id()), "text-bits"
        )

        rare_grams = (
            partial_scores.withColumn("gram", explode("rare"))
            .groupBy("row", "gram")
            .count()
        )
        # Salt the join: n-grams that were rare in training can be hot keys in an unseen language.
        rare_costs = salted_lookup(
            rare_grams,
            _gram_bits(rare_grams, self.folder, len(self.bits)),
            "gram",
            "row",
        )
        total = Summarizer.sum(
            array_to_vector(col("bits")), col("count").cast("double")
        )
        rare_totals = rare_costs.groupBy("row").agg(
            vector_to_array(total).alias("rest")
        )
        bits = coalesce(zip_with("bits", "rest", lambda x, y: x + y), "bits")
        return partial_scores.join(rare_totals, "row", "left").select(
            *keep, "n_symbols", bits.alias("bits")
        )

    def copy_levels(self, spark: SparkSession, folder: str) -> None:
        """Copy the levels to a new folder so that they outlive temporary data."""
        _read_levels(spark, self.folder).write.partitionBy("length").parquet(folder)


CharacterModels = ResidentModels | StoredModels


def _sum_frequent_gram_bits(
    hashes: np.ndarray, bits: np.ndarray, texts: pa.Array
) -> Columns:
    grams, offsets = character_grams(texts)
    unique_grams, codes = distinct(pa.array(grams))
    indices = lookup_sorted(
        hashes, np.arange(len(hashes)), mix64(unique_grams.to_numpy()), -1
    )[codes]
    sums = [list_sums(np.append(costs, 0.0)[indices], offsets) for costs in bits]
    rare_grams = to_list_array(
        grams[indices < 0].view(np.int64), lengths_to_offsets(indices < 0)[offsets]
    )
    return [np.diff(offsets), to_lists(np.column_stack(sums)), rare_grams]


def _read_levels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_LEVELS_SCHEMA).parquet(folder)


def _write_levels(counts: DataFrame, folder: str) -> None:
    """Smooth the counts as ``KneserNey.from_counts`` does and write one partition per level.

    No history has more than ``N_SYMBOLS`` rows, which bounds the size of each window partition.
    """
    count, discount = col("n"), col("discount")
    history_window = Window.partitionBy("model", _history())
    total = F.sum(count).over(history_window)
    for length in range(ORDER, 0, -1):
        estimate = estimate_discount(count_if(count == 1), count_if(count == 2))
        discounts = counts.groupBy("model").agg(estimate.alias("discount"))
        counts.join(broadcast(discounts), "model").select(
            "model",
            "gram",
            ((count - discount) / total).alias("share"),
            (discount * F.count("*").over(history_window) / total).alias("leftover"),
        ).write.parquet(f"{folder}/length={length}")

        level = _read_levels(counts.sparkSession, folder).filter(
            col("length") == length
        )
        counts = (
            level.groupBy("model", _suffix(length - 1))
            .count()
            .toDF("model", "gram", "n")
        )


def _gram_bits(grams: DataFrame, folder: str, n_models: int) -> DataFrame:
    """Return each distinct ``gram`` with its ``bits`` under every model."""
    models = explode(sequence(lit(0), lit(n_models - 1))).alias("model")
    query_grams = stored(grams.select("gram").distinct(), "asked-grams").select(
        models, "gram"
    )
    probabilities = _interpolate_probabilities(
        query_grams, _read_levels(grams.sparkSession, folder), ORDER
    )
    costs = collect_list(struct("model", (-log2("chance")).alias("bits")))
    return probabilities.groupBy("gram").agg(sort_array(costs)["bits"].alias("bits"))


def _interpolate_probabilities(
    query_grams: DataFrame, levels: DataFrame, length: int
) -> DataFrame:
    """Add the interpolated probability (``chance``) to distinct rows of ``model`` and ``gram``.

    Each order is joined only to the next lower one, so no join key exceeds ``N_SYMBOLS`` rows.
    """
    if length == 0:
        return query_grams.withColumn("chance", lit(1 / N_SYMBOLS))
    query_grams = query_grams.withColumns(
        {"history": _history(), "suffix": _suffix(length - 1)}
    )
    suffixes = query_grams.select("model", col("suffix").alias("gram")).distinct()
    lower_order = _interpolate_probabilities(suffixes, levels, length - 1).toDF(
        "model", "suffix", "shorter"
    )
    level = levels.filter(col("length") == length)
    backoff_weights = level.select(
        "model", _history().alias("history"), "leftover"
    ).distinct()
    return (
        query_grams.join(lower_order, ["model", "suffix"])
        .join(backoff_weights, ["model", "history"], "left")
        .join(level.select("model", "gram", "share"), ["model", "gram"], "left")
        .fillna({"share": 0.0, "leftover": 1.0})
        .selectExpr("model", "gram", "share + leftover * shorter AS chance")
    )


def _history() -> Column:
    return shiftrightunsigned("gram", SYMBOL_BITS)


def _suffix(length: int) -> Column:
    return col("gram").bitwiseAND((1 << SYMBOL_BITS * length) - 1)
