"""A table of word vectors, and the sentence vectors that it gives."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import FloatType

from moodline.functions.kernels import mean_vectors, to_lists, to_matrix
from moodline.operators.words import filter_top_by_weight, join_words
from moodline.sources.folders import checkpoint

# Every Python worker holds its own copy of a broadcast table.
MAX_BROADCAST_BYTES = 256 << 20

_INDEX_BYTES_PER_WORD = 100
_MAX_FREQUENT_WORD_LENGTH = 100


def multiply(vectors: Column | str, weights: np.ndarray) -> Column:
    """The dot products of each vector with the rows of ``weights``, as an array."""
    if weights.size == 0:
        return array_repeat(lit(0.0), len(weights))

    @arrow_udf("array<double>")
    def dot_products(batch: pa.Array) -> pa.Array:
        # Unlike a BLAS product, einsum gives a row the same bits wherever it lies in a batch.
        return to_lists(
            np.einsum("ij,kj->ik", to_matrix(batch, weights.shape[1]), weights)
        )

    return dot_products(vectors)


@dataclass(frozen=True)
class TableShape:
    """The measured extent of a vector table."""

    n_words: int
    width: int
    token_bytes: int


@dataclass(frozen=True, eq=False)
class WordVectors:
    """Rows of ``token`` (never twice) and ``embedding``, with their measured shape.

    A table within ``max_broadcast_bytes`` is broadcast, and texts are embedded where they are
    read. Of a larger one only the most frequent words are broadcast and the others are joined, with
    the same results.
    """

    table: DataFrame
    shape: TableShape
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def measure(
        cls, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> WordVectors:
        """Wrap a table, running one small job to find its shape."""
        sizes = table.agg(
            count("*"), F.max(F.size("embedding")), F.sum(octet_length("token"))
        ).first()
        shape = TableShape(*(size or 0 for size in sizes))
        return cls(table.select("token", "embedding"), shape, max_broadcast_bytes)

    def _bytes_per_word(self, width: int) -> int:
        is_float = self.table.schema["embedding"].dataType.elementType == FloatType()
        return width * (4 if is_float else 8) + _INDEX_BYTES_PER_WORD

    def _fits(self, width: int) -> bool:
        size = self.shape.n_words * self._bytes_per_word(width) + self.shape.token_bytes
        return size <= self.max_broadcast_bytes

    @property
    def is_small(self) -> bool:
        """Whether the whole table is broadcast, so that averaging needs no shuffle."""
        return self._fits(self.shape.width)

    @cached_property
    def broadcast(self) -> Broadcast:
        """The tokens of a small table, and their vectors as the columns of a matrix."""
        local = self.table.toArrow()
        numbers = pc.list_flatten(local["embedding"]).to_numpy()
        dimensions = np.ascontiguousarray(
            numbers.reshape(len(local), self.shape.width).T
        )
        vocabulary = pd.Index(local["token"].to_numpy(), dtype=object)
        return self.table.sparkSession.sparkContext.broadcast((vocabulary, dimensions))

    def projected(self, weights: np.ndarray) -> WordVectors:
        """The same words, each with the dot products of its vector and the rows of ``weights``."""
        table = self.table.withColumn("embedding", multiply("embedding", weights))
        return replace(self, table=table, shape=replace(self.shape, width=len(weights)))

    def flag_known(self, words: DataFrame) -> DataFrame:
        """Add ``is_known`` to rows with a ``word``: true if it has a vector, otherwise null."""
        known = self.table.select(
            col("token").alias("word"), lit(True).alias("is_known")
        )
        return join_words(words, known, "left", table_is_small=self._fits(width=0))

    def average(
        self, rows: DataFrame, pieces: str, output: str = "features"
    ) -> DataFrame:
        """Add ``n_pieces``, ``n_known`` and the ``output`` vector for an array column of words.

        It is the sum of the known pieces' vectors divided by the number of all pieces, and all
        zeros if none is known.
        """
        rows = rows.withColumn("n_pieces", array_size(pieces))
        if self.is_small:
            averaged = rows.withColumn("_mean", self._mean(pieces))
        else:
            averaged = self._with_rare_words_joined(rows, pieces)
        vector = col("_mean.features").alias(output)
        return averaged.select(*rows.columns, "_mean.n_known", vector)

    def _mean(self, pieces: str, *joined: str) -> Column:
        shared = self.broadcast

        @arrow_udf("struct<n_known: int, features: array<double>>")
        def mean_word_vector(*batches: pa.Array) -> pa.Array:
            return mean_vectors(batches[0], *shared.value, *batches[1:])

        return mean_word_vector(pieces, *joined)

    def _with_rare_words_joined(self, rows: DataFrame, pieces: str) -> DataFrame:
        """Add ``_mean``, from as many broadcast words as fit and a join for the remaining ones.

        Frequent words make up most occurrences, so few vectors are shuffled and no key is hot.
        """
        # The checkpoint pins the generated ids; a retried task could otherwise number rows anew.
        numbered = checkpoint(rows.withColumn("_id", monotonically_increasing_id()))
        words = numbered.select("_id", explode(pieces).alias("token"))

        per_word = self._bytes_per_word(self.shape.width) + _MAX_FREQUENT_WORD_LENGTH
        short = words.where(octet_length("token") <= _MAX_FREQUENT_WORD_LENGTH)
        counts = checkpoint(short.groupBy("token").count())
        frequent = filter_top_by_weight(
            counts, col("count"), self.max_broadcast_bytes // per_word
        )
        frequent = F.broadcast(frequent.select("token"))

        rare = words.join(frequent, "token", "left_anti").join(self.table, "token")
        # Collecting before the shuffle would only add a sort.
        rare = rare.repartition("_id")
        rare = rare.groupBy("_id").agg(collect_list("embedding").alias("_rare"))
        in_place = replace(self, table=self.table.join(frequent, "token", "left_semi"))
        mean = in_place._mean(pieces, "_rare")
        return numbered.join(rare, "_id", "left").withColumn("_mean", mean)
