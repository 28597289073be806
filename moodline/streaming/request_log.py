"""Deduplicated storage for requests with at-least-once delivery.

Duplicates can arrive arbitrarily late and late requests must still be counted, so no watermark is
safe, and ``dropDuplicates`` would keep every ID in the state store indefinitely. Instead, each
batch is anti-joined against the stored requests. Duplicates have identical timestamps, so only the
IDs in the day partitions that a batch touches need to be read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

from moodline.models.requests import distinct_requests
from moodline.sources.local_rows import collect_bounded
from moodline.sources.sinks import read_if_present, overwrite_partitions

MAX_BROADCAST_IDS = 2_000_000

_MAX_DAYS_PER_BATCH = 100_000


@dataclass(frozen=True)
class RequestLog:
    """A Parquet table with at most one row per request, partitioned by ``day`` and ``batch``."""

    folder: str
    schema: str

    def add(
        self,
        requests: DataFrame,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to the requests not yet stored, then write and return the result.

        ``requests`` must have a ``day`` column. A replayed batch ignores the partitions from its
        earlier attempt when deduplicating, then overwrites them.
        """
        spark = requests.sparkSession
        day_stats_df = requests.groupBy("day").agg(
            count("*").alias("n_requests"),
            F.min("request_id").alias("lowest_id"),
            F.max("request_id").alias("highest_id"),
        )
        day_stats = collect_bounded(
            day_stats_df, _MAX_DAYS_PER_BATCH, "days in a batch"
        )
        if day_stats:
            # Range partitioning limits the files per day while splitting large days across tasks.
            new_df = self._unseen(requests, day_stats, batch_id).repartitionByRange(
                "day", "request_id"
            )
            output_df = transform(new_df).select(
                *StructType.fromDDL(self.schema).names,
                "day",
                lit(batch_id).alias("batch"),
            )
            overwrite_partitions(output_df, self.folder, "day", "batch")
        return self._read(
            spark, [f"day={row.day}/batch={batch_id}" for row in day_stats]
        )

    def _unseen(
        self, requests: DataFrame, day_stats: list[Row], batch_id: int
    ) -> DataFrame:
        """Return the distinct requests not stored by an earlier batch.

        Stored IDs usually far outnumber the batch's IDs. If the batch's IDs fit in a broadcast,
        the stored IDs are scanned without a full shuffle; otherwise both sides are shuffled.
        """
        id_range = min(row.lowest_id for row in day_stats), max(
            row.highest_id for row in day_stats
        )
        stored_df = self._read(
            requests.sparkSession, [f"day={row.day}" for row in day_stats]
        ).filter((col("batch") < batch_id) & col("request_id").between(*id_range))
        if sum(row.n_requests for row in day_stats) <= MAX_BROADCAST_IDS:
            request_ids_df = broadcast(requests.select("request_id"))
            stored_df = stored_df.join(request_ids_df, "request_id", "left_semi")
        return distinct_requests(requests).join(stored_df, "request_id", "left_anti")

    def _read(self, spark: SparkSession, partitions: list[str]) -> DataFrame:
        """Read the given partitions without listing files in the rest of the table."""
        schema = f"{self.schema}, day string, batch bigint"
        paths = (f"{self.folder}/{partition}" for partition in partitions)
        return read_if_present(spark, schema, *paths, basePath=self.folder)
