"""Readers for a data directory with one ``<table>.parquet`` file or directory per input table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodline.sources.folders import size_in_bytes
from moodline.sources.schemas import TABLE_SCHEMAS

# Spark's default minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum amount of compressed text that justifies a separate task.
_MIN_BYTES_PER_TASK = 128 << 10


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data directory with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough parallelism for CPU-intensive text processing.

        A table too small to give every core a split is repartitioned by its ID column, since the
        shuffle costs less than tokenising on one or two cores. Larger tables are read as is.
        """
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        table_bytes = size_in_bytes(self.spark, self.path(name))
        num_splits = table_bytes // _MIN_SPLIT_BYTES + 1
        num_tasks = min(num_cores, table_bytes // _MIN_BYTES_PER_TASK)
        return (
            df.repartition(num_tasks, df.columns[0])
            if num_tasks >= 2 * num_splits
            else df
        )

    def stream(self, name: str, batch_bytes_per_core: int = 512 << 20) -> DataFrame:
        """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The file stream source rejects a direct path to a single file but accepts a matching glob.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        batch_bytes = batch_bytes_per_core * self.spark.sparkContext.defaultParallelism
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    @cached_property
    def stop_words(self) -> list[str]:
        """The sorted stop words, collected so they can be passed to jobs as a parameter."""
        return sorted(self.read("stop_words").toArrow()["word"].to_pylist())
