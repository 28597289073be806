"""Helpers for storing and reading results using Parquet, catalog tables or the cache."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodline.sources.folders import exists, qualify_path
from moodline.sources.local_rows import create_local_df


def write_parquet(
    frame: DataFrame, folder: str, single_file: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet in overwrite mode and read it back.

    ``single_file`` writes from one task, so it only suits small results. It uses ``repartition``
    because ``coalesce`` would also run the upstream computation in that single task.
    """
    output_df = frame.repartition(1) if single_file else frame
    output_df.write.mode("overwrite").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def overwrite_partitions(frame: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite)."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(folder)


def read_if_present(
    spark: SparkSession, schema: str, *folders: str, **options: str
) -> DataFrame:
    """Read the schema's columns from Parquet directories, treating missing ones as empty."""
    existing_folders = [folder for folder in folders if exists(spark, folder)]
    if not existing_folders:
        return create_local_df(spark, [], schema)
    df = spark.read.schema(schema).options(**options).parquet(*existing_folders)
    return df.select(StructType.fromDDL(schema).names)


def save_table(frame: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Create or overwrite a catalog table and read it back by name.

    The data is stored in ``folder`` if given, otherwise in the catalog's warehouse directory.
    """
    writer = frame.write.mode("overwrite").format("parquet")
    if folder is not None:
        writer = writer.option("path", qualify_path(frame.sparkSession, folder))
    writer.saveAsTable(name)
    return frame.sparkSession.table(name)


@contextmanager
def persisted(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()
