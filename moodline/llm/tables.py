"""Read training corpus tables from a data directory and locate vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodline.sources.folders import size_in_bytes

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Spark's default minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum amount of compressed text that justifies a separate task.
_MIN_BYTES_PER_TASK = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning if it has too few splits for the cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path).to(StructType.fromDDL(CORPUS_SCHEMAS[name]))
    n_bytes = size_in_bytes(spark, path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    n_splits = n_bytes // _MIN_SPLIT_BYTES + 1
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions >= 2 * n_splits
        else df
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
