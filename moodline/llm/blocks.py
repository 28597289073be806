"""Block-based shuffle for billions of small fixed-width records.

One Spark row per record would cost several times the record's size. Instead, each batch's records
are packed into one binary block per bucket, and Spark groups these blocks by bucket.

The benefit diminishes once the bucket count approaches the records per batch, at a few terabytes.
Results and memory usage are unaffected, and shuffling in more passes restores the benefit.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.llm.arrays import run_start_mask
from moodline.llm.batches import Columns
from moodline.llm.words import from_bytes, raw_bytes

BLOCKS_SCHEMA = "bucket int, block binary"


def bucket_count(spark: SparkSession, amount: float, per_bucket: int) -> int:
    """Return the bucket count for ``amount``, rounded up to a multiple of shuffle partitions."""
    n_partitions = _num_shuffle_partitions(spark)
    return n_partitions * max(math.ceil(amount / per_bucket / n_partitions), 1)


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into one structured array."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack_blocks(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Pack records into ``BLOCKS_SCHEMA`` columns, one row per non-empty bucket. Ids start at 0."""
    # Downcast because NumPy's stable sort uses radix sort for narrow integer types.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(starts, len(records)) * records.itemsize
    blocks = from_bytes(records.take(order).view(np.uint8), offsets, pa.binary())
    return [bucket_ids[starts].astype(np.int32), blocks]


def reduce_buckets(
    blocks: DataFrame, reducer: Callable[[int, np.ndarray], Columns], schema: str
) -> DataFrame:
    """Shuffle blocks and call ``reducer`` with each bucket's id and concatenated record bytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_group(group: pa.Table) -> pa.Table:
        data, _ = raw_bytes(group["block"].combine_chunks())
        columns = reducer(group["bucket"][0].as_py(), data)
        return pa.table(list(columns), names=arrow_schema.names).cast(arrow_schema)

    # Buckets are equal in size, so assigning them round-robin avoids hash partitioning skew.
    partitioned_df = blocks.repartitionById(
        _num_shuffle_partitions(blocks.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(reduce_group, schema)
