"""Helpers for applying NumPy functions to a text column in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.llm.arrays import lengths_to_offsets

BATCH_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray]

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_BYTES = 32


def sanitize_text(column: Column | str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` in the first column. Rows are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch.column(0)).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[Columns]], Iterable[Columns]],
    schema: StructType | str,
    text: Column | str,
    *extra_cols: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each partition's ``(texts, *extra_cols)`` batches to ``schema`` batches with ``func``.

    Lowers the session's Arrow batch size limit unless it is already set: by default, Spark sends
    10,000 documents to Python at once and holds several copies of them off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BATCH_BYTES_SETTING, _ARROW_BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inputs = (batch.columns for batch in rebatch_by_size(batches, batch_bytes))
        for columns in func(inputs):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    input_df = df.select(sanitize_text(text), *extra_cols)
    return input_df.toDF(
        *(f"input_{i}" for i in range(len(extra_cols) + 1))
    ).mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    result_ddl: str,
    text: Column | str,
    keep: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by those ``func`` computes from its text."""
    result_schema = StructType.fromDDL(result_ddl)
    keep = passthrough_columns(keep, result_schema.names)
    schema = StructType(df.select(*keep).schema.fields + result_schema.fields)

    def process_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
        for texts, *passthrough in batches:
            yield [*passthrough, *func(texts)]

    return map_text_batches(
        df, process_batches, schema, text, *keep, batch_bytes=batch_bytes
    )


def passthrough_columns(keep: Sequence[str], result_cols: Sequence[str]) -> list[str]:
    """Return the ``keep`` columns not replaced by a same-named result column, ignoring case."""
    result_names = {name.lower() for name in result_cols}
    return [name for name in keep if name.lower() not in result_names]
