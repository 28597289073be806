"""Helpers to compare DataFrames with expected rows or DuckDB results and collect stage metrics."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodline.sources.schemas import TABLE_SCHEMAS


def data_folder(name: str) -> str:
    """Return the path to the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(statement))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if isinstance(value, str | int | datetime)] + [
        repr(row)
    ]


def _matches(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _matches(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert _matches(
            row, expected_row, tolerance
        ), f"got {row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(folder, statement)
    schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        schema == expected_schema
    ), f"got the columns {schema}, expected {expected_schema}"
    assert_rows(collect_rows(actual), collect_rows(expected))


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage in the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages += map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )
