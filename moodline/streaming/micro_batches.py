"""Helpers for processing streaming micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodline.sources import folders
from moodline.sources.sinks import read_if_present, write_parquet

_NUM_SNAPSHOT_SLOTS = 10
_BATCH_MARKER = "/_batch-"


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each batch and its ID to ``handle``, checkpointing in ``folder``.

    After a restart, the last batch may be replayed with the same ID and rows, so ``handle`` must be
    idempotent. With a trigger ``interval`` such as '10 seconds', the query runs until stopped;
    without one, it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(handle)
        .start()
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A small table that each batch derives from the previous snapshot and rewrites in full.

    Snapshots rotate through a fixed set of directories, so readers never see a partial write, a
    replayed batch can still read the previous snapshot, and the number of versions stays bounded.
    """

    folder: str
    schema: str

    def publish(self, table: DataFrame, batch_id: int) -> None:
        """Write the snapshot for a batch, then commit it with a marker file."""
        slot_path = f"{self.folder}/{batch_id % _NUM_SNAPSHOT_SLOTS}"
        write_parquet(table, slot_path)
        folders.write_file(table.sparkSession, f"{slot_path}{_BATCH_MARKER}{batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally ``before`` a batch ID; empty if none exists."""
        markers = folders.glob_paths(spark, f"{self.folder}/*{_BATCH_MARKER}*")
        marker_parts = (marker.rsplit(_BATCH_MARKER, 1) for marker in markers)
        snapshots = sorted((int(batch_id), path) for path, batch_id in marker_parts)
        paths = [
            path for batch_id, path in snapshots if before is None or batch_id < before
        ]
        return read_if_present(spark, self.schema, *paths[-1:])
