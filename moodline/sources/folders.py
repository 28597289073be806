"""Hadoop file system helpers and the shared working directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_COMPLETION_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, base_dir: str) -> bool:
    """Return whether ``path`` equals or is under ``base_dir``, comparing fully qualified paths."""
    path_uri, base_uri = (
        qualify_path(spark, p).rstrip("/") + "/" for p in (path, base_dir)
    )
    return path_uri.startswith(base_uri)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        spark._jsc.hadoopConfiguration(),
    )


def mark_complete(spark: SparkSession, output_dir: str) -> None:
    """Write a ``_SUCCESS`` marker, as Spark does for its own output directories."""
    write_file(spark, f"{output_dir}/{_COMPLETION_MARKER}")


def get_version_path(base_dir: str, version: int) -> str:
    """Return the path of a numbered dataset version."""
    return f"{base_dir}/{version:08d}"


def get_latest_version(spark: SparkSession, base_dir: str) -> int | None:
    """Return the highest complete version, if any, ignoring partially written ones."""
    markers = glob_paths(spark, f"{base_dir}/[0-9]*/{_COMPLETION_MARKER}")
    return max((int(marker.split("/")[-2]) for marker in markers), default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the working directory that all executors share and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session falls back to a temporary
    directory.
    """
    if configured_dir := spark.conf.get(_SHARED_FOLDER_CONF_KEY, None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodline-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared working directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared working directory to avoid recomputing it on reuse."""
    spark = df.sparkSession
    shared_dir = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    # SparkContext reads the config only at startup, and the session may have changed it since.
    if checkpoint_dir is None or not is_within(spark, checkpoint_dir, shared_dir):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()
