"""File utilities for any file system that Spark is configured to use."""

import json
import logging
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from flightlens.errors import MissingInputError

log = logging.getLogger("flightlens")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, raising ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that tasks can open with PyArrow."""
    return quote(qualify_path(spark, path), safe=":/@").replace("s3a://", "s3://", 1)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the files and subdirectories in a directory."""
    filesystem, hadoop_path = get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist, and return its path."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``OSError`` if the target exists or the rename fails."""
    filesystem, source_path = get_fs_and_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        source_path, get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, raising ``MissingInputError`` if it does not exist."""
    filesystem, hadoop_path = get_fs_and_path(spark, require_path(spark, path))
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_progress(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a job's progress file, returning an empty dict if it is missing or was truncated by a crash."""
    try:
        return read_json(spark, path)
    except (MissingInputError, json.JSONDecodeError):
        return {}


def write_report(spark: SparkSession, folder: str, **metrics: Any) -> None:
    """Log a job's summary metrics and write them to ``report.json`` in its output directory."""
    log.info("%s: %s", folder, json.dumps(metrics, default=str))
    write_json(spark, f"{folder}/report.json", metrics)
