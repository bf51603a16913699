"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import SparkSession

from flightlens.errors import FlightlensError
from flightlens.storage.files import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = Lock()
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and ensure that ``DataFrame.checkpoint`` is configured.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise FlightlensError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="flightlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        output_dir
        or f"{ensure_shared_folder(spark)}/flightlens/{job_name}-{uuid.uuid4().hex}"
    )


def create_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path for an intermediate table."""
    folder = resolve_output_dir(spark, None, "scratch")
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit. Consume or save results before then."""
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            filesystem, hadoop_path = get_fs_and_path(spark, folder)
            filesystem.delete(hadoop_path, True)
