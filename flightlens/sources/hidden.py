"""Support for reading hidden files and directories (names starting with ``_`` or ``.``), which Spark skips."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from flightlens.storage.files import to_arrow_uri, get_fs_and_path, make_folder
from flightlens.storage.formats import create_small_table
from flightlens.storage.workspace import create_scratch_path


def resolve_scan_paths(spark: SparkSession, root: str, suffix: str) -> list[str]:
    """Return the paths a recursive Spark scan needs to find every file under ``root`` that ends in ``suffix``.

    Hidden directories are read in place by listing them explicitly. That does not work for hidden files, so the
    executors copy those to a scratch directory.
    """
    filesystem, _ = get_fs_and_path(spark, root)
    scan_dirs = [root]
    hidden_files = []
    pattern = _escape_glob(root)
    while len(filesystem.globStatus(get_fs_and_path(spark, f"{pattern}/*")[1]) or ()):
        for status in filesystem.globStatus(
            get_fs_and_path(spark, f"{pattern}/[_.]*")[1]
        ):
            path = status.getPath()
            # Spark treats a name like _key=value as a partition directory, so it is not hidden.
            if re.match(r"_.*=", path.getName()):
                continue
            if status.isDirectory():
                scan_dirs.append(path.toString())
            elif path.getName().endswith(suffix):
                hidden_files.append(path.toString())
        pattern += "/*"
    return [
        _escape_glob(path)
        for path in scan_dirs
        + ([_copy_hidden_files(spark, hidden_files, suffix)] if hidden_files else [])
    ]


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _copy_hidden_files(spark: SparkSession, files: list[str], suffix: str) -> str:
    scratch_dir = make_folder(spark, create_scratch_path(spark))
    target_uri = to_arrow_uri(spark, scratch_dir)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(target_uri)
        temp_path = f"{base_path}/attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file in batch.to_pylist():
                fs.copy_files(file["uri"], temp_path, destination_filesystem=filesystem)
                filesystem.move(temp_path, f"{base_path}/{file['number']}{suffix}")
            yield batch

    files_df = create_small_table(
        spark,
        enumerate(to_arrow_uri(spark, file) for file in files),
        "number int, uri string",
    )
    files_df.repartition(len(files)).mapInArrow(
        copy_partition, files_df.schema
    ).write.format("noop").mode("append").save()
    return scratch_dir
