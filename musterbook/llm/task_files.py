"""Access to Hadoop paths from Python tasks through PyArrow file systems."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import SparkSession

from musterbook.storage import files

# Maps Hadoop URI schemes to their PyArrow equivalents.
HADOOP_TO_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}

_ERROR_HINT = "pass a PyArrow file system that is rooted at that folder"


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to the equivalent PyArrow URI."""
    scheme, _, location = hadoop_uri.partition(":")
    if scheme.lower() not in HADOOP_TO_ARROW_SCHEMES:
        raise ValueError(f"PyArrow has no file system for {hadoop_uri}; {_ERROR_HINT}")
    return f"{HADOOP_TO_ARROW_SCHEMES[scheme.lower()]}:{location}"


def open_file_system(
    spark: SparkSession,
    folder: str,
    known_file: str,
    file_system: FileSystem | None = None,
) -> FileSystem:
    """Return a serializable file system rooted at ``folder``, or ``file_system`` if provided.

    PyArrow doesn't read Hadoop's credential and endpoint settings. To fail fast on a configuration
    mismatch, this checks that PyArrow can see ``known_file``, which Spark has written to the folder.
    """
    try:
        if file_system is None:
            base_fs, root = FileSystem.from_uri(
                to_arrow_uri(files.qualify_path(spark, folder))
            )
            file_system = SubTreeFileSystem(root, base_fs)
        file_type = file_system.get_file_info(known_file).type
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"PyArrow can't reach {folder} ({error}); {_ERROR_HINT}"
        ) from error
    if file_type != FileType.File:
        raise ValueError(
            f"PyArrow doesn't see what Spark wrote to {folder}; {_ERROR_HINT}"
        )
    return file_system
