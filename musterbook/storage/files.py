"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_to_end(stream: Any) -> bytes:
    """Read the whole stream in small chunks; larger JVM responses stall on the socket."""
    return b"".join(iter(lambda: bytes(stream.readNBytes(4096)), b""))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every machine."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but without percent-encoding, as Spark's readers expect."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_signature(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and mtime, or None for a folder, whose files change independently."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return (status.getLen(), status.getModificationTime()) if status.isFile() else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder's files in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return _read_to_end(stream).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file, creating its folder if needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small file atomically, so readers never see a partial write."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    write_text(spark, temp_path, text)
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{path} was written by another job")


def read_latest_entry(
    spark: SparkSession, log: str
) -> tuple[int, dict[str, Any] | None]:
    """Return the number and content of a log folder's latest entry, or ``(0, None)`` if empty."""
    names = [name for name in list_names(spark, log) if name.isdigit()]
    if not names:
        return 0, None
    return int(names[-1]), json.loads(read_text(spark, f"{log}/{names[-1]}"))


def publish_entry(
    spark: SparkSession, log: str, number: int, entry: dict[str, Any]
) -> None:
    """Commit an entry to a log folder. If two jobs use the same number, the second fails."""
    publish_text(spark, f"{log}/{number:012d}", json.dumps(entry))


class UniqueFolder:
    """A uniquely named folder under ``parent``, deleted on application exit if ``temporary``."""

    def __init__(
        self, spark: SparkSession, parent: str, temporary: bool = False
    ) -> None:
        self.name = uuid4().hex
        self._file_system, self._location = _resolve_hadoop_path(
            spark, f"{parent}/{self.name}"
        )
        self._file_system.mkdirs(self._location)
        if temporary:
            self._file_system.deleteOnExit(self._location)
        self.path: str = self._file_system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
