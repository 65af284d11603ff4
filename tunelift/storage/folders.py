"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tunelift-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds, according to the file system's clock."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def set_modified_millis(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, if the file system supports it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.setTimes(hadoop_path, millis, -1)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. Paths without a scheme resolve against Spark's default file system."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def move_data_files(
    spark: SparkSession, source: str, target: str, even_empty: bool
) -> None:
    """Move Spark part files from ``source`` to ``target``, skipping empty files unless ``even_empty`` is set."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, source)
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith("part-") and (even_empty or status.getLen()):
            if not file_system.rename(
                status.getPath(), _get_filesystem_and_path(spark, f"{target}/{name}")[1]
            ):
                raise OSError(f"{source}/{name} could not be moved to {target}")


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else")


def create_json_file(spark: SparkSession, path: str, data: dict) -> None:
    """Write ``data`` to a new JSON file using ``create_file_atomically``."""
    create_file_atomically(spark, path, json.dumps(data).encode())


def read_json_file(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``create_json_file``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
