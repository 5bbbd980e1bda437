"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import contextlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it can be resolved without the Hadoop configuration."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` leading bytes of one non-empty file visible to Spark at or under ``path``, if any."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    iterator_stack = [fs.listStatusIterator(hadoop_path)]
    while iterator_stack:
        if not iterator_stack[-1].hasNext():
            iterator_stack.pop()
        elif (
            (status := iterator_stack[-1].next())
            .getPath()
            .getName()
            .startswith(("_", "."))
        ):
            continue
        elif status.isDirectory():
            iterator_stack.append(fs.listStatusIterator(status.getPath()))
        elif status.getLen():
            with contextlib.closing(fs.open(status.getPath())) as stream:
                return bytes(stream.readNBytes(count))
    return b""


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


def create_folder(
    spark: SparkSession, parent: str, label: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named directory in ``parent`` and return its name and a callback that deletes it.

    The callback is the only delete operation exposed, so a run can only delete data that it created.
    """
    name = f"{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/{name}")
    fs.mkdirs(hadoop_path)

    def delete_folder() -> None:
        fs.delete(hadoop_path, True)

    return name, delete_folder


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
