"""Directory listing and small metadata file utilities for any Hadoop-compatible file system."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_PROCESS_ID = uuid4().hex


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that all readers resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format returned by `qualify_path`."""
    return unquote(uri).replace(":///", ":/", 1)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, temp_path.toString(), path)


def commit_path(spark: SparkSession, hidden: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, hidden)[1], hadoop_path
    ):
        raise FileExistsError(path)


def temporary_folder(spark: SparkSession, parent: str) -> str:
    """Get or create this process's temp directory under `parent`, deleted on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/{_PROCESS_ID}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete a direct subdirectory of a `temporary_folder` owned by this process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if hadoop_path.getParent().getName() != _PROCESS_ID:
        raise ValueError(f"{path} was not made by this process")
    fs.delete(hadoop_path, True)
