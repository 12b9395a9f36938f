"""File utilities not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents. Do nothing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staged file or folder ``draft`` to ``path``, failing if ``path`` exists."""
    (fs, target_path), (_, staged_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, draft)
    if fs.exists(target_path) or not fs.rename(staged_path, target_path):
        raise FileExistsError(f"{path} was written by another job")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if ``path`` exists."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, temp_path := f"{path}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move_into_place(spark, temp_path, path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
