"""Lightweight metadata operations for any Hadoop-compatible file system. None of them deletes data."""

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, or an empty list if the folder does not exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target exists."""
    filesystem, target_path = resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def rename_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename files concurrently, since each rename takes a round trip to the storage service."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(partial(rename, spark), targets, targets.values()))


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = resolve_hadoop_path(spark, file)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, file)
    stream = filesystem.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_file = f"{file}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_file, text.encode())
    rename(spark, temp_file, file)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
