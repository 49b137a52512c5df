"""File system utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_file_system(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_file_system(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = get_file_system(spark, location)
    return fs.isFile(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = get_file_system(spark, location)
    fs.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = get_file_system(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = get_file_system(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def glob_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``root``."""
    fs, path = get_file_system(spark, f"{root}/{pattern}")
    depth = pattern.count("/") + 1
    matches = fs.globStatus(path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )
