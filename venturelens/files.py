"""Files and folders of any file system that Spark can reach.

Paths mean what they mean to Spark: one without a scheme lies on the
session's default file system, which on a cluster is rarely a local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _at(spark, path)
    return bool(fs.exists(at))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, at = _at(spark, path)
    return bool(fs.exists(at) and fs.getFileStatus(at).isFile())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the entries of a folder; empty when absent."""
    fs, at = _at(spark, path)
    if not fs.exists(at):
        return []
    return sorted((entry.getPath().getName(), entry.getPath().toString()) for entry in fs.listStatus(at))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files beneath a folder."""
    fs, at = _at(spark, path)
    return int(fs.getContentSummary(at).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    fs, at = _at(spark, path)
    stream = fs.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file that readers see whole or not at all; an existing one is an error."""
    fs, at = _at(spark, path)
    _, draft = _at(spark, f"{path}.draft")
    stream = fs.create(draft, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(at) or not fs.rename(draft, at):
        raise FileExistsError(path)
