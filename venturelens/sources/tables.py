"""Landed Parquet tables and the versioned table store.

A table is never overwritten while it may be read: each write lands in a new ``v<N>`` folder and readers
take the newest folder that holds a ``_SUCCESS`` marker. This assumes one
writer per table at a time.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens import schemas
from venturelens.session import job_dir
from venturelens.files import is_file, list_dir, path_exists

_VERSION = re.compile(r"^v(\d+)$")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table, with its declared schema when one exists."""
    reader = spark.read
    schema = schemas.LANDED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """The stored-table folder that belongs to one landed data folder.

    Each landed folder gets its own store, so results for different inputs
    never mix and repeated runs over one input stay idempotent.
    """
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm.rstrip("/")))
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return job_dir(spark, "store", f"{tag}-{digest}")


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, path, committed) for every version folder under root."""
    found = []
    for name, path in list_dir(spark, root):
        m = _VERSION.match(name)
        if m:
            found.append((int(m.group(1)), path,
                          path_exists(spark, f"{path}/_SUCCESS")))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a stored table, if any."""
    committed = [p for _, p, ok in _versions(spark, root) if ok]
    return committed[-1] if committed else None


def write_version(spark: SparkSession, root: str, df: DataFrame,
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> str:
    """Write df as the next version of the stored table at root."""
    versions = _versions(spark, root)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{root.rstrip('/')}/v{number}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path a file stream can watch for one landed table: the folder
    itself, or a glob matching exactly the single landed file."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return path


def _attempts(spark: SparkSession, root: str, batch_id: int) -> list[tuple[str, bool]]:
    base = f"{root.rstrip('/')}/batch_id={batch_id}"
    return [(p, path_exists(spark, f"{p}/_SUCCESS"))
            for name, p in list_dir(spark, base) if name.startswith("attempt=")]


def append_batch(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> bool:
    """Write one micro-batch's rows once: a batch already committed is
    skipped, so replaying a batch after a restart changes nothing. A failed
    earlier attempt is left in place and a new attempt folder is used.
    Returns whether rows were written."""
    tries = _attempts(spark, root, batch_id)
    if any(ok for _, ok in tries):
        return False
    path = f"{root.rstrip('/')}/batch_id={batch_id}/attempt={len(tries)}"
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
        "errorifexists").parquet(path)
    return True


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed attempt of every batch under root, by batch id."""
    found = []
    for name, _ in list_dir(spark, root):
        if name.startswith("batch_id="):
            batch_id = int(name.split("=", 1)[1])
            done = [p for p, ok in _attempts(spark, root, batch_id) if ok]
            if done:
                found.append((batch_id, done[0]))
    return [p for _, p in sorted(found)]
