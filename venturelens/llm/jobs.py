"""Shared steps of the corpus jobs: reading landed tables and keeping working tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from venturelens.session import job_dir, ship_package
from venturelens.sources.tables import table_path


#: Documents are long, so few of them fill an Arrow batch.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Let the tasks import this package, and bound the text that one of their batches holds."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents; their tasks can import this package."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a working table to the shared folder and read it back.

    Later steps then start from files that every executor can read, not from
    a chain of shuffles that is lost with one executor. The files stay in the
    shared folder, whose owner decides when they expire.
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, 'corpus')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
