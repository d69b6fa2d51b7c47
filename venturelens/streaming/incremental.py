"""Incremental enrichment of arriving search records.

Landed search records are read as a file stream; each micro-batch keeps its
cohort ids, joins them to the latest profile of the static profile table
and appends the enriched rows under its batch id. A committed batch is
never written again, and the checkpoint lets a stopped stream resume where
it left off, so any number of stops and restarts gives the same table. The
stored table is the latest row per company over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens import schemas
from venturelens.operators import enrich, search
from venturelens.session import use_utc
from venturelens.sources.tables import (append_batch, committed_batches, read_table,
                                        store_dir, stream_path, write_version)

STREAM_FIELDS = ["name", "country", "founded", "status", "headcount", "totalFunding"]


def stored_companies(spark: SparkSession, root: str) -> DataFrame:
    """The latest enriched row per company over all committed batches."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame(
            [], "company_id string, name string, country string, founded timestamp, "
                "status string, headcount bigint, totalFunding double")
    rows = spark.read.parquet(*paths)
    latest = rows.groupBy("company_id").agg(
        F.max_by(F.struct(*STREAM_FIELDS), "batch_id").alias("_w"))
    return latest.select("company_id", "_w.*")


def run_incremental(spark: SparkSession, source: str, profiles: DataFrame, root: str,
                    checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Drain the stream of landed search records into the stored table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        ids = search.cohort_ids(batch)
        append_batch(spark, f"{root}/batches", batch_id,
                     enrich.enrich_companies(ids, profiles, STREAM_FIELDS))

    reader = spark.readStream.schema(schemas.SEARCH_HITS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_companies(spark, f"{root}/batches")


def incremental_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = f"{store_dir(spark, data_dir)}/incremental"
    table = run_incremental(spark, stream_path(spark, data_dir, "search_hits"),
                            read_table(spark, data_dir, "company_profiles"),
                            root, f"{root}/checkpoint")
    return spark.read.parquet(write_version(spark, f"{root}/company", table))


INCREMENTAL_ENRICH_SQL = f"""
SELECT i.company_id, {", ".join("p." + c for c in STREAM_FIELDS)}
FROM ({search.COHORT_IDS_SQL}) i
JOIN ({enrich.LATEST_PROFILES_SQL}) p ON i.company_id = p.company_id
"""
