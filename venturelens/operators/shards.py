"""Export of the cohort snapshot as numbered JSON shards with a manifest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from venturelens.operators.search import COMPANY_SEARCH_SNAPSHOT_SQL, cohort_snapshot
from venturelens.session import use_utc
from venturelens.sources.json_files import write_json_shards
from venturelens.sources.tables import read_table, store_dir

SHARD_SIZE = 1000


def shard_manifest(spark: SparkSession, data_dir: str, size: int = SHARD_SIZE) -> DataFrame:
    """Cut the cohort snapshot into shards of at most ``size`` records in
    landing order; each run writes to a new export folder."""
    use_utc(spark)
    snap = cohort_snapshot(read_table(spark, data_dir, "search_hits"))
    out = f"{store_dir(spark, data_dir)}/shard_export/{uuid.uuid4().hex}"
    return write_json_shards(spark, snap, out, ["shard_seq", "pos"], size)


SHARD_MANIFEST_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY shard_seq, pos) AS k
           FROM ({COMPANY_SEARCH_SNAPSHOT_SQL})),
g AS (SELECT *, CAST(ceil(k / 1000) AS BIGINT) AS shard_no FROM s)
SELECT shard_no, count(*) AS n_records,
       arg_min({{'c': company_id}}, k).c AS first_company_id,
       arg_max({{'c': company_id}}, k).c AS last_company_id
FROM g GROUP BY shard_no
"""
