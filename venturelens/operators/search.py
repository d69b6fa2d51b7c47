"""Company search over landed search shards.

The collection's search asked a remote service for United States
companies founded 2012 to 2022 that list at least one founder, 250 names
per page. Here the landed hits are the table and the search is a filter:
the cohort, its pages, trial-run heads, id counts and the duplicate audit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from venturelens.session import use_utc
from venturelens.sources.tables import read_table, store_dir, write_version

UTC = dt.timezone.utc
# Default cohort: founded within these bounds (both inclusive, UTC), in this
# exact country, with at least one founding link that names a person.
FOUNDED_FROM = dt.datetime(2011, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)
FOUNDED_TO = dt.datetime(2022, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)
COUNTRY = "United States"
PAGE_SIZE = 250
HEAD_IDS = 500
RECORD_KEY = ["shard_seq", "pos"]


def has_founder_link(links: str = "companyFoundingLinks") -> Column:
    """Some founding link has a person id (empty text counts as present)."""
    return F.exists(F.col(links), lambda x: x["personID"].isNotNull())


def cohort_filter(founded_from: dt.datetime = FOUNDED_FROM,
                  founded_to: dt.datetime = FOUNDED_TO,
                  country: str = COUNTRY,
                  extra: Column | None = None) -> Column:
    """The search predicate: founded between the bounds, exact country and a
    founder link. NULL founded, country or links fail."""
    cond = (F.col("founded").between(F.lit(founded_from), F.lit(founded_to))
            & (F.col("country") == F.lit(country))
            & has_founder_link())
    return cond & extra if extra is not None else cond


def landed_records(hits: DataFrame) -> DataFrame:
    """Landed records, a record landed twice at one (shard_seq, pos) once."""
    return hits.dropDuplicates(RECORD_KEY)


def cohort_records(hits: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Cohort records with duplicates kept; filtered before the de-duplication
    so that only matching rows are shuffled."""
    return landed_records(hits.where(predicate if predicate is not None
                                     else cohort_filter()))


def cohort_snapshot(hits: DataFrame, predicate: Column | None = None) -> DataFrame:
    return cohort_records(hits, predicate).select(
        "shard_seq", "pos", "company_id", "name", "country", "founded",
        F.size("companyFoundingLinks").cast("int").alias("n_links"))


def cohort_ids(hits: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Distinct non-null cohort company ids."""
    return (hits.where(predicate if predicate is not None else cohort_filter())
            .where(F.col("company_id").isNotNull())
            .select("company_id").distinct())


def search_page_of(hits: DataFrame, offset: int = 0, page_size: int = PAGE_SIZE,
                   predicate: Column | None = None) -> DataFrame:
    """One page of matches by name (code point order), ties by id, shard and
    position, with the total match count on every row.

    The page comes from a top-k sort over offset + page_size rows, so no task
    holds more than that; ranks are numbered on the page itself.
    """
    ranked = cohort_records(hits, predicate).where(
        F.col("company_id").isNotNull() & F.col("name").isNotNull())
    total = ranked.count()
    order = ["name", "company_id", "shard_seq", "pos"]
    page = (ranked.select(*order).orderBy(*order)
            .offset(offset).limit(page_size))
    w = Window.orderBy(*order)
    return page.select(
        (F.lit(offset) + F.row_number().over(w)).cast("long").alias("rank"),
        "company_id", "name", F.lit(total).cast("long").alias("total_matches"))


def head_ids_of(hits: DataFrame, n: int = HEAD_IDS,
                predicate: Column | None = None) -> DataFrame:
    """The first n distinct cohort ids in code point order, numbered from 1."""
    head = cohort_ids(hits, predicate).orderBy("company_id").limit(n)
    w = Window.orderBy("company_id")
    return head.select(F.row_number().over(w).cast("long").alias("position"),
                       "company_id")


def id_counts(records: DataFrame) -> DataFrame:
    """Records, distinct non-null ids, and removed = records - distinct ids."""
    agg = records.agg(F.count(F.lit(1)).alias("total_records"),
                      F.count_distinct("company_id").alias("unique_ids"))
    return agg.select("total_records", "unique_ids",
                      (F.col("total_records") - F.col("unique_ids")).alias("removed"))


def _repeats(records: DataFrame, key: str, dup_type: str) -> DataFrame:
    """Records that come after the first record with the same key.

    The first occurrence per key comes from an aggregate (combined map-side,
    so a hot key costs one row per task), and the join back can be split by
    adaptive skew handling; a window per key could not.
    """
    order = F.struct("shard_seq", "pos")
    firsts = records.groupBy(key).agg(F.min(order).alias("_first"))
    return (records.join(firsts, key)
            .where(order > F.col("_first"))
            .select("shard_seq", "pos", F.lit(dup_type).alias("dup_type"),
                    "company_id", "name"))


def duplicate_findings(records: DataFrame) -> DataFrame:
    """Every repeat of a non-null id or of an exact non-blank name, in
    landing order, one row per (record, kind); nothing is removed."""
    recs = records.select("shard_seq", "pos", "company_id", "name")
    by_id = _repeats(recs.where(F.col("company_id").isNotNull()), "company_id",
                     "id_duplicate")
    by_name = _repeats(recs.where(F.col("name").isNotNull() & (F.col("name") != "")),
                       "name", "name_duplicate")
    return by_id.unionByName(by_name)


def snapshot_summary_of(records: DataFrame, target: int = 1000) -> DataFrame:
    dups = duplicate_findings(records).agg(
        F.count(F.lit(1)).alias("duplicates_found"),
        F.count_if(F.col("dup_type") == "id_duplicate").alias("id_duplicates"),
        F.count_if(F.col("dup_type") == "name_duplicate").alias("name_duplicates"))
    base = records.agg(F.count(F.lit(1)).alias("total_records"),
                       F.count_distinct("shard_seq").alias("shards_merged"))
    key = "_one"
    return (base.withColumn(key, F.lit(1))
            .join(dups.withColumn(key, F.lit(1)), key)
            .select("total_records", F.lit(target).cast("long").alias("target"),
                    "shards_merged", "duplicates_found", "id_duplicates",
                    "name_duplicates"))


# Jobs over the landed tables.

def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "search_hits")


def company_search_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort snapshot and the duplicate audit beside it, and
    return the stored snapshot."""
    hits = _hits(spark, data_dir)
    root = store_dir(spark, data_dir)
    snap_path = write_version(spark, f"{root}/snapshot",
                              cohort_snapshot(hits).repartitionByRange(*RECORD_KEY))
    write_version(spark, f"{root}/duplicate_audit",
                  duplicate_findings(landed_records(hits)))
    return spark.read.parquet(snap_path)


def search_page(spark: SparkSession, data_dir: str, offset: int = 0,
                page_size: int = PAGE_SIZE) -> DataFrame:
    return search_page_of(_hits(spark, data_dir), offset, page_size)


def head_ids(spark: SparkSession, data_dir: str, n: int = HEAD_IDS) -> DataFrame:
    return head_ids_of(_hits(spark, data_dir), n)


def distinct_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_counts(cohort_records(_hits(spark, data_dir)))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_findings(landed_records(_hits(spark, data_dir)))


def snapshot_summary(spark: SparkSession, data_dir: str, target: int = 1000) -> DataFrame:
    return snapshot_summary_of(landed_records(_hits(spark, data_dir)), target)


# Reference SQL (DuckDB) stating what the jobs above return.

LANDED_SEARCH_SQL = """
SELECT * FROM search_hits QUALIFY row_number() OVER (PARTITION BY shard_seq, pos) = 1
"""

COHORT_RECORDS_SQL = f"""
SELECT * FROM ({LANDED_SEARCH_SQL})
WHERE founded BETWEEN TIMESTAMPTZ '2011-12-31 23:59:59.999+00'
                  AND TIMESTAMPTZ '2022-12-31 23:59:59.999+00'
  AND country = 'United States'
  AND len(list_filter(companyFoundingLinks, lambda x: x.personID IS NOT NULL)) > 0
"""

COHORT_IDS_SQL = f"""
SELECT DISTINCT company_id FROM ({COHORT_RECORDS_SQL}) WHERE company_id IS NOT NULL
"""

COMPANY_SEARCH_SNAPSHOT_SQL = f"""
SELECT shard_seq, pos, company_id, name, country, founded,
       CAST(len(companyFoundingLinks) AS INTEGER) AS n_links
FROM ({COHORT_RECORDS_SQL})
"""

SEARCH_PAGE_SQL = f"""
WITH r AS (
  SELECT company_id, name,
         row_number() OVER (ORDER BY name, company_id, shard_seq, pos) AS rank,
         count(*) OVER () AS total_matches
  FROM ({COHORT_RECORDS_SQL}) WHERE company_id IS NOT NULL AND name IS NOT NULL)
SELECT CAST(rank AS BIGINT) AS rank, company_id, name,
       CAST(total_matches AS BIGINT) AS total_matches
FROM r WHERE rank BETWEEN 1 AND 250
"""

HEAD_IDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY company_id) AS BIGINT) AS position, company_id
FROM ({COHORT_IDS_SQL}) ORDER BY company_id LIMIT 500
"""

DISTINCT_COMPANY_IDS_SQL = f"""
SELECT count(*) AS total_records, count(DISTINCT company_id) AS unique_ids,
       count(*) - count(DISTINCT company_id) AS removed
FROM ({COHORT_RECORDS_SQL})
"""

DUPLICATE_AUDIT_SQL = f"""
WITH d AS ({LANDED_SEARCH_SQL}),
i AS (SELECT shard_seq, pos, 'id_duplicate' AS dup_type, company_id, name,
             row_number() OVER (PARTITION BY company_id ORDER BY shard_seq, pos) AS k
      FROM d WHERE company_id IS NOT NULL),
n AS (SELECT shard_seq, pos, 'name_duplicate' AS dup_type, company_id, name,
             row_number() OVER (PARTITION BY name ORDER BY shard_seq, pos) AS k
      FROM d WHERE name IS NOT NULL AND name <> '')
SELECT shard_seq, pos, dup_type, company_id, name FROM i WHERE k > 1
UNION ALL
SELECT shard_seq, pos, dup_type, company_id, name FROM n WHERE k > 1
"""

SNAPSHOT_SUMMARY_SQL = f"""
WITH d AS ({LANDED_SEARCH_SQL}), a AS ({DUPLICATE_AUDIT_SQL})
SELECT (SELECT count(*) FROM d) AS total_records, CAST(1000 AS BIGINT) AS target,
       (SELECT count(DISTINCT shard_seq) FROM d) AS shards_merged,
       (SELECT count(*) FROM a) AS duplicates_found,
       (SELECT count(*) FROM a WHERE dup_type = 'id_duplicate') AS id_duplicates,
       (SELECT count(*) FROM a WHERE dup_type = 'name_duplicate') AS name_duplicates
"""
