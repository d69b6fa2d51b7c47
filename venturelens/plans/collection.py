"""The whole collection, from landed search shards to modelling rows.

Stages run in order and each stores its table by key in the store of the
landed folder: snapshot (with its duplicate audit), companies, funding
rounds, founders, founder links, persons (with the person reconciliation
and founder coverage) and the consolidated rows. A stage only processes
ids its stored table does not hold yet, so a run stopped at any stage and
started again finishes the remaining keys and ends with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.operators import consolidate, enrich, search
from venturelens.session import use_utc
from venturelens.files import list_dir
from venturelens.sources.keyed import read_stored, upsert
from venturelens.sources.tables import latest_version, read_table, store_dir, write_version


def _resume(spark: SparkSession, root: str, ids: DataFrame, key: str,
            build) -> DataFrame:
    """Upsert build(pending ids) into the stored table at root; pending ids
    are those the stored table does not hold yet."""
    done = read_stored(spark, root)
    pending = ids if done is None else ids.join(done.select(key), key, "left_anti")
    return upsert(spark, root, build(pending), [key])


def run_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the run to go on with: the last one if it was stopped, else a new one.

    A new run starts from empty tables, so records landed since the last one count."""
    root = f"{store_dir(spark, data_dir)}/collection"
    runs = [int(n[3:]) for n, _ in list_dir(spark, root) if n.startswith("run") and n[3:].isdigit()]
    last = max(runs, default=1)
    done = latest_version(spark, f"{root}/run{last}/complete") is not None
    return f"{root}/run{last + done}"


def full_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    hits = read_table(spark, data_dir, "search_hits")
    profiles = read_table(spark, data_dir, "company_profiles")
    rounds = read_table(spark, data_dir, "funding_rounds")
    founder_lists = read_table(spark, data_dir, "founder_lists")
    persons = read_table(spark, data_dir, "person_profiles")
    root = run_root(spark, data_dir)

    snap = spark.read.parquet(write_version(spark, f"{root}/snapshot",
                                            search.cohort_snapshot(hits)))
    write_version(spark, f"{root}/duplicate_audit",
                  search.duplicate_findings(search.landed_records(hits)))
    ids = snap.where(F.col("company_id").isNotNull()).select("company_id").distinct()

    companies = _resume(spark, f"{root}/company", ids, "company_id",
                        lambda todo: enrich.enrich_companies(todo, profiles))
    funding = _resume(spark, f"{root}/funding", ids, "company_id",
                      lambda todo: enrich.attach_rounds(todo, rounds))
    _resume(spark, f"{root}/founders", ids, "company_id",
            lambda todo: enrich.attach_founders(todo, founder_lists))
    links = spark.read.parquet(write_version(spark, f"{root}/founder_links",
                                             enrich.founder_links_of(founder_lists)))
    write_version(spark, f"{root}/founder_coverage",
                  enrich.coverage_of(founder_lists).coalesce(1))
    linked = links.select("person_id").distinct()
    people = _resume(spark, f"{root}/person", linked, "person_id",
                     lambda todo: enrich.enrich_persons(todo, persons))
    write_version(spark, f"{root}/person_reconciliation",
                  enrich.person_reconciliation(links, people).coalesce(1))

    n_linked = (links.select("company_id", "person_id").distinct()
                .join(people.select("person_id"), "person_id")
                .groupBy("company_id").agg(F.count(F.lit(1)).alias("n_linked_persons")))
    # The stored company and funding tables already hold each cohort
    # company's latest profile and first page of rounds; founder counts take
    # the whole latest list, which the stored founder table caps.
    rows = (consolidate.consolidate_rows(companies, funding, founder_lists)
            .join(n_linked, "company_id", "left")
            .withColumn("n_linked_persons",
                        F.coalesce(F.col("n_linked_persons"), F.lit(0)).cast("long")))
    path = write_version(spark, f"{root}/consolidated", rows)
    write_version(spark, f"{root}/complete", spark.range(1))
    return spark.read.parquet(path)


FULL_COLLECTION_SQL = f"""
WITH c AS ({consolidate.CONSOLIDATE_COMPANIES_SQL}),
ids AS ({search.COHORT_IDS_SQL}),
pp AS ({enrich.LATEST_PERSONS_SQL}),
nl AS (SELECT l.company_id, count(DISTINCT l.person_id) AS n
       FROM ({enrich.LINKS_SQL}) l JOIN pp ON l.person_id = pp.person_id
       GROUP BY l.company_id)
SELECT c.*, CAST(coalesce(nl.n, 0) AS BIGINT) AS n_linked_persons
FROM c JOIN ids ON c.company_id = ids.company_id
LEFT JOIN nl ON c.company_id = nl.company_id
"""
