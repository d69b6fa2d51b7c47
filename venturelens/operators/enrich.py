"""Enrichment of the cohort with profiles, funding rounds, founders and people.

The collection looked each cohort company up in a remote service (profile,
first page of funding rounds, founders) and then looked up every founder.
The landed responses are tables here, so each lookup is an equi-join on
the company or person id. Re-fetched records are resolved by landing
order: the greatest (shard_seq, pos) wins whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from venturelens import schemas
from venturelens.operators.search import COHORT_IDS_SQL, cohort_ids
from venturelens.session import use_utc
from venturelens.sources.keyed import upsert
from venturelens.sources.tables import read_table, store_dir, write_version

LANDING_ORDER = ["shard_seq", "pos"]
ROUND_CAP = 20
FOUNDER_CAP = 100

# The projected company profile kept in the stored company table.
COMPANY_FIELDS = ["name", "country", "region", "locality", "founded", "status",
                  "financingStatus", "headcount", "fundingRoundCount",
                  "totalFunding", "isAcquired", "isExited", "isShutDown",
                  "industryList"]
ROUND_FIELDS = ["round_id", "position", "announced", "stage", "amount", "currency"]


def latest_per_key(df: DataFrame, key: str, values: list[str],
                   order: list[str] | None = None) -> DataFrame:
    """The whole latest record per key, by the greatest landing order.

    ``max_by`` is an aggregate, so each task first keeps one winner per key
    and a key landed many times never gathers in one task.
    """
    order_cols = order or LANDING_ORDER
    winner = F.max_by(F.struct(*values), F.struct(*order_cols))
    return df.groupBy(key).agg(winner.alias("_w")).select(key, "_w.*")


def merge_latest(profiles: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Latest profile per company id: company_id, shard_seq and the named
    fields, all by default. Only these are read from the landed files."""
    fields = fields or [n for n, _ in schemas.PROFILE_FIELDS]
    return latest_per_key(profiles, "company_id", ["shard_seq"] + fields)


def project_profile(latest: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Keep the named profile fields; an absent field becomes a typed NULL."""
    types = dict(schemas.PROFILE_FIELDS)
    cols = []
    for f in fields or COMPANY_FIELDS:
        if f in latest.columns:
            cols.append(F.col(f))
        else:
            cols.append(F.lit(None).cast(types[f]).alias(f))
    return latest.select("company_id", *cols)


def enrich_companies(ids: DataFrame, profiles: DataFrame,
                     fields: list[str] | None = None) -> DataFrame:
    """One projected latest profile per id; ids without a profile drop out."""
    wanted = profiles.join(ids.select("company_id"), "company_id", "left_semi")
    present = [f for f in fields or COMPANY_FIELDS if f in profiles.columns]
    return ids.join(project_profile(merge_latest(wanted, present), fields), "company_id")


def first_rounds(rounds: DataFrame, cap: int = ROUND_CAP) -> DataFrame:
    """Per company the first ``cap`` distinct rounds by (position, round_id),
    as an ordered array with its length and the sum of its amounts.

    The per-key limit runs as a window group limit, so each task keeps at
    most ``cap`` rows of a company before the shuffle.
    """
    distinct = rounds.dropDuplicates(["round_id"])
    w = Window.partitionBy("company_id").orderBy("position", "round_id")
    kept = (distinct.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= cap))
    agg = kept.groupBy("company_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "round_id", *[
            c for c in ROUND_FIELDS if c not in ("position", "round_id")]))).alias("_r"),
        F.sum("amount").alias("total_amount"))
    ordered = F.transform("_r", lambda r: F.struct(*[r[c].alias(c) for c in ROUND_FIELDS]))
    return agg.select("company_id", ordered.alias("rounds"), "total_amount")


def attach_rounds(ids: DataFrame, rounds: DataFrame, cap: int = ROUND_CAP) -> DataFrame:
    """Every id with its first page of rounds; no rounds gives an empty list."""
    per = first_rounds(rounds, cap)
    empty = F.array().cast(per.schema["rounds"].dataType)
    joined = ids.join(per, "company_id", "left")
    rounds_col = F.coalesce(F.col("rounds"), empty)
    return joined.select("company_id", F.size(rounds_col).cast("int").alias("round_count"),
                         "total_amount", rounds_col.alias("rounds"))


def latest_founders(founder_lists: DataFrame) -> DataFrame:
    """The latest founders response per company, with its landing order."""
    return latest_per_key(founder_lists, "company_id", ["shard_seq", "pos", "founders"])


def attach_founders(ids: DataFrame, founder_lists: DataFrame,
                    cap: int = FOUNDER_CAP) -> DataFrame:
    """Latest founders response per id, first ``cap`` entries kept; an empty
    body (NULL list) and ids without a response drop out."""
    latest = latest_founders(founder_lists).where(F.col("founders").isNotNull())
    kept = F.slice("founders", 1, cap)
    return ids.join(latest, "company_id").select(
        "company_id", F.size(kept).cast("int").alias("founder_count"),
        kept.alias("founders"))


def links_of(latest: DataFrame) -> DataFrame:
    """Company-to-person links with 0-based list positions; NULL and empty
    ids are dropped, a person listed twice gives two rows."""
    return (latest.select("company_id", "shard_seq", F.col("pos").alias("rec_pos"),
                          F.posexplode("founders").alias("pos", "f"))
            .where(F.col("f.id").isNotNull() & (F.col("f.id") != ""))
            .select("company_id", "shard_seq", "rec_pos", F.col("pos").cast("int"),
                    F.col("f.id").alias("person_id"), F.col("f.title").alias("title")))


def founder_links_of(founder_lists: DataFrame) -> DataFrame:
    return links_of(latest_founders(founder_lists)).select(
        "company_id", "pos", "person_id", "title")


def distinct_persons(founder_lists: DataFrame) -> DataFrame:
    """Distinct linked person ids with their first occurrence in landing
    order and the number of companies that list them."""
    links = links_of(latest_founders(founder_lists))
    first = F.min(F.struct("shard_seq", "rec_pos", "pos", "company_id"))
    return links.groupBy("person_id").agg(
        first.alias("_f"), F.count_distinct("company_id").alias("n_companies")
    ).select("person_id", F.col("_f.company_id").alias("first_company_id"),
             F.col("_f.pos").alias("first_pos"), "n_companies")


def coverage_of(founder_lists: DataFrame) -> DataFrame:
    latest = latest_founders(founder_lists)
    n = F.coalesce(F.size("founders"), F.lit(0))
    agg = latest.agg(F.count(F.lit(1)).alias("total_companies"),
                     F.count_if(n > 0).alias("with_founders"),
                     F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_founders"))
    return agg.select(
        "total_companies", "with_founders",
        (F.col("total_companies") - F.col("with_founders")).alias("without_founders"),
        "total_founders",
        (F.col("total_founders").cast("double")
         / F.greatest(F.col("with_founders"), F.lit(1))).alias("avg_founders"))


def latest_persons(persons: DataFrame) -> DataFrame:
    return latest_per_key(persons.where(F.col("person_id").isNotNull()), "person_id",
                          schemas.PERSON_SECTIONS)


def enrich_persons(person_ids: DataFrame, persons: DataFrame) -> DataFrame:
    """Latest profile of each linked person; linked people without a profile
    drop out and unlinked profiles are not returned."""
    return latest_persons(persons).join(person_ids.select("person_id").distinct(),
                                        "person_id", "left_semi")


def pending_of(ids: DataFrame, done: DataFrame, key: str = "company_id") -> DataFrame:
    """Ids not yet processed: an anti join on the key."""
    return ids.join(done.select(key).distinct(), key, "left_anti")


# Jobs over the landed tables, storing their results by key.

def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def merge_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_latest(_read(spark, data_dir, "company_profiles"))


def company_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched cohort into the stored company table."""
    ids = cohort_ids(_read(spark, data_dir, "search_hits"))
    enriched = enrich_companies(ids, _read(spark, data_dir, "company_profiles"))
    return upsert(spark, f"{store_dir(spark, data_dir)}/company", enriched, ["company_id"])


def funding_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = cohort_ids(_read(spark, data_dir, "search_hits"))
    attached = attach_rounds(ids, _read(spark, data_dir, "funding_rounds"))
    return upsert(spark, f"{store_dir(spark, data_dir)}/funding", attached, ["company_id"])


def founder_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = cohort_ids(_read(spark, data_dir, "search_hits"))
    attached = attach_founders(ids, _read(spark, data_dir, "founder_lists"))
    return upsert(spark, f"{store_dir(spark, data_dir)}/founders", attached, ["company_id"])


def founder_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return founder_links_of(_read(spark, data_dir, "founder_lists"))


def distinct_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_persons(_read(spark, data_dir, "founder_lists"))


def founder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_of(_read(spark, data_dir, "founder_lists"))


def person_reconciliation(linked: DataFrame, stored: DataFrame) -> DataFrame:
    """Expected linked persons against stored ones, with the shortfall."""
    expected = linked.select("person_id").distinct()
    tagged = expected.join(stored.select("person_id", F.lit(True).alias("_s")),
                           "person_id", "left")
    return tagged.agg(F.count(F.lit(1)).alias("expected_persons"),
                      F.count_if(F.col("_s")).alias("stored_persons")).select(
        "expected_persons", "stored_persons",
        (F.col("expected_persons") - F.col("stored_persons")).alias("missing_persons"))


def person_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert linked founders' latest profiles into the stored person table
    and record stored against expected persons beside it."""
    links = founder_links_of(_read(spark, data_dir, "founder_lists"))
    enriched = enrich_persons(links, _read(spark, data_dir, "person_profiles"))
    root = store_dir(spark, data_dir)
    stored = upsert(spark, f"{root}/person", enriched, ["person_id"])
    write_version(spark, f"{root}/person_reconciliation",
                  person_reconciliation(links, stored).coalesce(1))
    return stored


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = cohort_ids(_read(spark, data_dir, "search_hits"))
    return pending_of(ids, _read(spark, data_dir, "company_profiles"))


# Reference SQL (DuckDB) stating what the jobs above return.

_PROFILE_COLUMNS = ", ".join(n for n, _ in schemas.PROFILE_FIELDS)

LATEST_PROFILES_SQL = """
SELECT * FROM company_profiles
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY shard_seq DESC, pos DESC) = 1
"""

MERGE_LATEST_PROFILES_SQL = f"""
SELECT company_id, shard_seq, {_PROFILE_COLUMNS} FROM ({LATEST_PROFILES_SQL})
"""

COMPANY_ENRICHMENT_SQL = f"""
SELECT i.company_id, {", ".join("p." + c for c in COMPANY_FIELDS)}
FROM ({COHORT_IDS_SQL}) i JOIN ({LATEST_PROFILES_SQL}) p ON i.company_id = p.company_id
"""

FUNDING_ENRICHMENT_SQL = f"""
WITH r AS (SELECT * FROM funding_rounds
           QUALIFY row_number() OVER (PARTITION BY round_id) = 1),
k AS (SELECT * FROM r
      QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY position, round_id) <= 20),
a AS (SELECT company_id,
             list({{'round_id': round_id, 'position': position, 'announced': announced,
                    'stage': stage, 'amount': amount, 'currency': currency}}
                  ORDER BY position, round_id) AS rounds,
             count(*) AS n, sum(amount) AS total_amount
      FROM k GROUP BY company_id)
SELECT i.company_id, CAST(coalesce(a.n, 0) AS INTEGER) AS round_count, a.total_amount,
       CASE WHEN a.rounds IS NULL THEN list_filter(
         [{{'round_id': 0::BIGINT, 'position': 0::INTEGER, 'announced': NULL::TIMESTAMPTZ,
            'stage': NULL::VARCHAR, 'amount': NULL::DOUBLE, 'currency': NULL::VARCHAR}}],
         lambda x: false) ELSE a.rounds END AS rounds
FROM ({COHORT_IDS_SQL}) i LEFT JOIN a ON i.company_id = a.company_id
"""

LATEST_FOUNDERS_SQL = """
SELECT * FROM founder_lists
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY shard_seq DESC, pos DESC) = 1
"""

FOUNDER_ENRICHMENT_SQL = f"""
SELECT i.company_id, CAST(len(f.founders[1:100]) AS INTEGER) AS founder_count,
       f.founders[1:100] AS founders
FROM ({COHORT_IDS_SQL}) i JOIN ({LATEST_FOUNDERS_SQL}) f ON i.company_id = f.company_id
WHERE f.founders IS NOT NULL
"""

LINKS_SQL = f"""
SELECT company_id, shard_seq, rec_pos, CAST(idx - 1 AS INTEGER) AS pos,
       founders[idx].id AS person_id, founders[idx].title AS title
FROM (SELECT company_id, shard_seq, pos AS rec_pos, founders,
             generate_subscripts(founders, 1) AS idx
      FROM ({LATEST_FOUNDERS_SQL}) WHERE founders IS NOT NULL)
WHERE founders[idx].id IS NOT NULL AND founders[idx].id <> ''
"""

FOUNDER_LINKS_SQL = f"SELECT company_id, pos, person_id, title FROM ({LINKS_SQL})"

DISTINCT_PERSON_IDS_SQL = f"""
SELECT person_id,
       arg_min(company_id, (shard_seq, rec_pos, pos)) AS first_company_id,
       arg_min(pos, (shard_seq, rec_pos, pos)) AS first_pos,
       count(DISTINCT company_id) AS n_companies
FROM ({LINKS_SQL}) GROUP BY person_id
"""

FOUNDER_COVERAGE_SQL = f"""
WITH l AS (SELECT coalesce(len(founders), 0) AS n FROM ({LATEST_FOUNDERS_SQL}))
SELECT count(*) AS total_companies, count(*) FILTER (WHERE n > 0) AS with_founders,
       count(*) - count(*) FILTER (WHERE n > 0) AS without_founders,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_founders,
       coalesce(sum(n), 0)::DOUBLE / greatest(count(*) FILTER (WHERE n > 0), 1) AS avg_founders
FROM l
"""

LATEST_PERSONS_SQL = """
SELECT * FROM person_profiles WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY shard_seq DESC, pos DESC) = 1
"""

PERSON_ENRICHMENT_SQL = f"""
SELECT person_id, {", ".join(schemas.PERSON_SECTIONS)} FROM ({LATEST_PERSONS_SQL})
WHERE person_id IN (SELECT person_id FROM ({LINKS_SQL}))
"""

PENDING_IDS_SQL = f"""
SELECT company_id FROM ({COHORT_IDS_SQL})
WHERE company_id NOT IN (SELECT company_id FROM company_profiles)
"""
