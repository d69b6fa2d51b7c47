"""Consolidation of the enriched collections into modelling rows.

Each child table (funding rounds, founder lists, person profiles) is first
aggregated to company grain, so the final left joins are one-to-one on
company_id and never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.operators import enrich
from venturelens.operators.features import missing_profile
from venturelens.session import use_utc
from venturelens.sources.tables import read_table, store_dir, write_version

# Founder title and degree rules, matched case-insensitively as substrings
# (titles) or as whole values (degrees); callers may pass their own.
EXECUTIVE_TITLES = ["chief", "ceo", "cto", "coo", "vp", "director"]
BOARD_TITLES = ["board"]
ADVISOR_TITLES = ["advisor"]
FOUNDER_TITLES = ["founder"]
BUSINESS_DEGREES = ["mba"]


def success_label(acquired: str = "isAcquired", exited: str = "isExited") -> Column:
    """1 if acquired or exited, NULL if both are unknown, else 0."""
    a, e = F.col(acquired), F.col(exited)
    return (F.when(F.coalesce(a, F.lit(False)) | F.coalesce(e, F.lit(False)), F.lit(1))
            .when(a.isNull() & e.isNull(), F.lit(None))
            .otherwise(F.lit(0)).cast("int"))


MODEL_FIELDS = ["name", "country", "region", "founded", "headcount", "totalFunding", "isAcquired",
                "isExited"]


def consolidated(profiles: DataFrame, rounds: DataFrame,
                 founder_lists: DataFrame) -> DataFrame:
    """One flat row per company with a profile."""
    firsts = enrich.first_rounds(rounds).select(
        "company_id", F.size("rounds").alias("round_count"), "total_amount")
    return consolidate_rows(enrich.merge_latest(profiles, MODEL_FIELDS), firsts, founder_lists)


def consolidate_rows(latest_profiles: DataFrame, round_totals: DataFrame,
                     founder_lists: DataFrame) -> DataFrame:
    """One flat row per row of ``latest_profiles`` (one latest profile per
    company), with ``round_totals`` (company_id, round_count, total_amount
    over the first page of rounds) and the founders of the latest founder
    list. Collection runs pass the profile and funding tables they stored."""
    base = latest_profiles.select(
        "company_id", "name", "country", "region",
        F.year("founded").cast("int").alias("founded_year"),
        "headcount", "totalFunding", "isAcquired", "isExited")
    valid = F.filter("founders", lambda f: f["id"].isNotNull() & (f["id"] != ""))
    founders = enrich.latest_founders(founder_lists).select(
        "company_id", F.size(valid).alias("_fc"))
    firsts = round_totals.select("company_id", F.col("round_count").alias("_rc"),
                                 "total_amount")
    out = base.join(founders, "company_id", "left").join(firsts, "company_id", "left")
    return out.select(
        "company_id", "name", "country", "region", "founded_year", "headcount",
        "totalFunding",
        F.coalesce(F.col("_fc"), F.lit(0)).cast("int").alias("founder_count"),
        F.coalesce(F.col("_rc"), F.lit(0)).cast("int").alias("round_count"),
        F.col("total_amount").alias("round_total"),
        success_label().alias("success"))


def _any_like(values: Column, parts: list[str]) -> Column:
    """Some element, lower-cased, contains one of the parts."""
    return F.exists(values, lambda v: _contains_any(F.lower(v), parts))


def _contains_any(text: Column, parts: list[str]) -> Column:
    cond = F.lit(False)
    for p in parts:
        cond = cond | text.contains(p.lower())
    return F.coalesce(cond, F.lit(False))


def team_features(founder_lists: DataFrame, persons: DataFrame, profiles: DataFrame,
                  executive: list[str] | None = None, board: list[str] | None = None,
                  advisor: list[str] | None = None, founder: list[str] | None = None,
                  degrees: list[str] | None = None) -> DataFrame:
    """Founder count and experience and education flags per company.

    Per-person flags are computed once per person and joined to the links,
    so a person who founded many companies is read once.
    """
    exe, brd = executive or EXECUTIVE_TITLES, board or BOARD_TITLES
    adv, fnd = advisor or ADVISOR_TITLES, founder or FOUNDER_TITLES
    deg = [d.lower() for d in (degrees or BUSINESS_DEGREES)]
    latest = enrich.latest_founders(founder_lists)
    links = (enrich.links_of(latest).select("company_id", "person_id").distinct())
    people = enrich.latest_persons(persons)
    titles = F.transform("experienceList", lambda x: x["title"])
    degree_values = F.concat(
        F.coalesce(F.transform("educationList", lambda x: x["degree"]),
                   F.array().cast("array<string>")),
        F.coalesce(F.col("degreeList"), F.array().cast("array<string>")))
    flags = people.select(
        "person_id",
        F.coalesce(_any_like(titles, exe), F.lit(False)).alias("_exe"),
        F.coalesce(_any_like(titles, brd), F.lit(False)).alias("_brd"),
        F.coalesce(_any_like(titles, adv), F.lit(False)).alias("_adv"),
        F.exists(degree_values, lambda d: F.lower(d).isin(deg)).alias("_mba"))
    founded = (people.select("person_id", F.explode("experienceList").alias("x"))
               .where(_contains_any(F.lower(F.col("x.title")), fnd))
               .select("person_id", F.lower(F.trim(F.col("x.companyName"))).alias("_cn")))
    names = enrich.merge_latest(profiles, ["name"]).select(
        "company_id", F.lower(F.trim(F.col("name"))).alias("_own"))
    previous = (links.join(founded, "person_id")
                .join(names, "company_id", "left")
                .where(F.col("_cn") != F.col("_own"))
                .groupBy("company_id").agg(F.count(F.lit(1)).alias("_prev")))
    per_company = (links.join(flags, "person_id", "left").groupBy("company_id").agg(
        F.count_distinct("person_id").alias("founderCount"),
        F.max(F.coalesce(F.col("_exe"), F.lit(False)).cast("int")).alias("_e"),
        F.max(F.coalesce(F.col("_brd"), F.lit(False)).cast("int")).alias("_b"),
        F.max(F.coalesce(F.col("_adv"), F.lit(False)).cast("int")).alias("_a"),
        F.max(F.coalesce(F.col("_mba"), F.lit(False)).cast("int")).alias("_m")))
    out = (latest.select("company_id")
           .join(per_company, "company_id", "left")
           .join(previous, "company_id", "left"))
    return out.select(
        "company_id", F.coalesce("founderCount", F.lit(0)).cast("long").alias("founderCount"),
        F.coalesce("_prev", F.lit(0)).cast("long").alias("has_previous_startups_total"),
        F.coalesce("_b", F.lit(0)).cast("int").alias("has_board_experience"),
        F.coalesce("_e", F.lit(0)).cast("int").alias("has_executive_experience"),
        F.coalesce("_a", F.lit(0)).cast("int").alias("has_advising_experience"),
        F.coalesce("_m", F.lit(0)).cast("int").alias("has_business_education"))


def consolidate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated table and its missing-value report."""
    use_utc(spark)
    table = consolidated(read_table(spark, data_dir, "company_profiles"),
                         read_table(spark, data_dir, "funding_rounds"),
                         read_table(spark, data_dir, "founder_lists"))
    root = store_dir(spark, data_dir)
    path = write_version(spark, f"{root}/consolidated", table)
    stored = spark.read.parquet(path)
    write_version(spark, f"{root}/consolidated_missing", missing_profile(stored).coalesce(1))
    return stored


def founder_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return team_features(read_table(spark, data_dir, "founder_lists"),
                         read_table(spark, data_dir, "person_profiles"),
                         read_table(spark, data_dir, "company_profiles"))


# Reference SQL (DuckDB) stating what the jobs above return.

CONSOLIDATE_COMPANIES_SQL = f"""
WITH p AS ({enrich.LATEST_PROFILES_SQL}),
f AS (SELECT company_id,
             len(list_filter(founders, lambda x: x.id IS NOT NULL AND x.id <> '')) AS fc
      FROM ({enrich.LATEST_FOUNDERS_SQL})),
r AS (SELECT * FROM funding_rounds QUALIFY row_number() OVER (PARTITION BY round_id) = 1),
k AS (SELECT * FROM r
      QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY position, round_id) <= 20),
a AS (SELECT company_id, count(*) AS rc, sum(amount) AS rt FROM k GROUP BY company_id)
SELECT p.company_id, p.name, p.country, p.region,
       CAST(year(p.founded AT TIME ZONE 'UTC') AS INTEGER) AS founded_year,
       p.headcount, p.totalFunding,
       CAST(coalesce(f.fc, 0) AS INTEGER) AS founder_count,
       CAST(coalesce(a.rc, 0) AS INTEGER) AS round_count, a.rt AS round_total,
       CAST(CASE WHEN coalesce(p.isAcquired, false) OR coalesce(p.isExited, false) THEN 1
                 WHEN p.isAcquired IS NULL AND p.isExited IS NULL THEN NULL
                 ELSE 0 END AS INTEGER) AS success
FROM p LEFT JOIN f ON p.company_id = f.company_id LEFT JOIN a ON p.company_id = a.company_id
"""

def _title_flag(words: list[str]) -> str:
    """SQL: some experience title contains one of the words, ignoring case."""
    arr = "[" + ", ".join(f"'{w}'" for w in words) + "]"
    return ("coalesce(len(list_filter(experienceList, lambda x: list_bool_or("
            f"[contains(lower(x.title), w) FOR w IN {arr}]))) > 0, false)")


FOUNDER_TEAM_FEATURES_SQL = f"""
WITH lf AS ({enrich.LATEST_FOUNDERS_SQL}),
links AS (SELECT DISTINCT company_id, person_id FROM ({enrich.LINKS_SQL})),
pp AS ({enrich.LATEST_PERSONS_SQL}),
flags AS (SELECT person_id,
                 {_title_flag(EXECUTIVE_TITLES)} AS exe,
                 {_title_flag(BOARD_TITLES)} AS brd,
                 {_title_flag(ADVISOR_TITLES)} AS adv,
                 coalesce(len(list_filter(
                     list_concat(coalesce([x.degree FOR x IN educationList], []),
                                 coalesce(degreeList, [])),
                     lambda d: lower(d) = 'mba')) > 0, false) AS mba
          FROM pp),
fx AS (SELECT person_id, lower(trim(x.companyName)) AS cn
       FROM (SELECT person_id, unnest(experienceList) AS x FROM pp)
       WHERE contains(lower(x.title), 'founder')),
names AS (SELECT company_id, lower(trim(name)) AS own FROM ({enrich.LATEST_PROFILES_SQL})),
prev AS (SELECT l.company_id, count(*) AS n FROM links l JOIN fx ON l.person_id = fx.person_id
         LEFT JOIN names nm ON l.company_id = nm.company_id
         WHERE fx.cn <> nm.own GROUP BY l.company_id),
pc AS (SELECT l.company_id, count(DISTINCT l.person_id) AS fc,
              max(CAST(coalesce(fl.exe, false) AS INTEGER)) AS e,
              max(CAST(coalesce(fl.brd, false) AS INTEGER)) AS b,
              max(CAST(coalesce(fl.adv, false) AS INTEGER)) AS a,
              max(CAST(coalesce(fl.mba, false) AS INTEGER)) AS m
       FROM links l LEFT JOIN flags fl ON l.person_id = fl.person_id GROUP BY l.company_id)
SELECT lf.company_id, CAST(coalesce(pc.fc, 0) AS BIGINT) AS founderCount,
       CAST(coalesce(prev.n, 0) AS BIGINT) AS has_previous_startups_total,
       CAST(coalesce(pc.b, 0) AS INTEGER) AS has_board_experience,
       CAST(coalesce(pc.e, 0) AS INTEGER) AS has_executive_experience,
       CAST(coalesce(pc.a, 0) AS INTEGER) AS has_advising_experience,
       CAST(coalesce(pc.m, 0) AS INTEGER) AS has_business_education
FROM lf LEFT JOIN pc ON lf.company_id = pc.company_id
LEFT JOIN prev ON lf.company_id = prev.company_id
"""


def latest_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest released row of economic figures per state and year, nulls included."""
    use_utc(spark)
    values = ["gdp_growth", "consumer_confidence", "treasury_rate", "vc_funding_total", "released_at"]
    figures = read_table(spark, data_dir, "state_economy")
    return (figures.groupBy("state_code", "year")
            .agg(F.max_by(F.struct(*values), "released_at").alias("latest"))
            .select("state_code", "year", "latest.*"))


LATEST_ECONOMY_SQL = """
SELECT state_code, year, gdp_growth, consumer_confidence, treasury_rate, vc_funding_total, released_at
FROM state_economy
QUALIFY row_number() OVER (PARTITION BY state_code, year ORDER BY released_at DESC) = 1
"""
