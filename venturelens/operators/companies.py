"""Company-level views over the landed collection: the rebuilt modelling table,
a data quality report, funding by year, founder networks and investor records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venturelens.operators import consolidate, enrich
from venturelens.operators.components import connected_components
from venturelens.session import use_utc
from venturelens.sources.csv_files import write_csv
from venturelens.sources.tables import read_table, store_dir, write_version

#: Table, its id column, and the table in which the id should be found too.
PARTNERS = (("search_hits", "company_id", "company_profiles"),
            ("company_profiles", "company_id", "search_hits"),
            ("funding_rounds", "company_id", "company_profiles"),
            ("founder_lists", "company_id", "company_profiles"),
            ("person_profiles", "person_id", "founder_links"))
TEAM = ["founderCount", "has_previous_startups_total", "has_board_experience",
        "has_executive_experience", "has_advising_experience", "has_business_education"]


def modelling_table(companies: DataFrame, numbers: DataFrame, team: DataFrame, states: DataFrame,
                    economy: DataFrame) -> DataFrame:
    """Consolidated companies with their team and the economy of their state in their founding year.

    ``numbers`` holds (company_id, row_id). Companies without a team row have
    zeros there; without a matching state or year, the economic figures are null.
    """
    figures = economy.select(
        F.col("state_code").cast("long").alias("state_code"), F.col("year").alias("founded_year"),
        "gdp_growth", "consumer_confidence", F.col("treasury_rate").alias("treasury_rate_10y"),
        "vc_funding_total")
    joined = (companies.join(numbers, "company_id").join(team, "company_id", "left")
              .join(states.select("region", F.col("state_code").cast("long").alias("state_code")), "region", "left")
              .join(figures, ["state_code", "founded_year"], "left"))
    return joined.select(
        "row_id", "company_id", "success", "founded_year", "headcount", "totalFunding", "round_count",
        "round_total", *[F.coalesce(name, F.lit(0).cast(team.schema[name].dataType)).alias(name) for name in TEAM],
        "state_code", "gdp_growth", "consumer_confidence", "treasury_rate_10y", "vc_funding_total")


def company_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table from the landed collection, and write it as CSV too."""
    use_utc(spark)
    profiles, rounds, founders, persons, states = (read_table(spark, data_dir, name) for name in (
        "company_profiles", "funding_rounds", "founder_lists", "person_profiles", "state_names"))
    # The landing place of a company's latest profile is a number of its own that reruns repeat.
    numbers = enrich.latest_per_key(profiles, "company_id", ["shard_seq", "pos"]).select(
        "company_id", (F.col("shard_seq").cast("long") * (1 << 32) + F.col("pos")).alias("row_id"))
    table = modelling_table(consolidate.consolidated(profiles, rounds, founders), numbers,
                            consolidate.team_features(founders, persons, profiles), states,
                            consolidate.latest_economy(spark, data_dir))
    root = store_dir(spark, data_dir)
    stored = spark.read.parquet(write_version(spark, f"{root}/features", table))
    write_csv(spark, f"{root}/features_csv", stored)
    return stored


def landed_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, records, repeated_rows, matched) for each id of each table in PARTNERS."""
    parts = []
    for name, key, partner in PARTNERS:
        rows = tables[name].groupBy(*tables[name].columns).agg(F.count("*").alias("_copies"))
        ids = rows.groupBy(F.col(key).alias("id")).agg(
            F.count("*").alias("records"), F.sum(F.col("_copies") - 1).alias("repeated_rows"))
        known = tables[partner].select(F.col(key).alias("id"), F.lit(True).alias("matched")).distinct()
        parts.append(ids.join(known, "id", "left").select(
            F.lit(name).alias("table_name"), "id", "records", "repeated_rows",
            F.coalesce("matched", F.lit(False)).alias("matched")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def collection_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, repeats, missing ids and ids without a partner in each landed table.

    Also writes an error report that lists those ids, and how many records each has.
    """
    use_utc(spark)
    tables = {name: read_table(spark, data_dir, name) for name, _, _ in PARTNERS}
    tables["founder_links"] = enrich.founder_links_of(tables["founder_lists"])
    root = store_dir(spark, data_dir)
    ids = spark.read.parquet(write_version(spark, f"{root}/landed_ids", landed_ids(tables)))
    missing = F.coalesce(F.col("id") == "", F.lit(True))
    write_csv(spark, f"{root}/collection_errors", ids.where(missing | ~F.col("matched")).select(
        "table_name", F.when(missing, "without id").otherwise("unmatched").alias("error"), "id", "records"))
    counts = ids.groupBy("table_name").agg(
        F.sum("records").alias("records"), F.sum("repeated_rows").alias("repeated_rows"),
        F.sum(F.when(missing, F.col("records"))).alias("without_id"),
        F.count_if(~missing).alias("entities"), F.count_if(~missing & ~F.col("matched")).alias("unmatched"))
    names = spark.createDataFrame([(name,) for name, _, _ in PARTNERS], "table_name string")
    report = names.join(counts, "table_name", "left").na.fill(0)
    return spark.read.parquet(write_version(spark, f"{root}/collection_quality", report))


def investor_records(rounds: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rounds, companies and the share of successful companies per investor.

    Rounds are first added up per investor and company, so each pair meets the
    company's label once. Null and empty names are no investors.
    """
    names = F.array_distinct(F.concat(
        F.coalesce("investors", F.array().cast("array<string>")), F.array("lead_investor")))
    joined = (rounds.select("round_id", "company_id", "lead_investor", "investors").distinct()
              .select("company_id", "lead_investor", F.explode(names).alias("investor"))
              .where("investor != ''"))
    pairs = joined.groupBy("investor", "company_id").agg(
        F.count("*").alias("rounds"), F.count_if(F.col("investor") == F.col("lead_investor")).alias("led"))
    labels = enrich.merge_latest(profiles, ["isAcquired", "isExited"]).select(
        "company_id", consolidate.success_label().alias("success"))
    return pairs.join(labels, "company_id", "left").groupBy("investor").agg(
        F.sum("rounds").alias("rounds"), F.sum("led").alias("led_rounds"), F.count("*").alias("companies"),
        F.count("success").alias("labelled"), F.count_if(F.col("success") == 1).alias("successes"),
        F.avg("success").alias("success_rate"))


def investor_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track record of every investor in the landed funding rounds."""
    use_utc(spark)
    return investor_records(read_table(spark, data_dir, "funding_rounds"),
                            read_table(spark, data_dir, "company_profiles"))


def yearly_funding(profiles: DataFrame, rounds: DataFrame) -> DataFrame:
    """One row per company and year from its founding to the last fetch, with its rounds to date.

    Rounds are added up per company and year before the running sums, which
    therefore see at most one row a year however many rounds a company has.
    """
    last = rounds.agg(F.year(F.max("fetched_at")).alias("last"))
    years = (enrich.merge_latest(profiles, ["founded"]).crossJoin(F.broadcast(last))
             .where(F.year("founded") <= F.col("last"))
             .select("company_id", F.explode(F.sequence(F.year("founded"), "last")).alias("year"),
                     F.lit(True).alias("listed")))
    announced = (rounds.where("announced is not null").select("round_id", "company_id", "announced", "amount")
                 .distinct().groupBy("company_id", F.year("announced").alias("year"))
                 .agg(F.count("*").alias("n"), F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("company_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    n = F.coalesce("n", F.lit(0)).cast("long")
    return years.join(announced, ["company_id", "year"], "full").select(
        "company_id", "year", "listed", n.alias("rounds_in_year"), F.sum(n).over(so_far).alias("rounds_to_date"),
        F.sum("amount").over(so_far).alias("amount_to_date"),
        (F.col("year") - F.max(F.when(n > 0, F.col("year"))).over(so_far)).alias("years_since_round"),
    ).where("listed").drop("listed")


def company_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's funding by year, as it was known at the time."""
    use_utc(spark)
    return yearly_funding(read_table(spark, data_dir, "company_profiles"),
                          read_table(spark, data_dir, "funding_rounds"))


def founder_groups(founder_lists: DataFrame) -> DataFrame:
    """Group companies that share founders, directly or through other companies.

    A group is named by its least company id. Companies without founders, or
    whose founders appear nowhere else, are groups of their own.
    """
    # Prefixes keep companies apart from people, and before them.
    links = enrich.founder_links_of(founder_lists).select(
        F.concat(F.lit("c"), "company_id").alias("company"), F.concat(F.lit("p"), "person_id").alias("person"))
    nodes = connected_components(links)
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node").startswith("c")).alias("n_companies"),
        F.count_if(F.col("node").startswith("p")).alias("n_persons"))
    companies = founder_lists.select("company_id", F.concat(F.lit("c"), "company_id").alias("node")).distinct()
    return companies.join(nodes, "node", "left").join(sizes, "component", "left").select(
        "company_id", F.coalesce(F.substr("component", F.lit(2)), "company_id").alias("group_id"),
        F.coalesce("n_companies", F.lit(1)).cast("long").alias("n_companies"),
        F.coalesce("n_persons", F.lit(0)).cast("long").alias("n_persons"))


def founder_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Founder networks of the landed companies, so that a split can keep each on one side."""
    use_utc(spark)
    return founder_groups(read_table(spark, data_dir, "founder_lists"))


# Reference SQL (DuckDB) stating what the jobs above return.

COMPANY_FEATURE_BUILD_SQL = f"""
SELECT CAST(l.shard_seq AS BIGINT) * 4294967296 + l.pos AS row_id, c.company_id, c.success, c.founded_year,
       c.headcount, c.totalFunding, c.round_count, c.round_total,
       {", ".join(f"coalesce(t.{name}, 0) AS {name}" for name in TEAM)},
       s.state_code, e.gdp_growth, e.consumer_confidence, e.treasury_rate AS treasury_rate_10y, e.vc_funding_total
FROM ({consolidate.CONSOLIDATE_COMPANIES_SQL}) c
JOIN ({enrich.LATEST_PROFILES_SQL}) l ON l.company_id = c.company_id
LEFT JOIN ({consolidate.FOUNDER_TEAM_FEATURES_SQL}) t ON t.company_id = c.company_id
LEFT JOIN state_names s ON s.region = c.region
LEFT JOIN ({consolidate.LATEST_ECONOMY_SQL}) e ON e.state_code = s.state_code AND e.year = c.founded_year
"""

COLLECTION_QUALITY_REPORT_SQL = f"WITH founder_links AS ({enrich.FOUNDER_LINKS_SQL})\n" + "UNION ALL\n".join(f"""
SELECT '{name}' AS table_name, count(*) AS records, (SELECT count(*) FROM {name}) - count(*) AS repeated_rows,
       count(*) FILTER (coalesce({key}, '') = '') AS without_id,
       count(DISTINCT {key}) FILTER ({key} <> '') AS entities,
       count(DISTINCT {key}) FILTER ({key} <> '' AND {key} NOT IN (
           SELECT {key} FROM {partner} WHERE {key} IS NOT NULL)) AS unmatched
FROM (SELECT DISTINCT * FROM {name})
""" for name, key, partner in PARTNERS)

INVESTOR_TRACK_RECORD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM funding_rounds),
n AS (SELECT DISTINCT round_id, company_id, lead_investor,
             unnest(list_append(coalesce(investors, []), lead_investor)) AS investor FROM r),
p AS (SELECT investor, company_id, count(*) AS k, count(*) FILTER (investor = lead_investor) AS led
      FROM n WHERE investor <> '' GROUP BY ALL)
SELECT investor, CAST(sum(k) AS BIGINT) AS rounds, CAST(sum(led) AS BIGINT) AS led_rounds, count(*) AS companies,
       count(success) AS labelled, count(*) FILTER (success = 1) AS successes, avg(success) AS success_rate
FROM p LEFT JOIN ({consolidate.CONSOLIDATE_COMPANIES_SQL}) c ON c.company_id = p.company_id GROUP BY investor
"""

COMPANY_YEAR_PANEL_SQL = f"""
WITH r AS (SELECT company_id, amount, year(announced AT TIME ZONE 'UTC') AS y
           FROM (SELECT DISTINCT * FROM funding_rounds) WHERE announced IS NOT NULL),
c AS (SELECT company_id, unnest(range(year(founded AT TIME ZONE 'UTC'),
             (SELECT year(max(fetched_at) AT TIME ZONE 'UTC') FROM funding_rounds) + 1)) AS year
      FROM ({enrich.LATEST_PROFILES_SQL}) WHERE founded IS NOT NULL)
SELECT c.company_id, c.year, count(*) FILTER (y = c.year) AS rounds_in_year, count(y) AS rounds_to_date,
       sum(amount) AS amount_to_date, c.year - max(y) AS years_since_round
FROM c LEFT JOIN r ON r.company_id = c.company_id AND y <= c.year GROUP BY c.company_id, c.year
"""
