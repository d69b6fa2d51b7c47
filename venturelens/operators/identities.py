"""Companies that the search returned under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from venturelens.operators.components import connected_components
from venturelens.session import ship_package, use_utc
from venturelens.sources.tables import read_table


def plain_name(name: str) -> str:
    """A name without case, white space and accents."""
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return "".join(c for c in letters if not c.isspace() and unicodedata.category(c)[0] != "M")


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def same_companies(hits: DataFrame) -> DataFrame:
    """(company_id, entity_id, n_ids): ids of one company share the least of its ids.

    Two ids belong together when they share both a name and a founder, or when a
    chain of such pairs connects them. Names are compared without case, white
    space and accents. Each name and founder links its ids to the least of them,
    so many ids that share one never meet as pairs.
    """
    ship_package(hits.sparkSession)
    hits = hits.where("company_id != ''")
    names = (hits.select("company_id", "name").where("name is not null").distinct()
             .select("company_id", _plain("name").alias("name")).where("name != ''").distinct())
    founders = (hits.select("company_id", F.explode("companyFoundingLinks.personID").alias("founder"))
                .where("founder != ''").distinct())
    known = names.join(founders, "company_id")
    shared = (known.groupBy("name", "founder").agg(F.min("company_id").alias("least"), F.max("company_id").alias("most"))
              .where("least != most").drop("most"))
    groups = connected_components(known.join(shared, ["name", "founder"]).select("company_id", "least"))
    ids = (hits.select("company_id").distinct().join(groups, F.col("company_id") == F.col("node"), "left")
           .select("company_id", F.coalesce("component", "company_id").alias("entity_id")))
    return ids.join(ids.groupBy("entity_id").agg(F.count("*").alias("n_ids")), "entity_id").select(
        "company_id", "entity_id", "n_ids")


def company_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the landed search hits with the company they stand for, so that none is counted twice."""
    use_utc(spark)
    return same_companies(read_table(spark, data_dir, "search_hits"))
