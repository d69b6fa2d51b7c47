"""The whole collection resumes by key: a run stopped after part of the
company stage finishes with the same rows as a run from scratch."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from venturelens.operators import enrich, search
from venturelens.plans import collection
from venturelens.sources.tables import read_table

TABLES = ["search_hits", "company_profiles", "funding_rounds", "founder_lists",
          "person_profiles"]


def _landed_copy(source: str, target: str) -> str:
    os.makedirs(target)
    for name in TABLES:
        src = os.path.join(source, f"{name}.parquet")
        if os.path.isdir(src):
            shutil.copytree(src, os.path.join(target, f"{name}.parquet"))
        else:
            shutil.copy(src, os.path.join(target, f"{name}.parquet"))
    return target


def test_restart_after_a_partial_company_stage_gives_the_same_rows(spark, sf0001, tmp_path):
    fresh = _landed_copy(sf0001, str(tmp_path / "fresh"))
    stopped = _landed_copy(sf0001, str(tmp_path / "stopped"))

    # The stopped run stored profiles for about half of the cohort only.
    ids = (search.cohort_snapshot(read_table(spark, stopped, "search_hits"))
           .where(F.col("company_id").isNotNull()).select("company_id").distinct())
    half = ids.where(F.abs(F.hash("company_id")) % 2 == 0)
    profiles = read_table(spark, stopped, "company_profiles")
    root = collection.run_root(spark, stopped)
    collection._resume(spark, f"{root}/company", half, "company_id",
                       lambda todo: enrich.enrich_companies(todo, profiles))

    resumed = collection.full_collection(spark, stopped)
    expected = collection.full_collection(spark, fresh)
    assert resumed.count() == expected.count() > 0
    assert resumed.exceptAll(expected).count() == 0
    assert expected.exceptAll(resumed).count() == 0


def test_a_new_run_sees_profiles_landed_since_the_last_one(spark, sf0001, tmp_path):
    landed = _landed_copy(sf0001, str(tmp_path / "landed"))
    before = collection.full_collection(spark, landed).where("name is not null").first()
    path = os.path.join(landed, "company_profiles.parquet")
    profiles = spark.read.parquet(path)
    newer = (profiles.where(F.col("company_id") == before["company_id"]).limit(1)
             .withColumns({"shard_seq": F.lit(10**6).cast("long"), "name": F.lit("Renamed")}))
    shutil.copytree(landed, str(tmp_path / "next"), ignore=shutil.ignore_patterns("company_profiles*"))
    profiles.unionByName(newer).write.parquet(str(tmp_path / "next" / "company_profiles.parquet"))
    os.rename(landed, str(tmp_path / "old"))
    os.rename(str(tmp_path / "next"), landed)
    after = collection.full_collection(spark, landed)
    assert after.where(F.col("company_id") == before["company_id"]).first()["name"] == "Renamed"
