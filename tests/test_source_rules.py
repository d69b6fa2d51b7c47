"""Sources and merges: text survives a round trip, names don't clash, only needed columns are read."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from venturelens.operators import consolidate, features
from venturelens.sources import csv_files


def test_text_survives_a_csv_round_trip(spark, tmp_path):
    # Made-up values with everything that CSV treats specially.
    rows = [(1, 'a"b,c'), (2, " pad "), (3, "two\nlines"), (4, None), (5, '"'), (6, "back\\slash")]
    df = spark.createDataFrame(rows, "id long, text string")
    back = csv_files.read_feature_csv(spark, csv_files.write_csv(spark, str(tmp_path), df), df.schema)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_a_constant_feature_has_no_deviation(spark):
    rows = spark.range(1000, numPartitions=3).select(F.lit(0.1).alias("c"), F.col("id").cast("double").alias("x"))
    scaler = {r["feature"]: r for r in features.fit_scaler(rows, ["c", "x"]).collect()}
    assert (scaler["c"]["mean"], scaler["c"]["scale"]) == (0.1, 1.0)
    assert scaler["x"]["scale"] > 280


def test_team_features_read_only_the_profile_names(spark, sf0001):
    plan = consolidate.founder_team_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"company_profiles\.parquet.*?ReadSchema: struct<(.*?)>", plan, re.S)
    assert schemas and all(set(c.split(":")[0] for c in s.split(",")) == {"company_id", "shard_seq", "pos", "name"}
                           for s in schemas)
