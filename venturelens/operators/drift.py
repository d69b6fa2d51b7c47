"""How far feature values have shifted since the training years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.operators import features
from venturelens.operators.ordered import running_counts
from venturelens.session import shared_dir, use_utc
from venturelens.sources.tables import read_table

BEFORE, LATER = "train", ["val", "test"]


def value_drift(rows: DataFrame, names: list[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance of each feature between train and the later splits.

    `rows` has a split column. Null and NaN are missing values: the distance
    leaves them out, and their shares are given beside it. A distance is null
    where a split has no value, a share where it has no row. Rows are counted by
    feature and value first, so what is sorted grows with the distinct values.
    """
    spark = rows.sparkSession
    shared_dir(spark)                           # names the checkpoint folder
    splits = [BEFORE, *LATER]
    values = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in names))
    counts = (rows.select("split", F.inline(values)).withColumn("value", F.nanvl("value", F.lit(None)))
              .groupBy("feature", "value").agg(*(F.count_if(F.col("split") == s).alias(s) for s in splits)).checkpoint())
    missing = counts.groupBy("feature").agg(*(
        F.try_divide(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(s))), F.lit(0)), F.sum(s)).alias(f"missing_{s}")
        for s in splits))
    shares = running_counts(counts.where("value is not null"), ["feature"], "value", splits, descending=False)
    share = {s: F.try_divide(f"cum_{s}", f"total_{s}") for s in splits}
    distance = shares.groupBy("feature").agg(*(F.max(F.abs(share[BEFORE] - share[s])).alias(f"ks_{s}") for s in LATER))
    listed = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("feature"))
    per_split = F.array(*(F.struct(F.lit(s).alias("split"), F.col(f"ks_{s}").alias("ks"),
                                   F.col(f"missing_{BEFORE}").alias("missing_train"),
                                   F.col(f"missing_{s}").alias("missing_split")) for s in LATER))
    return listed.join(missing, "feature", "left").join(distance, "feature", "left").select("feature", F.inline(per_split))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every landed feature, to explain why a model weakens on newer companies."""
    use_utc(spark)
    rows = read_table(spark, data_dir, "company_features")
    names = features.feature_groups_of(rows.columns)["all"]
    return value_drift(features.year_splits(rows, "network"), names)
