"""Whether boosted trees or the neural network predict success better on the same companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.learn import mlp, network, trees
from venturelens.operators.evaluation import score_histogram
from venturelens.sources.tables import store_dir, write_version

MODELS = ["trees", "network"]
CONFIDENCE = 1.96


def _placements(scored: DataFrame, model: str) -> DataFrame:
    """For each row, the share of the other class that the model's score ranks rightly against it."""
    own = scored.select("label", F.col(model).alias("score"))
    below = F.col("total_neg") - F.col("cum_neg") + F.col("neg") / 2
    above = F.col("cum_pos") - F.col("pos") / 2
    return score_histogram(own).select(
        F.col("score").alias(model), F.try_divide(below, "total_neg").alias(f"{model}_positive"),
        F.try_divide(above, "total_pos").alias(f"{model}_negative"))


def compare_scores(scored: DataFrame) -> DataFrame:
    """AUC of both models and their difference, with 95% bounds by DeLong's method.

    `scored` has a label and one score column per model, without nulls. Each
    row's placement among the other class comes from running counts over the
    scores, so no pair of rows is ever formed. The AUC is the mean placement of
    the positives, and its variance adds up those of both classes' placements;
    paired placements give the variance of the difference. A value that too few
    rows leave undefined is null.
    """
    rows = scored
    for model in MODELS:
        rows = rows.join(_placements(scored, model), model)
    measures = {"trees": [], "network": [], "difference": []}
    for name in measures:
        for side, label in (("positive", 1), ("negative", 0)):
            place = (F.col(f"trees_{side}") - F.col(f"network_{side}") if name == "difference" else F.col(f"{name}_{side}"))
            measures[name].append(F.when(F.col("label") == label, place))
    found = rows.agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"),
        *(value.alias(f"{name}_{part}") for name, (positive, negative) in measures.items() for part, value in (
            ("auc", F.avg(positive)), ("spread_1", F.var_samp(positive)), ("spread_0", F.var_samp(negative)))))
    entries = []
    for name in measures:
        margin = CONFIDENCE * F.sqrt(F.try_divide(f"{name}_spread_1", "positives") + F.try_divide(f"{name}_spread_0", "negatives"))
        auc = F.col(f"{name}_auc")
        entries.append(F.struct(F.lit(name).alias("model"), "n_rows", auc.alias("auc"), (auc - margin).alias("auc_low"),
                                (auc + margin).alias("auc_high")))
    return found.select(F.inline(F.array(*entries)))


def compare_models(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit both models on the same training rows, save them, and compare them on the same test rows.

    The scores of all test rows are stored beside the models."""
    root = f"{store_dir(spark, data_dir)}/comparison"
    rows, features = trees.tree_table(spark, data_dir, scheme="network")
    part = {name: rows.where(F.col("split") == name) for name in ("train", "val", "test")}
    fitted = trees.fit_trees(part["train"], part["val"], features, seed=seed)
    trees.save_trees(spark, f"{root}/trees", fitted)

    scaled, features, scaler = mlp.scaled_table(spark, data_dir)
    weights = mlp.class_weight_map(scaled.where(F.col("split") == "train"))
    net = network.fit(mlp.split_data(scaled), network.NetParams(), weights, seed=seed)
    mlp.save_network(spark, f"{root}/network", net, scaler, {"features": features})

    scored = trees.score_rows(spark, fitted.ensemble, part["test"]).withColumnRenamed("score", "trees").join(
        network.score(scaled.where(F.col("split") == "test"), net.network, ["row_id"]).withColumnRenamed("score", "network"), "row_id")
    path = write_version(spark, f"{root}/scores", scored.withColumn("label", F.col("label").cast("int")))
    return compare_scores(spark.read.parquet(path))
