"""Explanations of scored rows: Shapley attributions and importances.

- Tree attributions run TreeSHAP on the executors over a seeded sample
  (or all usable rows), one Arrow batch at a time.
- Background attributions pair every explained row with every row of a
  bounded background sample (broadcast, 100 rows by default) and walk one
  seeded feature ordering per pair from the background row to the explained
  row (Strumbelj and Kononenko, 2014); each step's change in score goes to
  the feature switched at that step. The walk telescopes, so a row's
  attributions sum to f(row) - mean f(background) exactly.
- Permutation importance shuffles one feature at a time by a seeded cyclic
  shift within hash buckets and reports the AUC lost, per repeat.

Scorers here are column expressions over the feature columns, so they run
inside whole-stage codegen; the stand-in scorer is the linear score used by
the evaluation jobs, without rounding.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from venturelens.functions.columns import seeded_hash
from venturelens.learn.trees import model_rows, trees_for
from venturelens.operators import features as fx
from venturelens.operators.evaluation import roc_auc_of, score_bounds
from venturelens.operators.ordered import bucket_count
from venturelens.session import ship_package, use_utc

Scorer = Callable[[dict[str, Column]], Column]

# Weights of the stand-in linear scorer.
STAND_IN_WEIGHTS = {"founderCount": 0.08, "has_executive_experience": 0.25,
                    "topic_prob_3": 0.5}
N_EXPLAINED = 1000
N_BACKGROUND = 100
# Largest background that is broadcast and paired with every explained row.
MAX_BACKGROUND = 10000
TOP_DEPENDENCE = 10


def stand_in_scorer(cols: dict[str, Column]) -> Column:
    total = F.lit(0.0)
    for name, w in STAND_IN_WEIGHTS.items():
        total = total + F.lit(w) * cols[name]
    return total


def _sample(df: DataFrame, n: int | None, seed: int) -> DataFrame:
    return df if n is None else fx.seeded_sample(df, n, seed)


# Tree attributions.

def tree_attributions(spark: SparkSession, ens, features: list[str], rows: DataFrame
                      ) -> DataFrame:
    """(row_id, feature, value, attribution, base_value) in log-odds."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(ens)
    base = float(ens.expected_value())
    names = list(features)

    def run(batches):
        e = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy())
            phi = e.shap_values(x)
            n, d = phi.shape
            yield pd.DataFrame({
                "row_id": np.repeat(pdf["row_id"].to_numpy(), d),
                "feature": np.tile(np.array(names, dtype=object), n),
                "value": x.reshape(-1), "attribution": phi.reshape(-1),
                "base_value": np.full(n * d, base)})

    return rows.select("row_id", "x").mapInPandas(
        run, "row_id bigint, feature string, value double, attribution double, "
             "base_value double")


def tree_shapley_values(spark: SparkSession, data_dir: str, n: int | None = N_EXPLAINED,
                        seed: int = 42) -> DataFrame:
    """Attributions of the saved boosted-tree model for min(n, rows) usable
    rows drawn by the seeded sample; all usable rows when n is None."""
    ens, info = trees_for(spark, data_dir)
    use_utc(spark)
    rows = model_rows(fx.read_features(spark, data_dir), info["features"])
    return tree_attributions(spark, ens, info["features"], _sample(rows, n, seed))


def importance_of(attributions: DataFrame, features: list[str]) -> DataFrame:
    """Mean |attribution| per feature, ranked, ties by feature position."""
    spark = attributions.sparkSession
    pos = spark.createDataFrame(list(enumerate(features)), "position int, feature string")
    agg = attributions.groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    ranked = agg.join(F.broadcast(pos), "feature")
    w = Window.orderBy(F.col("mean_abs_attribution").desc(), "position")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature",
                         "mean_abs_attribution")


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, info = trees_for(spark, data_dir)
    return importance_of(tree_shapley_values(spark, data_dir), info["features"])


def attribution_dependence(spark: SparkSession, data_dir: str,
                           top: int = TOP_DEPENDENCE) -> DataFrame:
    _, info = trees_for(spark, data_dir)
    attrs = tree_shapley_values(spark, data_dir).cache()
    chosen = importance_of(attrs, info["features"]).where(F.col("rank") <= top)
    return attrs.join(F.broadcast(chosen.select("feature")), "feature", "left_semi").select(
        "feature", "row_id", "value", "attribution")


# Background attributions.

def background_attributions(explained: DataFrame, background: DataFrame,
                            features: list[str], scorer: Scorer = stand_in_scorer,
                            seed: int = 42) -> DataFrame:
    """Sampled-ordering Shapley values of ``scorer`` against a background.

    Both inputs carry row_id and the feature columns. The background must
    be a bounded sample: it is numbered and broadcast, and every explained
    row meets each background row once.
    """
    d = len(features)
    idx = {f: i for i, f in enumerate(features)}
    n_bg = background.count()
    if n_bg > MAX_BACKGROUND:
        raise ValueError(f"background of {n_bg} rows exceeds {MAX_BACKGROUND}; sample it first")
    # Feature values travel as one array per row: a flat column per feature,
    # background value and key would push a wide table past the field limit
    # of whole-stage code generation.
    bg = background.select(
        (F.row_number().over(Window.orderBy("row_id")) - 1).cast("int").alias("_bg"),
        F.array(*[F.col(f).cast("double") for f in features]).alias("_z"))
    ex = explained.select("row_id", F.array(*[F.col(f).cast("double") for f in features])
                          .alias("_x"))
    pairs = (ex.withColumn("_bg", F.explode(F.sequence(F.lit(0), F.lit(n_bg - 1))))
             .join(F.broadcast(bg), "_bg"))
    # One seeded ordering per pair: features sorted by a 64-bit hash of
    # (seed, row, background row, feature) whose low bits are replaced by the
    # feature's position, so keys are distinct, sort as plain longs, and the
    # sorted keys' low bits give the features in walk order.
    low = (1 << max(1, (d - 1).bit_length())) - 1
    keys = F.array(*[
        F.xxhash64(F.lit(seed), "row_id", "_bg", F.lit(j)).bitwiseAND(F.lit(~low))
        .bitwiseOR(F.lit(j)) for j in range(d)])
    pairs = pairs.select(
        "row_id", "_x", "_z",
        F.transform(F.sort_array(keys), lambda k: k.bitwiseAND(F.lit(low)).cast("int"))
        .alias("_order"))
    pairs = pairs.select("row_id", "_x", "_z", "_order", F.array(*[
        F.array_position("_order", F.lit(j)).cast("int") for j in range(d)]).alias("_rank"))

    # Step k of the walk (0..d) holds the explained row's values for the
    # features ranked k or earlier and the background row's for the rest; each
    # step is one row, scored once. The score at step k is credited to the
    # feature switched at step k and debited from the one switched next, so a
    # feature's sum over a row's pairs is its total change in score. The steps
    # of a row are made in one task, so the sums combine map-side.
    steps = pairs.select("row_id", "_x", "_z", "_order", "_rank",
                         F.explode(F.sequence(F.lit(0), F.lit(d))).alias("_k"))
    steps = steps.select("row_id", "_order", "_k", scorer({
        f: F.when(F.col("_rank")[idx[f]] <= F.col("_k"), F.col("_x")[idx[f]])
        .otherwise(F.col("_z")[idx[f]]) for f in features}).alias("_s"))
    credit = F.when(F.col("_k") > 0, F.array(F.struct(
        F.element_at("_order", F.col("_k")).alias("_f"), F.col("_s").alias("_v"))))
    debit = F.when(F.col("_k") < d, F.array(F.struct(
        F.element_at("_order", F.col("_k") + 1).alias("_f"), (-F.col("_s")).alias("_v"))))
    moves = steps.select("row_id", F.explode(F.concat(
        F.coalesce(credit, F.array().cast("array<struct<_f:int,_v:double>>")),
        F.coalesce(debit, F.array().cast("array<struct<_f:int,_v:double>>")))).alias("_m"))
    sums = (moves.groupBy("row_id", F.col("_m._f").alias("_f"))
            .agg(F.sum(F.col("_m._v")).alias("_a")))
    names = explained.sparkSession.createDataFrame(list(enumerate(features)),
                                                   "_f int, feature string")
    return (sums.join(F.broadcast(names), "_f").join(ex, "row_id")
            .select("row_id", "feature",
                    F.element_at("_x", F.col("_f") + 1).alias("value"),
                    (F.col("_a") / F.lit(float(n_bg))).alias("attribution")))


def background_shapley_values(spark: SparkSession, data_dir: str,
                              n_rows: int = N_EXPLAINED, n_background: int = N_BACKGROUND,
                              seed: int = 42) -> DataFrame:
    """Stand-in scorer attributions for sampled validation rows (tree scheme)
    against a sampled validation background."""
    use_utc(spark)
    df = fx.read_features(spark, data_dir)
    feats = fx.select_features_of(df.columns)
    val = fx.usable_rows(fx.year_splits(df, "tree").where(F.col("split") == "val"), feats)
    val = val.select("row_id", *feats)
    return background_attributions(fx.seeded_sample(val, n_rows, seed),
                                   fx.seeded_sample(val, n_background, seed), feats,
                                   stand_in_scorer, seed)


# Permutation importance.

def permutation_drops(rows: DataFrame, features: list[str], scorer: Scorer = stand_in_scorer,
                      repeats: int = 10, seed: int = 42,
                      frame_scorer: Callable[[DataFrame], DataFrame] | None = None
                      ) -> DataFrame:
    """Mean and population deviation of the AUC lost when one feature is
    shuffled, per feature. ``rows`` carries row_id, label and the features.

    The scorer is a column expression, or ``frame_scorer``, a function that
    adds a ``score`` column to a frame of feature columns (a fitted model).
    """
    n = rows.count()
    n_buckets = max(1, bucket_count(n, rows_per_bucket=1000, least=1, most=100000))
    def score(frame: DataFrame, cols: dict[str, Column], keep: list[str]) -> DataFrame:
        if frame_scorer is None:
            return frame.select(*keep, scorer(cols).alias("score"))
        return frame_scorer(frame.select(*keep, *[c.alias(f) for f, c in cols.items()]))

    base_cols = {f: F.col(f).cast("double") for f in features}
    base = score(rows, base_cols, ["label"]).select("label", "score")
    # Shuffling one feature leaves the score distribution close to the
    # unshuffled one, so the unshuffled quantiles cut every (feature,
    # repeat) group into even prefix-sum buckets.
    bounds = score_bounds(base, bucket_count(n))
    base_auc = roc_auc_of(base, bounds=bounds).first()["auc"]
    # A row's values travel as one array, so one window finds the row whose
    # values each feature takes over.
    rep = rows.select("row_id", "label", F.array(*base_cols.values()).alias("_x"),
                      F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_r"))
    h = seeded_hash(seed, F.concat_ws(":", F.col("_r").cast("string"),
                                      F.col("row_id").cast("string")))
    rep = rep.withColumn("_h", h).withColumn(
        "_b", F.floor(F.col("_h") * F.lit(n_buckets) / F.lit(4294967296.0)))
    w = Window.partitionBy("_r", "_b").orderBy("_h", "row_id")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rep = rep.withColumn("_next", F.coalesce(F.lead("_x").over(w), F.first("_x").over(w_all)))
    one = rep.withColumn("_f", F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))))
    cols = {f: F.when(F.col("_f") == i, F.col("_next")[i]).otherwise(F.col("_x")[i])
            for i, f in enumerate(features)}
    scored = score(one, cols, ["_f", "_r", "label"]).select("_f", "_r", "label", "score")
    aucs = roc_auc_of(scored, ["_f", "_r"], bounds=bounds).select(
        "_f", "_r", (F.lit(base_auc) - F.col("auc")).alias("drop"))
    names = rows.sparkSession.createDataFrame(list(enumerate(features)), "_f int, feature string")
    return (aucs.groupBy("_f").agg(F.avg("drop").alias("mean_drop"),
                                  F.stddev_pop("drop").alias("std_drop"))
            .join(F.broadcast(names), "_f")
            .select("feature", "mean_drop", "std_drop",
                    F.lit(repeats).cast("int").alias("repeats")))


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10,
                           seed: int = 42) -> DataFrame:
    """Stand-in scorer on the network scheme's validation split (2019-2020)."""
    use_utc(spark)
    df = fx.read_features(spark, data_dir)
    feats = fx.select_features_of(df.columns)
    val = fx.usable_rows(fx.year_splits(df, "network").where(F.col("split") == "val")
                         .where(F.col(fx.TARGET).isNotNull()), feats)
    rows = val.select("row_id", F.col(fx.TARGET).cast("int").alias("label"), *feats).cache()
    return permutation_drops(rows, feats, stand_in_scorer, repeats, seed)
