"""Boosted-tree classifiers of success: fits, tuning, period models and their jobs.

Fits stop early on the validation AUC and keep the best round's trees (see
``boosting``). Tuning draws its trials in waves: those of a wave run side by
side, each in a task of its own under the full stopping rule, and the next wave
is drawn near the good ones (see ``search``). Trials see up to
``boosting.ROWS_AT_ONCE`` rows; the best one is fitted again on all rows.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venturelens.functions.periods import PERIOD_MODEL_ROUTING, PERIOD_MODEL_TRAINING
from venturelens.learn import boosting, search
from venturelens.learn.boosting import MAX_ROUNDS, PATIENCE, TreeParams
from venturelens.learn.ensemble import Ensemble, read_ensemble, write_ensemble
from venturelens.operators.evaluation import (binary_metrics_of, roc_auc_of,
                                              threshold_counts, with_rates)
from venturelens.operators import features as fx
from venturelens.session import ship_package, use_utc
from venturelens.files import list_dir, path_exists
from venturelens.sources.tables import store_dir

PARALLEL_FITS = 8
#: Trials drawn and fitted at a time.
WAVE = 8


@dataclass
class FittedTrees:
    """The best round's trees, and the metrics of every fitted round."""

    ensemble: Ensemble
    features: list[str]
    best_round: int
    fitted_rounds: int
    params: TreeParams
    history: pd.DataFrame = field(default_factory=pd.DataFrame)


# Model rows.

def model_rows(df: DataFrame, features: list[str], label: str = fx.TARGET,
               labelled: bool = True) -> DataFrame:
    """Rows with every feature present, as an array and as an MLlib vector.
    Fitting and evaluation need the label too; scoring passes labelled=False."""
    rows = fx.usable_rows(df.where(F.col(label).isNotNull()) if labelled else df, features)
    keep = [c for c in ("row_id", "split", "founded_year", "period")
            if c in rows.columns and c not in features]
    out = rows.select(*keep, F.col(label).cast("double").alias("label"),
                      *[F.col(c).cast("double").alias(c) for c in features])
    out = VectorAssembler(inputCols=features, outputCol="features").transform(out)
    return out.select(*keep, "label", "features",
                      F.array(*[F.col(c) for c in features]).alias("x"))


def tree_table(spark: SparkSession, data_dir: str, feature_set: str = "all",
               scheme: str = "tree") -> tuple[DataFrame, list[str]]:
    """Year-split model rows of the modelling table, cached for repeated fits."""
    use_utc(spark)
    df = fx.read_features(spark, data_dir)
    feats = fx.select_features_of(df.columns, fx.ABLATIONS[feature_set])
    rows = model_rows(fx.year_splits(df, scheme), feats)
    return rows.cache(), feats


# Scoring.

def score_rows(spark: SparkSession, ens: Ensemble, rows: DataFrame,
               keep: list[str] | None = None) -> DataFrame:
    """Positive-class probability of every row, as a ``score`` column."""
    keep = [c for c in (keep or ["row_id", "label"]) if c in rows.columns]
    ship_package(spark)
    bc = spark.sparkContext.broadcast(ens)
    schema = T.StructType([rows.schema[c] for c in keep]
                          + [T.StructField("score", T.DoubleType())])

    def run(batches):
        e = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy())
            out = pdf[keep].copy()
            out["score"] = e.probability(x)
            yield out

    return rows.select(*keep, "x").mapInPandas(run, schema)


def _fit_data(train: DataFrame, val: DataFrame) -> DataFrame:
    """Training rows and, marked as held out, validation rows."""
    columns = ["row_id", "label", "x"]
    return (train.select(*columns).withColumn("held_out", F.lit(False))
            .unionByName(val.select(*columns).withColumn("held_out", F.lit(True))))


def fit_trees(train: DataFrame, val: DataFrame, features: list[str], params: TreeParams | None = None,
              max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE, seed: int = 42) -> FittedTrees:
    """Fit with early stopping on validation AUC; keep the best round."""
    params = params or TreeParams()
    fit = boosting.fit(_fit_data(train, val), params, max_rounds, patience, seed, boosting.rows_in_a_task(len(features)))
    return FittedTrees(fit.ensemble.truncate(fit.best_round), features, fit.best_round, len(fit.history), params,
                       pd.DataFrame(fit.history))


# Persistence: the node table and, beside it, the chosen round, features and parameters.

def save_trees(spark: SparkSession, root: str, fitted: FittedTrees,
               extra: dict | None = None) -> str:
    """Save under a new version folder; the info file marks it complete."""
    numbers = [int(n[1:]) for n, _ in list_dir(spark, root) if n[1:].isdigit()]
    path = f"{root.rstrip('/')}/v{max(numbers, default=0) + 1}"
    write_ensemble(spark, f"{path}/nodes", fitted.ensemble)
    info = {"best_round": fitted.best_round, "features": fitted.features,
            "params": asdict(fitted.params), **(extra or {})}
    spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.text(
        f"{path}/info")
    return path


def load_trees(spark: SparkSession, root: str) -> tuple[Ensemble, dict]:
    """The newest complete saved model; an error when none was saved."""
    done = [p for n, p in list_dir(spark, root) if n.startswith("v")
            and path_exists(spark, f"{p}/info/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no saved model under {root}")
    path = max(done, key=lambda p: int(p.rstrip("/").rsplit("v", 1)[1]))
    info = json.loads(spark.read.text(f"{path}/info").first()[0])
    return read_ensemble(spark, f"{path}/nodes", len(info["features"])), info


def _model_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{store_dir(spark, data_dir)}/models/{name}"


# Tuning.

SEARCH_SPACE = {
    "max_depth": search.Span(3, 12, "whole"), "learning_rate": search.Span(0.01, 0.3, "log"),
    "subsample": search.Span(0.5, 1.0), "colsample": search.Span(0.5, 1.0),
    "min_child_weight": search.Span(1, 10, "whole"), "min_split_gain": search.Span(0.0, 1.0),
    "pos_weight": search.Span(1.0, 10.0),
}


def run_parallel(tasks: list, parallelism: int = PARALLEL_FITS) -> list:
    """Run zero-argument callables from a thread pool, keeping their order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(inheritable_thread_target(t)) for t in tasks]
        return [f.result() for f in futures]


def tune_trees(spark: SparkSession, train: DataFrame, val: DataFrame, test: DataFrame | None,
               features: list[str], trials: int = 50, seed: int = 42, max_rounds: int = MAX_ROUNDS,
               patience: int = PATIENCE) -> tuple[pd.DataFrame, FittedTrees]:
    """One row per trial with its validation AUC, and the best trial's model.

    Every trial is fitted under the full stopping rule. The best one (ties to the
    lowest number) is fitted again on all rows, which gives the returned model
    and, with a test split, the test AUC."""
    sample = boosting.draw_sample(_fit_data(train, val), seed=seed)
    places, scores, drawn = np.empty((0, len(SEARCH_SPACE))), np.empty(0), []
    while len(drawn) < trials:
        wave = min(WAVE, trials - len(drawn))
        places = np.concatenate([places, search.draw(SEARCH_SPACE, places, scores, wave, seed)])
        new = [TreeParams(**values) for values in search.values(SEARCH_SPACE, places[len(drawn):])]
        drawn += new
        scores = np.append(scores, boosting.fit_side_by_side(spark, sample, new, max_rounds, patience, seed, boosting.best_auc))
    best_i = int(scores.argmax())
    table = pd.DataFrame([{"trial": i + 1, **asdict(p), "val_auc": scores[i], "is_best": i == best_i,
                           "test_auc": None} for i, p in enumerate(drawn)])
    best = fit_trees(train, val, features, drawn[best_i], max_rounds, patience, seed)
    if test is not None:
        scored = score_rows(spark, best.ensemble, test)
        auc = roc_auc_of(scored.select(F.col("label").cast("int").alias("label"), "score"))
        table.loc[best_i, "test_auc"] = auc.first()["auc"]
    return table, best


TRIALS_SCHEMA = ("trial int, max_depth int, learning_rate double, subsample double, "
                 "colsample double, min_child_weight int, min_split_gain double, "
                 "pos_weight double, val_auc double, is_best boolean, test_auc double")


def _trials_frame(spark: SparkSession, table: pd.DataFrame) -> DataFrame:
    t = table
    recs = [(int(r.trial), int(r.max_depth), float(r.learning_rate), float(r.subsample),
             float(r.colsample), int(r.min_child_weight), float(r.min_split_gain),
             float(r.pos_weight), None if pd.isna(r.val_auc) else float(r.val_auc),
             bool(r.is_best), None if r.test_auc is None or pd.isna(r.test_auc)
             else float(r.test_auc)) for r in t.itertuples()]
    return spark.createDataFrame(recs, TRIALS_SCHEMA)


def _split(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("split") == name)


def _test_metrics(spark: SparkSession, ens: Ensemble, test: DataFrame,
                  group: str | None = None) -> DataFrame:
    keep = ["row_id", "label"] + ([group] if group else [])
    scored = score_rows(spark, ens, test, keep).withColumn("label", F.col("label").cast("int"))
    g = [group] if group else []
    rates = binary_metrics_of(scored, g)
    auc = roc_auc_of(scored, g).select(*g, "auc")
    if g:
        return rates.join(auc, g)
    return rates.withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k").drop("_k")


# Jobs.

def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the tree scheme's train split with early stopping on the
    validation split, save the model, and score the test split."""
    rows, feats = tree_table(spark, data_dir)
    fitted = fit_trees(_split(rows, "train"), _split(rows, "val"), feats)
    root = _model_root(spark, data_dir, "trees")
    save_trees(spark, root, fitted, {"history": fitted.history.to_dict("list")})
    scored = score_rows(spark, fitted.ensemble, _split(rows, "test"))
    return scored.select("row_id", F.col("label").cast("int").alias("label"), "score",
                         (F.col("score") > 0.5).cast("int").alias("prediction"))


def trees_for(spark: SparkSession, data_dir: str) -> tuple[Ensemble, dict]:
    """The saved boosted-tree model of a data folder, fitted first when the
    folder has none yet."""
    root = _model_root(spark, data_dir, "trees")
    try:
        return load_trees(spark, root)
    except FileNotFoundError:
        train_boosted_trees(spark, data_dir)
        return load_trees(spark, root)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved boosted-tree model (fitting one first when this
    folder has none yet) and score every usable row."""
    ens, info = trees_for(spark, data_dir)
    use_utc(spark)
    rows = model_rows(fx.read_features(spark, data_dir), info["features"], labelled=False)
    scored = score_rows(spark, ens, rows)
    return scored.select("row_id", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def tune_boosted_trees(spark: SparkSession, data_dir: str, trials: int = 50,
                       seed: int = 42) -> DataFrame:
    rows, feats = tree_table(spark, data_dir)
    table, _ = tune_trees(spark, _split(rows, "train"), _split(rows, "val"),
                          _split(rows, "test"), feats, trials, seed)
    out = _trials_frame(spark, table)
    path = f"{store_dir(spark, data_dir)}/tuning/{uuid.uuid4().hex}"
    out.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def fold_metrics(scored: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """Metrics of each fold's scored rows, with their mean and sample deviation over the folds.

    `extra` has more figures by fold, which are averaged alike."""
    per = with_rates(threshold_counts(scored, ["fold"])).join(roc_auc_of(scored, ["fold"]).select("fold", "auc"), "fold")
    per = per.select("fold", F.col("rows").alias("n_rows"), "auc", "accuracy", "precision", "recall", "f1")
    per = (per if extra is None else per.join(extra, "fold")).cache()
    metrics = per.columns[2:]
    mean, std = (per.agg(F.lit(name).alias("fold"), F.sum("n_rows").alias("n_rows"), *[over(m).alias(m) for m in metrics])
                 for name, over in (("mean", F.avg), ("std", F.stddev_samp)))
    return per.unionByName(mean).unionByName(std)


def cross_validate_trees(spark: SparkSession, rows: DataFrame, folds: DataFrame, features: list[str],
                         params: TreeParams | None = None, seed: int = 42) -> DataFrame:
    """One fit for each fold of (row_id, fold), stopped early on the held-out fold and scored on it."""
    data = rows.join(folds.select("row_id", "fold"), "row_id").cache()
    numbers = sorted(r["fold"] for r in data.select("fold").distinct().collect())

    def task(i: int):
        return lambda: fit_trees(data.where(F.col("fold") != i), data.where(F.col("fold") == i), features, params, seed=seed)

    scored = None
    for i, fit in zip(numbers, run_parallel([task(i) for i in numbers])):
        part = score_rows(spark, fit.ensemble, data.where(F.col("fold") == i)).withColumn("fold", F.lit(str(i)))
        scored = part if scored is None else scored.unionByName(part)
    return fold_metrics(scored.withColumn("label", F.col("label").cast("int")))


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Cross-validate over the folds that `assign_folds` gives the training and validation rows."""
    rows, feats = tree_table(spark, data_dir)
    pool = rows.where(F.col("split").isin("train", "val"))
    return cross_validate_trees(spark, pool, fx.assign_folds(spark, data_dir, k, seed), feats, seed=seed)


def train_period_models(spark: SparkSession, data_dir: str, trials: int = 30,
                        seed: int = 42) -> DataFrame:
    """Per founding period: a seeded 80/10/10 split, tuning, test metrics,
    and the model saved with the period map."""
    use_utc(spark)
    df = fx.read_features(spark, data_dir)
    feats = fx.select_features_of(df.columns)
    period = None
    for name, ys in PERIOD_MODEL_TRAINING.items():
        cond = F.col(fx.YEAR).isin(ys)
        period = F.when(cond, F.lit(name)) if period is None else period.when(cond, F.lit(name))
    base = fx.random_split(df.withColumn("period", period).where(F.col("period").isNotNull()),
                           seed)
    rows = model_rows(base, feats).cache()

    def evaluate(name: str):
        def run() -> tuple:
            part = rows.where(F.col("period") == name)
            _, best = tune_trees(spark, _split(part, "train"), _split(part, "val"), None, feats, trials, seed)
            save_trees(spark, _model_root(spark, data_dir, f"period_{name}"), best,
                       {"period": name, "training_years": PERIOD_MODEL_TRAINING, "routing_years": PERIOD_MODEL_ROUTING})
            m = _test_metrics(spark, best.ensemble, _split(part, "test")).first()
            return (name, _split(part, "train").count(), int(m["rows"]), m["auc"], m["accuracy"], m["precision"],
                    m["recall"], m["f1"])
        return run

    out = run_parallel([evaluate(name) for name in PERIOD_MODEL_TRAINING])
    return spark.createDataFrame(out, "period string, n_train bigint, n_test bigint, "
                                      "auc double, accuracy double, precision double, "
                                      "recall double, f1 double")


def route_period(year_col: str = fx.YEAR) -> F.Column:
    """early / mid / recent by the routing years; any other year, NULL
    included, goes to recent. Period codes 0, 1, 2 are accepted too."""
    y = F.col(year_col)
    expr = None
    for name, ys in PERIOD_MODEL_ROUTING.items():
        cond = y.isin(ys)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("recent"))


PERIOD_CODES = {0: "early", 1: "mid", 2: "recent"}


def period_name(value) -> str:
    """Accept a period name or its code."""
    if isinstance(value, (int, np.integer)):
        return PERIOD_CODES[int(value)]
    return str(value)


def score_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each usable row with its routed period's model only."""
    models = {}
    for name in PERIOD_MODEL_ROUTING:
        try:
            models[name] = load_trees(spark, _model_root(spark, data_dir, f"period_{name}"))
        except FileNotFoundError:
            train_period_models(spark, data_dir)
            models[name] = load_trees(spark, _model_root(spark, data_dir, f"period_{name}"))
    feats = models["recent"][1]["features"]
    use_utc(spark)
    df = fx.read_features(spark, data_dir).withColumn("period", route_period())
    rows = model_rows(df, feats, labelled=False)
    ship_package(spark)
    bc = spark.sparkContext.broadcast({k: v[0] for k, v in models.items()})

    def run(batches):
        ens = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy())
            score = np.empty(len(pdf))
            for name, e in ens.items():
                mask = (pdf["period"] == name).to_numpy()
                if mask.any():
                    score[mask] = e.probability(x[mask])
            yield pd.DataFrame({"row_id": pdf["row_id"], "period": pdf["period"],
                                "score": score})

    return rows.select("row_id", "period", "x").mapInPandas(
        run, "row_id bigint, period string, score double")


def feature_ablation(spark: SparkSession, data_dir: str, trials: int = 30,
                     seed: int = 42) -> DataFrame:
    """Test metrics of the tuned model of each feature set; the sets are tuned side by side."""
    use_utc(spark)
    df = fx.read_features(spark, data_dir)

    def evaluate(name: str):
        def run() -> tuple:
            feats = fx.select_features_of(df.columns, fx.ABLATIONS[name])
            rows = model_rows(fx.year_splits(df, "tree"), feats).cache()
            _, best = tune_trees(spark, _split(rows, "train"), _split(rows, "val"), None, feats,
                                 trials, seed)
            m = _test_metrics(spark, best.ensemble, _split(rows, "test")).first()
            rows.unpersist()
            return (name, len(feats), m["auc"], m["accuracy"], m["precision"], m["recall"], m["f1"])
        return run

    out = run_parallel([evaluate(name) for name in fx.ABLATIONS])
    return spark.createDataFrame(out, "feature_set string, n_features int, auc double, "
                                      "accuracy double, precision double, recall double, "
                                      "f1 double")


def trees_history(spark: SparkSession, data_dir: str) -> tuple[pd.DataFrame, int]:
    """Per-round train and validation loss and AUC of the saved model."""
    _, info = trees_for(spark, data_dir)
    return pd.DataFrame(info["history"]), int(info["best_round"])


def gain_table(ens: Ensemble, features: list[str]) -> list[tuple]:
    """(feature, n_splits, mean gain) for every model feature."""
    out = []
    for j, name in enumerate(features):
        mask = ens.feature == j
        n = int(mask.sum())
        out.append((name, n, float(ens.gain[mask].mean()) if n else 0.0))
    return out


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    ens, info = trees_for(spark, data_dir)
    return spark.createDataFrame(gain_table(ens, info["features"]),
                                 "feature string, n_splits bigint, gain_importance double")


def top_features(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    ens, info = trees_for(spark, data_dir)
    table = gain_table(ens, info["features"])
    order = sorted(range(len(table)), key=lambda i: (-table[i][2], i))[:n]
    return spark.createDataFrame([(r + 1, table[i][0], table[i][2]) for r, i in enumerate(order)],
                                 "rank int, feature string, gain_importance double")


def select_by_forest(spark: SparkSession, data_dir: str, threshold: str | float = "median",
                     trees: int = 100, max_depth: int = 10, seed: int = 42) -> DataFrame:
    """Random-forest importances on the train split and the features at or
    above the median, mean or a given importance."""
    rows, feats = tree_table(spark, data_dir)
    # Deep trees: caching each row's node id saves walking every tree from
    # its root at each level; the cached ids are checkpointed periodically.
    model = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed,
                                   cacheNodeIds=True, featuresCol="features",
                                   labelCol="label").fit(_split(rows, "train"))
    imp = model.featureImportances.toArray()
    if threshold == "median":
        cut = float(np.median(imp))
    elif threshold == "mean":
        cut = float(np.mean(imp))
    else:
        cut = float(threshold)
    return spark.createDataFrame([(f, float(v), bool(v >= cut)) for f, v in zip(feats, imp)],
                                 "feature string, importance double, selected boolean")

