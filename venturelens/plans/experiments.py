"""The whole modelling experiments, each recorded as one experiment run.

Presets name the feature groups and the budget: ``baseline``, ``no_econ``,
``only_team`` and ``only_lda`` tune trees with 40 trials and networks with up to
81 epochs, and cross-validate; ``quick_test`` tunes with 5 trials or 9 epochs and
skips cross-validation.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.learn import explain, mlp, network, trees
from venturelens.learn.experiments import ExperimentLog, append_run, log_split_metrics
from venturelens.operators import evaluation as ev
from venturelens.operators import features as fx
from venturelens.session import use_utc
from venturelens.sources.tables import store_dir

PRESETS = {
    "baseline": {"exclude": [], "trials": 40, "cv": True, "epochs": 81},
    "no_econ": {"exclude": ["econ_vc"], "trials": 40, "cv": True, "epochs": 81},
    "only_team": {"exclude": ["econ_vc", "temporal", "location", "lda_topics"],
                  "trials": 40, "cv": True, "epochs": 81},
    "only_lda": {"exclude": ["team_competency", "econ_vc", "temporal", "location"],
                 "trials": 40, "cv": True, "epochs": 81},
    "quick_test": {"exclude": [], "trials": 5, "cv": False, "epochs": 9},
}


def _features(columns: list[str], exclude: list[str]) -> list[str]:
    """Preset groups, then the period interactions, added before selection."""
    base = [c for c in columns if not c.endswith("_x_period") and c != "time_period"]
    chosen = fx.select_features_of(base, exclude)
    return chosen + [f"{f}_x_period" for f in fx.INTERACTION_FEATURES if f in columns]


def boosted_tree_experiment(spark: SparkSession, data_dir: str, preset: str = "baseline",
                            seed: int = 42) -> DataFrame:
    """Load, select features, add interactions, split by year, tune, refit
    with early stopping, cross-validate, evaluate, pick a threshold, compare
    periods, save and explain; returns the recorded run."""
    cfg = PRESETS[preset]
    use_utc(spark)
    log = ExperimentLog(f"boosted_trees_{preset}")
    df = fx.with_interactions(fx.read_features(spark, data_dir))
    feats = _features(df.columns, cfg["exclude"])
    rows = trees.model_rows(fx.year_splits(df, "tree"), feats).cache()
    split = {s: rows.where(F.col("split") == s) for s in ("train", "val", "test")}
    table, fitted = trees.tune_trees(spark, split["train"], split["val"], None, feats,
                                     cfg["trials"], seed)
    for k, v in asdict(fitted.params).items():
        log.parameter(k, v)
    log.parameter("preset", preset)
    log.parameter("best_round", fitted.best_round)
    log.parameter("n_features", len(feats))
    scored = trees.score_rows(spark, fitted.ensemble, rows, ["row_id", "label", "split"])
    scored = scored.withColumn("label", F.col("label").cast("int")).cache()
    log_split_metrics(log, scored)
    test = scored.where(F.col("split") == "test").select("row_id", "label", "score")
    bt = ev.best_threshold_of(test).first()
    if bt is not None:
        log.metric("test", "best_threshold", bt["threshold"])
        log.metric("test", "best_threshold_f1", bt["f1"])
    years = df.select("row_id", fx.YEAR)
    all_scored = trees.score_rows(spark, fitted.ensemble, trees.model_rows(df, feats, labelled=False),
                                  ["row_id", "label"]).withColumn(
        "label", F.col("label").cast("int")).join(years, "row_id")
    for r in ev.period_metrics_of(all_scored).collect():
        for m in ("rows", "accuracy", "precision", "recall", "f1", "auc"):
            log.metric(f"period_{r['period']}", m, r[m])
    if cfg["cv"]:
        pool = rows.where(F.col("split").isin("train", "val"))
        cv = trees.cross_validate_trees(spark, pool, fx.assign_folds(spark, data_dir, seed=seed), feats,
                                        fitted.params, seed)
        for r in cv.where(F.col("fold").isin("mean", "std")).collect():
            for m in ("auc", "accuracy", "precision", "recall", "f1"):
                log.metric(f"cv_{r['fold']}", m, r[m])
    root = store_dir(spark, data_dir)
    trees.save_trees(spark, f"{root}/models/experiment_trees", fitted,
                     {"history": fitted.history.to_dict("list")})
    attrs = explain.tree_attributions(spark, fitted.ensemble, feats,
                                      fx.seeded_sample(rows.where(F.col("split") == "test"),
                                                       1000, seed))
    for r in explain.importance_of(attrs, feats).where(F.col("rank") <= 10).collect():
        log.metric("explain", f"mean_abs_attribution:{r['feature']}", r["mean_abs_attribution"])
    for group, members in fx.feature_groups_of(df.columns).items():
        log.feature_group(group, members)
    log.note(f"preset {preset}: {cfg['trials']} trials, best val AUC "
             f"{float(table['val_auc'].max()):.4f}")
    return append_run(spark, f"{root}/experiments", log)


def neural_experiment(spark: SparkSession, data_dir: str, preset: str = "baseline",
                      seed: int = 42) -> DataFrame:
    """Load, split, scale, weight classes, tune, fit the tuned network,
    cross-validate it, permutation importance and evaluation by period; returns
    the recorded run."""
    cfg = PRESETS[preset]
    log = ExperimentLog(f"neural_{preset}")
    rows, feats, scaler = mlp.scaled_table(spark, data_dir)
    data = mlp.split_data(rows)
    weights = mlp.class_weight_map(rows.where(F.col("split") == "train"))
    tuned, params = mlp.tune_networks(spark, data, weights, cfg["epochs"], seed)

    def checked() -> list:
        pool = rows.where(F.col("split").isin("train", "val"))
        folds = fx.assign_folds(spark, data_dir, seed=seed)
        return mlp.cross_validate_networks(spark, pool, folds, params, seed).where(F.col("fold").isin("mean", "std")).collect()

    # The tuned network and those of the folds don't depend on each other.
    fit, *folds = trees.run_parallel([lambda: network.fit(data, params, weights, seed=seed)] + [checked] * cfg["cv"])
    for k, v in asdict(params).items():
        log.parameter(k, "-".join(map(str, v)) if k == "hidden" else v)
    log.parameter("best_epoch", fit.best_epoch)
    for k, v in weights.items():
        log.parameter(f"class_weight_{k}", v)
    scored = network.score(rows, fit.network, ["row_id", "split", "label"]).withColumn(
        "label", F.col("label").cast("int")).cache()
    log_split_metrics(log, scored)
    years = fx.read_features(spark, data_dir).select("row_id", fx.YEAR)
    for r in ev.period_metrics_of(scored.join(years, "row_id")).collect():
        for m in ("rows", "accuracy", "precision", "recall", "f1", "auc"):
            log.metric(f"period_{r['period']}", m, r[m])
    for r in folds[0] if folds else []:
        for m in ("auc", "accuracy", "precision", "recall", "f1", "best_epoch"):
            log.metric(f"cv_{r['fold']}", m, r[m])

    def net_scores(frame: DataFrame) -> DataFrame:
        keep = [c for c in frame.columns if c not in feats]
        return network.score(frame.withColumn("x", F.array(*feats)), fit.network, keep)

    plain = rows.where(F.col("split") == "val").select(
        "row_id", F.col("label").cast("int").alias("label"), *[F.col("x")[i].alias(f) for i, f in enumerate(feats)])
    drops = explain.permutation_drops(plain, feats, seed=seed, frame_scorer=net_scores)
    for r in drops.orderBy(F.col("mean_drop").desc()).limit(10).collect():
        log.metric("permutation", f"mean_drop:{r['feature']}", r["mean_drop"])
    root = store_dir(spark, data_dir)
    mlp.save_network(spark, f"{root}/models/experiment_mlp", fit, scaler, {"features": feats})
    log.note(f"preset {preset}: {len(tuned)} tuning trials, best val AUC {float(tuned['val_auc'].max()):.4f}")
    return append_run(spark, f"{root}/experiments", log)
