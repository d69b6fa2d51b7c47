"""Rules of fitting and scoring: which rows take part, when fitting stops, what tuning returns."""

from __future__ import annotations

from pyspark.sql import functions as F

from venturelens.learn import boosting, trees
from venturelens.operators import features


def test_fitting_stops_at_the_first_long_gap():
    aucs = [0.5] * 9 + [0.8] + [0.7] * 59 + [0.9] * 40       # round 10 leads for 59 rounds
    assert boosting.stopping_round(aucs, 50) == (10, 60)
    assert boosting.stopping_round(aucs[:40], 50) == (10, None)
    assert boosting.stopping_round([None, 0.5, 0.5], 50) == (2, None)


def test_history_ends_at_the_stopping_round(spark, sf001):
    rows, feats = trees.tree_table(spark, sf001)
    split = {s: rows.where(F.col("split") == s) for s in ("train", "val")}
    fit = trees.fit_trees(split["train"], split["val"], feats, trees.TreeParams(max_depth=2), patience=3)
    assert list(fit.history["round"]) == list(range(1, fit.best_round + 4))
    assert fit.ensemble.n_trees == fit.best_round == fit.history["val_auc"].argmax() + 1


def test_rows_without_a_label_are_scored(spark, sf001):
    df = features.read_features(spark, sf001)
    feats = features.select_features_of(df.columns)
    unlabelled = features.usable_rows(df, feats).where(F.col(features.TARGET).isNull())
    assert unlabelled.count() > 0
    scored = trees.model_rows(df, feats, labelled=False)
    assert scored.join(unlabelled, "row_id").count() == unlabelled.count()
    assert trees.model_rows(df, feats).where("label is null").count() == 0


def test_tuning_marks_one_best_trial_and_refits_it(spark, sf001):
    rows, feats = trees.tree_table(spark, sf001)
    split = {s: rows.where(F.col("split") == s) for s in ("train", "val", "test")}
    table, best = trees.tune_trees(spark, split["train"], split["val"], split["test"], feats, trials=4, patience=10)
    chosen = table[table["is_best"]]
    assert len(table) == 4 and len(chosen) == 1
    assert chosen["val_auc"].iloc[0] == table["val_auc"].max()
    assert chosen["test_auc"].iloc[0] > 0.5
    assert best.fitted_rounds >= 10
