"""Model invariants: TreeSHAP is exact and additive, saved models score the same, explanation rules hold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from venturelens.learn import ensemble, explain, trees
from venturelens.operators import features


@pytest.fixture(scope="module")
def small(spark, sf001):
    rows, feats = trees.tree_table(spark, sf001)
    return rows, feats


def brute_force_shap(e: ensemble.Ensemble, x: np.ndarray) -> np.ndarray:
    """Exact Shapley values of the path-dependent value function by
    enumerating feature subsets; for checking TreeSHAP on tiny trees."""
    from itertools import combinations
    from math import factorial

    used = sorted({int(f) for t in range(e.n_trees) for f in e.feature[t] if f >= 0})
    m = len(used)

    def value(row, subset):
        total = 0.0
        for t in range(e.n_trees):
            def expv(node):
                f = e.feature[t][node]
                if f < 0:
                    return e.value[t][node]
                lc, rc = e.left[t][node], e.right[t][node]
                if f in subset:
                    return expv(lc if row[f] <= e.threshold[t][node] else rc)
                c = e.cover[t]
                return (c[lc] * expv(lc) + c[rc] * expv(rc)) / c[node]
            total += e.weights[t] * expv(0)
        return total

    out = np.zeros((x.shape[0], e.n_features))
    for r in range(x.shape[0]):
        for j in used:
            others = [f for f in used if f != j]
            for size in range(len(others) + 1):
                for sub in combinations(others, size):
                    wgt = factorial(size) * factorial(m - size - 1) / factorial(m)
                    s = set(sub)
                    out[r, j] += wgt * (value(x[r], s | {j}) - value(x[r], s))
    return out


def test_shapley_values_match_all_feature_subsets(small):
    rows, feats = small
    split = {s: rows.where(F.col("split") == s) for s in ("train", "val")}
    ens = trees.fit_trees(split["train"], split["val"], feats, trees.TreeParams(max_depth=2), max_rounds=2).ensemble
    x = np.stack(split["val"].select("x").toPandas()["x"].to_numpy())
    phi = ens.shap_values(x[:20])
    assert np.abs(phi - brute_force_shap(ens, x[:20])).max() < 1e-9
    assert np.abs(ens.expected_value() + phi.sum(1) - ens.log_odds(x[:20])).max() < 1e-9


def test_saved_model_scores_the_same(spark, small, tmp_path):
    rows, feats = small
    split = {s: rows.where(F.col("split") == s) for s in ("train", "val", "test")}
    fitted = trees.fit_trees(split["train"], split["val"], feats, trees.TreeParams(max_depth=2),
                             max_rounds=12, patience=3)
    root = str(tmp_path / "model")
    trees.save_trees(spark, root, fitted)
    loaded, info = trees.load_trees(spark, root)
    x = np.stack(split["test"].select("x").toPandas()["x"].to_numpy())
    assert info["best_round"] == fitted.best_round
    assert np.array_equal(loaded.probability(x), fitted.ensemble.probability(x))
    with pytest.raises(FileNotFoundError):
        trees.load_trees(spark, str(tmp_path / "none"))


def test_permutation_plan_does_not_grow_with_each_feature(spark):
    """One window finds the values that all features take over."""
    rows = spark.range(40).select(F.col("id").alias("row_id"), (F.col("id") % 2).cast("int").alias("label"),
                                  *[(F.col("id") * i % 7).cast("double").alias(f"f{i}") for i in range(1, 7)])
    leads = [explain.permutation_drops(rows, [f"f{i}" for i in range(1, n + 1)], lambda cols: cols["f1"] + cols["f2"], repeats=2)
             ._jdf.queryExecution().analyzed().toString().count("lead(") for n in (2, 6)]
    assert leads[0] == leads[1] > 0


def test_permutation_drop_is_zero_for_ignored_features(spark, sf001):
    drops = {r.feature: r for r in explain.permutation_importance(spark, sf001, repeats=3).collect()}
    for name, r in drops.items():
        if name not in explain.STAND_IN_WEIGHTS:
            assert r.mean_drop == 0.0 and r.std_drop == 0.0
    assert drops["has_executive_experience"].mean_drop > 0


def test_background_attributions_are_exact_for_a_linear_scorer(spark, sf001):
    df = features.read_features(spark, sf001)
    feats = features.select_features_of(df.columns)
    val = features.usable_rows(df, feats).select("row_id", *feats)
    explained = features.seeded_sample(val, 20)
    background = features.seeded_sample(val, 10, seed=5)
    out = explain.background_attributions(explained, background, feats).toPandas()
    bg = background.toPandas()
    for name in feats:
        part = out[out["feature"] == name]
        w = explain.STAND_IN_WEIGHTS.get(name, 0.0)
        expected = w * (part["value"] - bg[name].mean())
        assert np.abs(part["attribution"].to_numpy() - expected.to_numpy()).max() < 1e-9


def test_background_attributions_add_up_for_a_nonlinear_scorer(spark, sf001):
    df = features.read_features(spark, sf001)
    feats = features.select_features_of(df.columns)
    val = features.usable_rows(df, feats).select("row_id", *feats)
    explained = features.seeded_sample(val, 15)
    background = features.seeded_sample(val, 8, seed=9)

    def interacting(cols):
        return (cols["founderCount"] * cols["topic_prob_3"]
                + F.greatest(cols["company_age"], F.lit(3.0)) * F.lit(0.1))

    def plain(frame):
        return (frame["founderCount"] * frame["topic_prob_3"]
                + np.maximum(frame["company_age"], 3.0) * 0.1)

    out = explain.background_attributions(explained, background, feats, interacting).toPandas()
    assert len(out) == 15 * len(feats)
    assert not out.duplicated(["row_id", "feature"]).any()
    ex = explained.toPandas().set_index("row_id")
    bg_mean = plain(background.toPandas()).mean()
    totals = out.groupby("row_id")["attribution"].sum()
    expected = plain(ex.loc[totals.index]) - bg_mean
    assert np.abs(totals.to_numpy() - expected.to_numpy()).max() < 1e-6
    untouched = out[~out["feature"].isin(["founderCount", "topic_prob_3", "company_age"])]
    assert (untouched["attribution"].abs() < 1e-12).all()


def test_forest_selection_keeps_features_at_or_above_the_threshold(spark, sf001):
    by_median = trees.select_by_forest(spark, sf001, trees=20, max_depth=4).toPandas()
    _, feats = trees.tree_table(spark, sf001)
    assert sorted(by_median["feature"]) == sorted(feats)
    assert by_median["importance"].sum() == pytest.approx(1.0)
    cut = np.median(by_median["importance"])
    assert (by_median["selected"] == (by_median["importance"] >= cut)).all()
    by_mean = trees.select_by_forest(spark, sf001, threshold="mean", trees=20,
                                     max_depth=4).toPandas()
    assert (by_mean["selected"] == (by_mean["importance"] >= by_mean["importance"].mean())).all()
    everything = trees.select_by_forest(spark, sf001, threshold=0.0, trees=20,
                                        max_depth=4).toPandas()
    assert everything["selected"].all()
