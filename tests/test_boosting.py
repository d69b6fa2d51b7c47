"""Boosting on histograms and the parameter search. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from venturelens.learn import boosting, trees


def _rows(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    dice = np.random.default_rng(seed)
    x = np.column_stack([dice.normal(size=n), dice.integers(0, 4, n), dice.uniform(size=n)])
    chance = 1 / (1 + np.exp(-(1.5 * x[:, 0] + (x[:, 1] == 2) * 2 - 1)))
    return x, (dice.uniform(size=n) < chance).astype(float)


@pytest.mark.parametrize("penalty_free", [True, False])
def test_first_split_is_the_best_of_all(penalty_free):
    """Every cut between two values is tried for the comparison."""
    x, label = _rows(30, seed=3)
    params = boosting.TreeParams(max_depth=1, min_child_weight=1, min_split_gain=0.0 if penalty_free else 0.3, pos_weight=2.0)
    cuts = boosting.cut_points(x)
    rows = boosting.Rows(boosting.to_bins(x, cuts), label, np.arange(30, dtype=np.uint64), np.zeros(30, bool), params)
    tree = boosting.boost(rows, params, 3, max_rounds=1)[0][0]
    pull, curve = np.where(label > 0, 2, 1) * (0.5 - label), np.where(label > 0, 2, 1) * 0.25
    score = lambda part: pull[part].sum() ** 2 / (curve[part].sum() + 1)
    every = np.ones(30, bool)
    gains = {(f, cut): (score(x[:, f] <= cut) + score(x[:, f] > cut) - score(every)) / 2 - params.min_split_gain
             for f in range(3) for cut in x[:, f] if min(curve[x[:, f] <= cut].sum(), curve[x[:, f] > cut].sum()) >= 1}
    assert tree.gain[0] == pytest.approx(max(gains.values()))
    left = x[:, tree.feature[0]] <= cuts[tree.feature[0], tree.bin[0]]
    assert tree.value[1:] == pytest.approx([-pull[side].sum() / (curve[side].sum() + 1) for side in (left, ~left)])


def test_blocks_of_rows_give_the_same_trees_as_one_task(spark, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    x, label = _rows(600)
    data = spark.createDataFrame([(i, y, row, i % 4 == 0) for i, (row, y) in enumerate(zip(x.tolist(), label.tolist()))],
                                 "row_id long, label double, x array<double>, held_out boolean").repartition(5)
    params = boosting.TreeParams(max_depth=3, subsample=0.8, colsample=0.7)
    one = boosting.fit(data, params, max_rounds=4, rows_at_once=600)
    monkeypatch.setattr(boosting, "draw_sample", lambda data, rows, seed, own=boosting.draw_sample: own(data, 600, seed))
    many = boosting.fit(data, params, max_rounds=4, rows_at_once=599)
    assert np.array_equal(one.ensemble.feature, many.ensemble.feature)
    assert np.allclose(one.ensemble.value, many.ensemble.value)
    for a, b in zip(one.history, many.history, strict=True):
        assert a == pytest.approx(b)


def test_only_the_lighter_child_is_added_up(monkeypatch):
    """The other child has what is left of their parent, to the last digit."""
    x, label = _rows(800)
    cuts, params = boosting.cut_points(x), boosting.TreeParams(max_depth=5, subsample=0.8, pos_weight=1.7)
    rows = boosting.Rows(boosting.to_bins(x, cuts), label, np.arange(800, dtype=np.uint64), np.arange(800) % 4 == 0, params)
    plain, choose, added, needed = boosting.Rows.sums, boosting.best_splits, [], []

    def counted(self, tree, open_, columns):
        added.append(len(open_))
        return plain(self, tree, open_, columns)

    def compared(sums, columns, params):
        tree, open_ = current
        needed.append(len(sums))
        assert np.array_equal(sums, plain(rows, tree, open_, columns))
        return choose(sums, columns, params)

    def splits(self, tree, open_, columns, own=boosting.Rows.splits):
        nonlocal current
        current = tree, open_
        return own(self, tree, open_, columns)

    current = None
    monkeypatch.setattr(boosting.Rows, "sums", counted)
    monkeypatch.setattr(boosting, "best_splits", compared)
    monkeypatch.setattr(boosting.Rows, "splits", splits)
    boosting.boost(rows, params, 3, max_rounds=3)
    assert max(needed) > 4 and sum(added) < 0.8 * sum(needed)


def test_rows_of_few_features_are_fitted_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_AT_ONCE", 100)
    monkeypatch.setattr(boosting, "VALUES_AT_ONCE", 3 * 400)
    fits = []
    monkeypatch.setattr(boosting, "SparkRows", lambda data, *rest, own=boosting.SparkRows: fits.append(data.count()) or own(data, *rest))
    x, label = _rows(401)
    data = spark.createDataFrame([(i, y, row) for i, (row, y) in enumerate(zip(x.tolist(), label.tolist()))],
                                 "row_id long, label double, x array<double>")
    for size in (400, 401):
        own = data.where(F.col("row_id") < size)
        trees.fit_trees(own.where("row_id % 4 > 0"), own.where("row_id % 4 = 0"), ["a", "b", "c"], max_rounds=2)
    assert fits == [401]


def test_each_level_over_blocks_takes_one_query(spark, monkeypatch):
    """A round of three levels runs three queries of two stages each."""
    monkeypatch.setattr(boosting, "draw_sample", lambda data, rows, seed, own=boosting.draw_sample: own(data, 400, seed))
    x, label = _rows(400)
    data = spark.createDataFrame([(i, y, row, i % 4 == 0) for i, (row, y) in enumerate(zip(x.tolist(), label.tolist()))],
                                 "row_id long, label double, x array<double>, held_out boolean")
    jobs = []
    for rounds in (2, 5):
        group = f"boosting-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert len(boosting.fit(data, boosting.TreeParams(), max_rounds=rounds, rows_at_once=399).history) == rounds
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    assert jobs[1] - jobs[0] <= 3 * 3 * 2


def test_tuning_brings_back_only_what_it_needs_of_a_fit(spark):
    x, label = _rows(400)
    data = spark.createDataFrame([(i, y, row, i % 4 == 0) for i, (row, y) in enumerate(zip(x.tolist(), label.tolist()))],
                                 "row_id long, label double, x array<double>, held_out boolean")
    sample, trials = boosting.draw_sample(data), [boosting.TreeParams(), boosting.TreeParams(max_depth=5)]
    fits = boosting.fit_side_by_side(spark, sample, trials, max_rounds=5)
    found = boosting.fit_side_by_side(spark, sample, trials, max_rounds=5, result=boosting.best_auc)
    assert found == [max(row["val_auc"] for row in fit.history) for fit in fits]


def test_quality_counts_ties_half():
    dice = np.random.default_rng(1)
    params = boosting.TreeParams()
    label = dice.integers(0, 2, 200)
    margin = dice.integers(-6, 7, 200) / 8
    rows = boosting.Rows(np.zeros((200, 1), np.uint8), label, np.zeros(200, np.uint64), np.ones(200, bool), params, margin)
    found = boosting.quality(rows.counts())
    good, bad = margin[label == 1][:, None], margin[label == 0]
    assert found["val"][1] == pytest.approx(((good > bad) + (good == bad) / 2).mean())
    assert found["val"][0] == pytest.approx(np.log1p(np.exp(np.where(label == 1, -margin, margin))).mean())
    assert found["train"] == (0.0, None)


def test_a_slow_strong_learner_beats_a_fast_weak_one(spark, sf001):
    """A learning rate that needs many rounds wins if it ends higher."""
    rows, feats = trees.tree_table(spark, sf001)
    data = trees._fit_data(rows.where("split = 'train'"), rows.where("split = 'val'"))
    slow, fast = boosting.TreeParams(max_depth=4, learning_rate=0.02), boosting.TreeParams(max_depth=12, learning_rate=0.3)
    fits = boosting.fit_side_by_side(spark, boosting.draw_sample(data), [slow, fast])
    best = [fit.history[fit.best_round - 1]["val_auc"] for fit in fits]
    assert best[0] > best[1]
    assert len(fits[0].history) >= boosting.PATIENCE


def _score(values: dict) -> float:
    """Best at a rate of 0.1, depth 4 and share 0.7."""
    return -np.log10(values["rate"] * 10) ** 2 - (values["depth"] - 4) ** 2 / 40 - (values["share"] - 0.7) ** 2


def test_cross_validation_uses_the_assigned_folds(spark, sf001, monkeypatch):
    from venturelens.operators import features
    seen = {}
    fit = trees.fit_trees

    def watched(train, val, *rest, **more):
        seen[val.first()["fold"]] = {r["row_id"] for r in val.select("row_id").collect()}
        return fit(train, val, *rest, **more)

    monkeypatch.setattr(trees, "fit_trees", watched)
    found = {r["fold"]: r for r in trees.cross_validate(spark, sf001).collect()}
    rows, _ = trees.tree_table(spark, sf001)
    usable = {r["row_id"] for r in rows.select("row_id").collect()}
    for fold in range(5):
        assigned = features.assign_folds(spark, sf001).where(F.col("fold") == fold)
        assert seen[fold] == {r["row_id"] for r in assigned.collect()} & usable
    aucs = [found[str(i)]["auc"] for i in range(5)]
    assert found["mean"]["auc"] == pytest.approx(np.mean(aucs)) and found["std"]["auc"] == pytest.approx(np.std(aucs, ddof=1))
