"""Comparing two models' scores against all pairs of rows."""

from __future__ import annotations

import numpy as np
import pytest

from venturelens.learn import compare, trees

SCHEMA = "label int, trees double, network double"


def _by_pairs(label, scores):
    """AUC and bounds from the full table of positives against negatives."""
    tables = [(np.sign(s[label == 1][:, None] - s[label == 0][None, :]) + 1) / 2 for s in scores]
    wins = tables[0] if len(tables) == 1 else tables[0] - tables[1]
    error = np.sqrt(wins.mean(1).var(ddof=1) / len(wins) + wins.mean(0).var(ddof=1) / wins.shape[1])
    return wins.mean(), wins.mean() - 1.96 * error, wins.mean() + 1.96 * error


def test_bounds_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    label = (rng.random(300) < 0.3).astype(int)
    scores = [np.round(label * weight + rng.random(300), 1) for weight in (0.5, 0.3)]      # with many ties
    rows = [(int(y), float(a), float(b)) for y, a, b in zip(label, *scores)]
    found = {r["model"]: tuple(r)[1:] for r in compare.compare_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    for name, used in (("trees", scores[:1]), ("network", scores[1:]), ("difference", scores)):
        assert found[name][0] == 300
        assert found[name][1:] == pytest.approx(_by_pairs(label, used), abs=1e-12)


@pytest.mark.parametrize("rows, auc", [([], None), ([(1, 0.5, 0.2)], None), ([(1, 0.5, 0.2), (0, 0.1, 0.2)], 1.0)])
def test_too_few_rows_give_nulls(spark, rows, auc):
    found = compare.compare_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["model"] for r in found] == ["trees", "network", "difference"]
    assert tuple(found[0])[1:] == (len(rows), auc, None, None)
