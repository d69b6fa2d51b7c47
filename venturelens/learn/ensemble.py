"""Fitted boosted trees as NumPy arrays, for scoring and TreeSHAP.

The arrays are model-sized (trees x nodes), never data-sized, and are shipped to
the executors inside ``mapInPandas`` closures. There they give scores and exact
path-dependent Shapley values (Lundberg, Erion and Lee, 2018), vectorised over
the rows of an Arrow batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession


@dataclass
class Ensemble:
    """Trees in node-id order; ``feature`` is -1 at leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    weights: np.ndarray
    n_features: int

    @property
    def n_trees(self) -> int:
        return int(self.weights.shape[0])

    def truncate(self, rounds: int) -> "Ensemble":
        k = max(1, min(rounds, self.n_trees))
        return Ensemble(self.feature[:k], self.threshold[:k], self.left[:k], self.right[:k],
                        self.value[:k], self.cover[:k], self.gain[:k], self.weights[:k],
                        self.n_features)

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """(rows, trees) value of the leaf each row reaches in each tree."""
        n = x.shape[0]
        out = np.empty((n, self.n_trees))
        rows = np.arange(n)
        for t in range(self.n_trees):
            node = np.zeros(n, dtype=np.int64)
            feat, thr = self.feature[t], self.threshold[t]
            left, right = self.left[t], self.right[t]
            while True:
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                go_left = x[rows, np.where(inner, f, 0)] <= thr[node]
                nxt = np.where(go_left, left[node], right[node])
                node = np.where(inner, nxt, node)
            out[:, t] = self.value[t][node]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Positive-class probability."""
        return 1.0 / (1.0 + np.exp(-self.log_odds(x)))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.leaf_values(x) @ self.weights

    def expected_value(self) -> float:
        """Cover-weighted mean output: the base value of the attributions."""
        total = 0.0
        for t in range(self.n_trees):
            leaf = self.feature[t] < 0
            cov = np.where(leaf, self.cover[t], 0.0)
            total += self.weights[t] * float((cov * self.value[t]).sum() / self.cover[t][0])
        return total

    def shap_values(self, x: np.ndarray) -> np.ndarray:
        """(rows, features) path-dependent TreeSHAP in log-odds; base value plus the row's sum equals its log-odds."""
        phi = np.zeros((x.shape[0], self.n_features))
        for t in range(self.n_trees):
            _tree_shap(self, t, x, phi, self.weights[t])
        return phi


def _tree_shap(e: Ensemble, t: int, x: np.ndarray, phi: np.ndarray, scale: float) -> None:
    """Algorithm 2 of the TreeSHAP paper, with the path's one-fractions and
    weights held as per-row arrays; the recursion itself is the same for
    every row, since both children of a node are always visited."""
    n = x.shape[0]
    feat, thr, left, right = e.feature[t], e.threshold[t], e.left[t], e.right[t]
    cover, value = e.cover[t], e.value[t]
    depth_cap = 64
    d = np.full(depth_cap, -1, dtype=np.int64)
    z = np.zeros(depth_cap)
    o = np.zeros((depth_cap, n))
    w = np.zeros((depth_cap, n))

    def extend(ds, zs, os_, ws, u, pz, po, pi):
        ds[u], zs[u], os_[u] = pi, pz, po
        ws[u] = 1.0 if u == 0 else 0.0
        for i in range(u - 1, -1, -1):
            ws[i + 1] += po * ws[i] * (i + 1) / (u + 1)
            ws[i] = pz * ws[i] * (u - i) / (u + 1)

    def unwind(ds, zs, os_, ws, u, k):
        one, zero = os_[k].copy(), zs[k]
        nxt = ws[u].copy()
        nz = one != 0
        safe_one = np.where(nz, one, 1.0)
        for i in range(u - 1, -1, -1):
            tmp = ws[i].copy()
            a = nxt * (u + 1) / ((i + 1) * safe_one)
            b = ws[i] * (u + 1) / (zero * (u - i))
            ws[i] = np.where(nz, a, b)
            nxt = np.where(nz, tmp - ws[i] * zero * (u - i) / (u + 1), nxt)
        for i in range(k, u):
            ds[i], zs[i], os_[i] = ds[i + 1], zs[i + 1], os_[i + 1]

    def unwound_sum(zs, os_, ws, u, k):
        one, zero = os_[k], zs[k]
        nxt = ws[u].copy()
        total = np.zeros(n)
        nz = one != 0
        safe_one = np.where(nz, one, 1.0)
        for i in range(u - 1, -1, -1):
            tmp = nxt * (u + 1) / ((i + 1) * safe_one)
            alt = (ws[i] / zero) / ((u - i) / (u + 1))
            total += np.where(nz, tmp, alt)
            nxt = np.where(nz, ws[i] - tmp * zero * ((u - i) / (u + 1)), nxt)
        return total

    def recurse(node, u, pd, pz_arr, po_arr, pw, pzf, pof, pfi):
        ds, zs = pd.copy(), pz_arr.copy()
        os_, ws = po_arr.copy(), pw.copy()
        extend(ds, zs, os_, ws, u, pzf, pof, pfi)
        f = feat[node]
        if f < 0:
            for i in range(1, u + 1):
                s = unwound_sum(zs, os_, ws, u, i)
                phi[:, ds[i]] += scale * s * (os_[i] - zs[i]) * value[node]
            return
        inc_z, inc_o = 1.0, np.ones(n)
        k = next((i for i in range(u + 1) if ds[i] == f), None)
        if k is not None:
            inc_z, inc_o = zs[k], os_[k].copy()
            unwind(ds, zs, os_, ws, u, k)
            u -= 1
        goes_left = (x[:, f] <= thr[node]).astype(float)
        lc, rc = left[node], right[node]
        recurse(lc, u + 1, ds, zs, os_, ws, cover[lc] / cover[node] * inc_z,
                inc_o * goes_left, f)
        recurse(rc, u + 1, ds, zs, os_, ws, cover[rc] / cover[node] * inc_z,
                inc_o * (1.0 - goes_left), f)

    with np.errstate(divide="ignore", invalid="ignore"):
        recurse(0, 0, d, z, o, w, 1.0, np.ones(n), -1)


NODE_COLUMNS = ("feature", "left", "right", "threshold", "value", "cover", "gain")


def write_ensemble(spark: SparkSession, path: str, ensemble: Ensemble) -> None:
    """Store the trees as a table with one row per node."""
    trees, nodes = ensemble.feature.shape
    table = pd.DataFrame({name: getattr(ensemble, name).reshape(-1) for name in NODE_COLUMNS})
    table["tree"], table["node"] = np.repeat(np.arange(trees), nodes), np.tile(np.arange(nodes), trees)
    table["weight"] = np.repeat(ensemble.weights, nodes)
    spark.createDataFrame(table[(table["cover"] > 0) | (table["node"] == 0)]).coalesce(1).write.parquet(path)


def read_ensemble(spark: SparkSession, path: str, n_features: int) -> Ensemble:
    table = spark.read.parquet(path).toPandas()
    shape = table["tree"].max() + 1, table["node"].max() + 1
    arrays = [np.full(shape, -1 if name in NODE_COLUMNS[:3] else 0.0).astype(np.int64 if name in NODE_COLUMNS[:3] else float)
              for name in NODE_COLUMNS]
    for name, array in zip(NODE_COLUMNS, arrays):
        array[table["tree"], table["node"]] = table[name]
    feature, left, right, threshold, value, cover, gain = arrays
    weights = table.groupby("tree")["weight"].first().to_numpy()
    return Ensemble(feature, threshold, left, right, value, cover, gain, weights, n_features)
