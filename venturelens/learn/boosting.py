"""Second-order gradient boosting of a binary classifier on histograms.

Features are cut into bins once. Each tree level then needs only the sums of the
rows' gradients and curvatures by node, feature and bin, from which the best
splits follow (Newton steps with a leaf penalty). The sums come from `Rows`:
for up to ROWS_AT_ONCE rows one task holds them all and many fits run side by
side; beyond that `SparkRows` adds up blocks of rows, one Spark job for each
level, and only splits and metrics reach the Spark driver. Both give the same trees.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.learn.ensemble import Ensemble
from venturelens.operators.features import seeded_sample
from venturelens.session import shared_dir, ship_package

MAX_ROUNDS = 1000
PATIENCE = 50
MAX_BINS = 32
#: Added to a leaf's curvature, which draws the values of small leaves towards zero.
LEAF_PENALTY = 1.0
#: Rows that one fit takes in a single task. Cut points are taken from so many rows too.
ROWS_AT_ONCE = 100_000
#: Rows of few features are small, so a single task takes more of them, up to so many values.
VALUES_AT_ONCE = 4_000_000
#: Rounds after which the margins of a fit over blocks are written to the checkpoint folder.
#: Until then, tasks add the trees since the last time to the margins themselves.
CHECKPOINT_ROUNDS = 10
#: Gradients and curvatures are whole multiples of 1 / FINENESS. Sums up to 8 million are then exact in
#: any order, and of equally good splits the first feature's is taken.
FINENESS = float(1 << 30)


@dataclass
class TreeParams:
    """Boosting parameters; ranges follow the search space of the tuner."""

    max_depth: int = 3
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample: float = 1.0
    min_child_weight: int = 1
    min_split_gain: float = 0.0
    pos_weight: float = 1.0


@dataclass
class Tree:
    """Nodes in the order they were made; `feature` is -1 at leaves. Rows with a bin up to `bin` go left."""

    feature: list[int] = field(default_factory=list)
    bin: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    cover: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def leaf(self, gradient: float, curvature: float) -> int:
        for column, value in zip((self.feature, self.bin, self.left, self.right, self.value, self.cover, self.gain),
                                 (-1, 0, -1, -1, -gradient / (curvature + LEAF_PENALTY), curvature, 0.0)):
            column.append(value)
        return len(self.feature) - 1

    def split(self, node: int, best: np.ndarray) -> tuple[int, int]:
        feature, at, gain, left_g, left_h, all_g, all_h = best.tolist()
        self.feature[node], self.bin[node], self.gain[node] = int(feature), int(at), gain
        self.left[node] = self.leaf(left_g, left_h)
        self.right[node] = self.leaf(all_g - left_g, all_h - left_h)
        return self.left[node], self.right[node]


def cut_points(x: np.ndarray, bins: int = MAX_BINS) -> np.ndarray:
    """Up to bins - 1 cuts for each feature, halfway between values, filled up with infinity.

    Missing values (NaN) lie beyond all cuts and go right at every split."""
    out = np.full((x.shape[1], bins - 1), np.inf)
    for row, column in zip(out, x.T):
        column = column[~np.isnan(column)]
        values = np.unique(column)
        at = np.arange(max(len(values) - 1, 0))
        if len(values) > bins:
            shares = np.quantile(column, np.arange(1, bins) / bins, method="lower")
            at = np.unique(np.minimum(np.searchsorted(values, shares), len(values) - 2))
        row[:len(at)] = (values[at] + values[at + 1]) / 2
    return out


def to_bins(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(own, column) for own, column in zip(cuts, x.T)], axis=1).astype(np.uint8)


def best_splits(sums: np.ndarray, columns: np.ndarray, params: TreeParams) -> np.ndarray:
    """The best split of each node: feature, bin, gain, sums on the left and sums of all its rows.

    `sums` has the gradients and the curvatures of each node by feature and bin. A
    node without a split worth its cost has a gain of zero or less.
    """
    running = sums.cumsum(axis=3)
    whole = running[:, :, :1, -1:]
    left = running[..., :-1]
    right = whole - left
    score = lambda part: part[:, 0] ** 2 / (part[:, 1] + LEAF_PENALTY)
    gain = score(left)
    gain += score(right)
    gain -= score(whole)
    gain /= 2
    gain -= params.min_split_gain
    gain[np.minimum(left[:, 1], right[:, 1]) < max(params.min_child_weight, 1e-9)] = -np.inf
    gain = gain.reshape(len(sums), -1)
    best = gain.argmax(axis=1)
    feature, at = np.divmod(best, left.shape[3])
    rows = np.arange(len(sums))
    return np.column_stack([columns[feature], at, gain[rows, best], left[rows, :, feature, at], whole[:, :, 0, 0]])


def _draws(key: np.ndarray, turn: int) -> np.ndarray:
    """A uniform draw for each row and turn that depends on nothing else."""
    x = key + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    return (x >> np.uint64(11)) / float(1 << 53)


class Rows:
    """Binned rows with the margins of the trees so far."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, key: np.ndarray, held_out: np.ndarray, params: TreeParams,
                 margin: np.ndarray | None = None):
        self.label, self.key, self.held_out, self.params = label, key, held_out, params
        self.columns = np.ascontiguousarray(bins.T)
        self.margin = np.zeros(len(label)) if margin is None else margin
        self.every = np.arange(len(label))

    def start(self, turn: int) -> None:
        """Take the gradients of the round's sample of training rows."""
        used = ~self.held_out
        if self.params.subsample < 1:
            used &= _draws(self.key, turn) < self.params.subsample
        self.used = np.flatnonzero(used)
        chance = 1 / (1 + np.exp(-self.margin[self.used]))
        label = self.label[self.used]
        weight = np.where(label > 0, self.params.pos_weight, 1.0)
        self.pull = [np.rint(pull * FINENESS) / FINENESS
                     for pull in (weight * (chance - label), weight * chance * (1 - chance))]
        self.node = np.zeros(len(self.label), np.int64)

    def step(self, tree: Tree) -> None:
        """Move every row one level down."""
        feature, at, left, right = (np.array(column) for column in (tree.feature, tree.bin, tree.left, tree.right))
        leaf = feature < 0
        left[leaf] = right[leaf] = np.flatnonzero(leaf)
        own = np.where(leaf, 0, feature)[self.node] * len(self.node) + self.every
        self.node = np.where(self.columns.ravel()[own] <= at[self.node], left[self.node], right[self.node])

    def sums(self, tree: Tree, open_: list[int], columns: np.ndarray) -> np.ndarray:
        """Gradients and curvatures by open node, feature and bin."""
        slot = np.full(len(tree.feature), -1)
        slot[open_] = np.arange(len(open_))
        slot = slot[self.node[self.used]]
        inside = np.flatnonzero(slot >= 0)
        rows, first = self.used[inside], slot[inside] * MAX_BINS
        pulls = [pull[inside] for pull in self.pull]
        out = np.empty((len(open_), 2, len(columns), MAX_BINS))
        for i, column in enumerate(columns):
            at = first + self.columns[column][rows]
            for j, pull in enumerate(pulls):
                out[:, j, i] = np.bincount(at, pull, len(open_) * MAX_BINS).reshape(-1, MAX_BINS)
        return out

    def splits(self, tree: Tree, open_: list[int], columns: np.ndarray) -> np.ndarray:
        if len(tree.feature) > 1:
            self.step(tree)
            found = self.sums_of_children(tree, open_, columns)
        else:
            found = self.sums(tree, open_, columns)
        self.parents = open_, found
        return best_splits(found, columns, self.params)

    def sums_of_children(self, tree: Tree, open_: list[int], columns: np.ndarray) -> np.ndarray:
        """As `sums`. Of two children only the lighter one is added up; the other has the rest of their parent's sums."""
        parents, before = self.parents
        slot = {node: i for i, node in enumerate(open_)}
        pairs = [(i, *sorted((tree.left[node], tree.right[node]), key=tree.cover.__getitem__)) for i, node in enumerate(parents)
                 if tree.left[node] in slot and tree.right[node] in slot]
        heavy = {more for _, _, more in pairs}
        light = [node for node in open_ if node not in heavy]
        out = np.empty((len(open_), *before.shape[1:]))
        out[[slot[node] for node in light]] = self.sums(tree, light, columns)
        if pairs:
            parent, less, more = zip(*((i, slot[less], slot[more]) for i, less, more in pairs))
            out[list(more)] = before[list(parent)] - out[list(less)]
        return out

    def add(self, tree: Tree) -> None:
        """Add the tree to the margins; rows stand at its leaves or one level above."""
        self.step(tree)
        self.margin = self.margin + self.params.learning_rate * np.array(tree.value)[self.node]

    def finish(self, tree: Tree) -> dict[str, tuple]:
        self.add(tree)
        return quality(self.counts())

    def counts(self) -> np.ndarray:
        """(held out, score, positives, negatives, loss): rows and log loss by score, to three digits."""
        bits = self.margin.astype(np.float32).view(np.int32)
        score = np.where(bits < 0, bits ^ 0x7FFFFFFF, bits) >> 13
        both = score.astype(np.int64) * 2 + self.held_out
        least = both.min(initial=0)
        loss = np.logaddexp(0, np.where(self.label > 0, -self.margin, self.margin))
        parts = [np.bincount(both - least, weights) for weights in (self.label > 0, self.label <= 0, loss)]
        found = np.flatnonzero(parts[0] + parts[1])
        return np.column_stack([(found + least) % 2, (found + least) // 2, *(part[found] for part in parts)])


def quality(counts: np.ndarray) -> dict[str, tuple[float, float | None]]:
    """Mean log loss and ROC AUC of the training and the validation rows; no AUC with a single class."""
    out = {}
    for name, held_out in (("train", 0), ("val", 1)):
        part = counts[counts[:, 0] == held_out]
        part = part[np.argsort(part[:, 1], kind="stable")]
        first = np.flatnonzero(np.diff(part[:, 1], prepend=np.nan) != 0)
        positive, negative = (np.add.reduceat(part[:, i], first) if len(part) else part[:, i] for i in (2, 3))
        rows, pairs = positive.sum() + negative.sum(), positive.sum() * negative.sum()
        below = np.cumsum(negative) - negative / 2
        out[name] = (float(part[:, 4].sum() / max(rows, 1)), float(positive @ below / pairs) if pairs else None)
    return out


def stopping_round(aucs: list[float], patience: int) -> tuple[int, int | None]:
    """(best round, round at which fitting stops), counted from 1.

    Fitting stops at the first round that comes ``patience`` rounds after the
    best so far without a gain; None when the AUCs end before that. Ties go to
    the earliest round, and a missing AUC is no gain."""
    best, leader = 1, -1.0
    for i, auc in enumerate(aucs, 1):
        if auc is not None and auc > leader:
            best, leader = i, auc
        elif i - best >= patience:
            return best, i
    return best, None


def boost(rows, params: TreeParams, n_features: int, max_rounds: int = MAX_ROUNDS,
          patience: int = PATIENCE, seed: int = 42) -> tuple[list[Tree], list[dict], int]:
    """Trees of all rounds, their metrics, and the round with the best validation AUC.

    `rows` is a `Rows` or a `SparkRows`."""
    draws = np.random.default_rng(seed)
    trees, history = [], []
    for turn in range(1, max_rounds + 1):
        columns = np.sort(draws.permutation(n_features)[:max(1, round(params.colsample * n_features))])
        rows.start(turn + seed)
        tree, open_ = Tree(), [0]
        tree.leaf(0.0, 0.0)
        for depth in range(params.max_depth):
            found = rows.splits(tree, open_, columns)
            if not depth:       # the first sums give the root its value
                tree = Tree()
                tree.leaf(*found[0, 5:])
            made = [tree.split(node, best) for node, best in zip(open_, found) if best[2] > 0]
            open_ = [child for pair in made for child in pair if tree.cover[child] >= 2 * params.min_child_weight]
            if not open_:
                break
        metrics = rows.finish(tree)
        trees.append(tree)
        history.append({"round": turn, **{f"{split}_{name}": value for split, both in metrics.items()
                                          for name, value in zip(("logloss", "auc"), both)}})
        best, stop = stopping_round([row["val_auc"] for row in history], patience)
        if stop:
            break
    return trees, history, best


def to_ensemble(trees: list[Tree], cuts: np.ndarray, learning_rate: float) -> Ensemble:
    size = max(len(tree.feature) for tree in trees)
    pad = lambda name, empty: np.array([getattr(tree, name) + [empty] * (size - len(tree.feature)) for tree in trees])
    feature, at = pad("feature", -1), pad("bin", 0)
    return Ensemble(feature, np.where(feature >= 0, cuts[feature, at], 0.0), pad("left", -1), pad("right", -1), pad("value", 0.0),
                    pad("cover", 0.0), pad("gain", 0.0), np.full(len(trees), learning_rate), len(cuts))


# Fits over Spark tables. `data` has row_id, label, x and held_out.

@dataclass
class Sample:
    """Binned rows that fit one task."""

    bins: np.ndarray
    label: np.ndarray
    key: np.ndarray
    held_out: np.ndarray
    cuts: np.ndarray


@dataclass
class Fit:
    ensemble: Ensemble
    history: list[dict]
    best_round: int


def _columns(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    key, label, held_out = (batch[name].to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch)
                            else batch[name].to_numpy() for name in ("key", "label", "held_out"))
    x = batch["x"].combine_chunks() if isinstance(batch, pa.Table) else batch["x"]
    return x.flatten().to_numpy().reshape(len(batch), -1), label, key.view(np.uint64), held_out.astype(bool)


def _keyed(data: DataFrame) -> DataFrame:
    return data.select(F.xxhash64("row_id").alias("key"), F.col("label").cast("double").alias("label"), "held_out", "x")


def draw_sample(data: DataFrame, rows: int = ROWS_AT_ONCE, seed: int = 42) -> Sample:
    """Up to `rows` rows with the smallest seeded hashes of row_id, binned by their own cut points.

    One task takes them and bins them, so the Spark driver gets a byte for each value."""
    names = ["bins", "label", "key", "held_out", "cuts"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if len(batch)]
        if found:
            x, label, key, held_out = _columns(pa.Table.from_batches(found))
            cuts = cut_points(x[~held_out])
            yield _packed(names, to_bins(x, cuts), label.astype(float), key, held_out, cuts)

    ship_package(data.sparkSession)
    found = _keyed(seeded_sample(data, rows, seed)).mapInArrow(pack, ", ".join(f"{name} binary" for name in names)).collect()
    if not found:
        raise ValueError("no rows to fit")
    found = found[0]
    cuts = np.frombuffer(found["cuts"]).reshape(-1, MAX_BINS - 1)
    return Sample(np.frombuffer(found["bins"], np.uint8).reshape(-1, len(cuts)), np.frombuffer(found["label"]),
                  np.frombuffer(found["key"], np.uint64), np.frombuffer(found["held_out"], bool), cuts)


def _packed(names: list[str], *arrays: np.ndarray) -> pa.RecordBatch:
    """One row with the arrays' bytes."""
    return pa.RecordBatch.from_arrays([pa.array([array.tobytes()]) for array in arrays], names)


def fit_side_by_side(spark: SparkSession, sample: Sample, trials: list[TreeParams], max_rounds: int = MAX_ROUNDS,
                     patience: int = PATIENCE, seed: int = 42, result: Callable[[Fit], object] = lambda fit: fit) -> list:
    """One fit for each set of parameters on the same sample, each in a task of its own.

    `result` picks what is returned of a fit; whole fits of deep trees are large."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(sample)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for trial in batch.column(0).to_pylist():
                params = trials[trial]
                rows = Rows(own.bins, own.label, own.key, own.held_out, params)
                trees, history, best = boost(rows, params, own.bins.shape[1], max_rounds, patience, seed)
                done = result(Fit(to_ensemble(trees, own.cuts, params.learning_rate), history, best))
                yield pa.RecordBatch.from_arrays([pa.array([trial]), pa.array([pickle.dumps(done)])], ["id", "fit"])

    found = spark.range(0, len(trials), 1, len(trials)).mapInArrow(fit, "id long, fit binary").collect()
    shared.unpersist()
    return [pickle.loads(row["fit"]) for row in sorted(found, key=lambda row: row["id"])]


def best_auc(fit: Fit) -> float:
    """The best round's validation AUC; 0 with a single class."""
    return fit.history[fit.best_round - 1]["val_auc"] or 0.0


class SparkRows:
    """Blocks of binned rows in a table; each level's sums are added up in one Spark job.

    The job that measures a round also takes the first sums of the next one."""

    PARTS = ["columns", "label", "key", "held_out", "margin"]
    STATE = ", ".join(f"{name} binary" for name in PARTS)

    def __init__(self, data: DataFrame, cuts: np.ndarray, params: TreeParams):
        self.params, self.features, self.turn = params, len(cuts), 0
        #: Trees that the blocks' margins lack, and the first sums of the coming round.
        self.added, self.first = [], None
        spark = data.sparkSession
        ship_package(spark)
        shared_dir(spark)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _gathered(batches, ROWS_AT_ONCE):
                x, label, key, held_out = _columns(table)
                yield self._state(Rows(to_bins(x, cuts), label, key, held_out, params))

        spread = _keyed(data).repartition(spark.sparkContext.defaultParallelism, "key")
        self.blocks = spread.mapInArrow(pack, self.STATE).persist()

    @classmethod
    def _state(cls, rows: Rows) -> pa.RecordBatch:
        return _packed(cls.PARTS, rows.columns, rows.label.astype(float), rows.key, rows.held_out, rows.margin)

    def _each(self, batches: Iterator[pa.RecordBatch], added: list[Tree]) -> Iterator[Rows]:
        """The blocks' rows, with the added trees in their margins."""
        for batch in batches:
            for row in batch.to_pylist():
                label, key, held_out, margin = (np.frombuffer(row[name], kind) for name, kind in (
                    ("label", float), ("key", np.uint64), ("held_out", bool), ("margin", float)))
                columns = np.frombuffer(row["columns"], np.uint8).reshape(self.features, len(label))
                rows = Rows(columns.T, label, key, held_out, self.params, margin)
                for tree in added:
                    rows.node = np.zeros(len(label), np.int64)
                    for _ in range(self.params.max_depth - 1):
                        rows.step(tree)
                    rows.add(tree)
                yield rows

    def __getstate__(self) -> dict:
        return {"params": self.params, "features": self.features}

    def start(self, turn: int) -> None:
        self.turn, self.depth = turn, 0

    def splits(self, tree: Tree, open_: list[int], columns: np.ndarray) -> np.ndarray:
        turn, depth, params, added = self.turn, self.depth, self.params, self.added
        self.depth += 1
        if not depth:
            if self.first is None:
                self._measure(turn)
            return best_splits(self.first[:, :, columns], columns, params)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for rows in self._each(batches, added):
                rows.start(turn)
                for _ in range(depth):
                    rows.step(tree)
                sums = rows.sums(tree, open_, columns)
                total = sums if total is None else total + sums
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(open_))), pa.array([own.tobytes() for own in total])],
                                                 ["slot", "sums"])

        def choose(key: tuple, parts: pa.Table) -> pa.Table:
            sums = _sum(parts["sums"]).reshape(1, 2, len(columns), MAX_BINS)
            return pa.table({"slot": parts["slot"][:1], "best": [best_splits(sums, columns, params)[0]]})

        found = (self.blocks.mapInArrow(add_up, "slot long, sums binary").groupBy("slot")
                 .applyInArrow(choose, "slot long, best array<double>").collect())
        return np.array([row["best"] for row in sorted(found, key=lambda row: row["slot"])])

    def _measure(self, turn: int) -> dict[str, tuple]:
        """Metrics of the trees so far, and the first sums of round `turn`."""
        added, every = self.added, np.arange(self.features)

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            root = Tree()
            root.leaf(0.0, 0.0)
            for rows in self._each(batches, added):
                rows.start(turn)
                yield _packed(["counts", "sums"], rows.counts(), rows.sums(root, [0], every))

        def merge(parts: pa.Table) -> pa.Table:
            counts = np.concatenate([np.frombuffer(part).reshape(-1, 5) for part in parts["counts"].to_pylist()])
            return pa.table({"metrics": [pickle.dumps(quality(counts))], "sums": [_sum(parts["sums"]).tobytes()]})

        [found] = (self.blocks.mapInArrow(look, "counts binary, sums binary").groupBy()
                   .applyInArrow(merge, "metrics binary, sums binary").collect())
        self.first = np.frombuffer(found["sums"]).reshape(1, 2, self.features, MAX_BINS)
        return pickle.loads(found["metrics"])

    def finish(self, tree: Tree) -> dict[str, tuple]:
        self.added = [*self.added, tree]
        if len(self.added) >= CHECKPOINT_ROUNDS:
            added, before = self.added, self.blocks

            def renew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                return map(self._state, self._each(batches, added))

            self.blocks, self.added = before.mapInArrow(renew, self.STATE).checkpoint().persist(), []
            before.unpersist()
        return self._measure(self.turn + 1)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of at least `rows` rows, but for the last one."""
    waiting, size = [], 0
    for batch in batches:
        if len(batch):
            waiting.append(batch)
            size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _sum(parts: pa.ChunkedArray) -> np.ndarray:
    """The arrays' sum, in an order that does not depend on which came first."""
    return sum(np.frombuffer(part) for part in sorted(parts.to_pylist()))


def rows_in_a_task(n_features: int) -> int:
    """Rows with so many features that one fit takes in a single task."""
    return max(ROWS_AT_ONCE, VALUES_AT_ONCE // max(n_features, 1))


def fit(data: DataFrame, params: TreeParams, max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE, seed: int = 42,
        rows_at_once: int = ROWS_AT_ONCE) -> Fit:
    """Fit on the rows not held out, stopped by the AUC of the others."""
    sample = draw_sample(data, rows_at_once + 1, seed)
    if len(sample.label) <= rows_at_once:
        return fit_side_by_side(data.sparkSession, sample, [params], max_rounds, patience, seed)[0]
    rows = SparkRows(data, sample.cuts, params)
    trees, history, best = boost(rows, params, len(sample.cuts), max_rounds, patience, seed)
    rows.blocks.unpersist()
    return Fit(to_ensemble(trees, sample.cuts, params.learning_rate), history, best)
