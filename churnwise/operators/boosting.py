"""Second-order boosted trees for a two-valued label, grown round by round.

Each round fits one tree to the gradient and Hessian of the weighted logistic loss. A leaf's
value is -G / (H + l2) times the learning rate; a split needs a gain and ``least_weight`` of
Hessian on both sides.

Rows are kept as blocks of small integers: every feature is cut once into at most 256 bins at
its quantiles. Executors hold the blocks with the margins so far, so a pass neither reads files
nor scores earlier trees again. For each level of a tree, Spark sums gradient and Hessian by
node, feature and bin, in at most ``TASKS`` tasks; the driver sees only these sums, whose size
does not depend on the number of rows. They are sums of whole numbers, so the order of tasks does not matter
and equal data and seed give equal trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnwise.session import scratch_dir

BINS = 256
#: Few enough for all cores to share the rows of a small table.
BLOCK_ROWS = 10_000
TASKS = 64
#: Gradients are rounded to this fraction.
UNIT = 2.0**-24

BLOCKS = "block int, n int, bins binary, label binary, weight binary, margin binary"
NODES = "model_version string, tree_id int, node_id int, feature_index int, threshold double, left_child int, right_child int, leaf_value double, cover double, gain double"


@dataclass(frozen=True)
class Boosting:
    """Parameters of a fit."""

    rounds: int = 400
    depth: int = 6
    rate: float = 0.1
    row_share: float = 0.9
    feature_share: float = 0.9
    least_weight: float = 2.0
    l2: float = 1.0
    seed: int = 42


@dataclass
class Tree:
    """One tree as lists by node; a leaf is its own child."""

    feature: list[int] = field(default_factory=list)
    split: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    cover: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add(self, gradient: float, hessian: float, p: Boosting) -> int:
        node = len(self.feature)
        new = (0, BINS, node, node, -p.rate * gradient / (hessian + p.l2), hessian, 0.0)
        for column, v in zip((self.feature, self.split, self.left, self.right, self.value, self.cover, self.gain), new):
            column.append(v)
        return node

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        feature, split, left, right = (np.array(c, np.int64) for c in (self.feature, self.split, self.left, self.right))
        at, flat, start = np.zeros(len(bins), np.int64), bins.ravel(), np.arange(len(bins)) * bins.shape[1]
        while True:
            new = np.where(flat[start + feature[at]] <= split[at], left[at], right[at])
            if (new == at).all():
                return at
            at = new

    def outputs(self, bins: np.ndarray) -> np.ndarray:
        return np.array(self.value)[self.leaf_of(bins)]


def feature_cuts(rows: DataFrame, names: list[str]) -> list[list[float]]:
    """Thresholds for each feature: halfway between neighbouring quantiles."""
    shares = [i / (BINS - 1) for i in range(BINS)]
    found = rows.agg(*[F.percentile_approx(n, shares, 20 * BINS).alias(n) for n in names]).first()
    values = [sorted(set(found[n] or [])) for n in names]
    return [[(a + b) / 2 for a, b in zip(v, v[1:])] for v in values]


def _pack(names: list[str], cuts: list[list[float]], label: str, key: str):
    def run(group: pa.Table) -> pa.Table:
        # In a fixed order, so that each row meets the same sampling whenever the fit runs.
        group = group.sort_by(key)
        columns = [np.searchsorted(c, group.column(n).to_numpy(), side="left") for n, c in zip(names, cuts)]
        return pa.table({
            "block": pa.array([group.column("block")[0].as_py()], pa.int32()), "n": pa.array([len(group)], pa.int32()),
            "bins": [np.stack(columns, 1).astype(np.uint8).tobytes()],
            "label": [group.column(label).to_numpy().astype(np.float64).tobytes()],
            "weight": [group.column("weight").to_numpy().astype(np.float64).tobytes()],
            "margin": [np.zeros(len(group)).tobytes()],
        })

    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            bins = np.frombuffer(row["bins"], np.uint8).reshape(row["n"], -1)
            yield (row, bins, *(np.frombuffer(row[c], np.float64) for c in ("label", "weight", "margin")))


def _advance(trees: list[Tree]):
    """Add the trees' outputs to the stored margins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, bins, _, _, margin in _unpacked(batches):
            new = {**row, "margin": (margin + sum(t.outputs(bins) for t in trees)).tobytes()}
            yield pa.RecordBatch.from_arrays([pa.array([new["block"]], pa.int32()), pa.array([new["n"]], pa.int32()), *(pa.array([new[c]], pa.binary()) for c in ("bins", "label", "weight", "margin"))], ["block", "n", "bins", "label", "weight", "margin"])

    return run


def gradient_sums(bins: np.ndarray, at: np.ndarray, nodes: int, label: np.ndarray, weight: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Gradient and Hessian in whole units by node (``at``), feature and bin."""
    chance = 1 / (1 + np.exp(-margin))
    places = [at * BINS + column for column in bins.T]
    # Whole numbers below 2^53 add up exactly, in any order.
    sums = [[np.bincount(place, v, nodes * BINS).reshape(nodes, BINS) for place in places] for v in (np.rint(weight * (chance - label) / UNIT), np.rint(weight * chance * (1 - chance) / UNIT))]
    return np.array(sums).transpose(0, 2, 1, 3).ravel()


class HeldBlocks:
    """Unpacked blocks that the executors hold, dealt evenly to their cores."""

    def __init__(self, blocks: DataFrame, count: int, unpack: Callable[[Row], object]):
        self.tasks = min(count, TASKS, blocks.sparkSession.sparkContext.defaultParallelism)
        self.now = blocks.rdd.map(lambda row: (row["block"], unpack(row))).partitionBy(self.tasks, int).values()
        self.now.persist(StorageLevel.MEMORY_AND_DISK)
        self.before: RDD | None = None

    def advance(self, step: Callable) -> None:
        """Replace each block by what ``step`` makes of it. The next pass does so; until then the old ones stay."""
        if self.before is not None:
            self.before.unpersist()
        self.before, self.now = self.now, self.now.map(step).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        for held in (self.before, self.now):
            if held is not None:
                held.unpersist()


def _unpacked_row(row: Row) -> tuple:
    """(block, bins, label, weight, stored margin, what later trees add)."""
    label, weight, margin = (np.frombuffer(row[c], np.float64) for c in ("label", "weight", "margin"))
    return row["block"], np.frombuffer(row["bins"], np.uint8).reshape(row["n"], -1), label, weight, margin, np.zeros(row["n"])


def _sums(tree: Tree, open_: list[int], number: int, p: Boosting):
    """Gradient and Hessian by open node, feature and bin: one array for each task."""

    def run(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = None
        slot = np.full(max(1, len(tree.feature)), -1)
        slot[open_] = np.arange(len(open_))
        for block, bins, label, weight, margin, added in blocks:
            at = slot[tree.leaf_of(bins)] if tree.feature else np.zeros(len(bins), np.int64)
            used = (np.random.default_rng([p.seed, number, block]).random(len(bins)) < p.row_share) & (at >= 0)
            sums = gradient_sums(bins[used], at[used], len(open_), label[used], weight[used], (margin + added)[used])
            total = sums if total is None else total + sums
        if total is not None:
            yield total.astype(np.int64)

    return run


def best_split(g: np.ndarray, h: np.ndarray, features: np.ndarray, p: Boosting) -> tuple | None:
    """(gain, feature, bin, left G, left H) of the best split, or none that gains."""
    left_g, left_h = np.cumsum(g, 1)[features, :-1], np.cumsum(h, 1)[features, :-1]
    all_g, all_h = g[0].sum(), h[0].sum()
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = (left_g**2 / (left_h + p.l2) + right_g**2 / (right_h + p.l2) - all_g**2 / (all_h + p.l2)) / 2
    gain[(left_h < p.least_weight) | (right_h < p.least_weight)] = -np.inf
    i, b = np.unravel_index(np.argmax(gain), gain.shape)
    return (float(gain[i, b]), int(features[i]), int(b), float(left_g[i, b]), float(left_h[i, b])) if gain[i, b] > 1e-6 else None


class Booster:
    """A fit that can be continued: ``grow`` adds trees and never repeats one."""

    def __init__(self, rows: DataFrame, names: list[str], label: str = "churn", key: str = "userId", params: Boosting = Boosting()):
        """``rows`` has the features (no nulls), ``label`` (0 or 1), ``weight`` and a unique ``key``."""
        self.spark, self.params, self.width = rows.sparkSession, params, len(names)
        self.cuts = feature_cuts(rows, names)
        self.trees: list[Tree] = []
        self.count = blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
        dealt = rows.select(key, label, "weight", *names).withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
        self._store(dealt.groupBy("block").applyInArrow(_pack(names, self.cuts, label, key), BLOCKS).repartition(min(TASKS, blocks), "block"))

    def _store(self, blocks: DataFrame) -> None:
        path = scratch_dir(self.spark, "boosting")
        blocks.write.parquet(path)
        self.blocks, self.stored = self.spark.read.schema(BLOCKS).parquet(path), len(self.trees)

    def grow(self, rounds: int) -> None:
        """Fit ``rounds`` more trees and store the rows' new margins."""
        held = HeldBlocks(self.blocks, self.count, _unpacked_row)
        for _ in range(rounds):
            tree = self._tree(held.now, len(self.trees))
            self.trees.append(tree)
            held.advance(lambda b, tree=tree: (*b[:5], b[5] + tree.outputs(b[1])))
        held.release()
        self._store(self.blocks.mapInArrow(_advance(self.trees[self.stored :]), BLOCKS))

    def _tree(self, blocks: RDD, number: int) -> Tree:
        p, tree, open_ = self.params, Tree(), [0]
        many = max(1, int(p.feature_share * self.width))
        features = np.sort(np.random.default_rng([p.seed, number]).choice(self.width, many, replace=False))
        for _ in range(p.depth):
            found = blocks.mapPartitions(_sums(tree, open_, number, p)).collect()
            total = sum(found, np.zeros(2 * len(open_) * self.width * BINS, np.int64))
            g, h = total.reshape(2, len(open_), self.width, BINS) * UNIT
            if not tree.feature:
                tree.add(float(g[0, 0].sum()), float(h[0, 0].sum()), p)
            new = []
            for i, node in enumerate(open_):
                best = best_split(g[i], h[i], features, p)
                if best:
                    tree.gain[node], tree.feature[node], tree.split[node], left_g, left_h = best
                    tree.left[node] = tree.add(left_g, left_h, p)
                    tree.right[node] = tree.add(float(g[i, 0].sum()) - left_g, float(h[i, 0].sum()) - left_h, p)
                    new += [tree.left[node], tree.right[node]]
            if not new:
                break
            open_ = new
        return tree

    def nodes(self, version: str) -> DataFrame:
        return node_table(self.spark, self.trees, self.cuts, version)


def node_table(spark: SparkSession, trees: list[Tree], cuts: list[list[float]], version: str) -> DataFrame:
    """The trees as a node table, leaves in log-odds."""
    rows = []
    for t, tree in enumerate(trees):
        for n, (f, s, left, right) in enumerate(zip(tree.feature, tree.split, tree.left, tree.right)):
            inner = (f, cuts[f][s], left, right, None) if left != n else (None, None, None, None, tree.value[n])
            rows.append((version, t, n, *inner, tree.cover[n], tree.gain[n] if left != n else None))
    return spark.createDataFrame(rows, NODES)
