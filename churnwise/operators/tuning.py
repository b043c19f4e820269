"""Cross-validation of the churn model's parameters, with all models grown at once.

Every setting is fitted once for each fold that it leaves out, and once to all rows. Each of
these fits is a pair: a probe that also leaves out the held rows, whose AUC on them tells when
to stop, and the model itself, which keeps as many trees as the probe found best. One pass
over the rows serves the next level of all trees, so the number of Spark jobs does not grow
with settings and folds. Executors hold the rows and their margins between passes. Splits are chosen where the sums of a model meet; the driver sees
the chosen splits only.

Trees do not depend on the scale of a feature, so features are cut as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnwise.operators.boosting import BINS, UNIT, Boosting, HeldBlocks, Tree, best_split, feature_cuts, gradient_sums
from churnwise.operators.ranking import running_totals
from churnwise.operators.training import PATIENCE, SEED, pick_best_round, roc_auc
from churnwise.session import scratch_dir

FOLDS = 5
#: Rows of a block; each row carries a margin for every fit.
BLOCK_ROWS = 4_000
BLOCKS = pa.schema([("block", pa.int32()), ("n", pa.int32()), *((c, pa.binary()) for c in ("bins", "label", "fold", "held", "margin"))])
BLOCKS_DDL = "block int, n int, bins binary, label binary, fold binary, held binary, margin binary"


def with_folds(rows: DataFrame, key: str = "userId", label: str = "churn", seed: int = SEED) -> DataFrame:
    """Add ``fold`` (1 to 5) and ``held`` (about one row in five of every fold), both pseudo-random and even in each class."""
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key).cast("string"))).withColumn("_one", F.lit(1))
    at = F.col("_one_before")
    ranked = running_totals(hashed, [label], "_h", ["_one"], tie_break=[key])
    held = (F.floor(at / FOLDS) + at) % FOLDS == 0
    return ranked.withColumn("fold", (at % FOLDS + 1).cast("int")).withColumn("held", held).drop("_h", "_one", "_one_before")


@dataclass
class Fit:
    """One growing model: ``fold`` is left out (0: none), and by a probe the held rows too."""

    params: Boosting
    fold: int
    probe: bool
    weight: float
    trees: list[Tree] = field(default_factory=list)

    def learns(self, fold: np.ndarray, held: np.ndarray) -> np.ndarray:
        return (fold != self.fold) & ~(held & self.probe)


@dataclass
class _Block:
    row: dict | Row
    block: int
    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    held: np.ndarray
    margin: np.ndarray


def _block(row: dict | Row, keep_row: bool = False) -> _Block:
    n = row["n"]
    return _Block(
        row if keep_row else {}, row["block"], np.frombuffer(row["bins"], np.uint8).reshape(FOLDS + 1, n, -1), np.frombuffer(row["label"], np.int8),
        np.frombuffer(row["fold"], np.int8), np.frombuffer(row["held"], np.bool_), np.frombuffer(row["margin"], np.float64).reshape(-1, n),
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _block(row, keep_row=True)


def _with_trees(block: _Block, trees: dict[int, list[Tree]], folds: dict[int, int]) -> np.ndarray:
    """The block's margins with the outputs of each fit's ``trees`` added."""
    margin = block.margin.copy()
    for i, new in trees.items():
        for tree in new:
            margin[i] += tree.outputs(block.bins[folds[i]])
    return margin


def _pack(names: list[str], cuts: list[list[list[float]]], fits: int, label: str, key: str):
    """One row for a block of rows; each fold that may be left out has its own cuts."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by(key)
        values = [group.column(n).to_numpy() for n in names]
        bins = np.stack([np.stack([np.searchsorted(c, v, side="left") for c, v in zip(own, values)], 1) for own in cuts])
        columns = (bins.astype(np.uint8), *(group.column(c).to_numpy().astype(t) for c, t in ((label, np.int8), ("fold", np.int8), ("held", np.bool_))), np.zeros((fits, len(group))))
        return pa.Table.from_pylist([{"block": group.column("block")[0].as_py(), "n": len(group), **dict(zip(BLOCKS.names[2:], (c.tobytes() for c in columns)))}], BLOCKS)

    return run


class Race:
    """The fits of all settings and folds. ``rows`` has the features (no nulls), ``fold``, ``held``, a label (0 or 1) and a unique key."""

    def __init__(self, rows: DataFrame, names: list[str], settings: list[Boosting], label: str = "churn", key: str = "userId"):
        self.spark, self.names = rows.sparkSession, names
        by_fold = rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("positive")).collect()
        self.sizes = {r["fold"]: (r["n"], r["positive"]) for r in by_fold}
        self.cuts = [feature_cuts(rows.where(F.col("fold") != f), names) for f in range(FOLDS + 1)]
        # Models stand at even places, each followed by its probe.
        self.fits = [Fit(s, f, probe, self._weight(f)) for s in settings for f in range(FOLDS + 1) for probe in (False, True)]
        self.count = blocks = max(1, math.ceil(sum(n for n, _ in self.sizes.values()) / BLOCK_ROWS))
        dealt = rows.select(key, label, "fold", "held", *names).withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
        packed = dealt.groupBy("block").applyInArrow(_pack(names, self.cuts, len(self.fits), label, key), BLOCKS_DDL)
        self.start = self.blocks = self._stored(packed)

    def _weight(self, fold: int) -> float:
        """Weight of the positive class: negatives for each positive among the rows learned from."""
        learned = [s for f, s in self.sizes.items() if f != fold]
        positive = sum(p for _, p in learned)
        return (sum(n for n, _ in learned) - positive) / max(1, positive)

    def learnable(self, fold: int) -> bool:
        """Whether both classes occur among the rows outside a fold."""
        n, positive = (sum(s[i] for f, s in self.sizes.items() if f != fold) for i in (0, 1))
        return 0 < positive < n

    def _stored(self, blocks: DataFrame) -> DataFrame:
        path = scratch_dir(self.spark, "tuning")
        blocks.write.parquet(path)
        return self.spark.read.schema(BLOCKS_DDL).parquet(path)

    def run(self, patience: int = PATIENCE) -> None:
        """Grow every pair until ``patience`` rounds bring its probe no better AUC; the model keeps the best number of trees."""
        growing = [i for i in range(0, len(self.fits), 2) if self.learnable(self.fits[i].fold)]
        aucs: dict[int, list] = {i: [] for i in growing}
        done = 0
        while growing:
            before, rounds = self.blocks, min(patience, self.fits[0].params.rounds - done)
            self._grow([i + k for i in growing for k in (0, 1)], done, rounds)
            probes = [i + 1 for i in growing]
            for r in roc_auc(self._margins(before, probes, done, lambda fit, b: b.held & (b.fold != fit.fold)), "label", "margin", ["fit", "round"]).collect():
                aucs[r["fit"] - 1].append((r["round"], r["auc"]))
            done += rounds
            for i in list(growing):
                evaluated, best = pick_best_round(aucs[i], patience)
                # Without held rows of both classes no round can be told from another: the first one stays.
                best = best or 1
                if done - best >= patience or done >= self.fits[i].params.rounds or not evaluated:
                    self.fits[i].trees = self.fits[i].trees[:best]
                    growing.remove(i)

    def _grow(self, active: list[int], done: int, rounds: int) -> None:
        """``rounds`` more trees for each active fit, then the rows' new margins."""
        folds, held = {i: self.fits[i].fold for i in active}, HeldBlocks(self.blocks, self.count, _block)
        for number in range(done, done + rounds):
            trees = self._round(held, active, number)
            held.advance(lambda b, new={i: [t] for i, t in trees.items()}: replace(b, margin=_with_trees(b, new, folds)))
        held.release()
        grown = {i: self.fits[i].trees[done:] for i in active}

        def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in _blocks(batches):
                yield pa.RecordBatch.from_pylist([{**b.row, "margin": _with_trees(b, grown, folds).tobytes()}], BLOCKS)

        self.blocks = self._stored(self.blocks.mapInArrow(advance, BLOCKS_DDL))

    def _round(self, held: HeldBlocks, active: list[int], number: int) -> dict[int, Tree]:
        """One more tree for each active fit."""
        trees, open_ = {i: Tree() for i in active}, {i: [0] for i in active}
        for level in range(max(self.fits[i].params.depth for i in active)):
            level_open = {i: nodes for i, nodes in open_.items() if nodes and level < self.fits[i].params.depth}
            if not level_open:
                break
            sums = held.now.mapPartitions(self._sums(trees, level_open, number))
            found = sums.partitionBy(min(held.tasks, len(level_open)), int).mapPartitions(self._splits(level_open, number)).collect()
            open_ = {i: [] for i in active}
            # Nodes are numbered in one order in every run.
            for i, node, best, g, h in sorted(found, key=lambda r: r[:2]):
                tree = trees[i]
                if not tree.feature:
                    tree.add(g, h, self.fits[i].params)
                if best:
                    tree.gain[node], tree.feature[node], tree.split[node], left_g, left_h = best
                    tree.left[node] = tree.add(left_g, left_h, self.fits[i].params)
                    tree.right[node] = tree.add(g - left_g, h - left_h, self.fits[i].params)
                    open_[i] += [tree.left[node], tree.right[node]]
        for i, tree in trees.items():
            self.fits[i].trees.append(tree)
        return trees

    def _sums(self, trees: dict[int, Tree], open_: dict[int, list[int]], number: int):
        """Gradient and Hessian of each fit by open node, feature and bin: one array for each fit and task."""
        fits = {i: Fit(f.params, f.fold, f.probe, f.weight) for i, f in enumerate(self.fits) if i in open_}

        def run(blocks: Iterator[_Block]) -> Iterator[tuple[int, np.ndarray]]:
            total: dict[int, np.ndarray] = {}
            for b in blocks:
                for i, fit in fits.items():
                    drawn = np.random.default_rng([fit.params.seed, number, b.block]).random(len(b.label)) < fit.params.row_share
                    used = np.flatnonzero(drawn & fit.learns(b.fold, b.held))
                    bins, at = b.bins[fit.fold][used], np.zeros(len(used), np.int64)
                    if trees[i].feature:
                        slot = np.full(len(trees[i].feature), -1)
                        slot[open_[i]] = np.arange(len(open_[i]))
                        at = slot[trees[i].leaf_of(bins)]
                        used, bins, at = used[at >= 0], bins[at >= 0], at[at >= 0]
                    label = b.label[used]
                    sums = gradient_sums(bins, at, len(open_[i]), label, np.where(label == 1, fit.weight, 1.0), b.margin[i][used])
                    total[i] = total[i] + sums if i in total else sums
            for i, sums in total.items():
                yield i, sums.astype(np.int64)

        return run

    def _splits(self, open_: dict[int, list[int]], number: int):
        """(fit, node, best split or none, gradient, Hessian) of every open node, where all sums of its fit meet."""
        params, width = {i: self.fits[i].params for i in open_}, len(self.names)

        def run(sums: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple]:
            total: dict[int, np.ndarray] = {}
            for fit, part in sums:
                total[fit] = total[fit] + part if fit in total else part
            for fit, whole in total.items():
                p, nodes = params[fit], open_[fit]
                features = np.sort(np.random.default_rng([p.seed, number]).choice(width, max(1, int(p.feature_share * width)), replace=False))
                for node, g, h in zip(nodes, *(whole.reshape(2, len(nodes), width, BINS) * UNIT)):
                    yield fit, node, best_split(g, h, features, p), float(g[0].sum()), float(h[0].sum())

        return run

    def _margins(self, blocks: DataFrame, fits: list[int], since: int, wanted, last_only: bool = False) -> DataFrame:
        """(fit, round, fold, label, margin) of the ``wanted(fit, block)`` rows after every round later than ``since``."""
        chosen = {i: self.fits[i] for i in fits}
        schema = pa.schema([("fit", pa.int32()), ("round", pa.int32()), ("label", pa.int32()), ("margin", pa.float64())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in _blocks(batches):
                for i, fit in chosen.items():
                    rows = np.flatnonzero(wanted(fit, b))
                    bins, margin, label = b.bins[fit.fold][rows], b.margin[i][rows], b.label[rows].astype(np.int32)
                    for k, tree in enumerate(fit.trees[since:], since + 1):
                        margin = margin + tree.outputs(bins)
                        if not last_only or k == len(fit.trees):
                            same = lambda v: pa.array(np.full(len(rows), v, np.int32))
                            yield pa.RecordBatch.from_arrays([same(i), same(k), pa.array(label), pa.array(margin)], schema=schema)

        return blocks.mapInArrow(run, "fit int, round int, label int, margin double")

    def quality(self) -> list[tuple[Boosting, int, float | None]]:
        """(setting, fold, AUC on the fold) of every model that left out a fold."""
        models = [i for i in range(0, len(self.fits), 2) if self.fits[i].fold]
        found = roc_auc(self._margins(self.start, models, 0, lambda fit, b: b.fold == fit.fold, last_only=True), "label", "margin", ["fit"]).collect()
        aucs = {r["fit"]: r["auc"] for r in found}
        return [(self.fits[i].params, self.fits[i].fold, aucs.get(i)) for i in models]

    def model(self, setting: Boosting) -> list[Tree]:
        """The trees fitted to all rows; their cuts are ``cuts[0]``."""
        return next(f.trees for f in self.fits if f.params == setting and not f.fold and not f.probe)
