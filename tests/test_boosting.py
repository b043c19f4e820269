import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import boosting
from churnwise.operators import training as TRN
from churnwise.operators import trees as TR
from churnwise.operators.boosting import Booster, Boosting
from churnwise.operators.features import FEATURE_NAMES
from churnwise.plans import training

WHOLE = Boosting(row_share=1.1, feature_share=1.0, depth=3)


def made(n, seed=0):
    """Made-up users whose label depends on two features."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, len(FEATURE_NAMES))), 1)
    y = (x[:, 0] + (x[:, 3] > 0.5) + rng.normal(size=n) > 1).astype(int)
    return x, y, np.where(y == 1, 2.5, 1.0)


def frame(spark, x, y, w):
    rows = [(f"u{i}", *map(float, r), int(c), float(v)) for i, (r, c, v) in enumerate(zip(x, y, w))]
    return spark.createDataFrame(rows, ["userId", *FEATURE_NAMES, "churn", "weight"]).withColumn("churn", F.col("churn").cast("int"))


def brute_split(x, g, h, l2, least):
    best = (1e-6, None, None)
    for f in range(x.shape[1]):
        for c in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= c
            gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[~left].sum(), h[~left].sum()
            gain = (gl**2 / (hl + l2) + gr**2 / (hr + l2) - (gl + gr) ** 2 / (hl + hr + l2)) / 2
            if min(hl, hr) >= least and gain > best[0] + 1e-6:
                best = (gain, f, left)
    return best


def brute_tree(x, g, h, p, depth):
    """Leaf values by row of the greedy second-order tree."""
    _, f, left = brute_split(x, g, h, p.l2, p.least_weight) if depth else (0, None, None)
    if f is None:
        return np.full(len(x), -p.rate * g.sum() / (h.sum() + p.l2))
    out = np.empty(len(x))
    for side in (left, ~left):
        out[side] = brute_tree(x[side], g[side], h[side], p, depth - 1)
    return out


def test_margins_match_a_direct_fit(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 70)
    x, y, w = made(300)
    rows = frame(spark, x, y, w)
    booster = Booster(rows, FEATURE_NAMES, params=WHOLE)
    booster.grow(2)
    first = list(booster.trees)
    booster.grow(2)
    assert booster.trees[:2] == first and all(a is b for a, b in zip(booster.trees, first))
    margin = np.zeros(len(x))
    for _ in range(4):
        chance = 1 / (1 + np.exp(-margin))
        margin += brute_tree(x, w * (chance - y), w * chance * (1 - chance), WHOLE, WHOLE.depth)
    model = TR.load_model(booster.nodes("m"), training.feature_table(spark, {n: (0.0, 1.0) for n in FEATURE_NAMES}, "m"), "m")
    got = {r.userId: r.m for r in rows.select("userId", TR.margin_column(model, TR.scaled_columns(model, rows)).alias("m")).collect()}
    assert [got[f"u{i}"] for i in range(len(x))] == pytest.approx(margin.tolist(), abs=1e-5)


def test_sampling_is_seeded_and_leaves_keep_their_weight(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    rows = frame(spark, *made(250, 3))
    fits = []
    for data, seed in ((rows, 42), (rows.repartition(5).orderBy("churn"), 42), (rows, 7)):
        booster = Booster(data, FEATURE_NAMES, params=Boosting(seed=seed))
        booster.grow(2)
        fits.append(booster.trees)
    assert fits[0] == fits[1] != fits[2]
    assert all(c >= 2 for t in fits[0] for c in t.cover[1:])


def test_boosting_ends_when_patience_is_spent(spark):
    data = frame(spark, *made(240, 5)).drop("weight")
    split = TRN.stratified_split(data)
    scaled, scaler = TRN.standardize(split)
    rows = TRN.with_weights(scaled, 2.0).where("split = 'train'")
    nodes, _, scan = training.boost(rows, split.where("split = 'test'"), scaler, Boosting(depth=2, rounds=30), patience=4)
    last, best = scan.agg(F.max("round")).first()[0], scan.where("is_best").first()["round"]
    assert last - best >= 4 or last == 30
    assert nodes.select("tree_id").distinct().count() < last + 4


def test_rows_without_any_split(spark):
    x, y, w = made(40)
    booster = Booster(frame(spark, np.zeros_like(x), y, w), FEATURE_NAMES)
    booster.grow(1)
    assert len(booster.trees[0].feature) == 1


def test_each_round_is_looked_at_once(spark, monkeypatch):
    looked, auc = [], TRN.roc_auc
    monkeypatch.setattr(TRN, "roc_auc", lambda rows, *a, **k: looked.extend(r[0] for r in rows.select("round").distinct().collect()) or auc(rows, *a, **k))
    data = frame(spark, *made(240, 5)).drop("weight")
    split = TRN.stratified_split(data)
    scaled, scaler = TRN.standardize(split)
    rows = TRN.with_weights(scaled, 2.0).where("split = 'train'")
    nodes, feats, scan = training.boost(rows, split.where("split = 'test'"), scaler, Boosting(depth=2, rounds=6), patience=2)
    assert sorted(looked) == list(range(1, nodes.select("tree_id").distinct().count() + 1))
    monkeypatch.undo()
    whole = training.early_stopping(TR.load_model(nodes, feats, training.TRAINED_VERSION), split.where("split = 'test'"), patience=2)
    assert scan.orderBy("round").collect() == whole.orderBy("round").collect()


def test_rows_of_a_small_table_are_shared_by_several_tasks(spark):
    rows = spark.range(25_000).select(F.col("id").alias("userId"), *[F.rand(i).alias(n) for i, n in enumerate(FEATURE_NAMES)], (F.col("id") % 2).cast("int").alias("churn"), F.lit(1.0).alias("weight"))
    assert Booster(rows, FEATURE_NAMES).blocks.count() >= 3
