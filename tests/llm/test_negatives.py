import numpy as np
import pytest

from churnwise.llm import negatives
from churnwise.llm.negatives import hard_negatives

KIND = "vec_id long, label int, vector array<int>, leaf string, score int"


def brute(rows, anchors):
    out = []
    usable = {i: (label, v) for i, label, v in rows if i is not None and label is not None and v is not None and None not in v}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    best = lambda a, ids: sorted(((-score(a, i), i) for i in ids))
    for a in anchors:
        if a not in usable:
            continue
        own = [i for i in usable if usable[i][0] == usable[a][0] and i != a]
        others = best(a, [i for i in usable if usable[i][0] != usable[a][0]])
        for p, positive in best(a, own)[:5]:
            fit = [(-s, i) for s, i in others if 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, positive, r + 1, i, -p, s) for r, (s, i) in enumerate(fit[:10])]
    return sorted(out)


def mined(spark, rows, anchors):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], KIND).repartition(3)
    asked = spark.createDataFrame([(a,) for a in anchors], "vec_id long")
    return sorted(tuple(r) for r in hard_negatives(frame, asked).collect())


@pytest.fixture
def small_leaves(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 20)
    monkeypatch.setattr(negatives, "FANOUT", 4)
    monkeypatch.setattr(negatives, "BLOCK", 16)
    monkeypatch.setattr(negatives, "QUESTIONS", 5)
    monkeypatch.setattr(negatives, "PART", 30)


def test_matches_a_direct_search(spark, small_leaves):
    rng = np.random.default_rng(6)
    centres = rng.integers(-200, 200, (6, 8))
    rows = [(i, int(rng.integers(0, 4)), (centres[rng.integers(0, 6)] + rng.integers(-60, 60, 8)).tolist()) for i in range(500)]
    rows += [(i, i % 3, [90, 80, 70, 60, 50, 40, 30, 20]) for i in range(600, 760)]
    rows += [(900, None, [1] * 8), (901, 1, None), (902, 1, [1, None] * 4), (None, 1, [1] * 8), (903, 2, [0] * 8), (904, 2, [250, 250]), (905, 1, []), (906, 77, [9] * 8)]
    anchors = [*range(0, 500, 25), 600, 700, 900, 901, 903, 904, 905, 906, 5000]
    assert mined(spark, rows, anchors) == brute(rows, anchors)


def test_ranges_rule_leaves_out(small_leaves):
    rng = np.random.default_rng(2)
    points = np.concatenate([c + rng.normal(size=(200, 3)) for c in ([900.0, 0, 0], [0, 900.0, 0], [0, 0, 900.0])])
    tree = negatives.Tree(rng.permutation(points))
    leaf = tree.home(points)
    for n, path in enumerate(tree.leaves):
        for node, child in path:
            d = negatives._distances(points[leaf == n], tree.centres[node])
            if len(d):
                low, high = tree.ranges.get((node, child), (np.inf, -np.inf))
                tree.ranges[node, child] = np.array([np.minimum(low, d.min(0)), np.maximum(high, d.max(0))])
    scores = points @ points[0]
    open_ = {n for n, _ in tree.open_leaves(points[:1], np.array([700_000.0]), np.array([900_000.0]))}
    assert set(leaf[(scores >= 700_000) & (scores <= 900_000)]) <= open_
    assert len(open_) < len(set(leaf)) / 2


def test_empty_table(spark):
    assert mined(spark, [], []) == []
