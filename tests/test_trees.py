"""Scoring and TreeSHAP on small hand-built models, against published cases and brute force."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from churnwise.operators import trees as TR
from churnwise.operators.features import FEATURE_NAMES

NODE_DDL = ("model_version string, tree_id int, node_id int, feature_index int, threshold double, "
            "left_child int, right_child int, leaf_value double, cover double, gain double")
FEAT_DDL = "model_version string, feature_index int, feature_name string, mean double, scale double, base_margin double"

# Four trees over unscaled features; leaves are exact binary fractions, covers follow each leaf.
SMALL_TREES = [
    ("1.0", 0, 0, 0, 14.0, 1, 2, None, 8.0, 8.0),
    ("1.0", 0, 1, None, None, None, None, -1.5, 6.0, None),
    ("1.0", 0, 2, 1, 0.0, 3, 4, None, 2.0, 4.0),
    ("1.0", 0, 3, None, None, None, None, 2.0, 1.0, None),
    ("1.0", 0, 4, None, None, None, None, 0.5, 1.0, None),
    ("1.0", 1, 0, 2, 28.0, 1, 2, None, 8.0, 2.0),
    ("1.0", 1, 1, None, None, None, None, 0.5, 4.0, None),
    ("1.0", 1, 2, None, None, None, None, -0.5, 4.0, None),
    ("1.0", 2, 0, 4, 4.0, 1, 2, None, 8.0, 1.0),
    ("1.0", 2, 1, None, None, None, None, -0.375, 4.0, None),
    ("1.0", 2, 2, None, None, None, None, 0.375, 4.0, None),
    ("1.0", 3, 0, 7, 0.0, 1, 2, None, 8.0, 1.0),
    ("1.0", 3, 1, None, None, None, None, -0.125, 4.0, None),
    ("1.0", 3, 2, None, None, None, None, 0.125, 4.0, None),
]

# (features, log-odds, score, attributions) worked out for the model above.
CASES = [
    ([1, 5, 0, 0, 0, 0, 1152, 1], -1.25, 22, [-0.59375, -0.09375, 0.5, 0, -0.375, 0, 0, 0.125]),
    ([6, 10, 5, 2, 3, 0, 1296, 0], -1.5, 18, [-0.59375, -0.09375, 0.5, 0, -0.375, 0, 0, -0.125]),
    ([40, 0, 10, 0, 6, 0, 0, 1], 3.0, 95, [2.34375, 0.46875, 0.5, 0, 0.375, 0, 0, 0.125]),
]


@pytest.fixture(scope="module")
def small_model(spark):
    nodes = spark.createDataFrame(SMALL_TREES, NODE_DDL)
    feats = spark.createDataFrame([("1.0", i, n, 0.0, 1.0, 0.0) for i, n in enumerate(FEATURE_NAMES)], FEAT_DDL)
    return TR.load_model(nodes, feats), nodes, feats


def _features_df(spark, rows):
    data = [(f"u{i}", *[float(v) for v in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "user_id string, " + ", ".join(f"{n} double" for n in FEATURE_NAMES))


def test_published_scores_and_attributions(spark, small_model):
    model, _, _ = small_model
    df = _features_df(spark, [c[0] for c in CASES])
    scored = {r.user_id: r for r in TR.score_features(df, model).collect()}
    shap = {r.user_id: r for r in TR.shap_attributions(df, model).collect()}
    for i, (_, margin, score, attributions) in enumerate(CASES):
        assert scored[f"u{i}"].margin == margin
        assert scored[f"u{i}"].risk_score == score
        got = shap[f"u{i}"].shap_values
        assert [got[n] for n in FEATURE_NAMES] == pytest.approx(attributions, abs=1e-12)
        assert shap[f"u{i}"].expected_value == pytest.approx(-0.8125)


def _brute_force(model, x):
    def value(tree, subset, nid=0):
        node = tree[nid]
        if node.is_leaf:
            return node.leaf_value
        if node.feature_index in subset:
            return value(tree, subset, node.left if x[node.feature_index] <= node.threshold else node.right)
        left, right = tree[node.left], tree[node.right]
        return (left.cover * value(tree, subset, node.left) + right.cover * value(tree, subset, node.right)) / node.cover

    def v(subset):
        return model.base_margin + sum(value(t, subset) for t in model.trees)

    m = model.n_features
    phi = []
    for i in range(m):
        others = [j for j in range(m) if j != i]
        total = 0.0
        for k in range(m):
            w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
            for s in itertools.combinations(others, k):
                total += w * (v(set(s) | {i}) - v(set(s)))
        phi.append(total)
    return phi, v(set()), v(set(range(m)))


def test_frozen_model_matches_brute_force(spark, small_dir):
    from churnwise.plans.common import Tables
    from churnwise.operators.features import live_features

    t = Tables(spark, small_dir)
    model = TR.load_model(t.store("model_nodes"), t.store("model_features"))
    feats = live_features(t.app_events, t.accounts).limit(12).collect()
    df = spark.createDataFrame(feats)
    got = {r.user_id: r for r in TR.shap_attributions(df, model).collect()}
    margins = {r.user_id: r.margin for r in TR.score_features(df, model).collect()}
    for row in feats:
        x = [(row[n] - m) / s for n, m, s in zip(model.feature_names, model.means, model.scales)]
        phi, ev, full = _brute_force(model, x)
        shap = got[row.user_id]
        assert [shap.shap_values[n] for n in model.feature_names] == pytest.approx(phi, abs=1e-9)
        assert shap.expected_value == pytest.approx(ev, abs=1e-9)
        assert margins[row.user_id] == pytest.approx(full, abs=1e-9)
        assert sum(shap.shap_values.values()) + shap.expected_value == pytest.approx(margins[row.user_id], abs=1e-9)


def test_unsplit_feature_gets_zero(spark, small_model):
    model, _, _ = small_model
    df = _features_df(spark, [c[0] for c in CASES])
    for r in TR.shap_attributions(df, model).collect():
        for name in ("thumbs_up_count", "add_to_playlist_count", "avg_session_duration_min"):
            assert r.shap_values[name] == 0


def test_missing_feature_counts_as_zero(spark, small_model):
    model, _, _ = small_model
    df = _features_df(spark, [c[0] for c in CASES]).drop("songs_played_total")
    scored = {r.user_id: r.margin for r in TR.score_features(df, model).collect()}
    # songs 0 <= 28 in every case, so dropping the column changes nothing.
    assert [scored[f"u{i}"] for i in range(3)] == [c[1] for c in CASES]


def test_risk_tier_bounds(spark):
    df = spark.createDataFrame([(s,) for s in (-5, 40, 41, 70, 71, 85, 86, 150)], "s int")
    tiers = [r.t for r in df.select(TR.risk_tier(F.col("s")).alias("t")).collect()]
    assert tiers == ["low", "low", "medium", "medium", "high", "high", "critical", "critical"]


def test_score_truncates_without_rounding(spark):
    df = spark.createDataFrame([(0.95,), (0.08,), (0.29,)], "p double")
    assert [r.s for r in df.select(TR.risk_score(F.col("p")).alias("s")).collect()] == [95, 8, 28]


def test_top_drivers_by_absolute_value_ties_in_feature_order(spark, small_model):
    model, _, _ = small_model
    df = spark.createDataFrame([([0.0, 0.5, -0.5, 0.1, 0.0, 0.0, 0.0, -0.9],)], "shap array<double>")
    got = df.select(TR.top_drivers(model, F.col("shap")).alias("d")).first().d
    assert got == ["subscription_level", "session_count_30d", "songs_played_total"]


def test_gain_importance_sums_to_one(spark, small_model):
    _, nodes, feats = small_model
    rows = TR.gain_importance(nodes, feats).orderBy("rank").collect()
    assert [r.feature for r in rows[:5]] == [
        "days_since_last_activity", "session_count_30d", "songs_played_total", "thumbs_down_count", "subscription_level"
    ]
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert rows[0].importance == pytest.approx(8 / 16)


def test_damaged_model_is_rejected(spark, odd_dir):
    from churnwise.plans.common import Tables

    t = Tables(spark, odd_dir)
    with pytest.raises(TR.ModelError):
        TR.load_model(t.store("model_nodes"), t.store("model_features"))


def test_unscorable_rows_are_told_apart(spark, small_model):
    from churnwise.plans.scoring import scorable

    model, _, _ = small_model
    rows = [c[0] for c in CASES] + [[float("nan")] + [0] * 7, [float("inf")] + [0] * 7]
    df = _features_df(spark, rows)
    flags = {r.user_id: r.ok for r in df.select("user_id", scorable(model).alias("ok")).collect()}
    assert flags == {"u0": True, "u1": True, "u2": True, "u3": False, "u4": False}
