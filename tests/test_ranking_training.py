"""Order statistics, AUC, split and metrics against NumPy and brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import training as TRN
from churnwise.operators.profiling import churn_by_percentile, churn_by_percentile_approx, feature_statistics
from churnwise.operators.ranking import exact_percentiles, running_totals
from churnwise.operators.features import FEATURE_NAMES


def _matrix(spark, n, seed=7, constant=None, nobody_churns=False):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        vals = [float(rnd.choice([0, 1, 2, 2, 3, 10])) if j % 2 else round(rnd.uniform(-5, 50), 3) for j in range(8)]
        if constant is not None:
            vals[constant] = 4.0
        churn = 0 if nobody_churns else int(rnd.random() < 0.3)
        rows.append((f"u{i}", *vals, churn))
    ddl = "userId string, " + ", ".join(f"{n} double" for n in FEATURE_NAMES) + ", churn int"
    return spark.createDataFrame(rows, ddl), rows


def test_running_totals_is_exact_with_many_ranges(spark):
    rnd = random.Random(3)
    data = [("a", float(rnd.randint(0, 500)), i) for i in range(2000)] + [("b", float(i % 7), i) for i in range(300)]
    df = spark.createDataFrame(data, "k string, v double, i int").withColumn("w", F.lit(1))
    got = running_totals(df, ["k"], "v", ["w"], tie_break=["i"], ranges=16).collect()
    for k in ("a", "b"):
        ordered = sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))
        expect = {r[2]: pos for pos, r in enumerate(ordered)}
        for r in got:
            if r.k == k:
                assert r.w_before == expect[r.i]


def test_exact_percentiles_match_numpy(spark):
    df, rows = _matrix(spark, 257)
    out = churn_by_percentile(df).collect()
    for r in out:
        j = FEATURE_NAMES.index(r.feature)
        values = np.array([row[1 + j] for row in rows])
        churn = np.array([row[-1] for row in rows])
        assert r.value == pytest.approx(np.percentile(values, r.percentile), abs=1e-9)
        mask = values <= r.value
        assert r.churn_rate == pytest.approx(churn[mask].mean() if mask.any() else 0.0, abs=1e-12)


def test_approx_percentiles_stay_within_one_percent_rank(spark):
    df, rows = _matrix(spark, 400, seed=11)
    for r in churn_by_percentile_approx(df).collect():
        j = FEATURE_NAMES.index(r.feature)
        values = np.array([row[1 + j] for row in rows])
        lo = np.percentile(values, r.percentile - 1)
        hi = np.percentile(values, r.percentile + 1)
        assert lo - 1e-9 <= r.value <= hi + 1e-9
        churn = np.array([row[-1] for row in rows])
        assert r.churn_rate == pytest.approx(churn[values <= r.value].mean(), abs=1e-12)


def test_feature_statistics_population_std_and_empty_class(spark):
    df, rows = _matrix(spark, 50, nobody_churns=True, constant=3)
    stats = {(r.feature, r.grp): r for r in feature_statistics(df).collect()}
    values = np.array([row[1] for row in rows])
    assert stats[("days_since_last_activity", "all")].std == pytest.approx(values.std(), abs=1e-9)
    assert stats[("days_since_last_activity", "all")].median == pytest.approx(np.median(values))
    churned = stats[("days_since_last_activity", "churned")]
    assert (churned.n, churned.mean, churned.median, churned.std) == (0, 0.0, 0.0, 0.0)
    assert stats[("thumbs_up_count", "all")].std == 0.0


def test_auc_matches_all_pairs(spark):
    rnd = random.Random(5)
    data = [(float(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9])), int(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(data, "probability double, churn int")
    auc = TRN.roc_auc(df).first().auc
    pos = [p for p, y in data if y == 1]
    neg = [p for p, y in data if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_auc_null_when_one_class_is_empty(spark):
    df = spark.createDataFrame([(0.3, 0), (0.6, 0)], "probability double, churn int")
    r = TRN.auc_check(TRN.roc_auc(df)).first()
    assert r.auc is None and r.passed is False


def test_split_quotas():
    assert TRN.split_quotas({1: 99, 0: 349}) == {1: 20, 0: 70}
    assert sum(TRN.split_quotas({1: 3, 0: 4}).values()) == 2


def test_stratified_split_is_seeded_and_sized(spark):
    df, rows = _matrix(spark, 101, seed=2)
    a = {r.userId: r.split for r in TRN.stratified_split(df).collect()}
    b = {r.userId: r.split for r in TRN.stratified_split(df).collect()}
    assert a == b
    churned = {row[0] for row in rows if row[-1] == 1}
    quotas = TRN.split_quotas({1: len(churned), 0: 101 - len(churned)})
    assert sum(1 for u, s in a.items() if s == "test" and u in churned) == quotas[1]
    assert sum(1 for u, s in a.items() if s == "test" and u not in churned) == quotas[0]


def test_standardize_uses_train_only(spark):
    df, _ = _matrix(spark, 60, seed=4, constant=2)
    scaled, scaler = TRN.standardize(TRN.stratified_split(df))
    train = np.array([r.days_since_last_activity for r in scaled.where("split = 'train'").collect()])
    assert train.mean() == pytest.approx(0.0, abs=1e-9)
    assert train.std() == pytest.approx(1.0, abs=1e-9)
    assert {r.songs_played_total for r in scaled.collect()} == {0.0}
    assert scaler["songs_played_total"][1] == 1.0


def test_classification_metrics_published_case(spark):
    rows = [(0.1, 0)] * 65 + [(0.9, 0)] * 5 + [(0.2, 1)] * 4 + [(0.8, 1)] * 16 + [(0.5, 1)] * 0
    df = spark.createDataFrame(rows, "probability double, churn int")
    r = TRN.classification_metrics(df).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (65, 5, 4, 16)
    assert (round(r.precision, 4), round(r.recall, 4), round(r.f1, 4)) == (0.7619, 0.8, 0.7805)


def test_probability_of_one_half_is_not_churn(spark):
    df = spark.createDataFrame([(0.5, 1)], "probability double, churn int")
    r = TRN.classification_metrics(df).first()
    assert (r.tp, r.fn, r.precision, r.recall, r.f1) == (0, 1, 0.0, 0.0, 0.0)


def test_pick_best_round_patience():
    aucs = [(1, 0.5), (2, 0.7), (3, 0.7)] + [(k, 0.6) for k in range(4, 30)]
    evaluated, best = TRN.pick_best_round(aucs, patience=20)
    assert best == 2
    assert evaluated[-1][0] == 22


def test_exact_percentiles_single_row(spark):
    df = spark.createDataFrame([("f", 3.0, 1)], "feature string, value double, churn int")
    r = exact_percentiles(df, ["feature"], "value", [10.0, 90.0], extra_sums=["churn"]).collect()
    assert {x.value for x in r} == {3.0}


def test_round_margins_sum_tree_prefixes(spark, small_dir):
    from churnwise.operators import trees as TR
    from churnwise.plans.common import Tables
    from churnwise.plans.reports import training_table
    from churnwise.plans.training import round_margins

    t = Tables(spark, small_dir)
    model = TR.load_model(t.store("model_nodes"), t.store("model_features"))
    feats = training_table(t)
    rounds = {(r.userId, r["round"]): r.margin for r in round_margins(model, feats, "userId").collect()}
    full = {r.userId: r.m for r in feats.select("userId", TR.margin_column(model, TR.scaled_columns(model, feats)).alias("m")).collect()}
    n = len(model.trees)
    for user, margin in full.items():
        assert rounds[(user, n)] == pytest.approx(margin, abs=1e-12)
    first = {r.userId: r.o for r in feats.select("userId", (F.lit(model.base_margin) + TR.tree_outputs(model, TR.scaled_columns(model, feats))[0]).alias("o")).collect()}
    for user, value in first.items():
        assert rounds[(user, 1)] == pytest.approx(value, abs=1e-12)
