import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators.features import FEATURE_NAMES, training_features
from churnwise.operators.outcomes import recalibrate, rising_curve
from churnwise.operators.snapshots import churn_signals, churn_snapshots, training_serving_skew
from churnwise.plans import training
from churnwise.plans.common import Tables

DAY = 86_400_000


@pytest.fixture(scope="module")
def log(spark, small_dir):
    return Tables(spark, small_dir).delivered_log


def test_each_cutoff_equals_its_own_point_in_time_run(spark, log):
    got = churn_snapshots(log)
    rows = {(r.cutoff, r.userId): tuple(r[n] for n in FEATURE_NAMES) + (r.churn_next_30d,) for r in got.collect()}
    cutoffs = sorted({c for c, _ in rows})
    assert len(cutoffs) == 3 and (cutoffs[2] - cutoffs[0]).days == 60
    gone = {r.userId: r.t for r in log.where("page = 'Cancellation Confirmation' AND ts IS NOT NULL").groupBy("userId").agg(F.timestamp_millis(F.min("ts")).alias("t")).collect()}
    want = {}
    for c in cutoffs:
        for r in training_features(log, c, point_in_time=True).collect():
            left = gone.get(r.userId)
            if left is None or left > c:
                want[c, r.userId] = tuple(r[n] for n in FEATURE_NAMES) + (int(left is not None and (left - c).total_seconds() <= 30 * 86_400),)
    assert rows == want


def test_cancellation_at_the_edges(spark):
    page = lambda user, day, name, level="free": (user, 1, name, day * DAY, level, 0.0)
    rows = [page("end", 100, "Home")]
    rows += [page(u, 1, "NextSong") for u in ("at", "after", "last", "late", "dropped")]
    done = "Cancellation Confirmation"
    rows += [("at", 1, done, 10 * DAY, "free", 0.0), ("after", 1, done, 10 * DAY + 1, "free", 0.0), ("last", 1, done, 40 * DAY, "free", 0.0),
             ("late", 1, done, 40 * DAY + 1, "free", 0.0), ("dropped", None, done, 20 * DAY, None, None), ("", 1, done, DAY, "free", 0.0)]
    frame = spark.createDataFrame(rows, "userId string, sessionId long, page string, ts long, level string, length double")
    got = {r.userId: r.churn_next_30d for r in churn_snapshots(frame, (90,)).collect()}
    assert got == {"after": 1, "last": 1, "late": 0, "dropped": 1}


def test_backtest_learns_from_earlier_snapshots_only(spark, monkeypatch):
    seen = []
    fit = training.fit_on_history
    monkeypatch.setattr(training, "fit_on_history", lambda rows, *a: seen.append({r.cutoff for r in rows.select("cutoff").distinct().collect()}) or fit(rows, *a))
    rng = np.random.default_rng(1)
    rows = []
    for k in range(3):
        for i in range(60):
            x = rng.normal(size=8)
            # At the last cutoff nobody leaves, so its AUC has no value.
            rows.append((k, f"u{i}", *map(float, x), int(x[0] > 0.5 and k < 2)))
    names = ", ".join(f"{n} double" for n in FEATURE_NAMES)
    frame = spark.createDataFrame(rows, f"k int, userId string, {names}, churn_next_30d int").withColumn("cutoff", F.timestamp_seconds(F.col("k") * 1000)).drop("k")
    got = training.churn_backtest(frame, training.Boosting(rounds=20, depth=2)).orderBy("cutoff").collect()
    assert [(r.n_train, r.n_test) for r in got] == [(60, 60), (120, 60)]
    assert got[0].roc_auc > 0.9 and got[1].roc_auc is None and got[1].churned_test == 0
    assert len(seen) == 1 and len(seen[0]) == 1


def test_the_model_grows_beside_the_fit_that_finds_its_rounds(spark, monkeypatch):
    meet, grow = threading.Barrier(2, timeout=60), training.Booster.grow
    # Passes only if both fits are growing at the same time.
    monkeypatch.setattr(training.Booster, "grow", lambda self, rounds: (meet.wait(), grow(self, rounds)))
    rng = np.random.default_rng(2)
    rows = [(f"u{i}", *map(float, x), int(x[0] > 0.3)) for i, x in enumerate(rng.normal(size=(80, 8)))]
    names = ", ".join(f"{n} double" for n in FEATURE_NAMES)
    frame = spark.createDataFrame(rows, f"userId string, {names}, churned int")
    model = training.fit_on_history(frame, "userId", "churned", training.Boosting(rounds=3, depth=1))
    assert 1 <= len(model.trees) <= 3


def test_skew_counts_repeats_and_plans(spark):
    rows = [("a", 1, "NextSong", 5 * DAY, "Paid"), ("a", 1, "NextSong", 5 * DAY, "Paid"), ("b", 1, "NextSong", 6 * DAY, "paid"), ("b", 2, "NextSong", None, "paid")]
    log = spark.createDataFrame([(*r, 0.0, None, i) for i, r in enumerate(rows)], "userId string, sessionId long, page string, ts long, level string, length double, registration long, arrival long")
    got = {r.feature: r for r in training_serving_skew(log, training_features(log), F.timestamp_millis(F.lit(6 * DAY))).collect()}
    assert set(got) == set(FEATURE_NAMES) and {r.users for r in got.values()} == {2}
    songs, level = got["songs_played_total"], got["subscription_level"]
    assert (songs.mean_training, songs.mean_live, songs.differing_users) == (1.5, 1.5, 0)
    # 'Paid' counts as paying in training, but gives a free plan.
    assert (level.mean_training, level.mean_live, level.mean_abs_difference, level.differing_users) == (1.0, 0.5, 0.5, 1)


def test_curve_has_the_least_squares():
    rng = np.random.default_rng(4)
    for _ in range(30):
        points = [(int(s), int(n), int(rng.integers(0, n + 1))) for s, n in zip(rng.choice(101, 7, replace=False), rng.integers(1, 9, 7))]
        curve = dict(rising_curve(points))
        points.sort()
        # Min-max form of isotonic regression.
        mean = lambda a, b: sum(p[2] for p in points[a:b + 1]) / sum(p[1] for p in points[a:b + 1])
        want = [max(min(mean(a, b) for b in range(i, 7)) for a in range(i + 1)) for i in range(7)]
        assert [curve[p[0]] for p in points] == pytest.approx(want)
        assert sum(curve[s] * n for s, n, _ in points) == pytest.approx(sum(p[2] for p in points))


def test_recalibrated_scores(spark):
    scores = spark.createDataFrame([("1", "a", 20, "v"), ("2", "b", 60, "v"), ("3", "c", 60, "v"), ("4", "a", 90, "other")], "id string, user_id string, risk_score int, model_version string").withColumn("scored_at", F.lit("2025-01-01").cast("timestamp"))
    left = spark.createDataFrame([("b", "2025-02-01"), ("a", "2024-12-01")], "user_id string, t string").select("user_id", F.col("t").cast("timestamp").alias("cancelled_at"))
    new = spark.createDataFrame([("x", 0), ("y", 40), ("z", 100)], "user_id string, risk_score int")
    assert [r[2] for r in recalibrate(new, scores, left, "v").orderBy("risk_score").collect()] == [0.0, 0.25, 0.5]
    assert {r[2] for r in recalibrate(new, scores, left, "none").collect()} == {None}


def test_signals_match_a_direct_count(spark):
    rng = np.random.default_rng(6)
    names = ["Home", " home ", "NextSong", "Help", "", "Cancel"]
    rows = [(f"u{rng.integers(9)}", int(rng.integers(4)), names[rng.integers(6)], int(rng.integers(40)) * DAY) for _ in range(300)]
    rows += rows[:9] + [(None, 1, "Home", DAY), ("u1", None, "Home", DAY), ("u1", 1, None, DAY)]
    log = spark.createDataFrame([(*r, "free", 0.0) for r in rows], "userId string, sessionId long, page string, ts long, level string, length double")
    pictured = {(c, f"u{u}"): int(u % 3 == 0) for c in (31, 38) for u in range(8 if c == 31 else 10)}
    snapshots = spark.createDataFrame([(c * 86_400, u, y) for (c, u), y in pictured.items()], "s long, userId string, churn_next_30d int").withColumn("cutoff", F.timestamp_seconds("s"))
    shown = {}
    for (cutoff, user) in pictured:
        sessions = {}
        for u, s, page, ts in rows:
            name = (page or "").strip().lower()
            if u == user and s is not None and name and cutoff - 30 < ts / DAY <= cutoff:
                sessions.setdefault(s, set()).add(name)
        for pages in sessions.values():
            for signal in [(a, b) for a in pages for b in pages | {""} if b == "" or a < b]:
                shown.setdefault(signal, set()).add((cutoff, user))
    overall = sum(pictured.values()) / len(pictured)
    want = {k: (len(v), n := sum(map(pictured.get, v)), n / len(v), n / len(v) / overall) for k, v in shown.items()}
    got = {(r.page_a, r.page_b): tuple(r)[2:] for r in churn_signals(log, snapshots).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    calm = churn_signals(log, snapshots.withColumn("churn_next_30d", F.lit(0))).select("risk_multiplier").distinct().collect()
    assert [r[0] for r in calm] == [1.0]
