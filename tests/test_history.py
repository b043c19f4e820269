import datetime as dt
import os
import random

from pyspark.sql import functions as F

from churnwise.operators.features import FEATURE_NAMES, live_features
from churnwise.operators.history import nightly_features
from churnwise.plans import scoring
from churnwise.plans.common import Tables

EVENTS = "id string, user_id string, event_type string, event_metadata string, occurred_at timestamp, created_at timestamp"


def test_sessions_of_every_night(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for user in "abc":
        for i in range(60):
            # Close to full half hours, many at the hour of the runs, and landing up to 40 days late.
            at = start + dt.timedelta(days=rng.randrange(6), minutes=rng.choice([90, 120, 120, 150, 180]) + rng.choice([0, 0, 1, 29]), microseconds=rng.choice([0, 1]))
            rows.append((f"{user}{i}", user, "login", None, at, at + dt.timedelta(days=rng.choice([0, 0, 1, 3, 29, 31, 40]), minutes=rng.randrange(90))))
    rows += rows[:20] + [("x", "unknown", "login", None, start, start + dt.timedelta(days=90))]
    accounts = spark.createDataFrame([(u, "free") for u in "abcd"], "id string, plan_type string")
    got = {(r.user_id, r.run_at): (r.session_count_30d, r.last_event_at) for r in nightly_features(spark.createDataFrame(rows, EVENTS), accounts).collect()}
    known, want = [r for r in rows if r[1] != "unknown"], {}
    run = start.replace(hour=2)
    while run <= max(r[5] for r in known):
        for user in "abc":
            seen = sorted(r[4] for r in known if r[1] == user and r[5] <= run)
            recent = [t for t in seen if t >= run - dt.timedelta(days=30)]
            if seen:
                want[user, run] = sum(i == 0 or t - recent[i - 1] > dt.timedelta(minutes=30) for i, t in enumerate(recent)), seen[-1]
        run += dt.timedelta(days=1)
    assert got == want and len({n for n, _ in got.values()}) > 5


def test_history_equals_the_runs_of_its_nights(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    history = scoring.run_rebuild_score_history(spark, t.data_dir)
    nights = sorted(r[0] for r in history.select("scored_at").distinct().collect())
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(nights, nights[1:])) and nights[0].hour == 2
    for night in (nights[3], nights[len(nights) // 2], nights[-1]):
        landed = t.app_events.where(F.col("created_at") <= F.lit(night))
        rows, _ = scoring.run_rows(t.with_tables(app_events=landed), night)
        key = lambda r: (r.user_id, r.risk_score, r.risk_tier, r.top_drivers, r.reason, r.recommended_action, r.scored_at)
        assert sorted(map(key, rows.collect())) == sorted(map(key, history.where(F.col("scored_at") == F.lit(night)).collect()))
    feats = nightly_features(t.app_events, t.accounts).where(F.col("run_at") == F.lit(nights[-1])).select("user_id", *FEATURE_NAMES)
    landed = t.app_events.where(F.col("created_at") <= F.lit(nights[-1]))
    assert sorted(feats.collect()) == sorted(live_features(landed, t.accounts, nights[-1]).select("user_id", *FEATURE_NAMES).collect())


def test_no_events(spark):
    accounts = spark.createDataFrame([("a", "free")], "id string, plan_type string")
    assert nightly_features(spark.createDataFrame([], EVENTS), accounts).count() == 0
