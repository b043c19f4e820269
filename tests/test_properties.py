"""Laws and randomized checks: results ignore partitioning, and match direct computations on generated rows."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.operators import cohorts as CO
from churnwise.operators import features as FT
from churnwise.plans.common import Tables


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=10_000))
def test_live_features_and_retention_ignore_partitioning(spark, data_root, parts, seed):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    shuffled = t.app_events.orderBy(F.rand(seed)).repartition(parts)
    now = F.lit("2025-04-30 00:00:00").cast("timestamp")
    assert _sorted(FT.live_features(shuffled, t.accounts, now)) == _sorted(FT.live_features(t.app_events, t.accounts, now))
    assert _sorted(CO.cohort_retention(t.accounts, shuffled)) == _sorted(CO.cohort_retention(t.accounts, t.app_events))


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=9))
def test_training_features_ignore_partitioning(spark, data_root, parts):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    log = t.delivered_log
    assert _sorted(FT.training_features(log.repartition(parts))) == _sorted(FT.training_features(log))


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(min_value=0, max_value=100_000))
def test_slot_sessions_match_direct_sessionization(spark, seed):
    import datetime as dt
    import random

    rnd = random.Random(seed)
    now = dt.datetime(2025, 4, 30, 12, tzinfo=dt.timezone.utc)
    cutoff = now - dt.timedelta(days=30)
    rows, per_user = [], {}
    for u in range(6):
        t = cutoff - dt.timedelta(hours=rnd.randint(0, 5))
        times = []
        for i in range(rnd.randint(0, 40)):
            gap = rnd.choice([0, 1_799_999_999, 1_800_000_000, 1_800_000_001, rnd.randint(0, 7_200_000_000)])
            t = t + dt.timedelta(microseconds=gap)
            times.append(t)
            rows.append((f"e{u}-{i}", f"u{u}", "login", None, t))
        per_user[f"u{u}"] = times
    expected = {}
    for u, times in per_user.items():
        recent = sorted(x for x in times if x >= cutoff)
        if times:
            expected[u] = float(0 if not recent else 1 + sum(
                1 for a, b in zip(recent, recent[1:]) if (b - a) > dt.timedelta(seconds=1800)))
    df = spark.createDataFrame(rows, "id string, user_id string, event_type string, event_metadata string, occurred_at timestamp")
    got = {r.user_id: r.sessions for r in FT.gap_sessions(df, F.lit(now).cast("timestamp")).collect()}
    assert got == expected


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=100_000))
def test_training_features_match_direct_computation(spark, seed):
    import math
    import random

    rnd = random.Random(seed)
    day = 86_400_000
    pages = ["NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Home", "Cancellation Confirmation", None, "nextsong"]
    levels = ["paid", "free", "Paid", "", None, " paid"]
    rows = []
    for i in range(300):
        user = rnd.choice(["1", "2", "3", "4", "", None])
        ts = rnd.choice([None] + [rnd.randint(0, 60) * day // 2 + rnd.choice([0, 1]) for _ in range(9)])
        rows.append((ts, user, rnd.choice([None, 1, 2, 3, 4]), rnd.choice(pages), rnd.choice(levels), None, 1.0, None, None, i))
    df = spark.createDataFrame(rows, "ts long, userId string, sessionId long, page string, level string, "
                                     "registration long, length double, gender string, location string, arrival long")
    got = {r.userId: r for r in FT.training_features(df).collect()}

    named = [r for r in rows if r[1]]
    label = {}
    for r in named:
        label[r[1]] = max(label.get(r[1], 0), int(r[3] == "Cancellation Confirmation"))
    complete = [r for r in named if None not in (r[0], r[2], r[3], r[4])]
    obs = max(r[0] for r in complete)
    expected = {}
    for user in sorted({r[1] for r in complete}):
        mine = [r for r in complete if r[1] == user]
        sessions = {}
        for r in mine:
            lo, hi = sessions.get(r[2], (r[0], r[0]))
            sessions[r[2]] = (min(lo, r[0]), max(hi, r[0]))
        latest = max(mine, key=lambda r: (r[0], r[9]))
        expected[user] = (
            float(math.floor((obs - max(r[0] for r in mine)) / day)),
            float(sum(1 for lo, hi in sessions.values() if hi >= obs - 30 * day)),
            float(sum(r[3] == "NextSong" for r in mine)), float(sum(r[3] == "Thumbs Up" for r in mine)),
            float(sum(r[3] == "Thumbs Down" for r in mine)), float(sum(r[3] == "Add to Playlist" for r in mine)),
            sum(hi - lo for lo, hi in sessions.values()) / len(sessions) / 60000.0,
            1.0 if latest[4].lower() == "paid" else 0.0,
            label[user],
        )
    assert set(got) == set(expected)
    for user, want in expected.items():
        r = got[user]
        have = (r.days_since_last_activity, r.session_count_30d, r.songs_played_total, r.thumbs_up_count,
                r.thumbs_down_count, r.add_to_playlist_count, r.avg_session_duration_min, r.subscription_level, r.churn)
        assert have[:6] == want[:6] and have[7:] == want[7:], user
        assert have[6] == pytest.approx(want[6], rel=1e-12)
