"""Boundary cases built row by row, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators import cohorts as CO
from churnwise.operators import features as FT
from churnwise.operators import ingest as IN
from churnwise.operators import cleaning as CL
from churnwise.operators import scores as S

UTC = dt.timezone.utc
T = dt.datetime(2024, 3, 31, 12, 0, tzinfo=UTC)
EV_DDL = "id string, user_id string, event_type string, event_metadata string, occurred_at timestamp"
ACC_DDL = "id string, email string, plan_type string, signup_date timestamp"


def events(spark, rows):
    return spark.createDataFrame(rows, EV_DDL)


def accounts(spark, rows):
    return spark.createDataFrame(rows, ACC_DDL)


def test_three_user_store_features(spark):
    days = dt.timedelta(days=1)
    acc = accounts(spark, [("1", "a", "pro", T - 30 * days), ("2", "b", "free", T - 60 * days),
                           ("3", "c", "starter", T - 15 * days)])
    rows = [(f"1-{i}", "1", "login", None, T - (5 - i) * days) for i in range(5)]
    sent = ["negative", "positive"]
    for i in range(10):
        kind = "support_ticket" if i < 5 else "feature_used"
        meta = '{"sentiment": "%s"}' % sent[i % 2]
        rows.append((f"2-{i}", "2", kind, meta, T - (15 - i) * days))
    rows += [("3-0", "3", "login", None, T - 3 * days), ("3-1", "3", "login", None, T - 2 * days)]
    rows.append(("3-1", "3", "login", None, T - 2 * days))  # a repeated landing counts once
    got = {r.user_id: r for r in FT.live_features(events(spark, rows), acc, T).collect()}
    vec = lambda r: [r[n] for n in FT.FEATURE_NAMES]
    assert vec(got["1"]) == [1, 5, 0, 0, 0, 0, 1152, 1]
    assert vec(got["2"]) == [6, 10, 5, 2, 3, 0, 1296, 0]
    assert vec(got["3"]) == [2, 2, 0, 0, 0, 0, 720, 1]


def test_gap_of_exactly_thirty_minutes_does_not_split(spark):
    base = T - dt.timedelta(days=1)
    rows = [("a", "u", "login", None, base), ("b", "u", "login", None, base + dt.timedelta(seconds=1800)),
            ("c", "v", "login", None, base), ("d", "v", "login", None, base + dt.timedelta(seconds=1800, microseconds=1)),
            ("e", "w", "login", None, base), ("f", "w", "login", None, base)]
    got = {r.user_id: r.sessions for r in FT.gap_sessions(events(spark, rows), T).collect()}
    assert got == {"u": 1.0, "v": 2.0, "w": 1.0}


def test_cutoff_applies_before_gaps(spark):
    cutoff = T - dt.timedelta(days=30)
    rows = [("a", "u", "login", None, cutoff), ("b", "u", "login", None, cutoff - dt.timedelta(minutes=1)),
            ("c", "v", "login", None, cutoff - dt.timedelta(days=3))]
    got = {r.user_id: r.sessions for r in FT.gap_sessions(events(spark, rows), T).collect()}
    assert got == {"u": 1.0, "v": 0.0}


def test_span_per_event_examples(spark):
    d = dt.timedelta(days=1)
    rows = [("a", "u", "login", None, T), ("b", "u", "login", None, T + 10 * d),
            ("c", "v", "login", None, T), ("d", "v", "login", None, T),
            ("e", "w", "login", None, T + 5 * d), ("f", "w", "login", None, T), ("g", "w", "login", None, T + 10 * d)]
    c = FT.live_event_counts(events(spark, rows))
    got = {r.user_id: r.m for r in c.select("user_id", FT.span_minutes(c.first_event_at, c.last_event_at, c.n_events).alias("m")).collect()}
    assert got == {"u": 7200.0, "v": 0.0, "w": 4800.0}


def test_metadata_matching_is_exact(spark):
    metas = ['{"feature_name": "playlist"}', '{"feature_name": "Playlist"}', "not json", "", None, "{}",
             '{"sentiment": " positive"}', '{"sentiment": "positive"} trailing', '["positive"]']
    rows = [(f"e{i}", "u", "feature_used", m, T) for i, m in enumerate(metas)]
    rows += [(f"t{i}", "u", "support_ticket", m, T) for i, m in enumerate(
        ['{"sentiment": "positive"}', '{"sentiment": "Negative"}', '{"sentiment": "negative", "page": "x"}', "{"])]
    r = FT.live_event_counts(events(spark, rows)).first()
    assert (r.songs_played_total, r.add_to_playlist_count, r.thumbs_up_count, r.thumbs_down_count) == (9, 1, 1, 1)


def test_plan_flag(spark):
    df = spark.createDataFrame([(None,), ("",), ("FREE",), ("free ",), ("pro",)], "p string")
    assert [r.f for r in df.select(FT.plan_flag(F.col("p")).alias("f")).collect()] == [0.0, 0.0, 0.0, 1.0, 1.0]


def test_retention_week_edges_and_exact_rounding(spark):
    signup = dt.datetime(2024, 1, 10, tzinfo=UTC)
    acc_rows = [(f"u{i}", f"e{i}", "free", signup) for i in range(80)]
    ev = [(f"x{i}", f"u{i}", "login", None, signup + dt.timedelta(days=1)) for i in range(23)]
    ev.append(("early", "u30", "login", None, signup - dt.timedelta(microseconds=1)))
    ev.append(("w12", "u31", "login", None, signup + dt.timedelta(days=91) - dt.timedelta(microseconds=1)))
    ev.append(("w13", "u32", "login", None, signup + dt.timedelta(days=91)))
    got = {(r.cohort_week, r.week): r.retention_pct for r in CO.cohort_retention(accounts(spark, acc_rows), events(spark, ev)).collect()}
    assert got == {("2024-01", 0): 28.8, ("2024-01", 12): 1.3}


def test_retention_empty_inputs(spark):
    assert CO.cohort_retention(accounts(spark, []), events(spark, [])).count() == 0


def _log(spark, rows):
    return spark.createDataFrame(rows, "ts long, userId string, sessionId long, page string, level string, "
                                       "registration long, length double, gender string, location string, arrival long")


def test_cancellation_row_with_null_level_still_labels(spark):
    rows = [(1000, "7", 1, "NextSong", "paid", None, 1.0, None, None, 0),
            (2000, "7", 1, "Cancellation Confirmation", None, None, None, None, None, 1),
            (3000, "", 1, "NextSong", "paid", None, None, None, None, 2),
            (4000, None, 1, "NextSong", "paid", None, None, None, None, 3)]
    clean = CL.clean_event_log(_log(spark, rows)).collect()
    assert [(r.userId, r.page, r.churn, r.gender, r.location, r.length) for r in clean] == [
        ("7", "NextSong", 1, "U", "Unknown", 1.0)]
    audit = {r.rule: r.rows for r in CL.cleaning_audit(_log(spark, rows)).collect()}
    assert audit == {"read": 4, "anonymous": 2, "incomplete": 1, "kept": 1}


def test_empty_clean_log_fails(spark):
    rows = [(1000, "", 1, "NextSong", "paid", None, 1.0, None, None, 0)]
    with pytest.raises(CL.EmptyLogError):
        CL.clean_event_log(_log(spark, rows))


def test_training_recency_is_negative_after_obs_and_level_tie_uses_file_order(spark):
    day = 86_400_000
    rows = [(10 * day, "a", 1, "NextSong", "free", None, 1.0, None, None, 5),
            (10 * day, "a", 1, "NextSong", "Paid", None, 1.0, None, None, 6),
            (12 * day, "b", 2, "Thumbs Up", "paid", None, None, None, None, 7)]
    obs = dt.datetime.fromtimestamp(10 * 86400 + 3600, UTC) + dt.timedelta(days=1) - dt.timedelta(hours=2)
    got = {r.userId: r for r in FT.training_features(_log(spark, rows), obs).collect()}
    assert got["a"].subscription_level == 1.0
    assert got["b"].days_since_last_activity == -2.0
    assert got["b"].thumbs_up_count == 1.0


def test_profiles_follow_file_order(spark):
    rows = [(5000, "9", 1, "NextSong", "paid", None, None, None, None, 1),
            (1000, "9", 1, "NextSong", "free", 700, None, None, None, 2),
            (3000, "9", 1, "NextSong", "", 900, None, None, None, 3)]
    p = IN.user_profiles(_log(spark, rows)).first()
    assert (p.level, p.registration, p.first_ts, p.max_ts, p.churned) == ("free", 700, 1000, 5000, False)


def test_reanchor_keeps_spacing_and_zero_registration(spark):
    rows = [(1000, "1", 1, "x", "paid", 0, None, None, None, 0), (4000, "2", 1, "x", "paid", 500, None, None, None, 1),
            (9000, "", 1, "x", "paid", None, None, None, None, 2)]
    got = IN.reanchor_timestamps(_log(spark, rows), 10_000).orderBy("arrival").collect()
    assert [(r.ts, r.registration) for r in got] == [(7000, 0), (10000, 6500), (15000, None)]


def test_map_page_events(spark):
    import json

    rows = [(1, "1", 1, p, "paid", None, None, None, None, i) for i, p in
            enumerate(["NextSong", "Add to Playlist", "Thumbs Up", "Thumbs Down", "nextsong", None, "Cancellation Confirmation"])]
    got = [(r.event_type, json.loads(r.event_metadata)) for r in IN.map_page_events(_log(spark, rows)).orderBy("arrival").collect()]
    assert got == [
        ("feature_used", {"page": "NextSong"}),
        ("feature_used", {"feature_name": "playlist", "page": "Add to Playlist"}),
        ("support_ticket", {"sentiment": "positive", "page": "Thumbs Up"}),
        ("support_ticket", {"sentiment": "negative", "page": "Thumbs Down"}),
        ("login", {"page": "nextsong"}),
        ("login", {"page": None}),
        ("login", {"page": "Cancellation Confirmation"}),
    ]


SCORE_DDL = ("id string, user_id string, risk_score int, risk_tier string, top_drivers array<string>, "
             "shap_values string, reason string, recommended_action string, model_version string, scored_at timestamp, "
             "created_at timestamp, updated_at timestamp")


def _scores(spark, rows):
    full = [(i, u, s, tier, None, None, None, act, "1.0", at, at, at) for i, u, s, tier, act, at in rows]
    return spark.createDataFrame(full, SCORE_DDL)


def test_latest_scores_and_feedback_fold(spark):
    t1, t2 = T, T + dt.timedelta(hours=1)
    scores = _scores(spark, [("b", "u", 50, "medium", "Monitor", t2), ("a", "u", 60, "medium", None, t2),
                             ("c", "u", 90, "critical", "old", t1), ("d", "v", 10, "low", "", t1)])
    latest = {r.user_id: r.id for r in S.latest_scores(scores).collect()}
    assert latest == {"u": "a", "v": "d"}
    fb = spark.createDataFrame([
        (1, "u", "call", "n", t1), (2, "u", "email\nnow", "n", t2), (3, "v", "", "n", t1), (4, "v", "x", "n", t2),
        (5, "zz", "x", "n", t1), (6, "u", None, "n", t1)], "feedback_id long, user_id string, action string, notes string, submitted_at timestamp")
    updated, table, rejected = S.apply_feedback(scores, fb)
    got = {r.id: r.recommended_action for r in updated.collect()}
    assert got == {"a": "call [CSM: email\nnow]", "d": "x"}
    assert {r.feedback_id for r in rejected.collect()} == {5, 6}
    assert {r.id: r.recommended_action for r in table.collect()}["c"] == "old"


def test_threshold_must_be_in_range(spark):
    scores = _scores(spark, [("a", "u", 70, "medium", None, T)])
    assert S.at_risk_users(scores, 70).count() == 1
    for bad in (-1, 101, 70.5, True):
        with pytest.raises(ValueError):
            S.at_risk_users(scores, bad)


def test_tier_band_check(spark):
    counts = spark.createDataFrame([(20, 2, 3, 7, 8)], "scored long, critical long, high long, medium long, low long")
    got = {r.tier: (r.pct, r.in_band) for r in S.tier_band_check(counts).collect()}
    assert got == {"critical": (10.0, True), "high": (15.0, True), "medium": (35.0, True), "low": (40.0, None)}


def test_alert_digest(spark):
    scores = _scores(spark, [("a", "u1", 95, "critical", "Send", T), ("b", "u2", 97, "critical", None, T),
                             ("c", "u3", 50, "critical", "Old", T), ("d", "u4", 99, "high", "x", T)])
    counts = spark.createDataFrame([(4, 2, 1, 0, 1)], "scored long, critical long, high long, medium long, low long")
    msg = S.alert_digest(counts, scores).first().message
    assert msg.split("\n") == [":rotating_light: *Retention Alert*: 2 users in critical tier",
                               "• u2 — 97/100 — ", "• u1 — 95/100 — Send", "• u3 — 50/100 — Old"]
    none = spark.createDataFrame([(4, 0, 1, 0, 3)], "scored long, critical long, high long, medium long, low long")
    assert S.alert_digest(none, scores).count() == 0


def test_post_signup_weeks_match_brute_force_near_edges(spark):
    import random

    rnd = random.Random(17)
    acc_rows, ev_rows, expected = [], [], set()
    week = dt.timedelta(days=7)
    for u in range(40):
        signup = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rnd.randint(0, 90 * 86400), microseconds=rnd.randint(0, 999999))
        acc_rows.append((f"u{u}", f"e{u}", "free", signup))
        for k in range(25):
            edge = signup + rnd.randint(-1, 14) * week
            at = edge + dt.timedelta(microseconds=rnd.choice([-1, 0, 1]) * rnd.randint(0, 7_200_000_000))
            ev_rows.append((f"x{u}-{k}", f"u{u}", "login", None, at))
            if at >= signup:
                wk = int((at - signup) // week)
                expected.add((f"u{u}", signup.strftime("%Y-%m"), wk))
    got = {(r.user_id, r.cohort_week, r.week) for r in CO.post_signup_activity(accounts(spark, acc_rows), events(spark, ev_rows)).collect()}
    assert got == expected


def test_alert_pages_split_the_digest(spark):
    rows = [(f"s{i}", f"u{i:02d}", 90 + i % 7, "critical", "Act", T) for i in range(23)] + [("h", "h1", 99, "high", "x", T)]
    scores = _scores(spark, rows)
    counts = spark.createDataFrame([(24, 3, 1, 0, 20)], "scored long, critical long, high long, medium long, low long")
    whole = S.alert_digest(counts, scores).first().message.split("\n")
    pages = sorted(S.alert_pages(counts, scores, page_size=5).collect())
    assert [p.page for p in pages] == [1, 2, 3, 4, 5]
    joined = [line for p in pages for line in p.message.split("\n")]
    assert joined == whole
    assert all(len(p.message.split("\n")) <= 6 for p in pages)
    none = spark.createDataFrame([(24, 0, 1, 0, 23)], "scored long, critical long, high long, medium long, low long")
    assert S.alert_pages(none, scores).count() == 0


def _three_user_store(spark):
    days = dt.timedelta(days=1)
    acc = accounts(spark, [("1", "a", "pro", T - 30 * days), ("2", "b", "free", T - 60 * days),
                           ("3", "c", "starter", T - 15 * days)])
    rows = [(f"1-{i}", "1", "login", None, T - (5 - i) * days) for i in range(5)]
    sent = ["negative", "positive"]
    for i in range(10):
        kind = "support_ticket" if i < 5 else "feature_used"
        rows.append((f"2-{i}", "2", kind, '{"sentiment": "%s"}' % sent[i % 2], T - (15 - i) * days))
    rows += [("3-0", "3", "login", None, T - 3 * days), ("3-1", "3", "login", None, T - 2 * days)]
    return acc, events(spark, rows)


def test_three_user_cohorts(spark):
    acc, ev = _three_user_store(spark)
    got = {(r.cohort_week, r.week): r.retention_pct for r in CO.cohort_retention(acc, ev).collect()}
    assert got == {("2024-01", 6): 100.0, ("2024-01", 7): 100.0,
                   ("2024-03", 1): 50.0, ("2024-03", 3): 50.0, ("2024-03", 4): 50.0}


def test_constant_model_rescore_of_three_users(spark):
    import math

    from churnwise.plans.common import Tables
    from churnwise.plans.scoring import STORED_COLUMNS, rescore_all
    from churnwise.session import scratch_dir
    from churnwise.sources.store import TableStore

    acc, ev = _three_user_store(spark)
    names = FT.FEATURE_NAMES
    # One leaf whose log-odds give a probability just above 0.8, so every score is 80.
    nodes = spark.createDataFrame([("1.0", 0, 0, None, None, None, None, math.log(4) + 1e-9, 1.0, None)],
                                  "model_version string, tree_id int, node_id int, feature_index int, threshold double, "
                                  "left_child int, right_child int, leaf_value double, cover double, gain double")
    feats = spark.createDataFrame([("1.0", i, n, 0.0, 1.0, 0.0) for i, n in enumerate(names)],
                                  "model_version string, feature_index int, feature_name string, mean double, "
                                  "scale double, base_margin double")
    stored = spark.createDataFrame([
        ("s1", "1", 35, "low", None, None, None, None, "1.0", T, T, T),
        ("s2", "2", 80, "high", None, None, None, None, "1.0", T, T, T),
    ], "id string, user_id string, risk_score int, risk_tier string, top_drivers array<string>, shap_values string, "
       "reason string, recommended_action string, model_version string, scored_at timestamp, created_at timestamp, "
       "updated_at timestamp").select(*STORED_COLUMNS)
    t = Tables(spark, None, {"accounts": acc, "app_events": ev, "risk_scores": stored,
                             "model_nodes": nodes, "model_features": feats})
    store = TableStore(spark, scratch_dir(spark, "test-store"))
    result = rescore_all(t, T, store=store)
    s = result.summary.first()
    assert (s.scored, s.high, s.critical, s.medium, s.low) == (3, 3, 0, 0, 0)
    assert store.read("risk_scores").count() == 3
    assert {r.recommended_action for r in result.rows.collect()} == {S.REENGAGE_ACTION}
    assert S.critical_users(store.read("risk_scores")).count() == 0


def test_arrival_follows_files_by_name_then_rows(spark, tmp_path):
    from churnwise.sources.tables import with_arrival

    for name, first in (("b", 10), ("a", 20), ("c d", 0)):
        spark.range(first, first + 3).coalesce(1).write.parquet(str(tmp_path / "log.parquet" / name))
    rows = with_arrival(spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "log.parquet")))
    assert [r.id for r in rows.orderBy("arrival").collect()] == [20, 21, 22, 10, 11, 12, 0, 1, 2]
