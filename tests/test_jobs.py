"""End-to-end jobs: rescoring, score-table versions, the model bundle, streaming and loading."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.operators import trees as TR
from churnwise.plans import ingest, reports, scoring, training
from churnwise.plans.common import Tables
from churnwise.session import scratch_dir
from churnwise.sources.model_store import load_saved_model, save_model
from churnwise.sources.store import StoreError, TableStore
from churnwise.streaming.incremental import incremental_rescore, landed_events


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted((r.user_id, r.risk_score, r.risk_tier, tuple(r.top_drivers), r.reason, r.recommended_action)
                  for r in df.collect())


def test_rescore_replaces_and_is_idempotent(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    store = TableStore(spark, scratch_dir(spark, "test-store"))
    first = scoring.rescore_all(t, store=store)
    table1 = store.read("risk_scores")
    scored_users = {r.user_id for r in first.rows.collect()}
    per_user = {r.user_id: r["count"] for r in table1.groupBy("user_id").count().collect()}
    assert all(per_user[u] == 1 for u in scored_users)
    others = t.risk_scores.join(first.rows.select("user_id"), "user_id", "left_anti")
    assert table1.join(first.rows.select("user_id"), "user_id", "left_anti").count() == others.count()
    second = scoring.rescore_all(t, store=store)
    table2 = store.read("risk_scores")
    cols = ["id", "user_id", "risk_score", "reason", "scored_at"]
    assert sorted(table1.select(*cols).collect()) == sorted(table2.select(*cols).collect())
    s = second.summary.first()
    assert s.scored == s.critical + s.high + s.medium + s.low == len(scored_users)


def test_backfill_appends_and_scores_as_free(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    result = scoring.rescore_all(t, use_plan=False, mode="append", kind="backfill")
    table = result.store.read("risk_scores")
    assert table.count() == t.risk_scores.count() + result.rows.count()
    flags = scoring.live_features(t.app_events, t.accounts, use_plan=False).select("subscription_level").distinct()
    assert [r[0] for r in flags.collect()] == [0.0]


def test_appends_leave_files_and_get_fresh_ids(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    store = TableStore(spark, scratch_dir(spark, "test-store"))
    scoring.rescore_all(t, use_plan=False, mode="append", kind="backfill", store=store)
    before = set(store.read("risk_scores").inputFiles())
    result = scoring.rescore_all(t, use_plan=False, mode="append", kind="backfill", store=store)
    table = store.read("risk_scores")
    assert before < set(table.inputFiles())
    assert table.count() == t.risk_scores.count() + 2 * result.rows.count()
    assert table.select("id").distinct().count() == table.count()
    assert store.read("backfill_summary").first().scored == result.rows.count()


def test_rescore_with_a_saved_model_names_its_version(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    directory = scratch_dir(spark, "test-model")
    nodes, feats = (t.store(n).withColumn("model_version", F.lit("2.0")) for n in ("model_nodes", "model_features"))
    save_model(spark, nodes, feats, directory, "2.0")
    rows = scoring.run_rescore_all(spark, tiny_dir, model_dir=directory, version="2.0")
    assert {r.model_version for r in rows.collect()} == {"2.0"}


def test_rescore_uses_a_newly_trained_model(spark, tiny_dir):
    trained = training.train_churn_model(Tables(spark, tiny_dir), model_dir=scratch_dir(spark, "test-model"))
    rows = scoring.run_rescore_all(spark, tiny_dir, model_dir=trained.model_dir, version=training.TRAINED_VERSION)
    assert {r.model_version for r in rows.collect()} == {training.TRAINED_VERSION}


def test_ingest_stores_its_reports(spark, tiny_dir):
    load, result, bands = ingest.ingest_event_log(Tables(spark, tiny_dir))
    lines = Tables(spark, tiny_dir).store("log_lines").count()
    read = ingest.read_event_log_tolerant(Tables(spark, tiny_dir).store("log_lines"))[0].count()
    skipped = load.store.read("skipped_lines").select(F.sum(F.col("blank_lines") + F.col("malformed_lines")))
    assert skipped.first()[0] == lines - read
    assert load.store.read("tier_bands").count() == bands.count() > 0
    assert load.store.read("rescore_summary").first().scored == result.rows.count()


def test_store_keeps_last_version_when_a_write_fails(spark):
    store = TableStore(spark, scratch_dir(spark, "test-store"))
    store.commit({"t": spark.range(3)})
    failing = spark.range(3).select(F.assert_true(F.col("id") > 100).alias("x"))
    with pytest.raises(Exception):
        store.commit({"t": failing})
    assert store.read("t").count() == 3
    with pytest.raises(StoreError):
        store.read("missing")


def test_model_roundtrip_scores_identically(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    nodes, feats = t.store("model_nodes"), t.store("model_features")
    directory = scratch_dir(spark, "test-model")
    save_model(spark, nodes, feats, directory, "1.0")
    a = TR.load_model(nodes, feats)
    b = load_saved_model(spark, directory, "1.0")
    assert (a.feature_names, a.means, a.scales, a.base_margin) == (b.feature_names, b.means, b.scales, b.base_margin)
    assert [sorted(vars(n).items()) for tree in a.trees for n in tree.values()] == \
        [sorted(vars(n).items()) for tree in b.trees for n in tree.values()]
    with pytest.raises(TR.ModelError):
        load_saved_model(spark, scratch_dir(spark, "test-empty-model"), "1.0")


def test_streaming_rescore_equals_batch_and_survives_restart(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    source = f"{tiny_dir}/app_events*.parquet"
    state = scratch_dir(spark, "test-incremental")
    first = incremental_rescore(t, source, state_root=state)
    again = incremental_rescore(t, source, state_root=state)
    batch = scoring.rescore_all(t)
    assert _rows(first.rescore.rows) == _rows(batch.rows) == _rows(again.rescore.rows)


def test_reload_counts_and_replaces_store(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    load = ingest.reload_tables(t)
    c = load.counts.first()
    rows, _ = ingest.read_event_log_tolerant(t.store("log_lines"))
    kept = rows.where((F.col("userId") != "") & F.col("ts").isNotNull())
    assert c.events_loaded == kept.count()
    assert c.users_loaded == kept.select("userId").distinct().count()
    assert load.store.read("risk_scores").count() == 0
    assert load.store.read("app_events").count() == c.events_loaded
    assert load.store.read("accounts").count() == c.users_loaded


def test_purge_removes_the_named_accounts_only(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    ids = [r.id for r in t.accounts.orderBy("id").limit(3).collect()] + ["unknown"]
    summary = {r.table_name: (r.rows_removed, r.rows_kept) for r in reports.run_purge_users(spark, tiny_dir, ids).collect()}
    for name, df, key in (("accounts", t.accounts, "id"), ("app_events", t.app_events, "user_id"), ("risk_scores", t.risk_scores, "user_id")):
        gone = sum(r[0] in ids for r in df.select(key).collect())
        assert summary[name] == (gone, df.count() - gone)
    assert summary["accounts"][0] == 3
    assert all(r.rows_removed == 0 for r in reports.run_purge_users(spark, tiny_dir).collect())


def test_score_users_with_stub_provider(spark, tiny_dir):
    # A stand-in provider; its reply is made up for the test.
    def provider(prompt):
        return '{"reason": "Usage dropped.", "action": "Offer a call."}'

    def unreachable(prompt):
        raise AssertionError("asked again")

    store = TableStore(spark, scratch_dir(spark, "test-store"))
    rows, rejected = scoring.score_users(Tables(spark, tiny_dir), provider=provider, store=store)
    stored = store.read("risk_scores").count()
    again, _ = scoring.score_users(Tables(spark, tiny_dir), provider=unreachable, store=store)
    assert {r.reason for r in again.collect()} == {"Usage dropped."}
    assert store.read("risk_scores").count() == stored
    got = rows.collect()
    assert got and all(r.reason == "Usage dropped." and r.recommended_action == "Offer a call." for r in got)
    statuses = {r.status for r in rejected.collect()}
    assert "ok" not in statuses


def test_streaming_over_several_landing_files_with_replayed_events(spark, tiny_dir, tmp_path):
    t = Tables(spark, tiny_dir)
    events = t.app_events
    # Land the table as three files in landing order, then a file of repeated earlier events.
    ordered = events.withColumn("_q", F.ntile(3).over(Window.orderBy("created_at", "id")))
    landing = tmp_path / "landing"
    for q in (1, 2, 3):
        ordered.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(str(landing / f"part{q}"))
    state = scratch_dir(spark, "test-incremental")
    source = str(landing / "part*")
    first = incremental_rescore(t, source, state_root=state)
    events.limit(50).coalesce(1).write.parquet(str(landing / "part4"))
    again = incremental_rescore(t, source, state_root=state)
    batch = scoring.rescore_all(t)
    assert _rows(first.rescore.rows) == _rows(batch.rows) == _rows(again.rescore.rows)


def test_new_events_are_added_to_kept_totals(spark, tiny_dir, tmp_path):
    t = Tables(spark, tiny_dir)
    events = t.app_events.distinct().withColumn("_q", F.ntile(3).over(Window.orderBy("created_at", "id"))).cache()
    part = lambda *q: events.where(F.col("_q").isin(*q)).drop("_q").coalesce(1)
    landing, state = tmp_path / "landing", scratch_dir(spark, "test-totals")
    for i, own in enumerate(((1,), (3, 1), (2,))):
        # Late events and copies of landed ones come in later runs.
        part(*own).write.parquet(str(landing / f"part{i}"))
        result = incremental_rescore(t, str(landing / "part*"), state_root=state)
        seen = {0: (1,), 1: (1, 3), 2: (1, 2, 3)}[i]
        assert _rows(result.rescore.rows) == _rows(scoring.rescore_all(t.with_tables(app_events=part(*seen))).rows)
    landed = landed_events(spark, result.event_root)
    assert landed.count() == landed.select("id").distinct().count() == events.count()
    totals = TableStore(spark, f"{state}/totals").read("account_totals")
    assert totals.agg(F.sum("n_events")).first()[0] == events.count()
