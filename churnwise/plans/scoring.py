"""Scoring jobs: the nightly rescore, the backfill, score-table updates and model checks.

The plan for a rescore: store events are reduced to account grain (partial
aggregation), joined to accounts, scored by compiled tree expressions, attributed
by an Arrow-batched TreeSHAP UDF, and written as a new version of the scores table
(stored rows of rescored accounts are dropped with an anti join). The run's rows
are written once and read back, so the UDF never runs twice for one run.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.ids import uuid_from_key
from churnwise.functions.time import as_timestamp, whole_days
from churnwise.operators import scores as S
from churnwise.operators import trees as TR
from churnwise.operators.events import default_now
from churnwise.operators.features import live_features
from churnwise.operators.history import nightly_features
from churnwise.plans.common import Tables
from churnwise.session import scratch_dir
from churnwise.sources.model_store import load_saved_model, save_model
from churnwise.sources.store import TableStore

RUN_COLUMNS = [
    "user_id", "risk_score", "risk_tier", "top_drivers", "shap_values",
    "reason", "recommended_action", "model_version", "scored_at",
]
STORED_COLUMNS = [
    "id", "user_id", "risk_score", "risk_tier", "top_drivers", "shap_values", "reason",
    "recommended_action", "model_version", "scored_at", "created_at", "updated_at",
]


def load_frozen_model(t: Tables, version: str = TR.MODEL_VERSION) -> TR.TreeModel:
    return TR.load_model(t.store("model_nodes"), t.store("model_features"), version)


def resolve_now(t: Tables, now):
    """``now`` as an instant column; by default the latest store event."""
    return default_now(t.app_events, t.accounts) if now is None else as_timestamp(now)


def score_accounts(features: DataFrame, model: TR.TreeModel, now) -> DataFrame:
    """Score, attribution and drivers for live feature rows (which carry last_event_at)."""
    x = TR.scaled_columns(model, features)
    scored = features.select(
        "*",
        TR.margin_column(model, x).alias("margin"),
        TR.shap_column(model, features).alias("shap"),
    )
    prob = TR.probability(F.col("margin"))
    score = TR.risk_score(prob)
    return scored.select(
        "*",
        prob.alias("probability"),
        score.alias("risk_score"),
        TR.risk_tier(score).alias("risk_tier"),
        TR.shap_map(model, F.col("shap")).alias("shap_values"),
        TR.top_drivers(model, F.col("shap")).alias("top_drivers"),
        F.lit(model.version).alias("model_version"),
        now.alias("scored_at"),
    )


def with_rule_texts(scored: DataFrame, now) -> DataFrame:
    days = whole_days(F.col("last_event_at"), now)
    return scored.withColumn("reason", S.rule_reason(days, F.col("top_drivers"))).withColumn(
        "recommended_action", S.rule_action(F.col("risk_score"))
    )


def scorable(model: TR.TreeModel) -> F.Column:
    """Every model feature present in the row is a finite number; trees and attributions are then finite too.

    The check reads only input columns, so the filter stays cheap wherever the
    optimizer places it, and the trees run once per row.
    """
    ok = F.lit(True)
    for name in model.feature_names:
        ok = ok & F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) != F.lit(float("inf")))
    return ok


def run_rows(t: Tables, now=None, use_plan: bool = True, model: TR.TreeModel | None = None,
             features: DataFrame | None = None):
    """(rows, rejects): one scored row per account with store events, and accounts that could not be scored.

    ``features`` may be a stored snapshot of the live features (with activity columns).
    """
    model = model or load_frozen_model(t)
    now_col = resolve_now(t, now)
    feats = features if features is not None else live_features(
        t.app_events, t.accounts, now_col, use_plan=use_plan, keep_activity=True)
    ok = scorable(model)
    scored = with_rule_texts(score_accounts(feats.where(ok), model, now_col), now_col)
    rejects = feats.where(~ok).select("user_id", F.lit("features not finite").alias("error"))
    return scored.select(*RUN_COLUMNS), rejects


def as_stored(rows: DataFrame, kind: str, run: str = "") -> DataFrame:
    """Run rows in the stored layout: stable ids, attributions as JSON text, audit times.

    ``run`` tells apart runs that keep each other's rows and may share a ``now``.
    """
    return rows.select(
        uuid_from_key(F.lit(kind + run), F.col("user_id"), F.col("scored_at").cast("string")).alias("id"),
        "user_id", "risk_score", "risk_tier", "top_drivers",
        F.to_json("shap_values").alias("shap_values"),
        "reason", "recommended_action", "model_version", "scored_at",
        F.col("scored_at").alias("created_at"), F.col("scored_at").alias("updated_at"),
    )


def replace_scores(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows of accounts without a new row, plus the new rows (one per rescored account)."""
    # An anti join needs no de-duplicated key list.
    kept = stored.join(new_rows.select("user_id"), "user_id", "left_anti")
    return kept.select(*STORED_COLUMNS).unionByName(new_rows.select(*STORED_COLUMNS))


def score_table(t: Tables, store: TableStore) -> DataFrame:
    """The scores table of a store; a store without one starts from the given scores."""
    if not store.has("risk_scores"):
        store.commit({"risk_scores": t.risk_scores.select(*STORED_COLUMNS)})
    return store.read("risk_scores").select(*STORED_COLUMNS)


def append_scores(store: TableStore, new_rows: DataFrame) -> None:
    """Add rows to the scores table; the files it has stay as they are."""
    types = {f.name: f.dataType for f in store.read("risk_scores").schema}
    store.commit({}, append={"risk_scores": new_rows.select(*[F.col(c).cast(types[c]).alias(c) for c in types])})


@dataclass
class RescoreResult:
    rows: DataFrame
    summary: DataFrame
    rejects: DataFrame
    store: TableStore


def rescore_all(t: Tables, now=None, store: TableStore | None = None, use_plan: bool = True,
                mode: str = "replace", kind: str = "rescore", model: TR.TreeModel | None = None,
                totals: DataFrame | None = None) -> RescoreResult:
    """Score every account with events, write the run, then the updated scores table; summary with elapsed time.

    ``mode='replace'`` swaps each rescored account's stored rows for its new row;
    ``mode='append'`` keeps every stored row (the backfill). ``model`` is the frozen model
    unless given. The store also gets the summary, as ``<kind>_summary``. With ``totals``, kept
    per account over all events (see ``live_features``), ``now`` must be given too.
    """
    started = time.time()
    store = store or TableStore(t.spark, scratch_dir(t.spark, "store"))
    now_col = resolve_now(t, now)
    # The run's feature snapshot is written once; scores and rejects both read it.
    store.commit({f"{kind}_features": live_features(t.app_events, t.accounts, now_col, use_plan=use_plan,
                                                     keep_activity=True, totals=totals)})
    rows, rejects = run_rows(t, now_col, use_plan, model, features=store.read(f"{kind}_features"))
    if mode == "replace":
        base = store.read("risk_scores") if store.has("risk_scores") else t.risk_scores
        store.commit({f"{kind}_run": as_stored(rows, kind), f"{kind}_rejects": rejects})
        run = store.read(f"{kind}_run")
        store.commit({"risk_scores": replace_scores(base, run)})
    else:
        # The table grows with every append, so its row count names the run.
        run_id = f"-{score_table(t, store).count()}"
        store.commit({f"{kind}_run": as_stored(rows, kind, run_id), f"{kind}_rejects": rejects})
        run = store.read(f"{kind}_run")
        append_scores(store, run)
    run_rows_out = run.select(
        "user_id", "risk_score", "risk_tier", "top_drivers",
        F.from_json("shap_values", "map<string,double>").alias("shap_values"),
        "reason", "recommended_action", "model_version", "scored_at",
    )
    elapsed = time.time() - started
    store.commit({f"{kind}_summary": S.tier_counts(run_rows_out).withColumn("elapsed_seconds", F.lit(elapsed))})
    return RescoreResult(run_rows_out, store.read(f"{kind}_summary"), store.read(f"{kind}_rejects"), store)


def rebuild_score_history(t: Tables, store: TableStore | None = None, model: TR.TreeModel | None = None) -> DataFrame:
    """Every account's score on every past night, written as the table ``score_history``; stored scores stay.

    Each night has the rows that its rescore would have had with the events landed by then,
    and with today's accounts, plans and model.
    """
    store = store or TableStore(t.spark, scratch_dir(t.spark, "store"))
    store.commit({"score_history_features": nightly_features(t.app_events, t.accounts)})
    rows, rejects = run_rows(t, F.col("run_at"), model=model, features=store.read("score_history_features"))
    store.commit({"score_history": rows, "score_history_rejects": rejects})
    return store.read("score_history")


# ------------------------------------------------------------- runners --

def run_live_features(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The eight live model features for every known account with store events."""
    t = Tables(spark, data_dir)
    return live_features(t.app_events, t.accounts, resolve_now(t, now) if now is not None else None)


def run_score_features(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Frozen-model margin, probability, 0-100 score and tier for every account with events."""
    t = Tables(spark, data_dir)
    model = load_frozen_model(t)
    feats = live_features(t.app_events, t.accounts, resolve_now(t, now))
    return TR.score_features(feats, model)


def run_shap_attributions(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Exact TreeSHAP attributions (log-odds) and the expected value for every scored account."""
    t = Tables(spark, data_dir)
    model = load_frozen_model(t)
    feats = live_features(t.app_events, t.accounts, resolve_now(t, now))
    return TR.shap_attributions(feats, model)


def run_top_drivers(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The three features with the largest absolute attribution for every scored account."""
    t = Tables(spark, data_dir)
    model = load_frozen_model(t)
    feats = live_features(t.app_events, t.accounts, resolve_now(t, now))
    return feats.select("user_id", TR.top_drivers(model, TR.shap_column(model, feats)).alias("top_drivers"))


def run_global_importance(spark: SparkSession, data_dir: str, now=None, n: int = 5) -> DataFrame:
    """Top features by mean absolute attribution over all scored accounts."""
    t = Tables(spark, data_dir)
    model = load_frozen_model(t)
    return TR.global_importance(run_shap_attributions(spark, data_dir, now), model, n)


def run_gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen model's features ranked by normalised mean split gain."""
    t = Tables(spark, data_dir)
    return TR.gain_importance(t.store("model_nodes"), t.store("model_features"))


def run_rescore_all(spark: SparkSession, data_dir: str, now=None, model_dir: str | None = None,
                    version: str = TR.MODEL_VERSION) -> DataFrame:
    """Nightly rescore: score and explain every account with events, replace its stored scores, return the run.

    ``model_dir`` and ``version`` name a saved model, such as a newly trained one; without
    them the frozen model of the data folder scores.
    """
    t = Tables(spark, data_dir)
    model = load_saved_model(spark, model_dir, version) if model_dir else load_frozen_model(t, version)
    return rescore_all(t, now, model=model).rows


def run_backfill_scores(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Score every account with events as free plan and append the rows to the stored scores."""
    return rescore_all(Tables(spark, data_dir), now, use_plan=False, mode="append", kind="backfill").rows


def run_tier_counts(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Accounts scored in a run, in total and per risk tier."""
    t = Tables(spark, data_dir)
    rows, _ = run_rows(t, now)
    return S.tier_counts(rows)


def run_tier_band_check(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The run's tier shares checked against the target bands."""
    return S.tier_band_check(run_tier_counts(spark, data_dir, now))


def run_alert_digest(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Rescore, then compose the alert from the run's counts and the written scores; write it to an outbox."""
    result = rescore_all(Tables(spark, data_dir), now)
    counts = S.tier_counts(result.rows)
    scores = result.store.read("risk_scores")
    result.store.commit({"alert_outbox": S.alert_digest(counts, scores), "alert_outbox_pages": S.alert_pages(counts, scores)})
    return result.store.read("alert_outbox")


def run_replace_scores(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The scores table after a rescore replaced each rescored account's rows."""
    result = rescore_all(Tables(spark, data_dir), now)
    return result.store.read("risk_scores").select(*[c for c in STORED_COLUMNS if c not in ("shap_values", "created_at", "updated_at")])


def run_append_scores(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The scores table after a backfill appended its rows."""
    result = rescore_all(Tables(spark, data_dir), now, use_plan=False, mode="append", kind="backfill")
    return result.store.read("risk_scores").select(*[c for c in STORED_COLUMNS if c not in ("shap_values", "created_at", "updated_at")])


def run_rule_explanation(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Rule-based reason and action for every stored score of an account with events."""
    from churnwise.operators.events import known_account_grain, latest_activity

    t = Tables(spark, data_dir)
    last = known_account_grain(latest_activity(t.app_events), t.accounts)
    return S.rule_explanation(t.risk_scores, last, resolve_now(t, now))


def run_model_roundtrip(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Save the frozen model, reload it and score every account with events from the saved copy."""
    t = Tables(spark, data_dir)
    directory = scratch_dir(spark, "model")
    save_model(spark, t.store("model_nodes"), t.store("model_features"), directory, TR.MODEL_VERSION)
    model = load_saved_model(spark, directory, TR.MODEL_VERSION)
    feats = live_features(t.app_events, t.accounts, resolve_now(t, now))
    x = TR.scaled_columns(model, feats)
    margin = TR.margin_column(model, x)
    return feats.select(
        "user_id",
        TR.risk_score(TR.probability(margin)).alias("risk_score"),
        TR.shap_map(model, TR.shap_column(model, feats)).alias("shap_values"),
        F.lit(model.version).alias("model_version"),
    )



def score_users(t: Tables, now=None, provider=None, store: TableStore | None = None):
    """On-demand scoring of requested ids: resolve, score valid ones, explain through the provider, append.

    Returns (scored rows keyed by request_id, rejected requests with their status).
    Features use the same ``now`` as the nightly run; events are narrowed to the
    requested accounts before they are aggregated. Replies are recorded per request and
    ``now``: running again on the same ``store`` asks for the missing ones only, and adds
    no score twice. A task that is repeated does not ask again either.
    """
    from churnwise.operators import explain as X
    from churnwise.operators.events import user_context

    spark = t.spark
    store = store or TableStore(spark, scratch_dir(spark, "store"))
    model = load_frozen_model(t)
    now_col = resolve_now(t, now)
    resolved = S.resolve_score_requests(t.store("score_requests"), t.accounts, t.app_events)
    ok = resolved.where(F.col("status") == "ok")
    rejected = resolved.where(F.col("status") != "ok")
    wanted = ok.select("user_id").distinct()
    events = t.app_events.join(wanted, "user_id", "left_semi")
    feats = live_features(events, t.accounts, now_col, keep_activity=True)
    scored = score_accounts(feats.where(scorable(model)), model, now_col)
    per_request = ok.join(scored, "user_id", "inner").select(
        F.concat_ws("@", F.col("request_id").cast("string"), F.col("scored_at").cast("string")).alias("id"), "request_id", "user_id", "risk_score", "risk_tier",
        "top_drivers", F.to_json("shap_values").alias("shap_values"), "model_version", "scored_at",
    )
    store.commit({"score_requests_scored": per_request})
    per_request = store.read("score_requests_scored")
    context = user_context(events, t.accounts, now_col)
    prompts = X.explanation_prompts(per_request, context)
    if store.has("score_request_explanations"):
        prompts = prompts.join(store.read("score_request_explanations").select("id"), "id", "left_anti")
    store.commit({}, append={"score_request_explanations": X.explain(prompts, provider, ledger=f"{store.root}/provider_calls")})
    explained = store.read("score_request_explanations")
    rows = per_request.join(explained, "id", "inner").select(
        "request_id", "user_id", "risk_score", "risk_tier", "top_drivers",
        F.from_json("shap_values", "map<string,double>").alias("shap_values"),
        F.col("reason"), F.col("action").alias("recommended_action"), "model_version", "scored_at",
    )
    new_rows = rows.select(
        uuid_from_key(F.lit("on-demand"), F.col("request_id").cast("string"), F.col("scored_at").cast("string")).alias("id"),
        "user_id", "risk_score", "risk_tier", "top_drivers", F.to_json("shap_values").alias("shap_values"),
        "reason", "recommended_action", "model_version", "scored_at",
        F.col("scored_at").alias("created_at"), F.col("scored_at").alias("updated_at"),
    )
    append_scores(store, new_rows.join(score_table(t, store).select("id"), "id", "left_anti"))
    store.commit({"score_request_rejects": rejected})
    return rows, rejected


def run_score_users(spark: SparkSession, data_dir: str, now=None, provider=None) -> DataFrame:
    """On-demand scoring of the requested account ids, explained through the provider and appended."""
    rows, _ = score_users(Tables(spark, data_dir), now, provider)
    return rows


def run_rebuild_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores that each past night's run would have given, which later runs have replaced."""
    return rebuild_score_history(Tables(spark, data_dir))
