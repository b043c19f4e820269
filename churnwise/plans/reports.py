"""Profiling, indicator and explanation reports, and the score-table queries."""

from __future__ import annotations

from collections.abc import Callable

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import cleaning as C
from churnwise.operators import explain as X
from churnwise.operators import features as FT
from churnwise.operators import profiling as P
from churnwise.operators import merging as M
from churnwise.operators import scores as S
from churnwise.operators.events import known_account_grain, latest_activity, user_context, user_event_history
from churnwise.plans.common import Tables
from churnwise.plans.scoring import resolve_now
from churnwise.session import scratch_dir
from churnwise.sources.store import TableStore
from churnwise.functions.jsonx import json_object

# ----------------------------------------------------------- training features --


def training_table(t: Tables, obs=None, point_in_time: bool = False) -> DataFrame:
    """The per-user training matrix, written once and read back.

    Profiling and training read this user-grain table instead of recomputing the
    features from the raw log in every branch of their plans.
    """
    store = TableStore(t.spark, scratch_dir(t.spark, "training-features"))
    store.commit({"training_features": FT.training_features(t.delivered_log, obs, point_in_time)})
    return store.read("training_features")


def run_training_features(spark: SparkSession, data_dir: str, obs=None) -> DataFrame:
    """The per-user training matrix (eight features and the label), written once and read back."""
    return training_table(Tables(spark, data_dir), obs)


# Default observation time of the registered point-in-time run: 2025-04-01 00:00:00 UTC.
POINT_IN_TIME_OBS = "2025-04-01 00:00:00"
POINT_IN_TIME_OBS_MS = 1_743_465_600_000


def run_point_in_time_training_features(spark: SparkSession, data_dir: str, obs=POINT_IN_TIME_OBS) -> DataFrame:
    """Training matrix from rows up to obs only; labels from the whole history."""
    return training_table(Tables(spark, data_dir), obs, point_in_time=True)


def run_recency_days(spark: SparkSession, data_dir: str, obs=None) -> DataFrame:
    """Whole days from each user's last cleaned event to the observation time."""
    return FT.training_features(Tables(spark, data_dir).listen_log, obs).select("userId", F.col("days_since_last_activity").alias("days"))


def run_recent_session_count(spark: SparkSession, data_dir: str, obs=None) -> DataFrame:
    """Distinct session ids per user in the 30 days up to the observation time."""
    return FT.training_features(Tables(spark, data_dir).listen_log, obs).select("userId", F.col("session_count_30d").alias("sessions"))


def run_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time song, thumbs-up, thumbs-down and playlist counts per user."""
    return FT.training_features(Tables(spark, data_dir).listen_log).select(
        "userId", "songs_played_total", "thumbs_up_count", "thumbs_down_count", "add_to_playlist_count"
    )


def run_avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session length in minutes per user."""
    return FT.training_features(Tables(spark, data_dir).listen_log).select("userId", F.col("avg_session_duration_min").alias("minutes"))


def latest_level(log: DataFrame) -> DataFrame:
    """(userId, level, subscription_level): the level on each user's latest cleaned row (ts, then delivery order)."""
    complete = FT.complete_rows(log)
    key = FT.latest_row_key(complete)
    per_user = complete.groupBy("userId").agg(F.max_by("level", key).alias("level"))
    return per_user.select("userId", "level", FT.paid_flag(F.col("level")).alias("subscription_level"))


def run_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level on each user's latest cleaned row and the paid flag it gives."""
    return latest_level(Tables(spark, data_dir).delivered_log)


# ---------------------------------------------------------------- live side --

def run_live_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-use, ticket-sentiment and playlist counters per known account."""
    t = Tables(spark, data_dir)
    return known_account_grain(FT.live_event_counts(t.app_events), t.accounts).select(
        "user_id", "songs_played_total", "thumbs_up_count", "thumbs_down_count", "add_to_playlist_count"
    )


def run_span_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days spanned by an account's events x 1440 / event count."""
    t = Tables(spark, data_dir)
    c = known_account_grain(FT.live_event_counts(t.app_events), t.accounts)
    return c.select("user_id", FT.span_minutes(F.col("first_event_at"), F.col("last_event_at"), F.col("n_events")).alias("minutes"))


def run_plan_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying (1) or free (0) per account."""
    return Tables(spark, data_dir).accounts.select("id", FT.plan_flag(F.col("plan_type")).alias("subscription_level"))


def run_gap_sessions(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Recent sessions per known account, split at gaps over 30 minutes."""
    t = Tables(spark, data_dir)
    users = known_account_grain(latest_activity(t.app_events), t.accounts).select("user_id")
    return FT.gap_sessions(t.app_events, resolve_now(t, now), users)


def run_user_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store event of a known account with the account's plan and signup date."""
    t = Tables(spark, data_dir)
    return user_event_history(t.app_events, t.accounts)


def run_user_context(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Plan, days since signup and days since the latest event per account with events."""
    t = Tables(spark, data_dir)
    return user_context(t.app_events, t.accounts, resolve_now(t, now))


# ------------------------------------------------------------------ profiling --

def run_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and group (churned, active, all): n, mean, median, deviation, range."""
    return P.feature_statistics(run_training_features(spark, data_dir))


def run_churn_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of each feature and the churn rate at or below them."""
    return P.churn_by_percentile(run_training_features(spark, data_dir))


def run_churn_by_percentile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles (bounded rank error) with exact churn rates."""
    return P.churn_by_percentile_approx(run_training_features(spark, data_dir))


def run_mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned mean minus active mean per feature."""
    return P.mean_difference(run_training_features(spark, data_dir))


def run_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with churn."""
    return P.feature_correlation(run_training_features(spark, data_dir))


def run_risk_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate at or above each feature's median over the overall rate."""
    return P.risk_multiplier(run_training_features(spark, data_dir))


def run_top_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features most correlated with churn, with multiplier and insight."""
    feats = run_training_features(spark, data_dir)
    return P.top_indicators(P.feature_correlation(feats), P.risk_multiplier(feats))


# ---------------------------------------------------------- indicator analysis --

def statistics_brief(stats: DataFrame, differences: DataFrame, churn_rate: F.Column) -> DataFrame:
    """One row holding the text brief of feature statistics sent to the provider."""
    per_feature = stats.groupBy("feature").agg(
        F.sort_array(F.collect_list(F.struct(
            "grp", F.format_string("%s: n=%d mean=%.3f median=%.3f std=%.3f", "grp", "n", "mean", "median", "std").alias("t")
        ))).alias("rows"),
        F.first("min_all").alias("min_all"), F.first("max_all").alias("max_all"),
    ).join(differences, "feature")
    lines = per_feature.select(F.format_string(
        "%s (range %.3f..%.3f, churned minus active %.3f): %s", "feature", "min_all", "max_all", "difference",
        F.array_join(F.transform("rows", lambda r: r["t"]), "; "),
    ).alias("line"), "feature")
    body = lines.agg(F.array_join(F.sort_array(F.collect_list(F.struct("feature", "line"))).getField("line"), "\n").alias("body"))
    return body.select(F.concat(
        F.lit("Churn indicator analysis for a music-streaming product.\n"),
        F.format_string("Overall churn rate: %.4f\n", churn_rate),
        F.col("body"),
        F.lit('\nReply with a JSON object: {"top_indicators": [{"feature", "insight", "risk_multiplier"}], '
              '"summary": string, "recommended_features": [feature names]}.'),
    ).alias("prompt"))


def indicator_analysis(features: DataFrame, provider: Callable[[str], str] | None = None) -> DataFrame:
    """(rank, feature, insight, risk_multiplier, source): provider indicators, or the correlation ranking on any failure."""
    fallback = P.top_indicators(P.feature_correlation(features), P.risk_multiplier(features)).select(
        "rank", "feature", "insight", "risk_multiplier", F.lit("fallback").alias("source")
    )
    if provider is None:
        return fallback
    stats = P.feature_statistics(features)
    brief = statistics_brief(stats, P.mean_difference(features), features.select(F.avg("churn")).scalar())
    called = X.call_provider(brief.select(F.lit("indicators").alias("id"), "prompt"), provider)
    value = X.strict_json(X.extract_json_candidate(F.col("reply")))
    kind = lambda v, path: F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    text = lambda v, path: F.coalesce(kind(v, path) == "STRING", F.lit(False)) & F.coalesce(F.trim(F.try_variant_get(v, path, "string")) != "", F.lit(False))
    number = lambda v, path: F.coalesce(kind(v, path).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.lit(False))
    whole = lambda v: text(v, "$.feature") & text(v, "$.insight") & number(v, "$.risk_multiplier")
    found = F.try_variant_get(value, "$.top_indicators", "array<variant>")
    # One incomplete indicator makes the whole reply unusable.
    usable = (
        text(value, "$.summary") & F.try_variant_get(value, "$.recommended_features", "array<string>").isNotNull()
        & (F.size(found) > 0) & F.forall(found, whole)
    )
    items = F.try_variant_get(value, "$.top_indicators", "array<struct<feature:string,insight:string,risk_multiplier:double>>")
    known = F.filter(items, lambda item: item["feature"].isin(*FT.FEATURE_NAMES))
    parsed = called.where(F.coalesce(usable, F.lit(False))).select(F.posexplode(known).alias("i", "item")).select(
        (F.col("i") + 1).cast("int").alias("rank"), "item.feature", "item.insight", "item.risk_multiplier",
        F.lit("provider").alias("source"),
    )
    store = TableStore(features.sparkSession, scratch_dir(features.sparkSession, "indicators"))
    store.commit({"provider_indicators": parsed})
    got = store.read("provider_indicators")
    return got if not got.isEmpty() else fallback


def run_indicator_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn indicators from the provider, or the correlation ranking without one."""
    return indicator_analysis(run_training_features(spark, data_dir))


def indicator_report(t: Tables, provider=None) -> DataFrame:
    """One JSON document: generation time, dataset summary, feature statistics, percentile churn and indicators.

    Every part is a small table (one row, or a few rows per feature); they are
    nested with ``collect_list`` into one row and written as JSON.
    """
    feats = training_table(t)
    summary = C.dataset_summary(t.listen_log).withColumn("churn_rate_users", F.round("churn_rate_users", 4))
    stats = P.feature_statistics(feats)
    pct = P.churn_by_percentile(feats).select(
        "feature", "percentile", F.round("value", 2).alias("value"), F.round("churn_rate", 4).alias("churn_rate")
    )
    analysis = indicator_analysis(feats, provider)
    doc = summary.select(
        F.current_timestamp().alias("generated_at"),
        F.struct(*summary.columns).alias("dataset_summary"),
        stats.select(F.collect_list(F.struct(*stats.columns))).scalar().alias("feature_statistics"),
        pct.select(F.collect_list(F.struct(*pct.columns))).scalar().alias("churn_by_percentile"),
        analysis.select(F.sort_array(F.collect_list(F.struct(*analysis.columns)))).scalar().alias("indicator_analysis"),
    )
    return doc


def run_indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report, write it as one JSON document and return it."""
    t = Tables(spark, data_dir)
    doc = indicator_report(t)
    path = scratch_dir(spark, "indicator-report")
    doc.coalesce(1).write.json(path)
    return spark.read.schema(doc.schema).json(path)


# --------------------------------------------------------------- score lists --

def run_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent stored score row."""
    return S.latest_scores(Tables(spark, data_dir).risk_scores).drop("created_at", "updated_at")


def run_at_risk_users(spark: SparkSession, data_dir: str, threshold: int = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Stored score rows at or above the threshold."""
    return S.at_risk_users(Tables(spark, data_dir).risk_scores, threshold)


def run_at_risk_latest_users(spark: SparkSession, data_dir: str, threshold: int = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Each user's latest score row, kept when at or above the threshold."""
    return S.at_risk_latest_users(Tables(spark, data_dir).risk_scores, threshold)


def run_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per (previous tier, latest tier) pair in the stored score history."""
    return S.tier_transitions(Tables(spark, data_dir).risk_scores)


def run_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and scoring day: number of scores, mean score and tier shares."""
    return S.score_drift(Tables(spark, data_dir).risk_scores)


def run_critical_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored score rows whose tier is critical."""
    return S.critical_users(Tables(spark, data_dir).risk_scores)


def run_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier recomputed from each stored score."""
    return S.tier_of_scores(Tables(spark, data_dir).risk_scores)


def run_apply_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feedback, write the updated scores and the rejects, and return the changed rows."""
    t = Tables(spark, data_dir)
    updated, table, rejected = S.apply_feedback(t.risk_scores, t.store("csm_feedback"))
    store = TableStore(spark, scratch_dir(spark, "store"))
    store.commit({"risk_scores": table, "feedback_rejects": rejected})
    return updated


def run_validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every constraint violation in the store, by table, rule and key."""
    t = Tables(spark, data_dir)
    return S.validate_tables(t.accounts, t.app_events, t.risk_scores)


def run_resolve_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and canonical account id of every on-demand scoring request."""
    t = Tables(spark, data_dir)
    return S.resolve_score_requests(t.store("score_requests"), t.accounts, t.app_events)


def run_purge_users(spark: SparkSession, data_dir: str, ids: Iterable[str] | DataFrame = ()) -> DataFrame:
    """Purge the accounts named by ``ids`` (texts, or a table with ``user_id``); without any, nothing is removed.

    All three tables are written together. Returns what was removed and kept in each.
    """
    t = Tables(spark, data_dir)
    if not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(i,) for i in ids], "user_id string")
    before = {"accounts": t.accounts, "app_events": t.app_events, "risk_scores": t.risk_scores}
    a, e, s = S.purge_users(t.accounts, t.app_events, t.risk_scores, ids)
    store = TableStore(spark, scratch_dir(spark, "store"))
    store.commit({"accounts": a, "app_events": e, "risk_scores": s})
    after = {n: store.read(n) for n in before}
    return S.purge_summary(before, after)


def read_report(t: Tables) -> DataFrame:
    """(table_name, row_count, distinct_ids, filled) after reading each store table with its fixed schema.

    ``filled`` counts the values of every column, so each one is really read and cast.
    """
    scores = t.risk_scores.withColumn(
        "shap_values", F.try_variant_get(json_object(F.col("shap_values")), "$", "map<string,double>")
    )
    parts = []
    for name, df in (("accounts", t.accounts), ("app_events", t.app_events), ("risk_scores", scores)):
        filled = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.count(c))])
        # Ids are counted from a distinct list, which spares the other counts an expand step.
        ids = df.select("id").distinct().select(F.count("id")).scalar()
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), ids.alias("distinct_ids"), filled.alias("filled")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_read_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, row_count, distinct_ids) of the store tables; the full report goes to a store."""
    store = TableStore(spark, scratch_dir(spark, "read-report"))
    store.commit({"read_report": read_report(Tables(spark, data_dir))})
    return store.read("read_report").drop("filled")


# ---------------------------------------------------------------- explanations --

def explanation_prompts_for(t: Tables, now=None) -> DataFrame:
    """Prompts for every stored score row, with account context at ``now``."""
    ctx = user_context(t.app_events, t.accounts, resolve_now(t, now))
    return X.explanation_prompts(t.risk_scores, ctx)


def run_explanation_prompts(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """One explanation prompt per stored score row."""
    return explanation_prompts_for(Tables(spark, data_dir), now)


def run_parse_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason and action parsed from explanation replies, with the fallback flag."""
    return X.parse_explanations(Tables(spark, data_dir).store("provider_replies"))


def run_extract_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON payload found in each provider reply."""
    return X.extract_json_payload(Tables(spark, data_dir).store("provider_replies"))


def explain_users(t: Tables, provider=None, now=None) -> DataFrame:
    """(id, reason, action, error) per score row; provider results are written once, then read back."""
    store = TableStore(t.spark, scratch_dir(t.spark, "explanations"))
    result = X.explain(explanation_prompts_for(t, now), provider, ledger=f"{store.root}/provider_calls")
    store.commit({"explanations": result})
    return store.read("explanations")


def run_explain_users(spark: SparkSession, data_dir: str, now=None, provider=None) -> DataFrame:
    """Provider explanation (reason, action) for every stored score row, with fallbacks."""
    return explain_users(Tables(spark, data_dir), provider, now).select("id", "reason", "action")


def run_merge_duplicate_accounts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge accounts of one person; returns what moved from each merged account.

    The accounts and all tables that name them are written together.
    """
    t = Tables(spark, data_dir)
    store = store or TableStore(spark, scratch_dir(spark, "store"))
    store.commit({"merged_accounts": M.duplicate_accounts(t.accounts)})
    merged, owned = store.read("merged_accounts"), {name: t.store(name) for name in M.OWNED}
    store.commit(M.merge_accounts(t.accounts, owned, merged))
    return M.merge_report(merged, owned)
