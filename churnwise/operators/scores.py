"""Operators over stored churn scores: lists, latest rows, feedback, tier mix, alerts, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.ids import canonical_uuid
from churnwise.functions.time import whole_days
from churnwise.operators.trees import risk_tier

DEFAULT_THRESHOLD = 70
TIERS = ("critical", "high", "medium", "low")
# Target share of each tier in a run, in percent (inclusive); low has no band.
TIER_BANDS = {"critical": (5.0, 10.0), "high": (15.0, 20.0), "medium": (30.0, 40.0)}
# Rule-based texts.
REENGAGE_ACTION = "Send re-engagement email with personalized offer"
MONITOR_ACTION = "Monitor activity over next 2 weeks"
REENGAGE_FROM = 70
# Allowed values of the store's enumerations.
PLAN_TYPES = ("free", "starter", "pro", "enterprise")
EVENT_TYPES = ("login", "feature_used", "support_ticket")
RISK_TIERS = ("low", "medium", "high", "critical")
MAX_EMAIL = 255
MAX_MODEL_VERSION = 50


def check_threshold(threshold) -> int:
    if isinstance(threshold, bool) or not isinstance(threshold, int) or not 0 <= threshold <= 100:
        raise ValueError(f"threshold must be an integer between 0 and 100, got {threshold!r}")
    return threshold


def tier_of_scores(scores: DataFrame) -> DataFrame:
    """(id, risk_score, tier) recomputed from the score, ignoring the stored tier."""
    return scores.select("id", "risk_score", risk_tier(F.col("risk_score")).alias("tier"))


def rule_reason(days: F.Column, drivers: F.Column) -> F.Column:
    top = F.coalesce(F.get(drivers, 0), F.lit("unknown"))
    return F.format_string("User inactive for %dd; top driver: %s", days, top)


def rule_action(score: F.Column) -> F.Column:
    return F.when(score >= REENGAGE_FROM, REENGAGE_ACTION).otherwise(MONITOR_ACTION)


def rule_explanation(scores: DataFrame, last_activity: DataFrame, now) -> DataFrame:
    """(id, reason, recommended_action) for score rows whose account has store events.

    ``last_activity`` is (user_id, last_event_at) at account grain; the inactivity
    days are unclamped and may be negative.
    """
    joined = scores.join(last_activity, "user_id", "inner")
    days = whole_days(F.col("last_event_at"), now)
    return joined.select(
        "id",
        rule_reason(days, F.col("top_drivers")).alias("reason"),
        rule_action(F.col("risk_score")).alias("recommended_action"),
    )


def _newest(scores: DataFrame, most: int) -> DataFrame:
    """Each user's ``most`` newest rows with ``_nth`` from 1; among equal times the smallest id first.

    The rank filter lets Spark drop older rows in every task before the one shuffle, so a
    long history never meets in one place.
    """
    newest = Window.partitionBy("user_id").orderBy(F.desc("scored_at"), "id")
    return scores.withColumn("_nth", F.row_number().over(newest)).where(F.col("_nth") <= most)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each user's row with the largest scored_at, the smallest id among equal times."""
    return _newest(scores, 1).drop("_nth")


def tier_transitions(scores: DataFrame) -> DataFrame:
    """(from_tier, to_tier, accounts): tier of each account's previous stored score -> tier of its latest.

    'none' stands for accounts with a single stored score.
    """
    tier = lambda n: F.max(F.when(F.col("_nth") == n, F.col("risk_tier")))
    pairs = _newest(scores, 2).groupBy("user_id").agg(tier(2).alias("from_tier"), tier(1).alias("to_tier"))
    return pairs.groupBy(F.coalesce("from_tier", F.lit("none")).alias("from_tier"), "to_tier").agg(
        F.count(F.lit(1)).alias("accounts")
    )


def score_drift(scores: DataFrame) -> DataFrame:
    """(model_version, scored_day, n_scores, mean_score, tier shares) per model version and UTC day of scoring."""
    return scores.groupBy("model_version", F.to_date("scored_at").alias("scored_day")).agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.avg("risk_score").alias("mean_score"),
        *[F.avg(F.when(F.col("risk_tier") == t, 1.0).otherwise(0.0)).alias(f"{t}_share") for t in TIERS],
    )


def at_risk_users(scores: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Score rows at or above the threshold, highest first; no de-duplication."""
    check_threshold(threshold)
    return scores.where(F.col("risk_score") >= threshold).select(
        "user_id", "risk_score", "risk_tier", F.coalesce("reason", F.lit("")).alias("reason")
    )


def at_risk_latest_users(scores: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each user's latest score row, kept when at or above the threshold."""
    return at_risk_users(latest_scores(scores), threshold)


def critical_users(scores: DataFrame) -> DataFrame:
    """Score rows whose stored tier is exactly 'critical'; texts '' when null."""
    return scores.where(F.col("risk_tier") == "critical").select(
        "user_id",
        "risk_score",
        F.coalesce("reason", F.lit("")).alias("reason"),
        F.coalesce("recommended_action", F.lit("")).alias("recommended_action"),
    )


def apply_feedback(scores: DataFrame, feedback: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append customer-success actions to each user's latest score.

    Returns (updated target rows: id, user_id, recommended_action;
    the whole scores table with those rows replaced; rejected feedback with a reason).
    Accepted feedback is applied in (submitted_at, feedback_id) order: an empty or
    null action is replaced by the feedback action, otherwise ' [CSM: action]' is appended.
    """
    targets = latest_scores(scores).select("id", "user_id", "recommended_action")
    fb = feedback.select("feedback_id", "user_id", "action", "submitted_at")
    known = fb.join(targets.select("user_id"), "user_id", "left_semi")
    rejected = fb.join(known.select("feedback_id"), "feedback_id", "left_anti").withColumn(
        "reason", F.lit("no score for user")
    ).unionByName(known.where(F.col("action").isNull()).withColumn("reason", F.lit("null action")))
    accepted = known.where(F.col("action").isNotNull())
    per_user = accepted.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("submitted_at", "feedback_id", "action"))).alias("items")
    )

    def step(acc, item):
        return F.when(acc.isNull() | (acc == ""), item["action"]).otherwise(
            F.concat(acc, F.lit(" [CSM: "), item["action"], F.lit("]"))
        )

    updated = targets.join(per_user, "user_id", "inner").select(
        "id", "user_id", F.aggregate("items", F.col("recommended_action"), step).alias("recommended_action")
    )
    changes = updated.select("id", F.col("recommended_action").alias("_new"), F.lit(True).alias("_hit"))
    new_table = scores.join(changes, "id", "left").withColumn(
        "recommended_action", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("recommended_action"))
    )
    return updated, new_table.select(*scores.columns), rejected.select("feedback_id", "user_id", "action", "reason")


def tier_counts(run: DataFrame) -> DataFrame:
    """(scored, critical, high, medium, low) over one run's rows; zeros included."""
    return run.agg(
        F.count(F.lit(1)).alias("scored"),
        *[F.count_if(F.col("risk_tier") == t).alias(t) for t in TIERS],
    )


def tier_band_check(counts: DataFrame) -> DataFrame:
    """(tier, pct, lo, hi, in_band) per tier: share of max(1, scored) to one decimal, checked inclusively."""
    rows = counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(t).alias("tier"),
            F.round(F.lit(100.0) * F.col(t) / F.greatest(F.col("scored"), F.lit(1)), 1).alias("pct"),
            F.lit(TIER_BANDS.get(t, (None, None))[0]).cast("double").alias("lo"),
            F.lit(TIER_BANDS.get(t, (None, None))[1]).cast("double").alias("hi"),
        )
        for t in TIERS
    ])).alias("r")).select("r.*")
    return rows.withColumn(
        "in_band", F.when(F.col("lo").isNotNull(), (F.col("pct") >= F.col("lo")) & (F.col("pct") <= F.col("hi")))
    )


ALERT_HEADER = ":rotating_light: *Retention Alert*: %d users in critical tier"


def alert_digest(counts: DataFrame, scores_after_run: DataFrame) -> DataFrame:
    """(message): zero rows when the run scored nobody critical, else one message.

    Lines are one per stored critical row, ordered by score descending then user;
    they are gathered by one aggregate, since an alert names at most the critical rows.
    """
    crit = critical_users(scores_after_run)
    line = F.format_string("• %s — %d/100 — %s", F.col("user_id"), F.col("risk_score"), F.col("recommended_action"))
    lines = crit.select(F.struct(-F.col("risk_score").cast("long"), F.col("user_id"), line.alias("line")).alias("e")).agg(
        F.transform(F.sort_array(F.collect_list("e")), lambda e: e["line"]).alias("lines")
    )
    body = F.coalesce(lines.select("lines").scalar(), F.array().cast("array<string>"))
    head = counts.where(F.col("critical") > 0).select(F.format_string(ALERT_HEADER, F.col("critical")).alias("header"))
    return head.select(F.array_join(F.concat(F.array("header"), body), "\n").alias("message"))


def alert_pages(counts: DataFrame, scores_after_run: DataFrame, page_size: int = 500) -> DataFrame:
    """(page, message): the alert split into pages of at most ``page_size`` lines.

    The same header and line order as ``alert_digest``, but no page gathers more than
    ``page_size`` rows: lines get exact ranks from range-bucketed running totals, and
    each page is assembled by its own group. Page 1 carries the header.
    """
    from churnwise.operators.ranking import running_totals

    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    crit = critical_users(scores_after_run).select(
        (-F.col("risk_score").cast("double")).alias("_order"), "user_id", "recommended_action",
        F.format_string("• %s — %d/100 — %s", F.col("user_id"), F.col("risk_score"), F.col("recommended_action")).alias("line"),
        F.lit(1).alias("_one"),
    )
    ranked = running_totals(crit, [], "_order", ["_one"], tie_break=["user_id", "recommended_action"])
    paged = ranked.withColumn("page", (F.floor(F.col("_one_before") / page_size) + 1).cast("int"))
    pages = paged.groupBy("page").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_one_before", "line"))), lambda e: e["line"]).alias("lines")
    )
    header = counts.where(F.col("critical") > 0).select(
        F.lit(1).alias("page"), F.format_string(ALERT_HEADER, F.col("critical")).alias("header")
    )
    joined = header.join(pages, "page", "full")
    body = F.coalesce(F.col("lines"), F.array().cast("array<string>"))
    msg = F.array_join(F.when(F.col("header").isNotNull(), F.concat(F.array("header"), body)).otherwise(body), "\n")
    has_header = header.select(F.count(F.lit(1))).scalar()
    return joined.where(has_header > 0).select("page", msg.alias("message"))


def resolve_score_requests(requests: DataFrame, accounts: DataFrame, app_events: DataFrame) -> DataFrame:
    """(request_id, user_id, status): invalid_id, not_found, no_events or ok, checked in that order."""
    req = requests.select("request_id", canonical_uuid(F.col("requested_id")).alias("user_id"))
    wanted = req.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    acc = accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("_known")).join(wanted, "user_id", "left_semi")
    # Only events of requested ids are looked at; Spark broadcasts the id list when it is small.
    active = app_events.join(wanted, "user_id", "left_semi").select("user_id").distinct().withColumn("_active", F.lit(True))
    out = req.join(acc, "user_id", "left").join(active, "user_id", "left")
    status = (
        F.when(F.col("user_id").isNull(), "invalid_id")
        .when(F.col("_known").isNull(), "not_found")
        .when(F.col("_active").isNull(), "no_events")
        .otherwise("ok")
    )
    return out.select("request_id", "user_id", status.alias("status"))


def validate_tables(accounts: DataFrame, app_events: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """(table_name, rule, key_value) for every constraint violation, distinct.

    Row rules become an array of (rule, key) per row, exploded; duplicate keys and
    emails come from counts per key; orphans from anti joins against account ids.
    """
    required = {
        "accounts": ["id", "email", "plan_type", "signup_date", "created_at", "updated_at"],
        "app_events": ["id", "user_id", "event_type", "occurred_at", "created_at", "updated_at"],
        "risk_scores": ["id", "user_id", "risk_score", "risk_tier", "model_version", "scored_at", "created_at", "updated_at"],
    }

    def row_rules(df: DataFrame, name: str, checks) -> DataFrame:
        items = [F.when(F.col(c).isNull(), F.struct(F.lit("null_required").alias("rule"), F.col("id").alias("key_value")))
                 for c in required[name] if c in df.columns]
        items += [F.when(cond, F.struct(F.lit(rule).alias("rule"), F.col("id").alias("key_value"))) for rule, cond in checks]
        return df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v")).select(
            F.lit(name).alias("table_name"), "v.rule", "v.key_value"
        )

    def dup(df: DataFrame, name: str, col: str, rule: str) -> DataFrame:
        return (
            df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
            .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).alias("key_value"))
        )

    def orphans(df: DataFrame, name: str) -> DataFrame:
        # Unknown user ids are found at user grain first (a partial aggregation), so rows
        # are only matched against that short list, never shuffled by user id in bulk.
        ids = accounts.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
        unknown = df.select("user_id").where(F.col("user_id").isNotNull()).distinct().join(ids, "user_id", "left_anti")
        return df.join(unknown, "user_id", "left_semi").select(
            F.lit(name).alias("table_name"), F.lit("orphan").alias("rule"), F.col("id").alias("key_value")
        )

    parts = [
        row_rules(accounts, "accounts", [
            ("too_long", F.length("email") > MAX_EMAIL),
            ("bad_enum", ~F.col("plan_type").isin(*PLAN_TYPES)),
        ]),
        row_rules(app_events, "app_events", [("bad_enum", ~F.col("event_type").isin(*EVENT_TYPES))]),
        row_rules(risk_scores, "risk_scores", [
            ("too_long", F.length("model_version") > MAX_MODEL_VERSION),
            ("bad_enum", ~F.col("risk_tier").isin(*RISK_TIERS)),
            ("score_range", ~F.col("risk_score").between(0, 100)),
        ]),
        dup(accounts, "accounts", "id", "duplicate_key"),
        dup(app_events, "app_events", "id", "duplicate_key"),
        dup(risk_scores, "risk_scores", "id", "duplicate_key"),
        dup(accounts, "accounts", "email", "duplicate_email"),
        orphans(app_events, "app_events"),
        orphans(risk_scores, "risk_scores"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def purge_users(accounts: DataFrame, app_events: DataFrame, risk_scores: DataFrame, ids: DataFrame):
    """Remove accounts in ``ids`` (column user_id) with all their events and scores.

    Returns (accounts, app_events, risk_scores) without those rows; every other row,
    repeats included, is kept as it is.
    """
    p = ids.select("user_id").where(F.col("user_id").isNotNull())
    kept_accounts = accounts.join(p.withColumnRenamed("user_id", "id"), "id", "left_anti").select(*accounts.columns)
    kept_events = app_events.join(p, "user_id", "left_anti").select(*app_events.columns)
    kept_scores = risk_scores.join(p, "user_id", "left_anti").select(*risk_scores.columns)
    return kept_accounts, kept_events, kept_scores


def purge_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_removed, rows_kept) from row counts before and after."""
    parts = []
    for name in before:
        b = before[name].select(F.count(F.lit(1))).scalar()
        a = after[name].select(F.count(F.lit(1))).scalar()
        parts.append(F.struct(F.lit(name).alias("table_name"), (b - a).alias("rows_removed"), a.alias("rows_kept")))
    spark = next(iter(before.values())).sparkSession
    return spark.range(1).select(F.explode(F.array(*parts)).alias("r")).select("r.*")


# Reference SQL (DuckDB) for the score-table queries, used by the tests.
RISK_TIER_SQL = """
SELECT id, risk_score, CASE WHEN risk_score <= 40 THEN 'low' WHEN risk_score <= 70 THEN 'medium'
                            WHEN risk_score <= 85 THEN 'high' ELSE 'critical' END AS tier
FROM risk_scores
"""

AT_RISK_USERS_SQL = """
SELECT user_id, risk_score, risk_tier, coalesce(reason, '') AS reason
FROM risk_scores WHERE risk_score >= 70
"""

CRITICAL_USERS_SQL = """
SELECT user_id, risk_score, coalesce(reason, '') AS reason, coalesce(recommended_action, '') AS recommended_action
FROM risk_scores WHERE risk_tier = 'critical'
"""

LATEST_SCORES_SQL = """
SELECT id, user_id, risk_score, risk_tier, top_drivers, shap_values, reason, recommended_action, model_version, scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY scored_at DESC, id ASC) AS rn FROM risk_scores)
WHERE rn = 1
"""

AT_RISK_LATEST_USERS_SQL = """
SELECT user_id, risk_score, risk_tier, coalesce(reason, '') AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY scored_at DESC, id ASC) AS rn FROM risk_scores)
WHERE rn = 1 AND risk_score >= 70
"""

RESOLVE_SCORE_REQUESTS_SQL = """
WITH b AS (
  SELECT request_id,
         replace(regexp_replace(regexp_replace(replace(replace(requested_id, 'urn:', ''), 'uuid:', ''),
                 '^[{}]+', ''), '[{}]+$', ''), '-', '') AS bare
  FROM score_requests),
c AS (SELECT request_id,
             CASE WHEN regexp_full_match(bare, '[0-9a-fA-F]{32}') THEN
               lower(substr(bare, 1, 8) || '-' || substr(bare, 9, 4) || '-' || substr(bare, 13, 4) || '-' ||
                     substr(bare, 17, 4) || '-' || substr(bare, 21, 12)) END AS user_id
      FROM b)
SELECT request_id, user_id,
       CASE WHEN user_id IS NULL THEN 'invalid_id'
            WHEN user_id NOT IN (SELECT id FROM accounts) THEN 'not_found'
            WHEN user_id NOT IN (SELECT user_id FROM app_events) THEN 'no_events'
            ELSE 'ok' END AS status
FROM c
"""

RULE_EXPLANATION_SQL = """
WITH last AS (SELECT e.user_id, max(e.occurred_at) AS last_at FROM app_events e JOIN accounts a ON a.id = e.user_id GROUP BY 1),
nowv AS (SELECT max(last_at) AS now FROM last)
SELECT s.id,
       'User inactive for ' || CAST(floor((epoch_us(now) - epoch_us(l.last_at)) / 86400000000.0) AS BIGINT)
         || 'd; top driver: ' || coalesce(s.top_drivers[1], 'unknown') AS reason,
       CASE WHEN s.risk_score >= 70 THEN 'Send re-engagement email with personalized offer'
            ELSE 'Monitor activity over next 2 weeks' END AS recommended_action
FROM risk_scores s JOIN last l ON l.user_id = s.user_id, nowv
"""

VALIDATE_TABLES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, 'null_required' AS rule, id AS key_value FROM accounts
   WHERE id IS NULL OR email IS NULL OR plan_type IS NULL OR signup_date IS NULL OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT 'app_events', 'null_required', id FROM app_events
   WHERE id IS NULL OR user_id IS NULL OR event_type IS NULL OR occurred_at IS NULL OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT 'risk_scores', 'null_required', id FROM risk_scores
   WHERE id IS NULL OR user_id IS NULL OR risk_score IS NULL OR risk_tier IS NULL OR model_version IS NULL
      OR scored_at IS NULL OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT 'accounts', 'duplicate_key', id FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'app_events', 'duplicate_key', id FROM app_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'risk_scores', 'duplicate_key', id FROM risk_scores WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'accounts', 'duplicate_email', email FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL SELECT 'accounts', 'too_long', id FROM accounts WHERE length(email) > 255
  UNION ALL SELECT 'risk_scores', 'too_long', id FROM risk_scores WHERE length(model_version) > 50
  UNION ALL SELECT 'accounts', 'bad_enum', id FROM accounts WHERE plan_type NOT IN ('free', 'starter', 'pro', 'enterprise')
  UNION ALL SELECT 'app_events', 'bad_enum', id FROM app_events WHERE event_type NOT IN ('login', 'feature_used', 'support_ticket')
  UNION ALL SELECT 'risk_scores', 'bad_enum', id FROM risk_scores WHERE risk_tier NOT IN ('low', 'medium', 'high', 'critical')
  UNION ALL SELECT 'risk_scores', 'score_range', id FROM risk_scores WHERE risk_score < 0 OR risk_score > 100
  UNION ALL SELECT 'app_events', 'orphan', id FROM app_events
   WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'risk_scores', 'orphan', id FROM risk_scores
   WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
)
"""

TIER_TRANSITIONS_SQL = """
WITH r AS (SELECT user_id, risk_tier,
                  row_number() OVER (PARTITION BY user_id ORDER BY scored_at DESC, id ASC) AS rn FROM risk_scores),
l AS (SELECT user_id, risk_tier AS to_tier FROM r WHERE rn = 1),
p AS (SELECT user_id, risk_tier AS from_tier FROM r WHERE rn = 2)
SELECT coalesce(from_tier, 'none') AS from_tier, to_tier, count(*) AS accounts
FROM l LEFT JOIN p USING (user_id) GROUP BY 1, 2
"""

SCORE_DRIFT_SQL = """
SELECT model_version, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS scored_day, count(*) AS n_scores,
       avg(risk_score) AS mean_score,
       avg(CASE WHEN risk_tier = 'critical' THEN 1.0 ELSE 0.0 END) AS critical_share,
       avg(CASE WHEN risk_tier = 'high' THEN 1.0 ELSE 0.0 END) AS high_share,
       avg(CASE WHEN risk_tier = 'medium' THEN 1.0 ELSE 0.0 END) AS medium_share,
       avg(CASE WHEN risk_tier = 'low' THEN 1.0 ELSE 0.0 END) AS low_share
FROM risk_scores GROUP BY 1, 2
"""
