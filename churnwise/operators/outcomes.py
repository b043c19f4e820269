"""What scores and interventions led to: calibration, threshold crossings, cancellations, weekly activity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.text import strip_unicode
from churnwise.functions.time import whole_days
from churnwise.operators.features import plan_flag

DEFAULT_THRESHOLD = 70


def weekly_active_accounts(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """(week_start, plan_type, active_accounts): accounts with any event, by UTC week from Monday and present plan.

    Events shrink to one row per account and week before they meet the accounts.
    """
    weeks = events.select("user_id", F.to_date(F.date_trunc("week", "occurred_at")).alias("week_start")).distinct()
    known = weeks.join(accounts.select(F.col("id").alias("user_id"), "plan_type"), "user_id")
    return known.groupBy("week_start", "plan_type").agg(F.count("*").alias("active_accounts"))


def churn_by_score(scores: DataFrame, cancellations: DataFrame) -> DataFrame:
    """(model_version, risk_score, n, churned): each version's latest scores, and how many accounts cancelled after them."""
    newest = Window.partitionBy("model_version", "user_id").orderBy(F.desc("scored_at"), "id")
    latest = scores.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1 AND risk_score BETWEEN 0 AND 100")
    last = cancellations.groupBy("user_id").agg(F.max("cancelled_at").alias("cancelled_at"))
    return latest.join(last, "user_id", "left").groupBy("model_version", "risk_score").agg(
        F.count("*").alias("n"), F.count_if(F.col("cancelled_at") > F.col("scored_at")).alias("churned"))


def score_calibration(scores: DataFrame, cancellations: DataFrame) -> DataFrame:
    """(model_version, decile, accounts, mean_predicted, churned, churn_rate) of each version's latest scores.

    A prediction churned if its account cancelled after it. Scores are whole numbers, so a
    histogram of 101 values gives every rank: equal scores share a decile.
    """
    histogram = churn_by_score(scores, cancellations)
    version = Window.partitionBy("model_version")
    below = F.coalesce(F.sum("n").over(version.orderBy("risk_score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = histogram.withColumn("decile", (1 + F.floor(10 * below / F.sum("n").over(version))).cast("int"))
    return placed.groupBy("model_version", "decile").agg(
        F.sum("n").alias("accounts"), (F.sum(F.col("n") * F.col("risk_score")) / F.sum("n") / 100).alias("mean_predicted"),
        F.sum("churned").alias("churned"), (F.sum("churned") / F.sum("n")).alias("churn_rate"))


def rising_curve(points: list[tuple[int, int, int]]) -> list[tuple[int, float]]:
    """(score, probability): the non-decreasing fit to (score, observations, churned) with the least squares.

    Neighbours out of order are pooled until none are (isotonic regression).
    """
    pools: list[list] = []
    for score, n, churned in sorted(points):
        pools.append([[score], n, churned])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] > pools[-1][2] * pools[-2][1]:
            scores, n, churned = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + n, pools[-1][2] + churned]
    return [(score, churned / n) for scores, n, churned in pools for score in scores]


def recalibrate(scored: DataFrame, scores: DataFrame, cancellations: DataFrame, version: str) -> DataFrame:
    """(user_id, risk_score, calibrated_probability): how likely an account with such a score was to cancel.

    The curve is fitted to a version's earlier ``scores`` and what followed them. Between
    observed scores it is linear, outside them constant; without observations it is null.
    """
    # Scores are whole numbers from 0 to 100, so the history comes down to 101 rows.
    seen = churn_by_score(scores.where(F.col("model_version") == version), cancellations).collect()
    curve = rising_curve([(r["risk_score"], r["n"], r["churned"]) for r in seen])
    chances = np.interp(range(101), *zip(*curve)).tolist() if curve else [None] * 101
    chance = F.get(F.array(*[F.lit(c).cast("double") for c in chances]), F.col("risk_score"))
    return scored.select("user_id", "risk_score", chance.alias("calibrated_probability"))


def risk_threshold_crossings(accounts: DataFrame, scores: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(id, user_id, plan_type, previous_score, risk_score, scored_at): scores of paying accounts that rose to the threshold."""
    paying = accounts.where(plan_flag(F.col("plan_type")) == 1).select(F.col("id").alias("user_id"), "plan_type")
    rows = scores.select("id", "user_id", "risk_score", "scored_at").join(paying, "user_id")
    before = F.lag("risk_score").over(Window.partitionBy("user_id").orderBy("scored_at", F.desc("id")))
    crossed = rows.withColumn("previous_score", before).where(
        (F.col("risk_score") >= threshold) & (F.col("previous_score").isNull() | (F.col("previous_score") < threshold)))
    return crossed.select("id", "user_id", "plan_type", "previous_score", "risk_score", "scored_at")


def _score_at(when: Column, order: int) -> Column:
    """The score of the nearest row that meets a condition, the smallest id among equal times."""
    return F.min(F.when(when, F.struct((order * F.unix_micros("scored_at")).alias("t"), "score_id", "risk_score")))["risk_score"]


def intervention_outcomes(feedback: DataFrame, scores: DataFrame, cancellations: DataFrame) -> DataFrame:
    """(action, interventions, accounts, compared, mean_change, cancelled_accounts) for each kind of action.

    The change is from the last score at or before an intervention to the first one after it.
    """
    acts = feedback.select("feedback_id", "user_id", strip_unicode(F.col("action")).alias("action"), "submitted_at").where("action <> ''")
    rows = scores.select("user_id", F.col("id").alias("score_id"), "risk_score", "scored_at")
    last = cancellations.groupBy("user_id").agg(F.max("cancelled_at").alias("cancelled_at"))
    each = acts.join(rows, "user_id", "left").groupBy("feedback_id", "user_id", "action", "submitted_at").agg(
        _score_at(F.col("scored_at") <= F.col("submitted_at"), -1).alias("before"), _score_at(F.col("scored_at") > F.col("submitted_at"), 1).alias("after"))
    each = each.join(last, "user_id", "left").withColumn("change", F.col("after") - F.col("before"))
    return each.groupBy("action").agg(
        F.count("*").alias("interventions"), F.count_distinct("user_id").alias("accounts"), F.count("change").alias("compared"),
        F.avg("change").alias("mean_change"), F.count_distinct(F.when(F.col("cancelled_at") > F.col("submitted_at"), F.col("user_id"))).alias("cancelled_accounts"))


def account_survival(accounts: DataFrame, cancellations: DataFrame, until: Column) -> DataFrame:
    """(plan_type, day, at_risk, cancelled, survival): the share of accounts that stay longer than so many days.

    An account counts until its first cancellation after signup, or until the observation ends
    (Kaplan-Meier estimate). Accounts shrink to one row per plan and day before they are ranked.
    """
    seen = accounts.where(F.col("signup_date") < until).select("id", "plan_type", "signup_date")
    left = cancellations.where(F.col("cancelled_at") < until).select(F.col("user_id").alias("id"), "cancelled_at")
    first = seen.join(left, "id").where("cancelled_at >= signup_date").groupBy("id").agg(F.min("cancelled_at").alias("cancelled_at"))
    day = whole_days(F.col("signup_date"), F.coalesce("cancelled_at", until)).cast("int")
    days = seen.join(first, "id", "left").groupBy("plan_type", day.alias("day")).agg(F.count("*").alias("ended"), F.count("cancelled_at").alias("cancelled"))
    plan = Window.partitionBy("plan_type").orderBy("day")
    held = days.withColumn("at_risk", F.sum("ended").over(plan.rowsBetween(0, Window.unboundedFollowing))).where("cancelled > 0")
    kept = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(plan.rowsBetween(Window.unboundedPreceding, 0))
    return held.select("plan_type", "day", "at_risk", "cancelled", kept.alias("survival"))


WEEKLY_ACTIVE_ACCOUNTS_SQL = """
SELECT CAST(date_trunc('week', e.occurred_at) AS DATE) AS week_start, a.plan_type, count(DISTINCT a.id) AS active_accounts
FROM app_events e JOIN accounts a ON a.id = e.user_id GROUP BY ALL
"""

SCORE_CALIBRATION_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, user_id ORDER BY scored_at DESC, id) AS nth FROM risk_scores)
  WHERE nth = 1 AND risk_score BETWEEN 0 AND 100
), d AS (
  SELECT model_version, risk_score,
    1 + (10 * (rank() OVER (PARTITION BY model_version ORDER BY risk_score) - 1)) // count(*) OVER (PARTITION BY model_version) AS decile,
    EXISTS (SELECT 1 FROM cancellations c WHERE c.user_id = p.user_id AND c.cancelled_at > p.scored_at) AS gone
  FROM p
)
SELECT model_version, decile, count(*) AS accounts, avg(risk_score / 100.0) AS mean_predicted,
  count(*) FILTER (WHERE gone) AS churned, count(*) FILTER (WHERE gone) / count(*) AS churn_rate
FROM d GROUP BY model_version, decile
"""

RISK_THRESHOLD_CROSSINGS_SQL = """
SELECT id, user_id, plan_type, previous_score, risk_score, scored_at FROM (
  SELECT s.id, s.user_id, a.plan_type, s.risk_score, s.scored_at,
    lag(s.risk_score) OVER (PARTITION BY s.user_id ORDER BY s.scored_at, s.id DESC) AS previous_score
  FROM risk_scores s JOIN accounts a ON a.id = s.user_id WHERE a.plan_type IN ('starter', 'pro', 'enterprise'))
WHERE risk_score >= 70 AND (previous_score IS NULL OR previous_score < 70)
"""

INTERVENTION_OUTCOMES_SQL = r"""
WITH f AS (
  SELECT feedback_id, user_id, submitted_at, regexp_replace(action, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS action FROM csm_feedback
), e AS (
  SELECT *,
    (SELECT risk_score FROM risk_scores s WHERE s.user_id = f.user_id AND s.scored_at <= f.submitted_at ORDER BY s.scored_at DESC, s.id LIMIT 1) AS before_,
    (SELECT risk_score FROM risk_scores s WHERE s.user_id = f.user_id AND s.scored_at > f.submitted_at ORDER BY s.scored_at, s.id LIMIT 1) AS after_,
    EXISTS (SELECT 1 FROM cancellations c WHERE c.user_id = f.user_id AND c.cancelled_at > f.submitted_at) AS gone
  FROM f WHERE action <> ''
)
SELECT action, count(*) AS interventions, count(DISTINCT user_id) AS accounts, count(after_ - before_) AS compared,
  avg(after_ - before_) AS mean_change, count(DISTINCT user_id) FILTER (WHERE gone) AS cancelled_accounts
FROM e GROUP BY action
"""

ACCOUNT_SURVIVAL_SQL = """
WITH a AS (
  SELECT id, plan_type, epoch_us(signup_date) AS signup, epoch_us(min(cancelled_at)) AS gone
  FROM accounts LEFT JOIN cancellations ON user_id = id AND cancelled_at >= signup_date AND cancelled_at < '2025-08-01 00:00:00+00'
  WHERE signup_date < '2025-08-01 00:00:00+00' GROUP BY ALL
), d AS (
  SELECT plan_type, gone IS NOT NULL AS left_us,
    CAST((coalesce(gone, epoch_us(TIMESTAMPTZ '2025-08-01 00:00:00+00')) - signup) // 86400000000 AS INTEGER) AS day FROM a
), r AS (
  SELECT plan_type, day, (SELECT count(*) FROM d o WHERE o.plan_type = d.plan_type AND o.day >= d.day) AS at_risk, count(*) AS cancelled
  FROM d WHERE left_us GROUP BY plan_type, day
)
SELECT plan_type, day, at_risk, cancelled,
  (SELECT product(1 - o.cancelled / o.at_risk) FROM r o WHERE o.plan_type = r.plan_type AND o.day <= r.day) AS survival FROM r
"""
