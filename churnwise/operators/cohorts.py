"""Cohort retention: accounts grouped by signup month, activity counted by week since signup.

The plan aggregates events down to (account, week) before anything is joined, so
the only shuffle over raw events is a partially aggregated one; the cohort-size
table has one row per month and is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.time import month_label

MAX_RETENTION_WEEK = 12


def cohort_sizes(accounts: DataFrame) -> DataFrame:
    """(cohort_week, size): accounts per signup month, with or without events."""
    return accounts.groupBy(month_label(F.col("signup_date")).alias("cohort_week")).agg(F.count(F.lit(1)).alias("size"))


HOUR_MICROS = 3_600 * 1_000_000
WEEK_MICROS = 604_800 * 1_000_000


def post_signup_activity(accounts: DataFrame, app_events: DataFrame) -> DataFrame:
    """(user_id, cohort_week, week) for every week since signup with at least one event.

    Events before the signup instant are excluded; weeks are whole 7-day periods
    from each account's own signup, at microsecond precision, without upper limit.

    Events are first reduced to (account, hour) with their earliest and latest
    instant, by partial aggregation. An hour is shorter than a week, so the weeks
    realised inside an hour are exactly the weeks of its earliest and latest events
    (when the hour straddles the signup instant, only its latest event can be on or
    after signup, and every later event of that hour falls in week 0 as well). The
    join to accounts then works on at most one row per account-hour, however many
    events a heavy account has.
    """
    t = F.unix_micros("occurred_at")
    hours = app_events.groupBy("user_id", F.floor(t / F.lit(HOUR_MICROS)).alias("_hour")).agg(
        F.min(t).alias("_lo"), F.max(t).alias("_hi")
    )
    acc = accounts.select(F.col("id").alias("user_id"), "signup_date")
    joined = hours.join(acc, "user_id", "inner")
    s = F.unix_micros("signup_date")

    def week(x):
        return F.floor((x - s) / F.lit(WEEK_MICROS)).cast("int")

    weeks = (
        F.when(F.col("_hi") < s, F.array().cast("array<int>"))
        .when(F.col("_lo") >= s, F.array(week(F.col("_lo")), week(F.col("_hi"))))
        .otherwise(F.array(week(F.col("_hi"))))
    )
    return (
        joined.select(
            "user_id",
            month_label(F.col("signup_date")).alias("cohort_week"),
            F.explode(F.array_distinct(weeks)).alias("week"),
        )
        .distinct()
    )


def retention_pct(active: F.Column, size: F.Column) -> F.Column:
    """100 * active / size to one decimal, halves up, in exact integer arithmetic.

    Floating point gives round(23 / 80 * 100, 1) = 28.7; the exact value is 28.75,
    which rounds to 28.8.
    """
    return (F.floor((F.lit(2000) * active + size) / (F.lit(2) * size)) / F.lit(10.0)).cast("double")


def cohort_retention(accounts: DataFrame, app_events: DataFrame, max_week: int = MAX_RETENTION_WEEK) -> DataFrame:
    """(cohort_week, week, retention_pct) for weeks 0..max_week that had any activity."""
    activity = post_signup_activity(accounts, app_events).where(F.col("week").between(0, max_week))
    active = activity.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohort_sizes(accounts)
    # One row per signup month: bounded by the calendar, not by the data volume.
    return active.join(F.broadcast(sizes), "cohort_week", "inner").select(
        "cohort_week",
        "week",
        retention_pct(F.col("active"), F.col("size")).alias("retention_pct"),
    )


def cohort_curves(retention: DataFrame) -> DataFrame:
    """(cohort_week, weeks): each cohort's retention as a week-ordered list of (week, retention_pct)."""
    return retention.groupBy("cohort_week").agg(
        F.sort_array(F.collect_list(F.struct("week", "retention_pct"))).alias("weeks")
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """One row per week from 0 to the highest week present, one column per cohort, null where absent.

    Cohorts are months, so the pivot has a handful of columns; their values are
    gathered once and passed to ``pivot`` so Spark does not run a second job.
    """
    cohorts = sorted(r[0] for r in retention.select("cohort_week").distinct().collect())
    top = retention.select(F.max("week")).scalar()
    spine = retention.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), top)).alias("week"))
    table = retention.groupBy("week").pivot("cohort_week", cohorts).agg(F.first("retention_pct"))
    return spine.join(table, "week", "left").orderBy("week")


# Reference SQL (DuckDB) for the cohort reports, used by the tests.
COHORT_SIZES_SQL = """
SELECT strftime(signup_date AT TIME ZONE 'UTC', '%Y-%m') AS cohort_week, count(*) AS size
FROM accounts GROUP BY 1
"""

POST_SIGNUP_ACTIVITY_SQL = """
SELECT DISTINCT a.id AS user_id,
       strftime(a.signup_date AT TIME ZONE 'UTC', '%Y-%m') AS cohort_week,
       CAST(floor((epoch_us(e.occurred_at) - epoch_us(a.signup_date)) / 604800000000.0) AS INTEGER) AS "week"
FROM app_events e JOIN accounts a ON e.user_id = a.id
WHERE e.occurred_at >= a.signup_date
"""

COHORT_RETENTION_SQL = """
WITH act AS (
  SELECT DISTINCT a.id AS user_id,
         strftime(a.signup_date AT TIME ZONE 'UTC', '%Y-%m') AS cohort_week,
         CAST(floor((epoch_us(e.occurred_at) - epoch_us(a.signup_date)) / 604800000000.0) AS INTEGER) AS wk
  FROM app_events e JOIN accounts a ON e.user_id = a.id
  WHERE e.occurred_at >= a.signup_date),
sz AS (SELECT strftime(signup_date AT TIME ZONE 'UTC', '%Y-%m') AS cohort_week, count(*) AS size FROM accounts GROUP BY 1)
SELECT act.cohort_week, wk AS "week", floor((2000 * count(*) + size) / (2 * size)) / 10.0 AS retention_pct
FROM act JOIN sz USING (cohort_week)
WHERE wk BETWEEN 0 AND 12
GROUP BY act.cohort_week, wk, size
"""

COHORT_CURVES_SQL = """
WITH r AS (""" + COHORT_RETENTION_SQL + """)
SELECT cohort_week, list({'week': "week", 'retention_pct': retention_pct} ORDER BY "week") AS weeks
FROM r GROUP BY cohort_week
"""
