"""Store events: the landed application event feed, de-duplicated and tied to accounts.

The feed is delivered at least once, so the same event id can land several times
(always as an exact copy). Every per-account figure counts an event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.time import whole_days


def distinct_events(app_events: DataFrame) -> DataFrame:
    """One row per event id.

    Repeated landings are exact copies, so a distinct over all columns equals a
    de-duplication on id; with every column a grouping key the aggregate stays
    hash based (keeping "any" payload per id would need a sort-based aggregate).
    """
    return app_events.distinct()


def known_account_grain(per_user: DataFrame, accounts: DataFrame, extra_cols=()) -> DataFrame:
    """Restrict a per-account aggregate to known accounts, adding account columns.

    Aggregating events first and joining at account grain keeps a heavy account's
    events out of any join: they are reduced map-side before the shuffle.
    """
    acc = accounts.select(F.col("id").alias("user_id"), *extra_cols)
    return per_user.join(acc, "user_id", "inner")


def user_event_history(app_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each store event of a known account with the account's plan and signup date."""
    acc = accounts.select(F.col("id").alias("user_id"), "plan_type", "signup_date")
    ev = distinct_events(app_events).select(
        "user_id",
        F.col("id").alias("event_id"),
        "event_type",
        "event_metadata",
        "occurred_at",
    )
    return ev.join(acc, "user_id", "inner").select(
        "user_id", "plan_type", "signup_date", "event_id", "event_type", "event_metadata", "occurred_at"
    )


def latest_activity(app_events: DataFrame) -> DataFrame:
    """(user_id, last_event_at); repeated landings do not change a maximum, so no de-duplication is needed."""
    return app_events.groupBy("user_id").agg(F.max("occurred_at").alias("last_event_at"))


def default_now(app_events: DataFrame, accounts: DataFrame):
    """The latest occurred_at of events of known accounts, resolved once as a literal instant.

    Per-account maxima are reduced before the join, and the single value comes to
    the driver so that every later use in a job is a constant, not a re-run subquery.
    """
    return latest_instant(latest_activity(app_events), accounts)


def latest_instant(per_user: DataFrame, accounts: DataFrame):
    """The latest ``last_event_at`` of known accounts, as a literal instant."""
    last = known_account_grain(per_user, accounts)
    return F.lit(last.agg(F.max("last_event_at")).first()[0]).cast("timestamp")


def user_context(app_events: DataFrame, accounts: DataFrame, now) -> DataFrame:
    """Plan, whole days since signup and since the latest event of any type; neither clamped."""
    last = latest_activity(app_events)
    acc = accounts.select(F.col("id").alias("user_id"), "plan_type", "signup_date")
    return last.join(acc, "user_id", "inner").select(
        "user_id",
        "plan_type",
        whole_days(F.col("signup_date"), now).cast("int").alias("days_since_signup"),
        whole_days(F.col("last_event_at"), now).cast("int").alias("days_since_last_login"),
    )


# Reference SQL (DuckDB) for the store-event views, used by the tests; ``now`` is the
# latest event of a known account.
USER_EVENT_HISTORY_SQL = """
SELECT DISTINCT e.user_id, a.plan_type, a.signup_date, e.id AS event_id, e.event_type, e.event_metadata, e.occurred_at
FROM app_events e JOIN accounts a ON a.id = e.user_id
"""

USER_CONTEXT_SQL = """
WITH last AS (SELECT e.user_id, max(e.occurred_at) AS last_at FROM app_events e JOIN accounts a ON a.id = e.user_id GROUP BY 1),
nowv AS (SELECT max(last_at) AS now FROM last)
SELECT l.user_id, a.plan_type,
       CAST(floor((epoch_us(now) - epoch_us(a.signup_date)) / 86400000000.0) AS INTEGER) AS days_since_signup,
       CAST(floor((epoch_us(now) - epoch_us(l.last_at)) / 86400000000.0) AS INTEGER) AS days_since_last_login
FROM last l JOIN accounts a ON a.id = l.user_id, nowv
"""
