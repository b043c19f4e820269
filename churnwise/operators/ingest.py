"""Turning a delivered raw log into application accounts and events.

Profiles are built per user in file order (the ``arrival`` column), the log is
shifted in time so its latest identified event lands at a chosen ``now``, and
page hits become typed application events with JSON metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.ids import uuid_from_key
from churnwise.operators.cleaning import CANCELLATION_PAGE, identified

# Page -> application event mapping. Pages are compared exactly; anything else,
# the cancellation page included, is recorded as a login.
SONG_PAGE = "NextSong"
PLAYLIST_PAGE = "Add to Playlist"
THUMBS_UP_PAGE = "Thumbs Up"
THUMBS_DOWN_PAGE = "Thumbs Down"
PAID_LEVEL = "paid"


def loadable(log: DataFrame) -> DataFrame:
    """Rows the loader keeps: an identified user and a timestamp."""
    return log.where(identified() & F.col("ts").isNotNull())


def user_profiles(log: DataFrame) -> DataFrame:
    """Per user: last non-empty level and first registration in file order, churn flag, first and last ts.

    ``max_by``/``min_by`` ignore rows whose ordering key is null, so the key is
    nulled on rows that may not be chosen. All aggregates are partial, which keeps
    a heavy user's rows from piling up in one task.
    """
    rows = loadable(log)
    level_ok = F.col("level").isNotNull() & (F.col("level") != "")
    profiles = rows.groupBy("userId").agg(
        F.coalesce(
            F.max_by("level", F.when(level_ok, F.col("arrival"))),
            F.min_by("level", F.col("arrival")),
        ).alias("level"),
        F.min_by("registration", F.when(F.col("registration").isNotNull(), F.col("arrival"))).alias("registration"),
        F.coalesce(F.bool_or(F.col("page") == CANCELLATION_PAGE), F.lit(False)).alias("churned"),
        F.min("ts").alias("first_ts"),
    )
    # The log-wide latest ts is a scalar subquery, evaluated once, not a global window.
    return profiles.withColumn("max_ts", rows.select(F.max("ts")).scalar())


def time_shift(log: DataFrame, now_ms: int) -> F.Column:
    """now_ms minus the latest identified ts (0 when there is none), as a lazy scalar."""
    latest = log.where(identified()).select(F.max("ts")).scalar()
    return F.coalesce(F.lit(int(now_ms)) - latest, F.lit(0))


def reanchor_timestamps(log: DataFrame, now_ms: int) -> DataFrame:
    """Shift ts and registration by the same delta so the latest identified event is at now_ms.

    A registration of 0 means unknown and stays 0; nulls stay null.
    """
    delta = time_shift(log, now_ms)
    out = log.withColumn("ts", F.col("ts") + delta)
    if "registration" in log.columns:
        out = out.withColumn(
            "registration",
            F.when(F.col("registration") == 0, F.lit(0).cast("long")).otherwise(F.col("registration") + delta),
        )
    return out


def page_event_type(page: F.Column) -> F.Column:
    return (
        F.when(page.isin(SONG_PAGE, PLAYLIST_PAGE), "feature_used")
        .when(page.isin(THUMBS_UP_PAGE, THUMBS_DOWN_PAGE), "support_ticket")
        .otherwise("login")
    )


def page_metadata(page: F.Column) -> F.Column:
    """JSON metadata for a page hit; always keeps the page (JSON null when null)."""
    keep_nulls = {"ignoreNullFields": "false"}
    return (
        F.when(page == PLAYLIST_PAGE, F.to_json(F.struct(F.lit("playlist").alias("feature_name"), page.alias("page")), keep_nulls))
        .when(page == THUMBS_UP_PAGE, F.to_json(F.struct(F.lit("positive").alias("sentiment"), page.alias("page")), keep_nulls))
        .when(page == THUMBS_DOWN_PAGE, F.to_json(F.struct(F.lit("negative").alias("sentiment"), page.alias("page")), keep_nulls))
        .otherwise(F.to_json(F.struct(page.alias("page")), keep_nulls))
    )


def map_page_events(log: DataFrame) -> DataFrame:
    """(userId, occurred_at, event_type, event_metadata) for every loadable row; repeats each map."""
    rows = loadable(log)
    cols = ["userId", F.timestamp_millis(F.col("ts")).alias("occurred_at"),
            page_event_type(F.col("page")).alias("event_type"), page_metadata(F.col("page")).alias("event_metadata")]
    if "arrival" in log.columns:
        cols.append("arrival")
    return rows.select(*cols)


def account_id(source_user: F.Column) -> F.Column:
    """Stable account id for a raw-log user."""
    return uuid_from_key(F.lit("account"), source_user)


def account_email(source_user: F.Column) -> F.Column:
    """Unique, address-safe email derived from the raw user id."""
    return F.concat(F.lit("listener-"), F.lower(F.hex(source_user)), F.lit("@listeners.example"))


def derive_users(profiles: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Accounts from profiles: plan pro for level exactly 'paid', else free; signup from registration or first event.

    ``profiles`` carries epoch-ms first_ts, registration and max_ts; when now_ms is
    given they are shifted by now_ms - max_ts first, as the loader re-anchors the log.
    """
    delta = F.lit(0).cast("long") if now_ms is None else F.coalesce(F.lit(int(now_ms)) - F.col("max_ts"), F.lit(0))
    reg = F.when(F.col("registration") == 0, F.lit(0).cast("long")).otherwise(F.col("registration") + delta)
    first = F.col("first_ts") + delta
    signup_ms = F.when(reg.isNotNull() & (reg != 0), reg).otherwise(first)
    return profiles.select(
        F.col("userId").alias("source_user_id"),
        account_id(F.col("userId")).alias("id"),
        account_email(F.col("userId")).alias("email"),
        F.when(F.col("level") == PAID_LEVEL, "pro").otherwise("free").alias("plan_type"),
        F.timestamp_millis(signup_ms).alias("signup_date"),
    )


# Reference SQL (DuckDB) for the page mapping and the time shift, used by the tests.
MAP_PAGE_EVENTS_SQL = """
SELECT "userId", make_timestamp(ts * 1000) AS occurred_at,
       CASE WHEN page IN ('NextSong', 'Add to Playlist') THEN 'feature_used'
            WHEN page IN ('Thumbs Up', 'Thumbs Down') THEN 'support_ticket' ELSE 'login' END AS event_type,
       CASE WHEN page = 'Add to Playlist' THEN json_object('feature_name', 'playlist', 'page', page)
            WHEN page = 'Thumbs Up' THEN json_object('sentiment', 'positive', 'page', page)
            WHEN page = 'Thumbs Down' THEN json_object('sentiment', 'negative', 'page', page)
            ELSE json_object('page', page) END::VARCHAR AS event_metadata
FROM listen_log WHERE "userId" <> '' AND ts IS NOT NULL
"""


def reanchor_timestamps_sql(now_ms: int) -> str:
    """DuckDB SQL shifting the log so its latest identified ts is ``now_ms``."""
    return f"""
WITH d AS (SELECT coalesce({int(now_ms)} - max(ts) FILTER (WHERE "userId" <> ''), 0) AS delta FROM listen_log)
SELECT "userId", "sessionId", page, ts + delta AS ts,
       CASE WHEN registration = 0 THEN 0 ELSE registration + delta END AS registration
FROM listen_log, d
"""


# Reference SQL (DuckDB) over ``listen_log_rows``: the raw log with its Parquet row
# number as ``file_row_number`` (delivery order), for the file-order rules.
USER_PROFILES_SQL = """
WITH r AS (SELECT * FROM listen_log_rows WHERE "userId" <> '' AND ts IS NOT NULL)
SELECT "userId",
       coalesce(arg_max(level, file_row_number) FILTER (WHERE level IS NOT NULL AND level <> ''),
                arg_min_null(level, file_row_number)) AS level,
       arg_min(registration, file_row_number) FILTER (WHERE registration IS NOT NULL) AS registration,
       coalesce(bool_or(page = 'Cancellation Confirmation'), false) AS churned,
       min(ts) AS first_ts,
       (SELECT max(ts) FROM r) AS max_ts
FROM r GROUP BY 1
"""

LATEST_LEVEL_SQL = """
WITH c AS (SELECT * FROM listen_log_rows
           WHERE "userId" <> '' AND "sessionId" IS NOT NULL AND page IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
r AS (SELECT "userId", level, row_number() OVER (PARTITION BY "userId" ORDER BY ts DESC, file_row_number DESC) AS rn FROM c)
SELECT "userId", level, CASE WHEN lower(level) = 'paid' THEN 1.0 ELSE 0.0 END AS subscription_level FROM r WHERE rn = 1
"""
