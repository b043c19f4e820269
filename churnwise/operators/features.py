"""The eight per-user model features, in their two definitions.

Training reads the raw page log (sessions are the client's session ids); live
scoring reads the application store (sessions are gaps of over 30 minutes, and
duration is a span-per-event stand-in). The order of ``FEATURE_NAMES`` is part of
the model contract.

Both paths reduce events to user grain with partial (map-side) aggregation before
any join, so a single account holding a large share of events costs one row per
task before the shuffle, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnwise.functions.jsonx import metadata_equals
from churnwise.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, whole_days
from churnwise.operators.cleaning import (
    TRAINING_COLUMNS,
    drop_anonymous,
    drop_incomplete,
    label_churn,
    parse_epoch_ms,
    require_columns,
    require_rows,
)
from churnwise.operators.events import default_now, known_account_grain

# Model feature order.
FEATURE_NAMES = [
    "days_since_last_activity",
    "session_count_30d",
    "songs_played_total",
    "thumbs_up_count",
    "thumbs_down_count",
    "add_to_playlist_count",
    "avg_session_duration_min",
    "subscription_level",
]

LOOKBACK_SECONDS = 30 * SECONDS_PER_DAY
SESSION_GAP_SECONDS = 1800

# Training page names, compared exactly.
SONG_PAGE = "NextSong"
THUMBS_UP_PAGE = "Thumbs Up"
THUMBS_DOWN_PAGE = "Thumbs Down"
PLAYLIST_PAGE = "Add to Playlist"
PAID_LEVEL = "paid"


# ---------------------------------------------------------------- training --

def complete_rows(log: DataFrame) -> DataFrame:
    """Identified, parsed rows with every required field (the cleaned log without its label)."""
    return drop_incomplete(drop_anonymous(parse_epoch_ms(log)))


def observation_time(complete: DataFrame) -> F.Column:
    """Default observation time: the latest ts of the cleaned log (a lazy scalar)."""
    return complete.select(F.max("ts")).scalar()


def latest_row_key(df: DataFrame) -> F.Column:
    """Order of "latest row": by ts, then later in delivery order, as one decimal(38,0).

    key = ts in microseconds * 10^19 + arrival. A fixed-width key keeps the
    aggregation hash based (a struct key would force a sort-based aggregate).
    """
    arrival = F.col("arrival") if "arrival" in df.columns else F.lit(0)
    return F.unix_micros("ts").cast("decimal(38,0)") * F.expr("CAST('10000000000000000000' AS DECIMAL(38,0))") + arrival.cast("decimal(38,0)")


def session_totals(complete: DataFrame, *keys: str) -> DataFrame:
    """Page counts, first and last instant and the latest level per (userId, sessionId) and further ``keys``.

    A heavy user's sessions spread over many tasks here, before anything is summed per user.
    """
    # The paid flag rides in the lowest digit of the latest-row key: max(2 * key + paid).
    flagged = latest_row_key(complete) * F.lit(2).cast("decimal(38,0)") + paid_flag(F.col("level")).cast("decimal(38,0)")
    return complete.groupBy(*keys, "userId", "sessionId").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("page") == SONG_PAGE).alias("songs"),
        F.count_if(F.col("page") == THUMBS_UP_PAGE).alias("ups"),
        F.count_if(F.col("page") == THUMBS_DOWN_PAGE).alias("downs"),
        F.count_if(F.col("page") == PLAYLIST_PAGE).alias("adds"),
        F.max(flagged).alias("last_flagged"),
    )


def user_activity(sessions: DataFrame, obs: F.Column, *keys: str) -> DataFrame:
    """Training aggregates per userId and ``keys`` at the instant ``obs``, from session totals."""
    cutoff = F.unix_micros(obs) - F.lit(LOOKBACK_SECONDS * MICROS_PER_SECOND)
    # Spans are summed as exact integer milliseconds and divided once, so the mean does
    # not depend on the order in which partial sums meet.
    span_ms = F.unix_millis("last_ts") - F.unix_millis("first_ts")
    return sessions.groupBy(*keys, "userId").agg(
        F.max("last_ts").alias("last_ts"),
        F.count_if(F.unix_micros("last_ts") >= cutoff).cast("double").alias("session_count_30d"),
        F.sum("songs").cast("double").alias("songs_played_total"),
        F.sum("ups").cast("double").alias("thumbs_up_count"),
        F.sum("downs").cast("double").alias("thumbs_down_count"),
        F.sum("adds").cast("double").alias("add_to_playlist_count"),
        (F.sum(span_ms) / F.count(F.lit(1)) / F.lit(60000.0)).alias("avg_session_duration_min"),
        F.abs(F.max("last_flagged") % 2).cast("double").alias("subscription_level"),
    )


def idle_days(obs: F.Column, last: F.Column) -> F.Column:
    """Whole days from the last activity to ``obs``; negative for later activity."""
    return F.floor((F.unix_micros(obs) - F.unix_micros(last)) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("double")


def paid_flag(level: F.Column) -> F.Column:
    """1.0 when the level lower-cased is exactly 'paid' (no trimming), else 0.0."""
    return F.when(F.lower(level) == PAID_LEVEL, 1.0).otherwise(0.0)


def training_features(log: DataFrame, obs=None, point_in_time: bool = False) -> DataFrame:
    """(userId, eight features, churn) from a raw or cleaned log.

    ``obs`` defaults to the latest cleaned ts. Events after ``obs`` count unless
    ``point_in_time`` is set, in which case only rows with ts <= obs are used (the
    label still comes from the whole history) and users with no such row drop out.
    Fails on empty input or missing columns.
    """
    require_columns(log, TRAINING_COLUMNS)
    history = log
    if point_in_time and obs is not None and isinstance(log.schema["ts"].dataType, NumericType):
        # Cut the feature rows on the raw epoch milliseconds, where the Parquet scan can
        # skip row groups; the label below still reads the whole history.
        log = log.where(F.col("ts") <= F.unix_millis(_as_ts(obs)))
    complete = complete_rows(log)
    require_rows(complete, "training log")
    obs_col = observation_time(complete) if obs is None else _as_ts(obs)
    rows = complete.where(F.col("ts") <= obs_col) if point_in_time else complete
    labels = (
        history.groupBy("userId").agg(F.max("churn").cast("int").alias("churn")).where(F.col("userId") != "")
        if "churn" in history.columns
        else label_churn(history)
    )
    act = user_activity(session_totals(rows), obs_col)
    return act.join(labels, "userId", "inner").select(
        "userId",
        idle_days(obs_col, F.col("last_ts")).alias("days_since_last_activity"),
        *FEATURE_NAMES[1:],
        "churn",
    )


def _as_ts(value) -> F.Column:
    from churnwise.functions.time import as_timestamp

    return as_timestamp(value)


# -------------------------------------------------------------------- live --

def event_flags(app_events: DataFrame, *others: str) -> DataFrame:
    """Per landed event: (user_id, id, occurred_at), four fixed-width flags and the columns ``others``.

    Metadata is parsed only for the event types that need it; null, non-JSON or
    non-object metadata never matches, and matching is case- and space-exact.
    Reducing each event to flags before de-duplication keeps every aggregate buffer
    fixed-width, so Spark can hash-aggregate instead of sorting the events.
    """
    is_ticket = F.coalesce(F.col("event_type") == "support_ticket", F.lit(False))
    is_feature = F.coalesce(F.col("event_type") == "feature_used", F.lit(False))
    meta = F.col("event_metadata")
    return app_events.select(
        "user_id", "id", "occurred_at",
        is_feature.alias("is_feature"),
        (is_ticket & metadata_equals(meta, "sentiment", "positive")).alias("is_positive"),
        (is_ticket & metadata_equals(meta, "sentiment", "negative")).alias("is_negative"),
        (is_feature & metadata_equals(meta, "feature_name", "playlist")).alias("is_playlist"),
        *others,
    )


def live_event_counts(app_events: DataFrame, landed_once: bool = False) -> DataFrame:
    """(user_id, four counters, first/last event time, event count) over distinct event ids.

    With ``landed_once`` every row is an event of its own and needs no id.

    Two partial aggregations: (user, event id) collapses repeated landings, then
    per user. Accounts are not joined here; callers restrict to known accounts at
    account grain.
    """
    flags = event_flags(app_events)
    distinct = flags if landed_once else flags.groupBy("user_id", "id").agg(
        F.max("occurred_at").alias("occurred_at"),
        *[F.max(c).alias(c) for c in ("is_feature", "is_positive", "is_negative", "is_playlist")],
    )
    return distinct.groupBy("user_id").agg(
        F.count_if("is_feature").cast("double").alias("songs_played_total"),
        F.count_if("is_positive").cast("double").alias("thumbs_up_count"),
        F.count_if("is_negative").cast("double").alias("thumbs_down_count"),
        F.count_if("is_playlist").cast("double").alias("add_to_playlist_count"),
        F.min("occurred_at").alias("first_event_at"),
        F.max("occurred_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("n_events"),
    )


def merge_event_counts(parts: DataFrame) -> DataFrame:
    """Totals of ``live_event_counts`` over several sets of different events, made into one row per account."""
    merged = {"first_event_at": F.min, "last_event_at": F.max}
    return parts.groupBy("user_id").agg(*[merged.get(c, F.sum)(c).alias(c) for c in parts.columns if c != "user_id"])


def span_minutes(first: F.Column, last: F.Column, n: F.Column) -> F.Column:
    """Whole days spanned x 1440 / event count; 0 when the span is under a day."""
    d = whole_days(first, last)
    return F.when(d > 0, d * F.lit(1440.0) / n).otherwise(F.lit(0.0))


def session_counts(app_events: DataFrame, now) -> DataFrame:
    """(user_id, sessions) for users with events in the last 30 days before ``now`` (later ones included).

    Time is cut into 30-minute slots and events are reduced to each user's slots
    (first and last instant) with partial aggregation. Only a slot's earliest event
    can open a session, and it does when the previous occupied slot's latest event
    is more than 30 minutes earlier. The window over a user's slots holds at most
    one row per half hour of the 30 days, however many events the user has.
    Repeated landings of one event do not change any slot's bounds.
    """
    now_col = _as_ts(now)
    gap = SESSION_GAP_SECONDS * MICROS_PER_SECOND
    t = F.unix_micros("occurred_at")
    # Compared on the column itself, so a literal cutoff reaches the Parquet scan as a pushed filter.
    cutoff = F.timestamp_micros(F.unix_micros(now_col) - F.lit(LOOKBACK_SECONDS * MICROS_PER_SECOND))
    recent = app_events.where(F.col("occurred_at") >= cutoff)
    slots = recent.groupBy("user_id", F.floor(t / F.lit(gap)).alias("slot")).agg(
        F.min(t).alias("first_us"), F.max(t).alias("last_us")
    )
    previous = F.lag("last_us").over(Window.partitionBy("user_id").orderBy("slot"))
    opens = slots.withColumn("prev_last_us", previous).where(
        F.col("prev_last_us").isNull() | ((F.col("first_us") - F.col("prev_last_us")) > F.lit(gap))
    )
    return opens.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("sessions"))


def gap_sessions(app_events: DataFrame, now, users: DataFrame | None = None) -> DataFrame:
    """(user_id, sessions) for every user in ``users`` (default: users with events), 0 when none is recent."""
    users = users if users is not None else app_events.select("user_id").distinct()
    counts = session_counts(app_events, now)
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("sessions", F.lit(0.0)).alias("sessions")
    )


def plan_flag(plan: F.Column) -> F.Column:
    """0.0 for a null, empty or 'free' (any case) plan, else 1.0; no trimming."""
    free = plan.isNull() | (plan == "") | (F.lower(plan) == "free")
    return F.when(free, 0.0).otherwise(1.0)


def live_features(
    app_events: DataFrame, accounts: DataFrame, now=None, use_plan: bool = True, keep_activity: bool = False,
    landed_once: bool = False, totals: DataFrame | None = None,
) -> DataFrame:
    """(user_id, eight features) for every known account with events, at instant ``now``.

    ``now`` defaults to the latest store event. With ``use_plan=False`` every
    account is scored as free (subscription_level 0), as the backfill does.
    ``keep_activity`` adds ``last_event_at`` and ``plan_type`` for callers that
    explain scores. ``landed_once`` says that no event repeats. With ``totals`` (a kept
    result of ``live_event_counts``) only events of the last 30 days need to be given.
    """
    totals = live_event_counts(app_events, landed_once) if totals is None else totals
    counts = known_account_grain(totals, accounts, extra_cols=("plan_type",))
    now_col = _as_ts(now) if now is not None else default_now(app_events, accounts)
    sessions = session_counts(app_events, now_col)
    recency = F.greatest(F.lit(0), whole_days(F.col("last_event_at"), now_col))
    plan = plan_flag(F.col("plan_type")) if use_plan else F.lit(0.0)
    return counts.join(sessions, "user_id", "left").select(
        "user_id",
        recency.cast("double").alias("days_since_last_activity"),
        F.coalesce("sessions", F.lit(0.0)).alias("session_count_30d"),
        "songs_played_total",
        "thumbs_up_count",
        "thumbs_down_count",
        "add_to_playlist_count",
        span_minutes(F.col("first_event_at"), F.col("last_event_at"), F.col("n_events")).alias("avg_session_duration_min"),
        plan.alias("subscription_level"),
        *(["last_event_at", "plan_type"] if keep_activity else []),
    )


# Reference SQL (DuckDB) for the feature queries, used by the tests. Ties in the
# latest-level rule are broken arbitrarily here (DuckDB views carry no row order).
def training_features_sql(obs_ms: int | None = None) -> str:
    """DuckDB SQL for the training matrix; with ``obs_ms`` only rows up to that instant count."""
    cut = f" AND ts <= {int(obs_ms)}" if obs_ms is not None else ""
    obs = f"SELECT CAST({int(obs_ms)} AS BIGINT) AS obs" if obs_ms is not None else "SELECT max(ts) AS obs FROM c"
    return f"""
WITH anon AS (SELECT * FROM listen_log WHERE "userId" <> ''),
lab AS (SELECT "userId", max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn FROM anon GROUP BY 1),
c AS (SELECT "userId", "sessionId", page, ts, level FROM anon
      WHERE "sessionId" IS NOT NULL AND page IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL{cut}),
o AS ({obs}),
sess AS (SELECT "userId", "sessionId", min(ts) AS f, max(ts) AS l FROM c GROUP BY 1, 2),
s AS (SELECT "userId", count(*) FILTER (WHERE l >= obs - 2592000000) AS n30, avg((l - f) / 60000.0) AS dur
      FROM sess, o GROUP BY 1),
u AS (SELECT "userId", max(ts) AS last_ts,
             count(*) FILTER (WHERE page = 'NextSong') AS songs,
             count(*) FILTER (WHERE page = 'Thumbs Up') AS ups,
             count(*) FILTER (WHERE page = 'Thumbs Down') AS downs,
             count(*) FILTER (WHERE page = 'Add to Playlist') AS adds,
             arg_max(level, ts) AS lvl
      FROM c GROUP BY 1)
SELECT u."userId",
       CAST(floor((obs - last_ts) / 86400000.0) AS DOUBLE) AS days_since_last_activity,
       CAST(n30 AS DOUBLE) AS session_count_30d,
       CAST(songs AS DOUBLE) AS songs_played_total, CAST(ups AS DOUBLE) AS thumbs_up_count,
       CAST(downs AS DOUBLE) AS thumbs_down_count, CAST(adds AS DOUBLE) AS add_to_playlist_count,
       dur AS avg_session_duration_min,
       CAST(CASE WHEN lower(lvl) = 'paid' THEN 1 ELSE 0 END AS DOUBLE) AS subscription_level,
       lab.churn
FROM u JOIN s USING ("userId") JOIN lab USING ("userId"), o
"""


TRAINING_FEATURES_SQL = training_features_sql()

_STORE_EVENTS_SQL = """
ev AS (SELECT DISTINCT e.id, e.user_id, e.event_type, e.event_metadata, e.occurred_at
       FROM app_events e WHERE e.user_id IN (SELECT id FROM accounts)),
m AS (SELECT *, CASE WHEN json_valid(event_metadata) AND json_type(event_metadata) = 'OBJECT'
                     THEN event_metadata END AS meta FROM ev),
nowv AS (SELECT max(occurred_at) AS now FROM ev)
"""

LIVE_EVENT_COUNTS_SQL = "WITH " + _STORE_EVENTS_SQL + """
SELECT user_id,
  CAST(count(*) FILTER (WHERE event_type = 'feature_used') AS DOUBLE) AS songs_played_total,
  CAST(count(*) FILTER (WHERE event_type = 'support_ticket' AND json_type(meta, '$.sentiment') = 'VARCHAR'
                        AND json_extract_string(meta, '$.sentiment') = 'positive') AS DOUBLE) AS thumbs_up_count,
  CAST(count(*) FILTER (WHERE event_type = 'support_ticket' AND json_type(meta, '$.sentiment') = 'VARCHAR'
                        AND json_extract_string(meta, '$.sentiment') = 'negative') AS DOUBLE) AS thumbs_down_count,
  CAST(count(*) FILTER (WHERE event_type = 'feature_used' AND json_type(meta, '$.feature_name') = 'VARCHAR'
                        AND json_extract_string(meta, '$.feature_name') = 'playlist') AS DOUBLE) AS add_to_playlist_count
FROM m GROUP BY user_id
"""

SPAN_PER_EVENT_SQL = "WITH " + _STORE_EVENTS_SQL + """
SELECT user_id,
  CASE WHEN floor((epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 86400000000.0) > 0
       THEN floor((epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 86400000000.0) * 1440.0 / count(*)
       ELSE 0.0 END AS minutes
FROM ev GROUP BY user_id
"""

GAP_SESSIONS_SQL = "WITH " + _STORE_EVENTS_SQL + """,
r AS (SELECT user_id, occurred_at,
             lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS prev
      FROM ev, nowv WHERE epoch_us(occurred_at) >= epoch_us(now) - 2592000000000),
s AS (SELECT user_id,
             count(*) FILTER (WHERE prev IS NULL OR epoch_us(occurred_at) - epoch_us(prev) > 1800000000) AS n
      FROM r GROUP BY 1)
SELECT u.user_id, CAST(coalesce(s.n, 0) AS DOUBLE) AS sessions
FROM (SELECT DISTINCT user_id FROM ev) u LEFT JOIN s USING (user_id)
"""

PLAN_FLAG_SQL = """
SELECT id, CASE WHEN plan_type IS NULL OR plan_type = '' OR lower(plan_type) = 'free' THEN CAST(0 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END
       AS subscription_level
FROM accounts
"""

LIVE_FEATURES_SQL = "WITH " + _STORE_EVENTS_SQL + """,
r AS (SELECT user_id, occurred_at,
             lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS prev
      FROM ev, nowv WHERE epoch_us(occurred_at) >= epoch_us(now) - 2592000000000),
s AS (SELECT user_id,
             count(*) FILTER (WHERE prev IS NULL OR epoch_us(occurred_at) - epoch_us(prev) > 1800000000) AS n
      FROM r GROUP BY 1),
agg AS (SELECT user_id, max(occurred_at) AS last_at, min(occurred_at) AS first_at, count(*) AS n_ev,
  count(*) FILTER (WHERE event_type = 'feature_used') AS songs,
  count(*) FILTER (WHERE event_type = 'support_ticket' AND json_type(meta, '$.sentiment') = 'VARCHAR'
                   AND json_extract_string(meta, '$.sentiment') = 'positive') AS ups,
  count(*) FILTER (WHERE event_type = 'support_ticket' AND json_type(meta, '$.sentiment') = 'VARCHAR'
                   AND json_extract_string(meta, '$.sentiment') = 'negative') AS downs,
  count(*) FILTER (WHERE event_type = 'feature_used' AND json_type(meta, '$.feature_name') = 'VARCHAR'
                   AND json_extract_string(meta, '$.feature_name') = 'playlist') AS adds
  FROM m GROUP BY user_id)
SELECT agg.user_id,
  CAST(greatest(0, floor((epoch_us(now) - epoch_us(last_at)) / 86400000000.0)) AS DOUBLE) AS days_since_last_activity,
  CAST(coalesce(s.n, 0) AS DOUBLE) AS session_count_30d,
  CAST(songs AS DOUBLE) AS songs_played_total, CAST(ups AS DOUBLE) AS thumbs_up_count,
  CAST(downs AS DOUBLE) AS thumbs_down_count, CAST(adds AS DOUBLE) AS add_to_playlist_count,
  CASE WHEN floor((epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0) > 0
       THEN floor((epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0) * 1440.0 / n_ev ELSE 0.0 END
       AS avg_session_duration_min,
  CASE WHEN a.plan_type IS NULL OR a.plan_type = '' OR lower(a.plan_type) = 'free' THEN CAST(0 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END
       AS subscription_level
FROM agg JOIN accounts a ON a.id = agg.user_id LEFT JOIN s USING (user_id), nowv
"""
