"""Cleaning the raw page-event log for training and profiling.

Order matters: anonymous rows go first, times are parsed, the churn label is taken
per user, and only then are incomplete rows dropped, so a cancellation row with a
missing field still labels its user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnwise.functions.time import epoch_ms_to_timestamp

# The page that marks a cancelled subscription.
CANCELLATION_PAGE = "Cancellation Confirmation"
# Fields every training row needs.
REQUIRED_FIELDS = ("userId", "sessionId", "page", "ts", "level")
# Defaults for optional fields.
FILL_DEFAULTS = {"length": 0.0, "gender": "U", "location": "Unknown"}
# Columns the training loader insists on (length is required although no feature reads it).
TRAINING_COLUMNS = ("userId", "sessionId", "page", "ts", "level", "length")


class EmptyLogError(ValueError):
    """Raised when no row of a log survives cleaning."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail early when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptyLogError(f"no rows left: {what}")
    return df


def require_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def identified(col: str = "userId") -> F.Column:
    """userId neither null nor empty (not trimmed: a userId of spaces counts)."""
    return F.coalesce(F.col(col) != "", F.lit(False))


def drop_anonymous(log: DataFrame) -> DataFrame:
    """Rows that name a user."""
    return log.where(identified())


def parse_epoch_ms(log: DataFrame) -> DataFrame:
    """ts and registration from epoch milliseconds to UTC instants; other types pass through."""
    out = log
    for name in ("ts", "registration"):
        if name in log.columns and isinstance(log.schema[name].dataType, NumericType):
            out = out.withColumn(name, epoch_ms_to_timestamp(F.col(name).cast("long")))
    return out


def label_churn(log: DataFrame) -> DataFrame:
    """(userId, churn): 1 if any of the user's rows reached the cancellation page."""
    return (
        drop_anonymous(log)
        .groupBy("userId")
        .agg(F.max(F.when(F.col("page") == CANCELLATION_PAGE, 1).otherwise(0)).cast("int").alias("churn"))
    )


def with_churn(log: DataFrame) -> DataFrame:
    """Every identified row with its user's churn label.

    Only the users who cancelled, one row each, meet the log.
    """
    rows = drop_anonymous(log)
    gone = rows.where(F.col("page") == CANCELLATION_PAGE).select("userId").distinct().withColumn("churn", F.lit(1))
    return rows.join(gone, "userId", "left").withColumn("churn", F.coalesce("churn", F.lit(0)))


def drop_incomplete(log: DataFrame) -> DataFrame:
    """Rows where every required field present in the log is non-null (empty text counts as a value)."""
    present = [c for c in REQUIRED_FIELDS if c in log.columns]
    return log.dropna(how="any", subset=present) if present else log


def fill_defaults(log: DataFrame) -> DataFrame:
    """Fill null length, gender and location; registration stays null. NaN is a value and stays."""
    present = {k: v for k, v in FILL_DEFAULTS.items() if k in log.columns}
    return log.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in present.items()}) if present else log


def clean_event_log(raw: DataFrame, check_empty: bool = True) -> DataFrame:
    """The full training clean-up: anonymous, parse, label, incomplete, defaults.

    Output columns are the raw log's core fields plus ``churn`` (and ``arrival``
    when the reader supplied it). Rows are not globally sorted: ordering by user
    and time is a full range shuffle that no consumer needs.
    """
    if check_empty:
        # Labels drop no rows, so the check needs none.
        require_rows(drop_incomplete(drop_anonymous(raw)), "cleaned event log")
    labelled = with_churn(parse_epoch_ms(raw))
    cleaned = fill_defaults(drop_incomplete(labelled))
    cols = ["userId", "sessionId", "page", "ts", "level", "registration", "length", "gender", "location", "churn"]
    if "arrival" in cleaned.columns:
        cols.append("arrival")
    return cleaned.select(*cols)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """(rule, rows): rows read and charged to the first rule they fail, plus rows kept.

    One pass with conditional counts, then the four figures are turned into rows.
    """
    anonymous = ~identified()
    incomplete = F.lit(False)
    for c in REQUIRED_FIELDS:
        if c in raw.columns and c != "userId":
            incomplete = incomplete | F.col(c).isNull()
    counts = raw.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(anonymous).alias("anonymous"),
        F.count_if(~anonymous & incomplete).alias("incomplete"),
        F.count_if(~anonymous & ~incomplete).alias("kept"),
    )
    return counts.unpivot([], ["read", "anonymous", "incomplete", "kept"], "rule", "rows")


def dataset_summary(log: DataFrame) -> DataFrame:
    """One row on the cleaned raw log: events, users, globally distinct session ids, time range, churned users and rates.

    Labels join the totals of each user, not the log's rows.

    Users and sessions are counted from two partial aggregations (by user, by
    session id) rather than several distinct counts in one aggregate, which would
    multiply the rows through an expand step.
    """
    clean = require_rows(drop_incomplete(drop_anonymous(parse_epoch_ms(log))), "cleaned event log")
    per_user = clean.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).join(label_churn(log), "userId")
    sessions = clean.select("sessionId").distinct().select(F.count(F.lit(1))).scalar()
    return per_user.agg(
        F.sum("n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("users"),
        sessions.cast("long").alias("sessions"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_if(F.col("churn") == 1).alias("churned_users"),
        (F.count_if(F.col("churn") == 1) / F.count(F.lit(1))).alias("churn_rate_users"),
        (F.sum(F.when(F.col("churn") == 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("churn_rate_events"),
    )


def churn_by_signup_month(log: DataFrame) -> DataFrame:
    """(signup_month, users, churned_users, churn_rate) over identified raw-log users.

    A user's signup month is the UTC month of their earliest known (non-null,
    non-zero) registration, 'unknown' when there is none; churned means any row
    reached the cancellation page. One partial aggregation per user, then per month.
    """
    users = drop_anonymous(log).groupBy("userId").agg(
        F.min(F.when(F.col("registration") > 0, F.col("registration"))).alias("reg"),
        F.max(F.when(F.col("page") == CANCELLATION_PAGE, 1).otherwise(0)).alias("churn"),
    )
    month = F.coalesce(F.date_format(F.timestamp_millis("reg"), "yyyy-MM"), F.lit("unknown"))
    return users.groupBy(month.alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("churn").cast("long").alias("churned_users"),
        F.avg("churn").alias("churn_rate"),
    )


# Reference SQL (DuckDB) for the cleaning reports, used by the tests.
LABEL_CHURN_SQL = """
SELECT "userId", max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn
FROM listen_log WHERE "userId" <> '' GROUP BY 1
"""

CLEANING_AUDIT_SQL = """
WITH c AS (
  SELECT count(*) AS r,
         count(*) FILTER (WHERE "userId" IS NULL OR "userId" = '') AS a,
         count(*) FILTER (WHERE NOT ("userId" IS NULL OR "userId" = '')
                          AND ("sessionId" IS NULL OR page IS NULL OR ts IS NULL OR level IS NULL)) AS i
  FROM listen_log)
SELECT 'read' AS rule, r AS "rows" FROM c
UNION ALL SELECT 'anonymous', a FROM c
UNION ALL SELECT 'incomplete', i FROM c
UNION ALL SELECT 'kept', r - a - i FROM c
"""

DATASET_SUMMARY_SQL = """
WITH anon AS (SELECT * FROM listen_log WHERE "userId" <> ''),
lab AS (SELECT "userId", max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn FROM anon GROUP BY 1),
c AS (SELECT a.*, lab.churn FROM anon a JOIN lab USING ("userId")
      WHERE "sessionId" IS NOT NULL AND page IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL)
SELECT count(*) AS events, count(DISTINCT "userId") AS users, count(DISTINCT "sessionId") AS sessions,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       count(DISTINCT CASE WHEN churn = 1 THEN "userId" END) AS churned_users,
       count(DISTINCT CASE WHEN churn = 1 THEN "userId" END) / count(DISTINCT "userId") AS churn_rate_users,
       avg(churn) AS churn_rate_events
FROM c
"""

DROP_ANONYMOUS_SQL = """
SELECT ts, "userId", "sessionId", "itemInSession", page, auth, method, status, level, registration, length,
       song, artist, gender, location, "userAgent"
FROM listen_log WHERE "userId" <> ''
"""

PARSE_EPOCH_MS_SQL = """
SELECT make_timestamp(ts * 1000) AS ts, "userId", "sessionId", page, level,
       make_timestamp(registration * 1000) AS registration, length, gender, location
FROM listen_log
"""

DROP_INCOMPLETE_SQL = """
SELECT ts, "userId", "sessionId", page, level, registration, length, gender, location
FROM listen_log
WHERE "userId" IS NOT NULL AND "sessionId" IS NOT NULL AND page IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
"""

FILL_DEFAULTS_SQL = """
SELECT ts, "userId", "sessionId", page, level, registration, coalesce(length, 0.0) AS length,
       coalesce(gender, 'U') AS gender, coalesce(location, 'Unknown') AS location
FROM listen_log
"""

CHURN_BY_SIGNUP_MONTH_SQL = """
WITH u AS (
  SELECT "userId", min(CASE WHEN registration > 0 THEN registration END) AS reg,
         max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn
  FROM listen_log WHERE "userId" <> '' GROUP BY 1)
SELECT coalesce(strftime(make_timestamp(reg * 1000), '%Y-%m'), 'unknown') AS signup_month,
       count(*) AS users, sum(churn) AS churned_users, avg(churn) AS churn_rate
FROM u GROUP BY 1
"""
