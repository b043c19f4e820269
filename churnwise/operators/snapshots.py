"""Features of the same users at several past dates, and features as served beside features as trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.text import strip_unicode
from churnwise.functions.time import MICROS_PER_SECOND
from churnwise.operators.cleaning import CANCELLATION_PAGE, drop_anonymous, parse_epoch_ms, require_rows
from churnwise.operators.features import FEATURE_NAMES, complete_rows, idle_days, live_features, session_totals, user_activity
from churnwise.operators.ingest import derive_users, map_page_events, user_profiles

#: Days before the end of the log at which users are pictured, and days that the label looks ahead.
CUTOFF_DAYS = (90, 60, 30)
HORIZON_DAYS = 30


def churn_snapshots(log: DataFrame, cutoff_days: tuple[int, ...] = CUTOFF_DAYS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """(cutoff, userId, eight features, churn_next_30d) of every user who had not cancelled by the cutoff.

    Cutoffs lie ``cutoff_days`` before the latest row of the cleaned log. Features use rows up
    to the cutoff only; the label says whether the user cancelled within ``horizon_days`` after it.

    The log is read once: sessions are totalled by the stretch between cutoffs that their rows
    lie in, and only these totals are repeated for all later cutoffs.
    """
    complete = require_rows(complete_rows(log), "training log")
    end = complete.agg(F.unix_micros(F.max("ts"))).first()[0]
    instant = lambda days: F.timestamp_micros(F.lit(end - days * 86_400 * MICROS_PER_SECOND))
    cutoffs = [instant(d) for d in sorted(cutoff_days, reverse=True)]
    later = F.filter(F.array(*cutoffs), lambda c: c >= F.col("ts"))
    stretches = session_totals(complete.withColumn("from_cutoff", F.array_min(later)).where("from_cutoff IS NOT NULL"), "from_cutoff")
    seen = stretches.withColumn("cutoff", F.explode(F.filter(F.array(*cutoffs), lambda c: c >= F.col("from_cutoff"))))
    counts = ("songs", "ups", "downs", "adds")
    sessions = seen.groupBy("cutoff", "userId", "sessionId").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *[F.sum(c).alias(c) for c in counts], F.max("last_flagged").alias("last_flagged"),
    )
    gone = parse_epoch_ms(drop_anonymous(log)).where((F.col("page") == CANCELLATION_PAGE) & F.col("ts").isNotNull())
    first = gone.groupBy("userId").agg(F.min("ts").alias("cancelled_at"))
    users = user_activity(sessions, F.col("cutoff"), "cutoff").join(first, "userId", "left")
    # Who cancelled by the cutoff is no user any more, so the first cancellation decides.
    soon = F.unix_micros("cancelled_at") <= F.unix_micros("cutoff") + horizon_days * 86_400 * MICROS_PER_SECOND
    return users.where("cancelled_at IS NULL OR cancelled_at > cutoff").select(
        "cutoff", "userId", idle_days(F.col("cutoff"), F.col("last_ts")).alias("days_since_last_activity"), *FEATURE_NAMES[1:],
        F.coalesce(soon, F.lit(False)).cast("int").alias("churn_next_30d"),
    )


def training_serving_skew(log: DataFrame, trained: DataFrame, obs) -> DataFrame:
    """(feature, users, mean_training, mean_live, mean_abs_difference, differing_users), one row per feature.

    ``trained`` is the training matrix of the same log at ``obs``. The live side turns the log
    into application events and plans and computes the served features from them at ``obs``.
    """
    events = map_page_events(log).withColumnsRenamed({"userId": "user_id"}).withColumn("id", F.lit(None).cast("string"))
    accounts = derive_users(user_profiles(log)).select(F.col("source_user_id").alias("id"), "plan_type")
    live = live_features(events, accounts, obs, landed_once=True).withColumnsRenamed({n: f"live_{n}" for n in FEATURE_NAMES})
    both = trained.join(live, trained["userId"] == live["user_id"])
    sides = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("trained"), F.col(f"live_{n}").alias("live")) for n in FEATURE_NAMES]))
    gap = F.abs(F.col("trained") - F.col("live"))
    return both.select(sides.alias("s")).select("s.*").groupBy("feature").agg(
        F.count("*").alias("users"), F.avg("trained").alias("mean_training"), F.avg("live").alias("mean_live"),
        F.avg(gap).alias("mean_abs_difference"), F.count_if(gap > 1e-6).alias("differing_users"),
    )


def churn_signals(log: DataFrame, snapshots: DataFrame, lookback_days: int = 30) -> DataFrame:
    """(page_a, page_b, observations, churned, churn_rate, risk_multiplier) of every page and pair of pages.

    An observation is a user at a cutoff, as in ``churn_snapshots``. It shows a page that the
    user visited in the ``lookback_days`` before the cutoff, and a pair that was visited in one
    session; ``page_b`` is empty for single pages. Names differ neither by case nor by
    surrounding white space. The multiplier compares with the churn rate of all observations.

    Sessions shrink to their sets of pages, and equal sets of a user to one, before pairs are formed.
    """
    span = lookback_days * 86_400 * MICROS_PER_SECOND
    # One row for each cutoff.
    cutoffs = F.array(*[F.timestamp_micros(F.lit(r[0])) for r in snapshots.select(F.unix_micros("cutoff")).distinct().collect()]).cast("array<timestamp>")
    seen = F.filter(cutoffs, lambda c: (F.col("ts") <= c) & (F.unix_micros("ts") > F.unix_micros(c) - span))
    visits = complete_rows(log).select("userId", "sessionId", F.lower(strip_unicode(F.col("page"))).alias("page"), F.explode(seen).alias("cutoff"))
    sessions = visits.where("page <> ''").groupBy("cutoff", "userId", "sessionId").agg(F.sort_array(F.collect_set("page")).alias("pages"))
    sets = sessions.select("cutoff", "userId", "pages").distinct()
    after = lambda i: F.concat(F.array(F.lit("")), F.slice("pages", i + 2, F.size("pages")))
    signals = F.flatten(F.transform("pages", lambda a, i: F.transform(after(i), lambda b: F.struct(a.alias("page_a"), b.alias("page_b")))))
    shown = sets.select("cutoff", "userId", F.explode(signals).alias("s")).select("cutoff", "userId", "s.*").distinct()
    total = snapshots.agg(F.avg("churn_next_30d")).first()[0]
    rate = F.col("churned") / F.col("observations")
    return shown.join(snapshots.select("cutoff", "userId", "churn_next_30d"), ["cutoff", "userId"]).groupBy("page_a", "page_b").agg(
        F.count("*").alias("observations"), F.sum("churn_next_30d").alias("churned"),
    ).select("*", rate.alias("churn_rate"), (rate / F.lit(total) if total else F.lit(1.0)).alias("risk_multiplier"))
