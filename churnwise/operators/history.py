"""Live features of every account on every past night, from the events that had landed by then.

Nothing is computed night by night. Counters are totalled by the night on which events first
counted and then summed up along each account's nights. The number of recent sessions changes
only when an event lands or a half-hour slot leaves the 30 days, so it is kept as changes, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, whole_days
from churnwise.operators.events import known_account_grain
from churnwise.operators.features import LOOKBACK_SECONDS, SESSION_GAP_SECONDS, event_flags, plan_flag, span_minutes

DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
SLOT = SESSION_GAP_SECONDS * MICROS_PER_SECOND
#: Runs start at 02:00 UTC. Slots start at full half hours, so a run's 30 days hold whole slots.
RUN_HOUR = 2 * 3600 * MICROS_PER_SECOND
LOOKBACK_DAYS = LOOKBACK_SECONDS // SECONDS_PER_DAY


def first_run(landed: Column) -> Column:
    """The first night (days since 1970) whose run sees what landed at an instant."""
    return F.ceil((F.unix_micros(landed) - RUN_HOUR) / F.lit(DAY))


def session_changes(events: DataFrame) -> DataFrame:
    """(user_id, night, sessions): by how much the number of sessions in the last 30 days changes on a night.

    ``events`` has ``user_id``, ``occurred_at`` and ``night``, on which an event first counts; repeats do
    no harm. A slot opens a session unless the slot just before it ends within the gap; earlier slots
    are too far away to matter.
    """
    t = F.unix_micros("occurred_at")
    slots = events.groupBy("user_id", F.floor(t / F.lit(SLOT)).alias("slot"), "night").agg(F.min(t).alias("first"), F.max(t).alias("last"))
    # Every slot meets the one before it.
    sides = F.explode(F.array(
        F.struct("slot", F.col("first"), F.lit(None).cast("long").alias("before")),
        F.struct((F.col("slot") + 1).alias("slot"), F.lit(None).cast("long").alias("first"), F.col("last").alias("before")),
    ))
    states = slots.select("user_id", "night", sides.alias("s")).select("user_id", "night", "s.*").groupBy("user_id", "slot", "night").agg(
        F.min("first").alias("first"), F.max("before").alias("before"))
    nights = Window.partitionBy("user_id", "slot").orderBy("night")
    so_far = nights.rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("slot") * SLOT - RUN_HOUR
    known = states.select(
        "user_id", "slot", "night", F.min("first").over(so_far).alias("first"), F.max("before").over(so_far).alias("before"),
        F.lead("night").over(nights).alias("next"), (F.floor(start / F.lit(DAY)) + LOOKBACK_DAYS).alias("final"),
    ).where("first IS NOT NULL AND night <= final")
    opens = F.col("before").isNull() | (F.col("first") - F.col("before") > SLOT)
    until = F.least(F.col("next"), F.col("final") + 1)
    # On its final night a slot at the very start of the 30 days has none before it.
    alone = ~opens & (start % DAY == 0) & (until > F.col("final"))
    change = lambda night, by: F.struct(night.alias("night"), F.lit(by).alias("sessions"))
    none = F.array().cast("array<struct<night:bigint,sessions:int>>")
    changes = F.when(opens, F.array(change(F.col("night"), 1), change(until, -1))).when(
        alone, F.array(change(F.col("final"), 1), change(F.col("final") + 1, -1))).otherwise(none)
    return known.select("user_id", F.explode(changes).alias("c")).groupBy("user_id", "c.night").agg(F.sum("c.sessions").alias("sessions"))


def nightly_features(app_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """(user_id, run_at, eight features, last_event_at) of each account with events, for every night's run.

    Runs go from the first 02:00 UTC after any event of a known account landed to the last one
    before the latest landed. An account starts with the first run after its first event landed.
    """
    landed = app_events.groupBy("user_id").agg(F.max("created_at").alias("latest"))
    latest = known_account_grain(landed, accounts).agg(F.unix_micros(F.max("latest"))).first()[0]
    last_night = F.lit(None if latest is None else (latest - RUN_HOUR) // DAY).cast("long")
    flags = ("is_feature", "is_positive", "is_negative", "is_playlist")
    night = first_run(F.col("created_at"))
    distinct = event_flags(app_events, "created_at").groupBy("user_id", "id").agg(
        F.max("occurred_at").alias("occurred_at"), F.min(night).alias("night"), *[F.max(c).alias(c) for c in flags])
    totals = distinct.groupBy("user_id", "night").agg(
        *[F.count_if(c).alias(c) for c in flags], F.count("*").alias("n"), F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"))
    sessions = session_changes(app_events.select("user_id", "occurred_at", night.alias("night")))
    both = totals.unionByName(sessions, allowMissingColumns=True).where(F.col("night") <= last_night)
    days = both.groupBy("user_id", "night").agg(
        *[F.sum(c).alias(c) for c in (*flags, "n", "sessions")], F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    nights = Window.partitionBy("user_id").orderBy("night")
    so_far = nights.rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(
        "user_id", "night", F.coalesce(F.lead("night").over(nights) - 1, last_night).alias("until"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("double").alias(c) for c in (*flags, "n", "sessions")],
        F.min("first_at").over(so_far).alias("first_at"), F.max("last_at").over(so_far).alias("last_event_at"),
    )
    runs = known_account_grain(running, accounts, ("plan_type",)).withColumn("night", F.explode(F.sequence("night", "until")))
    runs = runs.withColumn("run_at", F.timestamp_micros(F.col("night") * DAY + RUN_HOUR))
    return runs.select(
        "user_id", "run_at",
        F.greatest(F.lit(0), whole_days(F.col("last_event_at"), F.col("run_at"))).cast("double").alias("days_since_last_activity"),
        F.col("sessions").alias("session_count_30d"), F.col("is_feature").alias("songs_played_total"), F.col("is_positive").alias("thumbs_up_count"),
        F.col("is_negative").alias("thumbs_down_count"), F.col("is_playlist").alias("add_to_playlist_count"),
        span_minutes(F.col("first_at"), F.col("last_event_at"), F.col("n")).alias("avg_session_duration_min"),
        plan_flag(F.col("plan_type")).alias("subscription_level"), "last_event_at",
    )
