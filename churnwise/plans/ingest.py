"""Loading a delivered raw log into the application store, and the raw-log cleaning reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.ids import uuid_from_key
from churnwise.operators import cleaning as C
from churnwise.operators import ingest as I
from churnwise.operators import scores as S
from churnwise.plans.common import Tables
from churnwise.plans.scoring import STORED_COLUMNS, rescore_all
from churnwise.session import scratch_dir
from churnwise.sources.event_log import read_event_log, read_event_log_tolerant, with_line_arrival
from churnwise.sources.store import TableStore
from churnwise.sources.tables import RAW_LOG_COLUMNS, STORE_COLUMNS, raw_log_columns

# Default anchor for re-timed loads: 2025-05-01 00:00:00 UTC in epoch milliseconds.
DEFAULT_NOW_MS = 1_746_057_600_000


def _lines(t: Tables) -> DataFrame:
    return t.store("log_lines")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    ddl = ", ".join(f"{n} {ty}" for n, ty, *_ in STORE_COLUMNS[name])
    return spark.createDataFrame([], ddl)


@dataclass
class LoadResult:
    counts: DataFrame
    skipped: DataFrame
    store: TableStore
    now_ms: int


def reload_tables(t: Tables, now_ms: int = DEFAULT_NOW_MS, store: TableStore | None = None) -> LoadResult:
    """Create the store tables if absent, then replace accounts and events and empty the scores, in one commit.

    Events are laid out by event date. Counts: distinct kept users, kept rows (each
    repeat counts) and users with a kept cancellation row.
    """
    spark = t.spark
    store = store or TableStore(spark, scratch_dir(spark, "store"))
    store.create_if_absent(
        {n: empty_table(spark, n) for n in ("accounts", "app_events", "risk_scores")},
    )
    parsed, skipped = read_event_log_tolerant(_lines(t))
    # Parse every line once; accounts, events and counts all read the written rows.
    store.commit({"delivered_rows": with_line_arrival(parsed)})
    rows = store.read("delivered_rows")
    kept = I.loadable(rows)
    profiles = I.user_profiles(rows)
    accounts = I.derive_users(profiles, now_ms).select(
        "id", "email", "plan_type", "signup_date",
        F.timestamp_millis(F.lit(now_ms)).alias("created_at"), F.timestamp_millis(F.lit(now_ms)).alias("updated_at"),
    )
    shifted = I.reanchor_timestamps(rows, now_ms)
    mapped = I.map_page_events(shifted.select(*[n for n, _ in RAW_LOG_COLUMNS], "file_name", "line_no", "arrival"))
    events = mapped.select(
        uuid_from_key(F.lit("event"), F.col("arrival").cast("string")).alias("id"),
        I.account_id(F.col("userId")).alias("user_id"),
        "event_type", "event_metadata", "occurred_at",
        F.timestamp_millis(F.lit(now_ms)).alias("created_at"),
        F.timestamp_millis(F.lit(now_ms)).alias("updated_at"),
        F.to_date("occurred_at").alias("event_date"),
    )
    # Range partitioning on (date, account) balances tasks even when one day or one
    # account is heavy, and each task writes a few date folders of account-sorted files.
    events = events.repartitionByRange("event_date", "user_id").sortWithinPartitions("event_date", "user_id")
    store.commit(
        {"accounts": accounts, "app_events": events, "risk_scores": empty_table(spark, "risk_scores"), "skipped_lines": skipped},
        partition_by={"app_events": ["event_date"]},
    )
    counts = kept.agg(
        F.count_distinct("userId").alias("users_loaded"),
        F.count(F.lit(1)).alias("events_loaded"),
        F.count_distinct(F.when(F.col("page") == C.CANCELLATION_PAGE, F.col("userId"))).alias("churned_users"),
    )
    anonymous = rows.where(~I.identified()).select(F.count(F.lit(1))).scalar()
    return LoadResult(counts.withColumn("anonymous_dropped", anonymous), store.read("skipped_lines"), store, now_ms)


def ingest_event_log(t: Tables, now_ms: int = DEFAULT_NOW_MS):
    """Reload the store from the delivered log, rescore everyone at now, and check the tier mix.

    Returns (load counts, rescore result, tier band verdicts); the store keeps the verdicts as ``tier_bands``.
    """
    load = reload_tables(t, now_ms)
    st = load.store
    loaded = t.with_tables(
        accounts=st.read("accounts"),
        app_events=st.read("app_events").drop("event_date"),
        risk_scores=st.read("risk_scores").select(*STORED_COLUMNS),
    )
    result = rescore_all(loaded, F.timestamp_millis(F.lit(now_ms)), store=st)
    st.commit({"tier_bands": S.tier_band_check(S.tier_counts(result.rows))})
    return load, result, st.read("tier_bands")


def tolerant_read(lines: DataFrame, store: TableStore) -> DataFrame:
    """Good lines as raw-log rows; the store gets the skipped ones of each file as ``skipped_lines``."""
    rows, skipped = read_event_log_tolerant(lines)
    store.commit({"skipped_lines": skipped})
    return rows


# ------------------------------------------------------------- runners --

def run_read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict read of the delivered log lines; fails on the first malformed line."""
    return read_event_log(_lines(Tables(spark, data_dir)))


def run_read_event_log_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-typed JSON lines of the delivered log as raw-log rows; skipped lines are counted per file in a store."""
    return tolerant_read(_lines(Tables(spark, data_dir)), TableStore(spark, scratch_dir(spark, "event-log")))


def run_reload_tables(spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Reload accounts and events from the delivered log into a fresh store; return load counts."""
    return reload_tables(Tables(spark, data_dir), now_ms).counts.select("users_loaded", "events_loaded", "churned_users")


def run_ingest_event_log(spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Reload the store from the delivered log, rescore everyone and check the tier mix."""
    load, _, _ = ingest_event_log(Tables(spark, data_dir), now_ms)
    return load.counts.select("users_loaded", "events_loaded", "churned_users")


def run_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw-log user: level and registration by delivery order, churn flag, first and last ts."""
    return I.user_profiles(Tables(spark, data_dir).delivered_log)


def run_reanchor_timestamps(spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """The raw log shifted so its latest identified event falls at now_ms."""
    return I.reanchor_timestamps(Tables(spark, data_dir).listen_log, now_ms).select(
        "userId", "sessionId", "page", "ts", "registration"
    )


def run_map_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw page hits as application events with JSON metadata."""
    return I.map_page_events(Tables(spark, data_dir).listen_log)


def run_derive_users(spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Application accounts derived from raw-log user profiles."""
    return I.derive_users(I.user_profiles(Tables(spark, data_dir).delivered_log), now_ms)


def run_drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-log rows that name a user; fails when none remain."""
    log = raw_log_columns(Tables(spark, data_dir).listen_log)
    return C.require_rows(C.drop_anonymous(log), "identified rows")


def _core(df: DataFrame) -> DataFrame:
    return df.select("ts", "userId", "sessionId", "page", "level", "registration", "length", "gender", "location")


def run_parse_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with ts and registration as UTC instants."""
    return _core(C.parse_epoch_ms(Tables(spark, data_dir).listen_log))


def run_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-log rows with every field the features need."""
    return _core(C.drop_incomplete(Tables(spark, data_dir).listen_log))


def run_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with defaults for length, gender and location."""
    return _core(C.fill_defaults(Tables(spark, data_dir).listen_log))


def run_label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label per identified raw-log user."""
    return C.label_churn(Tables(spark, data_dir).listen_log)


def run_clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fully cleaned, churn-labelled raw log."""
    return C.clean_event_log(Tables(spark, data_dir).listen_log)


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-log rows read, kept and dropped by each cleaning rule."""
    return C.cleaning_audit(Tables(spark, data_dir).listen_log)


def run_churn_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-log users, churned users and churn rate per registration month."""
    return C.churn_by_signup_month(Tables(spark, data_dir).listen_log)


def run_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the cleaned raw log."""
    return C.dataset_summary(Tables(spark, data_dir).listen_log)

