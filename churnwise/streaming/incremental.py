"""The nightly rescore as a Structured Streaming job.

Newly landed events are read as a file stream (checkpointed, in landing order).
Each micro-batch is appended to the event store under its batch id, without the events
that an earlier batch has; a replayed batch rewrites the same folder with the same rows,
so it is applied at most once. There is no watermark: an event counts whenever it lands.

Every batch also leaves the totals of its events by account. When the stream has drained
(``availableNow``), these are added to the totals kept so far, and every account is rescored,
since recency changes even for accounts with nothing new. A run reads the ids of earlier
events in the months that its batches touch, and the events of the last 30 days for the
sessions; older history is neither read nor shuffled. The alert digest (or a failure record)
goes to the outbox.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.functions.time import as_timestamp
from churnwise.operators import scores as S
from churnwise.operators.events import distinct_events, latest_instant
from churnwise.operators.features import LOOKBACK_SECONDS, live_event_counts, merge_event_counts
from churnwise.plans.common import Tables
from churnwise.plans.scoring import RescoreResult, rescore_all
from churnwise.session import scratch_dir
from churnwise.sources.store import TableStore
from churnwise.sources.tables import STORE_COLUMNS, conform

EVENT_DDL = ", ".join(f"{n} {t}" for n, t, *_ in STORE_COLUMNS["app_events"])
TOTALS_DDL = (
    "user_id string, songs_played_total double, thumbs_up_count double, thumbs_down_count double, "
    "add_to_playlist_count double, first_event_at timestamp, last_event_at timestamp, n_events long"
)

#: Files of about this size together are one micro-batch.
BATCH_BYTES = 64 * 2**30


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def month_number(at) -> F.Column:
    """Months since year 0 (UTC); the event store is partitioned by it."""
    return F.year(at) * 12 + F.month(at)


def land_events(spark: SparkSession, source: str, checkpoint: str, event_root: str, totals_root: str, batch_bytes: int = BATCH_BYTES):
    """Drain the landing folder into the event store, ``batch_bytes`` at a time; returns the finished query."""
    stream = spark.readStream.schema(StructType.fromDDL(EVENT_DDL)).option("maxBytesPerTrigger", batch_bytes).parquet(source)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        events = distinct_events(conform(batch, STORE_COLUMNS["app_events"], "app_events")).withColumn("month", month_number("occurred_at"))
        if batch_id:
            events = events.join(_landed_before(spark, events, event_root, batch_id), "id", "left_anti")
        # Overwriting this batch's own folders makes a replay of the batch a no-op in effect.
        folder = _batch_folder(event_root, batch_id)
        events.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(folder)
        written = spark.read.schema(f"{EVENT_DDL}, month int").parquet(folder)
        live_event_counts(written, landed_once=True).write.mode("overwrite").parquet(_batch_folder(totals_root, batch_id))

    query = (
        stream.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _landed_before(spark: SparkSession, events: DataFrame, event_root: str, batch_id: int) -> DataFrame:
    """Ids of ``events`` that an earlier batch has. Copies of an event share its time, so only their months are read.

    The new ids are written first: the size of their table then tells the optimizer whether
    it may broadcast them, which leaves the earlier events where they are.
    """
    path = scratch_dir(spark, "landed-ids")
    events.select("id", "month").write.parquet(path)
    ids = spark.read.schema("id string, month int").parquet(path)
    months = [r["month"] for r in ids.select("month").distinct().collect()]
    earlier = landed_events(spark, event_root).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
    return earlier.select("id").join(ids.select("id"), "id", "left_semi")


def landed_events(spark: SparkSession, event_root: str) -> DataFrame:
    """All landed events, each once, with the batch that brought it and its month."""
    return spark.read.schema(f"{EVENT_DDL}, batch_id long, month int").parquet(event_root)


def account_totals(spark: SparkSession, totals_root: str, store: TableStore) -> DataFrame:
    """Totals of all landed events by account: those kept in ``store`` with the batches since then, which are added to it.

    Call it when the stream has drained; batches that it has finished are never replayed.
    """
    batches = spark.read.schema(f"{TOTALS_DDL}, batch_id long").parquet(totals_root)
    latest = batches.agg(F.max("batch_id")).first()[0]
    known = store.has("account_totals")
    through = store.read("totals_through").first()["batch_id"] if known else -1
    if not known or latest is not None and latest > through:
        parts = batches.where(F.col("batch_id") > through).drop("batch_id")
        parts = parts.unionByName(store.read("account_totals")) if known else parts
        reached = spark.createDataFrame([(through if latest is None else latest,)], "batch_id long")
        store.commit({"account_totals": merge_event_counts(parts), "totals_through": reached})
    return store.read("account_totals")


@dataclass
class IncrementalResult:
    rescore: RescoreResult | None
    outbox: DataFrame
    event_root: str


def incremental_rescore(t: Tables, source: str, state_root: str | None = None, now=None,
                        store: TableStore | None = None) -> IncrementalResult:
    """Land new events from ``source``, then rescore all accounts and write the alert digest.

    ``state_root`` holds the stream checkpoint, the event store and the totals; reuse it
    to resume after a stop.
    """
    spark = t.spark
    state_root = state_root or scratch_dir(spark, "incremental")
    event_root = f"{state_root}/events"
    land_events(spark, source, f"{state_root}/checkpoint", event_root, f"{state_root}/batch_totals")
    store = store or TableStore(spark, f"{state_root}/store")
    try:
        totals = account_totals(spark, f"{state_root}/batch_totals", TableStore(spark, f"{state_root}/totals"))
        now_col = latest_instant(totals, t.accounts) if now is None else as_timestamp(now)
        since = month_number(now_col - F.expr(f"INTERVAL {LOOKBACK_SECONDS} SECONDS"))
        recent = landed_events(spark, event_root).where(F.col("month") >= since)
        result = rescore_all(t.with_tables(app_events=recent), now_col, store=store, totals=totals)
        digest = S.alert_digest(S.tier_counts(result.rows), store.read("risk_scores"))
        store.commit({"alert_outbox": digest})
        return IncrementalResult(result, store.read("alert_outbox"), event_root)
    except Exception as exc:
        failure = spark.createDataFrame(
            [(f"Rescore failed: {type(exc).__name__}: {exc}", time.time())], "message string, failed_at double"
        )
        store.commit({"failure_outbox": failure})
        raise


def run_incremental_rescore(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Treat the data folder's app_events files as the landing area and return the final run's rows.

    The stream source must name a folder or a glob, so the table's file is matched by pattern.
    """
    t = Tables(spark, data_dir)
    source = f"{data_dir.rstrip('/')}/app_events*.parquet"
    return incremental_rescore(t, source, now=now).rescore.rows
