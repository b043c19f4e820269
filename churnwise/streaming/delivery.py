"""Loading delivered log files as they arrive.

Each micro-batch is parsed once; good lines, bad lines and counts per file are then added to
the store in one commit that also names the batch. A batch that comes again after a stop is
recognised by that name, so no line is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import scratch_dir, use_utc
from churnwise.sources.event_log import OUTCOMES, file_lines, loaded_rows, outcome_counts, parse_lines, written
from churnwise.sources.store import TableStore
from churnwise.sources.tables import STORE_COLUMNS, table_path
from churnwise.streaming.incremental import BATCH_BYTES

LINES_DDL = ", ".join(f"{n} {t}" for n, t, *_ in STORE_COLUMNS["log_lines"])


def add_lines(store: TableStore, lines: DataFrame, batch_id: int) -> None:
    """Add the lines of one batch to ``raw_log``, ``quarantine`` and ``delivery_counts``, unless the store has them."""
    if store.has("delivery_counts") and not store.read("delivery_counts").where(F.col("batch_id") == batch_id).isEmpty():
        return
    parsed = written(parse_lines(lines), "delivery")
    store.commit({}, append={
        "raw_log": loaded_rows(parsed, "file_name", "line_no"),
        "quarantine": parsed.where("outcome <> 'loaded'").select("file_name", "line_no", "outcome", "line"),
        "delivery_counts": outcome_counts(parsed).withColumn("batch_id", F.lit(batch_id).cast("long")),
    })


def load_delivery(stream: DataFrame, state_root: str) -> TableStore:
    """Drain a stream of lines (or of text files, with ``value`` and ``_metadata``) into the store under ``state_root``.

    Use the same ``state_root`` again to go on after a stop: it holds the stream's checkpoint
    beside the store.
    """
    store = TableStore(stream.sparkSession, f"{state_root}/store")
    lines = file_lines if "value" in stream.columns else lambda batch: batch
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: add_lines(store, lines(batch), batch_id))
        .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return store


def load_log_files(spark: SparkSession, folder: str, state_root: str, batch_bytes: int = BATCH_BYTES) -> TableStore:
    """Load the newline-delimited JSON files that have arrived in a folder since the last call."""
    use_utc(spark)
    files = spark.readStream.option("lineSep", "\n").option("maxBytesPerTrigger", batch_bytes).text(folder)
    return load_delivery(files.select("value", "_metadata"), state_root)


def delivery_report(store: TableStore) -> DataFrame:
    """(file_name, lines, loaded, blank, bad_json, not_object, wrong_type) over all batches."""
    columns = ["lines", "loaded", *OUTCOMES[:-1]]
    return store.read("delivery_counts").groupBy("file_name").agg(*[F.sum(c).alias(c) for c in columns])


def run_load_log_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered log lines as a stream; returns what became of the lines of every file."""
    use_utc(spark)
    # The stream's source must be a folder or a pattern.
    source = table_path(data_dir, "log_line*")
    stream = spark.readStream.schema(LINES_DDL).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
    return delivery_report(load_delivery(stream, scratch_dir(spark, "delivery-state")))
