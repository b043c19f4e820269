"""Readers for the raw log and the application store, with their fixed schemas.

Each reader selects the documented columns and casts them to the documented types,
so downstream operators never depend on how a file happened to be written. A
missing required column is an error; optional ones are filled with nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw page-event log, as the client writes it (epoch milliseconds for times).
RAW_LOG_COLUMNS = [
    ("ts", "bigint"),
    ("userId", "string"),
    ("sessionId", "bigint"),
    ("itemInSession", "bigint"),
    ("page", "string"),
    ("auth", "string"),
    ("method", "string"),
    ("status", "bigint"),
    ("level", "string"),
    ("registration", "bigint"),
    ("length", "double"),
    ("song", "string"),
    ("artist", "string"),
    ("gender", "string"),
    ("location", "string"),
    ("userAgent", "string"),
]
RAW_LOG_DDL = ", ".join(f"{n} {t}" for n, t in RAW_LOG_COLUMNS)

# (column, type, required) for each store table.
STORE_COLUMNS = {
    "accounts": [
        ("id", "string", True),
        ("email", "string", True),
        ("plan_type", "string", True),
        ("signup_date", "timestamp", True),
        ("created_at", "timestamp", False),
        ("updated_at", "timestamp", False),
    ],
    "app_events": [
        ("id", "string", True),
        ("user_id", "string", True),
        ("event_type", "string", True),
        ("event_metadata", "string", True),
        ("occurred_at", "timestamp", True),
        ("created_at", "timestamp", False),
        ("updated_at", "timestamp", False),
    ],
    "risk_scores": [
        ("id", "string", True),
        ("user_id", "string", True),
        ("risk_score", "int", True),
        ("risk_tier", "string", True),
        ("top_drivers", "array<string>", True),
        ("shap_values", "string", True),
        ("reason", "string", True),
        ("recommended_action", "string", True),
        ("model_version", "string", True),
        ("scored_at", "timestamp", True),
        ("created_at", "timestamp", False),
        ("updated_at", "timestamp", False),
    ],
    "csm_feedback": [
        ("feedback_id", "bigint", True),
        ("user_id", "string", True),
        ("action", "string", True),
        ("notes", "string", True),
        ("submitted_at", "timestamp", True),
    ],
    "cancellations": [
        ("cancellation_id", "bigint", True),
        ("user_id", "string", True),
        ("cancelled_at", "timestamp", True),
        ("reason", "string", True),
    ],
    "score_requests": [
        ("request_id", "bigint", True),
        ("requested_id", "string", True),
        ("requested_at", "timestamp", True),
    ],
    "provider_replies": [
        ("reply_id", "bigint", True),
        ("user_id", "string", True),
        ("kind", "string", True),
        ("reply", "string", True),
    ],
    "model_nodes": [
        ("model_version", "string", True),
        ("tree_id", "int", True),
        ("node_id", "int", True),
        ("feature_index", "int", True),
        ("threshold", "double", True),
        ("left_child", "int", True),
        ("right_child", "int", True),
        ("leaf_value", "double", True),
        ("cover", "double", True),
        ("gain", "double", False),
    ],
    "model_features": [
        ("model_version", "string", True),
        ("feature_index", "int", True),
        ("feature_name", "string", True),
        ("mean", "double", True),
        ("scale", "double", True),
        ("base_margin", "double", True),
    ],
    "log_lines": [
        ("file_name", "string", True),
        ("line_no", "bigint", True),
        ("line", "string", True),
    ],
}

STORE_TABLES = ("accounts", "app_events", "risk_scores")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, columns, table: str) -> DataFrame:
    """Select and cast to a fixed schema; fail on a missing required column."""
    present = set(df.columns)
    out = []
    for spec in columns:
        name, dtype = spec[0], spec[1]
        required = spec[2] if len(spec) > 2 else False
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        elif required:
            raise ValueError(f"{table}: required column '{name}' is missing")
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def read_store_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One store table with its documented column names and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, STORE_COLUMNS[name], name)


ROWS_PER_FILE_BITS = 40


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrival``: a long that orders rows as the log was delivered.

    Files are taken in name order and rows in their order within a file, so
    arrival = file ordinal * 2^40 + row index. Spark keeps no implicit row order,
    and a fixed-width key keeps "latest row" aggregations hash based. The file
    list comes from the scan's own metadata (no job) and meets the rows in a join.
    """
    # The list writes local files as file:///path, the rows' metadata as file:/path.
    names = [re.sub("^file:/+", "file:/", f) for f in sorted(df.inputFiles())]
    files = df.sparkSession.createDataFrame(list(enumerate(names)), "_ordinal long, _file string")
    tagged = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
    joined = tagged.join(files, F.col("_path") == F.col("_file"), "left")
    return joined.withColumn("arrival", F.shiftleft("_ordinal", ROWS_PER_FILE_BITS) + F.col("_row")).drop("_ordinal", "_file", "_path", "_row")


def read_listen_log(spark: SparkSession, data_dir: str, arrival: bool = False) -> DataFrame:
    """The raw page-event log with its documented columns, and ``arrival`` (delivery order) if asked for."""
    df = spark.read.parquet(table_path(data_dir, "listen_log"))
    df = with_arrival(df) if arrival else df
    cols = [F.col(n).cast(t).alias(n) if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in RAW_LOG_COLUMNS]
    return df.select(*cols, *(["arrival"] if arrival else []))


def raw_log_columns(df: DataFrame) -> DataFrame:
    """Drop helper columns and keep the raw log's own columns in order."""
    return df.select(*[n for n, _ in RAW_LOG_COLUMNS if n in df.columns])
