"""Spark session settings the jobs rely on.

All times in the data are UTC instants; month labels and day arithmetic are
computed in the session time zone, so jobs pin it to UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "churnwise", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin what results depend on: UTC for month labels and day counts, the last value of repeated JSON keys."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh private folder,
    as tests do; on a cluster a missing setting is an error, since a machine-local
    folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context appends a unique subfolder; its parent is the configured root.
        return root.rsplit("/", 1)[0]
    conf_root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return conf_root
    if sc.master.startswith("local"):
        local_root = tempfile.mkdtemp(prefix="churnwise-ckpt-")
        sc.setCheckpointDir(local_root)
        return local_root
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for tables written by one run."""
    checkpoint_root(spark)
    root = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    return f"{root}/churnwise/{purpose}/{uuid.uuid4().hex}"
