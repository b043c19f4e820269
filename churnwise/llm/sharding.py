"""Shuffled training shards by a two-pass external shuffle.

First, a seeded hash of the id scatters records evenly over buckets that fit in a task's
memory. Then every bucket is put in random order by a seeded Fisher-Yates shuffle and
written. The shuffled buckets in a row are one random order of all records; shards are
equal stretches of it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import scratch_dir

#: Bytes of text that a bucket holds on average.
BUCKET_BYTES = 24_000_000

#: Buckets whose places are counted in one window.
BUCKETS = 4_096


def _offsets(records: DataFrame) -> DataFrame:
    """(bucket, before, total): the records of all earlier buckets and of all buckets.

    Running totals are taken over groups of buckets and then inside each group, so no
    window sees more than a few thousand rows.
    """
    sizes = records.groupBy("bucket").agg(F.count("*").alias("n")).withColumn("part", F.floor(F.col("bucket") / BUCKETS))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"), F.sum("n").over(everything).alias("total"))
    inside = Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(parts, "part").select("bucket", (F.col("first") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("before"), "total")


def _shuffled(seed: int, shards: int):
    def run(group: pa.Table) -> pa.Table:
        bucket, before, total = (group.column(c)[0].as_py() for c in ("bucket", "before", "total"))
        # A fixed order first, so that a task that runs again writes the same files.
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        # numpy permutes by Fisher-Yates.
        group = group.take(pa.array(np.random.default_rng([seed, bucket]).permutation(len(group))))
        place = before + np.arange(len(group), dtype=np.int64)
        shard = place * shards // total
        slot = place + (-shard * total) // shards
        return pa.table({"shard": pa.array(shard, pa.int32()), "slot": slot, "doc_id": group.column("doc_id"), "text": group.column("text")})

    return run


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 42) -> DataFrame:
    """Write all documents in random order to ``shards`` folders under ``path``; returns them as read back.

    Shards hold equally many records, give or take one. ``slot`` counts from 0 without gaps
    inside a shard, and every file is in slot order. The same documents and seed always
    give the same order. Null texts stay null; rows without ``doc_id`` take no part; copied
    rows are records of their own. Copies of a text are spread like any other records.

    Returns ``doc_id``, ``text``, ``shard`` (from 0) and ``slot``.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil((total + 1) / BUCKET_BYTES)
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)))
    placed = scattered.join(_offsets(scattered), "bucket")
    shuffled = placed.groupBy("bucket").applyInArrow(_shuffled(seed, shards), "shard int, slot long, doc_id long, text string")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema("doc_id long, text string, slot long, shard int").parquet(path).select("doc_id", "text", "shard", "slot")


def shard_index(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Write shards to the shared scratch folder and list what they hold.

    Returns ``doc_id``, ``size`` (bytes of text plus one for the record's end),
    ``text_crc32``, ``shard`` and ``slot``, all from the written files.
    """
    written = write_shards(docs, scratch_dir(docs.sparkSession, "shards"), shards)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "shard", "slot")
