"""Packed integer columns, so that many small values travel as one row of a shuffle.

A task that finds millions of (hash, document, position) triples sends one row per
target bucket. Each column is stored as byte planes (all first bytes, then all second
bytes, ...) compressed by zstandard; sorted hashes are stored as differences. This
takes 8 to 10 bytes for a triple where a Spark row takes about 40.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import scratch_dir

#: Whether Spark removes the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack(values: np.ndarray) -> bytes:
    """Byte planes of an integer array, compressed. ``unpack`` with the same dtype restores it."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, dtype) -> np.ndarray:
    dtype = np.dtype(dtype)
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def pack_sorted(values: np.ndarray) -> bytes:
    """As ``pack``, for ascending unsigned 64-bit values: differences hold fewer bytes."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def bucket_bits(docs: DataFrame, values_per_byte: float, per_bucket: int = 1_500_000) -> int:
    """Bits of a hash that name its bucket, so that a bucket holds about ``per_bucket`` values.

    Counted from the bytes of all texts (one cheap scan); a bucket's size does not grow
    with the corpus, only the number of buckets does.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(3, int(np.ceil(np.log2(max(1.0, total * values_per_byte / per_bucket)))))


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text): the rows with an id, null texts as empty ones."""
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def as_bytes(docs: DataFrame) -> DataFrame:
    """The same rows with the text as UTF-8 bytes."""
    return docs.withColumn("text", F.col("text").cast("binary"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, one at a time, so one text is decoded at once."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(v.as_py() for v in row)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to 2,000 rows, closed early once their texts pass ``most_bytes``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
        if len(held) >= 2_000 or size >= most_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def slices(sorted_buckets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(bucket, start, end) of each run in an ascending array."""
    if len(sorted_buckets):
        cuts = np.flatnonzero(np.diff(sorted_buckets)) + 1
        for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sorted_buckets)]):
            yield int(sorted_buckets[s]), s, e


def runs(flags: np.ndarray) -> np.ndarray:
    """(start, end) pairs of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges.reshape(-1, 2)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared scratch folder and read back.

    Later steps then start from files that outlive any executor, instead of repeating the work.
    What was shuffled to make the table is dropped at once, so that it does not fill the disks.
    """
    path, conf = scratch_dir(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES)
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2^64
    inverse = pow(base, -1, 1 << 64)
    n = 1 << bits
    out = []
    for b in (base, inverse):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


class RollingHash:
    """Rabin-Karp hashes (modulo 2^64) of any spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        bits = max(12, int(len(values)).bit_length())
        power, self.inverse = _powers(bits)
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.prefix[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal sequences get equal hashes, wherever they start."""
        return mixed((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def without(self, starts: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of spans that leave out their value at ``at``."""
        p = self.prefix
        return mixed((p[at] - p[starts]) * self.inverse[starts] + (p[ends] - p[at + 1]) * self.inverse[starts + 1])
