"""Approximate nearest neighbours by cross-polytope hashing.

A table turns unit vectors by a pseudo-random rotation (three rounds of random signs and a
fast Hadamard transform) and files each under its nearest signed axis. A query opens its
nearest axes in every table; the vectors found there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one bucket that travel and are compared together.
BLOCK = 4_096
#: Queries of one bucket that are compared together.
QUERIES = 512
#: Answers of a task that are gathered before only the best of each query go on.
ANSWERS = 100_000

FILED = "dims int, slot int, ids binary, vectors binary"
ASKED = "dims int, slot int, query_id long, vector binary"
FOUND = "query_id long, vec_id long, score double"


def usable(vector: str) -> Column:
    """Vectors that have a direction: not null, not zero, every component finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    v = F.col(vector)
    return v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, filled up with zeros to a power of two dimensions."""
    n, dims = vectors.shape
    out = np.zeros((n, 1 << max(1, (dims - 1).bit_length())))
    # Scaled by the largest component first, so that no square under- or overflows.
    out[:, :dims] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    out /= np.linalg.norm(out, axis=1, keepdims=True)
    return out


def rotated(units: np.ndarray, dims: int, table: int) -> np.ndarray:
    """Projections of ``directions`` on the signed axes of a table (two per dimension)."""
    n, size = units.shape
    signs = np.random.default_rng([table, dims]).choice([-1.0, 1.0], (3, size))
    # One row for each axis, so that every step adds and subtracts whole rows in place.
    out = units.T.copy()
    for sign in signs:
        out *= sign[:, None]
        width = 1
        while width < size:
            pairs = out.reshape(-1, 2, width, n)
            first, second = pairs[:, 0], pairs[:, 1]
            total = first + second
            np.subtract(first, second, out=second)
            first[:] = total
            width *= 2
    return np.concatenate([out.T, -out.T], 1)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dimensions, ids, vectors) of a batch; vectors of different length are never compared."""
    ids, lists = batch.column(0).to_numpy(), batch.column(1)
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    for dims in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == dims)
        yield dims, ids[rows], values[(ends[rows] - dims)[:, None] + np.arange(dims)]


def _file(tables: int, with_vectors: bool = True):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, vectors in _by_length(batch):
                units = directions(vectors)
                for table in range(tables):
                    axes = rotated(units, dims, table).argmax(axis=1)
                    order = np.lexsort((ids, axes))
                    cuts = np.flatnonzero(np.diff(axes[order])) + 1
                    rows = [part[i : i + BLOCK] for part in np.split(order, cuts) for i in range(0, len(part), BLOCK)]
                    width = 4 * (1 << max(1, (dims - 1).bit_length()))
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([dims] * len(rows), pa.int32()), "slot": pa.array([table * width + int(axes[r[0]]) for r in rows], pa.int32()),
                        "ids": [ids[r].tobytes() for r in rows], "vectors": pa.array([vectors[r].tobytes() if with_vectors else None for r in rows], pa.binary()),
                    })

    return run


def _ask(tables: int, probes: int, least: int, counts: dict[tuple[int, int], int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, vectors in _by_length(batch):
                units = directions(vectors)
                for table in range(tables):
                    near = np.argsort(-rotated(units, dims, table), axis=1, kind="stable")
                    width = 4 * (1 << max(1, (dims - 1).bit_length()))
                    held = np.array([counts.get((dims, table * width + axis), 0) for axis in range(near.shape[1])])
                    seen = np.cumsum(held[near], axis=1) - held[near]
                    row, col = np.nonzero(((np.arange(near.shape[1]) < probes) | (seen < least)) & (held[near] > 0))
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([dims] * len(row), pa.int32()), "slot": pa.array(table * width + near[row, col], pa.int32()),
                        "query_id": pa.array(ids[row], pa.int64()), "vector": [vectors[r].tobytes() for r in row],
                    })

    return run


def best_of(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> pa.RecordBatch:
    """The ``k`` best answers of each query; a pair met several times counts once, by its least score."""
    query, vec, score = (np.concatenate(c) for c in zip(*found))
    pairs = np.lexsort((score, vec, query))
    first = np.ones(len(pairs), bool)
    first[1:] = (np.diff(query[pairs]) != 0) | (np.diff(vec[pairs]) != 0)
    pairs = pairs[first]
    order = pairs[np.lexsort((vec[pairs], score[pairs], query[pairs]))]
    query, vec, score = query[order], vec[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.RecordBatch.from_pydict({"query_id": query[best], "vec_id": vec[best], "score": score[best]})


def _compare(kind: np.dtype, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.array(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], kind).reshape(len(ids), -1).astype(np.float64)
                queries = np.frombuffer(b"".join(row["asked"]), kind).reshape(len(asked), -1).astype(np.float64)
                step = max(1, 4_000_000 // vectors.size)
                score = np.concatenate([np.sqrt(np.square(queries[i : i + step, None] - vectors).sum(axis=2)) for i in range(0, len(asked), step)])
                score[asked[:, None] == ids] = np.inf
                # Ids ascend inside a block, so a stable order breaks ties by the smaller id.
                best = np.argsort(score, axis=1, kind="stable")[:, :k]
                at, col = np.nonzero(np.isfinite(np.take_along_axis(score, best, 1)))
                best = best[at, col]
                found.append((asked[at], ids[best], score[at, best]))
                held += len(at)
                if held >= ANSWERS:
                    yield best_of(found, k)
                    found, held = [], 0
        if found:
            yield best_of(found, k)

    return run


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, tables: int = 12, probes: int = 8, least: int = 64) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of the ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding`` (an array of floats or doubles). A query opens
    its ``probes`` nearest axes in each of ``tables`` tables, and further ones until it has
    met ``least`` vectors there, so small collections are searched whole. Distances are
    exact, on the original vectors in double precision; ties go to the smaller ``vec_id``.
    A vector is no neighbour of the query with its own id. Unusable vectors (see
    ``usable``) take no part; copied rows count once.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors, queries = (d.where("vec_id IS NOT NULL").where(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for d in (vectors, queries))
    kind = np.dtype(np.float32 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64)
    filed = vectors.mapInArrow(_file(tables), FILED)
    # One count for each axis of each table: their number depends on the dimensions only.
    counts = {(r.dims, r.slot): r.n for r in vectors.mapInArrow(_file(tables, with_vectors=False), FILED).groupBy("dims", "slot").agg((F.sum(F.length("ids")) / 8).cast("long").alias("n")).collect()}
    asked = queries.mapInArrow(_ask(tables, probes, least, counts), ASKED)
    parts = F.ceil(F.count("*").over(Window.partitionBy("dims", "slot")) / QUERIES)
    grouped = (
        asked.withColumn("part", F.pmod(F.xxhash64("query_id"), parts)).groupBy("dims", "slot", "part")
        .agg(F.collect_list("query_id").alias("query_ids"), F.collect_list("vector").alias("asked"))
    )
    met = filed.join(grouped, ["dims", "slot"]).select("ids", "vectors", "query_ids", "asked").mapInArrow(_compare(kind, k), FOUND)
    # A pair met in several tables has one score.
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
