"""Finding hashes that occur more than once among billions of positions.

Tasks gather (hash, document, position) triples, merge the repeats they see themselves and
send one packed row per bucket of hashes. A hash therefore reaches its bucket at most once
from each task, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from churnwise.llm.columnar import mixed, pack, pack_sorted, rows_of, slices, unpack, unpack_sorted

#: Positions gathered in a task before they are sent; bounds its memory.
BLOCK = 2_000_000

SENT = "bucket int, known boolean, hashes binary, docs binary, starts binary"
FOUND = pa.schema([("slot", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary())])


def first_and_repeated(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, later_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in hash order: the earliest position of each hash, and the repeated positions.

    A place met twice (a copied row) is one place. Without ``later_only`` the earliest
    position counts as repeated too when its hash has others.
    """
    order = np.argsort(hashes, kind="stable")
    h = hashes[order]
    same = h[1:] == h[:-1]
    shared = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same])) if len(h) else np.empty(0, int)
    if len(shared):
        part = order[shared]
        order[shared] = part[np.lexsort((starts[part], docs[part], hashes[part]))]
    first = np.concatenate([[True], ~same])[: len(h)]
    group = np.cumsum(first) - 1
    head = order[np.flatnonzero(first)[group]]
    moved = (docs[order] != docs[head]) | (starts[order] != starts[head])
    repeated = moved if later_only else (np.bincount(group, moved) > 0)[group]
    return order[first], order[repeated]


def by_slot(docs: np.ndarray, bits: int, **columns: np.ndarray) -> Iterator[dict]:
    """Packed rows of what was found, one for each slot that a document's hash names."""
    slots = mixed(docs.view(np.uint64)) >> np.uint64(64 - bits)
    order = np.argsort(slots, kind="stable")
    for slot, s, e in slices(slots[order]):
        part = order[s:e]
        yield {"slot": slot, "docs": pack(docs[part]), **{name: pack(c[part]) for name, c in columns.items()}}


def by_document(docs: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(doc_id, bytes of each column) for every document."""
    order = np.argsort(docs, kind="stable")
    columns = [c[order] for c in columns]
    for doc_id, s, e in slices(docs[order]):
        yield (doc_id, *(c[s:e].tobytes() for c in columns))


def joined(rows: list[dict], name: str, kind) -> np.ndarray:
    """A packed column of all rows as one array."""
    return np.concatenate([np.empty(0, kind), *(unpack(r[name], kind) for r in rows)])


def repeated_positions(docs: DataFrame, positions: Callable[[tuple], tuple[np.ndarray, np.ndarray]], bits: int, later_only: bool) -> DataFrame:
    """(doc_id, starts): positions whose hash occurs elsewhere, or earlier if ``later_only``; one row a document.

    ``positions`` maps a row (``doc_id`` first) to its positions (int32) and their hashes.
    """

    def send(blocks: list[tuple]) -> Iterator[pa.RecordBatch]:
        docs = np.concatenate([np.full(len(h), d, np.int64) for d, _, h in blocks])
        starts = np.concatenate([s for _, s, _ in blocks])
        hashes = np.concatenate([h for _, _, h in blocks])
        first, repeated = first_and_repeated(hashes, docs, starts, later_only)
        # What is known to be repeated needs no comparison; it travels with the rest, dealt by document.
        to = docs[repeated] % (1 << bits)
        order = np.argsort(to, kind="stable")
        for known, rows, buckets in ((False, first, hashes[first] >> np.uint64(64 - bits)), (True, repeated[order], to[order])):
            for bucket, s, e in slices(buckets):
                part = rows[s:e]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket], pa.int32()), "known": [known],
                    "hashes": [b"" if known else pack_sorted(hashes[part])],
                    "docs": [pack(docs[part])], "starts": [pack(starts[part])],
                })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = [], 0
        for row in rows_of(batches):
            starts, hashes = positions(row)
            if len(starts):
                blocks.append((row[0], starts, hashes))
                size += len(starts)
            if size >= BLOCK:
                yield from send(blocks)
                blocks, size = [], 0
        if blocks:
            yield from send(blocks)

    def match(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        new, old = [r for r in rows if not r["known"]], [r for r in rows if r["known"]]
        docs, starts = joined(new, "docs", np.int64), joined(new, "starts", np.int32)
        hashes = np.concatenate([np.empty(0, np.uint64), *(unpack_sorted(r["hashes"]) for r in new)])
        repeated = first_and_repeated(hashes, docs, starts, later_only)[1]
        docs = np.concatenate([docs[repeated], joined(old, "docs", np.int64)])
        starts = np.concatenate([starts[repeated], joined(old, "starts", np.int32)])
        return pa.Table.from_pylist(list(by_slot(docs, bits, starts=starts)), FOUND)

    def deliver(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        found = list(by_document(joined(rows, "docs", np.int64), joined(rows, "starts", np.int32)))
        return pa.table({"doc_id": pa.array([d for d, _ in found], pa.int64()), "starts": pa.array([s for _, s in found], pa.binary())})

    found = docs.mapInArrow(run, SENT).groupBy("bucket").applyInArrow(match, from_arrow_schema(FOUND))
    return found.groupBy("slot").applyInArrow(deliver, "doc_id long, starts binary")
