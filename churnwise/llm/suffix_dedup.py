"""Substring de-duplication on suffix ranks, by prefix doubling.

Two suffixes of the corpus that agree on ``length`` bytes mark a repeated string. Ranks
are fingerprints of a suffix's first bytes. Sorting and comparing every suffix would move
many times the corpus, so the first round ranks sampled suffixes by half the length: a
suffix is sampled where the text itself has a local minimum, so equal strings sample equal
places. Suffixes with a unique rank are done. The second round doubles the length: pairs of
half-length ranks at offset ``length / 2`` are sorted and ranked again, at every byte where
the first round left the answer open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from churnwise.llm.columnar import (
    RollingHash, as_bytes, batches_of, bucket_bits, covered, mixed, pack, pack_sorted, rows_of, runs, slices, stored,
    texts, unpack_sorted,
)
from churnwise.llm.repeats import by_document, by_slot, joined, repeated_positions

GRAM = 8
#: Random 64-bit values of the 256 bytes.
BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
#: Sampled suffixes gathered in a task before they are sent.
BLOCK = 1_000_000

SENT = "bucket int, known boolean, half binary, full binary, docs binary, lows binary, highs binary"
FOUND = pa.schema([("slot", pa.int32()), ("open", pa.bool_()), ("docs", pa.binary()), ("lows", pa.binary()), ("highs", pa.binary())])
SPANS = pa.schema([("doc_id", pa.int64()), ("spans", pa.binary()), ("open", pa.binary())])
KEPT = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def sampled(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, low, high) of the sampled suffixes of a text.

    Every string of ``length`` bytes belongs to one sampled suffix in its first half: the
    least of the hashed grams there. ``low`` to ``high`` are the starts of its strings.
    """
    last = len(text) - length + 1
    if last <= 0:
        return (np.empty(0, np.int64),) * 3
    size = length // 2
    grams = np.ndarray(len(text) - GRAM + 1, "<u8", text, strides=(1,))
    # The hash above, the place below: the least value is the leftmost minimum.
    least = (mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least[:last] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return place[low], low, np.concatenate([low[1:] - 1, [last - 1]])


def _ranked(half: np.ndarray, full: np.ndarray, docs: np.ndarray, lows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers: one suffix for each context, those whose whole context repeats, and those left open.

    ``half`` ranks the sampled suffix, ``full`` the context that holds all its strings.
    Equal contexts repeat every string. A half shared by different contexts stays open; one
    suffix of each context is enough to compare.
    """
    if not len(half):
        return (np.empty(0, np.int64),) * 3
    order = np.lexsort((lows, docs, full, half))
    new_half = np.concatenate([[True], half[order][1:] != half[order][:-1]])
    new_full = new_half | np.concatenate([[True], full[order][1:] != full[order][:-1]])
    group = np.cumsum(new_full) - 1
    heads = order[new_full]
    moved = (docs[order] != docs[heads[group]]) | (lows[order] != lows[heads[group]])
    repeated = (np.bincount(group, moved) > 0)[group]
    halves = (np.cumsum(new_half) - 1)[new_full]
    return heads, order[repeated], heads[np.bincount(halves)[halves] > 1]


def _rank_sampled(length: int, bits: int):
    def send(blocks: list[tuple]) -> Iterator[pa.RecordBatch]:
        docs = np.concatenate([np.full(len(b[1]), b[0], np.int64) for b in blocks])
        half, full, lows, highs = (np.concatenate([b[i] for b in blocks]) for i in range(1, 5))
        heads, repeated, _ = _ranked(half, full, docs, lows)
        to = docs[repeated] % (1 << bits)
        order = np.argsort(to, kind="stable")
        for known, rows, buckets in ((False, heads, half[heads] >> np.uint64(64 - bits)), (True, repeated[order], to[order])):
            for bucket, s, e in slices(buckets):
                part = rows[s:e]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket], pa.int32()), "known": [known],
                    "half": [b"" if known else pack_sorted(half[part])], "full": [b"" if known else pack(full[part])],
                    "docs": [pack(docs[part])], "lows": [pack(lows[part])], "highs": [pack(highs[part])],
                })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = [], 0
        for doc_id, text in rows_of(batches):
            place, low, high = sampled(text, length)
            if len(place):
                ranks = RollingHash(BYTES[np.frombuffer(text, np.uint8)])
                context = ranks.spans(low, high + length) + mixed((place - low).astype(np.uint64)) * np.uint64(3)
                blocks.append((doc_id, ranks.spans(place, place + length - length // 2), context, low.astype(np.int32), high.astype(np.int32)))
                size += len(place)
            if size >= BLOCK:
                yield from send(blocks)
                blocks, size = [], 0
        if blocks:
            yield from send(blocks)

    return run


def _match_sampled(bits: int):
    def match(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        new, old = [r for r in rows if not r["known"]], [r for r in rows if r["known"]]
        half = np.concatenate([np.empty(0, np.uint64), *(unpack_sorted(r["half"]) for r in new)])
        docs, lows, highs = joined(new, "docs", np.int64), joined(new, "lows", np.int32), joined(new, "highs", np.int32)
        _, repeated, unsure = _ranked(half, joined(new, "full", np.uint64), docs, lows)
        also = lambda column, name: np.concatenate([column[repeated], joined(old, name, column.dtype)])
        sure = by_slot(also(docs, "docs"), bits, lows=also(lows, "lows"), highs=also(highs, "highs"))
        rest = by_slot(docs[unsure], bits, lows=lows[unsure], highs=highs[unsure])
        return pa.Table.from_pylist([{**r, "open": False} for r in sure] + [{**r, "open": True} for r in rest], FOUND)

    return match


def _deliver(group: pa.Table) -> pa.Table:
    """One row a document: the (low, high) pairs of starts that repeat, and of those left open."""
    out: dict[int, dict] = {}
    for name, open_ in (("spans", False), ("open", True)):
        rows = [r for r in group.to_pylist() if r["open"] == open_]
        pairs = np.stack([joined(rows, "lows", np.int32), joined(rows, "highs", np.int32)], 1)
        for doc_id, spans in by_document(joined(rows, "docs", np.int64), pairs):
            out.setdefault(doc_id, {"doc_id": doc_id})[name] = spans
    return pa.Table.from_pylist(list(out.values()), SPANS)


def _pairs(length: int):
    """Every string left open, ranked by the pair of its halves' ranks."""
    half = length // 2

    def positions(row: tuple) -> tuple[np.ndarray, np.ndarray]:
        spans = np.frombuffer(row[2], np.int32).reshape(-1, 2)
        at = np.flatnonzero(covered(len(row[1]), spans[:, 0], spans[:, 1] + 1)).astype(np.int32)
        ranks = RollingHash(BYTES[np.frombuffer(row[1], np.uint8)])
        return at, mixed(ranks.spans(at, at + half) * np.uint64(3) + ranks.spans(at + half, at + length))

    return positions


def _kept(length: int):
    def kept(doc_id: int, text: bytes, spans: bytes | None, starts: bytes | None) -> tuple:
        spans = np.frombuffer(spans or b"", np.int32).reshape(-1, 2)
        starts = np.frombuffer(starts or b"", np.int32)
        if not len(spans) and not len(starts):
            return doc_id, text, len(text), 0, 0
        gone = covered(len(text), np.concatenate([spans[:, 0], starts]), np.concatenate([spans[:, 1], starts]) + np.int32(length))
        return doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), len(runs(gone))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((kept(*row) for row in rows_of(batches)), KEPT)

    return run


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes. Strings may overlap, never cross documents and are judged on the
    input, so no copy of a passage stays. ``length`` must be 32 or more.

    Returns per row: ``doc_id``, ``kept`` (the remaining bytes; a cut can split a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). Texts
    shorter than ``length`` stay whole. Strings count as equal when their 64-bit hashes are.
    """
    if length < 32:
        raise ValueError("length must be 32 or more")
    docs = texts(docs)
    # About four sampled suffixes in every `length` bytes.
    bits = bucket_bits(docs, 4 / length, 500_000)
    sampled_ = as_bytes(docs).mapInArrow(_rank_sampled(length, bits), SENT).groupBy("bucket").applyInArrow(_match_sampled(bits), from_arrow_schema(FOUND))
    found = stored(sampled_.groupBy("slot").applyInArrow(_deliver, from_arrow_schema(SPANS)), "suffix-ranks")
    # Both joins below read this one shuffle of the texts.
    placed = as_bytes(docs).repartition("doc_id")
    unsure = placed.join(found.where("open IS NOT NULL").select("doc_id", "open").hint("shuffle_hash"), "doc_id").select("doc_id", "text", "open")
    starts = repeated_positions(unsure, _pairs(length), bits, later_only=False).hint("shuffle_hash")
    joined = placed.join(found.select("doc_id", "spans").hint("shuffle_hash"), "doc_id", "left").join(starts, "doc_id", "left")
    return joined.select("doc_id", "text", "spans", "starts").mapInArrow(_kept(length), from_arrow_schema(KEPT))
