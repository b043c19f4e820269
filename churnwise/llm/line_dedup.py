"""Line de-duplication that also finds lines with edited words; longer lines may have more of them.

Lines that may differ in one word emit their deletion neighbourhood: a hashed key for the
line itself and for the line without each of its words. Two lines one edit apart share a
key, so a grouping by key finds the earliest neighbour without comparing pairs. Lines whose
halves are all unique cannot have a neighbour and emit nothing.

Longer lines would have too many such variants. ``k`` edits cannot touch all of ``k + 1``
runs of words that lie apart, so these lines emit their rarest runs and meet where they
share one: first with the earliest line that has it, then, if that is no neighbour, with
all others whose sets of words are alike enough. The edit distance is always verified on
the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from churnwise.llm.columnar import RollingHash, as_bytes, batches_of, bucket_bits, mixed, pack, pack_sorted, rows_of, runs, slices, stored, texts, unpack, unpack_sorted
from churnwise.llm.repeats import first_and_repeated, joined

#: Lines by the hash of all their words, with the keys of their parts one after the other.
LINES = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *((name, pa.binary()) for name in ("hashes", "docs", "lines", "sizes", "counts", "parts"))])
#: Parts of lines by their key. In both, rows with ``known`` list lines that repeat an earlier one exactly.
PARTS = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *((name, pa.binary()) for name in ("hashes", "docs", "lines", "sizes"))])
PLACE = pa.struct([("doc_id", pa.int64()), ("line", pa.int32())])
SHARED = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("size", pa.int32()), ("key", pa.int64()), ("first", PLACE)])
VARIANTS = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("longer", pa.bool_()), ("key", pa.int64())])
#: Bytes of text whose lines are hashed together.
GATHERED = 400_000
#: For each byte, whether it separates words, and the value that stands for it in hashes.
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Keys gathered in a task before they are sent; bounds its memory.
BLOCK = 1_000_000
#: Most words in a run that longer lines meet by.
RUN = 3
#: Documents in which common runs are looked for, and how many are remembered.
SAMPLE, COMMON = 4_096, 200_000
#: Bits that tell which words a line holds.
MARKS = 256
WORDS = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("size", pa.int32()), ("words", pa.binary()), ("marks", pa.list_(pa.int64()))])


class Words:
    """The words of a text: their hashes and lengths in bytes, and where each line's words start and end."""

    def __init__(self, text: bytes):
        letters = np.frombuffer(text, np.uint8)
        starts, ends = runs(~SPACE[letters]).T
        self.hashes, self.letters = RollingHash(VALUES[letters]).spans(starts, ends), ends - starts
        cuts = np.searchsorted(starts, np.flatnonzero(letters == ord("\n")))
        self.starts, self.ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(starts)]])


def _salted(hashes: np.ndarray, *salts: int) -> np.ndarray:
    """Hashes that agree only if the salts (a kind of key, a length, a place) agree too."""
    for salt in salts:
        hashes = mixed(hashes + np.asarray(salt, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return hashes.view(np.int64)


def half_keys(rolling: RollingHash, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Four keys for each line; two lines one edit apart share at least one.

    If the longer of them has ``n`` words, the edit leaves its first ``n // 2`` words or its
    other words untouched; the shorter line knows ``n`` up to one.
    """
    keys = []
    for n in (ends - starts, ends - starts + 1):
        half = n // 2
        keys += [_salted(rolling.spans(starts, starts + half), n, 0), _salted(rolling.spans(ends - (n - half), ends), n, 1)]
    return np.stack(keys, 1)


def run_keys(rolling: RollingHash, at: np.ndarray, per_edit: int) -> np.ndarray:
    return _salted(rolling.spans(at, at + run_length(per_edit)), 4)


def run_length(per_edit: int) -> int:
    return min(RUN, 2 * per_edit // 3)


def rare_runs(rolling: RollingHash, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_edit: int, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(line, key): runs of words such that lines within the edits of the shorter one share a key.

    All lines take their runs in one order, until those taken hold one more than the line's
    edits that do not overlap. One of these is unharmed in the other line, which takes it
    too or has taken another shared one before. Any order will do. Here runs that are not
    ``common`` (ascending keys and their levels) come first, and among equals those with many
    letters: they are rare, so few lines meet by chance.
    """
    run = run_length(per_edit)
    counts = ends - starts - run + 1
    line, first = np.repeat(np.arange(len(starts)), counts), np.cumsum(counts) - counts
    place = np.arange(len(line)) - first[line]
    at = starts[line] + place
    keys = run_keys(rolling, at, per_edit)
    known = np.minimum(np.searchsorted(common[0], keys), max(0, len(common[0]) - 1))
    level = np.where(common[0][known] == keys, common[1][known], 0).astype(np.uint64) if len(common[0]) else np.zeros(len(keys), np.uint64)
    size = np.concatenate([[0], np.cumsum(letters)])
    few = np.uint64(255) - np.minimum(size[at + run] - size[at], 255).astype(np.uint64)
    rank = (level << np.uint64(58)) | (few << np.uint64(50)) | (keys.view(np.uint64) >> np.uint64(14))
    order = np.argsort(rank, kind="stable")
    order = order[np.argsort(line[order].astype(np.min_scalar_type(len(starts))), kind="stable")]
    places, taken = place[order].tolist(), []
    for begin, count, edits in zip(first.tolist(), counts.tolist(), ((ends - starts) // per_edit).tolist()):
        touched, apart, i = bytearray(count + 2 * run), 0, begin
        while apart <= edits and i < begin + count:
            if not touched[places[i] + run]:
                apart += 1
                touched[places[i] + 1:places[i] + 2 * run] = b"\1" * (2 * run - 1)
            i += 1
        taken.append(i - begin)
    used = order[np.arange(len(line)) - first[line] < np.array(taken, np.int64)[line]]
    line, keys = line[used], keys[used]
    # A run that a line has twice stands beside itself here.
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (keys[1:] != keys[:-1])
    return line[new], keys[new]


def variant_keys(rolling: RollingHash, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, longer, key): the deletion neighbourhood of each line.

    Lines that differ in one word share the key of what is left without it, with its place.
    A line and one with a word more share the words of the first; ``longer`` tells them apart.
    """
    n = ends - starts
    line = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(line)) - (np.cumsum(n) - n)[line]
    left = rolling.without(starts[line], starts[line] + place, ends[line])
    keys = [_salted(left, n[line], place, 2), _salted(left, n[line] - 1, 3), _salted(rolling.spans(starts, ends), n, 3)]
    return np.concatenate([line, line, np.arange(len(n))]), np.repeat([False, True, False], [len(line), len(line), len(n)]), np.concatenate(keys)


def within_edits(a: list[bytes], b: list[bytes], most: int) -> bool:
    """Whether ``most`` inserted, deleted or replaced words at most turn one line into the other."""
    # An edit brings or takes away one word, so many new ones settle it at once.
    if len(set(a).difference(b)) > most or len(set(b).difference(a)) > most:
        return False
    goal = len(b) - len(a)
    # For each shift between the lines, how far into `a` the edits so far can match.
    reach = {0: 0} if abs(goal) <= most else {}
    for edits in range(most + 1):
        for shift, i in reach.items():
            while i < len(a) and i + shift < len(b) and a[i] == b[i + shift]:
                i += 1
            reach[shift] = i
        if reach.get(goal) == len(a):
            return True
        wider: dict[int, int] = {}
        for shift, i in reach.items():
            for to, j in ((shift, i + 1), (shift - 1, i + 1), (shift + 1, i)):
                if j <= len(a) and j + to <= len(b) and abs(goal - to) < most - edits:
                    wider[to] = max(j, wider.get(to, 0))
        reach = wider
    return False


def common_runs(docs: DataFrame, per_edit: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, levels) of runs that several of some sampled documents' lines hold, ascending by key.

    The level grows with the logarithm of the number of lines. The sample only decides the
    order in which runs are taken, never which lines are compared with each other.
    """
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, text in rows_of(batches):
            words = Words(text)
            rolling, long = RollingHash(words.hashes), words.ends - words.starts >= 2 * per_edit
            last = words.ends[long] - run_length(per_edit)
            found = [np.unique(run_keys(rolling, np.arange(s, e + 1), per_edit)) for s, e in zip(words.starts[long], last)]
            if found:
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(found)})

    found = docs.join(F.broadcast(ids.distinct()), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(run, "key long")
    held = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").orderBy(F.desc("n"), "key").limit(COMMON).orderBy("key").toArrow()
    return held.column("key").to_numpy(), np.minimum(63, 4 * np.log2(held.column("n").to_numpy())).astype(np.uint8)


def _line_keys(batches: Iterator[pa.RecordBatch], least: int, per_edit: int, common: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """(docs, lines, sizes, hashes, counts, parts) of all lines with words, computed for many documents at once.

    ``counts`` tells how many of the keys in ``parts`` belong to each line.
    """

    def keyed(ids: list[int], held: list[bytes]) -> tuple[np.ndarray, ...]:
        words, counts = Words(b"\n".join(held)), np.array([text.count(b"\n") + 1 for text in held])
        filled = np.flatnonzero(words.ends > words.starts)
        docs = np.repeat(np.array(ids, np.int64), counts)[filled]
        numbers = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))[filled]
        starts, ends = words.starts[filled], words.ends[filled]
        rolling, sizes = RollingHash(words.hashes), ends - starts
        # A line of 2 * per_edit words may have a neighbour of either kind.
        short, long = np.flatnonzero((sizes >= least) & (sizes <= 2 * per_edit)), np.flatnonzero(sizes >= max(least, 2 * per_edit))
        line, runs = rare_runs(rolling, words.letters, starts[long], ends[long], per_edit, common)
        owners = np.concatenate([np.repeat(short, 4), long[line]])
        # The last bit tells runs (1) from halves (0).
        parts = np.concatenate([half_keys(rolling, starts[short], ends[short]).reshape(-1) & ~1, runs | 1])[np.argsort(owners, kind="stable")]
        hashes = _salted(rolling.spans(starts, ends), sizes).view(np.uint64)
        return docs, numbers.astype(np.int32), sizes.astype(np.int32), hashes, np.bincount(owners, minlength=len(sizes)).astype(np.int32), parts.view(np.uint64)

    ids, held, size = [], [], 0
    for doc_id, text in rows_of(batches):
        ids.append(doc_id)
        held.append(text)
        size += len(text)
        if size >= GATHERED:
            yield keyed(ids, held)
            ids, held, size = [], [], 0
    if ids:
        yield keyed(ids, held)


def _parts_of(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where the keys of the given lines stand among those of all lines."""
    ends, own = np.cumsum(counts), counts[rows]
    return np.repeat(ends[rows] - np.cumsum(own), own) + np.arange(own.sum())


def _known(docs: np.ndarray, lines: np.ndarray, bits: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Exact repeats, dealt by document."""
    to = docs % (1 << bits)
    order = np.argsort(to, kind="stable")
    for bucket, s, e in slices(to[order]):
        own = {"bucket": bucket, "known": True, "docs": pack(docs[order[s:e]]), "lines": pack(lines[order[s:e]])}
        yield pa.RecordBatch.from_pylist([own], schema)


def _send_lines(least: int, per_edit: int, common: tuple[np.ndarray, np.ndarray], bits: int):
    """One packed row for each bucket of lines; of equal lines that a task sees, the first goes with its parts."""

    def send(blocks: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        docs, lines, sizes, hashes, counts, parts = map(np.concatenate, zip(*blocks))
        first, repeated = first_and_repeated(hashes, docs, lines, later_only=True)
        yield from _known(docs[repeated], lines[repeated], bits, LINES)
        for bucket, s, e in slices(hashes[first] >> np.uint64(64 - bits)):
            rows = first[s:e]
            own = {"bucket": bucket, "known": False, "hashes": pack_sorted(hashes[rows]), "parts": parts[_parts_of(rows, counts)].tobytes()}
            own |= {name: pack(c[rows]) for name, c in (("docs", docs), ("lines", lines), ("sizes", sizes), ("counts", counts))}
            yield pa.RecordBatch.from_pylist([own], LINES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = [], 0
        for block in _line_keys(batches, least, per_edit, common):
            blocks.append(block)
            size += len(block[0]) + len(block[-1])
            if size >= BLOCK:
                yield from send(blocks)
                blocks, size = [], 0
        if blocks:
            yield from send(blocks)

    return run


def _send_parts(bits: int):
    """Of equal lines in a bucket, the earliest sends its parts on and the others are known as repeats."""

    def run(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        new, old = [r for r in rows if not r["known"]], [r for r in rows if r["known"]]
        hashes = np.concatenate([np.empty(0, np.uint64), *(unpack_sorted(r["hashes"]) for r in new)])
        docs, lines, sizes, counts = joined(new, "docs", np.int64), *(joined(new, name, np.int32) for name in ("lines", "sizes", "counts"))
        parts = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(r["parts"], np.uint64) for r in new)])
        first, repeated = first_and_repeated(hashes, docs, lines, later_only=True)
        out = list(_known(np.concatenate([docs[repeated], joined(old, "docs", np.int64)]), np.concatenate([lines[repeated], joined(old, "lines", np.int32)]), bits, PARTS))
        keys, owners = parts[_parts_of(first, counts)], np.repeat(first, counts[first])
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        for bucket, s, e in slices(keys >> np.uint64(64 - bits)):
            own = {"bucket": bucket, "known": False, "hashes": pack_sorted(keys[s:e])}
            own |= {name: pack(c[owners[s:e]]) for name, c in (("docs", docs), ("lines", lines), ("sizes", sizes))}
            out.append(pa.RecordBatch.from_pylist([own], PARTS))
        return pa.Table.from_batches(out, PARTS)

    return run


def _meet(group: pa.Table) -> pa.Table:
    """The parts that several lines have, each with the earliest of these lines."""
    rows = group.to_pylist()
    keys = np.concatenate([unpack_sorted(r["hashes"]) for r in rows])
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    docs, lines, sizes = joined(rows, "docs", np.int64)[shared], joined(rows, "lines", np.int32)[shared], joined(rows, "sizes", np.int32)[shared]
    keys = keys[shared]
    order = np.lexsort((lines, docs, keys))
    docs, lines, sizes, keys = docs[order], lines[order], sizes[order], keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    first = np.repeat(starts, np.diff(starts, append=len(keys)))
    place = pa.StructArray.from_arrays([pa.array(docs[first]), pa.array(lines[first])], fields=list(PLACE))
    return pa.Table.from_arrays([pa.array(docs), pa.array(lines), pa.array(sizes), pa.array(keys.view(np.int64)), place], schema=SHARED)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, lines in rows_of(batches):
        yield pa.RecordBatch.from_pydict({"doc_id": unpack(docs, np.int64), "line": unpack(lines, np.int32)})


def word_marks(words: Words) -> np.ndarray:
    """For each line, bits that each word flips, so that inserting or deleting one changes a single bit."""
    n = len(words.starts)
    line = np.repeat(np.arange(n), words.ends - words.starts)
    odd = np.bincount(line * MARKS + (words.hashes % np.uint64(MARKS)).astype(np.int64), minlength=n * MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n, -1)


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each document, marked for many documents at once."""

    def marked(docs: list[int], numbers: list[int], lines: list[bytes]) -> pa.RecordBatch:
        words = Words(b"\n".join(lines))
        marks = word_marks(words)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1, dtype=np.int32) * marks.shape[1]), pa.array(marks.reshape(-1)))
        sizes = (words.ends - words.starts).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), pa.array(sizes), pa.array(lines, pa.binary()), lists], schema=WORDS)

    docs, numbers, held, size = [], [], [], 0
    for doc_id, text, wanted in rows_of(batches):
        lines = text.split(b"\n")
        # Rows that share an id may have fewer lines.
        for i in wanted:
            if i < len(lines):
                docs.append(doc_id)
                numbers.append(i)
                held.append(lines[i])
                size += len(lines[i])
        if size >= GATHERED:
            yield marked(docs, numbers, held)
            docs, numbers, held, size = [], [], [], 0
    if docs:
        yield marked(docs, numbers, held)


def _near_lines(docs: DataFrame, parts: DataFrame, per_edit: int) -> DataFrame:
    """(doc_id, line): distinct lines with an earlier line that the edits allowed turn into them."""
    place = F.struct("doc_id", "line")
    shared = stored(parts.where("NOT known").groupBy("bucket").applyInArrow(_meet, from_arrow_schema(SHARED)), "shared-parts")
    open_ = shared.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    placed = as_bytes(docs).repartition("doc_id").join(open_.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "wanted")
    words = stored(placed.mapInArrow(_wanted_lines, from_arrow_schema(WORDS)), "line-words")

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                words = Words(b"\n".join(part.column("words").to_pylist()))
                line, longer, keys = variant_keys(RollingHash(words.hashes), words.starts, words.ends)
                own = part.select(["doc_id", "line"]).take(pa.array(line))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(longer), pa.array(keys)], schema=VARIANTS)

    variants = stored(words.where(F.col("size") <= 2 * per_edit).select("doc_id", "line", "words").mapInArrow(vary, from_arrow_schema(VARIANTS)), "line-variants")
    # The earliest line of each kind: a longer line pairs with shorter ones, lines of one length with each other.
    earliest = variants.groupBy("key").agg(
        F.min(F.when(~F.col("longer"), place)).alias("plain"), F.min(F.when(F.col("longer"), place)).alias("long"), F.count("*").alias("n")
    ).where("n > 1")
    met = variants.join(earliest, "key").select(place.alias("own"), F.explode(F.array(F.col("plain"), F.when(~F.col("longer"), F.col("long")))).alias("other"))
    side = lambda name: words.select(place.alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("size", "words", "marks")))

    def alike(size: str, marks: str, other_size: str, other_marks: str) -> Column:
        # Each edit changes the number of words by one at most, and takes away and brings one word at most.
        apart, edits = F.abs(F.col(size) - F.col(other_size)), F.greatest(F.lit(1), F.floor(F.least(size, other_size) / per_edit))
        changed = sum(F.bit_count(F.col(marks)[i].bitwiseXOR(F.col(other_marks)[i])) for i in range(MARKS // 64))
        return (apart <= edits) & (changed + apart <= 2 * edits)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = ((d, i, a.split(), b.split()) for d, i, a, b in rows_of(batches))
        near = ((d, i) for d, i, a, b in split if within_edits(a, b, max(1, min(len(a), len(b)) // per_edit)))
        return batches_of(near, pa.schema([("doc_id", pa.int64()), ("line", pa.int32())]))

    def verified(pairs: DataFrame, purpose: str) -> DataFrame:
        pairs = stored(pairs.where("other < own").distinct(), f"{purpose}-pairs")
        both = pairs.join(side("own"), "own").join(side("other"), "other").where(alike("own_size", "own_marks", "other_size", "other_marks")).select("own.doc_id", "own.line", "own_words", "other_words")
        return stored(both.mapInArrow(verify, "doc_id long, line int").distinct(), purpose)

    runs = shared.where(F.col("key").bitwiseAND(F.lit(1)) == 1).select("key", place.alias("own"), "first", "size")
    near = verified(met.unionByName(runs.select("own", F.col("first").alias("other"))), "near-first")
    marked = runs.where("first < own").drop("first").join(words.select(place.alias("own"), "marks"), "own")
    left = marked.join(near.select(place.alias("own")), "own", "left_anti")
    others = marked.select("key", F.col("own").alias("other"), F.col("size").alias("other_size"), F.col("marks").alias("other_marks"))
    met = left.join(others, "key").where((F.col("other") < F.col("own")) & alike("size", "marks", "other_size", "other_marks"))
    return near.unionByName(verified(met.select("own", "other"), "near-others"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(text: str, lines) -> str:
        drop = set(lines)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

    return pd.Series([text if lines is None else cut(text, lines) for text, lines in zip(texts, gone)], dtype=object)


def repeated_lines(docs: DataFrame, least: int = 4, per_edit: int = 10) -> DataFrame:
    """(doc_id, removed_lines): lines (from 0) that repeat an earlier line, exactly or up to a few words.

    "Earlier" is by ``doc_id``, then by place. White space between words does not count and
    blank lines never repeat. One word may be inserted, deleted or replaced for every
    ``per_edit`` words (3 or more) of the shorter line, and one in any case where both lines
    have ``least`` words or more. Lines below that must agree in full: with a word changed,
    too little is left to call them the same. Every line is judged on the input, so the
    earliest of a chain of edits stays.
    """
    docs = texts(docs)
    # Running text has a key for about thirty bytes, short lines have more.
    bits = bucket_bits(docs, 0.05)
    lines = as_bytes(docs).mapInArrow(_send_lines(least, per_edit, common_runs(as_bytes(docs), per_edit), bits), from_arrow_schema(LINES))
    parts = stored(lines.groupBy("bucket").applyInArrow(_send_parts(bits), from_arrow_schema(PARTS)), "line-parts")
    exact = parts.where("known").select("docs", "lines").mapInArrow(_repeats, "doc_id long, line int")
    # A line that repeats an edited line exactly is in `exact` already.
    gone = exact.unionByName(_near_lines(docs, parts, per_edit))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))


def remove_repeated_lines(docs: DataFrame, least: int = 4, per_edit: int = 10, listed: str = "removed_lines") -> DataFrame:
    """The input with repeated lines (see ``repeated_lines``) cut from ``text``; other columns stay.

    Adds the column ``listed`` (in place of one of that name) with the numbers of the removed
    lines, null where nothing was removed. A null text becomes empty.
    """
    found = repeated_lines(docs, least, per_edit).withColumnRenamed("removed_lines", listed).hint("shuffle_hash")
    docs = docs.drop(listed)
    rows = docs.join(found, docs["doc_id"] == found["doc_id"], "left").drop(found["doc_id"])
    return rows.withColumn("text", _without(F.coalesce("text", F.lit("")), F.col(listed)))
