"""Runs of words that repeat with a period: boilerplate loops, stuck generators, copied table rows.

Texts are compared with themselves, shifted by every period. Longest common extensions
answer how far a match goes in constant time: only the suffixes at the positions of a
difference cover are sorted; two places compare a few words until both lie on the cover,
and the rest is a range minimum over the common prefixes of sorted neighbours. A run of at
least ``copies`` periods holds a match that is ``copies - 1`` periods long, so it is enough
to ask at every ``copies - 1``-th multiple of each period: about n log n / 3 questions for
a text of n words and four copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from churnwise.llm.columnar import as_bytes, batches_of, covered, rows_of, texts

#: Every difference modulo 21 is one between two members.
COVER, PERIOD = (0, 1, 4, 14, 16), 21

#: Words of short texts that are searched together, and questions that are answered together.
WORDS = 200_000
QUESTIONS = 2_000_000

FOUND = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
])


def _shifts() -> np.ndarray:
    """Words until two places with given residues both lie on the cover."""
    on = np.isin(np.arange(PERIOD), COVER)
    both = [[[on[(i + d) % PERIOD] and on[(j + d) % PERIOD] for d in range(PERIOD)] for j in range(PERIOD)] for i in range(PERIOD)]
    return np.argmax(both, axis=2)


SHIFTS = _shifts()


class Extensions:
    """Longest common extensions to the right between places of a sequence of small integers.

    The last value must occur nowhere else, so that any two suffixes differ.
    """

    def __init__(self, values: np.ndarray):
        self.values = np.concatenate([values, np.zeros(2 * PERIOD, values.dtype)])
        self.place = np.cumsum(np.isin(np.arange(PERIOD), COVER)) - 1
        sampled = (np.arange(0, len(values), PERIOD)[:, None] + COVER).ravel()
        sampled = sampled[sampled < len(values)]
        levels = [self._blocks(sampled)]
        # Ranks of blocks of 21, 42, 84, ... words, until every sampled suffix has its own.
        while levels[-1].max() + 1 < len(sampled):
            rank, step = levels[-1], len(COVER) << (len(levels) - 1)
            after = np.zeros(len(rank), np.int64)
            after[: max(0, len(rank) - step)] = rank[step:] + 1
            levels.append(np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1])
        self.rank = levels[-1]
        self.table = self._minima(self._neighbours(levels, np.argsort(self.rank), sampled))

    def _blocks(self, sampled: np.ndarray) -> np.ndarray:
        """Ranks of the sampled places by the 21 words that start there."""
        bits = max(1, int(self.values.max()).bit_length())
        keys = []
        for start in range(0, PERIOD, 62 // bits):
            key = np.zeros(len(sampled), np.int64)
            for d in range(start, min(PERIOD, start + 62 // bits)):
                key = (key << bits) | self.values[sampled + d]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= np.diff(key[order]) != 0
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        return rank

    def _neighbours(self, levels: list[np.ndarray], order: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """Words that each sampled suffix shares with the next one in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels))):
            inside = np.maximum(a, b) < len(sampled)
            same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
            shared += same * (PERIOD << k)
            a += same * (len(COVER) << k)
            b += same * (len(COVER) << k)
        return shared + self._match(sampled[order[:-1]] + shared, sampled[order[1:]] + shared, np.full(len(a), PERIOD))

    @staticmethod
    def _minima(shared: np.ndarray) -> list[np.ndarray]:
        """Minima over every stretch of 1, 2, 4, ... neighbours."""
        table = [shared.astype(np.int32)]
        while 2 << (len(table) - 1) <= len(shared):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _match(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, compared one by one up to ``most``."""
        out, open_, d = np.zeros(len(a), np.int64), np.arange(len(a)), 0
        while len(open_):
            open_ = open_[most[open_] > d]
            open_ = open_[self.values[a[open_] + d] == self.values[b[open_] + d]]
            d += 1
            out[open_] = d
        return out

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and from ``b`` on; the places of a pair differ."""
        shift = SHIFTS[a % PERIOD, b % PERIOD]
        out = self._match(a, b, shift)
        far = np.flatnonzero(out == shift)
        if len(far):
            at = [self.rank[x // PERIOD * len(COVER) + self.place[x % PERIOD]] for x in (a[far] + shift[far], b[far] + shift[far])]
            low, high = np.minimum(*at), np.maximum(*at)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                rows = level == k
                out[far[rows]] += np.minimum(self.table[k][low[rows]], self.table[k][high[rows] - (1 << k)])
        return out


def questions(sizes: np.ndarray, starts: np.ndarray, copies: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) to compare, for texts of the given sizes that start at the given places."""
    periods = sizes // copies
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (copies - 1) * period
    many = -(-(sizes[text] - period) // step)
    block = np.cumsum(many) // QUESTIONS
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
        n = many[part]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[text[part]], n) + nth * np.repeat(step[part], n), np.repeat(period[part], n)


def find_runs(sequences: list[np.ndarray], copies: int, shortest: int) -> list[np.ndarray]:
    """(start, length, period) of all runs of each sequence, by start and period.

    A sequence holds integers from 0 on.
    """
    sizes = np.array([len(s) for s in sequences], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    # A value of its own ends every sequence, so that no match goes on into the next.
    ends = max((int(s.max()) for s in sequences if len(s)), default=0) + 1 + np.arange(len(sequences))
    values = np.concatenate([x for s, end in zip(sequences, ends) for x in (s, [end])]).astype(np.int64)
    ahead = behind = None
    found = [np.empty((0, 3), np.int64)]
    for at, period in questions(sizes, starts, copies):
        same = values[at] == values[at + period]
        at, period = at[same], period[same]
        if not len(at):
            continue
        if ahead is None:
            # Backwards, the value that ends a sequence comes before it; the first one needs its own.
            ahead, behind = Extensions(values), Extensions(np.concatenate([values[::-1], [ends[-1] + 1]]))
        back = behind.between(len(values) - 1 - at, len(values) - 1 - at - period)
        length = back - 1 + ahead.between(at, at + period) + period
        long_ = length >= np.maximum(shortest, copies * period)
        found.append(np.unique(np.stack([(at - back + 1)[long_], length[long_], period[long_]], 1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period find the same stretch again; the smallest comes first.
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(sequences))))


def _collapsed(copies: int, shortest: int):
    def search(docs: list[tuple[int, list[bytes]]]) -> Iterator[tuple]:
        known: dict[bytes, int] = {}
        numbered = [np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) for _, words in docs]
        for (doc_id, words), runs in zip(docs, find_runs(numbered, copies, shortest)):
            n = len(words)
            if len(runs):
                gone = covered(n, runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1])
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            yield doc_id, b" ".join(words).decode(), n, [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, size = [], 0
        for doc_id, text in rows_of(batches):
            held.append((doc_id, text.split()))
            size += len(held[-1][1])
            if size >= WORDS or len(held) >= 5_000:
                yield from search(held)
                held, size = [], 0
        if held:
            yield from search(held)

    return lambda batches: batches_of(found(batches), FOUND)


def collapse_runs(docs: DataFrame, copies: int = 4, shortest: int = 6) -> DataFrame:
    """Find every run of repeated words and keep only its first period.

    A run is a stretch of words with smallest period q that neither neighbouring word
    extends, at least ``copies`` times q and ``shortest`` words long. Words are separated by
    ASCII white space and compared unchanged. Runs may overlap; a word goes if it lies behind
    the first q words of any run.

    Returns per row: ``doc_id``, ``text`` (the kept words joined by one space), ``n_words``
    (before) and ``runs`` (``start``, ``length``, ``period`` in words, by start, then period).
    Null and empty texts have no words and no runs; rows without ``doc_id`` take no part;
    copied rows each get their own result.
    """
    return as_bytes(texts(docs)).select("doc_id", "text").mapInArrow(_collapsed(copies, shortest), from_arrow_schema(FOUND))
