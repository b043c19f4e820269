"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target of words. Its documents share one expected number of copies:
the whole part is taken from all, and the fraction becomes an inclusion probability.
Probabilities then move through the null space of the constraints (words and documents
taken) until they are 0 or 1, so both totals stay at their targets while every document
keeps its chance. Blocks of documents run in parallel; each leaves at most two undecided
documents, which meet in the next, much smaller level.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columnar import stored

#: Documents balanced in one task.
BLOCK = 50_000
MOST_COPIES = 3
EVEN = 1e-9


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, most: float = MOST_COPIES) -> dict:
    """Share the sum of all sizes by weight; no source gets more than ``most`` times its size.

    What a capped source cannot take is shared again, by weight, among the others.
    """
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        for s in full or open_:
            out[s] = float(most * sizes[s]) if full else left * weights[s] / total
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def settle(chances: list[float], sizes: list[int], rng: random.Random) -> list[int]:
    """Move ``chances`` in place to 0 or 1, keeping their sum and their sum of sizes; returns the undecided rest (two at most)."""
    held: list[int] = []
    for i in range(len(chances)):
        if EVEN < chances[i] < 1 - EVEN:
            held.append(i)
        while len(held) == 3:
            a, b, c = (sizes[k] for k in held)
            # Orthogonal to (1, 1, 1) and to the sizes; if all sizes agree, any exchange will do.
            way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
            up = min((1 - chances[k]) / u if u > 0 else -chances[k] / u for k, u in zip(held, way) if u)
            down = min(chances[k] / u if u > 0 else (chances[k] - 1) / u for k, u in zip(held, way) if u)
            step = up if rng.random() * (up + down) < down else -down
            for k, u in zip(held, way):
                chances[k] += step * u
            held = [k for k in held if EVEN < chances[k] < 1 - EVEN]
    return held


def _land(rest: list[int], chances: list[float], sizes: list[int]) -> None:
    """Decide the last documents: the choice whose words come nearest to what they should add."""
    due = sum(chances[k] * sizes[k] for k in rest)
    best = min(range(1 << len(rest)), key=lambda m: abs(due - sum(sizes[k] for j, k in enumerate(rest) if m >> j & 1)))
    for j, k in enumerate(rest):
        chances[k] = float(best >> j & 1)


def _level(last: bool):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        chances, sizes = rows["chance"].tolist(), rows["size"].tolist()
        rest = settle(chances, sizes, random.Random(repr(tuple(map(int, key)))))
        if last:
            _land(rest, chances, sizes)
        undecided = set(rest) if not last else set()
        rows["chance"] = [c if i in undecided else float(round(c)) for i, c in enumerate(chances)]
        return rows

    return run


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often each document is taken so that every source comes to its share of words.

    Sources in code-point order (null last) weigh ``weights``, repeating. Targets share the
    words of all documents; see ``targets`` for sources that are too small for their share.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (0 to 3). The same input always gives the same choice. Documents without
    words can be taken but add nothing. Only totals per source reach the driver.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
    sized = stored(rows.groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("d")).select("doc_id", "d.source", "d.size"), "mix-sizes")
    totals = {r.source: (r.size, r.n) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    due = targets({s: totals[s][0] for s in order}, {s: weights[i % len(weights)] for i, s in enumerate(order)})
    facts = []
    for i, s in enumerate(order):
        size, n = totals[s]
        each = due[s] / size if size else 0.0
        whole = min(int(each + EVEN), MOST_COPIES)
        facts.append((i, s, size, due[s], whole, max(0.0, each - whole), n))
    named = spark.createDataFrame(facts, "place int, source string, source_size long, target double, whole int, chance double, n long")
    known = sized.join(named, sized.source.eqNullSafe(named.source)).drop(named.source)
    open_ = known.select("place", "doc_id", "size", "chance", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    blocks, decided = max((math.ceil(n / BLOCK) for _, n in totals.values()), default=1), None
    while True:
        last = blocks == 1
        dealt = open_.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        level = stored(dealt.groupBy("place", "block").applyInPandas(_level(last), dealt.schema), "mix-level")
        done = level.where("chance IN (0, 1)").select("doc_id", F.col("chance").cast("int").alias("extra"))
        decided = done if decided is None else decided.unionByName(done)
        if last:
            break
        blocks = math.ceil(2 * blocks / BLOCK)
        open_ = level.where("chance NOT IN (0, 1)").select("place", "doc_id", "size", "chance", F.ceil(2 * F.col("blocks") / BLOCK).alias("blocks"))
    return known.join(decided, "doc_id").select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
