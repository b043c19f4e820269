"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint's bit is the majority vote of its shingles' hashes, so texts that share
most shingles differ in few bits. Links (few differing bits) are found through a table
of Hamming distances to reference fingerprints: by the triangle inequality, a pair whose
distances to any reference differ by more than the bound cannot be a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columnar import as_bytes, batches_of, rows_of, stored, texts
from churnwise.llm.components import components

SEED = 42
BITS = 64

#: Reference fingerprints: fixed, spread over the whole space, and the same in every task.
REFERENCES = np.random.default_rng(SEED).integers(0, 1 << BITS, 32, np.uint64)

PRINTS = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts), np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, print) from shingles of ``shingle`` words: ASCII letters lower-cased, ASCII white space between words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((doc_id, fingerprint(text, shingle)) for doc_id, text in rows_of(batches)), PRINTS)

    return as_bytes(texts(docs)).mapInArrow(run, "doc_id long, print long")


def _reached(prints: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links (row, row) that connect each group of prints chained by at most ``most`` differing bits.

    Spreads from one print to all it reaches, so a tight group of n prints costs about n
    comparisons and gives n - 1 links, never all its pairs.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    left = np.arange(len(prints))
    while len(left):
        root, left = left[0], left[1:]
        edge = [root]
        while edge and len(left):
            at = edge.pop()
            near = np.abs(table[left] - table[at]).max(axis=1) <= most
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= most
            found, left = left[near], left[~near]
            for other in found.tolist():
                yield int(root), other
            edge += found.tolist()


def near_links(prints: DataFrame, most: int = 2) -> DataFrame:
    """Links (a, b) between rows of (node, print) that join every chain of prints at most ``most`` bits apart.

    Prints are cut into ``most + 2`` segments. Two prints within the bound agree on at
    least two whole segments, so each print is dealt out once for every pair of segments
    and compared, through the distance table, with the prints that agree on it.
    """
    cuts = [BITS * i // (most + 2) for i in range(most + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    keys = [F.struct(F.lit(k).alias("part"), F.col("print").bitwiseAND(F.lit(signed(a | b))).alias("bits")) for k, (a, b) in enumerate(combinations(masks, 2))]
    dealt = prints.select("node", "print", F.explode(F.array(*keys)).alias("key"))
    groups = dealt.groupBy("key").agg(F.collect_list("node").alias("nodes"), F.collect_list("print").alias("prints")).where(F.size("nodes") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((nodes[i], nodes[j]) for nodes, prints in rows_of(batches) for i, j in _reached(np.array(prints, np.int64).view(np.uint64), most))
        return batches_of(rows, LINKS)

    return groups.select("nodes", "prints").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents chained by at most ``most`` differing bits.

    ``fingerprint`` is 16 hexadecimal digits, ``component_id`` the smallest ``doc_id`` of
    the group (the document's own without a near duplicate). A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero, linked like any other.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    # Equal fingerprints are one node, so copies cost nothing from here on.
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = components(near_links(nodes, most))
    named = nodes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
