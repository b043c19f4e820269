"""Substring de-duplication on token windows.

A passage that repeats anywhere in the corpus shows as repeated windows of a fixed
number of words. Every window gets a Rabin-Karp hash; Spark groups equal hashes and
finds each one's earliest window; all later windows mark their words for removal, and
overlapping windows merge into maximal removed intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from churnwise.llm.columnar import RollingHash, as_bytes, batches_of, bucket_bits, covered, rows_of, runs, texts
from churnwise.llm.repeats import repeated_positions

KEPT = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, starts): for each document, the windows that start earlier somewhere else (packed 32-bit integers)."""

    def windows(row: tuple) -> tuple[np.ndarray, np.ndarray]:
        values = word_hashes(row[1].split())
        at = np.arange(max(0, len(values) - window + 1), dtype=np.int32)
        return at, RollingHash(values).spans(at, at + window)

    docs = texts(docs)
    # A word and its space take about five bytes of running text.
    return repeated_positions(as_bytes(docs), windows, bucket_bits(docs, 0.2), later_only=True)


def _kept(window: int):
    def kept(doc_id: int, text: bytes, starts: bytes | None) -> tuple:
        words = text.split()
        if starts is None:
            return doc_id, b" ".join(words).decode(), len(words), 0, []
        starts = np.frombuffer(starts, np.int32)
        gone = covered(len(words), starts, starts + window)
        left = [w for w, g in zip(words, gone.tolist()) if not g]
        spans = [{"start": s, "end": e} for s, e in runs(gone).tolist()]
        return doc_id, b" ".join(left).decode(), len(words), int(gone.sum()), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((kept(*row) for row in rows_of(batches)), KEPT)

    return run


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    "Earlier" means in a document of smaller ``doc_id``, or further up in the same one.
    Words are separated by ASCII white space and compared unchanged. Windows never cross
    documents and are judged on the input, so the first copy of a passage stays whole.

    Returns per row: ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words``, ``n_removed`` and ``removed`` (maximal word intervals). Texts shorter
    than a window keep every word. Windows count as equal when their 64-bit hashes are.
    """
    repeats = repeated_windows(docs, window).hint("shuffle_hash")
    joined = as_bytes(texts(docs)).join(repeats, "doc_id", "left")
    return joined.select("doc_id", "text", "starts").mapInArrow(_kept(window), from_arrow_schema(KEPT))
