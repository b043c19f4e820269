"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, accents and look-alike letters to plain Latin ones,
digits and signs that stand for letters to those letters. The lexicon holds word beginnings
learned from labelled documents, each with a weight, and two-word phrases in which a term
is harmless. The weights found, set against the text's length, give the score.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columnar import batches_of, rows_of, stored, texts

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ӏ": "l", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ω": "w", "ɡ": "g", "ı": "i",
}
#: Digits and signs written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Latin letters with marks, by their plain first letter.
PLAIN = {chr(c): unicodedata.normalize("NFKD", chr(c))[0] for c in range(0xC0, 0x250)}
#: Combining marks, zero-width characters and soft hyphens: dropped.
HIDDEN = dict.fromkeys([*map(chr, range(0x300, 0x370)), "\u200b", "\u200c", "\u200d", "\u00ad"])
FOLD = str.maketrans({**PLAIN, **LOOK_ALIKES, **STAND_INS, **HIDDEN})
BREAKS = re.compile(r"[\W_]+")
#: The same for ASCII alone, which ``str.translate`` handles many times faster, with breaks as spaces.
ASCII_FOLD = str.maketrans({c: STAND_INS.get(c, " " if BREAKS.match(c) else c) for c in map(chr, range(128))})
NOT_ASCII = re.compile(r"[^\x00-\x7f]+")

SHORTEST, LONGEST = 3, 14
#: A term must be so many times as frequent in toxic documents as in others.
TYPICAL = 6
SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def folded(text: str) -> str:
    """Folded words, one space around each."""
    plain = NOT_ASCII.sub(lambda run: BREAKS.sub(" ", run[0].translate(FOLD)), text.lower())
    return f" {' '.join(plain.translate(ASCII_FOLD).split())} "


def beginnings(text: str) -> set[str]:
    """Every distinct word's beginnings, and the words themselves (ended by a space)."""
    out = set()
    for word in set(folded(text).split()):
        if len(word) >= SHORTEST:
            out.update(word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1))
            out.add(f"{word} ")
    return out


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, harmless phrases, and the curve from weight to score."""

    terms: dict[str, float]
    harmless: tuple[str, ...] = ()
    offset: float = -4.0
    slope: float = 4.0

    def to_json(self) -> str:
        return json.dumps([self.terms, self.harmless, self.offset, self.slope], sort_keys=True)


class Matcher:
    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.found = ahocorasick.Automaton()
        for term, weight in lexicon.terms.items():
            self.found.add_word(f" {term}", (len(term), weight))
        for phrase in lexicon.harmless:
            self.found.add_word(f" {phrase} ", (len(phrase), None))
        if len(self.found):
            self.found.make_automaton()

    def hits(self, text: str) -> list[tuple[int, float]]:
        """(start, weight) of the terms in a folded text that stand in no harmless phrase."""
        if not len(self.found):
            return []
        met = [(end, *value) for end, value in self.found.iter(text)]
        safe = [(end - size, end) for end, size, weight in met if weight is None]
        starts = [(end - size + 1, weight) for end, size, weight in met if weight is not None]
        return [(s, w) for s, w in starts if not any(a <= s < b for a, b in safe)] if safe else starts

    def weight(self, text: str) -> float:
        """Weight of all terms in a text, over the logarithm of its length."""
        text = folded(text)
        return sum(w for _, w in self.hits(text)) / np.log2(2 + text.count(" "))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.lexicon.offset + self.lexicon.slope * self.weight(text), -30, 30))))


@functools.lru_cache(4)
def matcher(lexicon: str) -> Matcher:
    terms, harmless, offset, slope = json.loads(lexicon)
    return Matcher(Lexicon(terms, tuple(harmless), offset, slope))


def _curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method; the slope is drawn to 1 so that separable data has an end."""
    x, b, pull = np.stack([np.ones(len(weights)), weights], 1), np.array([0.0, 1.0]), np.array([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (toxic - p) - pull * (b - [0.0, 1.0]))
        b = b + np.clip(step, -4, 4)
    return float(b[0]), float(max(b[1], 0.0))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 4_000) -> Lexicon:
    """Learn a lexicon from documents labelled 0 or 1 in ``labels.toxic``.

    Fits on at most ``sample`` documents of each label, chosen by a hash of ``doc_id``; all
    that reaches the driver is bounded by this. Of the word beginnings typical of toxic
    documents, each step keeps the one that explains most
    of the toxic documents not yet explained, the longest if several do.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(sample).unionByName(known.where("toxic = 0").orderBy(order, "doc_id").limit(sample))
    # At most 2 x `sample` rows of two numbers.
    rows = stored(texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for _, text, toxic in rows_of(batches):
            seen[toxic].update(beginnings(text))
        schema = pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
        return batches_of(((t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()), schema)

    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return Lexicon({})
    share = sizes[1] / max(sizes.get(0, 0), 1)
    counted = rows.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    typical = counted.where((F.col("toxic") >= 2) & (F.col("toxic") > TYPICAL * share * F.col("clean"))).orderBy("term").collect()
    clean = {r.term: share * r.clean for r in typical}
    numbers = {t: i for i, t in enumerate(clean)}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("terms", pa.list_(pa.int32()))])
        return batches_of(((d, sorted(numbers[t] for t in beginnings(text) & numbers.keys())) for d, text, _ in rows_of(batches)), schema)

    names, left = list(clean), [set(r.terms) for r in rows.where("toxic = 1").mapInArrow(match, "doc_id long, terms array<int>").collect()]
    terms: dict[str, float] = {}
    met = Counter(t for doc in left for t in doc)
    while left:
        best = max(met, key=lambda t: (met[t] - TYPICAL * clean[names[t]], len(names[t]), names[t]), default=None)
        if best is None or met[best] < 2 or met[best] <= TYPICAL * clean[names[best]]:
            break
        name = names[best]
        terms[name] = float(np.log((met[best] + 0.5) / (clean[name] + 0.5)))
        for doc in left:
            if best in doc:
                met.subtract(doc)
        left = [doc for doc in left if best not in doc]
    first = Lexicon(terms).to_json()

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The two-word phrases around each term."""

        def around(text: str) -> set[str]:
            text, out = folded(text), set()
            for start, _ in matcher(first).hits(text):
                before, after = text[:start].split()[-1:], text[start:].split(maxsplit=2)[:2]
                out |= {" ".join(before + after[:1]), " ".join(after)}
            return {p for p in out if " " in p}

        return batches_of(((p, toxic) for _, text, toxic in rows_of(batches) for p in around(text)), pa.schema([("phrase", pa.string()), ("toxic", pa.int32())]))

    near = rows.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    harmless = tuple(r.phrase for r in near.where("n > 1 AND toxic = 0").orderBy("phrase").collect())
    second = Lexicon(terms, harmless)
    text = second.to_json()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("weight", pa.float64()), ("toxic", pa.int32())])
        return batches_of(((matcher(text).weight(t), toxic) for _, t, toxic in rows_of(batches)), schema)

    points = np.array([(r.weight, r.toxic) for r in rows.mapInArrow(weigh, "weight double, toxic int").collect()], float)
    return Lexicon(terms, harmless, *_curve(points[:, 0], points[:, 1]))


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1. An empty text has the score of no finds."""
    text = lexicon.to_json()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = matcher(text).score
        return batches_of(((doc_id, score(t)) for doc_id, t in rows_of(batches)), SCORES)

    return texts(docs).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its id: never used for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
