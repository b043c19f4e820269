import random
from collections import Counter

import pytest

from churnwise.llm.suffix_dedup import remove_repeated_strings


def brute(docs, length):
    data = {i: (t or "").encode() for i, t in docs}
    seen = Counter(t[s:s + length] for t in data.values() for s in range(len(t) - length + 1))
    out = {}
    for i, t in data.items():
        gone = [False] * len(t)
        for s in range(len(t) - length + 1):
            if seen[t[s:s + length]] > 1:
                gone[s:s + length] = [True] * length
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("length", [32, 41])
def test_matches_a_direct_search(spark, length):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [noise(n) for n in (30, 33, 45, 60, 90, 200)]
    docs = []
    for i in range(120):
        parts = [noise(rng.randrange(0, 50))]
        for _ in range(rng.randrange(0, 4)):
            p = rng.choice(shared)
            s = rng.randrange(0, len(p))
            parts += [p[s:s + rng.randrange(20, 200)], noise(rng.randrange(0, 30))]
        docs.append((i, "".join(parts)))
    docs += [(200, None), (201, ""), (202, "a" * 300), (203, "ab" * 90), (204, shared[5]), (205, shared[5]), (206, "x" + shared[5][1:])]
    frame = spark.createDataFrame([*((i, t, "x") for i, t in docs), (*docs[3], "x")], "doc_id long, text string, spans string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(frame, length).collect()}
    assert got == brute(docs, length)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
