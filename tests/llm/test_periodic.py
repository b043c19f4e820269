import random

import numpy as np

from churnwise.llm.periodic import Extensions, collapse_runs, find_runs


def brute(words, copies, shortest):
    runs = {}
    for q in range(1, len(words) // copies + 1):
        s = 0
        while s + q < len(words):
            e = s
            while e + q < len(words) and words[e] == words[e + q]:
                e += 1
            if e > s and e + q - s >= max(shortest, copies * q):
                runs.setdefault((s, e + q - s), q)
            s = max(e, s + 1) if e > s else s + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_extensions_match_a_direct_comparison():
    rng = np.random.default_rng(3)
    for letters, n in ((1, 90), (2, 400), (30, 300)):
        values = np.concatenate([rng.integers(0, letters, n), np.tile(rng.integers(0, letters, 7), 20), [letters]])
        a, b = rng.integers(0, len(values), (2, 3000))
        a, b = a[a != b], b[a != b]
        want = []
        for i, j in zip(a.tolist(), b.tolist()):
            k = 0
            while max(i, j) + k < len(values) and values[i + k] == values[j + k]:
                k += 1
            want.append(k)
        assert Extensions(values).between(a, b).tolist() == want


def test_runs_match_a_direct_search():
    rng = random.Random(8)
    texts = [[rng.randrange(k) for _ in range(rng.randrange(0, 120))] for k in (1, 2, 2, 2, 3, 5) for _ in range(25)]
    texts += [[1, 2, 3] * 30 + [1, 2, 3, 3] * 9, [7] * 500, [], [0]]
    for copies, shortest in ((4, 6), (2, 2), (3, 10)):
        got = find_runs([np.array(t, np.int64) for t in texts], copies, shortest)
        assert [[tuple(r) for r in g.tolist()] for g in got] == [brute(t, copies, shortest) for t in texts]


def test_collapses_every_run(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice(["a", "b", "ß"]) for _ in range(rng.randrange(80)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, " \t\n"), (103, "x " * 30_000), (104, "one two\x0bthree\u00a0four " * 4000 + "end"), (105, "go\ngo go go\x0cgo  go"), (105, "go\ngo go go\x0cgo  go")]
    frame = spark.createDataFrame([(i, t, 1, "n") for i, t in docs] + [(None, "a " * 9, 1, "n")], "doc_id long, text string, runs int, n_words string")
    got = sorted((r.doc_id, r.n_words, r.text, [tuple(x) for x in r.runs]) for r in collapse_runs(frame.repartition(3)).collect())
    want = []
    for i, t in docs:
        words = [w.decode() for w in (t or "").encode().split()]
        runs = [(0, 30_000, 1)] if i == 103 else [(0, 12_000, 3)] if i == 104 else brute(words, 4, 6)
        want.append((i, len(words), collapsed(words, runs), runs))
    assert got == sorted(want)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
