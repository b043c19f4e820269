import random

from churnwise.llm.window_dedup import remove_repeated_windows


def brute(docs, window):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if key in seen:
                gone[s:s + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def test_matches_a_direct_search(spark):
    rng = random.Random(5)
    passage = " ".join(f"w{i}" for i in range(30))
    docs = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(0, 60)))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "x " + passage + " y"), (103, passage), (104, "z z\t" + passage), (105, "q " * 3000)]
    frame = spark.createDataFrame([(i, t, "extra", 1) for i, t in docs], "doc_id long, text string, starts string, bucket int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_windows(frame.repartition(5), 6).collect()}
    assert got == brute(docs, 6)


def test_copied_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(25))
    frame = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeated_windows(frame.repartition(3)).collect())
    assert got == [(1, 0), (1, 0), (2, 25)]


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
