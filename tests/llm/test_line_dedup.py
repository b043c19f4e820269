import random
import time

from churnwise.llm.columnar import stored
from churnwise.llm.line_dedup import Words, remove_repeated_lines, within_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def brute(docs, least, per_edit=10):
    seen, out = [], {}
    for i, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            near = lambda other: words == other or min(len(words), len(other)) >= least and distance(words, other) <= max(1, min(len(words), len(other)) // per_edit)
            if not words or not any(map(near, seen)):
                kept.append(line)
            if words:
                seen.append(words)
        out[i] = "\n".join(kept)
    return out


def test_edits():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ([rng.choice("ab") for _ in range(rng.randrange(0, 6))] for _ in "ab")
        for most in range(5):
            assert within_edits(a, b, most) == (distance(a, b) <= most), (a, b, most)


def test_matches_a_direct_search(spark):
    rng = random.Random(9)
    base = [[rng.choice("abcdefg") for _ in range(rng.randrange(1, 9))] for _ in range(25)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = rng.choice([[], ["z"], ["a"]])
        return rng.choice([" ", "  "]).join(words)

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 7)))) for i in range(60)] + [(100, None), (101, ""), (102, "\n\n"), (103, "a b c d " * 2000)]
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, line string, removed_lines string").repartition(4)
    rows = remove_repeated_lines(frame, 4).collect()
    assert {r.doc_id: r.text for r in rows} == brute(docs, 4)
    assert all(r.line == "x" for r in rows)


def test_longer_lines_may_have_more_edits(spark):
    rng = random.Random(4)
    names = [f"{c}{'x' * (i % 5)}" for i, c in enumerate("abcdefghijklmnopqrst")]
    base = [[rng.choice(names) for _ in range(rng.randrange(5, 45))] for _ in range(12)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.randrange(len(words) // 6 + 2)):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = rng.choice([[], ["z"], [rng.choice(names)]])
        return " ".join(words)

    docs = [(i, "\n".join(line() for _ in range(4))) for i in range(50)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for per_edit in (10, 5):
        got = {r.doc_id: r.text for r in remove_repeated_lines(frame, per_edit=per_edit).collect()}
        assert got == brute(docs, 4, per_edit)


def test_short_lines_may_have_an_edit(spark):
    frame = spark.createDataFrame([(1, "read more about this\nread on"), (2, "read more about that\nread in")], "doc_id long, text string")
    assert [r.text for r in remove_repeated_lines(frame).orderBy("doc_id").collect()] == ["read more about this\nread on", "read in"]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_of_lines():
    text = b"one two\tone\n\n \x0btwo\r\none  "
    words, lines = Words(text), [line.split() for line in text.split(b"\n")]
    assert (words.ends - words.starts).tolist() == [len(line) for line in lines]
    assert words.letters.tolist() == [len(w) for line in lines for w in line]
    one, two = words.hashes[:2].tolist()
    assert one != two and words.hashes.tolist() == [one, two, one, two, one]
    assert Words(b"").ends.tolist() == [0]


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        found = disk.getAllFiles()
        names = (found.apply(i).getName() for i in range(found.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before, ended = shuffled(), time.time() + 20
    assert len(stored(spark.range(1000).repartition(4, "id"), "numbers").collect()) == 1000
    while shuffled() - before and time.time() < ended:
        time.sleep(0.2)
    assert not shuffled() - before
