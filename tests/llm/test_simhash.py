import random

import xxhash

from churnwise.llm.components import components
from churnwise.llm.simhash import near_duplicates, near_links


def simhash(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [words[i:i + n] for i in range(len(words) - n + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, most=2):
    """Smallest reachable id by comparing all pairs."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= most and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(50)}" for _ in range(400)]
    docs = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "a b c"), (5, " ".join(base)), (6, " ".join(base).upper()), (7, "é É é")]
    for i in range(10, 50):
        words = list(base)
        words[rng.randrange(400)] = "new"
        docs.append((i, " ".join(words)))
    docs += [(60 + i, " ".join(rng.choice("abcdef") for _ in range(30))) for i in range(30)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, print string")
    prints = {i: simhash(t) for i, t in docs}
    least = groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(frame.repartition(4)).collect()}
    assert got == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert len(set(least.values())) < len(docs)


def test_links_join_every_near_pair(spark):
    rng = random.Random(8)
    prints = {}
    for i in range(300):
        prints[i] = rng.getrandbits(64) if i % 3 == 0 else prints[i - 1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = near_links(spark.createDataFrame(signed, "node long, print long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == groups(prints)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 7), (300, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
