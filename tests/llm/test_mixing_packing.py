import itertools
import random

import numpy as np
import pytest

from churnwise.llm.mixing import mix_sources, settle, targets
from churnwise.llm.packing import best_lengths, pack_batches


def test_targets_share_by_weight_and_cap():
    got = targets({"a": 100, "b": 10, "c": 0}, {"a": 1, "b": 2, "c": 3})
    assert got == {"a": 80.0, "b": 30.0, "c": 0.0}
    assert targets({}, {}) == {}


def test_settling_keeps_totals_and_chances():
    rng, taken = random.Random(1), np.zeros(40)
    sizes = [rng.randrange(1, 500) for _ in range(40)]
    for _ in range(3000):
        chances = [0.3] * 40
        rest = settle(chances, sizes, rng)
        assert len(rest) <= 2
        assert sum(chances) == pytest.approx(12) and np.dot(chances, sizes) == pytest.approx(0.3 * sum(sizes))
        taken += chances
    assert abs(taken / 3000 - 0.3).max() < 0.05


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    docs = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(900)] + [(900, None, "d")]
    frame = spark.createDataFrame([(*d, 5) for d in docs] + [(*docs[0], 5)], "doc_id long, text string, source string, size long")
    rows = mix_sources(frame.repartition(3)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(901))
    for source in ("a", "b", "c", "d", None):
        own = [r for r in rows if r.source == source]
        assert all(0 <= r.copies <= 3 and r.source_size == sum(x.size for x in own) for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 60
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    again = mix_sources(frame.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}


def test_best_lengths_beat_every_other_choice():
    rng = random.Random(4)
    for _ in range(20):
        lengths = sorted(rng.sample(range(1, 60), 9))
        counts = [rng.randrange(1, 20) for _ in lengths]
        padded = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))
        best = min(padded([*ends, lengths[-1]]) for ends in itertools.combinations(lengths[:-1], 2))
        assert padded(best_lengths(np.array(lengths), np.array(counts), 3)) == best


def test_batches_are_full_and_whole(spark):
    rng = random.Random(6)
    docs = [(i, "w " * rng.randrange(0, 50)) for i in range(500)] + [(500, None), (501, "w " * 9000), (7, "w w")]
    rows = pack_batches(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, bucket int"), buckets=4, budget=200).collect()
    assert sorted((r.doc_id, r.n_words) for r in rows) == sorted((i, len((t or "").split())) for i, t in docs)
    batches = {}
    for r in rows:
        assert r.n_words <= r.padded_to
        batches.setdefault((r.bucket, r.padded_to), {}).setdefault(r.batch, []).append(r.place)
    assert len(batches) == 4
    for (_, length), own in batches.items():
        holds = max(1, 200 // max(length, 1))
        assert sorted(own) == list(range(len(own)))
        assert all(sorted(p) == list(range(holds if b < len(own) - 1 else len(p))) and len(p) <= holds for b, p in own.items())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).count() == 0 and pack_batches(empty).count() == 0
