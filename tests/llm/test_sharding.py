import zlib
from collections import Counter

import pytest

from churnwise.llm import sharding


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "n", 7) for i, t in rows], "doc_id long, text string, shard string, bucket int")


def placed(df):
    return {(r.shard, r.slot): (r.doc_id, r.text) for r in df.collect()}


@pytest.mark.parametrize("n", [1, 5, 203])
def test_every_record_has_one_place(spark, tmp_path, monkeypatch, n):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 900)
    monkeypatch.setattr(sharding, "BUCKETS", 3)
    rows = [(i, "same text" if i % 3 else f"text {i} ü" * (i % 9)) for i in range(n - 1)] + [(n, None)]
    got = placed(sharding.write_shards(frame(spark, rows).repartition(4), str(tmp_path / "a"), 16))
    assert sorted(got.values(), key=str) == sorted(rows, key=str)
    sizes = Counter(shard for shard, _ in got)
    assert all(0 <= s < 16 for s in sizes) and max(sizes.values()) - min(sizes[s] for s in range(16)) <= 1
    assert set(got) == {(s, k) for s in sizes for k in range(sizes[s])}
    again = placed(sharding.write_shards(frame(spark, rows[::-1]).repartition(7), str(tmp_path / "b"), 16))
    assert again == got


def test_order_is_shuffled_and_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 4_000)
    rows = [(i, f"t{i}") for i in range(4000)]
    got = placed(sharding.write_shards(frame(spark, rows), str(tmp_path / "a"), 4, seed=1))
    firsts = Counter(shard for (shard, _), (doc, _) in got.items() if doc < 400)
    assert all(60 < firsts[s] < 140 for s in range(4))
    order = [got[k][0] for k in sorted(got)]
    rises = sum(a < b for a, b in zip(order, order[1:]))
    assert 1800 < rises < 2200
    assert placed(sharding.write_shards(frame(spark, rows), str(tmp_path / "b"), 4, seed=2)) != got


def test_index_reads_the_written_records(spark):
    rows = [(1, "día"), (2, ""), (3, None), (4, "x" * 3_000_000), (5, "día"), (5, "día"), (None, "lost")]
    got = sorted((r.doc_id, r["size"], r.text_crc32) for r in sharding.shard_index(frame(spark, rows), 3).collect())
    data = [(i, (t or "").encode()) for i, t in rows if i]
    assert got == sorted((i, len(t) + 1, zlib.crc32(t)) for i, t in data)


def test_empty_table(spark):
    assert sharding.shard_index(frame(spark, [])).count() == 0
