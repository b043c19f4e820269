import numpy as np
import pyarrow as pa

from churnwise.llm.neighbours import _compare, best_of, nearest


def brute(queries, vectors, k):
    out = []
    for q, v in queries:
        near = sorted((float(np.sqrt(np.square(np.array(v, float) - np.array(x, float)).sum())), i) for i, x in vectors if i != q)[:k]
        out += [(q, r + 1, i, s) for r, (s, i) in enumerate(near)]
    return out


def test_small_collections_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(40)] + [(i, [1.0, 2.0, 3.0, 4.0, 5.0]) for i in range(50, 70)]
    odd = [(100, None), (101, [0.0] * 5), (102, [1.0, None, 0.0, 0.0, 0.0]), (103, [float("nan")] * 5), (104, [float("inf")] * 5), (105, []), (None, [1.0] * 5), (3, rows[3][1])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string").repartition(3)
    got = [tuple(r) for r in nearest(frame.where("vec_id % 10 = 0"), frame, 10).orderBy("query_id", "rank").collect()]
    want = brute([r for r in rows if r[0] % 10 == 0], rows, 10)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


def test_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 64))
    data = (centres[rng.integers(0, 30, 6000)] + 2 * rng.normal(size=(6000, 64))).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in nearest(frame.where("vec_id % 100 = 0"), frame, 10).collect()}
    want = {(q, i) for q, _, i, _ in brute(rows[::100], rows, 10)}
    assert len(got & want) >= 0.9 * len(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(empty, empty).count() == 0


def test_only_the_best_answers_leave_a_task():
    rng = np.random.default_rng(3)
    points, query = rng.normal(size=(200, 4)), np.ones(4)
    # Blocks of ten; the last ones repeat the first, as when a vector is met in several tables.
    blocks = [np.arange(i, i + 10) % 200 for i in range(0, 260, 10)]
    rows = [{"ids": b.astype(np.int64).tobytes(), "vectors": points[b].tobytes(), "query_ids": [500], "asked": [query.tobytes()]} for b in blocks]
    got = [tuple(r.values()) for out in _compare(np.dtype(np.float64), 10)(iter([pa.RecordBatch.from_pylist(rows)])) for r in out.to_pylist()]
    assert [g[:2] for g in got] == [(q, i) for q, _, i, _ in brute([(500, query)], list(enumerate(points)), 10)]


def test_best_answers_with_repeated_ids():
    found = [(np.array([1, 1, 1, 2]), np.array([7, 8, 7, 7]), np.array([3.0, 2.0, 1.0, 5.0])), (np.array([1, 1]), np.array([9, 6]), np.array([2.0, 2.0]))]
    got = [tuple(r.values()) for r in best_of(found, 3).to_pylist()]
    assert got == [(1, 7, 1.0), (1, 6, 2.0), (1, 8, 2.0), (2, 7, 5.0)]
