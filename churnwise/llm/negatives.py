"""Hard negatives for contrastive training, found with a multiway metric tree.

Every node of the tree has a few split points; a vector belongs to the nearest one's
subtree. For each split point the node stores the range of distances to the vectors of
every subtree. A question ("the best scores between these bounds") is an annulus around
the anchor: a subtree goes when no distance in its ranges can bring a vector into the
annulus. The leaves that stay are compared exactly, so the result is exact; the tree only
saves work.

The split points come from a bounded sample. All vectors are filed, and all of them make
the distance ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.columnar import stored

#: Vectors that split points are drawn from, split points of a node, sampled vectors that a leaf may hold.
SAMPLE, FANOUT, LEAF = 8_192, 8, 512

#: Vectors compared at once, questions compared at once, and vectors that a leaf's share of the join holds.
BLOCK, QUESTIONS, PART = 4_096, 512, 1_000_000

#: Scores are sums of products in double precision: whole numbers up to here are exact.
MOST = 2**53

FILED = "leaf int, ids binary, labels binary, vectors binary"
RANGES = "node int, child int, centre int, low double, high double, leaf int, n long"
ASKED = "leaf int, part int, anchors binary, tags binary, anchor_labels binary, lows binary, highs binary, asked binary"
FOUND = "anchor_id long, tag long, vec_id long, score long"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T))


class Tree:
    """Split points by node; a child is a node's number, or the complement of a leaf's."""

    def __init__(self, sample: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves: list[list[tuple[int, int]]] = []
        self.root = self._grow(sample, [])
        self.ranges: dict[tuple[int, int], np.ndarray] = {}
        self.parts: dict[int, int] = {}

    def _grow(self, points: np.ndarray, path: list[tuple[int, int]]) -> int:
        # Split points lie far from each other, but are drawn from few, so that outliers seldom become one.
        drawn = np.unique(points[: 3 * FANOUT], axis=0)
        if len(points) <= LEAF or len(drawn) < 2:
            self.leaves.append(path)
            return ~(len(self.leaves) - 1)
        chosen, gap = [0], _distances(drawn, drawn[:1])[:, 0]
        while len(chosen) < FANOUT and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _distances(drawn, drawn[chosen[-1:]])[:, 0])
        node = len(self.centres)
        # The origin comes last: distances to it are the lengths of the vectors.
        self.centres.append(np.concatenate([drawn[chosen], np.zeros((1, points.shape[1]))]))
        self.children.append([])
        nearest = _distances(points, drawn[chosen]).argmin(axis=1)
        self.children[node] = [self._grow(points[nearest == j], [*path, (node, j)]) for j in range(len(chosen))]
        return node

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            at, rows = todo.pop()
            if at < 0:
                out[rows] = ~at
            elif len(rows):
                nearest = _distances(vectors[rows], self.centres[at][:-1]).argmin(axis=1)
                todo += [(child, rows[nearest == j]) for j, child in enumerate(self.children[at])]
        return out

    def open_leaves(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows): the questions that each leaf may answer with a score from ``low`` to ``high``."""
        own = np.square(vectors).sum(axis=1)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            at, rows = todo.pop()
            if at < 0:
                if len(rows):
                    yield ~at, rows
                continue
            to = _distances(vectors[rows], self.centres[at])
            for j, child in enumerate(self.children[at]):
                if (at, j) not in self.ranges:
                    continue  # No vector lies there.
                near, far = self.ranges[at, j]
                # A score and the vector's length give its distance: the annulus of the question.
                inner = np.sqrt(np.maximum(0, own[rows] + near[-1] ** 2 - 2 * high[rows]))
                outer = np.sqrt(np.maximum(0, own[rows] + far[-1] ** 2 - 2 * low[rows]))
                least, most = np.maximum(near - to, to - far).max(axis=1), (to + far).min(axis=1)
                slack = 1e-6 * (1 + most)
                todo.append((child, rows[(least <= outer + slack) & (most >= inner - slack)]))


def _vectors(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _file(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = _vectors(batch.column(2))
            leaf = tree.home(vectors.astype(np.float64))
            order = np.lexsort((ids, leaf))
            for part in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
                for rows in (part[i : i + BLOCK] for i in range(0, len(part), BLOCK)):
                    yield pa.RecordBatch.from_pydict({
                        "leaf": pa.array([leaf[rows[0]]], pa.int32()), "ids": [ids[rows].tobytes()],
                        "labels": [labels[rows].tobytes()], "vectors": [vectors[rows].tobytes()],
                    })

    return run


def _measure(tree: Tree):
    """Distance ranges from every split point on a leaf's path to the leaf's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                n = len(row["ids"]) // 8
                vectors = np.frombuffer(row["vectors"], np.int32).reshape(n, -1).astype(np.float64)
                out.append((None, None, None, None, None, row["leaf"], n))
                for node, child in tree.leaves[row["leaf"]]:
                    d = _distances(vectors, tree.centres[node])
                    out += [(node, child, i, low, high, None, 0) for i, (low, high) in enumerate(zip(d.min(axis=0).tolist(), d.max(axis=0).tolist()))]
            if out:
                names = [c.split()[0] for c in RANGES.split(", ")]
                kinds = [pa.int32()] * 3 + [pa.float64()] * 2 + [pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return run


def _ask(tree: Tree, home_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, tags, labels, lows, highs = (batch.column(i).to_numpy() for i in range(5))
            vectors = _vectors(batch.column(5))
            exact = vectors.astype(np.float64)
            if home_only:
                leaf = tree.home(exact)
                asked = ((int(x), np.flatnonzero(leaf == x)) for x in np.unique(leaf))
            else:
                asked = tree.open_leaves(exact, lows.astype(np.float64), highs.astype(np.float64))
            for leaf, rows in asked:
                for part in range(tree.parts.get(leaf, 0)):
                    for some in (rows[i : i + QUESTIONS] for i in range(0, len(rows), QUESTIONS)):
                        packed = {"anchors": anchors, "tags": tags, "anchor_labels": labels, "lows": lows, "highs": highs, "asked": vectors}
                        yield pa.RecordBatch.from_pydict({
                            "leaf": pa.array([leaf], pa.int32()), "part": pa.array([part], pa.int32()),
                            **{name: [values[some].tobytes()] for name, values in packed.items()},
                        })

    return run


def _compare(k: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, anchors, tags, own, low, high = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "anchors", "tags", "anchor_labels", "lows", "highs"))
                vectors, asked = (np.frombuffer(row[c], np.int32).reshape(n, -1).astype(np.float64) for c, n in (("vectors", len(ids)), ("asked", len(anchors))))
                score = (asked @ vectors.T).astype(np.int64)
                fits = (score >= low[:, None]) & (score <= high[:, None]) & ((labels == own[:, None]) == same_label) & (ids != anchors[:, None])
                at, col = np.nonzero(fits)
                score = score[at, col]
                # Ids ascend inside a block, so places break ties.
                order = np.lexsort((col, -score, at))
                at, col, score = at[order], col[order], score[order]
                first = np.searchsorted(at, np.arange(len(anchors)))
                best = np.arange(len(at)) - first[at] < k
                at, col = at[best], col[best]
                yield pa.RecordBatch.from_pydict({"anchor_id": anchors[at], "tag": tags[at], "vec_id": ids[col], "score": score[best]})

    return run


def _best(tree: Tree, filed: DataFrame, questions: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, tag, rank, vec_id, score): the ``k`` best answers to every question."""
    parts = F.array(*[F.lit(tree.parts.get(leaf, 1)) for leaf in range(len(tree.leaves))])
    blocks = filed.withColumn("part", F.pmod(F.xxhash64("ids"), F.get(parts, F.col("leaf"))).cast("int"))
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")

    def answers(asking: DataFrame, home_only: bool) -> DataFrame:
        asked = asking.select("anchor_id", "tag", "label", "low", "high", "vector").mapInArrow(_ask(tree, home_only), ASKED)
        met = blocks.join(asked, ["leaf", "part"]).drop("leaf", "part").mapInArrow(_compare(k, same_label), FOUND)
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # The anchor's own leaf gives a score that the last answer cannot fall below.
    least = answers(questions, home_only=True).where(F.col("rank") == k).select("anchor_id", "tag", F.col("score").alias("least"))
    closer = questions.join(least, ["anchor_id", "tag"], "left").withColumn("low", F.greatest("low", "least"))
    return answers(closer, home_only=False)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the hardest negatives that are not too hard.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers of 32 bits);
    ``anchors`` has the ``vec_id`` of those to mine for. A score is the inner product with the
    anchor. Positives are the ``positives`` best other vectors of the anchor's label;
    negatives are the ``negatives`` best ones of another label whose score lies between
    ``least`` and ``most`` per cent of the positive's. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null in any column or component
    take no part; of rows with the same ``vec_id`` one counts; shorter vectors count as
    filled up with zeros. Anchors without positives or negatives have no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<int>").alias("vector"))
    rows = rows.dropna().where(F.forall("vector", lambda x: x.isNotNull()))
    rows = stored(rows.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("v")).select("vec_id", "v.label", "v.vector"), "negatives-rows")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0), width)), 1, width))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    tree = Tree(_vectors(sample).astype(np.float64) if len(sample) else np.zeros((0, width)))
    filed = stored(rows.mapInArrow(_file(tree), FILED), "negatives-leaves")
    # As many rows as the tree has ranges and leaves.
    for r in filed.mapInArrow(_measure(tree), RANGES).groupBy("node", "child", "centre", "leaf").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).collect():
        if r.leaf is not None:
            tree.parts[r.leaf] = -(-r.n // PART)
        else:
            tree.ranges.setdefault((r.node, r.child), np.zeros((2, len(tree.centres[r.node]))))[:, r.centre] = r.low, r.high
    asking = rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id").withColumnRenamed("vec_id", "anchor_id")
    open_ = asking.withColumns({"tag": F.lit(0).cast("long"), "low": F.lit(-MOST), "high": F.lit(MOST)})
    found = _best(tree, filed, open_, positives, True).select("anchor_id", F.col("vec_id").alias("tag"), F.col("score").alias("positive_score"))
    pairs = stored(found, "negatives-positives")
    windows = asking.join(pairs, "anchor_id").withColumns({
        "low": F.ceil(F.col("positive_score") * least / 100), "high": F.floor(F.col("positive_score") * most / 100),
    }).where("low <= high")
    best = _best(tree, filed, windows.drop("positive_score"), negatives, False)
    return best.join(pairs, ["anchor_id", "tag"]).select(
        "anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
