"""Scoring and attribution with a boosted-tree model held as a node table.

A model is two small tables: ``model_nodes`` (one row per tree node) and
``model_features`` (feature order, scaler and base margin). Its size is bounded by
trees x 2^depth, independent of the data. Scoring walks all trees at once over arrays of
nodes, in Arrow batches, so hundreds of deep trees cost no code generation. Attribution
(TreeSHAP) runs in an Arrow-batched pandas UDF over pre-tabulated leaf tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

MODEL_VERSION = "1.0"
# Score bounds of the risk tiers: at most 40 low, 70 medium, 85 high, else critical.
TIER_BOUNDS = ((40, "low"), (70, "medium"), (85, "high"))
TOP_TIER = "critical"


class ModelError(ValueError):
    """Raised for a missing, empty or malformed model."""


@dataclass
class Node:
    node_id: int
    feature_index: int | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float
    gain: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left is None and self.right is None


@dataclass
class TreeModel:
    version: str
    feature_names: list[str]
    means: list[float]
    scales: list[float]
    base_margin: float
    trees: list[dict[int, Node]] = field(default_factory=list)
    tree_ids: list[int] = field(default_factory=list)
    tables: tuple | None = field(default=None, repr=False, compare=False)  # for attribution, once it is asked for

    @property
    def n_features(self) -> int:
        return len(self.feature_names)


def load_model(nodes: DataFrame, features: DataFrame, version: str = MODEL_VERSION) -> TreeModel:
    """Read one model version to the driver and check that it is well formed."""
    nodes = nodes.where(F.col("model_version") == version).dropDuplicates(["model_version", "tree_id", "node_id"])
    feats = features.where(F.col("model_version") == version).dropDuplicates(["model_version", "feature_index"])
    # A model's size is set by its training parameters, not by the data it scores.
    node_rows = nodes.collect()
    if not node_rows:
        raise ModelError(f"model {version!r} has no nodes")
    frows = sorted(feats.collect(), key=lambda r: r["feature_index"])
    if not frows:
        raise ModelError(f"model {version!r} has no features")
    if [r["feature_index"] for r in frows] != list(range(len(frows))):
        raise ModelError("feature indexes must run 0..n-1")
    bases = {r["base_margin"] for r in frows}
    if len(bases) != 1:
        raise ModelError("model features disagree on base_margin")
    trees: dict[int, dict[int, Node]] = {}
    for r in node_rows:
        node = Node(r["node_id"], r["feature_index"], r["threshold"], r["left_child"], r["right_child"],
                    r["leaf_value"], float(r["cover"]), r["gain"] if "gain" in r.asDict() else None)
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = node
    model = TreeModel(
        version=version,
        feature_names=[r["feature_name"] for r in frows],
        means=[float(r["mean"]) for r in frows],
        scales=[float(r["scale"]) for r in frows],
        base_margin=float(bases.pop()),
        tree_ids=sorted(trees),
        trees=[trees[t] for t in sorted(trees)],
    )
    _validate(model)
    return model


def _validate(model: TreeModel) -> None:
    for tid, tree in zip(model.tree_ids, model.trees):
        if 0 not in tree:
            raise ModelError(f"tree {tid} has no root")
        seen = set()
        stack = [0]
        while stack:
            nid = stack.pop()
            if nid in seen:
                raise ModelError(f"tree {tid} is not a tree at node {nid}")
            seen.add(nid)
            node = tree.get(nid)
            if node is None:
                raise ModelError(f"tree {tid} refers to missing node {nid}")
            if node.is_leaf:
                if node.leaf_value is None:
                    raise ModelError(f"tree {tid} leaf {nid} has no value")
            else:
                if node.left is None or node.right is None or node.threshold is None or node.feature_index is None:
                    raise ModelError(f"tree {tid} split {nid} is incomplete")
                if not 0 <= node.feature_index < model.n_features:
                    raise ModelError(f"tree {tid} split {nid} uses unknown feature {node.feature_index}")
                stack.extend([node.left, node.right])


# ----------------------------------------------------------------- scoring --

def scaled_columns(model: TreeModel, df: DataFrame) -> list[Column]:
    """(value - mean) / scale per model feature, matched by name; a missing feature counts as 0."""
    out = []
    for name, mean, scale in zip(model.feature_names, model.means, model.scales):
        value = F.col(name).cast("double") if name in df.columns else F.lit(0.0)
        out.append((value - F.lit(mean)) / F.lit(scale if scale != 0 else 1.0))
    return out


def _walk(model: TreeModel):
    """A function from a matrix of scaled features to each tree's leaf value, for any number of trees."""
    where = {(t, n): i for i, (t, n) in enumerate((t, n) for t, tree in enumerate(model.trees) for n in tree)}
    feature, left, right = (np.zeros(len(where), np.int64) for _ in range(3))
    threshold, value = np.full(len(where), np.inf), np.zeros(len(where))
    for (t, n), i in where.items():
        node = model.trees[t][n]
        if node.is_leaf:
            left[i] = right[i] = i
            value[i] = node.leaf_value
        else:
            feature[i], threshold[i] = node.feature_index, node.threshold
            left[i], right[i] = where[t, node.left], where[t, node.right]
    roots = np.array([where[t, 0] for t in range(len(model.trees))])

    def outputs(x: np.ndarray) -> np.ndarray:
        at = np.tile(roots, (len(x), 1))
        while True:
            # Null and NaN are not at or below any threshold: they go right.
            below = np.take_along_axis(x, feature[at], 1) <= threshold[at]
            new = np.where(below, left[at], right[at])
            if (new == at).all():
                return value[at]
            at = new

    return outputs


def _scored(model: TreeModel, x: list[Column], kind: DataType, finish) -> Column:
    """Apply ``finish`` to the trees' outputs of every row, in Arrow batches over node arrays."""
    outputs, rows = _walk(model), max(1, 400_000 // max(1, len(model.trees)))

    def run(*columns: pd.Series) -> pd.Series:
        data = np.stack([c.to_numpy(np.float64, na_value=np.nan) for c in columns], 1)
        return pd.Series([v for i in range(0, len(data), rows) for v in finish(outputs(data[i : i + rows]))])

    return F.pandas_udf(run, kind)(*x)


def tree_outputs(model: TreeModel, x: list[Column]) -> Column:
    """An array of the leaf values that the trees give, in tree order."""
    return _scored(model, x, ArrayType(DoubleType()), list)


def running_margins(model: TreeModel, x: list[Column]) -> Column:
    """An array of the margins after the first tree, the first two, and so on."""
    base = model.base_margin
    return _scored(model, x, ArrayType(DoubleType()), lambda out: list(np.cumsum(np.insert(out, 0, base, axis=1), axis=1)[:, 1:]))


def margin_column(model: TreeModel, x: list[Column]) -> Column:
    """The base margin plus every tree's output, added in tree order."""
    base = model.base_margin
    return _scored(model, x, DoubleType(), lambda out: np.cumsum(np.insert(out, 0, base, axis=1), axis=1)[:, -1].tolist())


def risk_tier(score: Column) -> Column:
    """Tier of a score; out-of-range scores follow the same rule."""
    expr = F.when(score <= TIER_BOUNDS[0][0], TIER_BOUNDS[0][1])
    for bound, name in TIER_BOUNDS[1:]:
        expr = expr.when(score <= bound, name)
    return expr.otherwise(TOP_TIER)


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def risk_score(prob: Column) -> Column:
    """floor(100 * probability) in double precision, without rounding first."""
    return F.floor(prob * F.lit(100.0)).cast("int")


def score_features(features: DataFrame, model: TreeModel, key: str = "user_id") -> DataFrame:
    """(key, margin, probability, risk_score, risk_tier, model_version)."""
    x = scaled_columns(model, features)
    scored = features.select(key, margin_column(model, x).alias("margin"))
    scored = scored.withColumn("probability", probability(F.col("margin")))
    scored = scored.withColumn("risk_score", risk_score(F.col("probability")))
    return scored.select(
        key, "margin", "probability", "risk_score",
        risk_tier(F.col("risk_score")).alias("risk_tier"),
        F.lit(model.version).alias("model_version"),
    )


# ------------------------------------------------------------- attribution --

@dataclass
class LeafTable:
    features: np.ndarray  # unique feature indexes on the path
    lo: np.ndarray  # the row's branch is followed when lo < x <= hi
    hi: np.ndarray
    table: np.ndarray  # (2^d, d) attributions for each pass/fail pattern


def _leaf_tables(values: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """Attributions of leaves with d path features, for every pattern of satisfied ones: (leaves, 2^d, d).

    On its path a leaf's value is a product game: v(S) = value * prod over the
    path's features of (1 if j in S and the row satisfies j's conditions, 0 if in S
    and not, z_j if not in S), z_j being the cover share of the path's branches on
    j. The Shapley value of feature i is value * (o_i - z_i) times the integral over t in
    0..1 of prod_{j != i} (z_j (1 - t) + o_j t), a polynomial of degree d - 1 that few
    Gauss points integrate exactly.
    """
    d = zero.shape[1]
    held = ((np.arange(1 << d)[:, None] >> np.arange(d)) & 1).astype(float)
    points, weights = np.polynomial.legendre.leggauss(d // 2 + 1)
    out = np.zeros((len(values), 1 << d, d))
    for t, w in zip((points + 1) / 2, weights / 2):
        factor = zero[:, None] * (1 - t) + held * t
        for i in range(d):
            out[:, :, i] += w * np.delete(factor, i, axis=2).prod(axis=2)
    return out * values[:, None, None] * (held - zero[:, None])


def tabulate_leaves(model: TreeModel) -> tuple[list[LeafTable], float]:
    """Leaf tables for TreeSHAP and the expected value v(empty set), worked out once for a model."""
    if model.tables is None:
        model.tables = _tabulate(model)
    return model.tables


def _tabulate(model: TreeModel) -> tuple[list[LeafTable], float]:
    expected, by_size = model.base_margin, {}
    for tree in model.trees:
        stack = [(0, {})]
        while stack:
            nid, path = stack.pop()
            node = tree[nid]
            if node.is_leaf:
                share = np.prod([z for _, _, z in path.values()])
                expected += float(node.leaf_value) * float(share)
                if path:
                    by_size.setdefault(len(path), []).append((float(node.leaf_value), sorted(path.items())))
                continue
            f, thr = node.feature_index, float(node.threshold)
            lo, hi, z = path.get(f, (-np.inf, np.inf, 1.0))
            for child, is_left in ((node.left, True), (node.right, False)):
                share = tree[child].cover / node.cover if node.cover else 0.0
                entry = (lo, min(hi, thr), z * share) if is_left else (max(lo, thr), hi, z * share)
                stack.append((child, {**path, f: entry}))
    leaves: list[LeafTable] = []
    for found in by_size.values():
        features = np.array([[f for f, _ in path] for _, path in found])
        lo, hi, zero = np.moveaxis(np.array([[bounds for _, bounds in path] for _, path in found], float), 2, 0)
        tables = _leaf_tables(np.array([v for v, _ in found]), zero)
        leaves += [LeafTable(*row) for row in zip(features, lo, hi, tables)]
    return leaves, expected


def _shap_kernel():
    """The per-batch TreeSHAP gather, built as a closure so it ships to Python workers by value.

    Leaves are plain tuples (features, lo, hi, table) of numpy arrays.
    """

    def shap_matrix(leaves, x, n_features):
        import numpy as np

        out = np.zeros((x.shape[0], n_features))
        for feats, lo, hi, table in leaves:
            sub = x[:, feats]
            ok = (sub > lo) & (sub <= hi)
            pattern = ok.astype(np.int64) @ (1 << np.arange(len(feats), dtype=np.int64))
            out[:, feats] += table[pattern]
        return out

    return shap_matrix


def shap_matrix(leaves: list[LeafTable], x: np.ndarray, n_features: int) -> np.ndarray:
    """Attributions for a batch of scaled rows (n x features), vectorised over rows."""
    plain = [(lf.features, lf.lo, lf.hi, lf.table) for lf in leaves]
    return _shap_kernel()(plain, x, n_features)


def shap_column(model: TreeModel, df: DataFrame) -> Column:
    """array<double> of per-feature attributions (log-odds), in model feature order."""
    leaves, _ = tabulate_leaves(model)
    shared = df.sparkSession.sparkContext.broadcast([(lf.features, lf.lo, lf.hi, lf.table) for lf in leaves])
    n = model.n_features
    kernel = _shap_kernel()

    def attribute(x: pd.DataFrame) -> pd.Series:
        import pandas

        matrix = kernel(shared.value, x.to_numpy(dtype=float), n)
        return pandas.Series(list(matrix))

    udf = F.pandas_udf(attribute, ArrayType(DoubleType()))
    x = scaled_columns(model, df)
    return udf(F.struct(*[c.alias(f"x{i}") for i, c in enumerate(x)]))


def expected_value(model: TreeModel) -> float:
    return tabulate_leaves(model)[1]


def shap_map(model: TreeModel, shap: Column) -> Column:
    names = F.array(*[F.lit(n) for n in model.feature_names])
    return F.map_from_arrays(names, shap)


def top_drivers(model: TreeModel, shap: Column, k: int = 3) -> Column:
    """Names of the k features with the largest absolute attribution; ties keep feature order."""
    entries = F.array(*[
        F.struct((F.lit(0.0) - F.abs(shap[i])).alias("key"), F.lit(i).alias("idx"), F.lit(n).alias("name"))
        for i, n in enumerate(model.feature_names)
    ])
    return F.transform(F.slice(F.array_sort(entries), 1, k), lambda e: e["name"])


def shap_attributions(features: DataFrame, model: TreeModel, key: str = "user_id") -> DataFrame:
    """(key, shap_values map, expected_value)."""
    with_shap = features.select(key, shap_column(model, features).alias("shap"))
    return with_shap.select(key, shap_map(model, F.col("shap")).alias("shap_values"),
                            F.lit(expected_value(model)).alias("expected_value"))


def global_importance(shap_values: DataFrame, model: TreeModel, n: int = 5) -> DataFrame:
    """(rank, feature, mean_abs): top n features by mean absolute attribution; ties keep feature order.

    One aggregate with a mean per feature (partial aggregation, one output row),
    then an eight-row ranking.
    """
    if not 1 <= n <= model.n_features:
        raise ValueError(f"n must be between 1 and {model.n_features}")
    means = shap_values.agg(*[
        F.coalesce(F.avg(F.abs(F.col("shap_values")[name])), F.lit(0.0)).alias(f"f{i}")
        for i, name in enumerate(model.feature_names)
    ])
    rows = means.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.lit(name).alias("feature"), F.col(f"f{i}").alias("mean_abs"))
        for i, name in enumerate(model.feature_names)
    ])).alias("r")).select("r.*")
    order = Window.orderBy(F.desc("mean_abs"), F.asc("idx"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        F.col("rank").cast("int"), "feature", "mean_abs"
    )


def gain_importance(nodes: DataFrame, features: DataFrame, version: str = MODEL_VERSION) -> DataFrame:
    """(rank, feature, importance): mean split gain per feature normalised to sum 1; ties in feature order."""
    splits = nodes.where((F.col("model_version") == version) & F.col("feature_index").isNotNull()).dropDuplicates(
        ["model_version", "tree_id", "node_id"]
    )
    gains = splits.groupBy("feature_index").agg(F.avg("gain").alias("g"))
    feats = features.where(F.col("model_version") == version).dropDuplicates(["model_version", "feature_index"])
    table = feats.select("feature_index", F.col("feature_name").alias("feature")).join(gains, "feature_index", "left")
    table = table.withColumn("g", F.coalesce("g", F.lit(0.0)))
    total = table.select(F.sum("g")).scalar()
    order = Window.orderBy(F.desc("importance"), F.asc("feature_index"))
    return (
        table.withColumn("importance", F.when(total > 0, F.col("g") / total).otherwise(F.lit(0.0)))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "feature", "importance")
    )


# Reference SQL (DuckDB): walk every tree for every account with a recursive query.
# Prefixed by the live-feature SQL as ``feats``.
SCORE_WALK_SQL = """,
md AS (SELECT DISTINCT * FROM model_nodes WHERE model_version = '1.0'),
mf AS (SELECT DISTINCT * FROM model_features WHERE model_version = '1.0'),
x AS (
  SELECT f.user_id, mf.feature_index,
         (CASE mf.feature_name
            WHEN 'days_since_last_activity' THEN f.days_since_last_activity
            WHEN 'session_count_30d' THEN f.session_count_30d
            WHEN 'songs_played_total' THEN f.songs_played_total
            WHEN 'thumbs_up_count' THEN f.thumbs_up_count
            WHEN 'thumbs_down_count' THEN f.thumbs_down_count
            WHEN 'add_to_playlist_count' THEN f.add_to_playlist_count
            WHEN 'avg_session_duration_min' THEN f.avg_session_duration_min
            WHEN 'subscription_level' THEN f.subscription_level ELSE 0.0 END - mf.mean) / mf.scale AS v
  FROM feats f, mf),
walk(user_id, tree_id, node_id) AS (
  SELECT f.user_id, t.tree_id, 0 FROM feats f, (SELECT DISTINCT tree_id FROM md) t
  UNION ALL
  SELECT w.user_id, w.tree_id, CASE WHEN x.v <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN md n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN x ON x.user_id = w.user_id AND x.feature_index = n.feature_index
  WHERE n.left_child IS NOT NULL),
margins AS (
  SELECT w.user_id, (SELECT max(base_margin) FROM mf) + sum(n.leaf_value) AS margin
  FROM walk w JOIN md n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child IS NULL GROUP BY w.user_id),
scored AS (
  SELECT user_id, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
         CAST(floor(100.0 * (1.0 / (1.0 + exp(-margin)))) AS INTEGER) AS risk_score FROM margins)
"""


def score_features_sql(live_features_sql: str) -> str:
    """DuckDB SQL scoring the rows of ``live_features_sql`` with the frozen model."""
    return (
        "WITH RECURSIVE feats AS (" + live_features_sql + ")" + SCORE_WALK_SQL
        + """SELECT user_id, margin, probability, risk_score,
       CASE WHEN risk_score <= 40 THEN 'low' WHEN risk_score <= 70 THEN 'medium'
            WHEN risk_score <= 85 THEN 'high' ELSE 'critical' END AS risk_tier, '1.0' AS model_version
FROM scored"""
    )


def tier_counts_sql(live_features_sql: str) -> str:
    return (
        "WITH RECURSIVE feats AS (" + live_features_sql + ")" + SCORE_WALK_SQL
        + """, t AS (SELECT CASE WHEN risk_score <= 40 THEN 'low' WHEN risk_score <= 70 THEN 'medium'
            WHEN risk_score <= 85 THEN 'high' ELSE 'critical' END AS tier FROM scored)
SELECT count(*) AS scored, count(*) FILTER (WHERE tier = 'critical') AS critical,
       count(*) FILTER (WHERE tier = 'high') AS high, count(*) FILTER (WHERE tier = 'medium') AS medium,
       count(*) FILTER (WHERE tier = 'low') AS low FROM t"""
    )


def tier_band_check_sql(live_features_sql: str) -> str:
    return (
        "WITH RECURSIVE feats AS (" + live_features_sql + ")" + SCORE_WALK_SQL
        + """, t AS (SELECT CASE WHEN risk_score <= 40 THEN 'low' WHEN risk_score <= 70 THEN 'medium'
            WHEN risk_score <= 85 THEN 'high' ELSE 'critical' END AS tier FROM scored),
c AS (SELECT count(*) AS n FROM t),
b AS (SELECT * FROM (VALUES ('critical', 5.0, 10.0), ('high', 15.0, 20.0), ('medium', 30.0, 40.0),
                            ('low', NULL, NULL)) v(tier, lo, hi))
SELECT b.tier, round(100.0 * (SELECT count(*) FROM t WHERE t.tier = b.tier) / greatest(c.n, 1), 1) AS pct,
       CAST(b.lo AS DOUBLE) AS lo, CAST(b.hi AS DOUBLE) AS hi,
       CASE WHEN b.lo IS NULL THEN NULL
            ELSE round(100.0 * (SELECT count(*) FROM t WHERE t.tier = b.tier) / greatest(c.n, 1), 1) BETWEEN b.lo AND b.hi
       END AS in_band
FROM b, c"""
    )


def training_scores_sql(training_sql: str) -> str:
    """DuckDB SQL: the frozen model's probability for every row of the training matrix."""
    return (
        "WITH RECURSIVE tf AS (" + training_sql + "), feats AS (SELECT \"userId\" AS user_id, * FROM tf)"
        + SCORE_WALK_SQL
        + ", labelled AS (SELECT s.user_id, s.probability, f.churn FROM scored s JOIN feats f USING (user_id))"
    )


def roc_auc_sql(training_sql: str) -> str:
    return training_scores_sql(training_sql) + """
, pairs AS (SELECT sum(CASE WHEN p.probability > n.probability THEN 1.0
                            WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS wins,
                   count(*) AS total
            FROM labelled p JOIN labelled n ON p.churn = 1 AND n.churn = 0)
SELECT CASE WHEN total > 0 THEN wins / total END AS auc, coalesce(wins / total >= 0.82, false) AS passed FROM pairs"""


def classification_metrics_sql(training_sql: str) -> str:
    return training_scores_sql(training_sql) + """
, c AS (SELECT count(*) FILTER (WHERE probability <= 0.5 AND churn = 0) AS tn,
               count(*) FILTER (WHERE probability > 0.5 AND churn = 0) AS fp,
               count(*) FILTER (WHERE probability <= 0.5 AND churn = 1) AS fn,
               count(*) FILTER (WHERE probability > 0.5 AND churn = 1) AS tp FROM labelled),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS "precision",
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT tn, fp, fn, tp, CAST("precision" AS DOUBLE) AS "precision", CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN "precision" + recall > 0 THEN 2 * "precision" * recall / ("precision" + recall) ELSE 0 END AS DOUBLE) AS f1
FROM m"""


GAIN_IMPORTANCE_SQL = """
WITH f AS (SELECT DISTINCT feature_index, feature_name FROM model_features WHERE model_version = '1.0'),
n AS (SELECT DISTINCT * FROM model_nodes WHERE model_version = '1.0'),
g AS (SELECT f.feature_index, f.feature_name, coalesce(avg(n.gain), 0) AS g
      FROM f LEFT JOIN n ON n.feature_index = f.feature_index GROUP BY 1, 2),
t AS (SELECT sum(g) AS total FROM g)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN total > 0 THEN g / total ELSE 0 END DESC, feature_index) AS INTEGER) AS rank,
       feature_name AS feature, CASE WHEN total > 0 THEN g / total ELSE 0 END AS importance
FROM g, t
"""


def early_stopping_sql(training_sql: str, patience: int = 20) -> str:
    """DuckDB SQL: AUC of every tree prefix over the training matrix and the patience scan."""
    return (
        "WITH RECURSIVE tf AS (" + training_sql + "), feats AS (SELECT \"userId\" AS user_id, * FROM tf)"
        + SCORE_WALK_SQL
        + f""",
leaves AS (SELECT w.user_id, dense_rank() OVER (ORDER BY w.tree_id) AS k, n.leaf_value
           FROM walk w JOIN md n ON n.tree_id = w.tree_id AND n.node_id = w.node_id WHERE n.left_child IS NULL),
cum AS (SELECT l.user_id, l.k, f.churn,
               (SELECT max(base_margin) FROM mf) + sum(l.leaf_value) OVER (PARTITION BY l.user_id ORDER BY l.k) AS margin
        FROM leaves l JOIN feats f USING (user_id)),
auc AS (SELECT p.k, sum(CASE WHEN p.margin > n.margin THEN 1.0 WHEN p.margin = n.margin THEN 0.5 ELSE 0.0 END) / count(*) AS auc
        FROM cum p JOIN cum n ON p.k = n.k AND p.churn = 1 AND n.churn = 0 GROUP BY p.k),
scan AS (SELECT k, auc, max(auc) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best FROM auc),
imp AS (SELECT k, auc, (prev_best IS NULL OR auc > prev_best) AS improved FROM scan),
marks AS (SELECT k, auc, improved,
                 max(CASE WHEN improved THEN k END) OVER (ORDER BY k ROWS UNBOUNDED PRECEDING) AS last_imp FROM imp),
ev AS (SELECT * FROM marks WHERE k <= coalesce((SELECT min(k) FROM marks WHERE k - last_imp >= {int(patience)}), 1000000000))
SELECT CAST(k AS INTEGER) AS "round", auc, k = (SELECT max(k) FROM ev WHERE improved) AS is_best FROM ev"""
    )
