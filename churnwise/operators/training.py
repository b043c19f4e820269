"""Model training and evaluation on the per-user training matrix.

Splitting, scaling, weighting and evaluation are DataFrame operations; ``boosting`` fits
the trees.
Ranks (for the split and for AUC) use the range-bucketed running totals of
``ranking`` instead of a window over a whole class or a whole score column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.features import FEATURE_NAMES
from churnwise.operators.ranking import running_totals

TEST_FRACTION = 0.2
SEED = 42
AUC_TARGET = 0.82
PATIENCE = 20


# ------------------------------------------------------------------ split --

def split_quotas(class_sizes: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test users per class: floor shares of ceil(fraction * n), remainders to the largest fractions (churn 1 first)."""
    n = sum(class_sizes.values())
    t = math.ceil(test_fraction * n - 1e-12)
    exact = {c: t * k / n if n else 0.0 for c, k in class_sizes.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    order = sorted(class_sizes, key=lambda c: (-(exact[c] - quotas[c]), -c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(features: DataFrame, key: str = "userId", label: str = "churn",
                     test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' / 'test'): a seeded choice of exactly the quota of test users per class.

    Users are ordered within their class by a seeded 64-bit hash of the key; the
    first quota users are test. Class sizes (two numbers) come to the driver.
    """
    sizes = {int(r[label]): int(r["n"]) for r in features.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(sizes, test_fraction)
    hashed = features.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key).cast("string"))).withColumn("_one", F.lit(1))
    ranked = running_totals(hashed, [label], "_h", ["_one"], tie_break=[key])
    quota = F.element_at(F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]), F.col(label))
    return ranked.withColumn("split", F.when(F.col("_one_before") < quota, "test").otherwise("train")).drop(
        "_h", "_one", "_one_before"
    )


# ---------------------------------------------------------------- scaling --

def fit_scaler(split_features: DataFrame, names=FEATURE_NAMES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per feature over train rows; a deviation of 0 becomes 1."""
    train = split_features.where(F.col("split") == "train")
    row = train.agg(*[F.avg(n).alias(f"m_{n}") for n in names], *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    out = {}
    for n in names:
        mean = float(row[f"m_{n}"] or 0.0)
        sd = float(row[f"s_{n}"] or 0.0)
        out[n] = (mean, sd if sd > 0 else 1.0)
    return out


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    out = df
    for n, (mean, sd) in scaler.items():
        out = out.withColumn(n, (F.col(n) - F.lit(mean)) / F.lit(sd))
    return out


def standardize(split_features: DataFrame, names=FEATURE_NAMES):
    """(scaled rows, scaler): features centred and divided by train-only population deviations."""
    scaler = fit_scaler(split_features, names)
    return apply_scaler(split_features, scaler), scaler


# ---------------------------------------------------------------- weights --

def class_weights(split_features: DataFrame, label: str = "churn") -> DataFrame:
    """One row: train positives, negatives and pos_weight = negatives / max(1, positives)."""
    train = split_features.where(F.col("split") == "train")
    counts = train.agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    return counts.withColumn("pos_weight", F.col("negatives") / F.greatest(F.col("positives"), F.lit(1)).cast("double"))


def with_weights(split_features: DataFrame, pos_weight: float, label: str = "churn") -> DataFrame:
    return split_features.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(1.0))


# ------------------------------------------------------------- evaluation --

def roc_auc(scored: DataFrame, label: str = "churn", score: str = "probability", keys: list[str] | None = None) -> DataFrame:
    """(keys..., auc): chance a churned user outscores an active one, ties counting one half.

    Users are reduced to one row per distinct score with positive and negative
    counts; running negative counts below each score come from range-bucketed
    totals. Null when a class is empty.
    """
    keys = keys or []
    hist = scored.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    if not keys:
        hist = hist.withColumn("_all", F.lit(0))
        k = ["_all"]
    else:
        k = keys
    ranked = running_totals(hist, k, "_s", ["neg"])
    out = ranked.groupBy(*k).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.lit(0.5) * F.col("neg"))).alias("u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p") * F.col("n")))
    return out.select(*keys, auc.alias("auc"))


def auc_check(auc: DataFrame) -> DataFrame:
    return auc.select("auc", F.coalesce(F.col("auc") >= AUC_TARGET, F.lit(False)).alias("passed"))


def classification_metrics(scored: DataFrame, label: str = "churn", prob: str = "probability") -> DataFrame:
    """One row: tn, fp, fn, tp at probability > 0.5, with precision, recall and F1 (0 when undefined)."""
    pred = F.col(prob) > 0.5
    pos = F.col(label) == 1
    c = scored.agg(
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(pred & pos).alias("tp"),
    )
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    c = c.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return c.withColumn("f1", f1.cast("double"))


def pick_best_round(aucs: list[tuple[int, float | None]], patience: int = PATIENCE) -> tuple[list[tuple[int, float | None]], int]:
    """Scan rounds upward; stop after ``patience`` rounds without a strictly higher AUC. Returns (evaluated, best)."""
    best_k, best_auc, since = None, None, 0
    evaluated = []
    for k, auc in sorted(aucs):
        evaluated.append((k, auc))
        if best_k is None or (auc is not None and (best_auc is None or auc > best_auc)):
            best_k, best_auc, since = k, auc, 0
        else:
            since += 1
            if since >= patience:
                break
    return evaluated, best_k


def class_weights_sql(training_sql: str, test_fraction: float = TEST_FRACTION) -> str:
    """DuckDB SQL for the train class counts implied by the split's quota rule, and the weight."""
    return f"""
WITH tf AS ({training_sql}),
c AS (SELECT churn, count(*) AS n_c FROM tf GROUP BY churn),
tot AS (SELECT sum(n_c) AS n, CAST(ceil({test_fraction} * sum(n_c) - 1e-12) AS BIGINT) AS t FROM c),
q AS (SELECT churn, n_c, floor(t * n_c / n) AS base, t * n_c / n - floor(t * n_c / n) AS frac FROM c, tot),
o AS (SELECT *, row_number() OVER (ORDER BY frac DESC, churn DESC) AS pos FROM q),
quota AS (SELECT churn, n_c, base + CASE WHEN pos <= (SELECT t FROM tot) - (SELECT sum(base) FROM q) THEN 1 ELSE 0 END AS test_n FROM o)
SELECT CAST(coalesce(sum(n_c - test_n) FILTER (WHERE churn = 1), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(n_c - test_n) FILTER (WHERE churn = 0), 0) AS BIGINT) AS negatives,
       coalesce(sum(n_c - test_n) FILTER (WHERE churn = 0), 0)
         / greatest(coalesce(sum(n_c - test_n) FILTER (WHERE churn = 1), 0), 1) AS pos_weight
FROM quota
"""
