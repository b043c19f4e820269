"""Churn indicator profiling over the per-user training matrix.

Inputs are one row per user (the eight features plus ``churn``). Statistics per
feature come from a long (feature, value) form so that one aggregation serves all
eight; order statistics use the range-bucketed exact ranking in ``ranking``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.features import FEATURE_NAMES
from churnwise.operators.ranking import exact_percentiles

PERCENTILES = (10, 25, 50, 75, 90)
GROUPS = ("churned", "active", "all")
TOP_INDICATORS = 5


def long_features(features: DataFrame, names=FEATURE_NAMES) -> DataFrame:
    """(feature, feature_index, value, churn) rows: the matrix unpivoted."""
    return features.select(
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("feature"), F.lit(i).alias("feature_index"), F.col(n).cast("double").alias("value"))
            for i, n in enumerate(names)
        ])).alias("f"),
        F.col("churn").cast("int").alias("churn"),
    ).select("f.*", "churn")


def _feature_spine(spark, names=FEATURE_NAMES) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, feature_index int")


def feature_statistics(features: DataFrame) -> DataFrame:
    """(feature, grp, n, mean, median, std, min_all, max_all); an empty group gives n 0 and zeros."""
    lf = long_features(features).withColumn(
        "grp", F.explode(F.array(F.when(F.col("churn") == 1, "churned").otherwise("active"), F.lit("all")))
    )
    moments = lf.groupBy("feature", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    medians = exact_percentiles(lf, ["feature", "grp"], "value", [50.0]).select(
        "feature", "grp", F.col("value").alias("median")
    )
    bounds = lf.where(F.col("grp") == "all").groupBy("feature").agg(
        F.min("value").alias("min_all"), F.max("value").alias("max_all")
    )
    spine = _feature_spine(features.sparkSession).withColumn("grp", F.explode(F.array(*[F.lit(g) for g in GROUPS])))
    out = spine.join(moments, ["feature", "grp"], "left").join(medians, ["feature", "grp"], "left").join(
        bounds, "feature", "left"
    )
    return out.select(
        "feature", "grp",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.coalesce("median", F.lit(0.0)).alias("median"),
        F.coalesce("std", F.lit(0.0)).alias("std"),
        F.coalesce("min_all", F.lit(0.0)).alias("min_all"),
        F.coalesce("max_all", F.lit(0.0)).alias("max_all"),
    )


def churn_by_percentile(features: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """(feature, percentile, value, churn_rate): cumulative churn at or below each exact percentile."""
    lf = long_features(features)
    pct = exact_percentiles(lf, ["feature"], "value", [float(p) for p in percentiles], extra_sums=["churn"])
    return pct.select(
        "feature",
        F.col("percentile").cast("int").alias("percentile"),
        "value",
        F.coalesce(F.try_divide(F.col("at_or_below_churn"), F.col("at_or_below_n")), F.lit(0.0)).alias("churn_rate"),
    )


def churn_by_percentile_approx(features: DataFrame, percentiles=PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error about 1 / accuracy of n), churn rates exact for the returned values.

    ``percentile_approx`` keeps a bounded sketch per feature. The churn rate at each
    returned value is one conditional aggregation against the eight-row table of
    thresholds, broadcast.
    """
    lf = long_features(features)
    last = max(0, features.count() - 1)
    # A percentile lies between two neighbouring ranks; each is asked for at the middle of its share.
    places = [last * p / 100.0 for p in percentiles]
    ranks = [r for x in places for r in (math.floor(x), min(last, math.floor(x) + 1))]
    sketch = lf.groupBy("feature").agg(F.percentile_approx("value", [(r + 0.5) / (last + 1) for r in ranks], accuracy).alias("vals"))
    between = lambda i, x: F.get("vals", F.lit(2 * i)) + (F.get("vals", F.lit(2 * i + 1)) - F.get("vals", F.lit(2 * i))) * (x % 1)
    cuts = F.array(*[F.struct(F.lit(int(p)).alias("percentile"), between(i, x).alias("value")) for i, (p, x) in enumerate(zip(percentiles, places))])
    thresholds = sketch.select("feature", F.inline(cuts))
    # Broadcast size: features x percentiles (8 x 5) rows.
    joined = lf.join(F.broadcast(thresholds.select("feature", "percentile", F.col("value").alias("cut"))), "feature")
    rates = joined.groupBy("feature", "percentile").agg(
        F.count_if(F.col("value") <= F.col("cut")).alias("n_le"),
        F.sum(F.when(F.col("value") <= F.col("cut"), F.col("churn")).otherwise(0)).alias("churn_le"),
    )
    return thresholds.join(rates, ["feature", "percentile"], "left").select(
        "feature",
        F.col("percentile").cast("int"),
        "value",
        F.coalesce(F.try_divide(F.col("churn_le"), F.col("n_le")), F.lit(0.0)).alias("churn_rate"),
    )


def mean_difference(features: DataFrame) -> DataFrame:
    """(feature, difference): churned mean minus active mean; an empty group's mean is 0."""
    lf = long_features(features)
    means = lf.groupBy("feature", "feature_index").agg(
        F.coalesce(F.avg(F.when(F.col("churn") == 1, F.col("value"))), F.lit(0.0)).alias("m1"),
        F.coalesce(F.avg(F.when(F.col("churn") == 0, F.col("value"))), F.lit(0.0)).alias("m0"),
    )
    spine = _feature_spine(features.sparkSession)
    return spine.join(means.drop("feature_index"), "feature", "left").select(
        "feature", (F.coalesce("m1", F.lit(0.0)) - F.coalesce("m0", F.lit(0.0))).alias("difference")
    )


def feature_correlation(features: DataFrame) -> DataFrame:
    """(feature, r): Pearson r with the label from population moments; 0 when either side is constant.

    ``corr`` raises on a constant column under ANSI mode, so r is covariance over
    the product of deviations with a guarded division.
    """
    lf = long_features(features)
    stats = lf.groupBy("feature").agg(
        F.covar_pop("value", F.col("churn").cast("double")).alias("cov"),
        F.stddev_pop("value").alias("sx"),
        F.stddev_pop(F.col("churn").cast("double")).alias("sy"),
    )
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy"))).otherwise(0.0)
    spine = _feature_spine(features.sparkSession)
    return spine.join(stats, "feature", "left").select("feature", F.coalesce(r, F.lit(0.0)).alias("r"))


def risk_multiplier(features: DataFrame) -> DataFrame:
    """(feature, multiplier): churn rate at or above the median over the overall rate, 3 places; 1.0 if nobody churned."""
    lf = long_features(features)
    medians = exact_percentiles(lf, ["feature"], "value", [50.0]).select("feature", F.col("value").alias("m"))
    joined = lf.join(F.broadcast(medians), "feature")  # one row per feature
    rates = joined.groupBy("feature").agg(
        F.avg("churn").alias("overall"),
        F.avg(F.when(F.col("value") >= F.col("m"), F.col("churn"))).alias("upper"),
    )
    mult = F.when(F.col("overall") > 0, F.round(F.coalesce(F.col("upper"), F.lit(0.0)) / F.col("overall"), 3)).otherwise(1.0)
    spine = _feature_spine(features.sparkSession)
    return spine.join(rates, "feature", "left").select("feature", F.coalesce(mult, F.lit(1.0)).alias("multiplier"))


def insight_text(r: F.Column) -> F.Column:
    """'Correlates positively|negatively with churn (r=+0.123).'; zero reads as negative."""
    direction = F.when(r > 0, "positively").otherwise("negatively")
    return F.format_string("Correlates %s with churn (r=%s).", direction, signed3(r))


def signed3(x: F.Column) -> F.Column:
    """A number with an explicit sign and three decimals (half-even on exact ties)."""
    return F.concat(F.when(x < 0, "-").otherwise("+"), F.format_number(F.abs(F.bround(x, 3)), 3))


def top_indicators(correlation: DataFrame, multiplier: DataFrame, k: int = TOP_INDICATORS) -> DataFrame:
    """(rank, feature, r, risk_multiplier, insight) for the k features with the largest |r|; ties in feature order."""
    spine = _feature_spine(correlation.sparkSession)
    table = spine.join(correlation, "feature").join(multiplier, "feature")
    order = Window.orderBy(F.desc(F.abs("r")), F.asc("feature_index"))
    ranked = table.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "rank", "feature", "r", F.col("multiplier").alias("risk_multiplier"), insight_text(F.col("r")).alias("insight")
    )


def _over_training(sql_body: str) -> str:
    from churnwise.operators.features import TRAINING_FEATURES_SQL

    long_rows = " UNION ALL ".join(
        f"SELECT '{n}' AS feature, {i} AS feature_index, CAST({n} AS DOUBLE) AS value, churn FROM tf"
        for i, n in enumerate(FEATURE_NAMES)
    )
    return f"WITH tf AS ({TRAINING_FEATURES_SQL}), lf AS ({long_rows}) {sql_body}"


# Reference SQL (DuckDB) over the training matrix, used by the tests.
MEAN_DIFFERENCE_SQL = _over_training("""
SELECT feature, coalesce(avg(value) FILTER (WHERE churn = 1), 0) - coalesce(avg(value) FILTER (WHERE churn = 0), 0) AS difference
FROM lf GROUP BY feature
""")

FEATURE_CORRELATION_SQL = _over_training("""
SELECT feature, CASE WHEN stddev_pop(value) > 0 AND stddev_pop(CAST(churn AS DOUBLE)) > 0
                     THEN covar_pop(value, CAST(churn AS DOUBLE)) / (stddev_pop(value) * stddev_pop(CAST(churn AS DOUBLE)))
                     ELSE 0 END AS r
FROM lf GROUP BY feature
""")

FEATURE_STATISTICS_SQL = _over_training("""
, g AS (SELECT feature, CASE WHEN churn = 1 THEN 'churned' ELSE 'active' END AS grp, value FROM lf
        UNION ALL SELECT feature, 'all', value FROM lf),
s AS (SELECT feature, grp, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             stddev_pop(value) AS std FROM g GROUP BY 1, 2),
b AS (SELECT feature, min(value) AS min_all, max(value) AS max_all FROM lf GROUP BY 1),
spine AS (SELECT DISTINCT feature, grp FROM lf, (VALUES ('churned'), ('active'), ('all')) v(grp))
SELECT spine.feature, spine.grp, coalesce(n, 0) AS n, coalesce(mean, 0) AS mean, coalesce(median, 0) AS median,
       coalesce(std, 0) AS std, min_all, max_all
FROM spine LEFT JOIN s USING (feature, grp) JOIN b USING (feature)
""")

CHURN_BY_PERCENTILE_SQL = _over_training("""
, q0 AS (SELECT feature, quantile_cont(value, [0.1, 0.25, 0.5, 0.75, 0.9]) AS qs FROM lf GROUP BY 1),
q AS (SELECT feature, unnest([10, 25, 50, 75, 90]) AS percentile, unnest(qs) AS value FROM q0)
SELECT q.feature, q.percentile, q.value,
       coalesce((SELECT avg(CAST(churn AS DOUBLE)) FROM lf WHERE lf.feature = q.feature AND lf.value <= q.value), 0) AS churn_rate
FROM q
""")

RISK_MULTIPLIER_SQL = _over_training("""
, m AS (SELECT feature, quantile_cont(value, 0.5) AS med, avg(CAST(churn AS DOUBLE)) AS overall FROM lf GROUP BY 1)
SELECT m.feature,
       CASE WHEN overall > 0 THEN round(coalesce((SELECT avg(CAST(churn AS DOUBLE)) FROM lf
                                                   WHERE lf.feature = m.feature AND lf.value >= m.med), 0) / overall, 3)
            ELSE 1.0 END AS multiplier
FROM m
""")

TOP_INDICATORS_SQL = _over_training("""
, r AS (SELECT feature, min(feature_index) AS idx,
               CASE WHEN stddev_pop(value) > 0 AND stddev_pop(CAST(churn AS DOUBLE)) > 0
                    THEN covar_pop(value, CAST(churn AS DOUBLE)) / (stddev_pop(value) * stddev_pop(CAST(churn AS DOUBLE)))
                    ELSE 0 END AS r
        FROM lf GROUP BY feature),
m AS (SELECT feature, quantile_cont(value, 0.5) AS med, avg(CAST(churn AS DOUBLE)) AS overall FROM lf GROUP BY 1),
mu AS (SELECT m.feature,
              CASE WHEN overall > 0 THEN round(coalesce((SELECT avg(CAST(churn AS DOUBLE)) FROM lf
                                                          WHERE lf.feature = m.feature AND lf.value >= m.med), 0) / overall, 3)
                   ELSE 1.0 END AS multiplier FROM m),
ranked AS (SELECT r.feature, r.r, mu.multiplier, row_number() OVER (ORDER BY abs(r.r) DESC, r.idx) AS rank
           FROM r JOIN mu USING (feature))
SELECT CAST(rank AS INTEGER) AS rank, feature, r, multiplier AS risk_multiplier,
       printf('Correlates %s with churn (r=%+.3f).', CASE WHEN r > 0 THEN 'positively' ELSE 'negatively' END, r) AS insight
FROM ranked WHERE rank <= 5
""")
