"""Exact running sums and order statistics without a single-task window.

A window ordered over a whole table (or partitioned by a two-valued label) runs in
one task. Here the order column is cut into ranges by approximate quantiles (a
bounded sketch per key), each row gets its range, range totals are summed into
offsets on a table of keys x ranges rows, and only rows inside one range are
ordered together. The result is exact; the approximation only balances tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.ranges import count_below

MIN_RANGES = 64


def default_ranges(df: DataFrame) -> int:
    """Ranges per key: at least 64, and as many as the session's shuffle partitions."""
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(MIN_RANGES))
    try:
        return max(MIN_RANGES, int(configured))
    except ValueError:
        return MIN_RANGES


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    weights: list[str],
    tie_break: list[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``{w}_before`` for each weight: the sum of w over rows of the same keys ordered before this one.

    Rows are ordered by ``order`` then ``tie_break``; rows tied on all of them are
    ordered arbitrarily, so pre-aggregate to unique order values when ties matter.
    ``keys`` must have few distinct values (features, rounds, classes).
    """
    tie_break = tie_break or []
    ranges = ranges or default_ranges(df)
    if not keys:
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
        return running_totals(df, keys, order, weights, tie_break, ranges).drop("_all")
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(order, fractions, 10_000).alias("_bounds"))
    # Broadcast sizes here are keys x ranges (a few thousand rows), whatever the row count.
    ranged = df.join(F.broadcast(bounds), keys, "inner")
    ranged = ranged.withColumn(
        "_range", count_below(F.col("_bounds"), ranges, F.col(order))
    ).drop("_bounds")
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    offsets_window = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_t_{w}").over(offsets_window), F.lit(0)).alias(f"_o_{w}") for w in weights],
    )
    inner = Window.partitionBy(*keys, "_range").orderBy(order, *tie_break).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), [*keys, "_range"], "inner")
    for w in weights:
        out = out.withColumn(f"{w}_before", F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inner), F.lit(0)))
    return out.drop("_range", *[f"_o_{w}" for w in weights])


def value_histogram(long_values: DataFrame, keys: list[str], value: str, extra_sums: list[str] | None = None) -> DataFrame:
    """(keys, value, n, sums...): one row per distinct value, with partial aggregation."""
    extra_sums = extra_sums or []
    return long_values.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in extra_sums]
    )


def exact_percentiles(
    long_values: DataFrame, keys: list[str], value: str, percentiles: list[float], extra_sums: list[str] | None = None
) -> DataFrame:
    """(keys, percentile, value, at_or_below_n, at_or_below_{sums}) with linear interpolation.

    The p-th percentile sits at position (n - 1) * p / 100 of the sorted values, as
    NumPy's default. ``at_or_below_*`` are the totals over rows whose value is <= the
    percentile value, compared unrounded.
    """
    extra_sums = extra_sums or []
    hist = value_histogram(long_values, keys, value, extra_sums)
    ranked = running_totals(hist, keys, value, ["n", *extra_sums])
    sizes = hist.groupBy(*keys).agg(F.sum("n").alias("_size"))
    targets = sizes.withColumn("percentile", F.explode(F.array(*[F.lit(float(p)) for p in percentiles])))
    targets = targets.withColumn("_pos", (F.col("_size") - 1) * F.col("percentile") / F.lit(100.0))
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    # The distinct value holding rank r is the one with n_before <= r < n_before + n.
    cum_cols = [F.col(f"{c}_before") + F.col(c) for c in ["n", *extra_sums]]

    def holder(rank_col: str, tag: str) -> DataFrame:
        joined = ranked.join(F.broadcast(targets), keys, "inner").where(
            (F.col("n_before") <= F.col(rank_col)) & (F.col(rank_col) < F.col("n_before") + F.col("n"))
        )
        return joined.select(
            *keys, "percentile", "_pos", "_lo",
            F.col(value).alias(f"{tag}_v"),
            *[c.alias(f"{tag}_cum_{name}") for c, name in zip(cum_cols, ["n", *extra_sums])],
        )

    lo = holder("_lo", "lo")
    hi = holder("_hi", "hi").drop("_pos", "_lo")
    both = lo.join(hi, [*keys, "percentile"], "inner")
    frac = F.col("_pos") - F.col("_lo")
    v = F.col("lo_v") + frac * (F.col("hi_v") - F.col("lo_v"))
    both = both.withColumn("value", F.when(frac == 0, F.col("lo_v")).otherwise(v))
    use_hi = F.col("value") >= F.col("hi_v")
    return both.select(
        *keys, "percentile", "value",
        *[F.when(use_hi, F.col(f"hi_cum_{c}")).otherwise(F.col(f"lo_cum_{c}")).alias(f"at_or_below_{c}")
          for c in ["n", *extra_sums]],
    )
