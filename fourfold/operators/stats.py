"""Exact order statistics that stay distributed when one group holds most of the rows.

Quantiles are found from cumulative counts instead of holding a group's values in one
task: values are first counted per distinct value (a map-side combined aggregate), then
split into ordered buckets that depend only on the value, so the running counts of a
very large group are computed by many tasks and stitched together with per-bucket
offsets. The result is exact: linear interpolation at 0-based position ``p * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA_STEPS = 256


def order_bucket(x: Column) -> Column:
    """A long that never decreases as ``x`` grows: sign, binary exponent and 8 mantissa bits.

    Equal values always share a bucket; a group spread over many magnitudes or a narrow
    range alike falls into many buckets.
    """
    ax = F.abs(x)
    e = F.floor(F.log2(ax))
    m = F.floor((ax / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(_MANTISSA_STEPS))
    mag = e * F.lit(_MANTISSA_STEPS) + m
    big = F.lit(1 << 40)
    return (F.when(x > 0, big + mag).when(x < 0, -big - mag).otherwise(F.lit(0))).cast("long")


def value_ranks(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct non-null value: ``cnt``, ``before`` (rows with a smaller
    value in the group) and ``n`` (rows in the group)."""
    g = list(groups)
    vc = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("cnt"))
    vc = vc.withColumn("_bucket", order_bucket(F.col(value).cast("double")))
    buckets = vc.groupBy(*g, "_bucket").agg(F.sum("cnt").alias("_bucket_n"))
    by_bucket = Window.partitionBy(*g).orderBy("_bucket")
    buckets = buckets.select(
        *g, "_bucket",
        F.coalesce(F.sum("_bucket_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy(*g)).alias("n"),
    )
    in_bucket = Window.partitionBy(*g, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = vc.withColumn("_local", F.coalesce(F.sum("cnt").over(in_bucket), F.lit(0)))
    return (local.join(buckets, [*g, "_bucket"])
            .select(*g, value, "cnt", (F.col("_offset") + F.col("_local")).alias("before"), "n"))


def _value_at(pos: Column, value: str) -> Column:
    hit = (F.col("before") <= pos) & (pos < F.col("before") + F.col("cnt"))
    return F.max(F.when(hit, F.col(value)))


def _position(p: float, method: str):
    """0-based position of quantile ``p``: ``p * (n - 1)`` (linear) or ``p * n - 0.5`` (Hazen),
    clamped to the first and last value."""
    n = F.col("n")
    if method == "linear":
        return F.lit(p) * (n - 1)
    if method == "hazen":
        return F.least(F.greatest(F.lit(p) * n - F.lit(0.5), F.lit(0.0)), (n - 1).cast("double"))
    raise ValueError(f"unknown quantile method {method!r}")


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], method: str = "linear") -> DataFrame:
    """Per group: ``n`` and each quantile of ``value``, interpolating linearly between the two
    values around the quantile's position (see :func:`_position`)."""
    g = list(groups)
    ranks = value_ranks(df, g, value)
    aggs = [F.first("n").alias("n")]
    for p, name in zip(probs, names):
        pos = _position(p, method)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [_value_at(lo, value).alias(f"_{name}_lo"), _value_at(hi, value).alias(f"_{name}_hi")]
    agg = ranks.groupBy(*g).agg(*aggs)
    out = [*g, "n"]
    for p, name in zip(probs, names):
        pos = _position(p, method)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return agg.select(*out), ranks


def box_stats(df: DataFrame, groups: Sequence[str], value: str, method: str = "linear") -> DataFrame:
    """Box-plot statistics per group: n, quartiles, whiskers at 1.5 IQR and the outlier count.

    ``whisker_low`` is the smallest value at least ``q1 - 1.5 * iqr`` and ``whisker_high``
    the largest at most ``q3 + 1.5 * iqr``; repeated values count separately. ``method``
    is ``linear`` (position ``p * (n - 1)``) or ``hazen`` (position ``p * n - 0.5``, as
    plotting libraries draw box plots).
    """
    g = list(groups)
    q, ranks = exact_quantiles(df, g, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], method)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*g, "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    v = F.col(value).cast("double")
    whiskers = (ranks.join(fences.select(*g, "_lf", "_uf"), g)
                .groupBy(*g)
                .agg(F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_low"),
                     F.max(F.when(v <= F.col("_uf"), v)).alias("whisker_high"),
                     F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col("cnt")).otherwise(0))
                     .cast("long").alias("n_outliers")))
    return (fences.join(whiskers, g)
            .select(*g, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                    "whisker_low", "whisker_high", "n_outliers"))
