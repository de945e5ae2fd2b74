"""Results must not depend on partitioning, and skew-safe statistics must stay exact."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fourfold.operators.stats import box_stats, order_bucket


def numpy_box(values):
    v = np.sort(np.asarray(values, dtype=float))
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return (len(v), q1, med, q3, v[v >= lo].min(), v[v <= hi].max(), int(((v < lo) | (v > hi)).sum()))


def test_box_stats_exact_with_one_dominant_group(spark):
    rng = np.random.default_rng(11)
    big = np.concatenate([rng.lognormal(3, 1.5, 6000), np.round(rng.normal(0, 5, 3000), 1), [0.0] * 50, [-1e6, 1e9]])
    small = [1.0, 2.0, 3.0, 4.0]
    rows = [("big", float(v)) for v in big] + [("small", v) for v in small] + [("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for shaped in (df, df.repartition(13), df.repartition(3, "g")):
        got = {r.g: (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers)
               for r in box_stats(shaped, ["g"], "v").collect()}
        for g, values in [("big", big), ("small", small), ("one", [7.0])]:
            assert got[g] == pytest.approx(numpy_box(values), rel=1e-12, abs=1e-9)
    assert got["small"][1] == 1.75


def test_box_stats_on_integers(spark):
    df = spark.createDataFrame([("a", i % 17) for i in range(1000)] + [("a", 500)], "g string, v int")
    r = box_stats(df, ["g"], "v").collect()[0]
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == pytest.approx(
        numpy_box([i % 17 for i in range(1000)] + [500]))


def test_order_buckets_never_decrease(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(0, 1, 500), rng.lognormal(0, 20, 500), -rng.lognormal(0, 20, 500),
                             [0.0, 1.0, 2.0, 4.0, 8.0, 0.5, 0.25, 1e-300, -1e-300, 1e300, -1e300, 3.0, 7.999999999]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    rows = df.select("v", order_bucket(F.col("v")).alias("b")).orderBy("v").collect()
    buckets = [r.b for r in rows]
    assert buckets == sorted(buckets)


def test_hazen_quartiles(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)], "g string, v double")
    r = box_stats(df, ["g"], "v", method="hazen").collect()[0]
    assert (r.q1, r.median, r.q3) == (1.5, 2.5, 3.5)
    one = box_stats(spark.createDataFrame([("a", 5.0)], "g string, v double"), ["g"], "v", method="hazen").collect()[0]
    assert (one.q1, one.median, one.q3) == (5.0, 5.0, 5.0)
