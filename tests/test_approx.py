"""Approximate views stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from fourfold.operators import records as record_ops
from fourfold.operators import transfers as ops
from fourfold.plans import tables


def test_distinct_agency_estimates(spark, sf001):
    t = tables.transfers(spark, sf001)
    exact = {r.state: r.n for r in t.where(F.col("state").isNotNull()).groupBy("state")
             .agg(F.count_distinct("agency_name").alias("n")).collect()}
    approx = {r.state: r.n_agencies_approx for r in ops.approx_agencies_per_state(t).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= max(0.05 * n, 1), state


def test_distinct_agency_estimates_on_many_names(spark):
    rows = [("TX", f"agency {i}") for i in range(20000)] + [("CA", f"agency {i % 37}") for i in range(5000)]
    df = spark.createDataFrame(rows, "state string, agency_name string")
    approx = {r.state: r.n_agencies_approx for r in ops.approx_agencies_per_state(df).collect()}
    assert abs(approx["TX"] - 20000) <= 1000 and abs(approx["CA"] - 37) <= 1.85


def test_length_quantile_ranks(spark):
    rows = [("a", i * 7 % 1000) for i in range(5000)] + [("b", 3)] + [("c", i) for i in range(11)]
    df = spark.createDataFrame(rows, "medical_specialty string, transcription_length int")
    got = {r.medical_specialty: (r.q1, r.median, r.q3) for r in record_ops.approx_length_quantiles(df).collect()}
    for spec, values in [("a", [v for s, v in rows if s == "a"]), ("b", [3]), ("c", list(range(11)))]:
        values = sorted(values)
        n = len(values)
        for p, q in zip((0.25, 0.5, 0.75), got[spec]):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, (spec, q)
            assert min(abs(i - p * n) for i in ranks) <= max(0.01 * n, 1), (spec, p, q)
