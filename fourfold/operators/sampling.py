"""Seeded, exact and partition-independent draws.

Every draw orders rows by an ``md5`` of the seed, a purpose and the row's key, so the
same beats are chosen on every run and every partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.keys import seeded_order

# Hex digits of the order hash used to bucket rows for an exact split: 16**4 buckets.
_SPLIT_BUCKET_DIGITS = 4


def sample_per_group(df: DataFrame, groups: Sequence[str], key: str, n: int, seed: int,
                     purpose: str = "sample", index_col: str = "sample_idx") -> DataFrame:
    """``min(n, size)`` rows per group without replacement, numbered 0 to count - 1.

    ``row_number() <= n`` over a window lets Spark keep only the first ``n`` rows per group
    in every map task before the shuffle, so a very large group never moves whole.
    """
    h = seeded_order(seed, purpose, F.col(key))
    w = Window.partitionBy(*groups).orderBy(F.col("_h"), F.col(key))
    # The filter must compare the row number itself for Spark to limit each group per task.
    return (df.withColumn("_h", h)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .withColumn(index_col, (F.col("_rn") - 1).cast("int"))
            .drop("_h", "_rn"))


def exact_split(df: DataFrame, key: str, fraction: float, seed: int, purpose: str = "split",
                first: str = "train", rest: str = "test", split_col: str = "split") -> DataFrame:
    """Label exactly ``floor(fraction * n)`` rows ``first`` and the others ``rest``.

    Rows are ranked by a seeded hash without a global sort: the hash prefix buckets rows
    evenly, bucket counts give running offsets over a table of at most 65,536 rows, and
    only the row number inside a bucket is computed per row.
    """
    h = seeded_order(seed, purpose, F.col(key))
    rows = df.withColumn("_h", h).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, _SPLIT_BUCKET_DIGITS), 16, 10).cast("int"))
    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    everything = Window.partitionBy()
    counts = counts.select(
        "_bucket",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.floor(F.lit(fraction) * F.sum("_cnt").over(everything)).alias("_cut"),
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("_h", key)
    ranked = rows.withColumn("_local", F.row_number().over(in_bucket) - 1)
    # The bucket table is bounded by 16**4 rows, so broadcasting it is always safe.
    joined = ranked.join(F.broadcast(counts), "_bucket")
    pos = F.col("_offset") + F.col("_local")
    return (joined.withColumn(split_col, F.when(pos < F.col("_cut"), F.lit(first)).otherwise(F.lit(rest)))
            .drop("_h", "_bucket", "_offset", "_local", "_cut"))


def seeded_position(seed: int, purpose: str, key: Column) -> Column:
    """An order key for shuffling rows reproducibly."""
    return seeded_order(seed, purpose, key)
