"""Generic building blocks: size-checked broadcast, top-k with ranks, scaling to a maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def lookup(df: DataFrame) -> DataFrame:
    """A lookup table for a join, left to Spark's size-based join selection.

    The planner broadcasts it only while its size statistics stay under
    ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks the real
    size at run time); a lookup that has grown past the threshold is joined with a
    shuffle instead. No extra job runs to check the size.
    """
    return df


def exact_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """The sum of amounts as a double that doesn't depend on the order of the rows, over a window if one is given.

    Amounts are added as decimals with twelve places, and huge ones without, so equal totals stay equal however the
    rows are spread. Those that neither holds exactly (beyond 28 digits, or with more places) are added as doubles beside them.
    """
    value = (F.col(c) if isinstance(c, str) else c).cast("double")
    left, sums = F.lit(True), []
    for exact in (value.try_cast("decimal(28,12)"), value.try_cast("decimal(28,0)")):
        fits = F.coalesce(exact.cast("double") == value, F.lit(False))
        sums.append(F.sum(F.when(left & fits, exact)))
        left = left & ~fits
    sums.append(F.sum(F.when(left, value)))
    found = [(x.over(over) if over else x).cast("double") for x in sums]
    total = found[0]
    for x in found[1:]:
        total = F.when(total.isNull(), x).when(x.isNull(), total).otherwise(total + x)
    return total


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``order`` must end in a unique key so that ties resolve the same way on every run.
    Spark plans this as a per-partition top-k followed by one small merge; the rank is
    numbered over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def keep_top_groups(df: DataFrame, key: str, k: int, measure: Column, measure_name: str = "_measure",
                    descending: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the ``k`` groups with the largest ``measure``.

    Ties go to the smaller key. The chosen keys are at most ``k`` rows, so they are
    broadcast into a semi join and the big side is never shuffled for the filter.
    """
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(measure.alias(measure_name))
    m = F.col(measure_name)
    chosen = top_k(totals, k, [m.desc() if descending else m.asc(), F.col(key).asc()], rank_col=None)
    return df.join(F.broadcast(chosen.select(key)), key, "left_semi")


def keep_top_groups_small(df: DataFrame, key: str, k: int, measure: str) -> DataFrame:
    """Like :func:`keep_top_groups` for an already aggregated, small table, in one pass.

    Group totals and their ranking are window functions over the small table, so the
    aggregate that produced it is computed once instead of once per branch.
    """
    rows = df.where(F.col(key).isNotNull())
    rows = rows.withColumn("_group_total", exact_sum(measure, Window.partitionBy(key)))
    # One row per aggregated cell: the unpartitioned ranking window sees a small table.
    rank = F.dense_rank().over(Window.orderBy(F.col("_group_total").desc(), F.col(key).asc()))
    return rows.withColumn("_group_rank", rank).where(F.col("_group_rank") <= k).drop("_group_total", "_group_rank")


def scaled_to_max(measure: str, max_col: Column, scale: float = 100.0, not_positive: float | None = 0.0) -> Column:
    """``scale * measure / max`` where the maximum is positive; else ``not_positive``."""
    ratio = F.lit(scale) * F.col(measure) / max_col
    if not_positive is None:
        return F.when(max_col > 0, ratio)
    return F.when(max_col > 0, ratio).otherwise(F.lit(not_positive))


def isin_or_all(c: Column, values) -> Column | None:
    """``c IN values``, or ``None`` (no filter) when ``values`` is absent or empty."""
    if values is None:
        return None
    values = list(values)
    if not values:
        return None
    return c.isin(values)


def where_all(df: DataFrame, *conds: Column | None) -> DataFrame:
    """Apply every condition that is not ``None`` with AND."""
    for c in conds:
        if c is not None:
            df = df.where(c)
    return df
