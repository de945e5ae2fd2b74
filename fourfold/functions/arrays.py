"""Array expressions over signals, evaluated inside whole-stage code generation.

Per-signal constants (minimum, maximum, length) are bound by the caller as
columns before the lambdas run, so each lambda stays linear in the signal length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def moving_average(arr: Column, window: int) -> Column:
    """Centred, zero-padded moving average with the input's length.

    Element ``i`` sums positions ``i - window // 2`` to ``i + (window - 1) // 2``,
    counting positions outside the array as 0, and divides by ``window`` also at
    the edges. Terms are added in ascending offset order. Null or empty gives null.
    """
    offsets = range(-(window // 2), (window - 1) // 2 + 1)

    def body(_v, i):
        total = None
        for d in offsets:
            term = F.coalesce(F.get(arr, i + d), F.lit(0.0))
            total = term if total is None else total + term
        return total / F.lit(float(window))

    return F.when(F.size(arr) > 0, F.transform(arr, body))


def min_max_scale(arr: Column, lo: Column, hi: Column, eps: float = 1e-8) -> Column:
    """``(x - lo) / (hi - lo)`` per element when ``hi - lo >= eps``, else the array unchanged.

    ``lo`` and ``hi`` should be columns already holding the array's minimum and maximum.
    """
    scaled = F.transform(arr, lambda x: (x - lo) / (hi - lo))
    return F.when(F.size(arr) > 0, F.when(hi - lo >= F.lit(eps), scaled).otherwise(arr))


def trim_edges(arr: Column, head: int, tail: int) -> Column:
    """Drop ``head`` leading samples, then ``tail`` trailing ones if more than ``tail`` remain."""
    rest = F.greatest(F.size(arr) - F.lit(head), F.lit(0))
    keep = F.when(rest > F.lit(tail), rest - F.lit(tail)).otherwise(rest)
    return F.when(arr.isNotNull(), F.when(keep > 0, F.slice(arr, head + 1, keep)).otherwise(
        F.array().cast("array<double>")))


def level_crossings(arr: Column, level: float) -> Column:
    """Neighbouring pairs whose signs of ``x - level`` differ (touching the level counts twice)."""
    signs = F.transform(arr, lambda x: F.signum(x - F.lit(level)))
    pairs = F.zip_with(F.slice(signs, 1, F.size(signs) - 1), F.slice(signs, 2, F.size(signs)),
                       lambda a, b: F.when(a != b, 1).otherwise(0))
    return F.when(F.size(arr) > 1, F.aggregate(pairs, F.lit(0), lambda acc, v: acc + v)).otherwise(F.lit(0))


def energy(arr: Column) -> Column:
    """Sum of squared samples."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x)
