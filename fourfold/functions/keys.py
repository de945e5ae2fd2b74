"""Key expressions: metric keys and seeded, partition-independent orderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_key(name: Column, labels: Column) -> Column:
    """``name`` alone for null or empty labels, else ``name{k=v,...}`` with keys in code-point order."""
    entries = F.array_sort(F.map_entries(labels))
    joined = F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")
    return F.when(F.coalesce(F.size(labels), F.lit(0)) <= 0, name).otherwise(
        F.concat(name, F.lit("{"), joined, F.lit("}")))


def seeded_order(seed: int, purpose: str, *keys: Column) -> Column:
    """Hex digest that orders rows pseudo-randomly, depending only on seed, purpose and keys.

    ``md5`` is deterministic across runs, engines and partitionings, so draws built on
    it repeat exactly.
    """
    parts = [F.lit(f"{seed}:{purpose}")] + [k.cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))
