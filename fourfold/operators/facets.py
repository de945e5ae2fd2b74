"""Distinct values offered by each filter of the three clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Filter columns of each table, as (facet name, column).
TRANSFER_FACETS = (("transfers.state", "state"), ("transfers.category", "category"))
BASE_FACETS = (("bases.component", "component"), ("bases.oper_stat", "oper_stat"),
               ("bases.state_terr", "state_terr"), ("bases.joint_base", "joint_base"))
RECORD_FACETS = (("transcriptions.medical_specialty", "medical_specialty"),)


def _distinct_values(df: DataFrame, facets) -> DataFrame:
    """One scan of ``df``: its filter columns unpivoted to (facet, value), then made distinct."""
    cols = [c for _, c in facets]
    names = F.create_map(*[F.lit(x) for name, c in facets for x in (c, name)])
    long = df.select(*cols).unpivot([], cols, "_col", "value")
    return long.where(F.col("value").isNotNull()).select(names[F.col("_col")].alias("facet"), "value").distinct()


def facet_values(t: DataFrame, b: DataFrame, r: DataFrame) -> DataFrame:
    """Per facet, each distinct non-null value with its 1-based position in code-point order."""
    values = (_distinct_values(t, TRANSFER_FACETS)
              .unionByName(_distinct_values(b, BASE_FACETS))
              .unionByName(_distinct_values(r, RECORD_FACETS)))
    position = F.row_number().over(Window.partitionBy("facet").orderBy("value"))
    return values.select("facet", "value", position.cast("int").alias("position"))
