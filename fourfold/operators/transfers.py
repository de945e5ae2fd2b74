"""Views over clean equipment transfers.

All measures are pushed into one aggregate per view; Spark combines them on the map
side, so a state or agency that holds a large share of rows never reaches one task as
raw rows. Rankings are top-k merges of per-partition candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.common import exact_sum, isin_or_all, keep_top_groups_small, lookup, top_k

DEFAULT_YEAR_RANGE = (1990, 2021)


def selection(states: Sequence[str] | None = None, year_range: tuple[int, int] | None = None,
              categories: Sequence[str] | None = None) -> Column | None:
    """The row predicate of the transfer filters, or ``None`` when nothing is filtered.

    Lists compare exactly; an absent or empty list is no filter. A year range keeps
    only rows whose year lies in it, so undated rows drop out.
    """
    conds = [isin_or_all(F.col("state"), states), isin_or_all(F.col("category"), categories)]
    if year_range is not None:
        lo, hi = year_range
        conds.append(F.col("year").between(int(lo), int(hi)))
    conds = [c for c in conds if c is not None]
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def filter_transfers(t: DataFrame, states=None, year_range=None, categories=None) -> DataFrame:
    """Rows passing the state, year-range and category filters, repeats kept."""
    pred = selection(states, year_range, categories)
    return t if pred is None else t.where(pred)


def state_totals(t: DataFrame, states=None, year_range=None, categories=None) -> DataFrame:
    """Value and quantity per state over the selection, with 0 for states the filter emptied.

    The domain is every non-null state of the unfiltered rows. Domain and sums come from
    one pass: each row adds its measures only when it is selected.
    """
    pred = selection(states, year_range, categories)
    t = t.where(F.col("state").isNotNull())
    if pred is None:
        value, qty = F.col("acquisition_value"), F.col("quantity")
    else:
        value = F.when(pred, F.col("acquisition_value")).otherwise(F.lit(0.0))
        qty = F.when(pred, F.col("quantity")).otherwise(F.lit(0))
    return t.groupBy("state").agg(exact_sum(value).alias("equipment_value"),
                                  F.sum(qty).cast("long").alias("equipment_count"))


def with_region(df: DataFrame, state_codes: DataFrame, state: str = "state", default: str = "Other") -> DataFrame:
    """Add the census region of an exact state-code match; ``default`` for a miss or null region."""
    regions = state_codes.select(F.col("code").alias("_code"), F.col("region").alias("_region"))
    return (df.join(lookup(regions), F.col(state) == F.col("_code"), "left")
            .withColumn("region", F.coalesce(F.col("_region"), F.lit(default)))
            .drop("_code", "_region"))


def top_states(totals: DataFrame, state_codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most value (ties by state), with rank and region."""
    top = top_k(totals, k, [F.col("equipment_value").desc(), F.col("state").asc()])
    return with_region(top, state_codes).select(
        F.col("rank").cast("int"), "state", "equipment_value", "region")


def transfer_kpis(t: DataFrame) -> DataFrame:
    """One row: items, value, distinct agencies by name and distinct states; zeros when empty."""
    return t.agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_items"),
        F.coalesce(exact_sum("acquisition_value"), F.lit(0.0)).alias("total_value"),
        F.count_distinct("agency_name").cast("long").alias("n_agencies"),
        F.count_distinct("state").cast("long").alias("n_states"),
    )


def year_bounds(t: DataFrame, default: tuple[int, int] = DEFAULT_YEAR_RANGE) -> DataFrame:
    """Lowest and highest non-null year, or ``default`` when no row has a year."""
    return t.agg(F.coalesce(F.min("year"), F.lit(default[0])).cast("int").alias("min_year"),
                 F.coalesce(F.max("year"), F.lit(default[1])).cast("int").alias("max_year"))


def per_capita_value(totals: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Value per resident for states with an exact state-code match."""
    pop = state_codes.select(F.col("code").alias("state"), F.col("population").cast("long"))
    return (totals.join(lookup(pop), "state", "inner")
            .select("state", "equipment_value", "population",
                    F.try_divide(F.col("equipment_value"), F.col("population").cast("double")).alias("value_per_capita")))


def yoy_growth(t: DataFrame) -> DataFrame:
    """Percentage change of yearly value against the previous year present.

    0 to 0 is dropped and growth from 0 is null; the first year has no row.
    """
    yearly = t.where(F.col("year").isNotNull()).groupBy("year").agg(exact_sum("acquisition_value").alias("value"))
    # One row per year: the unpartitioned window sees at most a few hundred rows.
    prev = F.lag("value").over(Window.orderBy("year"))
    g = yearly.withColumn("prev_value", prev).where(F.col("prev_value").isNotNull())
    g = g.where(~((F.col("prev_value") == 0) & (F.col("value") == 0)))
    growth = F.when(F.col("prev_value") != 0,
                    F.lit(100.0) * (F.col("value") - F.col("prev_value")) / F.col("prev_value"))
    return g.select(F.col("year").cast("int"), "value", "prev_value", growth.alias("growth_pct"))


def top_items(t: DataFrame, k: int = 15) -> DataFrame:
    """Item names by total quantity."""
    sums = t.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(
        F.sum("quantity").cast("long").alias("total_quantity"))
    return top_k(sums, k, [F.col("total_quantity").desc(), F.col("item_name").asc()]).select(
        F.col("rank").cast("int"), "item_name", "total_quantity")


def top_agencies(t: DataFrame, k: int = 20) -> DataFrame:
    """Agency names by total value; namesakes in different states merge."""
    sums = t.where(F.col("agency_name").isNotNull()).groupBy("agency_name").agg(
        exact_sum("acquisition_value").alias("total_value"))
    return top_k(sums, k, [F.col("total_value").desc(), F.col("agency_name").asc()]).select(
        F.col("rank").cast("int"), "agency_name", "total_value")


def avg_value_per_item(t: DataFrame, k: int = 25) -> DataFrame:
    """States by value per unit, over states with a positive total quantity."""
    sums = (t.where(F.col("state").isNotNull()).groupBy("state")
            .agg(exact_sum("acquisition_value").alias("total_value"), F.sum("quantity").cast("long").alias("total_quantity"))
            .where(F.col("total_quantity") > 0)
            .withColumn("avg_value", F.col("total_value") / F.col("total_quantity").cast("double")))
    return top_k(sums, k, [F.col("avg_value").desc(), F.col("state").asc()]).select(
        F.col("rank").cast("int"), "state", "total_value", "total_quantity", "avg_value")


def category_timeline(t: DataFrame, k: int = 5) -> DataFrame:
    """Quantity per (year, category) for the ``k`` categories with the most units, dated rows only.

    The rows are aggregated once; the top categories are ranked within that small table.
    """
    per_year = (t.where(F.col("year").isNotNull()).groupBy("year", "category")
                .agg(F.sum("quantity").cast("long").alias("quantity")))
    kept = keep_top_groups_small(per_year, "category", k, "quantity")
    return kept.select(F.col("year").cast("int"), "category", "quantity")


def timeline_snapshots(timeline: DataFrame) -> DataFrame:
    """For each year Y of the timeline, its rows with year <= Y, tagged ``as_of_year = Y``.

    Each row is expanded to the timeline's years from its own year on; there is no
    theta join. The timeline holds one row per (year, kept category), so the
    unpartitioned windows that find its years see a small table.
    """
    every = Window.partitionBy()
    years = timeline.withColumn("_years", F.array_sort(F.collect_set("year").over(every)))
    later = F.filter("_years", lambda y: y >= F.col("year"))
    return (years.select("year", "category", "quantity", F.explode(later).alias("as_of_year"))
            .select(F.col("as_of_year").cast("int"), F.col("year").cast("int"), "category", "quantity"))


def demil_breakdown(t: DataFrame, demil_labels: DataFrame, k: int = 8) -> DataFrame:
    """Value per (category, DEMIL label) within the ``k`` most valuable categories.

    The label is the lookup's label for an exact code, else the code itself.
    """
    per_code = t.groupBy("category", "demil_code").agg(exact_sum("acquisition_value").alias("value"))
    kept = keep_top_groups_small(per_code, "category", k, "value")
    labels = demil_labels.select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    labelled = (kept.join(lookup(labels), F.col("demil_code") == F.col("_code"), "left")
                .withColumn("demil_label", F.coalesce(F.col("_label"), F.col("demil_code"))))
    return labelled.groupBy("category", "demil_label").agg(F.sum("value").alias("value"))


def top_items_per_category(t: DataFrame, k: int = 10) -> DataFrame:
    """In each category, the ``k`` item names with the most value (positive value only).

    Ranking runs on the aggregated (category, item) table; Spark keeps only the first
    ``k`` per category in each task before the window's shuffle.
    """
    sums = (t.where(F.col("item_name").isNotNull()).groupBy("category", "item_name")
            .agg(exact_sum("acquisition_value").alias("value"), F.sum("quantity").cast("long").alias("quantity"))
            .where(F.col("value") > 0))
    w = Window.partitionBy("category").orderBy(F.col("value").desc(), F.col("item_name").asc())
    return (sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "item_name", "value", "quantity"))


def agency_inventory(t: DataFrame) -> DataFrame:
    """What every agency of a state holds: quantity, value and shipping period per item, ranked by value.

    Lines are summed per item first, so an agency's ranking sorts its items, not its lines.
    """
    held = (t.where(F.col("state").isNotNull() & F.col("agency_name").isNotNull() & F.col("item_name").isNotNull())
            .groupBy("state", "agency_name", "category", "item_name")
            .agg(F.sum("quantity").cast("long").alias("quantity"), exact_sum("acquisition_value").alias("value"),
                 F.min("ship_date").alias("first_shipped"), F.max("ship_date").alias("last_shipped")))
    w = Window.partitionBy("state", "agency_name").orderBy(F.col("value").desc(), F.col("category").asc(), F.col("item_name").asc())
    return held.withColumn("value_rank", F.row_number().over(w).cast("int"))


def category_value_tree(top_items_by_category: DataFrame) -> DataFrame:
    """Item leaves plus category subtotals over the retained leaves only; no grand total."""
    r = (top_items_by_category.rollup("category", "item_name")
         .agg(F.sum("value").alias("value"), F.sum("quantity").cast("long").alias("quantity"),
              F.grouping_id().alias("_gid")))
    return (r.where(F.col("_gid") < 3)
            .select(F.when(F.col("_gid") == 0, F.lit("item")).otherwise(F.lit("category")).alias("level"),
                    "category", "item_name", "value", "quantity"))


def approx_agencies_per_state(t: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct agency names per state with a HyperLogLog++ sketch.

    The sketch is merged map-side, so memory per state is fixed however many rows or
    agencies it has.
    """
    return (t.where(F.col("state").isNotNull()).groupBy("state")
            .agg(F.approx_count_distinct("agency_name", rsd=relative_sd).cast("long").alias("n_agencies_approx")))
