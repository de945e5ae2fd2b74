"""Cross-dataset views per state: transfer totals beside installation counts.

Both sides are aggregated to one row per state before they are joined, so the join
moves at most a few rows per state. Selected states stay a DataFrame used in semi joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.bases import with_state_code
from fourfold.operators.common import exact_sum, isin_or_all, keep_top_groups_small, lookup, scaled_to_max, top_k, where_all

PROFILE_COLUMNS = ("state", "state_name", "region", "equipment_value", "equipment_count", "n_agencies", "base_count")


def state_profile(t: DataFrame, b: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per state found in either table.

    Transfer side: value and quantity sums and distinct agency names over every row
    with a state. Base side: distinct site names per mapped state code. A missing side
    gives zeros; the name and region come from an exact code match (``Other`` region).
    """
    equipment = (t.where(F.col("state").isNotNull()).groupBy("state")
                 .agg(exact_sum("acquisition_value").alias("equipment_value"),
                      F.sum("quantity").cast("long").alias("equipment_count"),
                      F.count_distinct("agency_name").cast("long").alias("n_agencies")))
    sites = (with_state_code(b, state_codes).groupBy("state")
             .agg(F.count_distinct("site_name").cast("long").alias("base_count")))
    codes = state_codes.select(F.col("code").alias("_code"), F.col("name").alias("state_name"),
                               F.col("region").alias("_region"))
    joined = equipment.join(sites, "state", "full")
    return (joined.join(lookup(codes), F.col("state") == F.col("_code"), "left")
            .select("state", "state_name",
                    F.coalesce(F.col("_region"), F.lit("Other")).alias("region"),
                    F.coalesce(F.col("equipment_value"), F.lit(0.0)).alias("equipment_value"),
                    F.coalesce(F.col("equipment_count"), F.lit(0)).cast("long").alias("equipment_count"),
                    F.coalesce(F.col("n_agencies"), F.lit(0)).cast("long").alias("n_agencies"),
                    F.coalesce(F.col("base_count"), F.lit(0)).cast("long").alias("base_count")))


def filter_state_profile(profile: DataFrame, regions=None, min_bases: int = 0) -> DataFrame:
    """The selected states: region in the list (when given) and at least ``min_bases`` sites."""
    return where_all(profile, isin_or_all(F.col("region"), regions),
                     F.col("base_count") >= F.lit(min_bases)).select(*PROFILE_COLUMNS)


def agency_reach(selected: DataFrame) -> DataFrame:
    """Selected states with both receiving agencies and installations."""
    return (selected.where((F.col("n_agencies") > 0) & (F.col("base_count") > 0))
            .select("state", "n_agencies", "base_count", "equipment_value", "region"))


def branch_category_value(t: DataFrame, b: DataFrame, state_codes: DataFrame, selected: DataFrame) -> DataFrame:
    """Value per (component, category): for each selected state where the component has an
    installation, that state's value in the category, summed. Every category of the
    transfers appears for every component, zeros included.

    Transfers are read once and reduced to one row per (state, category); those few rows
    are one array that each component takes its states from.
    """
    pairs = (with_state_code(b, state_codes).where(F.col("component").isNotNull())
             .select("component", "state").distinct().join(selected.select("state"), "state", "left_semi"))
    components = pairs.groupBy("component").agg(F.collect_set("state").alias("_states"))
    per_state = (t.where(F.col("category").isNotNull()).groupBy("state", "category")
                 .agg(exact_sum("acquisition_value").alias("value")))
    cells = per_state.agg(F.collect_list(F.struct("state", "category", "value"))).scalar()
    rows = components.select("component", "_states", F.explode(cells).alias("_c"))
    here = F.when(F.array_contains("_states", F.col("_c.state")), F.col("_c.value"))
    return (rows.groupBy("component", F.col("_c.category").alias("category")).agg(exact_sum(here).alias("value"))
            .select("component", "category", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")))


def base_states(b: DataFrame, state_codes: DataFrame, regions=None, min_bases: int = 0) -> DataFrame:
    """The selected states among those with installations, found without the transfers."""
    regional = lookup(state_codes.select(F.col("code").alias("state"), "region"))
    counted = with_state_code(b, state_codes).groupBy("state").agg(F.count_distinct("site_name").alias("base_count"))
    return where_all(counted.join(regional, "state", "left").withColumn("region", F.coalesce("region", F.lit("Other"))),
                     isin_or_all(F.col("region"), regions), F.col("base_count") >= F.lit(min_bases)).select("state")


def yearly_value_overlay(t: DataFrame, selected: DataFrame) -> DataFrame:
    """Value per year in the selected states, beside the total installations there.

    Transfers are summed per (state, year) before the selection is applied, so the semi
    join sees at most states times years rows.
    """
    states = selected.select("state")
    per_state_year = (t.where(F.col("year").isNotNull() & F.col("state").isNotNull())
                      .groupBy("state", "year").agg(exact_sum("acquisition_value").alias("value")))
    yearly = (per_state_year.join(states, "state", "left_semi")
              .groupBy("year").agg(F.sum("value").alias("value")))
    total = selected.agg(F.coalesce(F.sum("base_count"), F.lit(0)).cast("long")).scalar()
    return yearly.select(F.col("year").cast("int"), "value", total.alias("total_bases"))


def selected_base_points(b: DataFrame, state_codes: DataFrame, selected: DataFrame) -> DataFrame:
    """Installation points in the selected states, repeats kept."""
    return (with_state_code(b, state_codes).join(selected.select("state"), "state", "left_semi")
            .select("lat", "lon", "site_name"))


def region_profile(selected: DataFrame) -> DataFrame:
    """Regional sums of the four measures, each also scaled to 100 at the top region."""
    sums = selected.groupBy("region").agg(
        F.sum("equipment_value").alias("equipment_value"),
        F.sum("equipment_count").cast("long").alias("equipment_count"),
        F.sum("n_agencies").cast("long").alias("n_agencies"),
        F.sum("base_count").cast("long").alias("base_count"))
    # One row per region: the unpartitioned windows see a handful of rows.
    every = Window.partitionBy()
    scores = [("equipment_value", "value_score"), ("equipment_count", "count_score"),
              ("n_agencies", "agencies_score"), ("base_count", "bases_score")]
    return sums.select("region", "equipment_value", "equipment_count", "n_agencies", "base_count",
                       *[scaled_to_max(m, F.max(m).over(every)).alias(s) for m, s in scores])


def value_trend_by_region(selected: DataFrame) -> DataFrame:
    """Per region, least squares of value on installation count over states with both positive.

    The fit is null when every state of the region has the same count.
    """
    rows = selected.where((F.col("base_count") > 0) & (F.col("equipment_value") > 0))
    y, x = F.col("equipment_value"), F.col("base_count").cast("double")
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.when(F.var_pop(x) > 0, F.regr_r2(y, x)).alias("r2"))


def branch_category_matrix(cells: DataFrame, k: int = 10) -> DataFrame:
    """``log10(value + 1)`` per (component, category) for the ``k`` categories with the most value."""
    kept = keep_top_groups_small(cells, "category", k, "value")
    return kept.select("component", "category", F.log10(F.col("value") + 1).alias("log_value"))


def state_quadrants(selected: DataFrame) -> DataFrame:
    """States with installations and value, flagged against the medians of those states."""
    rows = selected.where((F.col("base_count") > 0) & (F.col("equipment_value") > 0))
    # One row per state: the unpartitioned windows see a small table.
    every = Window.partitionBy()
    med = rows.select("state", "base_count", "equipment_value",
                      F.median(F.col("base_count").cast("double")).over(every).alias("median_bases"),
                      F.median("equipment_value").over(every).alias("median_value"))
    return med.select("state", "base_count", "equipment_value", "median_bases", "median_value",
                      (F.col("base_count") >= F.col("median_bases")).alias("high_bases"),
                      (F.col("equipment_value") >= F.col("median_value")).alias("high_value"))


def bases_vs_value(selected: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` states by value, with bases scaled to -100 and value to +100 by the maxima of those ``k``."""
    top = top_k(selected, k, [F.col("equipment_value").desc(), F.col("state").asc()])
    # At most k rows: the unpartitioned windows are cheap.
    every = Window.partitionBy()
    max_b = F.max("base_count").over(every).cast("double")
    max_v = F.max("equipment_value").over(every)
    max_b = F.when(max_b > 0, max_b).otherwise(F.lit(1.0))
    max_v = F.when(max_v > 0, max_v).otherwise(F.lit(1.0))
    return top.select(F.col("rank").cast("int"), "state", "base_count", "equipment_value",
                      (F.lit(-100.0) * F.col("base_count") / max_b).alias("bases_scaled"),
                      (F.lit(100.0) * F.col("equipment_value") / max_v).alias("value_scaled"))


def value_per_base(selected: DataFrame, k: int = 25) -> DataFrame:
    """States with installations ranked by value per installation."""
    rows = selected.where(F.col("base_count") > 0).withColumn(
        "value_per_base", F.col("equipment_value") / F.col("base_count").cast("double"))
    return top_k(rows, k, [F.col("value_per_base").desc(), F.col("state").asc()]).select(
        F.col("rank").cast("int"), "state", "equipment_value", "base_count", "value_per_base")


def composite_state_ranking(selected: DataFrame, k: int = 25) -> DataFrame:
    """States by the mean of installation count and value, each scaled to 100 at its maximum."""
    rows = selected.where((F.col("base_count") > 0) | (F.col("equipment_value") > 0))
    # One row per state: the unpartitioned windows see a small table.
    every = Window.partitionBy()
    scored = rows.select(
        "state",
        scaled_to_max("base_count", F.max("base_count").over(every).cast("double")).alias("bases_score"),
        scaled_to_max("equipment_value", F.max("equipment_value").over(every)).alias("value_score"))
    scored = scored.withColumn("score", (F.col("bases_score") + F.col("value_score")) / 2)
    return top_k(scored, k, [F.col("score").desc(), F.col("state").asc()]).select(
        F.col("rank").cast("int"), "state", "bases_score", "value_score", "score")


def branch_category_pivot(cells: DataFrame, k: int = 10) -> DataFrame:
    """The component-by-category matrix in wide form: one row per component, one
    ``log10(value + 1)`` column per kept category, gaps as 0.

    The ``k`` category names are collected to fix the pivot's columns; nothing else
    reaches the driver.
    """
    kept = branch_category_matrix(cells, k)
    names = [r["category"] for r in kept.select("category").distinct().orderBy("category").limit(k).collect()]
    return kept.groupBy("component").pivot("category", names).agg(F.first("log_value")).fillna(0.0)
