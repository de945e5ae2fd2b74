"""Jobs over equipment transfers. Filters default to none unless a job fixes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators import names
from fourfold.operators import transfers as ops
from fourfold.plans import tables

TOP_STATES_YEARS = (1996, 2000)


def _selected(spark, folder, states=None, year_range=None, categories=None) -> DataFrame:
    return ops.filter_transfers(tables.transfers(spark, folder), states, year_range, categories)


def state_totals(spark: SparkSession, folder: str, states=None, year_range=None, categories=None) -> DataFrame:
    """Value and quantity per state of the selection, zeros for states the filter emptied."""
    return ops.state_totals(tables.transfers(spark, folder), states, year_range, categories)


def top_states(spark: SparkSession, folder: str, k: int = 10, states=None, year_range=None,
               categories=None) -> DataFrame:
    """The ``k`` states with the most transferred value, with their census region."""
    return ops.top_states(state_totals(spark, folder, states, year_range, categories),
                          tables.state_codes(spark, folder), k)


def top_states_in_years(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten states received the most equipment value from 1996 to 2000, and in which regions?"""
    return top_states(spark, folder, 10, year_range=TOP_STATES_YEARS)


def transfer_kpis(spark: SparkSession, folder: str, states=None, year_range=None, categories=None) -> DataFrame:
    """Headline items, value, agencies and states of the selection."""
    return ops.transfer_kpis(_selected(spark, folder, states, year_range, categories))


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest ship year; the default year range of the filters."""
    return ops.year_bounds(tables.transfers(spark, folder))


def per_capita_value(spark: SparkSession, folder: str, states=None, year_range=None, categories=None) -> DataFrame:
    """Value per resident for states with a known population."""
    return ops.per_capita_value(state_totals(spark, folder, states, year_range, categories),
                                tables.state_codes(spark, folder))


def yoy_growth(spark: SparkSession, folder: str, states=None, year_range=None, categories=None) -> DataFrame:
    """Year-over-year change of transferred value."""
    return ops.yoy_growth(_selected(spark, folder, states, year_range, categories))


def top_items(spark: SparkSession, folder: str, k: int = 15, **filters) -> DataFrame:
    """Item names with the largest total quantity."""
    return ops.top_items(_selected(spark, folder, **filters), k)


def top_agencies(spark: SparkSession, folder: str, k: int = 20, **filters) -> DataFrame:
    """Agency names that received the most value."""
    return ops.top_agencies(_selected(spark, folder, **filters), k)


def avg_value_per_item(spark: SparkSession, folder: str, k: int = 25, **filters) -> DataFrame:
    """States by value per transferred unit."""
    return ops.avg_value_per_item(_selected(spark, folder, **filters), k)


def category_timeline(spark: SparkSession, folder: str, k: int = 5, **filters) -> DataFrame:
    """Quantity per year for the categories with the most units."""
    return ops.category_timeline(_selected(spark, folder, **filters), k)


def timeline_snapshots(spark: SparkSession, folder: str, k: int = 5, **filters) -> DataFrame:
    """Cumulative animation frames of the category timeline."""
    return ops.timeline_snapshots(category_timeline(spark, folder, k, **filters))


def demil_breakdown(spark: SparkSession, folder: str, k: int = 8, **filters) -> DataFrame:
    """Value by DEMIL label within the most valuable categories."""
    return ops.demil_breakdown(_selected(spark, folder, **filters), tables.demil_labels(spark, folder), k)


def top_items_per_category(spark: SparkSession, folder: str, k: int = 10, **filters) -> DataFrame:
    """The most valuable item names in each category."""
    return ops.top_items_per_category(_selected(spark, folder, **filters), k)


def agency_inventory(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """The equipment that every agency holds, most valuable items first."""
    return ops.agency_inventory(_selected(spark, folder, **filters))


def category_value_tree(spark: SparkSession, folder: str, k: int = 10, **filters) -> DataFrame:
    """Top items per category with category subtotals over those items."""
    return ops.category_value_tree(top_items_per_category(spark, folder, k, **filters))


def approx_agencies_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct agencies per state with a fixed-size sketch."""
    return ops.approx_agencies_per_state(tables.transfers(spark, folder))


def similar_agency_names(spark: SparkSession, folder: str) -> DataFrame:
    """Agency names of a state that may be two spellings of one."""
    return names.similar_agency_names(tables.transfers(spark, folder))
