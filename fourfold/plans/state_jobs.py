"""Jobs of the cross-dataset state analysis. Selected states default to every state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators import states as ops
from fourfold.plans import tables


def state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer totals beside installation counts, one row per state."""
    return ops.state_profile(tables.transfers(spark, folder), tables.bases(spark, folder),
                             tables.state_codes(spark, folder))


def filter_state_profile(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """The selected states: by region list and a minimum installation count."""
    return ops.filter_state_profile(state_profile(spark, folder), regions, min_bases)


def agency_reach(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """Selected states with both agencies and installations."""
    return ops.agency_reach(filter_state_profile(spark, folder, regions, min_bases))


def branch_category_value(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """Value by category for each component over the selected states where it is present."""
    bases, codes = tables.bases(spark, folder), tables.state_codes(spark, folder)
    return ops.branch_category_value(tables.transfers(spark, folder), bases, codes,
                                     ops.base_states(bases, codes, regions, min_bases))


def yearly_value_overlay(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """Value per year in the selected states beside their installation total."""
    return ops.yearly_value_overlay(tables.transfers(spark, folder),
                                    filter_state_profile(spark, folder, regions, min_bases))


def selected_base_points(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """Installation points in the selected states."""
    return ops.selected_base_points(tables.bases(spark, folder), tables.state_codes(spark, folder),
                                    filter_state_profile(spark, folder, regions, min_bases))


def region_profile(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """Regional sums and scores of the state measures."""
    return ops.region_profile(filter_state_profile(spark, folder, regions, min_bases))


def value_trend_by_region(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """Least-squares line of value on installation count per region."""
    return ops.value_trend_by_region(filter_state_profile(spark, folder, regions, min_bases))


def branch_category_matrix(spark: SparkSession, folder: str, k: int = 10, regions=None, min_bases: int = 0) -> DataFrame:
    """Log-scaled component by category value for the top categories."""
    return ops.branch_category_matrix(branch_category_value(spark, folder, regions, min_bases), k)


def state_quadrants(spark: SparkSession, folder: str, regions=None, min_bases: int = 0) -> DataFrame:
    """Selected states against the medians of installation count and value."""
    return ops.state_quadrants(filter_state_profile(spark, folder, regions, min_bases))


def bases_vs_value(spark: SparkSession, folder: str, k: int = 20, regions=None, min_bases: int = 0) -> DataFrame:
    """Diverging installations and value for the states with most value."""
    return ops.bases_vs_value(filter_state_profile(spark, folder, regions, min_bases), k)


def value_per_base(spark: SparkSession, folder: str, k: int = 25, regions=None, min_bases: int = 0) -> DataFrame:
    """States by value per installation."""
    return ops.value_per_base(filter_state_profile(spark, folder, regions, min_bases), k)


def composite_state_ranking(spark: SparkSession, folder: str, k: int = 25, regions=None,
                            min_bases: int = 0) -> DataFrame:
    """States by the mean of scaled installation count and scaled value."""
    return ops.composite_state_ranking(filter_state_profile(spark, folder, regions, min_bases), k)
