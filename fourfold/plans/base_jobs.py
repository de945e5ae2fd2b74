"""Jobs over installations. The four list filters default to none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators import bases as ops
from fourfold.operators import distances
from fourfold.plans import tables


def filter_bases(spark: SparkSession, folder: str, components=None, statuses=None, states=None,
                 joints=None) -> DataFrame:
    """Clean installations passing the component, status, state and joint-base lists."""
    return ops.filter_bases(tables.bases(spark, folder), components, statuses, states, joints)


def classify_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Service branch of every installation from its component text."""
    return ops.classify_branch(tables.bases(spark, folder))


def base_points(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Map points with hover labels."""
    return ops.base_points(filter_bases(spark, folder, **filters))


def base_density(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Installation rows per state code."""
    return ops.base_density(filter_bases(spark, folder, **filters), tables.state_codes(spark, folder))


def branch_status_counts(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Rows per component and status."""
    return ops.branch_status_counts(filter_bases(spark, folder, **filters))


def status_share(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Rows and share per status."""
    return ops.status_share(filter_bases(spark, folder, **filters))


def joint_base_counts(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Rows per joint-base name and component."""
    return ops.joint_base_counts(filter_bases(spark, folder, **filters))


def branch_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per state code and component over all installations."""
    return ops.branch_state_counts(tables.bases(spark, folder), tables.state_codes(spark, folder))


def base_hierarchy(spark: SparkSession, folder: str, k: int = 15, **filters) -> DataFrame:
    """State, component and site counts in the states with the most rows."""
    return ops.base_hierarchy(filter_bases(spark, folder, **filters), k)


def area_box_stats(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Box-plot statistics of area per component."""
    return ops.area_box_stats(filter_bases(spark, folder, **filters))


def top_state_branches(spark: SparkSession, folder: str, k: int = 20, **filters) -> DataFrame:
    """Rows per state and component in the states with the most rows."""
    return ops.top_state_branches(filter_bases(spark, folder, **filters), k)


def branch_panels(spark: SparkSession, folder: str, k: int = 6, **filters) -> DataFrame:
    """Points of the first components in alphabetical order."""
    return ops.branch_panels(filter_bases(spark, folder, **filters), k)


def area_perimeter(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Installations with positive area and perimeter."""
    return ops.area_perimeter(filter_bases(spark, folder, **filters))


def installation_boundaries(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Boundary rings of every installation, ready to be drawn."""
    return ops.installation_boundaries(filter_bases(spark, folder, **filters))


def nearest_installations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The nearest other installations of each, with their distances."""
    return distances.nearest_installations(tables.bases(spark, folder), k)
