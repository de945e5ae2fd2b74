"""Jobs over transcription records. Specialty list and keyword pattern default to none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from fourfold.operators import facets, search
from fourfold.operators import records as ops
from fourfold.plans import tables

# Serial numbers looked up by default: the first records of the table's numbering.
DEFAULT_LOOKUP = (0, 1, 2, 3, 4)


def search_transcriptions(spark: SparkSession, folder: str, specialties=None, pattern=None) -> DataFrame:
    """Records by specialty list and a case-insensitive pattern over their keywords."""
    return ops.search_transcriptions(tables.records(spark, folder), specialties, pattern)


def specialty_stop_terms(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Terms that keyword extraction ignores."""
    return ops.specialty_stop_terms(search_transcriptions(spark, folder, **filters))


def extract_keywords(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Keyword occurrences of every record."""
    return ops.extract_keywords(search_transcriptions(spark, folder, **filters))


def top_keywords(spark: SparkSession, folder: str, k: int = 30, **filters) -> DataFrame:
    """The most frequent keywords."""
    return ops.top_keywords(extract_keywords(spark, folder, **filters), k)


def keyword_network(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Keywords that appear together in records, and how often."""
    return ops.keyword_network(extract_keywords(spark, folder, **filters))


def specialty_similarity(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """How alike every two specialties are by the keywords of their records."""
    records = search_transcriptions(spark, folder, **filters)
    return ops.specialty_similarity(ops.extract_keywords(records, keep=("serial_no", "medical_specialty")))


def approx_length_quantiles(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Approximate quartiles of text length per specialty."""
    return ops.approx_length_quantiles(search_transcriptions(spark, folder, **filters))


def lookup_transcription(spark: SparkSession, folder: str, serial_nos=DEFAULT_LOOKUP) -> DataFrame:
    """Full transcription of chosen records."""
    return ops.lookup_transcription(tables.records(spark, folder), serial_nos)


def specialty_stats(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Volume and mean length per specialty."""
    return ops.specialty_stats(search_transcriptions(spark, folder, **filters))


def length_box_stats(spark: SparkSession, folder: str, k: int = 15, **filters) -> DataFrame:
    """Box-plot statistics of length for the largest specialties."""
    return ops.length_box_stats(search_transcriptions(spark, folder, **filters), k)


def specialty_pareto(spark: SparkSession, folder: str, k: int = 20, **filters) -> DataFrame:
    """Specialties by volume with the running share of all records."""
    return ops.specialty_pareto(search_transcriptions(spark, folder, **filters), k)


def demand_quadrants(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Specialties by volume and length against the medians."""
    return ops.demand_quadrants(specialty_stats(spark, folder, **filters))


def resource_index(spark: SparkSession, folder: str, k: int = 20, **filters) -> DataFrame:
    """Specialties by an even blend of relative volume and length."""
    return ops.resource_index(specialty_stats(spark, folder, **filters), k)


def records_page(spark: SparkSession, folder: str, predicate: Column | None = None, sort=(), page: int = 0,
                 size: int = 10, **filters) -> DataFrame:
    """One page of the record table after a filter and sort (by serial number when no sort is given)."""
    return ops.records_page(search_transcriptions(spark, folder, **filters), predicate, sort, page, size)


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct values of every filter column of the three clean tables."""
    return facets.facet_values(tables.transfers(spark, folder), tables.bases(spark, folder), tables.records(spark, folder))


def fulltext_search(spark: SparkSession, folder: str, searches=search.SEARCHES, specialties=None, k: int = 20) -> DataFrame:
    """The best matching records for each search, with its words marked."""
    return search.fulltext_search(tables.records(spark, folder), searches, specialties, k)
