"""Every view with a DuckDB statement must return the same rows at scale 0.01."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from fourfold.plans import (base_jobs, base_sql, file_jobs, metric_sql, record_jobs, record_sql, signal_jobs,
                            signal_sql, state_jobs, state_sql, stream_jobs, transfer_jobs, transfer_sql)

CASES = [
    (file_jobs.ingest_transfers, transfer_sql.INGEST_TRANSFERS_SQL),
    (file_jobs.export_filtered_transfers, transfer_sql.INGEST_TRANSFERS_SQL),
    (transfer_jobs.state_totals, transfer_sql.STATE_TOTALS_SQL),
    (transfer_jobs.top_states, transfer_sql.TOP_STATES_SQL),
    (transfer_jobs.top_states_in_years, transfer_sql.TOP_STATES_IN_YEARS_SQL),
    (transfer_jobs.transfer_kpis, transfer_sql.TRANSFER_KPIS_SQL),
    (transfer_jobs.year_bounds, transfer_sql.YEAR_BOUNDS_SQL),
    (transfer_jobs.per_capita_value, transfer_sql.PER_CAPITA_VALUE_SQL),
    (transfer_jobs.yoy_growth, transfer_sql.YOY_GROWTH_SQL),
    (transfer_jobs.top_items, transfer_sql.TOP_ITEMS_SQL),
    (transfer_jobs.top_agencies, transfer_sql.TOP_AGENCIES_SQL),
    (transfer_jobs.avg_value_per_item, transfer_sql.AVG_VALUE_PER_ITEM_SQL),
    (transfer_jobs.category_timeline, transfer_sql.CATEGORY_TIMELINE_SQL),
    (transfer_jobs.timeline_snapshots, transfer_sql.TIMELINE_SNAPSHOTS_SQL),
    (transfer_jobs.demil_breakdown, transfer_sql.DEMIL_BREAKDOWN_SQL),
    (transfer_jobs.top_items_per_category, transfer_sql.TOP_ITEMS_PER_CATEGORY_SQL),
    (transfer_jobs.category_value_tree, transfer_sql.CATEGORY_VALUE_TREE_SQL),
    (transfer_jobs.agency_inventory, transfer_sql.AGENCY_INVENTORY_SQL),
    (file_jobs.ingest_bases, base_sql.INGEST_BASES_SQL),
    (base_jobs.filter_bases, base_sql.INGEST_BASES_SQL),
    (file_jobs.export_filtered_bases, base_sql.INGEST_BASES_SQL),
    (base_jobs.classify_branch, base_sql.CLASSIFY_BRANCH_SQL),
    (base_jobs.base_points, base_sql.BASE_POINTS_SQL),
    (base_jobs.base_density, base_sql.BASE_DENSITY_SQL),
    (base_jobs.branch_status_counts, base_sql.BRANCH_STATUS_COUNTS_SQL),
    (base_jobs.status_share, base_sql.STATUS_SHARE_SQL),
    (base_jobs.joint_base_counts, base_sql.JOINT_BASE_COUNTS_SQL),
    (base_jobs.branch_state_counts, base_sql.BRANCH_STATE_COUNTS_SQL),
    (base_jobs.base_hierarchy, base_sql.BASE_HIERARCHY_SQL),
    (base_jobs.area_box_stats, base_sql.AREA_BOX_STATS_SQL),
    (base_jobs.top_state_branches, base_sql.TOP_STATE_BRANCHES_SQL),
    (base_jobs.branch_panels, base_sql.BRANCH_PANELS_SQL),
    (base_jobs.area_perimeter, base_sql.AREA_PERIMETER_SQL),
    (state_jobs.state_profile, state_sql.STATE_PROFILE_SQL),
    (state_jobs.filter_state_profile, state_sql.STATE_PROFILE_SQL),
    (file_jobs.export_state_profile, state_sql.STATE_PROFILE_SQL),
    (state_jobs.agency_reach, state_sql.AGENCY_REACH_SQL),
    (state_jobs.branch_category_value, state_sql.BRANCH_CATEGORY_VALUE_SQL),
    (state_jobs.branch_category_matrix, state_sql.BRANCH_CATEGORY_MATRIX_SQL),
    (state_jobs.yearly_value_overlay, state_sql.YEARLY_VALUE_OVERLAY_SQL),
    (state_jobs.selected_base_points, state_sql.SELECTED_BASE_POINTS_SQL),
    (state_jobs.region_profile, state_sql.REGION_PROFILE_SQL),
    (state_jobs.value_trend_by_region, state_sql.VALUE_TREND_BY_REGION_SQL),
    (state_jobs.state_quadrants, state_sql.STATE_QUADRANTS_SQL),
    (state_jobs.bases_vs_value, state_sql.BASES_VS_VALUE_SQL),
    (state_jobs.value_per_base, state_sql.VALUE_PER_BASE_SQL),
    (state_jobs.composite_state_ranking, state_sql.COMPOSITE_STATE_RANKING_SQL),
    (file_jobs.ingest_transcriptions, record_sql.INGEST_TRANSCRIPTIONS_SQL),
    (record_jobs.search_transcriptions, record_sql.INGEST_TRANSCRIPTIONS_SQL),
    (file_jobs.export_filtered_records, record_sql.INGEST_TRANSCRIPTIONS_SQL),
    (record_jobs.specialty_stop_terms, record_sql.SPECIALTY_STOP_TERMS_SQL),
    (record_jobs.extract_keywords, record_sql.EXTRACT_KEYWORDS_SQL),
    (record_jobs.top_keywords, record_sql.TOP_KEYWORDS_SQL),
    (record_jobs.keyword_network, record_sql.KEYWORD_NETWORK_SQL),
    (record_jobs.specialty_similarity, record_sql.SPECIALTY_SIMILARITY_SQL),
    (record_jobs.lookup_transcription, record_sql.LOOKUP_TRANSCRIPTION_SQL),
    (record_jobs.specialty_stats, record_sql.SPECIALTY_STATS_SQL),
    (record_jobs.length_box_stats, record_sql.LENGTH_BOX_STATS_SQL),
    (record_jobs.specialty_pareto, record_sql.SPECIALTY_PARETO_SQL),
    (record_jobs.demand_quadrants, record_sql.DEMAND_QUADRANTS_SQL),
    (record_jobs.resource_index, record_sql.RESOURCE_INDEX_SQL),
    (record_jobs.records_page, record_sql.RECORDS_PAGE_SQL),
    (record_jobs.facet_values, state_sql.FACET_VALUES_SQL),
    (file_jobs.ingest_heartbeats, signal_sql.INGEST_HEARTBEATS_SQL),
    (signal_jobs.class_distribution, signal_sql.CLASS_DISTRIBUTION_SQL),
    (signal_jobs.class_waveform_stats, signal_sql.CLASS_WAVEFORM_STATS_SQL),
    (signal_jobs.class_signal_features, signal_sql.CLASS_SIGNAL_FEATURES_SQL),
    (signal_jobs.class_correlation, signal_sql.CLASS_CORRELATION_SQL),
    (signal_jobs.sample_per_class, signal_sql.SAMPLE_PER_CLASS_SQL),
    (signal_jobs.resplit_ptbdb, signal_sql.RESPLIT_PTBDB_SQL),
    (file_jobs.trimmed_beat_sample, signal_sql.TRIMMED_BEAT_SAMPLE_SQL),
    (file_jobs.beat_file_audit, signal_sql.BEAT_FILE_AUDIT_SQL),
    (signal_jobs.smooth_signals, signal_sql.SMOOTH_SIGNALS_SQL),
    (signal_jobs.normalize_signals, signal_sql.NORMALIZE_SIGNALS_SQL),
    (signal_jobs.prepare_beats, signal_sql.PREPARE_BEATS_SQL),
    (stream_jobs.stream_metric_counters, metric_sql.STREAM_METRIC_COUNTERS_SQL),
    (transfer_jobs.similar_agency_names, transfer_sql.SIMILAR_AGENCY_NAMES_SQL),
    (base_jobs.nearest_installations, base_sql.NEAREST_INSTALLATIONS_SQL),
    (record_jobs.fulltext_search, record_sql.FULLTEXT_SEARCH_SQL),
    (stream_jobs.stream_metric_percentiles, metric_sql.STREAM_METRIC_PERCENTILES_SQL),
    (stream_jobs.stream_metric_summaries, metric_sql.STREAM_METRIC_SUMMARIES_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_duckdb(spark, sf001, con, job, statement):
    assert_same_rows(job(spark, sf001), con, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_duckdb_on_odd_tables(spark, odd, odd_con, job, statement):
    assert_same_rows(job(spark, odd), odd_con, statement)
