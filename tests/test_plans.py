"""Physical plans: pruning reaches the scans, Python runs only where it must, and empty
inputs keep their schemas."""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import tempfile

import pytest

from fourfold.operators import transfers as ops
from fourfold.plans import base_jobs, record_jobs, signal_jobs, state_jobs, tables, transfer_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PYTHON_JOBS = {"classify_beats", "similar_agency_names", "detect_fiducials", "beat_intervals", "class_landmark_rates", "strip_fiducials", "fiducial_tracks"}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(transfer_jobs.top_agencies(spark, sf001))
    scans = [line for line in plan.splitlines() if "transfers.parquet" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<agency_name:string,acquisition_value:string>" in s for s in scans)


def jobs():
    for module in (transfer_jobs, base_jobs, state_jobs, record_jobs, signal_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                yield name, fn


@pytest.mark.parametrize("name,job", list(jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_python_runs_only_where_needed(spark, sf001, name, job):
    if name == "pca_embedding":
        pytest.skip("fits a model while the plan is built")
    plan = plan_of(job(spark, sf001))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in PYTHON_JOBS)


def test_views_of_empty_input_keep_their_schema(spark, sf001):
    empty = tables.transfers(spark, sf001).limit(0)
    codes = tables.state_codes(spark, sf001)
    cases = {
        ops.state_totals(empty): ["state", "equipment_value", "equipment_count"],
        ops.top_states(ops.state_totals(empty), codes): ["rank", "state", "equipment_value", "region"],
        ops.yoy_growth(empty): ["year", "value", "prev_value", "growth_pct"],
        ops.category_timeline(empty): ["year", "category", "quantity"],
        ops.timeline_snapshots(ops.category_timeline(empty)): ["as_of_year", "year", "category", "quantity"],
        ops.top_items_per_category(empty): ["category", "rank", "item_name", "value", "quantity"],
    }
    for df, columns in cases.items():
        assert df.columns == columns and df.count() == 0
    bounds = ops.year_bounds(empty).collect()[0]
    assert (bounds.min_year, bounds.max_year) == (1990, 2021)


def test_component_values_read_transfers_once(spark, sf001):
    for job in (state_jobs.branch_category_value, state_jobs.branch_category_matrix):
        scans = [line for line in plan_of(job(spark, sf001)).splitlines() if "transfers.parquet" in line and "Scan" in line]
        assert len(scans) == 1


def test_beats_are_not_shuffled_by_file(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands in for tables too large to send around; the class names alone stay below it.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for job in (signal_jobs.sample_per_class, signal_jobs.resplit_ptbdb, signal_jobs.smooth_signals, signal_jobs.normalize_signals,
                    signal_jobs.prepare_beats, signal_jobs.detect_fiducials, signal_jobs.beat_intervals):
            plan = plan_of(job(spark, sf001))
            assert "hashpartitioning(source_file" not in plan and "SortMergeJoin [source_file" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
