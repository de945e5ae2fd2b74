"""Every job runs on the small tables with nulls, repeated rows and repeated keys, and
the tables' promises hold for the outputs that carry keys."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from fourfold.plans import (base_jobs, file_jobs, record_jobs, signal_jobs, state_jobs, stream_jobs, tables,
                            transfer_jobs)


def jobs():
    out = []
    for module in (transfer_jobs, base_jobs, state_jobs, record_jobs, signal_jobs, file_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
                out.append(fn)
    return out


@pytest.mark.parametrize("job", jobs(), ids=lambda f: f.__name__)
def test_job_runs_on_odd_tables(spark, odd, job):
    df = job(spark, odd)
    df.collect()
    assert df.columns


def test_heartbeat_ids_are_unique(spark, odd):
    beats = tables.beats(spark, odd)
    assert beats.select("beat_id").distinct().count() == beats.count()
