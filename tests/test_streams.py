"""Streams equal their batch form, also across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fourfold.operators import strips
from fourfold.plans import stream_jobs
from fourfold.streaming import beats, metrics

EVENT_TYPE = pa.schema([("ts", pa.timestamp("us")), ("kind", pa.string()), ("name", pa.string()),
                        ("labels", pa.map_(pa.string(), pa.string())), ("value", pa.float64())])
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def write_events(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, EVENT_TYPE)], schema=EVENT_TYPE)
    pq.write_table(table, f"{folder}/{name}.parquet")


# Metric events made up for the test.
PART_A = [
    (T0, "counter", "cache_hits", [("layer", "memory"), ("dataset", "equipment")], None),
    (T0 + dt.timedelta(seconds=1), "counter", "cache_hits", [("dataset", "equipment"), ("layer", "memory")], 2.0),
    (T0 + dt.timedelta(seconds=2), "counter", "requests_total", [], 1.0),
    (T0 + dt.timedelta(seconds=3), "counter", "requests_total", None, 3.0),
    (T0 + dt.timedelta(seconds=4), "summary", "latency", [("route", "/a")], 0.1),
    (T0 + dt.timedelta(seconds=5), "summary", "latency", [("route", "/a")], 0.3),
    (T0 + dt.timedelta(seconds=6), "summary", "Latency", [("Route", "/a")], -1.0),
    (T0 + dt.timedelta(seconds=7), "summary", "latency", [("route", "/a")], None),
]
PART_B = [
    PART_A[1],
    PART_A[4],
    (T0 - dt.timedelta(hours=5), "summary", "latency", [("route", "/a")], 0.2),
    (T0 - dt.timedelta(hours=9), "counter", "requests_total", [], None),
]


def run_both(spark, run, view, folder, sink, ckpt):
    streamed = {r[0]: tuple(r[1:]) for r in run(spark, folder, sink, ckpt).collect()}
    batch = {r[0]: tuple(r[1:]) for r in view(spark.read.parquet(folder)).collect()}
    return streamed, batch


def test_percentile_stream_restarts_and_stays_exact(spark):
    folder, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="out-")
    # Made-up observations: 1 to 200 within one hour, in two files of which the second repeats some of the first.
    rows = [(T0 + dt.timedelta(seconds=i * 7 % 3600, microseconds=i), "summary", "latency", None, float(i)) for i in range(1, 201)]
    write_events(folder, "a", rows[120:] + PART_A[:1])
    first = metrics.run_percentiles(spark, folder, f"{out}/sink", f"{out}/checkpoint").collect()
    write_events(folder, "b", rows[:150] + [(T0 + dt.timedelta(hours=1), "summary", "latency", None, 5.0)])
    second = metrics.run_percentiles(spark, folder, f"{out}/sink", f"{out}/checkpoint").orderBy("hour").collect()
    assert [tuple(r) for r in first] == [("latency", T0, 80, 160.0, 200.0)]
    assert [tuple(r) for r in second] == [("latency", T0, 200, 100.0, 198.0), ("latency", T0 + dt.timedelta(hours=1), 1, 5.0, 5.0)]


@pytest.mark.parametrize("run,view", [(metrics.run_counters, metrics.metric_counters),
                                      (metrics.run_summaries, metrics.metric_summaries)])
def test_metric_streams_restart_and_match_batch(spark, run, view):
    folder, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="out-")
    sink, ckpt = f"{out}/sink", f"{out}/checkpoint"
    write_events(folder, "a", PART_A)
    first, batch_a = run_both(spark, run, view, folder, sink, ckpt)
    assert first == batch_a
    write_events(folder, "b", PART_B)
    second, batch_ab = run_both(spark, run, view, folder, sink, ckpt)
    assert second == batch_ab


def test_metric_values(spark):
    folder = tempfile.mkdtemp(prefix="events-")
    write_events(folder, "a", PART_A + PART_B)
    events = spark.read.parquet(folder)
    counters = {r.metric_key: r.total for r in metrics.metric_counters(events).collect()}
    assert counters == {"cache_hits{dataset=equipment,layer=memory}": 3.0, "requests_total": 5.0}
    summaries = {r.metric_key: (r["count"], r["sum"], r["min"], r["max"], r["mean"])
                 for r in metrics.metric_summaries(events).collect()}
    assert summaries["latency{route=/a}"] == (3, 0.6, 0.1, 0.3, 0.2)
    assert summaries["Latency{Route=/a}"] == (1, -1.0, -1.0, 0.0, -1.0)


def write_samples(folder, name, rows):
    t = pa.table({"strip_id": pa.array([r[0] for r in rows], pa.int64()),
                  "pos": pa.array([r[1] for r in rows], pa.int64()),
                  "value": pa.array([r[2] for r in rows], pa.float64()),
                  "ts": pa.array([T0 + dt.timedelta(milliseconds=8 * r[1]) for r in rows], pa.timestamp("us"))})
    pq.write_table(t, f"{folder}/{name}.parquet")


def test_beat_stream_emits_each_beat_once_across_restarts(spark):
    import numpy as np
    from test_signals import clean_beat
    wave = np.tile(clean_beat(), 3)
    strip1 = [(1, p, float(wave[p])) for p in range(450)]
    strip2 = [(2, p, None if p == 37 else float(wave[p])) for p in range(200)]
    folder, out = tempfile.mkdtemp(prefix="samples-"), tempfile.mkdtemp(prefix="out-")
    sink, ckpt = f"{out}/sink", f"{out}/checkpoint"
    write_samples(folder, "a", strip1[:300] + strip2[:120])
    first = beats.run_beat_landmarks(spark, folder, sink, ckpt)
    assert sorted({(r.strip_id, r.beat_no) for r in first.collect()}) == [(1, 0)]
    write_samples(folder, "b", strip1[300:] + strip2[120:] + strip1[:50])
    second = beats.run_beat_landmarks(spark, folder, sink, ckpt)
    got = sorted((r.strip_id, r.beat_no, r.landmark, r.position, round(r.amplitude, 12)) for r in second.collect())
    batch = strips.strip_fiducials(spark.read.parquet(folder).drop("ts"), 200)
    want = sorted((r.strip_id, r.beat_no, r.landmark, r.position, round(r.amplitude, 12)) for r in batch.collect())
    assert got == want
    assert len(got) == len(set(got))


def test_beat_stream_takes_files_in_any_order_and_beats_with_gaps(spark):
    import numpy as np
    from test_signals import clean_beat
    wave = np.tile(clean_beat(), 4)
    # Beat 1 lacks its last sample; the first file holds the newest samples, the last one is made up to let time pass.
    strip = [(1, p, float(wave[p])) for p in range(800) if p != 399]
    folder, out = tempfile.mkdtemp(prefix="samples-"), tempfile.mkdtemp(prefix="out-")
    sink, ckpt = f"{out}/sink", f"{out}/checkpoint"
    for name, rows in (("a", strip[500:]), ("b", strip[:500]), ("c", [(2, 10_000, 0.0)]), ("d", [(2, 20_000, 0.0)])):
        write_samples(folder, name, rows)
        found = beats.run_beat_landmarks(spark, folder, sink, ckpt, delay_ms=10_000)
    got = sorted(tuple(r) for r in found.collect())
    batch = strips.strip_fiducials(spark.read.parquet(folder).where("strip_id = 1").drop("ts"), 200)
    assert got == sorted(tuple(r) for r in batch.collect()) and {r[1] for r in got} == {0, 1, 2, 3}
    # Files that are older than the delay allows don't stop the stream.
    late = beats.run_beat_landmarks(spark, folder, f"{out}/late", f"{out}/late-checkpoint", max_files_per_trigger=1, delay_ms=1000)
    rows = [tuple(r) for r in late.collect()]
    assert len(rows) == len(set(rows)) and {r[1] for r in rows if r[0] == 1} >= {3}


def test_digest_keeps_near_identical_events_apart(spark):
    folder = tempfile.mkdtemp(prefix="events-")
    rows = [(T0, "counter", "c", [("a", "1")], 1.0),
            (T0 + dt.timedelta(microseconds=1), "counter", "c", [("a", "1")], 1.0),
            (T0, "counter", "c", [("a", "1")], None),
            (T0, "counter", "c", None, 1.0),
            (T0, "counter", "c", [], 1.0),
            (T0, "counter", "c", [("a", "1")], 1.0)]
    write_events(folder, "a", rows)
    assert metrics.distinct_events(spark.read.parquet(folder)).count() == 5


def test_beats_of_a_table_in_several_files(spark, tmp_path):
    from test_signals import clean_beat
    wave = clean_beat()
    (tmp_path / "ecg_samples.parquet").mkdir()
    for strip in (1, 2):
        write_samples(tmp_path / "ecg_samples.parquet", f"part-{strip}", [(strip, p, float(wave[p])) for p in range(200)])
    got = stream_jobs.stream_beat_fiducials(spark, str(tmp_path)).collect()
    batch = strips.strip_fiducials(spark.read.parquet(f"{tmp_path}/ecg_samples.parquet").drop("ts"), 200)
    assert sorted(got) == sorted(batch.collect()) and {r.strip_id for r in got} == {1, 2}


@pytest.mark.parametrize("job,view", [(stream_jobs.stream_metric_counters, metrics.metric_counters),
                                      (stream_jobs.stream_metric_percentiles, metrics.metric_percentiles),
                                      (stream_jobs.stream_metric_summaries, metrics.metric_summaries)])
def test_metrics_of_a_table_in_several_files(spark, tmp_path, job, view):
    (tmp_path / "metric_events.parquet").mkdir()
    for name, rows in (("part-1", PART_A), ("part-2", PART_B)):
        write_events(tmp_path / "metric_events.parquet", name, rows)
    got = job(spark, str(tmp_path)).collect()
    assert got and sorted(got) == sorted(view(spark.read.parquet(f"{tmp_path}/metric_events.parquet")).collect())
