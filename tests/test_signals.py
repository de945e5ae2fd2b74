"""Signal transforms, statistics and landmarks against NumPy and hand-worked cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fourfold.operators import landmarks, signals, strips

BEAT_SCHEMA = "dataset string, split string, beat_id long, label int, class_name string, signal array<double>"


def beats_of(spark, signals_by_id, dataset="mitbih", split="train", label=0):
    rows = [(dataset, split, i, label, "Normal", None if s is None else [float(v) for v in s])
            for i, s in signals_by_id.items()]
    return spark.createDataFrame(rows, BEAT_SCHEMA)


def test_features_example(spark):
    r = signals.class_signal_features(beats_of(spark, {1: [0.4, 0.5, 0.6]})).collect()[0]
    assert (r.mean_peak, round(r.mean_energy, 10), r.mean_crossings) == (0.6, 0.77, 2.0)


@pytest.mark.parametrize("x,w,expected", [([3, 6, 9], 3, [3, 6, 5]), ([4, 8, 12, 16, 20], 4, [3, 6, 10, 14, 12])])
def test_moving_average_examples(spark, x, w, expected):
    got = signals.smooth_signals(beats_of(spark, {1: [float(v) for v in x]}), w).collect()[0].smoothed
    assert got == pytest.approx(expected)


def test_moving_average_matches_numpy_convolution(spark):
    rng = np.random.default_rng(7)
    sig = {i: list(rng.random(int(rng.integers(1, 40)))) for i in range(20)}
    got = {r.beat_id: r.smoothed for r in signals.smooth_signals(beats_of(spark, sig), 5).collect()}
    for i, x in sig.items():
        padded = np.convolve(np.concatenate([[0, 0], x, [0, 0]]), np.ones(5) / 5, mode="valid")
        assert got[i] == pytest.approx(list(padded))


def test_normalize_and_prepare(spark):
    sig = {1: [2.0, 2.0, 2.0], 2: [1.0, 3.0, 2.0], 3: [], 4: list(np.linspace(0, 1, 187))}
    norm = {r.beat_id: r.normalized for r in signals.normalize_signals(beats_of(spark, sig)).collect()}
    assert norm[1] == [2.0, 2.0, 2.0] and norm[2] == [0.0, 1.0, 0.5] and norm[3] is None
    prep = {r.beat_id: r.prepared for r in signals.prepare_beats(beats_of(spark, sig)).collect()}
    assert len(prep[4]) == 167 and prep[1] == [] and prep[3] == []
    x = np.asarray(sig[4][15:-5])
    expected = np.convolve((x - x.min()) / (x.max() - x.min()), np.ones(3) / 3, mode="same")
    assert prep[4] == pytest.approx(list(expected))


def test_waveform_stats_handle_short_beats(spark):
    df = beats_of(spark, {1: [1.0, 2.0, 3.0], 2: [3.0, 4.0]})
    got = {r.pos: (r.n, r.mean, r.std) for r in signals.class_waveform_stats(df).collect()}
    assert got == {0: (2, 2.0, 1.0), 1: (2, 3.0, 1.0), 2: (1, 3.0, 0.0)}


def test_correlation_is_null_for_a_constant_waveform(spark):
    df = beats_of(spark, {1: [0.0, 1.0, 2.0]}, label=0).unionByName(beats_of(spark, {2: [2.0, 2.0, 2.0]}, label=1)) \
        .unionByName(beats_of(spark, {3: [0.0, 2.0, 4.0]}, label=2, split="test"))
    got = {(r.label_a, r.label_b): r.correlation for r in signals.class_correlation(df).collect()}
    assert got[(0, 0)] == pytest.approx(1.0) and got[(0, 2)] == pytest.approx(1.0)
    assert got[(0, 1)] is None and got[(1, 1)] is None


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 6)) @ rng.normal(size=(6, 6))
    df = beats_of(spark, {i: list(row) for i, row in enumerate(x)}).unionByName(
        beats_of(spark, {100: [1.0, 2.0]}))
    got = {r.beat_id: r for r in signals.pca_embedding(df).collect()}
    assert 100 not in got and len(got) == 40
    centred = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    scores = centred @ vecs[:, :2]
    for i in range(40):
        assert [got[i].pc1, got[i].pc2] == pytest.approx(list(scores[i]), abs=1e-6)
    assert got[0].explained_variance == pytest.approx(list(vals[:2] / vals.sum()))


def test_pca_skips_datasets_with_two_vectors(spark):
    assert signals.pca_embedding(beats_of(spark, {1: [0.0, 1.0], 2: [1.0, 0.0]})).count() == 0


def test_seeded_sample_is_exact_and_partition_independent(spark):
    df = spark.createDataFrame([("mitbih", "train", i, i % 3, "c", [float(i)]) for i in range(500)], BEAT_SCHEMA)
    a = {(r.label, r.sample_idx): r.beat_id for r in signals.sample_per_class(df, n=50).collect()}
    b = {(r.label, r.sample_idx): r.beat_id for r in signals.sample_per_class(df.repartition(7), n=50).collect()}
    assert a == b and len(a) == 150 and len(set(a.values())) == 150
    small = signals.sample_per_class(df.where("beat_id < 10"), n=50)
    assert small.count() == 10


def test_exact_split_count_and_stability(spark):
    df = spark.createDataFrame([("ptbdb", "train", i, i % 2, "c", [0.0]) for i in range(1237)], BEAT_SCHEMA)
    a = {r.beat_id: r.split for r in signals.resplit_ptbdb(df).collect()}
    b = {r.beat_id: r.split for r in signals.resplit_ptbdb(df.repartition(5)).collect()}
    assert a == b and sum(1 for s in a.values() if s == "train") == int(0.8 * 1237)


def detect(x):
    """The landmark columns of one beat, with None for absent landmarks."""
    return {k: None if v is pd.NA else v for k, v in landmarks.landmarks_of([x]).iloc[0].items()}


def clean_beat(n=200):
    t = np.linspace(0, 1, n)
    waves = [(0.12, 0.20, 0.04), (-0.08, 0.33, 0.012), (1.0, 0.36, 0.015), (-0.15, 0.39, 0.012), (0.25, 0.55, 0.06)]
    return sum(a * np.exp(-((t - c) ** 2) / (2 * w * w)) for a, c, w in waves)


def test_landmarks_of_a_clean_beat():
    x = clean_beat()
    found = detect(x)
    idx = {m: found[f"{m.lower()}_idx"] for m in "PQRST"}
    assert all(v is not None for v in idx.values())
    assert idx["P"] < idx["Q"] < idx["R"] < idx["S"] < idx["T"]
    assert abs(idx["R"] - 0.36 * 199) <= 1 and abs(idx["P"] - 0.20 * 199) <= 2 and abs(idx["T"] - 0.55 * 199) <= 3
    assert found["r_amp"] == pytest.approx(float(x.max()))


def test_flat_and_empty_beats_have_no_landmarks():
    assert all(v is None for v in detect(np.zeros(200)).values())
    assert all(v is None for v in detect([]).values())
    assert all(v is None for v in detect(None).values())


def test_udf_equals_python_detector_and_intervals(spark):
    x = list(clean_beat())
    df = beats_of(spark, {1: x, 2: [0.0] * 50, 3: None})
    fid = {r.beat_id: r.asDict() for r in landmarks.detect_fiducials(df, keys=("beat_id",)).collect()}
    expected = detect(np.asarray(x))
    assert {k: fid[1][k] for k in expected} == expected
    assert all(fid[2][k] is None for k in expected) and all(fid[3][k] is None for k in expected)
    intervals = {r.interval: r for r in landmarks.beat_intervals(
        landmarks.detect_fiducials(df, keys=("beat_id", "signal"))).collect()}
    pr = intervals["PR"]
    assert pr.start == expected["p_idx"] and pr.end == expected["r_idx"] and pr.length == pr.end - pr.start
    assert pr.amp_max == pytest.approx(max(x[pr.start:pr.end + 1]))
    assert pr.amp_min == pytest.approx(min(x[pr.start:pr.end + 1]))


def strip_rows(lengths, beat=None):
    rows = []
    for strip_id, n in lengths.items():
        base = np.tile(clean_beat(), n // 200 + 1) if beat is None else beat
        rows += [(strip_id, p, float(base[p])) for p in range(n)]
    return rows


def test_strips_keep_complete_beats_and_a_lone_short_one(spark):
    samples = spark.createDataFrame(strip_rows({1: 450, 2: 150, 3: 9}), "strip_id long, pos long, value double")
    cut = strips.cut_beats(samples, 200)
    assert sorted((r.strip_id, r.beat_no) for r in cut.collect()) == [(1, 0), (1, 1), (2, 0)]
    points = strips.strip_fiducials(samples.unionByName(samples.limit(30)), 200)
    r_pos = sorted(r.position for r in points.where("landmark = 'R' and strip_id = 1").collect())
    x = clean_beat()
    assert r_pos == [int(np.argmax(x)), 200 + int(np.argmax(x))]
    tracks = {(r.strip_id, r.landmark): r.positions for r in strips.fiducial_tracks(points, upto=200).collect()}
    assert tracks[(1, "R")] == [int(np.argmax(x))]


def test_union_labelled_overwrites_labels(spark):
    normal = beats_of(spark, {1: [0.0]}, label=7)
    abnormal = beats_of(spark, {2: [1.0]}, label=7)
    got = {r.beat_id: r.label for r in signals.union_labelled(normal, abnormal).collect()}
    assert got == {1: 0, 2: 1}
