"""Learned beat classes: held-out quality, and the same result whatever the partitions."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from conftest import data_root

from fourfold.operators import classes
from fourfold.plans import signal_jobs


def quality(rows) -> dict[str, float]:
    """For each dataset, the share of right predictions within each true class, averaged over the classes."""
    right = defaultdict(lambda: defaultdict(list))
    for r in rows:
        right[r.dataset][r.label].append(r.label == r.predicted)
    return {d: float(np.mean([np.mean(v) for v in by.values()])) for d, by in right.items()}


def test_held_out_beats(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = quality(signal_jobs.classify_beats(spark, folder).collect())
    assert found["mitbih"] >= 0.7 and found["ptbdb"] >= 0.9


def made_up(n: int, rare: int):
    """Made-up beats: class 0 rises, the rare class 3 falls; some are short, flat, or lack samples."""
    draw = np.random.default_rng(1)
    rows = []
    for i in range(n):
        label = 3 if i % rare == 0 else 0
        wave = np.linspace(0, 1, 20) if label == 0 else np.linspace(1, 0, 20)
        signal = [float(v) for v in wave + draw.normal(0, 0.1, 20)]
        if i % 11 == 1:
            signal[4] = None
        rows.append(("d", i, label, signal[:17] if i % 7 == 1 else signal))
    return rows


def test_rare_classes_count_and_partitions_do_not(spark):
    schema = "dataset string, line_no int, label int, signal array<double>"
    train = spark.createDataFrame(made_up(600, 50), schema)
    one, many = classes.fit_classes(train.repartition(1)), classes.fit_classes(train.repartition(7, "line_no"))
    assert one.labels == many.labels == {"d": [0, 3]} and (one.weights["d"] == many.weights["d"]).all()
    odd = [("d", -1, 0, []), ("d", -2, 0, [0.0] * 20), ("unknown", -3, 0, [0.5] * 20), ("d", -4, 0, [float("nan")] * 30)]
    found = classes.predict_classes(spark.createDataFrame(made_up(100, 4) + odd, schema), one).collect()
    assert all(r.predicted == r.label for r in found if r.line_no >= 0)
    assert {r.line_no: r.predicted is None for r in found if r.line_no < 0} == {-1: False, -2: False, -3: True, -4: False}


def test_no_train_beats(spark):
    empty = spark.createDataFrame([], "dataset string, label int, signal array<double>")
    assert classes.fit_classes(empty).labels == {}
