"""Landmarks of made-up beats whose waves have known centres."""

from __future__ import annotations

import numpy as np
import pytest

from fourfold.operators.landmarks import fill_dropouts, find_landmarks, landmarks_of


def beat(n, r, p=-0.16, t=0.19, scale=1.0, noise=0.0, seed=0):
    """A beat with its R wave at ``r``, and P and T waves at given distances from it, as shares of ``n``."""
    x = np.arange(n) / n
    waves = [(0.12, r + p, 0.03), (-0.1, r - 0.03, 0.012), (1.0, r, 0.012), (-0.15, r + 0.03, 0.012), (0.25, r + t, 0.04)]
    clean = sum(a * np.exp(-((x - c) ** 2) / (2 * w * w)) for a, c, w in waves)
    return scale * clean + np.random.default_rng(seed).normal(0, noise, n)


@pytest.mark.parametrize("n", [120, 187, 400])
def test_wave_centres(n):
    cases = [(r, p, t) for r in (0.3, 0.4, 0.5) for p in (-0.2, -0.14) for t in (0.17, 0.3)]
    found = find_landmarks(np.stack([beat(n, *c, scale=s) for c in cases for s in (0.3, 1.0)])) / n
    want = np.array([(r + p, r - 0.035, r, r + 0.035, r + t) for r, p, t in cases for _ in range(2)])
    assert (np.abs(found - want) < (0.02, 0.02, 0.01, 0.02, 0.02)).all()


def test_a_little_noise_moves_r_little():
    found = find_landmarks(np.stack([beat(200, 0.4, noise=0.01, seed=i) for i in range(50)]))
    assert (np.abs(found[:, 2] - 80) <= 2).all()


def test_beats_without_waves():
    flat = [None, [], [0.5], [0.5, 0.6], np.zeros(187), np.full(187, np.nan), 0.05 * beat(187, 0.4)]
    assert landmarks_of(flat).isna().all().all() and len(landmarks_of(flat)) == len(flat)
    assert landmarks_of([]).empty


def test_dropouts_take_the_sample_before():
    x = np.array([[np.nan, 1.0, np.nan, np.nan, 2.0], [3.0, np.nan, 4.0, 5.0, np.nan]])
    assert fill_dropouts(x).tolist() == [[1, 1, 1, 1, 2], [3, 3, 4, 5, 5]]


def test_lengths_do_not_matter_to_each_other():
    beats = [beat(187, 0.4), beat(150, 0.3), beat(187, 0.5)]
    together = landmarks_of(beats)
    for i, x in enumerate(beats):
        assert together.iloc[i].equals(landmarks_of([x]).iloc[0])
