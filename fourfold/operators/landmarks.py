"""Heartbeat landmarks (P, Q, R, S, T) by searching each wave against the line it rises from.

Beats of equal length are stacked into a matrix and searched together, one array operation at a time:

- The R wave lies where the signal changes fastest: the tallest sample around the stretch with the most
  slope energy. A beat whose range is under a tenth of the unit amplitude is flat and has no landmarks.
- Q and S are the feet of the R wave: the nearest sample on either side where the signal stops falling.
- P is sought before Q and T after S. A straight line joins both ends of that stretch, and the wave's top is
  the sample that stands highest above the line, if it does so by more than a small share of the beat's range.

Indices are 0-based; every amplitude is read from the input signal with its dropouts filled.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDMARKS = ("P", "Q", "R", "S", "T")

LANDMARK_SCHEMA = StructType([StructField(f"{m.lower()}_{f}", IntegerType() if f == "idx" else DoubleType())
                              for m in LANDMARKS for f in ("idx", "amp")])

#: The smallest range of a beat that isn't flat, and the height of a P or T wave as a share of the range.
LEAST_RANGE, LEAST_WAVE = 0.1, 0.03
#: How far the QRS complex, the P wave and the T wave reach from R, as shares of the beat.
COMPLEX, BEFORE, AFTER = 0.04, 0.35, 0.45


def fill_dropouts(beats: np.ndarray) -> np.ndarray:
    """Each missing sample of a matrix of beats as the one before it (the first present one at the start)."""
    missing = np.isnan(beats)
    if not missing.any():
        return beats
    place = np.where(missing, -1, np.arange(beats.shape[1]))
    place = np.maximum.accumulate(place, axis=1)
    place = np.where(place < 0, np.argmin(missing, axis=1)[:, None], place)
    return np.take_along_axis(beats, place, axis=1)


def _wave(beats: np.ndarray, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The sample between ``start`` and ``end`` that stands highest above the line joining them, or -1."""
    rows, at = np.arange(len(beats)), np.arange(beats.shape[1])
    low, high = beats[rows, start], beats[rows, end]
    slope = (high - low) / np.maximum(end - start, 1)
    above = beats - (low[:, None] + slope[:, None] * (at - start[:, None]))
    above = np.where((at > start[:, None]) & (at < end[:, None]), above, -np.inf)
    top = above.argmax(axis=1)
    return np.where(above[rows, top] > least, top, -1)


def find_landmarks(beats: np.ndarray) -> np.ndarray:
    """Positions of P, Q, R, S and T in each row of a matrix of beats; -1 where a landmark is absent."""
    m, n = beats.shape
    if n < 3 or not m:
        return np.full((m, len(LANDMARKS)), -1)
    at, width = np.arange(n), max(1, round(COMPLEX * n))
    span = beats.max(axis=1) - beats.min(axis=1)
    energy = np.cumsum(np.pad(np.diff(beats, axis=1) ** 2, ((0, 0), (width + 1, width))), axis=1)
    centre = (energy[:, 2 * width:] - energy[:, :-2 * width]).argmax(axis=1)
    r = np.where(np.abs(at - centre[:, None]) <= 2 * width, beats, -np.inf).argmax(axis=1)
    # Where the signal no longer falls, seen from R to the left and to the right; the ends of the beat count too.
    left = np.pad(beats[:, :-1] >= beats[:, 1:], ((0, 0), (1, 0)), constant_values=True) & (at < r[:, None])
    right = np.pad(beats[:, 1:] >= beats[:, :-1], ((0, 0), (0, 1)), constant_values=True) & (at > r[:, None])
    q = np.where(left.any(axis=1), n - 1 - left[:, ::-1].argmax(axis=1), -1)
    s = np.where(right.any(axis=1), right.argmax(axis=1), -1)
    least = LEAST_WAVE * span
    p = np.where(q > 1, _wave(beats, np.maximum(0, r - round(BEFORE * n)), np.maximum(q, 0), least), -1)
    t = np.where(s >= 0, _wave(beats, np.maximum(s, 0), np.minimum(n - 1, r + round(AFTER * n)), least), -1)
    found = np.stack([p, q, r, s, t], axis=1)
    found[~(span >= LEAST_RANGE)] = -1
    return found


def landmarks_of(signals) -> pd.DataFrame:
    """The landmark columns of a sequence of beats of any lengths; missing and wholly missing beats have none."""
    out = np.full((len(signals), 2 * len(LANDMARKS)), np.nan)
    by_length: dict[int, list[int]] = {}
    arrays = [None if x is None else np.asarray(x, dtype=np.float64) for x in signals]
    for i, x in enumerate(arrays):
        if x is not None and len(x) and not np.isnan(x).all():
            by_length.setdefault(len(x), []).append(i)
    for rows in by_length.values():
        beats = fill_dropouts(np.stack([arrays[i] for i in rows]))
        found = find_landmarks(beats)
        out[rows, ::2] = np.where(found >= 0, found, np.nan)
        out[rows, 1::2] = np.where(found >= 0, np.take_along_axis(beats, np.maximum(found, 0), axis=1), np.nan)
    table = pd.DataFrame(out, columns=LANDMARK_SCHEMA.names)
    return table.astype({c: "Int32" for c in table.columns[::2]} | {c: "Float64" for c in table.columns[1::2]})


@pandas_udf(LANDMARK_SCHEMA)
def landmarks_udf(signals: pd.Series) -> pd.DataFrame:
    """Landmarks of each signal in an Arrow batch."""
    return landmarks_of(signals)


def landmark_columns(struct_col: str = "_lm") -> list:
    return [F.col(f"{struct_col}.{m.lower()}_{f}").alias(f"{m.lower()}_{f}") for m in LANDMARKS for f in ("idx", "amp")]


def detect_fiducials(beats: DataFrame, signal: str = "signal", keys=("beat_id",)) -> DataFrame:
    """Landmark index and amplitude columns (``p_idx``, ``p_amp``, ... ``t_amp``) for every beat."""
    return beats.select(*keys, landmarks_udf(F.col(signal)).alias("_lm")).select(*keys, *landmark_columns())


INTERVALS = (("PR", "p", "r"), ("QT", "q", "t"), ("ST", "s", "t"))


def beat_intervals(fiducials: DataFrame, signal: str = "signal") -> DataFrame:
    """PR, QT and ST intervals whose two landmarks are present, with the signal's range over the span."""
    specs = F.array(*[F.struct(F.lit(name).alias("interval"), F.col(f"{a}_idx").alias("start"),
                               F.col(f"{b}_idx").alias("end")) for name, a, b in INTERVALS])
    rows = fiducials.select("beat_id", signal, F.inline(specs)).where(
        F.col("start").isNotNull() & F.col("end").isNotNull())
    lo, hi = F.least("start", "end"), F.greatest("start", "end")
    span = F.slice(F.col(signal), lo + 1, hi - lo + 1)
    return rows.select("beat_id", "interval", F.col("start").cast("int"), F.col("end").cast("int"),
                       (F.col("end") - F.col("start")).cast("int").alias("length"),
                       F.array_min(span).alias("amp_min"), F.array_max(span).alias("amp_max"))


def class_landmark_rates(beats: DataFrame) -> DataFrame:
    """Per dataset and class: beats, the share with each landmark, and mean PR, QT and ST lengths."""
    fid = detect_fiducials(beats, keys=("dataset", "label", "class_name", "beat_id"))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(f"{m.lower()}_idx").isNotNull().cast("double")).alias(f"{m.lower()}_rate") for m in LANDMARKS]
    aggs += [F.avg(F.col(f"{b}_idx") - F.col(f"{a}_idx")).alias(f"mean_{name.lower()}") for name, a, b in INTERVALS]
    return fid.groupBy("dataset", "label", "class_name").agg(*aggs)
