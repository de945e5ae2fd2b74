"""Landmarks of long signal recordings ("strips") cut into fixed-length beats.

Samples are grouped by ``(strip_id, beat number)``, so one group never holds more than
one beat, however long a strip is; a very long strip simply yields many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.operators.landmarks import LANDMARKS, landmarks_udf

POINT_COLUMNS = ("strip_id", "beat_no", "landmark", "position", "amplitude")
MIN_BEAT_SAMPLES = 10


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One sample per (strip, position): replayed copies are dropped."""
    return samples.dropDuplicates(["strip_id", "pos"])


def cut_beats(samples: DataFrame, beat_length: int = 200) -> DataFrame:
    """Beats of ``beat_length`` samples as ordered arrays, one row per ``(strip_id, beat_no)``.

    A trailing partial beat is dropped unless it is the strip's only beat; beats with
    fewer than 10 samples are skipped. Missing values stay null in the array.
    """
    s = distinct_samples(samples).select("strip_id", "pos", "value")
    beats = (s.withColumn("beat_no", F.floor(F.col("pos") / beat_length).cast("long"))
             .groupBy("strip_id", "beat_no")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("_pts"),
                  F.max("pos").alias("_last")))
    # Strip lengths come from the beats, a table about beat_length times smaller than the samples.
    lengths = beats.groupBy("strip_id").agg((F.max("_last") + 1).alias("_strip_len"))
    beats = beats.join(lengths, "strip_id")
    complete = (F.col("beat_no") + 1) * beat_length <= F.col("_strip_len")
    only = (F.col("beat_no") == 0) & (F.col("_strip_len") < beat_length)
    beats = beats.where((complete | only) & (F.size("_pts") >= MIN_BEAT_SAMPLES))
    return beats.select("strip_id", "beat_no", (F.col("beat_no") * beat_length).alias("start"),
                        F.transform("_pts", lambda p: p["pos"]).alias("positions"),
                        F.transform("_pts", lambda p: p["value"]).alias("values"))


def beat_landmark_points(beats: DataFrame) -> DataFrame:
    """Run the detector on cut beats and report each landmark at its position in the recording."""
    found = beats.select("strip_id", "beat_no", "positions", "values", landmarks_udf(F.col("values")).alias("_lm"))
    points = F.array(*[F.struct(F.lit(m).alias("landmark"), F.col(f"_lm.{m.lower()}_idx").alias("_i"),
                                F.col(f"_lm.{m.lower()}_amp").alias("amplitude")) for m in LANDMARKS])
    rows = found.select("strip_id", "beat_no", "positions", F.inline(points)).where(F.col("_i").isNotNull())
    return rows.select("strip_id", "beat_no", "landmark",
                       F.element_at("positions", F.col("_i") + 1).cast("long").alias("position"), "amplitude")


def strip_fiducials(samples: DataFrame, beat_length: int = 200) -> DataFrame:
    """Every landmark of every kept beat of every strip, at its position in the recording."""
    return beat_landmark_points(cut_beats(samples, beat_length))


def fiducial_tracks(points: DataFrame, upto: int | None = None) -> DataFrame:
    """Per strip and landmark: positions in ascending order with the matching amplitudes.

    With ``upto``, only landmarks before that position are used. Each row holds one
    strip's track, so its size grows with the strip's length.
    """
    if upto is not None:
        points = points.where(F.col("position") < upto)
    tracks = points.groupBy("strip_id", "landmark").agg(
        F.array_sort(F.collect_list(F.struct("position", "amplitude"))).alias("_t"))
    return tracks.select("strip_id", "landmark", F.transform("_t", lambda p: p["position"]).alias("positions"),
                         F.transform("_t", lambda p: p["amplitude"]).alias("amplitudes"))
