"""Jobs over heartbeat signals and long recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators import classes, landmarks, signals, strips
from fourfold.plans import tables


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Beats per dataset, split and class."""
    return signals.class_distribution(tables.beats(spark, folder))


def class_waveform_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean waveform and spread band per class and position."""
    return signals.class_waveform_stats(tables.beats(spark, folder))


def class_signal_features(spark: SparkSession, folder: str, level: float = 0.5) -> DataFrame:
    """Mean peak, energy and level crossings per class."""
    return signals.class_signal_features(tables.beats(spark, folder), level)


def class_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation between the mean waveforms of every pair of classes."""
    return signals.class_correlation(tables.beats(spark, folder))


def pca_embedding(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Principal-component scores of the beats of each dataset."""
    return signals.pca_embedding(tables.beats(spark, folder), k)


def sample_per_class(spark: SparkSession, folder: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Seeded sample of beats per class."""
    return signals.sample_per_class(tables.beats(spark, folder), n, seed)


def resplit_ptbdb(spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Seeded exact train/test split of the two-class beat set."""
    return signals.resplit_ptbdb(tables.beats(spark, folder), fraction, seed)


def classify_beats(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every test beat as learned from the train beats of its dataset.

    The files of the two-class set hold one class each, so its beats are split anew: file names then say nothing about them.
    """
    beats = tables.beats(spark, folder)
    columns = ["dataset", "source_file", "line_no", "label", "signal", "beat_id"]
    split = (beats.where(F.col("dataset") != "ptbdb").select(*columns, "split")
             .unionByName(signals.resplit_ptbdb(beats, columns=columns)))
    model = classes.fit_classes(split.where("split = 'train'"))
    found = classes.predict_classes(split.where("split = 'test'"), model)
    return found.select("dataset", "source_file", "line_no", "label", "predicted")


def smooth_signals(spark: SparkSession, folder: str, window: int = 5) -> DataFrame:
    """Moving average of every beat."""
    return signals.smooth_signals(tables.beats(spark, folder), window)


def normalize_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaled beats."""
    return signals.normalize_signals(tables.beats(spark, folder))


def prepare_beats(spark: SparkSession, folder: str, head: int = 15, tail: int = 5) -> DataFrame:
    """Trimmed, scaled and smoothed beats."""
    return signals.prepare_beats(tables.beats(spark, folder), head, tail)


def detect_fiducials(spark: SparkSession, folder: str) -> DataFrame:
    """P, Q, R, S and T landmarks of every beat, with its dataset and class."""
    beats = tables.beats(spark, folder)
    return landmarks.detect_fiducials(beats, keys=("beat_id", "dataset", "label", "class_name"))


def beat_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """PR, QT and ST intervals of every beat."""
    beats = tables.beats(spark, folder)
    fid = landmarks.detect_fiducials(beats, keys=("beat_id", "signal"))
    return landmarks.beat_intervals(fid)


def class_landmark_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Landmark detection rates and mean interval lengths per class."""
    return landmarks.class_landmark_rates(tables.beats(spark, folder))


def strip_fiducials(spark: SparkSession, folder: str, beat_length: int = 200) -> DataFrame:
    """Landmarks of long recordings at their positions in the recording."""
    return strips.strip_fiducials(tables.ecg_samples(spark, folder), beat_length)


def fiducial_tracks(spark: SparkSession, folder: str, beat_length: int = 200, upto: int | None = None) -> DataFrame:
    """Ordered landmark positions and amplitudes per recording and landmark type."""
    return strips.fiducial_tracks(strip_fiducials(spark, folder, beat_length), upto)


def beat_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Signal lengths per beat file, for checking files with short lines."""
    beats = tables.beats(spark, folder)
    return beats.groupBy("source_file", F.size("signal").alias("length")).agg(F.count(F.lit(1)).alias("n"))
