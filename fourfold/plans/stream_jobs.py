"""Jobs that read a table of the folder as a stream and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.sources.workspace import new_folder
from fourfold.streaming import beats, metrics


def stream_metric_counters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running counter totals per metric key from the metric event stream."""
    base = out or new_folder(spark, "metric-counters")
    return metrics.run_counters(spark, folder, f"{base}/sink", f"{base}/checkpoint", glob="metric_events.parquet")


def stream_metric_summaries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running observation summaries per metric key from the metric event stream."""
    base = out or new_folder(spark, "metric-summaries")
    return metrics.run_summaries(spark, folder, f"{base}/sink", f"{base}/checkpoint", glob="metric_events.parquet")


def stream_metric_percentiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Median and 99th percentile per metric name and hour from the metric event stream."""
    base = out or new_folder(spark, "metric-percentiles")
    return metrics.run_percentiles(spark, folder, f"{base}/sink", f"{base}/checkpoint", glob="metric_events.parquet")


def stream_beat_fiducials(spark: SparkSession, folder: str, beat_length: int = 200, out: str | None = None) -> DataFrame:
    """Landmarks of each complete beat of the recordings read as a stream."""
    base = out or new_folder(spark, "beat-landmarks")
    return beats.run_beat_landmarks(spark, folder, f"{base}/sink", f"{base}/checkpoint",
                                    glob="ecg_samples.parquet", beat_length=beat_length)
