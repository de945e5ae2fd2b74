"""Running metric totals and summaries from a stream of metric events.

Every event counts however late it arrives, so no watermark drops data; exact replays
are removed by a streaming de-duplication whose state is keyed by a digest of the
event's content and spread over the shuffle partitions (a RocksDB state store keeps it
on disk at scale).
Results are kept per metric key in update mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.functions.keys import metric_key
from fourfold.streaming.common import append_epochs, latest_per_key, read_parquet_stream

COUNTER_SCHEMA = "metric_key string, total double"
SUMMARY_SCHEMA = "metric_key string, count long, sum double, min double, max double, mean double"
PERCENTILE_SCHEMA = "name string, hour timestamp_ntz, count long, p50 double, p99 double"


def event_digest(events: DataFrame):
    """A 16-byte digest of an event's full content (time to the microsecond, kind, name,
    labels as sorted entries, value as exact text)."""
    content = F.to_json(F.struct(F.col("ts").cast("string").alias("t"), F.col("kind").alias("k"),
                                 F.col("name").alias("n"), F.array_sort(F.map_entries("labels")).alias("l"),
                                 F.col("value").cast("string").alias("v")))
    return F.unhex(F.md5(content))


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with exact copies removed.

    The streaming de-duplication keys its state by the 16-byte digest of each event
    instead of the event itself, so the state kept for every distinct event stays small.
    """
    return events.withColumn("_digest", event_digest(events)).dropDuplicates(["_digest"]).drop("_digest")


def metric_counters(events: DataFrame) -> DataFrame:
    """Sum of increments per metric key over counter events; a null value counts as 1."""
    c = distinct_events(events).where(F.col("kind") == "counter")
    return (c.select(metric_key(F.col("name"), F.col("labels")).alias("metric_key"),
                     F.coalesce(F.col("value"), F.lit(1.0)).alias("inc"))
            .groupBy("metric_key").agg(F.sum("inc").alias("total")))


def metric_summaries(events: DataFrame, digits: int = 6) -> DataFrame:
    """Count, sum, minimum, maximum (at least 0) and mean per metric key over summary events."""
    s = distinct_events(events).where((F.col("kind") == "summary") & F.col("value").isNotNull())
    g = (s.select(metric_key(F.col("name"), F.col("labels")).alias("metric_key"), "value")
         .groupBy("metric_key")
         .agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("_sum"), F.min("value").alias("_min"),
              F.max("value").alias("_max")))
    return g.select("metric_key", F.col("count").cast("long"),
                    F.bround("_sum", digits).alias("sum"), F.bround("_min", digits).alias("min"),
                    F.bround(F.greatest(F.col("_max"), F.lit(0.0)), digits).alias("max"),
                    F.bround(F.col("_sum") / F.col("count"), digits).alias("mean"))


def metric_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per name and clock hour, the number of observations with their median and 99th percentile.

    Both are observed values. An hour's state is a sketch of bounded size; it places a value wrongly by at most one in
    ``accuracy`` of the hour's observations, so hours with fewer are exact.
    """
    s = distinct_events(events).where((F.col("kind") == "summary") & F.col("value").isNotNull())
    hour = F.expr("ts - make_dt_interval(0, 0, minute(ts), extract(SECOND FROM ts))").cast("timestamp_ntz")
    g = s.groupBy("name", hour.alias("hour")).agg(F.count(F.lit(1)).alias("count"),
                                                  F.percentile_approx("value", [0.5, 0.99], accuracy).alias("_p"))
    return g.select("name", "hour", "count", F.get("_p", F.lit(0)).alias("p50"), F.get("_p", F.lit(1)).alias("p99"))


def _run(spark: SparkSession, view: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = (view.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_epochs(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_counters(spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available event file into ``sink`` and return the current totals."""
    events = read_parquet_stream(spark, folder, glob, max_files_per_trigger)
    _run(spark, metric_counters(events), sink, checkpoint).awaitTermination()
    return latest_per_key(spark, sink, ["metric_key"], COUNTER_SCHEMA)


def run_summaries(spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available event file into ``sink`` and return the current summaries."""
    events = read_parquet_stream(spark, folder, glob, max_files_per_trigger)
    _run(spark, metric_summaries(events), sink, checkpoint).awaitTermination()
    return latest_per_key(spark, sink, ["metric_key"], SUMMARY_SCHEMA)


def run_percentiles(spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available event file into ``sink`` and return the current percentiles."""
    events = read_parquet_stream(spark, folder, glob, max_files_per_trigger)
    _run(spark, metric_percentiles(events), sink, checkpoint).awaitTermination()
    return latest_per_key(spark, sink, ["name", "hour"], PERCENTILE_SCHEMA)
