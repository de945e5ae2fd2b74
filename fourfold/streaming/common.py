"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_parquet_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` matching ``glob`` as a stream, in file arrival order.

    A plain name such as ``events.parquet`` is one table: a file or a folder of files. The schema is taken from the
    files present when the stream starts.
    """
    options = {"pathGlobFilter": glob}
    if not set(glob) & set("*?[{"):
        # A stream takes a single file only by a pattern, for which braces suffice.
        options, folder = {"basePath": folder}, f"{folder.rstrip('/')}/{{{glob}}}"
    schema = spark.read.options(**options).parquet(folder).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def event_time(c: str, dtype: str) -> Column:
    """An event-time column usable by watermarks: zone-less times are read as UTC."""
    if dtype == "timestamp_ntz":
        return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{c}`))")
    return F.col(c).cast("timestamp")


def append_epochs(sink: str):
    """A ``foreachBatch`` writer appending each micro-batch with its epoch number.

    A batch that is replayed after a failure is appended again with the same epoch and
    the same values, so readers that keep the latest epoch per key are unaffected.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(int(epoch_id)).cast("long")).write.mode("append").parquet(sink)

    return write


def latest_per_key(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key from a sink written by :func:`append_epochs`."""
    try:
        rows = spark.read.parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    w = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    cols = [c.split()[0] for c in schema.split(",")]
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*cols)
