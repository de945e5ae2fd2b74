"""Raw tables as the loading jobs receive them, read by name from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """A required input column is absent."""


# Raw column layouts, as text, for typed empty tables.
RAW_SCHEMAS = {
    "transfers": ", ".join(f"{c} string" for c in ("state", "agency_name", "nsn", "item_name", "quantity", "ui",
                                                   "acquisition_value", "demil_code", "demil_ic", "ship_date",
                                                   "station_type")),
    "bases": ("geo_point string, geo_shape string, objectid_1 long, objectid long, component string, site_name string, "
              "joint_base string, state_terr string, country string, oper_stat string, perimeter string, area string, "
              "shape_leng double, shape_area double"),
    "transcriptions": ("serial_no long, description string, medical_specialty string, sample_name string, "
                       "transcription string, keywords string, cleaned_transcription string"),
    "heartbeats": "source_file string, line_no long, signal array<double>, label double",
}


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Fail when any required column is absent (checked on the schema, without reading data)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table}: missing required columns {missing}")


def read_table(spark: SparkSession, folder: str, name: str, on_error: str = "raise",
               schema: str | None = None) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``.

    With ``on_error="empty"`` and a ``schema``, a missing table gives an empty table of
    that schema instead of an error.
    """
    return read_or_empty(spark, lambda: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), on_error, schema)


def read_or_empty(spark: SparkSession, read: Callable[[], DataFrame], on_error: str = "raise",
                  schema: str | None = None) -> DataFrame:
    """What ``read`` gives, or with ``on_error="empty"`` an empty table of ``schema`` if its files are missing."""
    if on_error == "raise":
        return read()
    if on_error != "empty" or schema is None:
        raise ValueError("on_error='empty' needs a schema; otherwise use on_error='raise'")
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
