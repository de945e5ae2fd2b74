"""Clean tables read from a folder of raw Parquet tables, as lazy plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.sources import ingest
from fourfold.sources.raw import read_table


def transfers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_transfers(read_table(spark, folder, "transfers"),
                                  read_table(spark, folder, "nsn_prefixes"))


def bases(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_bases(read_table(spark, folder, "bases"))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_records(read_table(spark, folder, "transcriptions"))


def beats(spark: SparkSession, folder: str) -> DataFrame:
    kept, _ = ingest.label_beats(read_table(spark, folder, "heartbeats"),
                                 read_table(spark, folder, "beat_classes"))
    return kept


def state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_codes")


def demil_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demil_labels")


def ecg_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ecg_samples")
