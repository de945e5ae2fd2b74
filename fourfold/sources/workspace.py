"""Folders for the tables and files that jobs write.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``,
in a new sub-folder per run, so no run ever overwrites or deletes another run's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work root for one job's output."""
    return f"{work_root(spark)}/fourfold/{name}-{uuid.uuid4().hex[:16]}"


def checkpointed(df):
    """``df`` materialized with a reliable checkpoint in the shared work root.

    Used where a job makes several passes over the same rows, so each pass reads the
    stored rows instead of recomputing their lineage, and a lost executor's data is
    re-read rather than recomputed from the raw tables.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)
