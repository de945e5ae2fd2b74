"""The original delimited exports read into the same clean tables as the Parquet tables."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.errors import AnalysisException

from fourfold.plans import file_jobs


def write(text: str, name: str, encoding: str = "utf-8") -> str:
    folder = tempfile.mkdtemp(prefix="csv-in-")
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        f.write(text)
    return folder


def test_load_counts_records_and_missing_files(spark, sf0001, tmp_path):
    # Made-up installations of which one has no point, and beats of which one has no label.
    paths = {"equipment": str(tmp_path / "none"), "healthcare": str(tmp_path / "none"),
             "bases": write("Geo Point;COMPONENT;Site Name;Joint Base;State Terr;Oper Stat;PERIMETER;AREA\n"
                            "1.5, 2;a;b;;Texas;Active;1;1\nINVALID;a;b;;Texas;Active;1;1\n", "bases.csv"),
             "ecg": write("0.1,0.2,3\n0.1,0.2,\n0.3,0.4,0\n", "mitbih_train.csv")}
    with pytest.raises(AnalysisException):
        file_jobs.load_source_files(spark, paths, sf0001)
    report = file_jobs.load_source_files(spark, paths, sf0001, on_missing="empty").collect()
    assert sorted(map(tuple, report)) == [("bases", 2, 1, 1), ("ecg", 3, 2, 1), ("equipment", 0, 0, 0), ("healthcare", 0, 0, 0)]
