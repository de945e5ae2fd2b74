"""Cleaning of raw text rows into typed tables, on small rows that include odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fourfold.sources import ingest
from fourfold.sources.raw import MissingColumnsError

RAW_TRANSFER_COLUMNS = ("state, agency_name, nsn, item_name, quantity, ui, acquisition_value, demil_code, demil_ic, "
                        "ship_date, station_type")


@pytest.fixture(scope="module")
def prefixes(spark):
    return spark.createDataFrame([("10", "Weapons & Firearms"), ("23", "Vehicles & Transport"),
                                  ("58", "Communications & Electronics")], "prefix string, category string")


def transfer_row(**kw):
    base = dict(state="CA", agency_name="LAPD", nsn="1005-01-123-4567", item_name="RIFLE", quantity="1", ui="Each",
                acquisition_value="10", demil_code="D", demil_ic="1.0", ship_date="2020-01-15 00:00:00.000",
                station_type="State")
    base.update(kw)
    return tuple(base[c.strip()] for c in RAW_TRANSFER_COLUMNS.split(","))


def clean_one(spark, prefixes, **kw):
    schema = ", ".join(f"{c.strip()} string" for c in RAW_TRANSFER_COLUMNS.split(","))
    raw = spark.createDataFrame([transfer_row(**kw)], schema)
    return ingest.clean_transfers(raw, prefixes).collect()[0]


@pytest.mark.parametrize("text,expected", [("3.9", 3), ("1e2", 100), ("1,000", 0), ("1d", 0), ("-2", -2),
                                           (" 7 ", 7), ("N/A", 0), (None, 0), ("inf", 0), ("nan", 0), ("-3.9", -3)])
def test_quantity_is_a_truncated_plain_number(spark, prefixes, text, expected):
    assert clean_one(spark, prefixes, quantity=text).quantity == expected


@pytest.mark.parametrize("text,expected", [("$1,200.00", 0.0), ("1.5e3", 1500.0), ("NaN", 0.0), ("-", 0.0),
                                           ("517.21", 517.21), ("  12.5\t", 12.5)])
def test_value_is_a_plain_number_else_zero(spark, prefixes, text, expected):
    assert clean_one(spark, prefixes, acquisition_value=text).acquisition_value == expected


@pytest.mark.parametrize("text,expected", [
    ("2018-01-30 00:00:00.000", dt.datetime(2018, 1, 30)), ("2020-01-15", dt.datetime(2020, 1, 15)),
    ("2019-13-45 00:00:00.000", None), ("01/15/2020", None), ("", None), ("2020-02-30", None)])
def test_ship_date_accepts_only_valid_iso_dates(spark, prefixes, text, expected):
    row = clean_one(spark, prefixes, ship_date=text)
    assert row.ship_date == expected
    assert row.year == (expected.year if expected else None)


def test_text_fields(spark, prefixes):
    row = clean_one(spark, prefixes, agency_name=" LAPD ", demil_code=None, station_type=None, state=" CA",
                    demil_ic="x")
    assert (row.agency_name, row.demil_code, row.station_type, row.state, row.demil_ic) == (
        "LAPD", "Unknown", "Unknown", " CA", None)
    assert clean_one(spark, prefixes, demil_code=" d ").demil_code == "d"


@pytest.mark.parametrize("nsn,category", [("1005-01", "Weapons & Firearms"), ("9999", "Other"), (None, "Other"),
                                          ("5", "Other"), ("", "Other"), (" 10-1", "Other"),
                                          ("2320-1", "Vehicles & Transport")])
def test_category_from_unstripped_prefix(spark, prefixes, nsn, category):
    assert clean_one(spark, prefixes, nsn=nsn).category == category


def test_missing_required_column_fails(spark, prefixes):
    raw = spark.createDataFrame([("CA",)], "state string")
    with pytest.raises(MissingColumnsError):
        ingest.clean_transfers(raw, prefixes)


def test_repeated_lines_are_kept(spark, prefixes):
    schema = ", ".join(f"{c.strip()} string" for c in RAW_TRANSFER_COLUMNS.split(","))
    raw = spark.createDataFrame([transfer_row(), transfer_row()], schema)
    assert ingest.clean_transfers(raw, prefixes).count() == 2


BASE_SCHEMA = ("geo_point string, geo_shape string, objectid_1 long, objectid long, component string, "
               "site_name string, joint_base string, state_terr string, country string, oper_stat string, "
               "perimeter string, area string, shape_leng double, shape_area double")


def test_bases_points_defaults_and_measures(spark):
    rows = [
        ("31.23, -85.65", "{}", 1, 1, " Army Active ", "Fort A", "N/A", "Texas", "United States", "Active", "1.5", "2"),
        ("INVALID", None, 2, 2, "Navy", "B", None, "Texas", None, "Closed", "1", "1"),
        ("31.23", None, 3, 3, "Navy", "C", None, "Texas", None, "Closed", "1", "1"),
        ("31.2;-85.6", None, 4, 4, "Navy", "D", None, "Texas", None, "Closed", "1", "1"),
        ("1, 2, 3", None, 5, 5, None, None, " N/A ", None, "", None, "abc", None),
        ("", None, 6, 6, "Navy", "E", None, "Texas", None, "Closed", "1", "1"),
    ]
    raw = spark.createDataFrame([r + (1.0, 2.0) for r in rows], BASE_SCHEMA)
    out = {r.objectid_1: r for r in ingest.clean_bases(raw).collect()}
    assert sorted(out) == [1, 5]
    a, e = out[1], out[5]
    assert (a.lat, a.lon, a.component, a.joint_base, a.area, a.perimeter) == (31.23, -85.65, "Army Active", "Not Joint", 2.0, 1.5)
    assert (e.lat, e.lon, e.component, e.site_name, e.joint_base, e.state_terr, e.oper_stat, e.area, e.perimeter) == (
        1.0, 2.0, None, "Unknown", "N/A", "Unknown", "Unknown", 0.0, 0.0)
    assert e.country is None


RECORD_SCHEMA = ("serial_no long, description string, medical_specialty string, sample_name string, "
                 "transcription string, keywords string, cleaned_transcription string")


def test_records_keywords_and_length(spark):
    rows = [(0, "d", " Allergy / Immunology ", "s", "T", " allergy, rhinitis, ", "héllo wörld"),
            (1, "d", None, "s", None, "a ,", None),
            (2, "d", "N/A", "s", "", None, "咳嗽"),
            (3, "d", "X", "s", "t", ",,", "")]
    out = {r.serial_no: r for r in ingest.clean_records(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert (out[0].medical_specialty, out[0].keywords, out[0].transcription_length) == (
        "Allergy / Immunology", "allergy, rhinitis", 11)
    assert (out[1].keywords, out[1].transcription_length) == ("a ", 0)
    assert (out[2].medical_specialty, out[2].keywords, out[2].transcription, out[2].transcription_length) == (
        None, "", None, 2)
    assert (out[3].keywords, out[3].transcription_length) == ("", 0)


def test_beats_labels_split_and_ids(spark):
    classes = spark.createDataFrame([("mitbih", 0, "Normal"), ("mitbih", 2, "Ventricular"), ("ptbdb", 1, "Abnormal")],
                                    "dataset string, label int, class_name string")
    raw = spark.createDataFrame([
        ("mitbih_train.csv", 1, [0.1, 0.2], 2.0000000000000004),
        ("mitbih_train.csv", 2, [0.1], 1.5),
        ("mitbih_train.csv", 3, [0.1], 0.5),
        ("mitbih_test.csv", 1, [0.3, 0.4, 0.5], None),
        ("mitbih_test.csv", 2, [0.3], 7.0),
        ("ptbdb_abnormal.csv", 1, [0.0], 0.0),
        ("ptbdb_normal.csv", 1, [0.0], None),
    ], "source_file string, line_no long, signal array<double>, label double")
    beats, quarantined = ingest.label_beats(raw, classes)
    got = {(r.source_file, r.line_no): r for r in beats.collect()}
    assert quarantined.count() == 1
    assert len(got) == 6
    assert got[("mitbih_train.csv", 1)].label == 2 and got[("mitbih_train.csv", 1)].class_name == "Ventricular"
    assert got[("mitbih_train.csv", 2)].label == 2 and got[("mitbih_train.csv", 3)].label == 0
    assert got[("mitbih_test.csv", 2)].class_name == "Class 7" and got[("mitbih_test.csv", 2)].split == "test"
    assert got[("ptbdb_abnormal.csv", 1)].label == 1 and got[("ptbdb_abnormal.csv", 1)].split == "test"
    assert got[("ptbdb_normal.csv", 1)].label == 0 and got[("ptbdb_normal.csv", 1)].split == "train"
    assert got[("ptbdb_normal.csv", 1)].class_name == "Class 0"
    assert len({r.beat_id for r in got.values()}) == 6
    again = {(r.source_file, r.line_no): r.beat_id for r in ingest.label_beats(raw.repartition(3), classes)[0].collect()}
    assert again == {k: r.beat_id for k, r in got.items()}


def test_beats_from_unknown_files_fail(spark):
    classes = spark.createDataFrame([], "dataset string, label int, class_name string")
    raw = spark.createDataFrame([("other_file.csv", 1, [0.1], 0.0)],
                                "source_file string, line_no long, signal array<double>, label double")
    with pytest.raises(Exception, match="unknown split"):
        ingest.label_beats(raw, classes)[0].select(F.col("split")).collect()


def test_extra_date_formats(spark, prefixes):
    schema = ", ".join(f"{c.strip()} string" for c in RAW_TRANSFER_COLUMNS.split(","))
    raw = spark.createDataFrame([transfer_row(ship_date="01/15/2020"), transfer_row(ship_date="2020-02-03")], schema)
    got = sorted(r.year for r in ingest.clean_transfers(raw, prefixes, extra_date_formats=("MM/dd/yyyy",)).collect())
    assert got == [2020, 2020]


def test_missing_table_can_give_an_empty_typed_table(spark, tmp_path):
    from fourfold.sources.raw import RAW_SCHEMAS, read_table
    df = read_table(spark, str(tmp_path), "transfers", on_error="empty", schema=RAW_SCHEMAS["transfers"])
    assert df.count() == 0 and "ship_date" in df.columns
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path), "transfers").count()


def test_strip_and_tokens_cover_unicode_white_space(spark):
    from fourfold.functions.text import NULL_TOKENS, null_tokens, strip
    df = spark.createDataFrame([("　a b ",), (" \u0085x\t",), ("y",), ("'q\\\\",), (None,)], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == ["a b", "x", "y", "'q\\\\", None]
    toks = spark.createDataFrame([(t,) for t in NULL_TOKENS] + [(" N/A",), ("NA ",)], "s string")
    assert [r[0] for r in toks.select(null_tokens("s")).collect()] == [None] * len(NULL_TOKENS) + [" N/A", "NA "]


def test_categorize_nsn_helper(spark, prefixes):
    df = spark.createDataFrame([("1005-01",), ("99",), (None,), ("5",)], "nsn string")
    dup = prefixes.unionByName(prefixes)
    got = [r.category for r in ingest.categorize_nsn(df, dup).orderBy(F.col("nsn").asc_nulls_first()).collect()]
    assert got == ["Other", "Weapons & Firearms", "Other", "Other"]
