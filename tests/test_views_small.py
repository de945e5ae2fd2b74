"""Views on small clean tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fourfold.operators import bases as base_ops
from fourfold.operators import records as record_ops
from fourfold.operators import states as state_ops
from fourfold.operators import transfers as ops
from fourfold.operators.facets import facet_values

TRANSFER_SCHEMA = ("state string, agency_name string, nsn string, item_name string, quantity long, ui string, "
                   "acquisition_value double, demil_code string, demil_ic double, ship_date timestamp_ntz, year int, "
                   "category string, station_type string")
W, V, C = "Weapons & Firearms", "Vehicles & Transport", "Communications & Electronics"


def _t(state, agency, nsn, item, qty, value, demil, date, category):
    return (state, agency, nsn, item, qty, "Each", float(value), demil, None, date, date.year if date else None,
            category, "State")


@pytest.fixture(scope="module")
def transfers(spark):
    rows = [_t("CA", "LAPD", "1005", "RIFLE", 10, 5000, "D", dt.datetime(2020, 1, 15), W),
            _t("CA", "LAPD", "2320", "TRUCK", 2, 50000, "A", dt.datetime(2020, 6, 1), V),
            _t("TX", "HPD", "1005", "RIFLE", 5, 2500, "D", dt.datetime(2019, 3, 10), W),
            _t("TX", "DPD", "5820", "RADIO", 20, 10000, "A", dt.datetime(2021, 7, 20), C),
            _t("NY", "NYPD", "1005", "RIFLE", 15, 7500, "D", dt.datetime(2020, 11, 5), W)]
    return spark.createDataFrame(rows, TRANSFER_SCHEMA)


@pytest.fixture(scope="module")
def state_codes(spark):
    return spark.createDataFrame([("CA", "California", "West", 39), ("TX", "Texas", "South", 29),
                                  ("NY", "New York", "Northeast", 20), ("VA", "Virginia", "South", 8),
                                  ("NC", "North Carolina", "South", 10), ("NV", "Nevada", "West", 3),
                                  ("GU", "Guam", None, 1)],
                                 "code string, name string, region string, population long")


@pytest.fixture(scope="module")
def bases(spark):
    rows = [("Army Active", "Fort Hood", "Texas", 31.13, -97.78, 880.0, 120.0),
            ("Air Force Active", "Edwards AFB", "California", 34.91, -117.88, 470.0, 90.0),
            ("Navy Active", "Naval Station Norfolk", "Virginia", 36.95, -76.29, 34.0, 25.0),
            ("Army Active", "Fort Bragg", "North Carolina", 35.14, -79.0, 640.0, 100.0),
            ("Air Force Active", "Nellis AFB", "Nevada", 36.24, -115.03, 560.0, 95.0)]
    return spark.createDataFrame([(i, i, c, s, "Not Joint", st, "US", "Active", la, lo, a, p, 0.0, 0.0, None)
                                  for i, (c, s, st, la, lo, a, p) in enumerate(rows)],
                                 "objectid_1 long, objectid long, component string, site_name string, "
                                 "joint_base string, state_terr string, country string, oper_stat string, lat double, "
                                 "lon double, area double, perimeter double, shape_leng double, shape_area double, "
                                 "geo_shape string")


@pytest.fixture(scope="module")
def records(spark):
    rows = [(0, "Allergy / Immunology", "allergy, rhinitis, nasal, sprays", 300),
            (1, "Orthopedic", "orthopedic, knee, replacement, surgery, joint", 450),
            (2, "General Medicine", "general medicine, physical, exam, routine", 150),
            (3, "Cardiovascular / Pulmonary", "cardiovascular, catheterization, cardiac, stent", 375),
            (4, "Dermatology", "dermatology, biopsy, skin, lesion", 225)]
    return spark.createDataFrame([(s, "d", sp, "n", "t", k, "c", n) for s, sp, k, n in rows],
                                 "serial_no long, description string, medical_specialty string, sample_name string, "
                                 "transcription string, keywords string, cleaned_transcription string, "
                                 "transcription_length int")


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_kpis(transfers):
    r = ops.transfer_kpis(transfers).collect()[0]
    assert (r.total_items, r.total_value, r.n_agencies, r.n_states) == (52, 75000.0, 4, 3)


def test_kpis_of_an_empty_selection_are_zero(transfers):
    r = ops.transfer_kpis(ops.filter_transfers(transfers, states=["ZZ"])).collect()[0]
    assert (r.total_items, r.total_value, r.n_agencies, r.n_states) == (0, 0.0, 0, 0)


def test_state_totals_keep_emptied_states(transfers):
    got = as_dict(ops.state_totals(transfers), "state", "equipment_value", "equipment_count")
    assert got == {"CA": (55000.0, 12), "TX": (12500.0, 25), "NY": (7500.0, 15)}
    got = as_dict(ops.state_totals(transfers, year_range=(2021, 2021)), "state", "equipment_value", "equipment_count")
    assert got == {"CA": (0.0, 0), "TX": (10000.0, 20), "NY": (0.0, 0)}
    assert ops.filter_transfers(transfers, states=[], categories=None).count() == 5


def test_yoy_growth(transfers):
    got = as_dict(ops.yoy_growth(transfers), "year", "growth_pct")
    assert got[2020][0] == pytest.approx(2400.0) and got[2021][0] == pytest.approx(-84.0)
    assert 2019 not in got


def test_yoy_growth_from_zero(spark):
    rows = [_t("CA", "A", "10", "X", 1, v, "D", dt.datetime(y, 1, 1), W) for y, v in
            [(2000, 0), (2001, 0), (2002, 5), (2003, 10)]]
    got = as_dict(ops.yoy_growth(spark.createDataFrame(rows, TRANSFER_SCHEMA)), "year", "growth_pct")
    assert got == {2002: (None,), 2003: (100.0,)}


def test_top_items_and_value_per_unit(transfers):
    assert [(r.item_name, r.total_quantity) for r in ops.top_items(transfers).orderBy("rank").collect()] == [
        ("RIFLE", 30), ("RADIO", 20), ("TRUCK", 2)]
    got = [(r.rank, r.state, round(r.avg_value, 4)) for r in ops.avg_value_per_item(transfers).orderBy("rank").collect()]
    assert got == [(1, "CA", 4583.3333), (2, "NY", 500.0), (3, "TX", 500.0)]


def test_timeline_and_snapshots(transfers):
    tl = ops.category_timeline(transfers, k=2)
    assert {(r.year, r.category, r.quantity) for r in tl.collect()} == {(2020, W, 25), (2019, W, 5), (2021, C, 20)}
    snaps = {(r.as_of_year, r.year, r.category) for r in ops.timeline_snapshots(tl).collect()}
    assert snaps == {(2019, 2019, W), (2020, 2019, W), (2020, 2020, W), (2021, 2019, W), (2021, 2020, W),
                     (2021, 2021, C)}


def test_value_tree_has_subtotals_and_no_grand_total(transfers):
    tree = ops.category_value_tree(ops.top_items_per_category(transfers, k=1))
    got = {(r.level, r.category, r.item_name): r.value for r in tree.collect()}
    assert got == {("item", W, "RIFLE"): 15000.0, ("category", W, None): 15000.0, ("item", V, "TRUCK"): 50000.0,
                   ("category", V, None): 50000.0, ("item", C, "RADIO"): 10000.0, ("category", C, None): 10000.0}


def test_demil_labels_fall_back_to_the_code(spark, transfers):
    labels = spark.createDataFrame([("D", "Destroy completely")], "code string, label string")
    got = {(r.category, r.demil_label): r.value for r in ops.demil_breakdown(transfers, labels, k=8).collect()}
    assert got == {(W, "Destroy completely"): 15000.0, (V, "A"): 50000.0, (C, "A"): 10000.0}


@pytest.fixture(scope="module")
def profile(transfers, bases, state_codes):
    return state_ops.state_profile(transfers, bases, state_codes)


def test_state_profile_covers_both_sides(profile):
    got = as_dict(profile, "state", "equipment_value", "equipment_count", "n_agencies", "base_count", "region")
    assert got == {"CA": (55000.0, 12, 1, 1, "West"), "TX": (12500.0, 25, 2, 1, "South"),
                   "NY": (7500.0, 15, 1, 0, "Northeast"), "NC": (0.0, 0, 0, 1, "South"),
                   "NV": (0.0, 0, 0, 1, "West"), "VA": (0.0, 0, 0, 1, "South")}


def test_composite_ranking(profile):
    got = [(r.state, round(r.score, 4)) for r in state_ops.composite_state_ranking(profile).orderBy("rank").collect()]
    assert got == [("CA", 100.0), ("TX", 61.3636), ("NC", 50.0), ("NV", 50.0), ("VA", 50.0), ("NY", 6.8182)]


def test_branch_category_value_is_dense(transfers, bases, state_codes, profile):
    cells = {(r.component, r.category): r.value for r in
             state_ops.branch_category_value(transfers, bases, state_codes, profile).collect()}
    assert len(cells) == 9 and sum(1 for v in cells.values() if v == 0) == 5
    assert cells[("Army Active", W)] == 2500.0 and cells[("Army Active", C)] == 10000.0
    assert cells[("Air Force Active", W)] == 5000.0 and cells[("Air Force Active", V)] == 50000.0


def test_selection_that_leaves_nothing_selects_nothing(transfers, bases, state_codes, profile):
    none = state_ops.filter_state_profile(profile, regions=["Nowhere"])
    assert none.count() == 0
    assert state_ops.yearly_value_overlay(transfers, none).count() == 0
    assert state_ops.selected_base_points(bases, state_codes, none).count() == 0


def test_region_profile_and_quadrants(profile):
    regions = as_dict(state_ops.region_profile(profile), "region", "equipment_value", "base_count", "value_score")
    assert regions["West"] == (55000.0, 2, 100.0) and regions["South"][1] == 3
    quads = as_dict(state_ops.state_quadrants(profile), "state", "median_bases", "median_value", "high_value")
    assert quads == {"CA": (1.0, 33750.0, True), "TX": (1.0, 33750.0, False)}


def test_value_trend_is_null_for_constant_counts(profile):
    trend = as_dict(state_ops.value_trend_by_region(profile), "region", "n", "slope", "r2")
    assert trend == {"West": (1, None, None), "South": (1, None, None)}


def test_bases_views(bases, state_codes):
    assert as_dict(base_ops.base_density(bases, state_codes), "state", "base_count") == {
        "TX": (1,), "CA": (1,), "VA": (1,), "NC": (1,), "NV": (1,)}
    branches = {r.component: r.branch for r in base_ops.classify_branch(bases).collect()}
    assert branches == {"Army Active": "Army", "Air Force Active": "Air Force", "Navy Active": "Navy"}
    label = base_ops.base_points(bases).where(F.col("site_name") == "Fort Hood").collect()[0].label
    assert label == "<b>Fort Hood</b><br>Army Active<br>Texas<br>Active"
    assert base_ops.branch_panels(bases, k=2).select("component").distinct().count() == 2


def test_classify_branch_odd_components(spark):
    df = spark.createDataFrame([(1, "Coast Guard Active"), (2, "army active"), (3, None), (4, "Marine Corps Navy")],
                               "objectid_1 long, component string")
    got = {r.objectid_1: r.branch for r in base_ops.classify_branch(df).collect()}
    assert got == {1: "Other", 2: "Army", 3: "Other", 4: "Navy"}


def test_demand_quadrants_and_resource_index(records):
    stats = record_ops.specialty_stats(records)
    quads = {r.medical_specialty: (r.median_volume, r.median_complexity, r.quadrant)
             for r in record_ops.demand_quadrants(stats).collect()}
    assert quads["Orthopedic"] == (1.0, 300.0, "High Volume + Complex")
    assert quads["General Medicine"][2] == "High Volume" and quads["Dermatology"][2] == "High Volume"
    assert quads["Allergy / Immunology"][2] == "High Volume + Complex"
    got = [(r.medical_specialty, round(r.score, 4)) for r in record_ops.resource_index(stats).orderBy("rank").collect()]
    assert [s for _, s in got] == [100.0, 91.6667, 83.3333, 75.0, 66.6667]


def test_keywords(records):
    kw = record_ops.extract_keywords(records)
    terms = [r.term for r in kw.collect()]
    assert len(terms) == 16 and len(set(terms)) == 16
    stop = {r.term for r in record_ops.specialty_stop_terms(records).collect()}
    assert {"allergy / immunology", "allergy", "immunology", "general", "medicine"} <= stop
    assert "catheterization" in terms and "allergy" not in terms


def test_top_keywords_ties_go_to_the_first_occurrence(spark):
    kw = spark.createDataFrame([(5, 1, "b"), (1, 2, "a"), (1, 1, "c"), (2, 1, "b"), (3, 1, "a")],
                               "serial_no long, pos int, term string")
    got = [(r.term, r.occurrences) for r in record_ops.top_keywords(kw, k=2).orderBy("rank").collect()]
    assert got == [("a", 2), ("b", 2)]


def test_pareto_and_page(records):
    pareto = [round(r.cum_pct, 1) for r in record_ops.specialty_pareto(records, k=3).orderBy("rank").collect()]
    assert pareto == [20.0, 40.0, 60.0]
    page = record_ops.records_page(records, F.col("transcription_length") > 160,
                                   [("transcription_length", "desc")], page=1, size=2).orderBy("row_pos").collect()
    assert [(r.row_pos, r.serial_no) for r in page] == [(2, 0), (3, 4)]


def test_search_is_a_case_insensitive_regex_over_keywords(records):
    assert record_ops.search_transcriptions(records, pattern="KNEE|Biop").count() == 2
    assert record_ops.search_transcriptions(records, specialties=["Dermatology"], pattern="knee").count() == 0
    assert record_ops.search_transcriptions(records, specialties=[], pattern="").count() == 5


def test_facets_are_sorted_exactly(transfers, bases, records):
    got = {(r.facet, r.value): r.position for r in facet_values(transfers, bases, records).collect()}
    assert got[("transfers.state", "CA")] == 1 and got[("transfers.state", "TX")] == 3
    assert got[("bases.component", "Air Force Active")] == 1


def test_matrix_pivot_has_a_column_per_kept_category(transfers, bases, state_codes, profile):
    cells = state_ops.branch_category_value(transfers, bases, state_codes, profile)
    wide = state_ops.branch_category_pivot(cells, k=2)
    assert wide.columns == ["component", V, C] or wide.columns == ["component", C, V]
    row = {r.component: r for r in wide.collect()}["Air Force Active"]
    assert row[V] == pytest.approx(4.698979, abs=1e-6) and row[C] == 0.0
