"""Transfer views against independent DuckDB statements and hand-computed cases."""

from __future__ import annotations

from conftest import assert_same_rows, duck

from fourfold.operators.common import exact_sum, keep_top_groups_small
from fourfold.plans import transfer_jobs as jobs
from fourfold.plans import transfer_sql as sql


def test_top_states_in_years_matches_duckdb(spark, sf001):
    df = jobs.top_states_in_years(spark, sf001)
    assert df.columns == ["rank", "state", "equipment_value", "region"]
    assert_same_rows(df, duck(sf001), sql.TOP_STATES_IN_YEARS_SQL)


def test_totals_do_not_depend_on_the_order_of_rows(spark):
    amounts = [0.1, 0.2, 0.3, 1e16, 1e-7, 12.34, 99.99] * 30
    totals = set()
    for parts in (1, 3, 7):
        for rows in (amounts[:3] * 40, amounts[2::-1] * 40):
            df = spark.createDataFrame([(x,) for x in rows], "v double").repartition(parts)
            totals.add(df.agg(exact_sum("v")).first()[0])
    assert totals == {24.0}
    small = [0.12345, 1e-9, 3.333333, 1e17, 2e17, 0.1] * 20
    sums = {spark.createDataFrame([(x,) for x in rows], "v double").coalesce(1).agg(exact_sum("v")).first()[0]
            for rows in (small, small[::-1], sorted(small))}
    assert len(sums) == 1
    huge = spark.createDataFrame([(1e30,), (2.5,), (None,)], "v double")
    assert huge.agg(exact_sum("v")).first()[0] == 1e30 + 2.5
    assert huge.where("v is null").agg(exact_sum("v")).first()[0] is None


def test_groups_with_equal_totals_rank_by_name(spark):
    rows = [("b", 0.1), ("b", 0.2), ("b", 0.3), ("a", 0.3), ("a", 0.2), ("a", 0.1), ("c", 0.6), ("d", 0.5)]
    for order in (rows, rows[::-1], rows[3:] + rows[:3]):
        df = spark.createDataFrame(order, "g string, v double").coalesce(1)
        assert {r.g for r in keep_top_groups_small(df, "g", 2, "v").collect()} == {"a", "b"}
