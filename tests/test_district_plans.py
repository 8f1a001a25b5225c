"""Toilet plan, growth bridge and state names on small tables, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans import planning
from rollcall.plans.segment import district_policy_indicators
from rollcall.sources import schemas
from rollcall.sources.state_names import clean_state_names, conformed_name
from rollcall.sources.tables import Census, read_table
from tests import census_rows
from tests.census_rows import B, N, enrol
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def facility(code, year, girls_toilets):
    return (code, year, 1, 1, 1, 1, 1, 1, 1, girls_toilets, 1, 1, 1)


def test_most_girls_come_first(spark):
    # Code, district, girls, working girls' toilets; all made up.
    schools = [(1, "D", 10, 0), (2, "D", 30, 0), (3, "D", 10, 0), (4, "D", 99, 1), (5, "D", 99, None), (6, "D", 0, 0), (7, "E", 5, 0)]
    census = census_rows.census(spark).with_tables(
        profile=spark.createDataFrame([(c, N, "S", d, "b", 1, 1, 3, 1) for c, d, _, _ in schools] * 2, schemas.PROFILE),
        facility=spark.createDataFrame([facility(c, N, t) for c, _, _, t in schools] + [facility(4, B, 0)], schemas.FACILITY),
        enroll=spark.createDataFrame([enrol(c, N, 1, 1, c1_g=g, c1_b=7) for c, _, g, _ in schools], schemas.ENROLMENT))
    assert rows(planning.girls_toilet_plan(census)) == [
        ("S", "D", 1, 2, "b", 30, 30, 60.0), ("S", "D", 2, 1, "b", 10, 40, 80.0), ("S", "D", 3, 3, "b", 10, 50, 100.0), ("S", "E", 1, 7, "b", 5, 5, 100.0)]


def test_growth_by_cause(spark):
    # Code, district and pupils of each year, or None without a profile row; school 5 lacks its base-year facility return.
    schools = [(1, "D", 100, "D", 110), (2, "D", 50, "E", 40), (3, "D", 50, None, 0), (4, None, 0, "D", 30), (5, "D", 20, "D", 25), (6, None, 0, "F", 9)]
    years = [(c, y, d, n) for c, d23, n23, d24, n24 in schools for y, d, n in ((B, d23, n23), (N, d24, n24)) if d]
    census = census_rows.census(spark).with_tables(
        profile=spark.createDataFrame([(c, y, "S", d, "b", 1, 1, 3, 1) for c, y, d, _ in years], schemas.PROFILE),
        facility=spark.createDataFrame([facility(c, y, 1) for c, y, _, _ in years if (c, y) != (5, B)], schemas.FACILITY),
        teacher=spark.createDataFrame([(c, y, 1, 1, 0) for c, y, _, _ in years], schemas.TEACHER),
        enroll=spark.createDataFrame([enrol(c, y, 1, 1, c1_b=n) for c, y, _, n in years], schemas.ENROLMENT))
    assert rows(planning.enrolment_growth_bridge(census)) == [
        ("S", "D", "closed", 1, 50, 0, -50, -25.0), ("S", "D", "missing return", 1, 0, 25, 25, 12.5), ("S", "D", "moved", 1, 50, 0, -50, -25.0),
        ("S", "D", "opened", 1, 0, 30, 30, 15.0), ("S", "D", "stayed", 1, 100, 110, 10, 5.0),
        ("S", "E", "moved", 1, 0, 40, 40, None), ("S", "F", "opened", 1, 0, 9, 9, None)]


def test_causes_add_up_to_the_segment_fact(spark):
    root = str(data_dir() / "sf0.01")
    place = ("state", "district")
    bridge = jobs.enrolment_growth_bridge(spark, root).groupBy(*place).agg(F.sum("enr_23"), F.sum("enr_24"))
    fact = district_policy_indicators(Census.read(spark, root)).groupBy(*place).agg(F.sum("total_enr_23"), F.sum("total_enr_24"))
    assert rows(bridge) == rows(fact)


@pytest.mark.parametrize("name, conformed", [
    ("Dadra & Nagar", "DADRA AND NAGAR"), ("dadra&nagar", "DADRA AND NAGAR"), (" Dadra  and\t\x0bNagar　", "DADRA AND NAGAR"),
    ("Ñorte-x", "ÑORTE-X"), (" ", ""), ("&", "AND"), (None, None)])
def test_conformed_names(spark, name, conformed):
    names = spark.createDataFrame([(name,)], "name string").select(conformed_name("name").alias("once"))
    assert names.select("once", conformed_name("once")).first()[:] == (conformed, conformed)


def test_written_copies_hold_the_conformed_names(spark, scratch):
    census_rows.write_tables(spark, f"{scratch}/in")
    got = rows(clean_state_names(spark, f"{scratch}/in", f"{scratch}/out"))
    assert got == [("profile1", "ALPHA", "ALPHA", 10, True), ("profile1", "BETA", "BETA", 2, True), ("profile1", "Beta ", "BETA", 2, True),
                   ("state_anemia", "ALPHA", "ALPHA", 1, True), ("state_anemia", "Beta", "BETA", 1, True), ("state_anemia", "GAMMA", "GAMMA", 1, False)]
    copy, first = (read_table(spark, f"{scratch}/{folder}", "profile1") for folder in ("out", "in"))
    assert {r.state for r in copy.collect()} == {"ALPHA", "BETA"}
    assert rows(copy.drop("state")) == rows(first.drop("state"))
