"""Planning jobs, the regression and the year load on small tables, with results worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators.stats import linear_model
from rollcall.plans import analyses, planning
from rollcall.plans.cohort import cohort_transitions
from rollcall.plans.segment import district_policy_indicators
from rollcall.sources import schemas
from rollcall.sources.tables import Census, MissingInputError
from rollcall.sources.year_load import OTHER_YEAR, UNKNOWN_SCHOOL, load_years, year_folder
from tests import census_rows
from tests.census_rows import B, N, POOLED, enrol
from tests.conftest import data_dir

HILLS, QUOTE, NORTE = "North, Hills", 'Say "Qu"ote', "Ñorte"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_missing_returns(spark):
    got = planning.missing_returns(census_rows.census(spark))
    assert rows(got) == sorted([
        (106, B, "BETA", NORTE, "b6", True, False, False, 3),
        (POOLED, B, "ALPHA", "Pooled", None, True, True, False, 5),
        (102, N, "ALPHA", HILLS, None, True, True, False, 1),
        (103, N, "ALPHA", QUOTE, "b3", True, True, False, 1),
        (105, N, "Beta ", NORTE, "b5", True, True, False, 12),
        (106, N, "BETA", NORTE, "b6", True, True, False, 4),
        (POOLED, N, "ALPHA", "Pooled", None, True, True, False, 6)], key=repr)


def test_missing_returns_and_the_fact_add_up(spark):
    root = str(data_dir() / "sf0.001")
    listed = jobs.missing_returns(spark, root).where(F.col("ac_year") == B).agg(F.count("*"), F.sum("total_enr")).first()
    schools = jobs.school_indicators(spark, root).where(F.col("ac_year") == B).agg(F.count("*"), F.sum("total_enr")).first()
    census = Census.read(spark, root)
    fact = district_policy_indicators(census).agg(F.sum("school_count"), F.sum("total_enr_23")).first()
    assert (schools[0] - listed[0], schools[1] - listed[1]) == tuple(fact)


def government_schools(spark, schools):
    """A census of government schools: (code, district, category, pupils, teachers)."""
    return census_rows.census(spark).with_tables(
        profile=spark.createDataFrame([(c, B, "S", d, "b", 1, cat, 3, 1) for c, d, cat, _, _ in schools], schemas.PROFILE),
        teacher=spark.createDataFrame([(c, B, t, None, None) for c, _, _, _, t in schools], schemas.TEACHER),
        enroll=spark.createDataFrame([enrol(c, B, 1, 1, c1_b=p) for c, _, _, p, _ in schools], schemas.ENROLMENT))


def test_teachers_move_down_both_lines(spark):
    census = government_schools(spark, [
        (1, "D", 1, 60, 5), (2, "D", 2, 36, 3), (3, "D", 1, 61, 0), (4, "D", 4, 35, 0),     # 3 and 1 spare, 3 and 1 needed
        (11, "E", 1, 30, 6), (12, "E", 1, 60, 0), (13, "E", 1, 60, 0), (14, "E", 1, 30, 1),  # 5 spare, twice 2 needed
        (21, "F", 1, 10, 4), (22, "F", 1, 10, 2), (23, "F", 1, 150, 0),                      # 3 and 1 spare, 5 needed
        (31, "G", 1, 90, 0), (41, "H", 1, 30, 9), (51, "D", 3, 10, 99), (52, "D", 1, 10, None)])
    assert rows(planning.teacher_redeployment_plan(census)) == [
        ("S", "D", 1, 3, 3), ("S", "D", 2, 4, 1), ("S", "E", 11, 12, 2), ("S", "E", 11, 13, 2), ("S", "F", 21, 23, 3), ("S", "F", 22, 23, 1)]


def test_moves_equal_the_smaller_of_spare_teachers_and_vacancies(spark):
    census = Census.read(spark, str(data_dir() / "sf0.01"))
    surplus = F.col("surplus")
    expected = planning.staffing(census).groupBy("state", "district").agg(
        F.least(F.sum(F.greatest(surplus, F.lit(0))), F.sum(F.greatest(-surplus, F.lit(0)))).alias("n")).where("n > 0")
    plan = planning.teacher_redeployment_plan(census)
    assert rows(plan.groupBy("state", "district").agg(F.sum("teachers"))) == rows(expected)
    assert plan.count() == plan.select("from_school", "to_school").distinct().count()


def test_facility_progress(spark):
    got = rows(planning.facility_progress(census_rows.census(spark)))
    assert got == [("ALPHA", HILLS, name, 1, int(name != "internet"), 1, int(name == "internet"), 0) for name in sorted(planning.FACILITIES)]


def test_block_secondary_access(spark):
    got = {r.block: tuple(r)[3:] for r in planning.block_secondary_access(census_rows.census(spark)).collect()}
    assert got == {
        "b1": (7, 8, 5, 7, 1, 5 / 7 * 100, 87.5), "b3": (4, 5, 0, 0, 0, 0.0, 0.0), "b4": (7, 7, 0, 0, 0, 0.0, 0.0),
        "b6": (0, 3, 0, 4, 1, None, 4 / 3 * 100), None: (3, 2, 4, 2, 1, 4 / 3 * 100, 100.0)}


def test_report_card_keeps_districts_of_one_fact_and_without_a_rate(spark, scratch):
    census_rows.write_tables(spark, scratch)
    cards = {(r.state, r.district): r for r in jobs.district_report_card(spark, scratch).collect()}
    assert len(cards) == 5
    assert cards["ALPHA", HILLS].school_count == 2 and cards["ALPHA", HILLS].child_anemia_rate_pct == 55.5
    assert cards["Beta ", NORTE].child_anemia_rate_pct is None and cards["BETA", NORTE].child_anemia_rate_pct == 60.0
    assert sum(r.infra_zone for r in cards.values()) == sum(r.transition_zone for r in cards.values()) == 1


def test_retention_drivers(spark):
    census = census_rows.census(spark)
    got = analyses.retention_drivers(district_policy_indicators(census), cohort_transitions(census), min_grade8_girls=2)
    assert {(r.state, r.district): tuple(r)[2:] for r in got.collect()} == {
        ("ALPHA", HILLS): (2, 1, 5, 3, 8, 7, 50.0, 87.5, 60.0),
        ("ALPHA", QUOTE): (1, 1, 0, 0, 5, 0, 100.0, 0.0, 0.0),
        ("Beta ", NORTE): (1, 0, 4, 1, 7, 0, 0.0, 0.0, 25.0),
        ("BETA", NORTE): (0, 0, 0, 0, 3, 4, None, 100.0, 0.0)}


@pytest.mark.parametrize("job, expected", [
    ("check_rate_bounds", {"transition_rate_8_9_boys": (5, 0), "transition_rate_8_9_girls": (6, 0),
                           "transition_rate_10_11_boys": (2, 0), "transition_rate_10_11_girls": (2, 0)}),
    ("check_zero_denominator", {"school_ptr_without_teachers": (8, 0), "segment_ptr_without_teachers": (2, 0)}),
    ("check_teacher_gender_totals", {"gender_sum_mismatch": (5, 1), "negative_derived_female": (6, 1)}),
    ("check_code_domains", {
        "profile1.rural_urban": (12, 4), "facility.electricity_availability": (5, 0), "facility.library_availability": (5, 1),
        "facility.playground_available": (5, 0), "facility.internet": (5, 0), "facility.comp_ict_lab_yn": (5, 1),
        "enroll1.item_group": (18, 1), "enroll1.item_id": (15, 1)}),
])
def test_checks(spark, scratch, job, expected):
    census_rows.write_tables(spark, scratch)
    assert {r[0]: tuple(r)[1:] for r in getattr(jobs, job)(spark, scratch).collect()} == expected


def test_key_uniqueness(spark, scratch):
    census_rows.write_tables(spark, scratch)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.key_uniqueness_check(spark, scratch).collect()}
    # Rows, distinct rows, repeats, keys, and keys whose rows differ: the pooled code files two different returns in the base year.
    assert (got["profile1", B], got["enroll1", B], got["facility", N]) == ((7, 6, 1, 6, 0), (12, 10, 2, 9, 1), (1, 1, 0, 1, 0))


@pytest.mark.parametrize("n", [6, 40])
def test_linear_model_equals_a_direct_solution(spark, n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 4)) * [1, 1000, 0.01, 5] + [0, 1e5, 3, -7]
    y = x @ [2.0, -0.003, 40.0, 0.5] + 9 + rng.normal(size=n)
    data = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)] + [(1.0, None, 1.0, 1.0, 1.0)], "a double, b double, c double, d double, y double")
    got = linear_model(data, "y", ["a", "b", "c", "d"]).collect()
    full = np.column_stack([np.ones(n), x])
    solution = np.linalg.lstsq(full, y, rcond=None)[0]
    residual = ((y - full @ solution) ** 2).sum()
    errors = np.sqrt(residual / (n - 5) * np.diag(np.linalg.inv(full.T @ full)))
    assert [r.term for r in got] == ["intercept", "a", "b", "c", "d"] and {r.n for r in got} == {n}
    assert np.allclose([r.coefficient for r in got], solution, rtol=1e-6) and np.allclose([r.std_error for r in got], errors, rtol=1e-5)
    assert np.isclose(got[0].r2, 1 - residual / ((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("b", ["2 * a + 1", "7.1", "if(a > 4, null, a * a)"])
def test_undetermined_models_have_no_coefficients(spark, b):
    data = spark.range(9).selectExpr("cast(id as double) a").selectExpr("a", f"cast({b} as double) b", "a % 3 + 0.1 c", "a % 2 d", "sin(a) y")
    got = linear_model(data, "y", ["a", "b", "c", "d"]).collect()
    assert len(got) == 5 and all(r.coefficient is r.std_error is r.r2 is None for r in got)


def test_constant_outcome_has_no_r2(spark):
    got = linear_model(spark.range(9).selectExpr("id % 4 a", "3.0D y"), "y", ["a"]).collect()
    assert [(round(r.coefficient, 12), r.r2) for r in got] == [(3.0, None), (0.0, None)]


def test_retention_driver_model_on_census_tables(spark):
    got = jobs.retention_driver_model(spark, str(data_dir() / "sf0.01")).collect()
    assert [r.term for r in got] == ["intercept", *analyses.RETENTION_PREDICTORS]
    assert all(r.coefficient is not None and r.std_error > 0 and 0 <= r.r2 <= 1 for r in got)


def test_year_load(spark, scratch):
    census_rows.write_tables(spark, f"{scratch}/in")
    stray = (999, B, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1)
    spark.createDataFrame([stray, stray], schemas.FACILITY).write.mode("append").parquet(f"{scratch}/in/facility.parquet")
    first = rows(load_years(spark, f"{scratch}/in", f"{scratch}/out"))
    assert ("facility", B, 7, 2, 1, 4) in first and ("profile1", "2022-23", 1, 0, 1, 0) in first
    assert all(n == repeated + aside + loaded for _, _, n, repeated, aside, loaded in first)
    assert rows(load_years(spark, f"{scratch}/in", f"{scratch}/out")) == first
    reasons = {name: {r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine/{name}_parquet").collect()} for name in ("facility", "enroll1")}
    assert reasons == {"facility": {UNKNOWN_SCHOOL}, "enroll1": {OTHER_YEAR}}
    loaded = Census.read_periods(spark, year_folder(f"{scratch}/out", B), year_folder(f"{scratch}/out", N))
    whole = Census.read(spark, f"{scratch}/in")
    for fact in (district_policy_indicators, cohort_transitions):
        assert rows(fact(loaded)) == rows(fact(whole))


def test_year_load_needs_every_table(spark, scratch):
    census_rows.census(spark).profile.write.parquet(f"{scratch}/profile1.parquet")
    with pytest.raises(MissingInputError):
        load_years(spark, scratch, f"{scratch}/out")
