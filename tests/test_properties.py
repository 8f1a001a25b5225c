"""Laws the facts and measures obey, on generated census rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.plans import analyses, cohort, measures, schools, segment
from rollcall.sources import schemas
from rollcall.sources.schemas import ENROLMENT_CELLS
from rollcall.sources.tables import Census

B, N = "2023-24", "2024-25"
count = st.one_of(st.none(), st.integers(0, 40))
code = st.one_of(st.none(), st.integers(1, 3))


@st.composite
def census_rows(draw):
    n = draw(st.integers(1, 8))
    profile, facility, teacher, enroll = [], [], [], []
    for s in range(1, n + 1):
        state = draw(st.sampled_from(["A", "B"]))
        district = draw(st.sampled_from(["x", "y"]))
        keys = (draw(st.sampled_from([1, 2, 9, None])), draw(st.sampled_from([1, 2, None])), 3,
                draw(st.sampled_from([1, 5])))
        for year in draw(st.sampled_from([[B], [N], [B, N]])):
            profile.append((s, year, state, district, None, *keys))
            if draw(st.booleans()):
                facility.append((s, year, draw(count), draw(count), draw(code), draw(code), draw(code),
                                 draw(code), draw(code), draw(count), draw(count), draw(count), draw(code)))
            if draw(st.booleans()):
                teacher.append((s, year, draw(count), draw(count), draw(count)))
            for item in draw(st.lists(st.sampled_from([1, 2, 3, 4, 9]), max_size=3)):
                enroll.append((s, year, 1, item, *[draw(count) for _ in ENROLMENT_CELLS]))
    return profile, facility, teacher, enroll


def _census(spark, rows):
    profile, facility, teacher, enroll = rows
    return Census(profile=spark.createDataFrame(profile, schemas.PROFILE),
                  facility=spark.createDataFrame(facility, schemas.FACILITY),
                  teacher=spark.createDataFrame(teacher, schemas.TEACHER),
                  enroll=spark.createDataFrame(enroll, schemas.ENROLMENT))


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=census_rows())
def test_school_indicator_laws(spark, rows):
    for r in schools.school_indicators(_census(spark, rows)).collect():
        if r.total_enr is not None:
            assert r.total_boys + r.total_girls == r.total_enr
        if r.infra_score is not None:
            assert 0 <= r.infra_score <= 7
        if r.ptr is not None:
            assert r.total_tch > 0


@SETTINGS
@given(rows=census_rows())
def test_cohort_rates_are_capped(spark, rows):
    for r in cohort.cohort_transitions(_census(spark, rows)).collect():
        for rate in schemas.COHORT_RATES:
            assert r[rate] is None or 0.0 <= r[rate] <= 100.0


@SETTINGS
@given(rows=census_rows())
def test_weighted_infra_is_mean_over_schools(spark, rows):
    c = _census(spark, rows)
    seg = segment.district_policy_indicators(c)
    got = {(r.state, r.district): r.weighted_infra for r in measures.evaluate(
        seg, "weighted_infra", measures.weighted_infra(), ["state", "district"]).collect()}
    base = segment.base_schools(c)
    direct = {(r.state, r.district): r.m for r in base.groupBy("state", "district")
              .agg(F.avg("avg_infra_score_23").alias("m")).collect()}
    for key, mean in direct.items():
        assert math.isclose(got[key], mean, rel_tol=1e-9)


@SETTINGS
@given(rows=census_rows())
def test_rollups_add_up(spark, rows):
    c = _census(spark, rows)
    seg = segment.district_policy_indicators(c)
    total = seg.agg(F.sum("school_count")).first()[0] or 0
    per_district = analyses.district_infra_rollup(seg).agg(F.sum("school_count")).first()[0] or 0
    assert total == per_district
    slices = measures.measure_slices(seg, cohort.cohort_transitions(c)).collect()
    assert sum(1 for r in slices if r.level == "national") <= 1


@SETTINGS
@given(rows=census_rows())
def test_cohort_and_segment_totals_survive_rollups(spark, rows):
    c = _census(spark, rows)
    coh = cohort.cohort_transitions(c)
    states = analyses.state_transition_rates(coh)
    national = analyses.rollup_sums(coh, [], schemas.COHORT_COUNTS).first()
    by_state = states.agg(*[F.sum(k).alias(k) for k in schemas.COHORT_COUNTS]).first()
    for k in schemas.COHORT_COUNTS:
        assert (by_state[k] or 0) == (national[k] or 0)
    plain = segment.district_policy_indicators(c).agg(F.sum("school_count"), F.sum("school_count_24")).first()
    safe = segment.segment_fact_null_safe(c).agg(F.sum("school_count"), F.sum("school_count_24")).first()
    assert tuple(plain) == tuple(safe)
