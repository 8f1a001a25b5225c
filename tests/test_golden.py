"""A six-school census with hand-derived results for both facts and the measures.

All names and figures are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rollcall.plans import analyses, cohort, measures, segment
from rollcall.sources import schemas
from rollcall.sources.schemas import ENROLMENT_CELLS
from rollcall.sources.tables import Census

B, N = "2023-24", "2024-25"

# school: (state, district, rural_urban, school_category, periods)
SCHOOLS = {
    1: ("A", "X", 1, 1, (B, N)),
    2: ("A", "X", 1, 1, (B, N)),
    3: ("A", "X", 2, 1, (B,)),
    4: ("A", "Y", None, None, (B, N)),
    5: ("B", "X", 1, 1, (B, N)),
    6: ("B", "X", 2, 1, (N,)),
}
# school: (electricity, library, playground, internet, lab, girls' toilets, boys' toilets)
FACILITY = {
    1: (1, 1, 1, 1, 1, 2, 1),
    2: (3, 1, 2, None, 2, 0, 1),
    3: (None, None, None, None, None, None, None),
    4: (1, 2, 2, 2, 2, 1, 0),
    5: (1, 1, 1, 1, 1, 1, 1),
}
TEACHER = {1: (4, 3), 2: (None, None), 3: (0, 0), 4: (2, 1)}
# (school, item_group, item_id, base c8_g, next c9_g)
ENROL = [(1, 1, 1, 40, 50), (1, 1, 2, 10, 12), (1, 3, 13, 99, None), (2, 1, 1, 60, 30),
         (3, 1, 1, 20, None), (4, 1, 3, 0, 5), (5, 1, 4, 30, 27), (6, 1, 1, None, 15)]


def _enrol_row(code, year, group, item, cell, value):
    row = {c: None for c in ENROLMENT_CELLS}
    row[cell] = value
    return (code, year, group, item, *[row[c] for c in ENROLMENT_CELLS])


@pytest.fixture(scope="module")
def golden(spark):
    profile = [(s, y, st, d, None, ru, cat, 3, 1) for s, (st, d, ru, cat, ys) in SCHOOLS.items() for y in ys]
    facility = [(s, B, None, None, e, lib, pl, net, lab, gt, bt, None, None)
                for s, (e, lib, pl, net, lab, gt, bt) in FACILITY.items()]
    teacher = [(s, B, t, f, None) for s, (t, f) in TEACHER.items()]
    enroll = []
    for s, g, i, base, nxt in ENROL:
        if base is not None:
            enroll.append(_enrol_row(s, B, g, i, "c8_g", base))
        if nxt is not None:
            enroll.append(_enrol_row(s, N, g, i, "c9_g", nxt))
    census = Census(profile=spark.createDataFrame(profile, schemas.PROFILE),
                    facility=spark.createDataFrame(facility, schemas.FACILITY),
                    teacher=spark.createDataFrame(teacher, schemas.TEACHER),
                    enroll=spark.createDataFrame(enroll, schemas.ENROLMENT))
    return segment.district_policy_indicators(census), cohort.cohort_transitions(census)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-4))


def test_segment_fact(golden):
    seg, _ = golden
    got = sorted((r.state, r.district, r.rural_urban_label, r.school_count, r.total_enr_23, r.total_tch_23,
                  r.total_female_tch_23, r.avg_infra_score_23, r.school_count_24, r.total_enr_24,
                  r.enr_growth_pct) for r in seg.collect())
    expected = sorted([
        ("A", "X", "Rural", 2, 110, 4, 3, 4.5, 2, 92, -16.3636),
        ("A", "X", "Urban", 1, 20, 0, 0, 0.0, 0, 0, None),
        ("A", "Y", "Unknown", 1, 0, 2, 1, 2.0, 0, 0, None),
        ("A", "Y", "Unknown", 0, 0, 0, None, None, 1, 5, None),
        ("B", "X", "Rural", 0, 0, 0, None, None, 1, 27, None),
        ("B", "X", "Urban", 0, 0, 0, None, None, 1, 15, None),
    ], key=lambda r: tuple((v is None, v) for v in r))
    got.sort(key=lambda r: tuple((v is None, v) for v in r))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:7] == e[:7] and g[8:10] == e[8:10], (g, e)
        assert _close(g[7], e[7]) and _close(g[10], e[10]), (g, e)


def test_cohort_fact(golden):
    _, coh = golden
    got = {(r.state, r.district, r.social_category, r.rural_urban_label):
           (r.enr_c8_girls_23, r.enr_c9_girls_24, r.transition_rate_8_9_girls) for r in coh.collect()}
    assert got == {
        ("A", "X", "General", "Rural"): (100, 80, 80.0),
        ("A", "X", "SC", "Rural"): (10, 12, 100.0),
        ("A", "X", "General", "Urban"): (20, None, 100.0),
        ("A", "Y", "ST", "Unknown"): (0, 5, None),
        ("B", "X", "OBC", "Rural"): (30, 27, 90.0),
    }


def test_measures_and_rollups(golden):
    seg, coh = golden
    overall = seg.agg(measures.ptr().alias("m1"), measures.enrolment_growth().alias("m6"),
                      measures.weighted_infra().alias("m7")).first()
    assert _close(overall.m1, 21.6667) and _close(overall.m6, 6.9231) and _close(overall.m7, 2.75)
    ax = F.col("state") == "A"
    district = seg.where(ax & (F.col("district") == "X"))
    assert _close(analyses.district_infra_rollup(district).first().avg_infra_score_23, 2.25)
    assert _close(district.agg(measures.weighted_infra()).first()[0], 3.0)
    states = {r.state: r.tr_8_9_girls for r in analyses.state_transition_rates(coh).collect()}
    assert _close(states["A"], 74.6154) and _close(states["B"], 90.0)
