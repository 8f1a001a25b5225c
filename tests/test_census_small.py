"""Hand-made census rows: every job with reference SQL, plus the key semantics by hand."""

from __future__ import annotations

import pytest

from rollcall import jobs
from rollcall.plans import cohort, segment
from rollcall.plans.reference_sql import names, reference_sql
from tests import census_rows
from tests.compare import assert_same_rows, duck_rows


@pytest.fixture(scope="module")
def small_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("census"))
    census_rows.write_tables(spark, root)
    return root


@pytest.mark.parametrize("name", names())
def test_small_tables_match_reference_sql(spark, small_root, name):
    got = getattr(jobs, name)(spark, small_root)
    cols, rows = duck_rows(small_root, reference_sql(name))
    assert_same_rows(got, cols, rows)


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_segment_fact_semantics(spark):
    seg = segment.district_policy_indicators(census_rows.census(spark))
    rows = seg.collect()
    # School 103 has a NULL category: its base and next halves never pair.
    null_key = [r for r in rows if r.school_category is None]
    assert len(null_key) == 2
    assert sorted((r.school_count, r.school_count_24) for r in null_key) == [(0, 1), (1, 0)]
    # The base half with no next side: enrolment filled with 0, growth NULL.
    base_half = [r for r in null_key if r.school_count == 1][0]
    assert base_half.total_enr_24 == 0 and base_half.enr_growth_pct is None
    # The next half keeps unfilled base sums NULL.
    next_half = [r for r in null_key if r.school_count == 0][0]
    assert next_half.total_classrooms is None and next_half.total_tch_23 == 0
    # School 101: copies count once; totals over social rows only.
    alpha = [r for r in rows if r.district == "North, Hills" and r.rural_urban_label == "Rural"][0]
    assert alpha.school_count == 1
    assert alpha.total_enr_23 == 10 + 12 + 5 + 6 + 3 + 4 + 2 + 2
    assert alpha.total_enr_24 == 11 + 5 + 7 + 2
    assert alpha.total_female_tch_23 == 3
    # School 106 has no facility row: base side drops it; 104 closed: no next side.
    assert not [r for r in rows if r.managment == 99 and r.school_count > 0]


def test_null_safe_segment_pairs_null_keys(spark):
    seg = segment.segment_fact_null_safe(census_rows.census(spark))
    null_key = [r for r in seg.collect() if r.school_category is None]
    assert len(null_key) == 1
    assert (null_key[0].school_count, null_key[0].school_count_24) == (1, 1)


def test_cohort_school_without_grade_9_has_rate_0(spark):
    facts = cohort.cohort_transitions(census_rows.census(spark))
    obc = [r for r in facts.collect() if r.social_category == "OBC"][0]
    # School 103 has grade-8 pupils and next-year rows without grade 9.
    assert obc.enr_c9_girls_24 == 0 and obc.transition_rate_8_9_girls == 0.0
    zero = cohort.cohort_transitions_zero_missing(census_rows.census(spark))
    assert all(r.enr_c9_boys_24 is not None for r in zero.collect())


def test_cohort_copies_and_pooled_rows(spark):
    facts = cohort.cohort_transitions(census_rows.census(spark))
    pooled = [r for r in facts.collect() if r.district == "Pooled"][0]
    # Two distinct pooled rows (the third is a copy); the NULL-group row is not social.
    assert (pooled.enr_c8_boys_23, pooled.enr_c8_girls_23) == (3, 2)
    assert (pooled.enr_c9_boys_24, pooled.enr_c9_girls_24) == (4, 2)
    # Pupils of the school opened next year have no base profile: dropped.
    assert not [r for r in facts.collect() if r.enr_c9_boys_24 == 6]


def test_male_fallback_goes_negative(spark):
    c = census_rows.census(spark)
    seg = segment.district_policy_indicators(c.with_tables(teacher=c.teacher.drop("female")))
    beta = [r for r in seg.collect() if r.state == "Beta " and r.school_count == 1][0]
    assert beta.total_female_tch_23 == 4 - 4
    alpha = [r for r in seg.collect() if r.district == 'Say "Qu"ote' and r.school_count == 1][0]
    assert alpha.total_female_tch_23 == -2


def test_churn_needs_only_the_profile_table(spark, scratch):
    census_rows.census(spark).profile.write.parquet(f"{scratch}/profile1.parquet")
    rows = _rows(jobs.school_churn(spark, scratch), "state", "district")
    north = rows["ALPHA", "North, Hills"]
    assert (north["schools_both"], north["schools_closed"], north["schools_opened"]) == (2, 0, 0)
    assert rows["Beta ", "Ñorte"]["schools_closed"] == 1
    assert rows["Beta ", "Ñorte"]["schools_opened"] == 1


# The expected values below are worked out by hand from tests/census_rows.py.

def test_socioeconomic_enrolment_by_hand(spark, small_root):
    rows = _rows(jobs.socioeconomic_enrolment(spark, small_root), "state", "ac_year")
    alpha = rows["ALPHA", census_rows.B]
    # School 101 reports 4 + 1 pupils below the poverty line; social rows of
    # 101 (44), 102 (3), 103 (13) and the pooled code (2 + 3).
    assert (alpha["bpl_enr"], alpha["ews_enr"], alpha["social_enr"]) == (5, 0, 44 + 3 + 13 + 5)
    assert alpha["bpl_pct"] == pytest.approx(500 / 65)


def test_management_retention_by_hand(spark, small_root):
    rows = _rows(jobs.management_retention(spark, small_root), "management_group", "has_library", "has_smart_tv")
    # 101: 5 + 6 + 2 + 2 pupils in grade 8, then 5 + 7 in grade 9.
    both = rows["Government", 1, 1]
    assert (both["schools"], both["c8_23"], both["c9_24"]) == (1, 15, 12)
    assert both["retention_8_9"] == pytest.approx(80.0)
    # 104 closed: its 14 pupils have no grade 9; 102 had no grade 8, so no rate.
    assert rows["Private Aided", 0, 1]["retention_8_9"] == 0.0
    assert rows["Government", 0, 0]["retention_8_9"] is None


def test_enrolment_disparity_by_hand(spark, small_root):
    rows = _rows(jobs.enrolment_disparity(spark, small_root), "rural_urban_label", "social_category", "gender")
    # Urban OBC pupils are all in school 103: 4 + 2 boys, then 1.
    boys = rows["Urban", "OBC", "Boys"]
    assert (boys["enr_23"], boys["enr_24"]) == (6, 1)
    assert boys["change_pct"] == pytest.approx(-500 / 6)
    girls = rows["Urban", "OBC", "Girls"]
    assert (girls["enr_23"], girls["enr_24"], girls["change_pct"]) == (7, 0, -100.0)


def test_ptr_compliance_by_hand(spark, small_root):
    rows = _rows(jobs.ptr_compliance(spark, small_root), "state")
    # 101 has 44 pupils for 5 teachers; 102 has no teacher and 103 no category.
    assert (rows["ALPHA",]["schools_assessed"], rows["ALPHA",]["schools_above"]) == (1, 0)


def test_anemia_lookup_coverage_by_hand(spark, small_root):
    text = [str(r) for r in jobs.anemia_lookup_coverage(spark, small_root).collect()]
    assert any("GAMMA" in r for r in text) and not any("ALPHA" in r for r in text)
