"""Plan shape: filters reach the scan, no Python evaluation, no cartesian products."""

from __future__ import annotations

import inspect

import pytest

from rollcall import jobs
from rollcall.plans import census, cohort, segment
from rollcall.sources.tables import Census
from tests.conftest import data_dir

SKIP = {"census_export_run", "district_policy_indicators", "cohort_transitions", "check_export_integrity", "state_anemia_export", "export_csv_readback",
        "school_enrolment_stream", "toilet_trend_bootstrap_band", "social_transition_gap",
        "infra_action_zones", "transition_action_zones", "rural_gender_gap", "policy_headline_figures"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if not n.startswith("_") and f.__module__ == "rollcall.jobs" and n not in SKIP)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_enrolment_filters_pushed_to_scan(spark):
    df = cohort.cohort_transitions(Census.read(spark, str(data_dir() / "sf0.001")))
    text = plan(df)
    scan = [line for line in text.splitlines() if "enroll1" in line and "PushedFilters" in line]
    assert scan, text
    assert "ac_year" in scan[0] and "item_group" in scan[0]


def test_segment_fact_prunes_columns(spark):
    df = segment.district_policy_indicators(Census.read(spark, str(data_dir() / "sf0.001")))
    text = plan(df)
    profile_scans = [line for line in text.splitlines() if "profile1" in line and "ReadSchema" in line]
    assert profile_scans and all("block" not in line.split("ReadSchema")[1] for line in profile_scans)


def test_shared_enrolment_is_not_shuffled_again(spark):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = Census.read(spark, str(data_dir() / "sf0.001"))
        enrolment = census.stored_enrolment(tables)
        for fact in (segment.segment_fact(tables, enrolment=enrolment),
                     cohort.cohort_transitions(tables, enrolment=enrolment)):
            lines = plan(fact).splitlines()
            at = next(i for i, line in enumerate(lines) if "Scan ExistingRDD" in line)
            depth = lines[at].index("Scan")
            above = []
            for line in reversed(lines[:at]):
                start = len(line) - len(line.lstrip(" :+-"))
                if start < depth:
                    above.append(line)
                    depth = start
                if "SortMergeJoin" in line and above[-1] == line:
                    break
            assert "SortMergeJoin" in above[-1]
            assert not [line for line in above if "Exchange" in line], plan(fact)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
