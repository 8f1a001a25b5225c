"""The facts do not depend on how many shuffle partitions there are, nor on adaptive execution."""

from __future__ import annotations

import pytest

from rollcall import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["district_policy_indicators", "cohort_transitions", "school_indicators"])
def test_fact_is_independent_of_partitioning(spark, name):
    root = str(data_dir() / "odd")
    reference = getattr(jobs, name)(spark, root)
    expected = [tuple(r) for r in reference.collect()]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for parts, adaptive in (("1", "false"), ("13", "false"), ("31", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            assert_same_rows(getattr(jobs, name)(spark, root), reference.columns, expected)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
