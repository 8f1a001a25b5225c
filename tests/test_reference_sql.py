"""Every job with reference SQL returns exactly the reference rows.

Runs on the smallest scale and on the deliberately dirty copy of the tables
(NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from rollcall import jobs
from rollcall.plans.reference_sql import names, reference_sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir

DATASETS = ("sf0.001", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, name, dataset):
    root = str(data_dir() / dataset)
    got = getattr(jobs, name)(spark, root)
    cols, rows = duck_rows(root, reference_sql(name))
    assert_same_rows(got, cols, rows)


PTR_VALUES_SQL = """
SELECT p.state, CAST(e.total_enr AS DOUBLE) / t.total_tch AS ptr
FROM enr e
JOIN tch t ON t.pseudocode = e.pseudocode AND t.ac_year = e.ac_year
JOIN prof p ON p.pseudocode = e.pseudocode AND p.ac_year = e.ac_year
WHERE e.ac_year = '2023-24' AND t.total_tch > 0
"""


@pytest.mark.parametrize("dataset", ("sf0.01", "odd"))
def test_ptr_quantiles_within_rank_bounds(spark, dataset):
    root = str(data_dir() / dataset)
    got = {r.state: r for r in jobs.school_ptr_quantiles_approx(spark, root).collect()}
    shared = reference_sql("school_ptr")
    sql = shared[: shared.rindex("SELECT e.pseudocode")] + PTR_VALUES_SQL
    _, rows = duck_rows(root, sql)
    by_state: dict[str, list[float]] = {}
    for state, ptr in rows:
        by_state.setdefault(state, []).append(ptr)
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        n = len(values)
        e = 0.01 * n + 1
        assert got[state].n == n
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = getattr(got[state], name)
            assert any(abs(v - x) <= 1e-12 * max(1.0, abs(x)) for x in values)
            assert sum(1 for x in values if x < v) <= q * n + e
            assert sum(1 for x in values if x <= v) >= q * n - e


def test_bootstrap_band_follows_the_trend(spark):
    root = str(data_dir() / "sf0.01")
    band = sorted(jobs.toilet_trend_bootstrap_band(spark, root).collect())
    trend = jobs.toilet_retention_trend(spark, root).first()
    assert len(band) == 21
    for r in band:
        assert abs(r.fit - (trend.intercept + trend.slope * r.x)) < 1e-6
        assert r.lower <= r.upper
        assert r.replicates > 150
