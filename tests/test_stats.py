"""Statistics and ranking against brute-force computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.operators.ranking import bottom_fraction, top_k
from rollcall.operators.stats import approx_quantiles, bootstrap_trend_band, linear_trend, pearson


def _pairs(n, seed=1, nulls=True, const_x=False):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        x = 5.0 if const_x else rnd.uniform(0, 100)
        y = 0.3 * x + rnd.gauss(0, 10)
        if nulls and i % 7 == 0:
            x = None
        if nulls and i % 11 == 0:
            y = None
        out.append((f"k{i:04d}", x, y))
    return out


def test_pearson_matches_numpy(spark):
    data = _pairs(300)
    df = spark.createDataFrame(data, "k string, x double, y double").repartition(5)
    got = pearson(df, {"x": "x"}, "y").first()
    xs = np.array([(x, y) for _, x, y in data if x is not None and y is not None])
    assert got.n == len(xs)
    assert math.isclose(got.r, np.corrcoef(xs[:, 0], xs[:, 1])[0, 1], rel_tol=1e-9)


def test_pearson_constant_and_tiny_inputs_are_null(spark):
    df = spark.createDataFrame(_pairs(20, const_x=True), "k string, x double, y double")
    assert pearson(df, {"x": "x"}, "y").first().r is None
    one = spark.createDataFrame([("a", 1.0, 2.0)], "k string, x double, y double")
    row = pearson(one, {"x": "x"}, "y").first()
    assert (row.n, row.r) == (1, None)


def test_linear_trend_matches_polyfit(spark):
    data = _pairs(200)
    df = spark.createDataFrame(data, "k string, x double, y double")
    got = linear_trend(df, "x", "y").first()
    xs = np.array([(x, y) for _, x, y in data if x is not None and y is not None])
    slope, intercept = np.polyfit(xs[:, 0], xs[:, 1], 1)
    r = np.corrcoef(xs[:, 0], xs[:, 1])[0, 1]
    assert math.isclose(got.slope, slope, rel_tol=1e-9)
    assert math.isclose(got.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(got.r2, r * r, rel_tol=1e-9)
    const = spark.createDataFrame(_pairs(10, const_x=True, nulls=False), "k string, x double, y double")
    row = linear_trend(const, "x", "y").first()
    assert row.slope is None and row.intercept is None and row.r2 is None


def test_bootstrap_band_brackets_fit_and_ignores_partitioning(spark):
    data = _pairs(120, nulls=False)
    df = spark.createDataFrame(data, "k string, x double, y double")
    band = bootstrap_trend_band(df, "x", "y", ["k"], replicates=100, grid_points=5)
    rows = sorted(band.collect())
    fit = linear_trend(df, "x", "y").first()
    assert len(rows) == 5
    for r in rows:
        assert math.isclose(r.fit, fit.intercept + fit.slope * r.x, rel_tol=1e-9, abs_tol=1e-9)
        assert r.lower <= r.fit <= r.upper
        assert r.replicates == 100
    again = sorted(bootstrap_trend_band(df.repartition(7), "x", "y", ["k"], replicates=100,
                                        grid_points=5).collect())
    assert all(math.isclose(a.lower, b.lower, rel_tol=1e-9) and math.isclose(a.upper, b.upper, rel_tol=1e-9)
               for a, b in zip(rows, again))


def test_approx_quantiles_rank_bounds(spark):
    rnd = random.Random(3)
    values = [("s", float(rnd.randint(1, 60))) for _ in range(2000)] + [("t", 4.0)]
    df = spark.createDataFrame(values, "g string, v double").repartition(6)
    got = {r.g: r for r in approx_quantiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()}
    vs = sorted(v for g, v in values if g == "s")
    n = len(vs)
    e = 0.01 * n + 1
    for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
        v = getattr(got["s"], name)
        assert v in vs
        assert sum(1 for x in vs if x < v) <= q * n + e
        assert sum(1 for x in vs if x <= v) >= q * n - e
    assert got["t"].n == 1 and got["t"].p50 == 4.0


@pytest.mark.parametrize("n", [1, 9, 10, 30, 31])
def test_bottom_fraction_keeps_ceil(spark, n):
    rows = [(f"d{i:02d}", float(i % 4)) for i in range(n)] + [("null", None)]
    df = spark.createDataFrame(rows, "d string, m double").repartition(4)
    got = bottom_fraction(df, "m", ["d"], 0.1).orderBy("rank").collect()
    k = -(-n // 10)
    expected = sorted([r for r in rows if r[1] is not None], key=lambda r: (r[1], r[0]))[:k]
    assert [(r.d, r.m) for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, k + 1))


def test_top_k_nulls_last_and_ties_by_key(spark):
    df = spark.createDataFrame([("b", 100.0), ("a", 100.0), ("c", None), ("d", 50.0)], "s string, m double")
    got = top_k(df, "m", ["s"], 3, descending=True).orderBy("rank").collect()
    assert [(r["rank"], r.s) for r in got] == [(1, "a"), (2, "b"), (3, "d")]
    low = top_k(df, "m", ["s"], 4, descending=False).orderBy("rank").collect()
    assert [r.s for r in low] == ["d", "a", "b", "c"]


def test_results_do_not_depend_on_partitioning(spark):
    data = _pairs(100)
    a = spark.createDataFrame(data, "k string, x double, y double").repartition(1)
    b = spark.createDataFrame(data, "k string, x double, y double").repartition(9, F.col("k"))
    ra, rb = pearson(a, {"x": "x"}, "y").first(), pearson(b, {"x": "x"}, "y").first()
    assert ra.n == rb.n and math.isclose(ra.r, rb.r, rel_tol=1e-12)


def test_rankings_tell_nearly_equal_rates_apart(spark):
    df = spark.createDataFrame([("A", 90.0000000004), ("B", 90.0000000001)], "s string, m double")
    assert top_k(df, "m", ["s"], 1, descending=False).first().s == "B"
    assert bottom_fraction(df, "m", ["s"], 0.5).first().s == "B"


def test_bootstrap_band_keeps_its_fit_for_close_x(spark):
    rows = [(i, 99.9999 + i * 1e-6, 3.0 + 2.0 * i) for i in range(101)]
    band = bootstrap_trend_band(spark.createDataFrame(rows, "id int, x double, y double"), "x", "y", ["id"],
                                replicates=20).orderBy("x").collect()
    assert {r.replicates for r in band} == {20}
    assert band[0].fit == pytest.approx(3.0, abs=1e-3)
    assert band[-1].fit == pytest.approx(203.0, abs=1e-3)
