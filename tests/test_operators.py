"""Generic operators: period alignment, period sums, rollups at levels, melt, checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall.operators.copies import drop_exact_copies
from rollcall.operators.periods import align_periods, period_sums
from rollcall.operators.quality import in_domain, row_counts, run_checks, within
from rollcall.operators.ranking import bottom_fraction
from rollcall.operators.reshape import melt
from rollcall.operators.rollups import evaluate_at_levels, rollup_sums
from rollcall.sources.tables import lookup_from_rows


def test_align_periods_plain_and_null_safe(spark):
    base = spark.createDataFrame([("a", 1, 10), ("b", None, 20)], "k string, j int, x bigint")
    nxt = spark.createDataFrame([("a", 1, 11), ("b", None, 21), ("c", 3, 31)], "k string, j int, y bigint")
    plain = sorted(map(tuple, align_periods(base, nxt, ["k", "j"]).collect()), key=repr)
    assert plain == sorted([("a", 1, 10, 11), ("b", None, 20, None), ("b", None, None, 21),
                            ("c", 3, None, 31)], key=repr)
    safe = sorted(map(tuple, align_periods(base, nxt, ["k", "j"], null_safe=True).collect()), key=repr)
    assert safe == sorted([("a", 1, 10, 11), ("b", None, 20, 21), ("c", 3, None, 31)], key=repr)


def test_period_sums_marks_missing_periods(spark):
    df = spark.createDataFrame([("s", "p1", 2), ("s", "p1", 3), ("t", "p2", 5)], "k string, ac_year string, v bigint")
    out = {r.k: r for r in period_sums(df, ["k"], {"a": "p1", "b": "p2"}, {"v": F.col("v")}).collect()}
    assert (out["s"].has_a, out["s"].has_b, out["s"].v_a, out["s"].v_b) == (True, False, 5, None)
    assert (out["t"].has_a, out["t"].v_b) == (False, 5)


def test_rollups_and_levels(spark):
    df = spark.createDataFrame([("A", "x", 1, None), ("A", "y", 2, 4), ("B", "x", None, 6)],
                               "state string, district string, n bigint, m bigint")
    sums = {r.state: (r.n, r.m) for r in rollup_sums(df, ["state"], ["n", "m"]).collect()}
    assert sums == {"A": (3, 4), "B": (0, 6)}
    levels = evaluate_at_levels(df, {"national": [], "state": ["state"], "district": ["state", "district"]},
                                {"n": F.sum("n")})
    got = {(r.level, r.state, r.district): r.n for r in levels.collect()}
    assert got[("national", None, None)] == 3
    assert got[("state", "B", None)] is None
    assert got[("district", "A", "y")] == 2
    assert len(got) == 1 + 2 + 3


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame([("g", 1.0, None)], "c string, b double, w double")
    rows = melt(df, ["c"], {"b": "Boys", "w": "Girls"}, "gender", "rate").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("g", "Boys", 1.0), ("g", "Girls", None)], key=repr)


def test_checks_and_counts(spark):
    df = spark.createDataFrame([(1, 50.0), (2, None), (9, 101.0), (None, -1.0)], "code int, rate double")
    out = {r.check_name: (r.rows_checked, r.violations) for r in run_checks(
        df, {"code": in_domain("code", (1, 2)), "rate": within("rate", 0, 100)}).collect()}
    assert out == {"code": (4, 2), "rate": (3, 2)}
    counts = {r.table_name: r.row_count for r in row_counts({"a": df, "b": df.limit(1)}).collect()}
    assert counts == {"a": 4, "b": 1}


def test_bottom_fraction_with_threshold(spark):
    df = spark.createDataFrame([(f"d{i}", float(i)) for i in range(20)], "d string, m double")
    got = bottom_fraction(df, "m", ["d"], 0.2, below=2.5).collect()
    assert sorted(r.d for r in got) == ["d0", "d1", "d2"]


def test_lookup_from_rows(spark):
    assert lookup_from_rows(spark, [("X", 1.5)]).collect()[0].child_anemia_rate_pct == 1.5


def test_more_rows_make_more_copy_removal_tasks_not_larger_ones(spark):
    rows = spark.range(2000).select((F.col("id") % 1500).alias("a"), (F.col("id") % 3).alias("b"))
    tasks = drop_exact_copies(rows, rows_per_task=100).rdd.glom().map(len).collect()
    assert sum(tasks) == 1500 and max(tasks) < 200
