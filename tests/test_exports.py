"""CSV exports: lossless round trip, row counts, reruns and integrity checks."""

from __future__ import annotations

from pyspark.sql import types as T

from rollcall import jobs
from rollcall.plans import checks, exports, segment
from rollcall.sources.csv_export import read_csv_export, write_csv_export
from rollcall.sources.tables import Census
from tests import census_rows
from tests.compare import assert_same_rows

AWKWARD = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType()),
                        T.StructField("x", T.DoubleType())])
AWKWARD_ROWS = [
    ("a, b", 1, 0.1), ('q"uote', None, None), (" lead and trail ", 3, 1 / 3), ("", 4, 1e-300),
    (None, 5, -0.0), ("ñandú 'x'", 6, 2.5), ("two\nlines", 7, 1.0), ("007", 8, 12345678.901234567),
]


def test_round_trip_keeps_nulls_text_and_types(spark, scratch):
    df = spark.createDataFrame(AWKWARD_ROWS, AWKWARD).repartition(3)
    path = f"{scratch}/awkward"
    assert write_csv_export(df, path) == len(AWKWARD_ROWS)
    back = read_csv_export(spark, path, AWKWARD)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD_ROWS, key=repr)


def test_segment_fact_round_trip(spark, scratch):
    facts = segment.district_policy_indicators(census_rows.census(spark))
    write_csv_export(facts, f"{scratch}/seg")
    back = read_csv_export(spark, f"{scratch}/seg", exports.EXPORT_SCHEMAS[exports.SEGMENT_EXPORT])
    assert_same_rows(back, facts.columns, [tuple(r) for r in facts.collect()], rel=0.0)


def test_export_run_counts_and_rerun(spark, scratch):
    census_rows.write_tables(spark, f"{scratch}/in")
    census = Census.read(spark, f"{scratch}/in")
    first = exports.run_exports(census, f"{scratch}/out")
    again = exports.run_exports(census, f"{scratch}/out")
    assert first.row_counts == again.row_counts
    assert first.row_counts[exports.SEGMENT_EXPORT] == segment.district_policy_indicators(census).count()
    for name in exports.EXPORT_SCHEMAS:
        assert exports.read_export(spark, f"{scratch}/out", name).count() == first.row_counts[name]
    report = {r.check_name: (r.rows_checked, r.violations)
              for r in checks.check_export_integrity(spark, first).collect()}
    assert all(v == 0 for _, v in report.values())
    assert report[exports.LOOKUP_EXPORT][0] == len(census_rows.STATE_ANEMIA)


def test_lookup_export_is_unchanged(spark, scratch):
    census_rows.write_tables(spark, f"{scratch}/in")
    got = jobs.state_anemia_export(spark, f"{scratch}/in")
    assert sorted(map(tuple, got.collect())) == sorted(census_rows.STATE_ANEMIA)


def test_missing_column_is_reported(spark, scratch):
    import pytest

    from rollcall.sources.tables import MissingInputError

    census_rows.write_tables(spark, f"{scratch}/in")
    spark.read.parquet(f"{scratch}/in/facility.parquet").drop("internet") \
        .write.parquet(f"{scratch}/bad/facility.parquet")
    for name in ("profile1", "teacher", "enroll1", "state_anemia"):
        spark.read.parquet(f"{scratch}/in/{name}.parquet").write.parquet(f"{scratch}/bad/{name}.parquet")
    with pytest.raises(MissingInputError, match="internet"):
        Census.read(spark, f"{scratch}/bad")


def test_per_period_folders_read_like_one_export(spark, scratch):
    from pyspark.sql import functions as F

    census_rows.write_tables(spark, f"{scratch}/in")
    whole = Census.read(spark, f"{scratch}/in")
    for name in ("profile1", "facility", "teacher", "enroll1"):
        df = spark.read.parquet(f"{scratch}/in/{name}.parquet")
        for year, folder in (("2023-24", "y23"), ("2024-25", "y24")):
            part = df.where(F.col("ac_year") == year)
            if name == "enroll1":
                part = part.drop("ac_year")  # a per-year delivery may omit the year column
            part.write.parquet(f"{scratch}/{folder}/{name}_parquet")
    periods = Census.read_periods(spark, f"{scratch}/y23", f"{scratch}/y24", lookup_root=f"{scratch}/in")
    a = segment.district_policy_indicators(whole)
    b = segment.district_policy_indicators(periods)
    assert_same_rows(b, a.columns, [tuple(r) for r in a.collect()], rel=0.0)


def test_integrity_check_reports_missing_columns_and_empty_exports(spark, scratch):
    census_rows.write_tables(spark, f"{scratch}/in")
    census = Census.read(spark, f"{scratch}/in")
    run = exports.run_exports(census, f"{scratch}/good")
    seg = exports.read_export(spark, run.output, exports.SEGMENT_EXPORT)
    write_csv_export(seg.drop("total_classrooms", "enr_growth_pct"), f"{scratch}/bad/{exports.SEGMENT_EXPORT}")
    coh = exports.read_export(spark, run.output, exports.COHORT_EXPORT)
    write_csv_export(coh.limit(0), f"{scratch}/bad/{exports.COHORT_EXPORT}")
    lookup = exports.read_export(spark, run.output, exports.LOOKUP_EXPORT)
    write_csv_export(lookup, f"{scratch}/bad/{exports.LOOKUP_EXPORT}")
    bad = exports.ExportRun(f"{scratch}/bad", run.row_counts, 0.0)
    report = {r.check_name: (r.rows_checked, r.violations) for r in checks.check_export_integrity(spark, bad).collect()}
    assert report[exports.SEGMENT_EXPORT] == (run.row_counts[exports.SEGMENT_EXPORT], 2)
    assert report[exports.COHORT_EXPORT] == (0, 1)
    assert report[exports.LOOKUP_EXPORT] == (len(census_rows.STATE_ANEMIA), 0)
