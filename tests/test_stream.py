"""The enrolment totals stream: arrival order, copies across files and restarts."""

from __future__ import annotations

from rollcall.plans.census import school_year_enrolment
from rollcall.sources import schemas
from rollcall.streaming.enrolment import (TOTALS, StreamPaths, current_version, read_totals, school_enrolment_stream,
                                          start_enrolment_stream)
from tests import census_rows


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.ENROLMENT).coalesce(1).write.parquet(f"{folder}/stage-{name}")
    import glob
    import shutil

    part = glob.glob(f"{folder}/stage-{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/landing/enroll1-{name}.parquet")


def test_stream_survives_restart_and_cross_file_copies(spark, scratch):
    import os

    os.makedirs(f"{scratch}/landing")
    rows = census_rows.ENROLL
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    # Copies of already-seen rows arrive again in the second batch of files.
    second = second + first[:3]
    paths = StreamPaths.under(f"{scratch}/stream")
    _land(spark, first, scratch, "1")
    start_enrolment_stream(spark, f"{scratch}/landing", paths, file_pattern="enroll1*.parquet").awaitTermination()
    partial = read_totals(spark, paths).count()
    assert partial > 0
    _land(spark, second[:4], scratch, "2")
    _land(spark, second[4:], scratch, "3")
    # A restart from the same checkpoint reads only the new files.
    start_enrolment_stream(spark, f"{scratch}/landing", paths, file_pattern="enroll1*.parquet",
                           max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, read_totals(spark, paths).collect()))
    expected = sorted(map(tuple, school_year_enrolment(census_rows.census(spark))
                          .select("pseudocode", "ac_year", "total_enr", "total_boys", "total_girls")
                          .collect()))
    assert got == expected
    # A plain reader of the current version finds one row per school and year.
    assert sorted(map(tuple, spark.read.parquet(current_version(spark, paths)).collect())) == expected
    # A version cut off while it was written is not read.
    spark.createDataFrame([(101, census_rows.B, 1, 1, 0)], TOTALS).write.parquet(paths.version(99))
    assert sorted(map(tuple, read_totals(spark, paths).collect())) == expected


def test_second_call_goes_on_from_the_first(spark, scratch):
    root = f"{scratch}/enroll1.parquet"
    half = len(census_rows.ENROLL) // 2
    for rows in (census_rows.ENROLL[:half], census_rows.ENROLL[half:]):
        spark.createDataFrame(rows, schemas.ENROLMENT).coalesce(1).write.mode("append").parquet(root)
        got = school_enrolment_stream(spark, scratch)
    expected = school_year_enrolment(census_rows.census(spark)).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_replaced_input_is_read_anew(spark, scratch):
    root = f"{scratch}/enroll1.parquet"
    for rows in (census_rows.ENROLL[:5], census_rows.ENROLL[9:]):
        census = census_rows.census(spark).with_tables(enroll=spark.createDataFrame(rows, schemas.ENROLMENT))
        census.enroll.coalesce(1).write.mode("overwrite").parquet(root)
        for _ in range(2):
            got = school_enrolment_stream(spark, scratch)
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, school_year_enrolment(census).select(*got.columns).collect()))
