"""Data-quality checks on the raw tables, the facts and the written exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.copies import drop_exact_copies
from rollcall.operators.quality import CHECK_SCHEMA, in_domain, key_profile, no_value_without, run_checks, within
from rollcall.plans.census import in_periods
from rollcall.plans.exports import EXPORT_SCHEMAS, ExportRun, export_path
from rollcall.sources.csv_export import read_csv_untyped
from rollcall.sources.schemas import COHORT_RATES
from rollcall.sources.tables import Census


def check_export_integrity(spark: SparkSession, run: ExportRun) -> DataFrame:
    """Each written export has data rows and every expected column in its header.

    ``violations`` counts missing columns, plus 1 for an export without rows.
    The exports are read untyped, so a malformed export is reported, not
    raised.
    """
    out = None
    for export, schema in EXPORT_SCHEMAS.items():
        path = export_path(run.output, export)
        written = read_csv_untyped(spark, path)
        missing = sum(1 for f in schema.fieldNames() if f not in set(written.columns))
        rows = written.agg(F.count(F.lit(1)).alias("rows_checked"))
        part = rows.select(F.lit(export).alias("check_name"),
                           F.col("rows_checked").cast("bigint").alias("rows_checked"),
                           (F.lit(missing) + F.when(F.col("rows_checked") == 0, 1).otherwise(0))
                           .cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


def check_rate_bounds(cohort: DataFrame) -> DataFrame:
    """Every cohort transition rate lies between 0 and 100."""
    return run_checks(cohort, {rate: within(rate, 0.0, 100.0) for rate in COHORT_RATES})


def check_zero_denominator(schools: DataFrame, segment_ptr: DataFrame) -> DataFrame:
    """No pupil-teacher ratio is reported where a school or segment has no teachers."""
    school = run_checks(schools, {"school_ptr_without_teachers": no_value_without(
        "ptr", F.coalesce(F.col("total_tch"), F.lit(0)) == 0)})
    segment = run_checks(segment_ptr, {"segment_ptr_without_teachers": no_value_without(
        "ptr_calculated", (F.col("total_tch_23") == 0) & (F.col("total_enr_23") > 0))})
    return school.unionByName(segment)


def key_uniqueness_check(census: Census) -> DataFrame:
    """Rows, exact repeats and conflicting keys per raw table and year (all years)."""
    tables = [("profile1", census.profile, ["pseudocode"]),
              ("facility", census.facility, ["pseudocode"]),
              ("teacher", census.teacher, ["pseudocode"]),
              ("enroll1", census.enroll, ["pseudocode", "item_group", "item_id"])]
    out = None
    for name, df, keys in tables:
        part = key_profile(df, name, keys)
        out = part if out is None else out.unionByName(part)
    return out


def check_teacher_gender_totals(census: Census) -> DataFrame:
    """How often gender counts disagree with the total, and where the derived female count is negative."""
    rows = drop_exact_copies(census.teacher.where(in_periods(census)))
    total, female, male = F.col("total_tch"), F.col("female"), F.col("male")
    complete = total.isNotNull() & female.isNotNull() & male.isNotNull()
    derived = F.coalesce(total, F.lit(0)) - F.coalesce(male, F.lit(0))
    return run_checks(rows, {
        "gender_sum_mismatch": (F.count_if(complete), F.count_if(complete & (female + male != total))),
        "negative_derived_female": (F.count(F.lit(1)), F.count_if(derived < 0)),
    })


def check_code_domains(census: Census) -> DataFrame:
    """NULLs and undocumented values in coded columns, per table.column."""
    profile = drop_exact_copies(census.profile.where(in_periods(census)))
    facility = drop_exact_copies(census.facility.where(in_periods(census)))
    enroll = drop_exact_copies(census.enroll.where(in_periods(census)))
    yes_no = (1, 2)
    social = F.col("item_group") == 1
    parts = [
        run_checks(profile, {"profile1.rural_urban": in_domain("rural_urban", (1, 2))}),
        run_checks(facility, {
            "facility.electricity_availability": in_domain("electricity_availability", (1, 2, 3)),
            "facility.library_availability": in_domain("library_availability", yes_no),
            "facility.playground_available": in_domain("playground_available", yes_no),
            "facility.internet": in_domain("internet", yes_no),
            "facility.comp_ict_lab_yn": in_domain("comp_ict_lab_yn", yes_no),
        }),
        run_checks(enroll, {
            "enroll1.item_group": in_domain("item_group", (1, 2, 3)),
            "enroll1.item_id": (F.count_if(social),
                                F.count_if(social & (F.col("item_id").isNull()
                                                     | ~F.col("item_id").isin(1, 2, 3, 4)))),
        }),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["CHECK_SCHEMA", "check_export_integrity", "check_rate_bounds", "check_zero_denominator",
           "key_uniqueness_check", "check_teacher_gender_totals", "check_code_domains"]
