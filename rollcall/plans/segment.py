"""The segment fact: base-year resources per six-key segment, next-year enrolment and growth.

A segment is ``(state, district, rural_urban_label, school_category,
school_type, managment)``. The base side counts schools that filed profile,
facility and teacher rows and have social enrolment rows in the base year;
the next side counts next-year profile schools with social enrolment. The
fact stays additive: every rate can be recomputed at any level from its
counts.

Plan: profile, facility and teacher rows are shuffled once, on ``pseudocode``,
and enrolment twice (whole rows to drop copies, then sums by school), into one
per-school frame. Each school then emits a base row and/or a next row carrying
that year's segment keys, and a single aggregation builds both sides. Plain
key equality -- where a segment with a NULL key value keeps its base and
next halves as two rows -- is reproduced by adding the side to the grouping
key of exactly those segments, so no outer join of the two sides is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import flag_equals, flag_positive, zero_if_null
from rollcall.functions.ratios import filled_ratio, guarded_ratio
from rollcall.plans.census import (BASE, NEXT, facility_rows, infra_score, location_label, school_enrolment,
                                   teacher_rows)
from rollcall.sources.schemas import SEGMENT_FACT, SEGMENT_KEYS
from rollcall.sources.tables import Census

# Columns zero-filled after the two sides are aligned; the other base-side
# sums stay NULL for a segment seen only in the next year.
ZERO_FILLED = ("school_count", "total_enr_23", "total_boys_23", "total_girls_23",
               "total_tch_23", "total_enr_24", "total_boys_24", "total_girls_24",
               "school_count_24")


class Measure(NamedTuple):
    """A column of the fact: the year it describes, one school's share in it, and how shares combine."""

    year: str
    share: Callable[[], Column]
    combine: Callable[[str], Column] = F.sum


def _school_years() -> dict[str, Measure]:
    """Schools and pupils, counted alike in both years."""
    out = {"school_count": Measure(BASE, partial(F.lit, 1)), "school_count_24": Measure(NEXT, partial(F.lit, 1))}
    for year, who in product((BASE, NEXT), ("enr", "boys", "girls")):
        out[f"total_{who}_{year}"] = Measure(year, partial(F.col, f"total_{who}_{year}"))
    return out


# Every measure of the fact but growth. Staff and facilities are those of the base year.
MEASURES = _school_years() | {
    name: Measure(BASE, partial(share, source)) for share, columns in (
        (zero_if_null, {"total_tch_23": "total_tch", "total_female_tch_23": "female_tch",
                        "total_classrooms": "total_class_rooms",
                        "total_classrooms_good": "classrooms_in_good_condition",
                        "total_girls_toilet_func": "total_girls_func_toilet",
                        "total_boys_toilet_func": "total_boys_func_toilet"}),
        (flag_equals, {"schools_with_electricity": "electricity_availability",
                       "schools_with_library": "library_availability",
                       "schools_with_playground": "playground_available",
                       "schools_with_internet": "internet",
                       "schools_with_comp_lab": "comp_ict_lab_yn"}),
        (flag_positive, {"schools_with_smart_tv": "smart_class_tv_tot",
                         "schools_with_girls_toilet": "total_girls_func_toilet"}),
    ) for name, source in columns.items()
} | {"avg_infra_score_23": Measure(BASE, infra_score, F.avg)}

PROFILE_KEYS = ("state", "district", "rural_urban_label", "school_category", "school_type", "managment")


def profile_sides(census: Census) -> DataFrame:
    """Per school: whether it has a base/next profile row, and each year's segment keys.

    One aggregation by school; the period's values come from its only row
    (copies are identical), so no separate de-duplication pass is needed.
    """
    rows = (census.profile.where(F.col("ac_year").isin(*census.years))
            .withColumn("rural_urban_label", location_label()))
    aggs = []
    for tag, year in (("b", census.base_year), ("n", census.next_year)):
        in_year = F.col("ac_year") == year
        aggs.append(F.max(in_year).alias(f"{tag}_profile"))
        aggs += [F.max(F.when(in_year, F.col(k))).alias(f"{tag}_{k}") for k in PROFILE_KEYS]
    return rows.groupBy("pseudocode").agg(*aggs)


def school_sides(census: Census, enrolment: DataFrame | None = None) -> DataFrame:
    """One row per school with its base and next side eligibility, keys and measures.

    All inputs are partitioned by ``pseudocode``, so the joins add no shuffle.
    ``enrolment`` may supply the per-school enrolment already computed.
    """
    enrolment = school_enrolment(census) if enrolment is None else enrolment
    enr = enrolment.select(
        "pseudocode", "has_23", "has_24", "total_enr_23", "total_boys_23", "total_girls_23",
        "total_enr_24", "total_boys_24", "total_girls_24")
    fac = facility_rows(census, census.base_year).withColumn("has_facility", F.lit(True))
    tch = teacher_rows(census, census.base_year).withColumn("has_teacher", F.lit(True))
    schools = (profile_sides(census).join(enr, "pseudocode")
               .join(fac, "pseudocode", "left").join(tch, "pseudocode", "left"))
    base_ok = (F.col("b_profile") & F.col("has_23") & F.col("has_facility").isNotNull()
               & F.col("has_teacher").isNotNull())
    next_ok = F.col("n_profile") & F.col("has_24")
    return schools.withColumn("base_side", F.coalesce(base_ok, F.lit(False))) \
                  .withColumn("next_side", F.coalesce(next_ok, F.lit(False)))


def _side(tag: str, year: str) -> Column:
    """One school's row for ``year``: its segment keys and shares; the other year's measures are NULL."""
    shares = [F.when(F.lit(measure.year == year), measure.share()).alias(name) for name, measure in MEASURES.items()]
    return F.struct(F.lit(tag).alias("side"), F.col("pseudocode"),
                    *[F.col(f"{tag}_{k}").alias(k) for k in PROFILE_KEYS], *shares)


def side_rows(schools: DataFrame) -> DataFrame:
    """A base row for each base-side school and a next row for each next-side school."""
    both = F.array(F.when(F.col("base_side"), _side("b", BASE)), F.when(F.col("next_side"), _side("n", NEXT)))
    return (schools.where(F.col("base_side") | F.col("next_side"))
            .select(F.explode(both).alias("s"))
            .where(F.col("s").isNotNull())
            .select("s.*"))


def base_schools(census: Census) -> DataFrame:
    """Base-year schools with profile, facility, teacher and social enrolment rows."""
    return side_rows(school_sides(census).withColumn("next_side", F.lit(False))).drop("side")


def segment_fact(census: Census, null_safe: bool = False, enrolment: DataFrame | None = None) -> DataFrame:
    """Build the segment fact.

    Growth is computed before zero-filling, so a segment that vanishes in the
    next year reports next-year enrolment 0 and growth NULL. With plain key
    equality (default) a segment with a NULL key value appears as two
    half-filled rows; ``null_safe`` pairs them into one.
    """
    rows = side_rows(school_sides(census, enrolment))
    if null_safe:
        split = F.lit(None).cast("string")
    else:
        any_null = None
        for k in SEGMENT_KEYS:
            c = F.col(k).isNull()
            any_null = c if any_null is None else any_null | c
        split = F.when(any_null, F.col("side"))
    sides = rows.withColumn("_split", split).groupBy(*SEGMENT_KEYS, "_split").agg(
        *[measure.combine(name).alias(name) for name, measure in MEASURES.items()])
    growth = guarded_ratio(F.col("total_enr_24") - F.col("total_enr_23"), F.col("total_enr_23"))
    out = []
    for f in SEGMENT_FACT.fields:
        if f.name == "enr_growth_pct":
            c = growth
        elif f.name in ZERO_FILLED:
            c = F.coalesce(F.col(f.name), F.lit(0))
        else:
            c = F.col(f.name)
        out.append(c.cast(f.dataType).alias(f.name))
    return sides.select(*out)


def district_policy_indicators(census: Census, enrolment: DataFrame | None = None) -> DataFrame:
    """The segment fact as exported (plain key equality)."""
    return segment_fact(census, enrolment=enrolment)


def segment_fact_null_safe(census: Census) -> DataFrame:
    """The segment fact with one row per six-key combination, NULL being a value."""
    return segment_fact(census, null_safe=True)


def segment_growth_same_population(census: Census) -> DataFrame:
    """Segment growth over schools present on both the base and the next side.

    Closures, openings and missing returns change the segment fact's growth
    figure; restricting to the schools present in both years isolates the
    change in enrolment of the same schools. Segments use the base-year keys.
    """
    both = school_sides(census).where(F.col("base_side") & F.col("next_side"))
    keys = [F.col(f"b_{k}").alias(k) for k in PROFILE_KEYS]
    return (both.groupBy(*keys)
            .agg(F.count("pseudocode").alias("school_count_both"),
                 F.sum("total_enr_23").alias("total_enr_23"),
                 F.sum("total_enr_24").alias("total_enr_24"))
            .withColumn("enr_growth_pct",
                        guarded_ratio(F.col("total_enr_24") - F.col("total_enr_23"),
                                      F.col("total_enr_23"))))


def segment_ptr(segment: DataFrame) -> DataFrame:
    """Pupil-teacher ratio on every segment-fact row (0 / 0 gives 0)."""
    return segment.select(*SEGMENT_KEYS, "school_count", "school_count_24", "total_enr_23",
                          "total_tch_23",
                          filled_ratio("total_enr_23", "total_tch_23", scale=1.0)
                          .alias("ptr_calculated"))
