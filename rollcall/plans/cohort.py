"""The cohort fact: grade-to-grade transitions between the base and next years.

Pupils of grade 8 (and 10) in the base year are compared with pupils of
grade 9 (and 11) in the next year, per school and social category, and the
counts are rolled up to district, social category and location. The rates
compare head counts, not tracked individuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ratios import capped_ratio
from rollcall.plans.census import (BASE, COHORT_CELLS, NEXT, SOCIAL_CATEGORIES, profile_rows,
                                   school_enrolment, social_category)
from rollcall.sources.schemas import COHORT_COUNTS, COHORT_FACT
from rollcall.sources.tables import Census

COHORT_KEYS = ("state", "district", "social_category", "rural_urban_label")

# (from-grade count, to-grade count, rate column), per gender.
TRANSITIONS = (
    ("enr_c8_boys_23", "enr_c9_boys_24", "transition_rate_8_9_boys"),
    ("enr_c8_girls_23", "enr_c9_girls_24", "transition_rate_8_9_girls"),
    ("enr_c10_boys_23", "enr_c11_boys_24", "transition_rate_10_11_boys"),
    ("enr_c10_girls_23", "enr_c11_girls_24", "transition_rate_10_11_girls"),
)


def school_category_cohorts(census: Census, enrolment: DataFrame | None = None) -> DataFrame:
    """Per school and social category: base grades 8/10 and next grades 9/11 by gender.

    Unpacks the per-category columns of the per-school enrolment; a category
    seen in only one year has NULL for the other year's cells. The rows stay
    partitioned by ``pseudocode``. ``enrolment`` may supply the per-school
    enrolment already computed.
    """
    enrolment = school_enrolment(census) if enrolment is None else enrolment
    gender = {"b": "boys", "g": "girls"}
    categories = []
    for i in SOCIAL_CATEGORIES:
        cells = [F.col(f"c{g}_{s}_{p}_i{i}").alias(f"enr_c{g}_{gender[s]}_{p}")
                 for p in (BASE, NEXT) for g, s in COHORT_CELLS[p]]
        categories.append(F.when(F.col(f"has_i{i}"), F.struct(F.lit(i).alias("item_id"), *cells)))
    return (enrolment.select("pseudocode", F.explode(F.array(*categories)).alias("c"))
            .where(F.col("c").isNotNull())
            .select("pseudocode", "c.*"))


def cohort_transitions(census: Census, missing_as_zero: bool = False,
                       enrolment: DataFrame | None = None) -> DataFrame:
    """Build the cohort fact.

    Only schools with a base-year profile row count, and geography comes from
    that row. By default a group whose next-year cells are all missing
    reports a 100% rate (the convention of the cohort export); ``missing_as_zero``
    counts a missing side as zero pupils instead.
    """
    pairs = school_category_cohorts(census, enrolment)
    geo = profile_rows(census, census.base_year).select(
        "pseudocode", "state", "district", "rural_urban_label")
    counts = (pairs.join(geo, "pseudocode")
              .withColumn("social_category", social_category())
              .groupBy(*COHORT_KEYS)
              .agg(*[F.sum(c).alias(c) for c in COHORT_COUNTS]))
    if missing_as_zero:
        counts = counts.select(*COHORT_KEYS, *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                               for c in COHORT_COUNTS])
    rates = [capped_ratio(num, den).alias(rate) for den, num, rate in TRANSITIONS]
    return counts.select(*COHORT_KEYS, *COHORT_COUNTS, *rates).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in COHORT_FACT.fields])


def cohort_transitions_zero_missing(census: Census) -> DataFrame:
    return cohort_transitions(census, missing_as_zero=True)
