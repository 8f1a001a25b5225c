"""School-grain recipes: indicators, pupil-teacher ratios, transitions and scores.

School grain is where every fact starts; these recipes expose it directly
for school-level questions (compliance with pupil-teacher limits,
per-school transition rates, score variants, churn between the years).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import decode_groups, flag_equals, flag_positive, row_sum
from rollcall.functions.ratios import capped_ratio, guarded_ratio, plain_ratio
from rollcall.operators.copies import drop_exact_copies
from rollcall.operators.stats import approx_quantiles, pearson
from rollcall.plans.census import (BASE, BELOW_POVERTY_LINE_ITEM, ECONOMICALLY_WEAKER_ITEM,
                                   INFRA_CODE_FLAGS, INFRA_TOILET_COUNTS, NEXT, boys_total,
                                   by_period, girls_total, in_periods, infra_score, is_social_row,
                                   profile_period_rows, profile_rows, school_enrolment,
                                   school_year_enrolment, social_category, social_rows,
                                   teacher_counts, teacher_rows)
from rollcall.sources.schemas import ENROLMENT_CELLS
from rollcall.sources.tables import Census

KEYS = ("pseudocode", "ac_year")

# Pupil-teacher ratio limits by school category: primary (1) above 30 and
# upper primary (2 and 4) above 35 break the limit. Others are not assessed.
PTR_LIMITS = {1: 30, 2: 35, 4: 35}

# Management codes grouped into sectors; other codes (and NULL) are 'Other'.
MANAGEMENT_GROUPS = {"Government": (1, 2, 3), "Private Aided": (4,), "Private Unaided": (5,)}
OTHER_MANAGEMENT = "Other"


def _period_rows(df: DataFrame, census: Census) -> DataFrame:
    """Rows of the two periods, one per school and year."""
    return df.where(in_periods(census)).dropDuplicates(list(KEYS))


def school_indicators(census: Census, enrolment: DataFrame | None = None) -> DataFrame:
    """Per school and period: enrolment, teachers, pupil-teacher ratio, infrastructure score.

    One row per school-year with a profile row. Enrolment is NULL without
    social rows, teachers NULL without a teacher row, the score NULL without a
    facility row; the ratio is NULL unless there is at least one teacher.
    ``enrolment`` may supply the per-school enrolment already computed.
    """
    totals = school_year_enrolment(census) if enrolment is None else by_period(census, enrolment)
    profile = profile_period_rows(census).select(*KEYS)
    teachers = teacher_counts(_period_rows(census.teacher, census), KEYS)
    facility = _period_rows(census.facility, census).select(*KEYS, infra_score().alias("infra_score"))
    return (profile
            .join(totals, list(KEYS), "left")
            .join(teachers, list(KEYS), "left")
            .join(facility, list(KEYS), "left")
            .select(*KEYS, "total_enr", "total_boys", "total_girls", "total_tch", "female_tch",
                    guarded_ratio("total_enr", "total_tch", scale=1.0).alias("ptr"),
                    F.col("infra_score").cast("int").alias("infra_score")))


def school_ptr(census: Census) -> DataFrame:
    """Pupil-teacher ratio per school and period, schools without teachers left out."""
    teachers = (_period_rows(census.teacher, census)
                .where(F.col("total_tch") > 0).select(*KEYS, "total_tch"))
    return (school_year_enrolment(census).select(*KEYS, "total_enr")
            .join(teachers, list(KEYS))
            .select(*KEYS, "total_enr", "total_tch",
                    (F.col("total_enr") / F.col("total_tch")).alias("ptr")))


def school_ptr_change(census: Census) -> DataFrame:
    """Pupil-teacher ratio of each school in both periods and its change.

    Schools need social enrolment and at least one teacher in both years;
    the change (next minus base) shows where teachers are short or spare.
    """
    sp = school_ptr(census)
    base = F.col("ac_year") == census.base_year
    nxt = F.col("ac_year") == census.next_year
    per_school = sp.groupBy("pseudocode").agg(F.max(F.when(base, F.col("ptr"))).alias("ptr_23"),
                                              F.max(F.when(nxt, F.col("ptr"))).alias("ptr_24"))
    return (per_school.where(F.col("ptr_23").isNotNull() & F.col("ptr_24").isNotNull())
            .withColumn("ptr_change", F.col("ptr_24") - F.col("ptr_23")))


def ptr_compliance(census: Census, limits: Mapping[int, int] = PTR_LIMITS) -> DataFrame:
    """Share of base-year schools per state whose pupil-teacher ratio exceeds its limit."""
    limit = None
    for category, value in limits.items():
        cond = F.col("school_category") == category
        limit = F.when(cond, F.lit(value)) if limit is None else limit.when(cond, F.lit(value))
    base = school_ptr(census).where(F.col("ac_year") == census.base_year)
    assessed = (base.join(profile_rows(census, census.base_year), "pseudocode")
                .withColumn("ptr_limit", limit)
                .where(F.col("ptr_limit").isNotNull()))
    return (assessed.groupBy("state")
            .agg(F.count("*").alias("schools_assessed"),
                 F.count_if(F.col("ptr") > F.col("ptr_limit")).alias("schools_above"))
            .withColumn("pct_above", guarded_ratio("schools_above", "schools_assessed")))


def school_ptr_quantiles_approx(census: Census, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of school pupil-teacher ratios per state.

    Uses mergeable quantile sketches (partial aggregation per task), so the
    cost stays linear in the schools and no state is gathered in one place.
    """
    base = (school_ptr(census).where(F.col("ac_year") == census.base_year)
            .join(profile_rows(census, census.base_year).select("pseudocode", "state"), "pseudocode"))
    return approx_quantiles(base, ["state"], "ptr", {"p10": 0.1, "p50": 0.5, "p90": 0.9},
                            accuracy=accuracy)


def school_transition_rates(census: Census) -> DataFrame:
    """Per school with social rows in both periods: 8-to-9 and 10-to-11 rates, capped at 100."""
    enr = school_enrolment(census).where("has_23 AND has_24")
    return enr.select(
        "pseudocode",
        (F.col("c8_b_23") + F.col("c8_g_23")).alias("c8_23"),
        (F.col("c9_b_24") + F.col("c9_g_24")).alias("c9_24"),
        (F.col("c10_b_23") + F.col("c10_g_23")).alias("c10_23"),
        (F.col("c11_b_24") + F.col("c11_g_24")).alias("c11_24"),
    ).select("*", capped_ratio("c9_24", "c8_23").alias("transition_rate_8_9"),
             capped_ratio("c11_24", "c10_23").alias("transition_rate_10_11"))


def school_driver_correlations(census: Census) -> DataFrame:
    """School-level Pearson r of girls' toilets and female teachers with girls' 8-to-9 rate.

    Schools need base-year facility and teacher rows, social rows in both
    years and grade-8 girls in the base year.
    """
    enr = (school_enrolment(census).where("has_23 AND has_24 AND c8_g_23 > 0")
           .select("pseudocode", F.least(F.col("c9_g_24") / F.col("c8_g_23") * 100.0,
                                         F.lit(100.0)).alias("y")))
    fac = (census.facility.where(F.col("ac_year") == census.base_year).dropDuplicates(["pseudocode"])
           .select("pseudocode", F.coalesce("total_girls_func_toilet", F.lit(0)).alias("girls_toilets")))
    tch = teacher_rows(census, census.base_year).select("pseudocode", F.col("female_tch").alias("female_teachers"))
    schools = enr.join(fac, "pseudocode").join(tch, "pseudocode")
    return pearson(schools, {"girls_toilets": "girls_toilets", "female_teachers": "female_teachers"},
                   "y", label="driver")


def infra_score_variants(census: Census) -> DataFrame:
    """The coded 0-7 score and the two documented variants that count drinking water.

    One variant counts drinking water in place of internet, the other in
    place of the library.
    """
    fac = census.facility.where(F.col("ac_year") == census.base_year).dropDuplicates(["pseudocode"])

    def swap(old: str) -> tuple[str, ...]:
        return tuple("drinking_water_available" if c == old else c for c in INFRA_CODE_FLAGS)

    return fac.select(
        "pseudocode",
        infra_score().cast("int").alias("infra_score"),
        infra_score(swap("internet"), INFRA_TOILET_COUNTS).cast("int").alias("infra_score_water_for_internet"),
        infra_score(swap("library_availability"), INFRA_TOILET_COUNTS).cast("int")
        .alias("infra_score_water_for_library"),
    )


def management_retention(census: Census) -> DataFrame:
    """Grade 8-to-9 retention by management sector and by library and smart-TV access."""
    enr = school_enrolment(census).where("has_23").select(
        "pseudocode",
        (F.col("c8_b_23") + F.col("c8_g_23")).alias("c8"),
        F.coalesce(F.col("c9_b_24") + F.col("c9_g_24"), F.lit(0)).alias("c9"))
    fac = (census.facility.where(F.col("ac_year") == census.base_year).dropDuplicates(["pseudocode"])
           .select("pseudocode", flag_equals("library_availability").alias("has_library"),
                   flag_positive("smart_class_tv_tot").alias("has_smart_tv")))
    prof = profile_rows(census, census.base_year).select(
        "pseudocode", decode_groups("managment", MANAGEMENT_GROUPS, OTHER_MANAGEMENT)
        .alias("management_group"))
    return (prof.join(fac, "pseudocode").join(enr, "pseudocode")
            .groupBy("management_group", "has_library", "has_smart_tv")
            .agg(F.count("*").alias("schools"), F.sum("c8").alias("c8_23"), F.sum("c9").alias("c9_24"))
            .withColumn("retention_8_9", guarded_ratio("c9_24", "c8_23")))


def socioeconomic_enrolment(census: Census) -> DataFrame:
    """Enrolment below the poverty line and in economically weaker sections, by state and year.

    Economic-status rows are read whatever their item group; their share is
    taken of the social-category total of the same schools.
    """
    bpl, ews = BELOW_POVERTY_LINE_ITEM, ECONOMICALLY_WEAKER_ITEM
    wanted = is_social_row() | F.col("item_id").isin(bpl, ews)
    total = row_sum(ENROLMENT_CELLS)
    per_school = (drop_exact_copies(census.enroll.where(in_periods(census) & wanted))
                  .groupBy(*KEYS)
                  .agg(F.sum(F.when(F.col("item_id") == bpl, total)).alias("bpl"),
                       F.sum(F.when(F.col("item_id") == ews, total)).alias("ews"),
                       F.sum(F.when(is_social_row(), total)).alias("social")))
    return (profile_period_rows(census).select(*KEYS, "state")
            .join(per_school, list(KEYS), "left")
            .groupBy("state", "ac_year")
            .agg(F.coalesce(F.sum("bpl"), F.lit(0)).alias("bpl_enr"),
                 F.coalesce(F.sum("ews"), F.lit(0)).alias("ews_enr"),
                 F.coalesce(F.sum("social"), F.lit(0)).alias("social_enr"))
            .withColumn("bpl_pct", plain_ratio("bpl_enr", "social_enr"))
            .withColumn("ews_pct", plain_ratio("ews_enr", "social_enr")))


def school_churn(census: Census) -> DataFrame:
    """Schools continuing, closed and opened between the periods, per district.

    One aggregation per school replaces the outer join of the two years: the
    period flags and the period's geography are insensitive to repeated rows,
    so no separate de-duplication pass is needed.
    """
    base = F.col("ac_year") == census.base_year
    nxt = F.col("ac_year") == census.next_year
    per_school = (census.profile.where(in_periods(census))
                  .groupBy("pseudocode")
                  .agg(F.max(base).alias("in_base"), F.max(nxt).alias("in_next"),
                       F.max(F.when(base, F.col("state"))).alias("base_state"),
                       F.max(F.when(base, F.col("district"))).alias("base_district"),
                       F.max(F.when(nxt, F.col("state"))).alias("next_state"),
                       F.max(F.when(nxt, F.col("district"))).alias("next_district")))
    located = per_school.select(
        F.when(F.col("in_base"), F.col("base_state")).otherwise(F.col("next_state")).alias("state"),
        F.when(F.col("in_base"), F.col("base_district")).otherwise(F.col("next_district")).alias("district"),
        "in_base", "in_next")
    return (located.groupBy("state", "district")
            .agg(F.count_if(F.col("in_base") & F.col("in_next")).alias("schools_both"),
                 F.count_if(F.col("in_base") & ~F.col("in_next")).alias("schools_closed"),
                 F.count_if(~F.col("in_base") & F.col("in_next")).alias("schools_opened")))


def enrolment_disparity(census: Census) -> DataFrame:
    """Enrolment and its yearly change by location, gender and social category.

    A year's social rows count for schools with a profile row in that year,
    which gives the location.
    """
    per_school = (social_rows(census)
                  .groupBy("pseudocode", "ac_year", "item_id")
                  .agg(F.sum(boys_total()).alias("boys"), F.sum(girls_total()).alias("girls")))
    located = per_school.join(profile_period_rows(census).select(*KEYS, "rural_urban_label"), list(KEYS))
    base = F.col("ac_year") == census.base_year
    nxt = F.col("ac_year") == census.next_year
    sums = (located.withColumn("social_category", social_category())
            .groupBy("rural_urban_label", "social_category")
            .agg(F.sum(F.when(base, F.col("boys"))).alias(f"boys_{BASE}"),
                 F.sum(F.when(nxt, F.col("boys"))).alias(f"boys_{NEXT}"),
                 F.sum(F.when(base, F.col("girls"))).alias(f"girls_{BASE}"),
                 F.sum(F.when(nxt, F.col("girls"))).alias(f"girls_{NEXT}")))
    long = sums.select(
        "rural_urban_label", "social_category",
        F.explode(F.array(
            F.struct(F.lit("Boys").alias("gender"), F.col(f"boys_{BASE}").alias("e23"),
                     F.col(f"boys_{NEXT}").alias("e24")),
            F.struct(F.lit("Girls").alias("gender"), F.col(f"girls_{BASE}").alias("e23"),
                     F.col(f"girls_{NEXT}").alias("e24")))).alias("g"))
    return long.select(
        "rural_urban_label", "social_category", F.col("g.gender").alias("gender"),
        F.coalesce(F.col("g.e23"), F.lit(0)).alias("enr_23"),
        F.coalesce(F.col("g.e24"), F.lit(0)).alias("enr_24"),
    ).withColumn("change_pct", guarded_ratio(F.col("enr_24") - F.col("enr_23"), F.col("enr_23")))


# School levels by grade span, for gender parity.
SCHOOL_LEVELS = {
    "primary": tuple(range(1, 6)),
    "upper_primary": (6, 7, 8),
    "secondary": (9, 10),
    "higher_secondary": (11, 12),
}


def gender_parity_index(census: Census) -> DataFrame:
    """Girls per boy enrolled, by state, year and school level (grades 1-5, 6-8, 9-10, 11-12).

    Social rows of schools with a profile row in the same year; the index
    is NULL where no boys are enrolled at that level.
    """
    cells = {}
    for level, grades in SCHOOL_LEVELS.items():
        cells[f"{level}_b"] = row_sum([f"c{g}_b" for g in grades])
        cells[f"{level}_g"] = row_sum([f"c{g}_g" for g in grades])
    per_school = (social_rows(census).groupBy(*KEYS)
                  .agg(*[F.sum(expr).alias(name) for name, expr in cells.items()]))
    per_state = (profile_period_rows(census).select(*KEYS, "state")
                 .join(per_school, list(KEYS))
                 .groupBy("state", "ac_year")
                 .agg(*[F.sum(name).alias(name) for name in cells]))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_b").alias("boys"),
                                F.col(f"{level}_g").alias("girls")) for level in SCHOOL_LEVELS])
    return (per_state.select("state", "ac_year", F.explode(levels).alias("l"))
            .select("state", "ac_year", "l.level", "l.boys", "l.girls")
            .withColumn("gpi", guarded_ratio("girls", "boys", scale=1.0)))


__all__ = [
    "school_indicators", "school_ptr", "ptr_compliance", "school_ptr_quantiles_approx",
    "school_transition_rates", "school_driver_correlations", "infra_score_variants",
    "management_retention", "socioeconomic_enrolment", "school_churn", "enrolment_disparity",
    "gender_parity_index", "school_ptr_change",
]
