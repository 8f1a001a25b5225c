"""Lists and plans for the people who run the schools of a district.

What to do next rather than how things stand: which returns to chase, which
teachers to move, where to build girls' toilets first, where grade-8 leavers
find no secondary school, which facilities came and went, what a district's
growth is made of, and one report card per district.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import decode, flag_equals, flag_positive, zero_if_null
from rollcall.functions.ratios import guarded_ratio
from rollcall.plans import analyses, measures
from rollcall.plans.census import INFRA_CODE_FLAGS, facility_rows, profile_period_rows, profile_rows, school_year_enrolment, social_rows
from rollcall.plans.schools import KEYS, PTR_LIMITS, _period_rows
from rollcall.plans.segment import school_sides
from rollcall.sources.tables import Census

DISTRICT = analyses.DISTRICT
GOVERNMENT = 1

# The scored facilities by the name they are reported under, with their source column.
FACILITIES = {"electricity": "electricity_availability", "library": "library_availability", "playground": "playground_available",
              "internet": "internet", "comp_lab": "comp_ict_lab_yn", "girls_toilet": "total_girls_func_toilet",
              "boys_toilet": "total_boys_func_toilet"}


def missing_returns(census: Census) -> DataFrame:
    """School-years that have a profile row but lack a facility, teacher or enrolment return.

    The facts leave such schools out silently; the list says whom to ask, for
    what, and how many pupils (``total_enr``) are at stake.
    """
    def filed(df: DataFrame, flag: str) -> DataFrame:
        return _period_rows(df, census).select(*KEYS, F.lit(True).alias(flag))

    schools = (profile_period_rows(census).select(*KEYS, *DISTRICT, "block")
               .join(filed(census.facility, "facility"), list(KEYS), "left")
               .join(filed(census.teacher, "teacher"), list(KEYS), "left")
               .join(school_year_enrolment(census).select(*KEYS, "total_enr"), list(KEYS), "left"))
    lacking = {"no_facility": F.col("facility").isNull(), "no_teacher": F.col("teacher").isNull(), "no_enrolment": F.col("total_enr").isNull()}
    return schools.where(reduce(or_, lacking.values())).select(
        *KEYS, *DISTRICT, "block", *[lack.alias(name) for name, lack in lacking.items()], "total_enr")


def staffing(census: Census) -> DataFrame:
    """Government schools of the base year with their district and ``surplus``: teachers beyond the legal need, or short of it if negative."""
    base = F.col("ac_year") == census.base_year
    limit = decode("school_category", PTR_LIMITS)
    schools = (profile_rows(census, census.base_year)
               .where((F.col("managment") == GOVERNMENT) & limit.isNotNull())
               .select("pseudocode", *DISTRICT, limit.cast("bigint").alias("pupils_per_teacher")))
    teachers = _period_rows(census.teacher, census).where(base & F.col("total_tch").isNotNull()).select("pseudocode", "total_tch")
    pupils = school_year_enrolment(census).where(base).select("pseudocode", "total_enr")
    need = F.expr("(total_enr + pupils_per_teacher - 1) div pupils_per_teacher")
    return (schools.join(pupils, "pseudocode").join(teachers, "pseudocode")
            .select("pseudocode", *DISTRICT, (F.col("total_tch") - need).alias("surplus")))


def teacher_redeployment_plan(census: Census) -> DataFrame:
    """How many teachers each overstaffed government school hands to which short-staffed ones of its district.

    A district's spare teachers stand in one line, school by school, and its
    vacancies in another, largest first. Each school takes up a stretch of its line,
    so moves are the overlaps of the two lines' stretches. They are found
    by sorting the points where a stretch begins: from one point to the
    next, both schools stay the same. No teacher becomes a row of its own and no schools are paired in vain.
    """
    spare = F.col("surplus") > 0
    line = Window.partitionBy(*DISTRICT, "spare").orderBy(F.col("size").desc(), "pseudocode")
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = (staffing(census).where("surplus <> 0")
                 .select(*DISTRICT, "pseudocode", spare.alias("spare"), F.abs("surplus").alias("size"))
                 .select(*DISTRICT, "pseudocode", "spare", (F.sum("size").over(line) - F.col("size")).alias("at"),
                         F.sum("size").over(whole).alias("length")))
    points = stretches.groupBy(*DISTRICT, "at").agg(*[
        F.max(F.when(F.col("spare") == side, F.col(value))).alias(name) for side, names in (
            (True, {"from_school": "pseudocode", "spare_teachers": "length"}), (False, {"to_school": "pseudocode", "vacancies": "length"}))
        for name, value in names.items()])
    district = Window.partitionBy(*DISTRICT).orderBy("at")
    so_far = [F.last(name, ignorenulls=True).over(district).alias(name) for name in ("from_school", "to_school", "spare_teachers", "vacancies")]
    until = F.least("spare_teachers", "vacancies")
    return (points.select(*DISTRICT, "at", F.lead("at").over(district).alias("next_at"), *so_far)
            .where(F.col("at") < F.when(F.col("spare_teachers").isNotNull() & F.col("vacancies").isNotNull(), until))
            .select(*DISTRICT, "from_school", "to_school", (F.least("next_at", until) - F.col("at")).alias("teachers")))


def girls_toilet_plan(census: Census) -> DataFrame:
    """Each district's schools that report no working girls' toilet, most girls first, with the girls reached so far.

    The next year counts, as the latest state. A school that did not report on
    its toilets is not listed: it may have one. A budget for the first n
    schools of a district reaches ``girls_reached`` girls in row n.
    """
    latest = F.col("ac_year") == census.next_year
    lacking = facility_rows(census, census.next_year).where("total_girls_func_toilet <= 0").select("pseudocode")
    girls = school_year_enrolment(census).where(latest & (F.col("total_girls") > 0)).select("pseudocode", "total_girls")
    schools = profile_period_rows(census).where(latest).select("pseudocode", *DISTRICT, "block").join(lacking, "pseudocode").join(girls, "pseudocode")
    district = Window.partitionBy(*DISTRICT)
    line = district.orderBy(F.col("total_girls").desc(), "pseudocode")
    return (schools.withColumns({"priority": F.row_number().over(line).cast("bigint"), "girls_reached": F.sum("total_girls").over(
                line.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
            .select(*DISTRICT, "priority", "pseudocode", "block", "total_girls", "girls_reached",
                    guarded_ratio(F.col("girls_reached"), F.sum("total_girls").over(district)).alias("pct_reached")))


def enrolment_growth_bridge(census: Census) -> DataFrame:
    """What each district's enrolment growth in the segment fact is made of.

    Schools are told apart by why they count in one year or both: they stayed,
    moved to another district, closed, opened, or only lack a return that the
    fact needs. A moved school's pupils leave one district and arrive in
    another. The changes of a district add up to its growth in the fact.
    """
    base, after = F.col("base_side"), F.col("next_side")
    moved = reduce(or_, [~F.col(f"b_{key}").eqNullSafe(F.col(f"n_{key}")) for key in DISTRICT])
    cause = (F.when(base & after, F.when(moved, "moved").otherwise("stayed"))
             .when(base & ~F.col("n_profile"), "closed").when(after & ~F.col("b_profile"), "opened").otherwise("missing return"))
    none = F.lit(0).cast("bigint")

    def share(side: str, enr_23: Column, enr_24: Column) -> Column:
        return F.struct(*[F.col(f"{side}_{key}").alias(key) for key in DISTRICT], F.col("cause"), enr_23.alias("enr_23"), enr_24.alias("enr_24"))

    stayed = F.col("cause") == "stayed"
    shares = F.array(F.when(base, share("b", F.col("total_enr_23"), F.when(stayed, F.col("total_enr_24")).otherwise(none))),
                     F.when(after & ~stayed, share("n", none, F.col("total_enr_24"))))
    causes = (school_sides(census).where(base | after).withColumn("cause", cause)
              .select(F.explode(shares).alias("share")).where("share is not null").select("share.*")
              .groupBy(*DISTRICT, "cause").agg(F.count("*").alias("schools"), F.sum("enr_23").alias("enr_23"), F.sum("enr_24").alias("enr_24")))
    change = F.col("enr_24") - F.col("enr_23")
    return causes.select("*", change.alias("change"), guarded_ratio(
        change, F.sum("enr_23").over(Window.partitionBy(*DISTRICT))).alias("growth_points"))


def facility_progress(census: Census) -> DataFrame:
    """Schools per district that had, gained or lost each scored facility between the years.

    A school counts for a facility only if it reported on it in both years:
    what is not reported is not lost. It counts in its base-year district.
    """
    years = {"23": census.base_year, "24": census.next_year}

    def has(source: str) -> Column:
        flag = flag_equals if source in INFRA_CODE_FLAGS else flag_positive
        return F.when(F.col(source).isNotNull(), flag(source))

    reports = _period_rows(census.facility, census).groupBy("pseudocode").agg(*[
        F.max(F.when(F.col("ac_year") == year, has(source))).alias(f"{name}_{tag}")
        for name, source in FACILITIES.items() for tag, year in years.items()])
    schools = reports.join(profile_rows(census, census.base_year).select("pseudocode", *DISTRICT), "pseudocode")
    totals, rows = [], []
    for name in FACILITIES:
        base, after = F.col(f"{name}_23"), F.col(f"{name}_24")
        both = base.isNotNull() & after.isNotNull()
        counts = {"schools": both, "had_23": both & (base == 1), "had_24": both & (after == 1), "gained": after > base, "lost": after < base}
        totals += [F.count_if(condition).alias(f"{name}_{count}") for count, condition in counts.items()]
        rows.append(F.struct(F.lit(name).alias("facility"), *[F.col(f"{name}_{count}").alias(count) for count in counts]))
    return (schools.groupBy(*DISTRICT).agg(*totals)
            .select(*DISTRICT, F.inline(F.array(*rows))).where("schools > 0"))


def block_secondary_access(census: Census) -> DataFrame:
    """Blocks with grade-8 pupils, against the grade-9 pupils and schools that they have a year later.

    Pupils count in the block of their school in the same year, so those who
    change schools within the block, and schools that open, count. Blocks
    without any grade 9 stay in: they are the ones to look at.
    """
    cells = {"c8_boys_23": ("c8_b", census.base_year), "c8_girls_23": ("c8_g", census.base_year),
             "c9_boys_24": ("c9_b", census.next_year), "c9_girls_24": ("c9_g", census.next_year)}
    pupils = social_rows(census).groupBy(*KEYS).agg(*[
        F.sum(F.when(F.col("ac_year") == year, zero_if_null(cell)).otherwise(0)).alias(name) for name, (cell, year) in cells.items()])
    blocks = (pupils.join(profile_period_rows(census).select(*KEYS, *DISTRICT, "block"), list(KEYS))
              .groupBy(*DISTRICT, "block").agg(*[F.sum(name).alias(name) for name in cells],
                                               F.count_if(F.col("c9_boys_24") + F.col("c9_girls_24") > 0).alias("grade_9_schools_24")))
    return blocks.where(F.col("c8_boys_23") + F.col("c8_girls_23") > 0).withColumns(
        {f"entry_rate_{who}": guarded_ratio(f"c9_{who}_24", f"c8_{who}_23") for who in ("boys", "girls")})


def district_report_card(segment: DataFrame, cohort: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per district: size, growth, staffing, facilities, girls' transition, action zones and the state's anemia rate.

    Both facts and the lookup are read several times, so callers should have
    them stored. Districts found in one fact only stay in, with NULL for the
    other's measures, and so do those of states without an anemia rate.
    """
    totals = ("school_count", "total_enr_23", "total_enr_24")
    by_segment = segment.groupBy(*DISTRICT).agg(
        *[F.sum(name).alias(name) for name in totals], measures.enrolment_growth().alias("enrolment_growth"), measures.ptr().alias("ptr"),
        measures.pct_electricity().alias("pct_electricity"), measures.pct_girls_toilet().alias("pct_girls_toilet"),
        measures.weighted_infra().alias("weighted_infra"))
    by_cohort = cohort.groupBy(*DISTRICT).agg(measures.girls_transition_8_9().alias("girls_transition_8_9"),
                                              measures.girls_transition_10_11().alias("girls_transition_10_11"))
    zones = {"infra_zone": analyses.infra_action_zones(analyses.district_infra_rollup(segment)),
             "transition_zone": analyses.transition_action_zones(cohort)}
    cards = by_segment.join(by_cohort, list(DISTRICT), "full")
    for name, listed in zones.items():
        cards = cards.join(listed.select(*DISTRICT, F.lit(True).alias(name)), list(DISTRICT), "left")
    rates = lookup.groupBy(F.upper("state").alias("upper_state")).agg(F.max("child_anemia_rate_pct").alias("child_anemia_rate_pct"))
    cards = cards.join(rates, F.upper(cards["state"]) == rates["upper_state"], "left")
    return cards.select(
        *DISTRICT, *[zero_if_null(name).alias(name) for name in totals], "enrolment_growth", "ptr", "pct_electricity", "pct_girls_toilet",
        "weighted_infra", "girls_transition_8_9", "girls_transition_10_11",
        *[F.coalesce(name, F.lit(False)).alias(name) for name in zones], "child_anemia_rate_pct")
