"""Policy analyses over the two facts and the state lookup.

Every analysis takes the fact DataFrames (so a caller may persist the facts
once and run many analyses) and returns a lazy DataFrame. Rollups recompute
rates from summed counts; they never average rates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ratios import clipped_ratio, filled_ratio, guarded_ratio, plain_ratio
from rollcall.operators.ranking import bottom_fraction, top_k
from rollcall.operators.reshape import melt
from rollcall.operators.rollups import ordered_sum, rollup_sums
from rollcall.operators.stats import bootstrap_trend_band, linear_model, linear_trend, pearson
from rollcall.plans import measures
from rollcall.sources.schemas import COHORT_COUNTS

DISTRICT = ("state", "district")

# Grade-to-grade rates recomputed from cohort counts: (rate, numerator, denominator).
STATE_RATES = (
    ("tr_8_9_boys", "enr_c9_boys_24", "enr_c8_boys_23"),
    ("tr_8_9_girls", "enr_c9_girls_24", "enr_c8_girls_23"),
    ("tr_10_11_boys", "enr_c11_boys_24", "enr_c10_boys_23"),
    ("tr_10_11_girls", "enr_c11_girls_24", "enr_c10_girls_23"),
)
COUNTS_8_9 = ("enr_c8_boys_23", "enr_c8_girls_23", "enr_c9_boys_24", "enr_c9_girls_24")


# ------------------------------------------------------------ cohort rollups

def state_transition_rates(cohort: DataFrame) -> DataFrame:
    """Cohort counts per state (text as stored) with rates capped at 100."""
    sums = rollup_sums(cohort, ["state"], COHORT_COUNTS)
    return sums.select("state", *COHORT_COUNTS,
                       *[clipped_ratio(num, den).alias(rate) for rate, num, den in STATE_RATES])


def top_states_girls_transition(states: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest girls' 8-to-9 rate."""
    return top_k(states.select("state", "tr_8_9_girls"), "tr_8_9_girls", ["state"], k, descending=True)


def bottom_states_girls_transition(states: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the lowest girls' 8-to-9 rate: the action list."""
    return top_k(states.select("state", "tr_8_9_girls"), "tr_8_9_girls", ["state"], k, descending=False)


def _plain_rates(sums: DataFrame, keys: list[str], rates=STATE_RATES) -> DataFrame:
    return sums.select(*keys, *[plain_ratio(num, den).alias(rate) for rate, num, den in rates])


def social_transition_rates(cohort: DataFrame) -> DataFrame:
    """Grade 8-to-9 rates by social category and gender, not capped."""
    sums = rollup_sums(cohort, ["social_category"], COUNTS_8_9)
    return sums.select("social_category", *COUNTS_8_9,
                       plain_ratio("enr_c9_boys_24", "enr_c8_boys_23").alias("tr_8_9_boys"),
                       plain_ratio("enr_c9_girls_24", "enr_c8_girls_23").alias("tr_8_9_girls"))


def social_transition_long(social_rates: DataFrame) -> DataFrame:
    """One row per category and gender, NULL rates kept: the bar chart's data."""
    return melt(social_rates, ["social_category"], {"tr_8_9_boys": "Boys", "tr_8_9_girls": "Girls"},
                name_col="gender", value_col="transition_rate")


def national_transition_rates(cohort: DataFrame) -> DataFrame:
    """National rates by gender as ratios of sums, not capped."""
    return _plain_rates(rollup_sums(cohort, [], COHORT_COUNTS), [])


def rural_urban_transition_rates(cohort: DataFrame) -> DataFrame:
    """Rates by location and gender, not capped."""
    return _plain_rates(rollup_sums(cohort, ["rural_urban_label"], COHORT_COUNTS), ["rural_urban_label"])


def social_transition_gap(social_rates: DataFrame, national: DataFrame | None = None,
                          baseline: Mapping[str, float] | None = None) -> DataFrame:
    """Each category's deficit in percentage points against a baseline rate pair.

    The baseline is the national rate by default (``national`` is a one-row
    frame with ``tr_8_9_boys`` and ``tr_8_9_girls``), or a caller-given
    ``{"tr_8_9_boys": .., "tr_8_9_girls": ..}``.
    """
    if baseline is None:
        # The national rates are one global aggregate: two numbers, read as scalars.
        row = national.select("tr_8_9_boys", "tr_8_9_girls").first()
        baseline = {"tr_8_9_boys": row["tr_8_9_boys"], "tr_8_9_girls": row["tr_8_9_girls"]}
    base_b = F.lit(baseline["tr_8_9_boys"]).cast("double")
    base_g = F.lit(baseline["tr_8_9_girls"]).cast("double")
    src = social_rates
    return src.select("social_category", "tr_8_9_boys", "tr_8_9_girls",
                      (base_b - F.col("tr_8_9_boys")).alias("deficit_boys_pp"),
                      (base_g - F.col("tr_8_9_girls")).alias("deficit_girls_pp"))


# --------------------------------------------------------- retention drivers

def retention_drivers(segment: DataFrame, cohort: DataFrame, min_grade8_girls: int = 50) -> DataFrame:
    """Districts pairing girls' 8-to-9 transition with toilet coverage and female teacher share.

    Both facts are rolled up to district before they are joined (the facts
    relate many-to-many below district). Districts need more than
    ``min_grade8_girls`` grade-8 girls.
    """
    seg = rollup_sums(segment, DISTRICT, ["school_count", "schools_with_girls_toilet",
                                          "total_tch_23", "total_female_tch_23"])
    coh = rollup_sums(cohort, DISTRICT, ["enr_c8_girls_23", "enr_c9_girls_24"])
    return (seg.join(coh, list(DISTRICT))
            .where(F.col("enr_c8_girls_23") > min_grade8_girls)
            .select(*DISTRICT, "school_count", "schools_with_girls_toilet", "total_tch_23",
                    "total_female_tch_23", "enr_c8_girls_23", "enr_c9_girls_24",
                    clipped_ratio("schools_with_girls_toilet", "school_count").alias("pct_schools_girls_toilet"),
                    clipped_ratio("enr_c9_girls_24", "enr_c8_girls_23").alias("girls_transition_rate"),
                    filled_ratio("total_female_tch_23", "total_tch_23").alias("female_tch_pct")))


def district_driver_correlations(drivers: DataFrame) -> DataFrame:
    """Unweighted district-level Pearson r of the girls' rate with each driver."""
    out = pearson(drivers, {"pct_schools_girls_toilet": "pct_schools_girls_toilet",
                            "female_tch_pct": "female_tch_pct"}, "girls_transition_rate")
    return out.select("driver", "r", "n")


def toilet_retention_trend(drivers: DataFrame) -> DataFrame:
    """Least-squares line of the girls' rate on girls' toilet coverage across districts."""
    return linear_trend(drivers, "pct_schools_girls_toilet", "girls_transition_rate")


RETENTION_PREDICTORS = ("pct_schools_girls_toilet", "female_tch_pct", "ptr", "pct_electricity")


def retention_driver_model(segment: DataFrame, cohort: DataFrame) -> DataFrame:
    """The girls' 8-to-9 rate explained by toilets, female teachers, class load and electricity together.

    Least squares over the districts of ``retention_drivers`` that have teachers.
    A single correlation cannot tell toilets from what comes with them; here the
    toilets' coefficient is what remains with the other three held equal.
    """
    load = segment.groupBy(*DISTRICT).agg(measures.ptr().alias("ptr"), measures.pct_electricity().alias("pct_electricity"))
    districts = retention_drivers(segment, cohort).where("total_tch_23 <> 0").join(load, list(DISTRICT))
    return linear_model(districts, "girls_transition_rate", RETENTION_PREDICTORS).withColumnRenamed("n", "districts")


def toilet_trend_bootstrap_band(drivers: DataFrame, replicates: int = 200, level: float = 0.95,
                                grid_points: int = 21) -> DataFrame:
    """Bootstrap confidence band around the toilet-coverage trend line."""
    return bootstrap_trend_band(drivers, "pct_schools_girls_toilet", "girls_transition_rate",
                                list(DISTRICT), replicates=replicates, level=level,
                                grid_points=grid_points)


# ------------------------------------------------------ segment-fact rollups

def national_summary(segment: DataFrame) -> DataFrame:
    """One row: schools, enrolment in both years, teachers and the national pupil-teacher ratio."""
    sums = segment.agg(F.sum("school_count").alias("total_schools"),
                       F.sum("total_enr_23").alias("total_enr_23"),
                       F.sum("total_enr_24").alias("total_enr_24"),
                       F.sum("total_tch_23").alias("total_tch_23"))
    return sums.withColumn("ptr", plain_ratio("total_enr_23", "total_tch_23", scale=1.0))


def district_infra_rollup(segment: DataFrame) -> DataFrame:
    """Schools, enrolment and the unweighted mean of segment scores per district.

    This is the district ranking's definition; ``measures.weighted_infra``
    is the school-weighted counterpart.
    """
    return segment.groupBy(*DISTRICT).agg(
        F.sum("school_count").alias("school_count"),
        F.sum("total_enr_23").alias("total_enr_23"),
        (ordered_sum(F.col("avg_infra_score_23")) / F.nullif(F.count("avg_infra_score_23"), F.lit(0))).alias("avg_infra_score_23"))


def bottom_infra_districts(rollup: DataFrame, k: int = 5) -> DataFrame:
    return top_k(rollup, "avg_infra_score_23", list(DISTRICT), k, descending=False)


def infra_action_zones(rollup: DataFrame, fraction: float = 0.1, below: float | None = None) -> DataFrame:
    """The bottom ``fraction`` of districts by mean infrastructure score.

    ``below`` optionally also requires the score to be under a threshold
    (for example 1.5 of 7).
    """
    return bottom_fraction(rollup.select(*DISTRICT, "avg_infra_score_23"), "avg_infra_score_23",
                           list(DISTRICT), fraction, below=below)


def district_girls_transition(cohort: DataFrame) -> DataFrame:
    """Girls' 8-to-9 rate per district, capped at 100."""
    sums = rollup_sums(cohort, DISTRICT, ["enr_c8_girls_23", "enr_c9_girls_24"])
    return sums.select(*DISTRICT, clipped_ratio("enr_c9_girls_24", "enr_c8_girls_23")
                       .alias("girls_transition_rate"))


def transition_action_zones(cohort: DataFrame, fraction: float = 0.1) -> DataFrame:
    """The bottom ``fraction`` of districts by girls' 8-to-9 rate."""
    return bottom_fraction(district_girls_transition(cohort), "girls_transition_rate",
                           list(DISTRICT), fraction)


def rural_gender_gap(cohort: DataFrame, zones: DataFrame) -> DataFrame:
    """Girls' minus boys' 8-to-9 rate in the rural parts of the flagged districts."""
    rural = (cohort.where(F.col("rural_urban_label") == "Rural")
             .join(zones.select(*DISTRICT), list(DISTRICT), "left_semi"))
    sums = rollup_sums(rural, DISTRICT, COUNTS_8_9)
    return sums.select(*DISTRICT,
                       clipped_ratio("enr_c9_boys_24", "enr_c8_boys_23").alias("boys_rate"),
                       clipped_ratio("enr_c9_girls_24", "enr_c8_girls_23").alias("girls_rate")
                       ).withColumn("gap_pp", F.col("girls_rate") - F.col("boys_rate"))


def rural_urban_infra_gap(segment: DataFrame) -> DataFrame:
    """Rural against urban access to library, playground and computer lab, in percent."""
    rural = F.col("rural_urban_label") == "Rural"
    urban = F.col("rural_urban_label") == "Urban"
    facilities = {"library": "schools_with_library", "playground": "schools_with_playground",
                  "comp_lab": "schools_with_comp_lab"}
    aggs = [F.sum(F.when(rural, F.col("school_count"))).alias("rural_schools"),
            F.sum(F.when(urban, F.col("school_count"))).alias("urban_schools")]
    for name, col in facilities.items():
        aggs += [F.sum(F.when(rural, F.col(col))).alias(f"rural_{name}"),
                 F.sum(F.when(urban, F.col(col))).alias(f"urban_{name}")]
    wide = segment.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("facility"),
                     guarded_ratio(f"rural_{name}", "rural_schools").alias("rural_pct"),
                     guarded_ratio(f"urban_{name}", "urban_schools").alias("urban_pct"))
            for name in facilities]
    return (wide.select(F.explode(F.array(*rows)).alias("f"))
            .select("f.facility", "f.rural_pct", "f.urban_pct")
            .withColumn("gap_pp", F.col("urban_pct") - F.col("rural_pct")))


def infra_outcome_correlations(segment: DataFrame, cohort: DataFrame) -> DataFrame:
    """District-level r of the weighted infrastructure score with two outcomes.

    Outcomes: enrolment per school, and the 8-to-9 rate of boys and girls
    together (capped at 100).
    """
    seg = (segment.groupBy(*DISTRICT)
           .agg(measures.weighted_infra().alias("weighted_infra"),
                F.sum("school_count").alias("schools"), F.sum("total_enr_23").alias("enr"))
           .where(F.col("schools") > 0))
    coh = rollup_sums(cohort, DISTRICT, COUNTS_8_9).select(
        *DISTRICT, clipped_ratio(F.col("enr_c9_boys_24") + F.col("enr_c9_girls_24"),
                                 F.col("enr_c8_boys_23") + F.col("enr_c8_girls_23")).alias("transition"))
    both = seg.join(coh, list(DISTRICT)).withColumn(
        "enrolment_per_school", F.col("enr") / F.col("schools"))
    out = pearson(both.withColumnRenamed("weighted_infra", "x"),
                  {"enrolment_per_school": "enrolment_per_school", "transition_8_9": "transition"},
                  "x", label="outcome")
    return out.select("outcome", "n", "r")


def pupil_classroom_ratio(segment: DataFrame) -> DataFrame:
    """Pupils per classroom by district, a ratio of sums over base-year segments.

    NULL where the district reports no classrooms.
    """
    sums = segment.groupBy(*DISTRICT).agg(
        F.sum("school_count").alias("school_count"),
        F.sum("total_enr_23").alias("total_enr_23"),
        F.sum("total_classrooms").alias("total_classrooms"))
    return sums.withColumn("pupils_per_classroom", guarded_ratio("total_enr_23", "total_classrooms", scale=1.0))


def weighted_infra_action_zones(segment: DataFrame, fraction: float = 0.1) -> DataFrame:
    """The bottom ``fraction`` of districts by the school-weighted infrastructure score.

    Districts without base-year schools have no score and are left out.
    """
    weighted = (segment.groupBy(*DISTRICT)
                .agg(F.sum("school_count").alias("_schools"), measures.weighted_infra().alias("weighted_infra"))
                .where(F.col("_schools") > 0)
                .select(*DISTRICT, "weighted_infra"))
    return bottom_fraction(weighted, "weighted_infra", list(DISTRICT), fraction)


# --------------------------------------------------------- state lookup join

def state_anemia_join(states: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach each state's anemia rate, matching names case-insensitively (no trimming).

    The lookup is joined on ``upper(state)``; Spark broadcasts it when its
    size estimate is under the broadcast threshold and sort-merges otherwise.
    """
    lk = lookup.select(F.col("state").alias("anemia_state"), "child_anemia_rate_pct")
    return (states.join(lk, F.upper(states["state"]) == F.upper(lk["anemia_state"]))
            .select("state", "anemia_state", "child_anemia_rate_pct", "tr_8_9_girls"))


def anemia_correlation(joined: DataFrame) -> DataFrame:
    """Pearson r across states of the anemia rate and the girls' 8-to-9 rate."""
    return pearson(joined, {"anemia": "child_anemia_rate_pct"}, "tr_8_9_girls").select("n", "r")


def anemia_retention_trend(joined: DataFrame) -> DataFrame:
    return linear_trend(joined, "child_anemia_rate_pct", "tr_8_9_girls")


def anemia_lookup_coverage(states: DataFrame, lookup: DataFrame) -> DataFrame:
    """State names the anemia join drops, from either side, as stored.

    One full outer join of the distinct names of both sides on the
    upper-cased name; a row without a partner is a dropped name.
    """
    census = states.select(F.col("state").alias("census_state"), F.upper("state").alias("_key")).distinct()
    lk = lookup.select(F.col("state").alias("lookup_state"), F.upper("state").alias("_key")).distinct()
    unmatched = (F.when(F.col("lookup_state").isNull(),
                        F.struct(F.col("census_state").alias("state"), F.lit("census_only").alias("side")))
                 .when(F.col("census_state").isNull(),
                       F.struct(F.col("lookup_state").alias("state"), F.lit("lookup_only").alias("side"))))
    return (census.join(lk, "_key", "full")
            .select(unmatched.alias("u"))
            .where(F.col("u").isNotNull())
            .select("u.state", "u.side"))


# ----------------------------------------------------------- headline table

def policy_headline_figures(segment: DataFrame, cohort: DataFrame) -> DataFrame:
    """The headline numbers of a census report as (metric, value) rows."""
    states_seg = segment.agg(
        F.sum("school_count").cast("double").alias("schools_base"),
        F.sum("total_enr_23").cast("double").alias("enrolment_base"),
        F.sum("total_enr_24").cast("double").alias("enrolment_next"),
        measures.enrolment_growth().alias("enrolment_growth_pct"),
        measures.ptr().alias("ptr"))
    nat = national_transition_rates(cohort).select(
        F.col("tr_8_9_boys").alias("transition_8_9_boys"),
        F.col("tr_8_9_girls").alias("transition_8_9_girls"))
    st = (social_transition_rates(cohort).where(F.col("social_category") == "ST")
          .agg(F.max("tr_8_9_girls").alias("transition_8_9_girls_st")))
    corr = (district_driver_correlations(retention_drivers(segment, cohort))
            .where(F.col("driver") == "pct_schools_girls_toilet")
            .agg(F.max("r").alias("r_girls_toilet")))
    zones = (infra_action_zones(district_infra_rollup(segment))
             .agg(F.max("avg_infra_score_23").alias("bottom_decile_infra_max")))
    parts = [(states_seg, ["schools_base", "enrolment_base", "enrolment_next",
                           "enrolment_growth_pct", "ptr"]),
             (nat, ["transition_8_9_boys", "transition_8_9_girls"]),
             (st, ["transition_8_9_girls_st"]), (corr, ["r_girls_toilet"]),
             (zones, ["bottom_decile_infra_max"])]
    out = None
    for frame, names in parts:
        long = melt(frame, [], {n: n for n in names}, name_col="metric", value_col="value")
        long = long.select("metric", F.col("value").cast("double").alias("value"))
        out = long if out is None else out.unionByName(long)
    return out
