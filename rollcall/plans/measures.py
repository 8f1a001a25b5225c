"""Dashboard measures as Spark aggregates.

Every measure is a ratio of sums, so it is correct under any filter and at
any level: callers pass the fact, the grouping columns and an optional
filter. A zero (or missing) denominator gives 0, the usual dashboard
convention; rates are not capped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ratios import measure_ratio
from rollcall.operators.rollups import evaluate_at_levels, evaluate_measures, ordered_sum


def ptr() -> Column:
    """Pupils per teacher."""
    return measure_ratio(F.sum("total_enr_23"), F.sum("total_tch_23"))


def girls_transition_8_9() -> Column:
    return measure_ratio(F.sum("enr_c9_girls_24"), F.sum("enr_c8_girls_23"), scale=100.0)


def girls_transition_10_11() -> Column:
    return measure_ratio(F.sum("enr_c11_girls_24"), F.sum("enr_c10_girls_23"), scale=100.0)


def pct_electricity() -> Column:
    return measure_ratio(F.sum("schools_with_electricity"), F.sum("school_count"), scale=100.0)


def pct_girls_toilet() -> Column:
    return measure_ratio(F.sum("schools_with_girls_toilet"), F.sum("school_count"), scale=100.0)


def enrolment_growth() -> Column:
    return measure_ratio(F.sum("total_enr_24") - F.sum("total_enr_23"), F.sum("total_enr_23"),
                         scale=100.0)


def weighted_infra() -> Column:
    """Mean infrastructure score weighted by school count (segments without a score add nothing)."""
    num = F.coalesce(ordered_sum(F.col("avg_infra_score_23") * F.col("school_count")), F.lit(0.0))
    return measure_ratio(num, F.sum("school_count"))


def evaluate(fact: DataFrame, name: str, measure: Column, by: Sequence[str] = (),
             where: Column | str | None = None) -> DataFrame:
    """Evaluate one measure over ``fact`` filtered by ``where`` and grouped by ``by``."""
    src = fact if where is None else fact.where(where)
    return evaluate_measures(src, list(by), {name: measure})


def measure_slices(segment: DataFrame, cohort: DataFrame) -> DataFrame:
    """Measures at national, state and district level across both facts.

    Each fact is evaluated with grouping sets in one aggregation; the two
    results are then merged on (level, state, district) by a union and a
    second small aggregation, which pairs the NULL keys of the national and
    state levels without a null-safe join. A measure is NULL where its fact
    has no row in the slice.
    """
    levels = {"national": [], "state": ["state"], "district": ["state", "district"]}
    seg = evaluate_at_levels(segment, levels, {"ptr": ptr(), "pct_electricity": pct_electricity()})
    coh = evaluate_at_levels(cohort, levels, {"girls_transition_8_9": girls_transition_8_9()})
    keys = ["level", "state", "district"]
    both = (seg.select(*keys, "ptr", "pct_electricity", F.lit(None).cast("double").alias("girls_transition_8_9"),
                       F.lit(True).alias("_seg"), F.lit(False).alias("_coh"))
            .unionByName(coh.select(*keys, F.lit(None).cast("double").alias("ptr"),
                                    F.lit(None).cast("double").alias("pct_electricity"),
                                    "girls_transition_8_9", F.lit(False).alias("_seg"),
                                    F.lit(True).alias("_coh"))))
    return both.groupBy(*keys).agg(
        F.max(F.when(F.col("_seg"), F.col("ptr"))).alias("ptr"),
        F.max(F.when(F.col("_seg"), F.col("pct_electricity"))).alias("pct_electricity"),
        F.max(F.when(F.col("_coh"), F.col("girls_transition_8_9"))).alias("girls_transition_8_9"),
    )
