"""School-census building blocks shared by every recipe.

Conventions of the census export that the recipes rely on:

* Every table holds all years; only the base and next periods are used.
* About 0.4% of rows arrive twice, identical in every column. Profile,
  facility and teacher rows that agree in school and year are such copies,
  so one row per school and year is kept; enrolment copies are removed as
  whole rows, because one school code may legitimately carry many distinct
  rows for the same year and item (pooled returns).
* Totals are built from the social-category rows (item group 1, items 1-4),
  the partition of pupils that every pupil belongs to exactly once.

The frames returned here are the shared, co-partitioned inputs of the facts:
per-year school rows are de-duplicated by ``pseudocode`` (a shuffle on the
join key, so the following joins need no further exchange), and enrolment is
aggregated to school grain *before* any join, which also keeps the pooled
school code -- a single key holding a large share of all enrolment rows --
from ever reaching a join as a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import decode, flag_equals, flag_positive, row_sum, score, zero_if_null
from rollcall.operators.copies import drop_exact_copies
from rollcall.session import materialize_partitioned
from rollcall.sources.schemas import BOYS_CELLS, GIRLS_CELLS
from rollcall.sources.tables import Census

# Social categories of enrolment item group 1, by item id.
SOCIAL_GROUP = 1
SOCIAL_CATEGORIES = {1: "General", 2: "SC", 3: "ST", 4: "OBC"}

# Location codes of profile1.rural_urban; any other code (and NULL) is 'Unknown'.
LOCATION_LABELS = {1: "Rural", 2: "Urban"}
UNKNOWN_LOCATION = "Unknown"

# Enrolment item ids of the economic-status items.
BELOW_POVERTY_LINE_ITEM = 13
ECONOMICALLY_WEAKER_ITEM = 32

# The seven components of the infrastructure score of the segment fact:
# five facility codes equal to 1 and two working-toilet counts.
INFRA_CODE_FLAGS = ("electricity_availability", "library_availability",
                    "playground_available", "internet", "comp_ict_lab_yn")
INFRA_TOILET_COUNTS = ("total_girls_func_toilet", "total_boys_func_toilet")

# Suffixes of the two periods in the facts' column names.
BASE = "23"
NEXT = "24"


def location_label(code: str = "rural_urban") -> Column:
    return decode(code, LOCATION_LABELS, UNKNOWN_LOCATION)


def social_category(item: str = "item_id") -> Column:
    return decode(item, SOCIAL_CATEGORIES)


def is_social_row() -> Column:
    return (F.col("item_group") == SOCIAL_GROUP) & F.col("item_id").isin(*SOCIAL_CATEGORIES)


def boys_total() -> Column:
    return row_sum(BOYS_CELLS)


def girls_total() -> Column:
    return row_sum(GIRLS_CELLS)


def in_periods(census: Census) -> Column:
    return F.col("ac_year").isin(*census.years)


# ---------------------------------------------------------------- school rows

def profile_rows(census: Census, year: str) -> DataFrame:
    """One profile row per school of ``year``, with ``rural_urban_label``."""
    return (census.profile.where(F.col("ac_year") == year)
            .dropDuplicates(["pseudocode"])
            .select("pseudocode", "state", "district", "rural_urban", "school_category",
                    "school_type", "managment", location_label().alias("rural_urban_label")))


def profile_period_rows(census: Census) -> DataFrame:
    """One profile row per school and period (base and next)."""
    return (census.profile.where(in_periods(census))
            .dropDuplicates(["pseudocode", "ac_year"])
            .withColumn("rural_urban_label", location_label()))


def infra_score(codes: tuple[str, ...] = INFRA_CODE_FLAGS,
                counts: tuple[str, ...] = INFRA_TOILET_COUNTS) -> Column:
    """Composite 0-N score: code columns equal to 1 plus positive count columns."""
    return score([flag_equals(c) for c in codes] + [flag_positive(c) for c in counts])


def facility_rows(census: Census, year: str) -> DataFrame:
    """One facility row per school of ``year``, as filed."""
    return census.facility.where(F.col("ac_year") == year).dropDuplicates(["pseudocode"]).drop("ac_year")


def teacher_counts(df: DataFrame, keys: tuple[str, ...] = ("pseudocode",)) -> DataFrame:
    """``total_tch`` and ``female_tch`` per row, NULL as 0.

    When the table arrives without a ``female`` column, female teachers are
    derived as total minus male (each NULL as 0); the result is not clamped
    and goes negative where the gender counts exceed the total.
    """
    total = zero_if_null("total_tch")
    if "female" in df.columns:
        female = zero_if_null("female")
    else:
        female = total - zero_if_null("male")
    return df.select(*keys, total.alias("total_tch"), female.alias("female_tch"))


def teacher_rows(census: Census, year: str) -> DataFrame:
    raw = census.teacher.where(F.col("ac_year") == year).dropDuplicates(["pseudocode"])
    return teacher_counts(raw)


# ---------------------------------------------------------------- enrolment

def social_rows(census: Census) -> DataFrame:
    """Social-category enrolment rows of both periods, exact copies removed."""
    return drop_exact_copies(census.enroll.where(in_periods(census) & is_social_row()))


def school_year_enrolment(census: Census) -> DataFrame:
    """Enrolment totals per school and period: ``total_enr``, ``total_boys``, ``total_girls``.

    One row per school-year with at least one social row.
    """
    return (social_rows(census)
            .groupBy("pseudocode", "ac_year")
            .agg(F.sum(boys_total() + girls_total()).alias("total_enr"),
                 F.sum(boys_total()).alias("total_boys"),
                 F.sum(girls_total()).alias("total_girls")))


# Cohort grade cells of each period: grades 8 and 10 in the base period,
# 9 and 11 in the next, boys (b) and girls (g).
COHORT_CELLS = {BASE: ((8, "b"), (8, "g"), (10, "b"), (10, "g")),
                NEXT: ((9, "b"), (9, "g"), (11, "b"), (11, "g"))}


def school_enrolment(census: Census) -> DataFrame:
    """Both periods side by side, one row per school with any social row.

    The common input of both facts. Per period ``p`` (``23`` base, ``24``
    next): ``has_p`` (any social row), ``total_enr_p``, ``total_boys_p``,
    ``total_girls_p`` and the cohort grade sums ``c<g>_<b|g>_p`` (NULL as 0),
    all NULL for a period without rows. Per social category ``i`` (item id):
    ``has_i<i>`` and the same grade sums ``c<g>_<b|g>_p_i<i>``, NULL where
    the school has no rows of that category in that period.

    One aggregation by school (combined map-side before its shuffle) gives
    the segment fact its totals and the cohort fact its per-category cells,
    and keeps the result partitioned by ``pseudocode`` for the joins that
    follow. A batch run that builds both facts materializes it once.
    """
    # Per-row period flags, totals and zero-filled cells are computed once in a
    # projection, so the conditional sums below compare booleans and ints only.
    cells = sorted({f"c{g}_{s}" for period in COHORT_CELLS.values() for g, s in period})
    rows = social_rows(census).select(
        "pseudocode", "item_id",
        (F.col("ac_year") == census.base_year).alias(f"_in_{BASE}"),
        (F.col("ac_year") == census.next_year).alias(f"_in_{NEXT}"),
        boys_total().alias("_boys"), girls_total().alias("_girls"),
        *[zero_if_null(c).alias(c) for c in cells])
    item = F.col("item_id")
    aggs = []
    for period in (BASE, NEXT):
        in_period = F.col(f"_in_{period}")
        aggs += [
            (F.count_if(in_period) > 0).alias(f"has_{period}"),
            F.sum(F.when(in_period, F.col("_boys") + F.col("_girls"))).alias(f"total_enr_{period}"),
            F.sum(F.when(in_period, F.col("_boys"))).alias(f"total_boys_{period}"),
            F.sum(F.when(in_period, F.col("_girls"))).alias(f"total_girls_{period}"),
        ]
        for grade, sex in COHORT_CELLS[period]:
            cell = F.col(f"c{grade}_{sex}")
            aggs.append(F.sum(F.when(in_period, cell)).alias(f"c{grade}_{sex}_{period}"))
            aggs += [F.sum(F.when(in_period & (item == i), cell)).alias(f"c{grade}_{sex}_{period}_i{i}")
                     for i in SOCIAL_CATEGORIES]
    aggs += [(F.count_if(item == i) > 0).alias(f"has_i{i}") for i in SOCIAL_CATEGORIES]
    return rows.groupBy("pseudocode").agg(*aggs)


def stored_enrolment(census: Census) -> DataFrame:
    """``school_enrolment`` computed once, still partitioned by school, for jobs that build several frames from it."""
    return materialize_partitioned(school_enrolment(census))


def by_period(census: Census, enrolment: DataFrame) -> DataFrame:
    """``school_year_enrolment`` from a per-school enrolment frame already computed."""
    periods = [F.when(F.col(f"has_{tag}"), F.struct(
        F.lit(year).alias("ac_year"), *[F.col(f"{total}_{tag}").alias(total)
                                        for total in ("total_enr", "total_boys", "total_girls")]))
        for tag, year in ((BASE, census.base_year), (NEXT, census.next_year))]
    return (enrolment.select("pseudocode", F.explode(F.array(*periods)).alias("period"))
            .where(F.col("period").isNotNull()).select("pseudocode", "period.*"))
