"""The census jobs: one function of ``(spark, root)`` per job.

``root`` is the folder holding the census tables (``profile1``, ``facility``,
``teacher``, ``enroll1`` and ``state_anemia``, each as ``<name>.parquet``).
Every job opens only the tables it needs, with declared schemas. Most return a
lazy DataFrame. Jobs that read a frame in several branches checkpoint it first,
and jobs that write exports put them in a new folder under the session's shared
checkpoint folder and return what was written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import analyses, checks, cohort, exports, measures, planning, schools, segment
from rollcall.plans import census as census_plans
from rollcall.session import materialize, scratch_dir
from rollcall.sources.state_names import clean_state_names
from rollcall.sources.tables import StoredCensus
from rollcall.sources.year_load import load_years
from rollcall.streaming import enrolment as enrolment_stream


def _census(spark: SparkSession, root: str) -> StoredCensus:
    return StoredCensus(spark, root)


LOG = logging.getLogger("rollcall")


def _facts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both facts, built from one checkpointed per-school enrolment aggregate.

    The enrolment table is then de-duplicated once for jobs that read both
    facts.
    """
    census = _census(spark, root)
    enrolment = census_plans.stored_enrolment(census)
    return (segment.district_policy_indicators(census, enrolment),
            cohort.cohort_transitions(census, enrolment=enrolment))


def _segment(spark: SparkSession, root: str) -> DataFrame:
    return segment.district_policy_indicators(_census(spark, root))


def _cohort(spark: SparkSession, root: str) -> DataFrame:
    return cohort.cohort_transitions(_census(spark, root))


def _export(spark: SparkSession, facts: DataFrame, export: str) -> DataFrame:
    """Write one fact as its headed CSV export in a new folder and return the rows read back."""
    out = scratch_dir(spark, export)
    rows = exports.write_csv_export(facts, exports.export_path(out, export))
    LOG.info("wrote %d rows to %s", rows, exports.export_path(out, export))
    return exports.read_export(spark, out, export)


# ------------------------------------------------------------------- facts

def school_indicators(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_indicators(_census(spark, root))


def district_policy_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Build the segment fact, write it as its CSV export and return the written rows."""
    return _export(spark, _segment(spark, root), exports.SEGMENT_EXPORT)


def cohort_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Build the cohort fact, write it as its CSV export and return the written rows."""
    return _export(spark, _cohort(spark, root), exports.COHORT_EXPORT)


def segment_fact_null_safe(spark: SparkSession, root: str) -> DataFrame:
    return segment.segment_fact_null_safe(_census(spark, root))


def segment_growth_same_population(spark: SparkSession, root: str) -> DataFrame:
    return segment.segment_growth_same_population(_census(spark, root))


def cohort_transitions_zero_missing(spark: SparkSession, root: str) -> DataFrame:
    return cohort.cohort_transitions_zero_missing(_census(spark, root))


def segment_ptr(spark: SparkSession, root: str) -> DataFrame:
    return segment.segment_ptr(_segment(spark, root))


# ----------------------------------------------------------------- exports

def state_anemia_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the state lookup export and return it as read back."""
    census = _census(spark, root)
    out = scratch_dir(spark, "state_anemia_export")
    exports.write_csv_export(exports.state_lookup(census), exports.export_path(out, exports.LOOKUP_EXPORT),
                             single_file=True)
    return exports.read_export(spark, out, exports.LOOKUP_EXPORT)


def census_export_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the three exports and return each export's row count."""
    run = exports.run_exports(_census(spark, root), scratch_dir(spark, "census_export_run"))
    return run.as_frame(spark)


def export_csv_readback(spark: SparkSession, root: str) -> DataFrame:
    """Write the segment fact as a CSV export and read it back with its declared schema."""
    out = scratch_dir(spark, "export_csv_readback")
    exports.write_csv_export(segment.district_policy_indicators(_census(spark, root)),
                             exports.export_path(out, exports.SEGMENT_EXPORT))
    return exports.read_export(spark, out, exports.SEGMENT_EXPORT)


def school_enrolment_stream(spark: SparkSession, root: str) -> DataFrame:
    return enrolment_stream.school_enrolment_stream(spark, root)


# --------------------------------------------------------------- analyses

def state_transition_rates(spark: SparkSession, root: str) -> DataFrame:
    return analyses.state_transition_rates(_cohort(spark, root))


def top_states_girls_transition(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_states_girls_transition(state_transition_rates(spark, root))


def bottom_states_girls_transition(spark: SparkSession, root: str) -> DataFrame:
    return analyses.bottom_states_girls_transition(state_transition_rates(spark, root))


def social_transition_rates(spark: SparkSession, root: str) -> DataFrame:
    return analyses.social_transition_rates(_cohort(spark, root))


def social_transition_long(spark: SparkSession, root: str) -> DataFrame:
    return analyses.social_transition_long(social_transition_rates(spark, root))


def national_transition_rates(spark: SparkSession, root: str) -> DataFrame:
    return analyses.national_transition_rates(_cohort(spark, root))


def rural_urban_transition_rates(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rural_urban_transition_rates(_cohort(spark, root))


def social_transition_gap(spark: SparkSession, root: str) -> DataFrame:
    facts = materialize(_cohort(spark, root))
    return analyses.social_transition_gap(analyses.social_transition_rates(facts),
                                          analyses.national_transition_rates(facts))


def retention_drivers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.retention_drivers(*_facts(spark, root))


def district_driver_correlations(spark: SparkSession, root: str) -> DataFrame:
    return analyses.district_driver_correlations(retention_drivers(spark, root))


def toilet_retention_trend(spark: SparkSession, root: str) -> DataFrame:
    return analyses.toilet_retention_trend(retention_drivers(spark, root))


def toilet_trend_bootstrap_band(spark: SparkSession, root: str) -> DataFrame:
    return analyses.toilet_trend_bootstrap_band(retention_drivers(spark, root))


def national_summary(spark: SparkSession, root: str) -> DataFrame:
    return analyses.national_summary(_segment(spark, root))


def district_infra_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analyses.district_infra_rollup(_segment(spark, root))


def bottom_infra_districts(spark: SparkSession, root: str) -> DataFrame:
    return analyses.bottom_infra_districts(district_infra_rollup(spark, root))


def infra_action_zones(spark: SparkSession, root: str) -> DataFrame:
    return analyses.infra_action_zones(district_infra_rollup(spark, root))


def transition_action_zones(spark: SparkSession, root: str) -> DataFrame:
    return analyses.transition_action_zones(_cohort(spark, root))


def rural_gender_gap(spark: SparkSession, root: str) -> DataFrame:
    facts = materialize(_cohort(spark, root))
    return analyses.rural_gender_gap(facts, analyses.transition_action_zones(facts))


def rural_urban_infra_gap(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rural_urban_infra_gap(_segment(spark, root))


def infra_outcome_correlations(spark: SparkSession, root: str) -> DataFrame:
    return analyses.infra_outcome_correlations(*_facts(spark, root))


def state_anemia_join(spark: SparkSession, root: str) -> DataFrame:
    census = _census(spark, root)
    states = analyses.state_transition_rates(cohort.cohort_transitions(census))
    return analyses.state_anemia_join(states, census.lookup())


def anemia_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analyses.anemia_correlation(state_anemia_join(spark, root))


def anemia_retention_trend(spark: SparkSession, root: str) -> DataFrame:
    return analyses.anemia_retention_trend(state_anemia_join(spark, root))


def anemia_lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    census = _census(spark, root)
    states = analyses.state_transition_rates(cohort.cohort_transitions(census))
    return analyses.anemia_lookup_coverage(states, census.lookup())


def policy_headline_figures(spark: SparkSession, root: str) -> DataFrame:
    seg, coh = _facts(spark, root)
    return analyses.policy_headline_figures(materialize(seg), materialize(coh))


def pupil_classroom_ratio(spark: SparkSession, root: str) -> DataFrame:
    return analyses.pupil_classroom_ratio(_segment(spark, root))


def weighted_infra_action_zones(spark: SparkSession, root: str) -> DataFrame:
    return analyses.weighted_infra_action_zones(_segment(spark, root))


# ---------------------------------------------------------------- measures

def measure_ptr(spark: SparkSession, root: str) -> DataFrame:
    return measures.evaluate(_segment(spark, root), "ptr", measures.ptr(), ["state"])


def measure_girls_transition_8_9(spark: SparkSession, root: str) -> DataFrame:
    return measures.evaluate(_cohort(spark, root), "girls_transition_8_9",
                             measures.girls_transition_8_9(), ["state", "district"])


def measure_girls_transition_10_11(spark: SparkSession, root: str) -> DataFrame:
    return measures.evaluate(_cohort(spark, root), "girls_transition_10_11",
                             measures.girls_transition_10_11(), ["state"])


def measure_pct_electricity(spark: SparkSession, root: str) -> DataFrame:
    return measures.evaluate(_segment(spark, root), "pct_electricity",
                             measures.pct_electricity(), ["state", "rural_urban_label"])


def measure_pct_girls_toilet(spark: SparkSession, root: str) -> DataFrame:
    return measures.evaluate(_segment(spark, root), "pct_girls_toilet",
                             measures.pct_girls_toilet(), ["state", "district"])


def measure_enrolment_growth(spark: SparkSession, root: str) -> DataFrame:
    return measures.evaluate(_segment(spark, root), "enrolment_growth",
                             measures.enrolment_growth(), ["state", "school_category"])


def measure_weighted_infra(spark: SparkSession, root: str) -> DataFrame:
    return measures.evaluate(_segment(spark, root), "weighted_infra",
                             measures.weighted_infra(), ["state", "district"])


def measure_slices(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_slices(*_facts(spark, root))


# ----------------------------------------------------------- school grain

def enrolment_disparity(spark: SparkSession, root: str) -> DataFrame:
    return schools.enrolment_disparity(_census(spark, root))


def school_transition_rates(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_transition_rates(_census(spark, root))


def school_driver_correlations(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_driver_correlations(_census(spark, root))


def school_ptr(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_ptr(_census(spark, root))


def infra_score_variants(spark: SparkSession, root: str) -> DataFrame:
    return schools.infra_score_variants(_census(spark, root))


def socioeconomic_enrolment(spark: SparkSession, root: str) -> DataFrame:
    return schools.socioeconomic_enrolment(_census(spark, root))


def management_retention(spark: SparkSession, root: str) -> DataFrame:
    return schools.management_retention(_census(spark, root))


def school_ptr_change(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_ptr_change(_census(spark, root))


def ptr_compliance(spark: SparkSession, root: str) -> DataFrame:
    return schools.ptr_compliance(_census(spark, root))


def school_ptr_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_ptr_quantiles_approx(_census(spark, root))


def school_churn(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_churn(_census(spark, root))


def gender_parity_index(spark: SparkSession, root: str) -> DataFrame:
    return schools.gender_parity_index(_census(spark, root))


# ---------------------------------------------------------------- planning

def census_year_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the tables into one folder per year and return what was loaded, repeated and put aside."""
    return load_years(spark, root, scratch_dir(spark, "census_year_load"))


def missing_returns(spark: SparkSession, root: str) -> DataFrame:
    return planning.missing_returns(_census(spark, root))


def teacher_redeployment_plan(spark: SparkSession, root: str) -> DataFrame:
    return planning.teacher_redeployment_plan(_census(spark, root))


def girls_toilet_plan(spark: SparkSession, root: str) -> DataFrame:
    return planning.girls_toilet_plan(_census(spark, root))


def enrolment_growth_bridge(spark: SparkSession, root: str) -> DataFrame:
    return planning.enrolment_growth_bridge(_census(spark, root))


def state_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Write copies of the profile and the anemia lookup with one spelling per state and return how each name was spelt."""
    return clean_state_names(spark, root, scratch_dir(spark, "state_name_cleanup"))


def facility_progress(spark: SparkSession, root: str) -> DataFrame:
    return planning.facility_progress(_census(spark, root))


def block_secondary_access(spark: SparkSession, root: str) -> DataFrame:
    return planning.block_secondary_access(_census(spark, root))


def retention_driver_model(spark: SparkSession, root: str) -> DataFrame:
    seg, coh = _facts(spark, root)
    return analyses.retention_driver_model(materialize(seg), coh)


def district_report_card(spark: SparkSession, root: str) -> DataFrame:
    """Write the report cards as a CSV export and return the written rows."""
    seg, coh = _facts(spark, root)
    cards = planning.district_report_card(materialize(seg), materialize(coh), _census(spark, root).lookup())
    path = exports.export_path(scratch_dir(spark, "district_report_card"), "district_report_card")
    exports.write_csv_export(cards, path)
    return exports.read_csv_export(spark, path, cards.schema)


# ------------------------------------------------------------------ checks

def check_export_integrity(spark: SparkSession, root: str) -> DataFrame:
    run = exports.run_exports(_census(spark, root),
                              scratch_dir(spark, "check_export_integrity"))
    return checks.check_export_integrity(spark, run)


def check_rate_bounds(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_rate_bounds(_cohort(spark, root))


def check_zero_denominator(spark: SparkSession, root: str) -> DataFrame:
    census = _census(spark, root)
    enrolment = census_plans.stored_enrolment(census)
    return checks.check_zero_denominator(
        schools.school_indicators(census, enrolment),
        segment.segment_ptr(segment.district_policy_indicators(census, enrolment)))


def key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.key_uniqueness_check(_census(spark, root))


def check_teacher_gender_totals(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_teacher_gender_totals(_census(spark, root))


def check_code_domains(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_code_domains(_census(spark, root))
