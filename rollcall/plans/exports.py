"""The batch export run: segment fact, cohort fact and state lookup as CSV exports."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollcall.plans.census import stored_enrolment
from rollcall.plans.cohort import cohort_transitions
from rollcall.plans.segment import district_policy_indicators
from rollcall.sources import schemas
from rollcall.sources.csv_export import read_csv_export, write_csv_export
from rollcall.sources.tables import Census

SEGMENT_EXPORT = "district_policy_indicators"
COHORT_EXPORT = "cohort_transitions_state_district"
LOOKUP_EXPORT = "state_anemia_rates"

EXPORT_SCHEMAS = {
    SEGMENT_EXPORT: schemas.SEGMENT_FACT,
    COHORT_EXPORT: schemas.COHORT_FACT,
    LOOKUP_EXPORT: schemas.STATE_ANEMIA,
}

RUN_SCHEMA = T.StructType([T.StructField("export_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])


@dataclass(frozen=True)
class ExportRun:
    """Where the three exports went, their row counts and the elapsed seconds."""

    output: str
    row_counts: dict[str, int]
    seconds: float

    def path(self, export: str) -> str:
        return export_path(self.output, export)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(sorted(self.row_counts.items()), RUN_SCHEMA)


def export_path(output: str, export: str) -> str:
    return f"{output.rstrip('/')}/{export}"


def state_lookup(census: Census) -> DataFrame:
    """The state anemia lookup exactly as stored: no case change, trimming or respelling."""
    return census.lookup().select("state", "child_anemia_rate_pct")


def run_exports(census: Census, output: str) -> ExportRun:
    """Build the two facts and the lookup from ``census`` and write them under ``output``.

    Each export replaces an earlier one, so a rerun over the same input gives
    the same files' rows. Row counts are observed during the writes. The
    per-school-and-category enrolment that both facts read is computed once
    and checkpointed, so the enrolment table is scanned and de-duplicated
    once for the whole run.
    """
    start = time.monotonic()
    enrolment = stored_enrolment(census)
    counts = {
        SEGMENT_EXPORT: write_csv_export(district_policy_indicators(census, enrolment),
                                         export_path(output, SEGMENT_EXPORT)),
        COHORT_EXPORT: write_csv_export(cohort_transitions(census, enrolment=enrolment),
                                        export_path(output, COHORT_EXPORT)),
    }
    if census.state_anemia is not None:
        counts[LOOKUP_EXPORT] = write_csv_export(state_lookup(census), export_path(output, LOOKUP_EXPORT),
                                                 single_file=True)
    return ExportRun(output, counts, time.monotonic() - start)


def read_export(spark: SparkSession, output: str, export: str) -> DataFrame:
    """Read one written export back with its declared schema."""
    return read_csv_export(spark, export_path(output, export), EXPORT_SCHEMAS[export])
