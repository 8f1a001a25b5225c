"""Small hand-made census tables with the awkward cases the jobs must handle.

All names and figures are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollcall.sources import schemas
from rollcall.sources.schemas import ENROLMENT_CELLS
from rollcall.sources.tables import Census

B, N, OLD = "2023-24", "2024-25", "2022-23"
POOLED = 9999999999


def enrol(code, year, group, item, **cells):
    row = {c: None for c in ENROLMENT_CELLS}
    row.update(cells)
    return (code, year, group, item, *[row[c] for c in ENROLMENT_CELLS])


PROFILE = [
    # code, year, state, district, block, rural_urban, category, type, management
    (101, B, "ALPHA", "North, Hills", "b1", 1, 2, 3, 1),
    (101, B, "ALPHA", "North, Hills", "b1", 1, 2, 3, 1),      # exact copy
    (101, N, "ALPHA", "North, Hills", "b1", 1, 2, 3, 1),
    (102, B, "ALPHA", "North, Hills", None, 9, 2, 3, 1),      # location unknown
    (102, N, "ALPHA", "North, Hills", None, 9, 2, 3, 1),
    (103, B, "ALPHA", 'Say "Qu"ote', "b3", 2, None, 1, 5),     # NULL category: key NULL
    (103, N, "ALPHA", 'Say "Qu"ote', "b3", 2, None, 1, 5),
    (104, B, "Beta ", "Ñorte", "b4", 1, 1, 2, 4),             # closed next year
    (105, N, "Beta ", "Ñorte", "b5", 1, 1, 2, 4),             # opened next year
    (106, B, "BETA", "Ñorte", "b6", None, 1, 2, 99),          # no facility row
    (106, N, "BETA", "Ñorte", "b6", None, 1, 2, 99),
    (107, OLD, "ALPHA", "North, Hills", "b7", 1, 2, 3, 1),    # closed year only
    (POOLED, B, "ALPHA", "Pooled", None, 1, 3, 3, 8),
    (POOLED, N, "ALPHA", "Pooled", None, 1, 3, 3, 8),
]

FACILITY = [
    # code, year, rooms, good, elec, lib, play, net, lab, girls_t, boys_t, tv, water
    (101, B, 10, 8, 1, 1, 1, 2, 1, 2, 2, 1, 1),
    (101, B, 10, 8, 1, 1, 1, 2, 1, 2, 2, 1, 1),
    (102, B, None, None, 3, None, 2, 1, None, 0, None, None, 2),
    (103, B, 4, 4, 1, 2, 2, 2, 2, 1, 0, 0, None),
    (104, B, 6, 1, 2, 2, 2, 2, 2, None, 3, 2, 1),
    (101, N, 11, 9, 1, 1, 1, 1, 1, 2, 2, 1, 1),
]

TEACHER = [
    (101, B, 5, 3, 2),
    (101, B, 5, 3, 2),
    (102, B, 0, 0, 0),
    (103, B, None, None, 2),
    (104, B, 4, 1, 4),      # female + male above total
    (106, B, 2, 1, 1),
    (101, N, 6, 4, 2),
]

ENROLL = [
    enrol(101, B, 1, 1, c1_b=10, c1_g=12, c8_b=5, c8_g=6, c10_b=3, c10_g=4),
    enrol(101, B, 1, 1, c1_b=10, c1_g=12, c8_b=5, c8_g=6, c10_b=3, c10_g=4),   # copy
    enrol(101, B, 1, 3, c8_b=2, c8_g=2),
    enrol(101, B, 2, 5, c1_b=99),                                               # minority group
    enrol(101, B, 3, 13, c1_b=4, c1_g=1),                                       # below poverty line
    enrol(101, N, 1, 1, c1_b=11, c9_b=5, c9_g=7, c11_b=2, c11_g=None),
    enrol(101, N, 1, 9, c1_b=50),                                               # not recorded
    enrol(102, B, 1, 2, c8_b=0, c8_g=0, cpp_b=3),
    enrol(102, N, 1, 2, c9_b=1, c9_g=0),
    enrol(103, B, 1, 4, c8_b=4, c8_g=5, c10_b=2, c10_g=2),
    enrol(103, N, 1, 4, c1_b=1),                                                # no grade 9 or 11
    enrol(104, B, 1, 1, c8_b=7, c8_g=7),
    enrol(105, N, 1, 1, c9_b=6, c9_g=6),
    enrol(106, B, 1, 3, c8_g=3),
    enrol(106, N, 1, 3, c9_g=4),
    enrol(107, OLD, 1, 1, c8_b=100),
    enrol(POOLED, B, 1, 1, c8_b=1, c8_g=1),
    enrol(POOLED, B, 1, 1, c8_b=2, c8_g=1),
    enrol(POOLED, B, 1, 1, c8_b=2, c8_g=1),                                     # copy of the row above
    enrol(POOLED, N, 1, 1, c9_b=4, c9_g=2),
    enrol(POOLED, N, None, 1, c9_b=4, c9_g=2),                                  # NULL group
]

STATE_ANEMIA = [("ALPHA", 55.5), ("Beta", 60.0), ("GAMMA", 70.1)]


def census(spark: SparkSession) -> Census:
    return Census(
        profile=spark.createDataFrame(PROFILE, schemas.PROFILE),
        facility=spark.createDataFrame(FACILITY, schemas.FACILITY),
        teacher=spark.createDataFrame(TEACHER, schemas.TEACHER),
        enroll=spark.createDataFrame(ENROLL, schemas.ENROLMENT),
        state_anemia=spark.createDataFrame(STATE_ANEMIA, schemas.STATE_ANEMIA),
    )


def write_tables(spark: SparkSession, root: str) -> None:
    c = census(spark)
    for name, df in [("profile1", c.profile), ("facility", c.facility), ("teacher", c.teacher),
                     ("enroll1", c.enroll), ("state_anemia", c.state_anemia)]:
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
