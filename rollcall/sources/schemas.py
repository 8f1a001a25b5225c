"""Declared schemas of the census tables and of the CSV exports.

Scans never infer types: a table is read with the schema declared here,
restricted to the columns its files actually carry, so that a renamed or
missing column is reported instead of silently read as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Enrolment grade columns: pre-primary, then grades 1 to 12.
GRADES = ("cpp",) + tuple(f"c{g}" for g in range(1, 13))
BOYS_CELLS = tuple(f"{g}_b" for g in GRADES)
GIRLS_CELLS = tuple(f"{g}_g" for g in GRADES)
ENROLMENT_CELLS = tuple(c for g in GRADES for c in (f"{g}_b", f"{g}_g"))

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROFILE = _schema(
    ("pseudocode", _LONG),
    ("ac_year", _STR),
    ("state", _STR),
    ("district", _STR),
    ("block", _STR),
    ("rural_urban", _INT),
    ("school_category", _INT),
    ("school_type", _INT),
    ("managment", _INT),
)

FACILITY = _schema(
    ("pseudocode", _LONG),
    ("ac_year", _STR),
    ("total_class_rooms", _LONG),
    ("classrooms_in_good_condition", _LONG),
    ("electricity_availability", _INT),
    ("library_availability", _INT),
    ("playground_available", _INT),
    ("internet", _INT),
    ("comp_ict_lab_yn", _INT),
    ("total_girls_func_toilet", _LONG),
    ("total_boys_func_toilet", _LONG),
    ("smart_class_tv_tot", _LONG),
    ("drinking_water_available", _INT),
)

TEACHER = _schema(
    ("pseudocode", _LONG),
    ("ac_year", _STR),
    ("total_tch", _LONG),
    ("female", _LONG),
    ("male", _LONG),
)

ENROLMENT = _schema(
    ("pseudocode", _LONG),
    ("ac_year", _STR),
    ("item_group", _INT),
    ("item_id", _INT),
    *((cell, _LONG) for cell in ENROLMENT_CELLS),
)

STATE_ANEMIA = _schema(
    ("state", _STR),
    ("child_anemia_rate_pct", _DBL),
)

TABLE_SCHEMAS = {
    "profile1": PROFILE,
    "facility": FACILITY,
    "teacher": TEACHER,
    "enroll1": ENROLMENT,
    "state_anemia": STATE_ANEMIA,
}

# Columns a table must carry for the census jobs to run. `female` may be
# absent from the teacher table (female teachers are then derived from the
# total and male counts); `block` and `drinking_water_available` are only
# carried along.
REQUIRED_COLUMNS = {
    "profile1": ("pseudocode", "ac_year", "state", "district", "rural_urban",
                 "school_category", "school_type", "managment"),
    "facility": ("pseudocode", "ac_year", "total_class_rooms",
                 "classrooms_in_good_condition", "electricity_availability",
                 "library_availability", "playground_available", "internet",
                 "comp_ict_lab_yn", "total_girls_func_toilet",
                 "total_boys_func_toilet", "smart_class_tv_tot"),
    "teacher": ("pseudocode", "ac_year", "total_tch"),
    "enroll1": ("pseudocode", "ac_year", "item_group", "item_id", *ENROLMENT_CELLS),
    "state_anemia": ("state", "child_anemia_rate_pct"),
}

SEGMENT_KEYS = ("state", "district", "rural_urban_label", "school_category",
                "school_type", "managment")

# The segment fact: six segment keys, base-year measures, next-year
# enrolment and growth, in export order.
SEGMENT_FACT = T.StructType(
    [
        T.StructField("state", _STR), T.StructField("district", _STR),
        T.StructField("rural_urban_label", _STR),
        T.StructField("school_category", _INT), T.StructField("school_type", _INT),
        T.StructField("managment", _INT),
    ]
    + [T.StructField(name, _LONG) for name in (
        "school_count", "total_enr_23", "total_boys_23", "total_girls_23",
        "total_tch_23", "total_female_tch_23", "total_classrooms",
        "total_classrooms_good", "schools_with_electricity", "schools_with_library",
        "schools_with_playground", "schools_with_internet", "schools_with_comp_lab",
        "schools_with_smart_tv", "total_girls_toilet_func", "total_boys_toilet_func",
        "schools_with_girls_toilet")]
    + [T.StructField("avg_infra_score_23", _DBL)]
    + [T.StructField(name, _LONG) for name in (
        "total_enr_24", "total_boys_24", "total_girls_24", "school_count_24")]
    + [T.StructField("enr_growth_pct", _DBL)]
)

COHORT_COUNTS = ("enr_c8_boys_23", "enr_c8_girls_23", "enr_c9_boys_24", "enr_c9_girls_24",
                 "enr_c10_boys_23", "enr_c10_girls_23", "enr_c11_boys_24", "enr_c11_girls_24")
COHORT_RATES = ("transition_rate_8_9_boys", "transition_rate_8_9_girls",
                "transition_rate_10_11_boys", "transition_rate_10_11_girls")

# The cohort fact: district, social category and location, eight grade
# counts and four capped transition rates, in export order.
COHORT_FACT = T.StructType(
    [T.StructField(name, _STR) for name in
     ("state", "district", "social_category", "rural_urban_label")]
    + [T.StructField(name, _LONG) for name in COHORT_COUNTS]
    + [T.StructField(name, _DBL) for name in COHORT_RATES]
)
