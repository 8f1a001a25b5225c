"""A census delivered as one folder per year whose teacher files differ in their columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.plans.census import teacher_rows
from rollcall.sources.tables import Census
from tests import census_rows


@pytest.mark.parametrize("lacking", ["2023-24", "2024-25"])
def test_female_teachers_are_derived_for_the_year_that_lacks_them(spark, scratch, lacking):
    census_rows.write_tables(spark, f"{scratch}/in")
    for name in ("profile1", "facility", "teacher", "enroll1"):
        df = spark.read.parquet(f"{scratch}/in/{name}.parquet")
        for year in ("2023-24", "2024-25"):
            part = df.where(F.col("ac_year") == year)
            if name == "teacher":
                part = part.withColumns({"total_tch": F.lit(9).cast("long"), "male": F.lit(4).cast("long"), "female": F.lit(5).cast("long")})
                part = part.drop("female") if year == lacking else part
            part.write.parquet(f"{scratch}/{year}/{name}_parquet")
    census = Census.read_periods(spark, f"{scratch}/2023-24", f"{scratch}/2024-25")
    for year in ("2023-24", "2024-25"):
        rows = teacher_rows(census, year).collect()
        assert rows or year == "2024-25"
        assert all(r.female_tch == 5 for r in rows)
