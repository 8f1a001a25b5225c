"""Load a census delivery into one folder per academic year.

A delivery holds every year in the same tables, with repeated rows and rows
that no job can place. The load splits it into the folders that the batch
command reads (``--base-input``, ``--next-input``), keeps one row of each group
of identical ones, and puts rows of other years or of unknown schools aside,
with the reason, instead of dropping them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import Steps
from rollcall.sources.tables import BASE_YEAR, NEXT_YEAR, read_table, table_path

TABLES = ("profile1", "facility", "teacher", "enroll1")
OTHER_YEAR = "year is not loaded"
UNKNOWN_SCHOOL = "school has no profile in the loaded years"


def year_folder(output: str, year: str) -> str:
    """Where the tables of one year are written."""
    return f"{output.rstrip('/')}/{year}_parquet"


def load_years(spark: SparkSession, root: str, output: str, years: tuple[str, ...] = (BASE_YEAR, NEXT_YEAR)) -> DataFrame:
    """Load the tables under ``root`` and return each table's row counts by year.

    Writes ``<output>/<year>_parquet/<table>_parquet`` for each of ``years``, and the
    rows put aside with their ``reason`` to ``<output>/quarantine/<table>_parquet``.
    Rows keep all their columns. Earlier results in these folders are replaced,
    so a rerun gives the same. A missing table or column raises
    ``MissingInputError`` before anything is written.
    """
    for name in TABLES:
        read_table(spark, root, name)
    raw = {name: spark.read.parquet(table_path(root, name)) for name in TABLES}
    wanted = F.col("ac_year").isin(*years)
    steps = Steps(spark, "census_load")
    known = steps.keep(raw["profile1"].where(wanted).select("pseudocode", F.lit(True).alias("known")).distinct())
    counts = []
    for name, table in raw.items():
        # Copies meet in one task, wherever they came from.
        distinct = table.repartition(*table.columns).groupBy(*table.columns).agg(F.count("*").alias("copies"))
        reason = F.when(~wanted, OTHER_YEAR).when(F.col("known").isNull(), UNKNOWN_SCHOOL)
        rows = steps.keep(distinct.join(known, "pseudocode", "left").withColumn("reason", reason).drop("known"))
        for year in years:
            loaded = rows.where(F.col("reason").isNull() & (F.col("ac_year") == year)).select(*table.columns)
            loaded.write.mode("overwrite").parquet(f"{year_folder(output, year)}/{name}_parquet")
        rows.where(F.col("reason").isNotNull()).select(*table.columns, "reason").write.mode("overwrite").parquet(
            f"{output.rstrip('/')}/quarantine/{name}_parquet")
        counts.append(rows.groupBy(F.lit(name).alias("table_name"), "ac_year").agg(
            F.sum("copies").alias("rows_in"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count("reason").alias("quarantined_rows"), F.count_if(F.col("reason").isNull()).alias("loaded_rows")))
    return reduce(DataFrame.unionByName, counts)
