"""One spelling for every state across the census and the anemia lookup.

Joins and rankings take names as they are stored, so a name with a stray blank
or '&' for 'and' forms a state of its own. The cleanup writes copies of the
tables with conformed names, for use in place of the delivered ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.sources.tables import read_table, table_path

TABLES = ("profile1", "state_anemia")


def conformed_name(name: str) -> Column:
    """Upper case, AND for '&', and single spaces between words; any Unicode white space separates them."""
    words = F.regexp_replace(F.regexp_replace(F.upper(name), "&", " AND "), r"(?U)\s+", " ")
    return F.trim(words)


def clean_state_names(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write ``<output>/<table>.parquet`` with conformed names and return one row per table and stored name.

    Rows keep all their other values. ``matched`` says whether the conformed
    name also occurs in the other table.
    """
    for name in TABLES:
        read_table(spark, root, name)
    spellings = []
    for name in TABLES:
        table = spark.read.parquet(table_path(root, name))
        table.withColumn("state", conformed_name("state")).write.parquet(table_path(output, name))
        spellings.append(table.groupBy(F.lit(name).alias("table_name"), "state").agg(F.count("*").alias("row_count")))
    same = Window.partitionBy("conformed_state")
    return (reduce(DataFrame.unionByName, spellings).withColumn("conformed_state", conformed_name("state"))
            .select("table_name", "state", "conformed_state", "row_count",
                    (F.min("table_name").over(same) != F.max("table_name").over(same)).alias("matched")))
