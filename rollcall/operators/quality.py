"""Data-quality checks that return DataFrames of ``(check_name, rows_checked, violations)``.

A check is a pair of aggregate expressions evaluated in the same pass as the
other checks on the same table, so checking many columns costs one scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = T.StructType([T.StructField("check_name", T.StringType()),
                             T.StructField("rows_checked", T.LongType()),
                             T.StructField("violations", T.LongType())])


def run_checks(df: DataFrame, checks: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Evaluate ``{name: (rows_checked, violations)}`` aggregate pairs in one pass, one row each."""
    aggs = []
    for i, (checked, violated) in enumerate(checks.values()):
        aggs += [checked.cast("bigint").alias(f"c{i}"), violated.cast("bigint").alias(f"v{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("rows_checked"),
                     F.col(f"v{i}").alias("violations")) for i, name in enumerate(checks)]
    return wide.select(F.explode(F.array(*rows)).alias("k")).select("k.*")


def within(col: str, low: float, high: float) -> tuple[Column, Column]:
    """Non-NULL values of ``col`` checked; those outside [low, high] violate."""
    c = F.col(col)
    return F.count(c), F.count_if(c.isNotNull() & ((c < low) | (c > high)))


def in_domain(col: str, allowed: tuple) -> tuple[Column, Column]:
    """All rows checked; NULL or a value outside ``allowed`` violates."""
    c = F.col(col)
    return F.count(F.lit(1)), F.count_if(c.isNull() | ~c.isin(*allowed))


def no_value_without(value: str, denominator: Column) -> tuple[Column, Column]:
    """Rows where ``denominator`` holds are checked; a non-NULL ``value`` there violates."""
    return F.count_if(denominator), F.count_if(denominator & F.col(value).isNotNull())


def key_profile(df: DataFrame, table: str, keys: list[str], by: str = "ac_year") -> DataFrame:
    """Rows, exact repeats, keys and keys with conflicting rows per ``by`` value.

    Whole rows are counted first (hash-partitioned on all columns, so a hot
    key is split across tasks, with no map-side pass over near-unique rows),
    then per key with map-side partial aggregation.
    NULL is a value in keys.
    """
    distinct = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(by, *keys).agg(F.count(F.lit(1)).alias("_versions"),
                                              F.sum("_copies").alias("_rows"))
    return per_key.groupBy(by).agg(
        F.lit(table).alias("table_name"),
        F.sum("_rows").alias("row_count"),
        F.sum("_versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_keys"),
    ).select("table_name", F.col(by).alias("ac_year"), "row_count", "distinct_rows",
             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
             "distinct_keys", "conflicting_keys")


def row_counts(frames: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Row count of each named frame, one row per frame, counted in parallel jobs of one plan."""
    out = None
    for name, df in frames.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), F.col("row_count").cast("bigint").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out
