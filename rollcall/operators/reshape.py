"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], values: Mapping[str, str],
         name_col: str = "variable", value_col: str = "value") -> DataFrame:
    """One output row per input row and value column; NULL values are kept.

    ``values`` maps each wide column to the label it gets in ``name_col``.
    Unlike SQL ``UNPIVOT``, rows whose value is NULL are not dropped.
    """
    pairs = [F.struct(F.lit(label).alias(name_col), F.col(col).alias(value_col))
             for col, label in values.items()]
    return df.select(*ids, F.explode(F.array(*pairs)).alias("_m")).select(
        *ids, F.col(f"_m.{name_col}").alias(name_col), F.col(f"_m.{value_col}").alias(value_col))
