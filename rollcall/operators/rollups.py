"""Rollups of additive facts and measures evaluated at any level.

A fact stores additive counts at a fine grain; a rate is only correct when
recomputed from the counts summed at the level asked for. These operators
sum counts per group (map-side partial aggregation first) and evaluate
ratio-of-sums measures, optionally at several levels in one pass with
grouping sets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_sums(df: DataFrame, by: Sequence[str], counts: Sequence[str],
                null_as_zero: bool = True, drop_null_keys: bool = False) -> DataFrame:
    """Sum ``counts`` per ``by`` group.

    ``null_as_zero`` reports an all-NULL sum as 0; ``drop_null_keys`` leaves
    out groups whose key holds NULL, as a spreadsheet group-by would.
    """
    src = df
    if drop_null_keys and by:
        cond = None
        for k in by:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        src = src.where(cond)
    aggs = [(F.coalesce(F.sum(c), F.lit(0)) if null_as_zero else F.sum(c)).alias(c) for c in counts]
    return src.groupBy(*by).agg(*aggs) if by else src.agg(*aggs)


def evaluate_measures(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Evaluate aggregate measure expressions per ``by`` group (or over all rows)."""
    aggs = [expr.alias(name) for name, expr in measures.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def evaluate_at_levels(df: DataFrame, levels: Mapping[str, Sequence[str]],
                       measures: Mapping[str, Column]) -> DataFrame:
    """Evaluate measures at several grouping levels in one aggregation.

    ``levels`` maps a level name to its grouping columns, each level's
    columns being a prefix of the longest one (e.g. national, state,
    district). The result has ``level``, every grouping column (NULL where
    the level does not group on it) and the measures.
    """
    names = list(levels)
    columns = max(levels.values(), key=len)
    sets = [[F.col(c) for c in levels[name]] for name in names]
    gid = F.grouping_id(*[F.col(c) for c in columns])
    level = None
    for name in names:
        used = set(levels[name])
        code = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in used)
        cond = gid == code
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    out = df.groupingSets(sets, *columns).agg(
        level.alias("level"), *[expr.alias(name) for name, expr in measures.items()])
    return out.select("level", *columns, *measures)


def ordered_sum(value: Column) -> Column:
    """Sum of fractions that does not depend on the order of the rows.

    Floating-point sums change in their last digits with the partitioning,
    which would decide ties in rankings. The values are added as decimals with 12 places.
    """
    return F.sum(value.cast("decimal(26,12)")).cast("double")
