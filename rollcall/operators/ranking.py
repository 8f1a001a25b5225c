"""Ranking operators: top-k and bottom fraction with deterministic ties.

Both sort on the metric as it is, with NULLs last and break ties by the given key columns, so the
result is reproducible whatever the partitioning as long as the metric is:
sums of fractions should use ``operators.rollups.ordered_sum``. The top-k form is planned
as Spark's ``TakeOrderedAndProject``: every task keeps only its best ``k``
rows and just those are merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import materialize


def _order(metric: str, keys: Sequence[str], descending: bool):
    m = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return [m, *[F.col(k).asc_nulls_last() for k in keys]]


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int = 5,
          descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``metric`` (NULL last), ties by ``keys``, numbered from 1."""
    order = _order(metric, keys, descending)
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def bottom_fraction(df: DataFrame, metric: str, keys: Sequence[str], fraction: float = 0.1,
                    rank_col: str = "rank", below: float | None = None) -> DataFrame:
    """The lowest ``ceil(n * fraction)`` rows by ``metric`` among its non-NULL values.

    ``n`` is counted first (one small action over the checkpointed input); the fraction is applied in
    exact decimal arithmetic, so 30 rows at 0.1 keep exactly 3. With
    ``below``, only the selected rows whose metric is also under that value
    are kept (ranks are those of the whole bottom fraction).
    """
    # Counting and ranking read the same checkpointed rows, so the plan that
    # produced them runs once.
    valid = materialize(df.where(F.col(metric).isNotNull()))
    n = valid.count()
    k = math.ceil(Fraction(str(fraction)) * n)
    out = top_k(valid.limit(0) if k == 0 else valid, metric, keys, k, descending=False, rank_col=rank_col)
    return out if below is None else out.where(F.col(metric) < F.lit(below))
