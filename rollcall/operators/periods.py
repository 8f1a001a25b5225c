"""Period comparison operators.

Two snapshots of the same entities are compared either by *conditional
aggregation* (one pass over the stacked rows, one shuffle, each period's
measures in their own columns) or by an *outer join* of two already
aggregated sides. Conditional aggregation is preferred: the input is scanned
once and map-side partial aggregation collapses hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_sums(df: DataFrame, keys: Sequence[str], periods: Mapping[str, str],
                measures: Mapping[str, Column],
                only: Mapping[str, Mapping[str, Column]] | None = None,
                period_col: str = "ac_year") -> DataFrame:
    """Sum measures per key and period, periods side by side.

    For every ``label -> period value`` in ``periods`` the result has
    ``<measure>_<label>`` for each measure (NULL when the key has no row in
    that period) and ``has_<label>`` (whether it has any). ``only`` adds
    measures computed for one period alone.
    """
    aggs: list[Column] = []
    for label, value in periods.items():
        in_period = F.col(period_col) == F.lit(value)
        aggs.append((F.count_if(in_period) > 0).alias(f"has_{label}"))
        period_measures = dict(measures)
        period_measures.update((only or {}).get(label, {}))
        for name, expr in period_measures.items():
            aggs.append(F.sum(F.when(in_period, expr)).alias(f"{name}_{label}"))
    return df.groupBy(*keys).agg(*aggs)


def align_periods(base: DataFrame, next_: DataFrame, keys: Sequence[str],
                  null_safe: bool = False) -> DataFrame:
    """Full outer join of two per-key summaries.

    With plain equality (the default) a key holding NULL never pairs, so such
    a key yields one half-filled row per side. With ``null_safe`` NULL
    matches NULL and every key combination gives exactly one row.
    """
    if not null_safe:
        return base.join(next_, list(keys), "full")
    b = base.alias("b")
    n = next_.alias("n")
    cond = None
    for k in keys:
        c = F.col(f"b.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(n, cond, "full")
    key_cols = [F.coalesce(F.col(f"b.{k}"), F.col(f"n.{k}")).alias(k) for k in keys]
    rest = [F.col(f"b.{c}") for c in base.columns if c not in keys] + \
           [F.col(f"n.{c}") for c in next_.columns if c not in keys]
    return joined.select(*key_cols, *rest)
