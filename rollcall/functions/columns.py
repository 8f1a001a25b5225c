"""Column builders: code decoding, 0/1 flags, row sums and composite scores.

All builders return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code: ColumnOrName, labels: Mapping[object, str], default: str | None = None) -> Column:
    """Map codes to labels with a ``CASE`` chain; other codes (and NULL) get ``default``."""
    c = _col(code)
    expr = None
    for value, label in labels.items():
        expr = F.when(c == F.lit(value), F.lit(label)) if expr is None \
            else expr.when(c == F.lit(value), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def decode_groups(code: ColumnOrName, groups: Mapping[str, Iterable[object]],
                  default: str | None = None) -> Column:
    """Map sets of codes to one label each, e.g. management codes to a sector."""
    c = _col(code)
    expr = None
    for label, values in groups.items():
        cond = c.isin(*list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def flag_equals(code: ColumnOrName, value: object = 1) -> Column:
    """1 when the code equals ``value``; 0 otherwise, NULL included."""
    return F.when(_col(code) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def flag_positive(count: ColumnOrName) -> Column:
    """1 when the count is above 0; 0 otherwise, NULL included."""
    return F.when(_col(count) > 0, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: ColumnOrName) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def row_sum(cells: Iterable[ColumnOrName]) -> Column:
    """Sum of the cells of one row, NULL counted as 0 (never NULL itself)."""
    parts = [F.coalesce(_col(c).cast("bigint"), F.lit(0).cast("bigint")) for c in cells]
    return reduce(add, parts)


def score(flags: Iterable[ColumnOrName]) -> Column:
    """A composite score: the sum of 0/1 flag columns."""
    return reduce(add, [_col(f) for f in flags])
