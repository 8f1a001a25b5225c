"""Ratios under explicit division policies.

Rates in census reporting differ in what they do with a zero denominator, a
missing numerator and values above 100. Each policy below is one ``Column``
builder; every division is guarded, so nothing raises under ANSI mode and no
infinity or NaN is produced.

=========  ============  ===========  ======  ===================
policy     den > 0       x / 0, x>0   0 / 0   NULL numerator
=========  ============  ===========  ======  ===================
guarded    value         NULL         NULL    NULL
capped     <= cap        NULL         NULL    cap
clipped    <= cap        cap          NULL    NULL
filled     value         NULL         0       NULL
plain      value         NULL         NULL    NULL (any den != 0)
measure    value         0            0       NULL
=========  ============  ===========  ======  ===================

The quotient is formed first and then scaled (``num / den * scale``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quotient(num: Column, den: Column, scale: float) -> Column:
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if scale == 1 else q * F.lit(float(scale))


def guarded_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 100.0) -> Column:
    """``num / den * scale`` for a positive denominator, else NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, _quotient(n, d, scale))


def plain_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 100.0) -> Column:
    """``num / den * scale`` for any non-zero denominator, else NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, _quotient(n, d, scale))


def capped_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 100.0,
                 cap: float = 100.0) -> Column:
    """At most ``cap`` for a positive denominator; ``cap`` if the numerator is NULL.

    A cohort with base-year pupils but no recorded next-year pupils therefore
    reports the cap, the convention of the cohort export.
    """
    n, d = _col(num), _col(den)
    return F.when(d > 0, F.when(n.isNull(), F.lit(float(cap)))
                  .otherwise(F.least(_quotient(n, d, scale), F.lit(float(cap)))))


def clipped_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 100.0,
                  cap: float = 100.0) -> Column:
    """At most ``cap``; a positive numerator over zero gives ``cap``; 0 / 0 is NULL."""
    n, d = _col(num), _col(den)
    return (F.when((d > 0) & n.isNotNull(), F.least(_quotient(n, d, scale), F.lit(float(cap))))
            .when((d == 0) & (n > 0), F.lit(float(cap))))


def filled_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 100.0) -> Column:
    """``num / den * scale``; 0 / 0 gives 0 and any other x / 0 gives NULL."""
    n, d = _col(num), _col(den)
    return (F.when(d != 0, _quotient(n, d, scale))
            .when((d == 0) & (n == 0), F.lit(0.0)))


def measure_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0) -> Column:
    """Dashboard-measure division: 0 when the denominator is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(_quotient(n, d, scale))
