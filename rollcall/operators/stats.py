"""Statistical aggregates: correlation, least-squares trend, quantiles, bootstrap band.

All of them are single distributed aggregations built on Spark's co-moment
aggregates (``regr_sxx``, ``regr_syy``, ``regr_sxy``), which skip incomplete
pairs, merge partial results across tasks and never divide by zero: a
constant column gives NULL rather than an error or NaN.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import materialize

ColumnOrName = Column | str

# Predictors count as dependent if the smallest eigenvalue of their correlation matrix is below this.
DEPENDENT = 1e-10


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson_r(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Pearson r over complete pairs; NULL for fewer than two pairs or a constant side."""
    yc, xc = _col(y), _col(x)
    sxx, syy, sxy = F.regr_sxx(yc, xc), F.regr_syy(yc, xc), F.regr_sxy(yc, xc)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pearson(df: DataFrame, xs: Mapping[str, ColumnOrName], y: ColumnOrName,
            label: str = "driver") -> DataFrame:
    """One row per named ``x``: ``label``, ``n`` complete pairs and ``r`` against ``y``.

    All pairs are computed in one aggregation pass, then unpivoted.
    """
    aggs = []
    for i, (name, x) in enumerate(xs.items()):
        aggs += [F.regr_count(_col(y), _col(x)).alias(f"n{i}"), pearson_r(y, x).alias(f"r{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias(label), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
            for i, name in enumerate(xs)]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select(
        F.col(f"p.{label}").alias(label), F.col("p.n").cast("bigint").alias("n"), F.col("p.r").alias("r"))


def linear_trend(df: DataFrame, x: ColumnOrName, y: ColumnOrName,
                 by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` over complete pairs.

    Returns ``n``, ``slope``, ``intercept`` and ``r2``. Slope, intercept and
    r2 are NULL for fewer than two pairs or a constant ``x``; r2 is NULL for a
    constant ``y``.
    """
    xc, yc = _col(x), _col(y)
    sxx, syy, sxy = F.regr_sxx(yc, xc), F.regr_syy(yc, xc), F.regr_sxy(yc, xc)
    slope = F.when(sxx > 0, sxy / sxx)
    agg = [F.regr_count(yc, xc).cast("bigint").alias("n"),
           slope.alias("slope"),
           F.when(sxx > 0, F.regr_avgy(yc, xc) - sxy / sxx * F.regr_avgx(yc, xc)).alias("intercept"),
           F.when((sxx > 0) & (syy > 0), sxy * sxy / (sxx * syy)).alias("r2")]
    return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)


def linear_model(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``y`` on several predictors with an intercept, over complete rows.

    Returns one row per ``term`` (``intercept``, then each predictor) with its
    ``coefficient``, classical ``std_error``, the rows used (``n``) and ``r2``. The data
    are reduced to their means and co-moments in one distributed aggregation, so only
    a matrix of the predictors' number reaches the driver. Coefficient, error and
    r2 are NULL where they are not determined: with fewer rows than terms plus
    one, or if a predictor is constant or follows from others. r2 is also NULL
    for a constant ``y``.
    """
    columns = [*xs, y]
    complete = df.dropna(subset=columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = complete.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)],
                        *[(F.min(c) < F.max(c)).alias(f"varies_{i}") for i, c in enumerate(columns)],
                        *[F.regr_sxy(a, b).alias(f"pair_{i}") for i, (a, b) in enumerate(pairs)]).first()
    n, k = sums["n"], len(xs)
    terms = ["intercept", *xs]
    schema = "term string, coefficient double, std_error double, n bigint, r2 double"
    unknown = df.sparkSession.createDataFrame([(term, None, None, n, None) for term in terms], schema)
    if n < k + 2 or not all(sums[f"varies_{i}"] for i in range(k)):
        return unknown
    moments = np.empty((k + 1, k + 1))
    for i, (a, b) in enumerate(pairs):
        at = columns.index(a), columns.index(b)
        moments[at] = moments[at[::-1]] = sums[f"pair_{i}"]
    # Scaled to correlations, so that the rank test does not depend on the predictors' units.
    scale = np.sqrt(np.diag(moments)[:k])
    correlation = moments[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < DEPENDENT:
        return unknown
    inverse = np.linalg.inv(correlation) / np.outer(scale, scale)
    slopes = inverse @ moments[:k, k]
    means = np.array([sums[f"mean_{i}"] for i in range(k)])
    residual = max(moments[k, k] - slopes @ moments[:k, k], 0.0)
    errors = np.sqrt(residual / (n - k - 1) * np.array([1 / n + means @ inverse @ means, *np.diag(inverse)]))
    coefficients = [sums[f"mean_{k}"] - slopes @ means, *slopes]
    r2 = 1 - residual / moments[k, k] if sums[f"varies_{k}"] else None
    return df.sparkSession.createDataFrame(
        [(term, float(b), float(e), n, r2 if r2 is None else float(r2)) for term, b, e in zip(terms, coefficients, errors)], schema)


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str,
                     quantiles: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    ``percentile_approx`` keeps a mergeable sketch per task; each returned
    value is one of the group's values, with rank error about ``n / accuracy``.
    """
    probs = list(quantiles.values())
    q = F.percentile_approx(value, probs, accuracy).alias("_q")
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count("*").alias("n"), q)
    return out.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def poisson_one(u: Column, terms: int = 12) -> Column:
    """A Poisson(1) draw from a uniform ``u`` in [0, 1) by inverting the CDF.

    The CDF of Poisson(1) is ``exp(-1) * sum(1 / j!)``; ``terms`` bounds the
    draw (the chance of exceeding 12 is below 1e-9).
    """
    draw = F.lit(terms)
    cdf = 0.0
    thresholds = []
    for k in range(terms):
        cdf += math.exp(-1.0) / math.factorial(k)
        thresholds.append((k, cdf))
    for k, c in reversed(thresholds):
        draw = F.when(u < F.lit(c), F.lit(k)).otherwise(draw)
    return draw


def bootstrap_trend_band(df: DataFrame, x: str, y: str, keys: Sequence[str],
                         replicates: int = 200, level: float = 0.95, grid_points: int = 21,
                         seed: int = 7) -> DataFrame:
    """Bootstrap confidence band of a least-squares trend line.

    Uses the Poisson bootstrap: every observation gets an independent
    Poisson(1) weight in each replicate, drawn from a hash of its key, the
    replicate number and ``seed``, so the result does not depend on
    partitioning or task retries. Replicate 0 weighs every observation 1 and
    is the full-sample fit. Each replicate's weighted fit is one grouped
    aggregation; the band is the pointwise ``(1 - level) / 2`` and
    ``(1 + level) / 2`` quantiles of the replicate lines at ``grid_points``
    evenly spaced x values between the observed minimum and maximum.

    Returns ``x``, ``fit`` (the full-sample line), ``lower``, ``upper`` and
    ``replicates`` (the replicates with a defined slope).
    """
    pairs = materialize(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*keys, x, y))
    span = pairs.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if span is None or span["lo"] is None:
        return pairs.sparkSession.createDataFrame(
            [], "x double, fit double, lower double, upper double, replicates bigint")
    lo, hi = float(span["lo"]), float(span["hi"])
    steps = max(grid_points - 1, 1)
    grid = sorted({lo + (hi - lo) * i / steps for i in range(grid_points)})

    reps = pairs.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    h = F.xxhash64(*[F.col(k) for k in keys], F.col("replicate"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    w = F.when(F.col("replicate") == 0, F.lit(1)).otherwise(poisson_one(u))
    # A row drawn w times stands w times in its replicate; the fit centres x and y
    # while it sums, so values that lie close together keep their slope.
    drawn = reps.select("replicate", x, y, F.explode(F.array_repeat(F.lit(0), w)))
    fits = (drawn.groupBy("replicate")
            .agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.regr_slope(y, x).alias("b"),
                 (F.min(x) < F.max(x)).alias("varies"))
            .where("varies"))
    # Each replicate line passes through its weighted means: y = my + b * (x - mx).
    lines = fits.select(
        "replicate",
        F.explode(F.array(*[F.lit(g) for g in grid])).alias("gx"),
        "mx", "my", "b",
    ).select("replicate", "gx", (F.col("my") + F.col("b") * (F.col("gx") - F.col("mx"))).alias("yhat"))
    boot = F.when(F.col("replicate") > 0, F.col("yhat"))
    lo_q, hi_q = (1.0 - level) / 2.0, (1.0 + level) / 2.0
    return (lines.groupBy("gx")
            .agg(F.max(F.when(F.col("replicate") == 0, F.col("yhat"))).alias("fit"),
                 F.percentile(boot, F.array(F.lit(lo_q), F.lit(hi_q))).alias("q"),
                 F.count(boot).cast("bigint").alias("replicates"))
            .select(F.col("gx").alias("x"), "fit", F.col("q")[0].alias("lower"),
                    F.col("q")[1].alias("upper"), "replicates"))
