"""Tail probabilities of common test distributions as column expressions.

Spark has no error or incomplete gamma/beta function, but the JVM it runs
on ships Apache Commons Math; ``reflect`` calls its static methods, so the
p-values are computed on the executors next to the statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) * _call(_ERF, "erfc", -x / F.sqrt(F.lit(2.0)))


def chi2_sf(x: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution."""
    return F.when(x.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(
        _call(_GAMMA, "regularizedGammaQ", dof / 2.0, F.greatest(x, F.lit(0.0)) / 2.0))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution."""
    ok = f.isNotNull() & ~F.isnan(f) & (d1 > 0) & (d2 > 0)
    return F.when(~ok, F.lit(None).cast("double")).when(f <= 0, F.lit(1.0)).otherwise(
        _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def pearson_pvalue(r: Column, m: Column) -> Column:
    """Two-sided p-value of Pearson's r on m pairs: I(1 - r^2; (m - 2) / 2, 1 / 2)."""
    ok = r.isNotNull() & ~F.isnan(r) & (m > 2)
    x = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    return F.when(~ok, F.lit(None).cast("double")).when(x <= 0, F.lit(0.0)).otherwise(
        _call(_BETA, "regularizedBeta", x, (m - 2) / 2.0, F.lit(0.5)))


def kolmogorov_pvalue(d: float, n: int) -> float | None:
    """Two-sided one-sample Kolmogorov-Smirnov p-value for a large sample.

    Commons Math's expansion by Pelz and Good takes samples up to 2^31 - 1;
    beyond that, only the product of ``d`` and the root of ``n`` matters.
    """
    if n <= 0 or d is None:
        return None
    bound = 2 * math.exp(-2 * n * float(d) ** 2)
    if bound < 1e-12:  # the p-value is no larger, and the expansion does not converge here
        return bound
    size = min(n, 2 ** 31 - 1)
    math3 = SparkSession.active().sparkContext._jvm.org.apache.commons.math3
    below = math3.stat.inference.KolmogorovSmirnovTest().pelzGood(float(d) * (n / size) ** 0.5, size)
    return min(1.0, max(0.0, 1 - below))
