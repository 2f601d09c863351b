"""Outlier detection and handling on numeric columns.

Fences come from exact interpolated quartiles (:mod:`prepkit.operators.ordered`),
z-scores from one ``avg``/``stddev_pop`` aggregate. A null (or NaN) is never
an outlier. Removal is sequential by design: each column's fences are fitted
on the rows that survived the columns before it, so it costs one fit per
removing column; replacement and clipping are single projections.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions import distributions as D
from prepkit.functions.names import col, is_floating, is_integer, is_numeric
from prepkit.operators import ordered

DETECTION = ("IQR", "z_score", "auto")
HANDLING = ("remove", "mean", "median", "mode", "adjust")
KS_SWITCH = 5000


def _value(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = col(column)
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("double")
    return c.cast("double")


@dataclass
class Fit:
    column: str
    method: str
    lower: float | None = None
    upper: float | None = None
    q1: float | None = None
    q3: float | None = None
    mean: float | None = None
    std: float | None = None
    count: int = 0
    z_thresh: float = 3.0

    def flag(self, x: Column) -> Column:
        """True for outliers, false otherwise (null and NaN included)."""
        if self.method == "IQR":
            if self.lower is None:
                return F.lit(False)
            return F.coalesce((x < self.lower) | (x > self.upper), F.lit(False))
        return zscore_flag(self, x, self.z_thresh)


def fit_iqr(df: DataFrame, column: str) -> Fit:
    m, (q1, q3) = ordered.exact_quantiles(df, _value(df, column), [0.25, 0.75])
    if m == 0:
        return Fit(column, "IQR", count=0)
    iqr = q3 - q1
    return Fit(column, "IQR", q1 - 1.5 * iqr, q3 + 1.5 * iqr, q1, q3, count=m)


def fit_zscore(df: DataFrame, column: str, z_thresh: float = 3.0) -> Fit:
    r = df.agg(F.count(_value(df, column)).alias("m"), F.avg(_value(df, column)).alias("mean"),
               F.stddev_pop(_value(df, column)).alias("std")).collect()[0]
    return Fit(column, "z_score", mean=r["mean"], std=r["std"], count=r["m"], z_thresh=z_thresh)


def zscore_flag(fit: Fit, x: Column, z_thresh: float = 3.0) -> Column:
    if not fit.std:
        return F.lit(False)
    return F.coalesce(F.abs(x - F.lit(fit.mean)) / F.lit(fit.std) > z_thresh, F.lit(False))


def outlier_flag(fit: Fit, x: Column, z_thresh: float = 3.0) -> Column:
    if fit.method == "z_score":
        return zscore_flag(fit, x, z_thresh)
    return fit.flag(x)


def count_outliers(df: DataFrame, fit: Fit, z_thresh: float = 3.0) -> int:
    return df.agg(F.count_if(outlier_flag(fit, _value(df, fit.column), z_thresh)).alias("n")).collect()[0]["n"]


# ---------------------------------------------------------------- normality

@dataclass
class Normality:
    column: str
    n: int
    test: str
    statistic: float | None
    p_value: float | None

    @property
    def is_normal(self) -> bool:
        return self.p_value is not None and self.p_value > 0.05


def ks_statistic(df: DataFrame, column: str, n: int, standardize: bool = False) -> float:
    """Largest gap between the empirical distribution and N(0, 1).

    Computed over distinct values with distributed running counts, so no
    task ever sorts the whole column.
    """
    x = _value(df, column)
    vals = df.select(x.alias("v")).where(F.col("v").isNotNull())
    if standardize:
        r = vals.agg(F.avg("v").alias("m"), F.stddev_samp("v").alias("s")).collect()[0]
        if r["s"]:
            vals = vals.select(((F.col("v") - r["m"]) / r["s"]).alias("v"))
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    cum = ordered.cumulative_counts(counts, "v")
    cdf = D.normal_cdf(F.col("v"))
    gap = F.greatest(cdf - F.col("cum_before") / F.lit(n), F.col("cum_incl") / F.lit(n) - cdf)
    # reflect is non-deterministic to the analyzer, so evaluate it before aggregating.
    return cum.select(gap.alias("g")).agg(F.max("g").alias("d")).collect()[0]["d"]


def _norm_ppf(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF (Acklam's rational form, one Newton step)."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    p = np.asarray(p, dtype=float)
    x = np.empty_like(p)
    lo, hi = 0.02425, 1 - 0.02425
    m = p < lo
    qv = np.sqrt(-2 * np.log(p[m]))
    x[m] = (((((c[0] * qv + c[1]) * qv + c[2]) * qv + c[3]) * qv + c[4]) * qv + c[5]) / \
        ((((d[0] * qv + d[1]) * qv + d[2]) * qv + d[3]) * qv + 1)
    m = (p >= lo) & (p <= hi)
    qv = p[m] - 0.5
    r = qv * qv
    x[m] = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * qv / \
        (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    m = p > hi
    qv = np.sqrt(-2 * np.log(1 - p[m]))
    x[m] = -(((((c[0] * qv + c[1]) * qv + c[2]) * qv + c[3]) * qv + c[4]) * qv + c[5]) / \
        ((((d[0] * qv + d[1]) * qv + d[2]) * qv + d[3]) * qv + 1)
    erfc = np.vectorize(math.erfc)
    e = 0.5 * erfc(-x / math.sqrt(2)) - p
    u = e * math.sqrt(2 * math.pi) * np.exp(x * x / 2)
    return x - u / (1 + x * u / 2)


def _norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and its p-value by Royston's (1992) approximation."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    if n < 3:
        return float("nan"), float("nan")
    if x[-1] - x[0] == 0:
        return 1.0, 1.0
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = _norm_ppf((np.arange(1, n + 1) - 0.375) / (n + 0.25))
        mm = float(np.sum(m * m))
        c = m / math.sqrt(mm)
        u = 1.0 / math.sqrt(n)
        an = c[-1] + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
        a = m.copy()
        if n > 5:
            an1 = (c[-2] + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4
                   - 3.582633 * u ** 5)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    xc = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(xc, xc))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.544 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        val = gamma - math.log1p(-w) if w < 1 else float("inf")
        y = -math.log(val) if val > 0 else float("inf")
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        sigma = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
        y = math.log1p(-w) if w < 1 else float("-inf")
    return w, _norm_sf((y - mu) / sigma)


def normality_tests(df: DataFrame, columns: Sequence[str], standardize: bool = False) -> list[Normality]:
    """KS against N(0, 1) above 5,000 values, else Shapiro-Wilk; normal if p > 0.05.

    The Shapiro-Wilk branch only runs on at most 5,000 values per column,
    grouped by column in one ``applyInPandas``, so its input is bounded.
    """
    counts = df.agg(*[F.count(_value(df, c)).alias(f"n{i}") for i, c in enumerate(columns)]).collect()[0]
    out = []
    small = []
    for i, c in enumerate(columns):
        n = counts[f"n{i}"]
        if n > KS_SWITCH:
            d = ks_statistic(df, c, n, standardize)
            out.append(Normality(c, n, "ks", d, D.kolmogorov_pvalue(d, n)))
        else:
            small.append((c, n))
    if small:
        entries = [F.struct(F.lit(c).alias("column_name"), _value(df, c).alias("v")) for c, _ in small]
        stacked = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("v").isNotNull())

        def test(pdf: pd.DataFrame) -> pd.DataFrame:
            w, p = shapiro_wilk(pdf["v"].to_numpy())
            return pd.DataFrame({"column_name": [pdf["column_name"].iloc[0]], "w": [w], "p": [p]})

        res = {r["column_name"]: r for r in stacked.groupBy("column_name").applyInPandas(
            test, "column_name string, w double, p double").collect()}
        for c, n in small:
            r = res.get(c)
            stat = None if r is None or r["w"] is None or math.isnan(r["w"]) else r["w"]
            pv = None if r is None or r["p"] is None or math.isnan(r["p"]) else r["p"]
            out.append(Normality(c, n, "shapiro", stat, pv))
    order = {c: i for i, c in enumerate(columns)}
    return sorted(out, key=lambda x: order[x.column])


# ---------------------------------------------------------------- handling

@dataclass
class OutlierStep:
    column: str
    method: str
    handling: str
    outliers: int
    rows_removed: int = 0


def _numeric_columns(df: DataFrame, target: str | None) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name != target]


def fit_column(df: DataFrame, column: str, method: str, z_thresh: float = 3.0,
               standardize: bool = False) -> Fit:
    if method == "IQR":
        return fit_iqr(df, column)
    if method == "z_score":
        return fit_zscore(df, column, z_thresh)
    if method == "auto":
        norm = normality_tests(df, [column], standardize)[0]
        return fit_zscore(df, column, z_thresh) if norm.is_normal else fit_iqr(df, column)
    raise ValueError(f"unknown or unimplemented detection method {method}")


def _stat(df: DataFrame, column: str, how: str):
    from prepkit.operators import missing

    if how == "mean":
        return df.agg(F.avg(_value(df, column)).alias("m")).collect()[0]["m"]
    if how == "median":
        _, (med,) = ordered.exact_quantiles(df, _value(df, column), [0.5])
        return med
    if how == "mode":
        return missing.mode_value(df, column)
    raise ValueError(how)


def handle_outliers(df: DataFrame, method: str = "IQR", handling: str = "remove", z_thresh: float = 3.0,
                    custom: Mapping[str, Mapping[str, str]] | None = None, only_custom: bool = False,
                    target: str | None = None, columns: Sequence[str] | None = None,
                    standardize: bool = False, checkpoint: bool = False
                    ) -> tuple[DataFrame, list[OutlierStep]]:
    """Detect and handle outliers column by column in schema order.

    ``custom`` maps a column to ``{"outlier_detection_method",
    "outlier_handling_method"}``; with ``only_custom`` only those columns are
    touched. Each column is fitted on the rows left by the columns before.
    Replacement statistics include the outliers. ``adjust`` clips to the
    IQR fences, or substitutes the median for z-score detection.
    """
    for m in [method] + [v.get("outlier_detection_method", method) for v in (custom or {}).values()]:
        if m not in DETECTION:
            raise ValueError(f"unknown or unimplemented detection method {m}")
    for h in [handling] + [v.get("outlier_handling_method", handling) for v in (custom or {}).values()]:
        if h not in HANDLING:
            raise ValueError(f"unknown handling method {h}")
    if only_custom and not custom:
        raise ValueError("only_custom needs a custom strategy")
    cols = list(columns) if columns is not None else _numeric_columns(df, target)
    if custom and columns is None:
        unknown = [c for c in custom if c not in df.columns]
        if unknown:
            raise ValueError(f"unknown column(s): {unknown}")
    steps = []
    out = df
    for c in cols:
        if custom and c in custom:
            m = custom[c].get("outlier_detection_method", method)
            h = custom[c].get("outlier_handling_method", handling)
        elif only_custom:
            continue
        else:
            m, h = method, handling
        fit = fit_column(out, c, m, z_thresh, standardize)
        x = _value(out, c)
        flag = outlier_flag(fit, x, z_thresh)
        found = out.agg(F.count_if(flag).alias("n")).collect()[0]["n"]
        if found == 0:
            continue
        dtype = out.schema[c].dataType
        if h == "remove":
            out = out.where(~flag)
            if checkpoint:
                out = out.checkpoint()
            steps.append(OutlierStep(c, fit.method, h, found, found))
            continue
        if h == "adjust":
            if fit.method == "IQR":
                repl = F.when(x < fit.lower, F.lit(fit.lower)).when(x > fit.upper, F.lit(fit.upper))
            else:
                repl = F.lit(_stat(out, c, "median"))
        else:
            repl = F.lit(_stat(out, c, h))
        target_type = T.DoubleType() if (is_integer(dtype) and h in ("mean", "median", "adjust")) else dtype
        out = out.select(*[(F.when(flag, repl.cast(target_type)).otherwise(col(n).cast(target_type)).alias(n)
                            if n == c else col(n)) for n in out.columns])
        steps.append(OutlierStep(c, fit.method, h, found, 0))
    return out, steps
