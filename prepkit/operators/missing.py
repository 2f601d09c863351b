"""Missing-value handling: sparse-column removal, imputation and its report.

Statistics are fitted with aggregates (a few values per column reach the
driver) and applied as one lazy projection. Directional fills use the
bucketed ordered scan, never a window over all rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.names import col, is_floating, is_integer, is_numeric, is_string, is_temporal, nan_to_null
from prepkit.operators import ordered

STRATEGIES = ("mean", "median", "mode", "zero", "default", "ffill", "bfill", "remove")


def missing_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """(rows, {column: non-null count}); NaN counts as missing."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(nan_to_null(col(f.name), f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)]
                 ).collect()[0]
    return row["__n"], {f.name: row[f"c{i}"] for i, f in enumerate(fields)}


def sparse_columns(df: DataFrame, threshold: float = 0.8, target: str | None = None,
                   counts: tuple[int, dict[str, int]] | None = None) -> list[str]:
    """Non-target columns whose non-null count is strictly below threshold * rows."""
    n, non_null = counts or missing_counts(df)
    return [c for c in df.columns if c != target and non_null[c] < n * threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8, target: str | None = None) -> DataFrame:
    dropped = sparse_columns(df, threshold, target)
    return df.select(*[col(c) for c in df.columns if c not in dropped])


def _truncate(value, dtype: T.DataType):
    if value is None:
        return None
    if is_integer(dtype):
        return int(math.trunc(value))
    return value


def mean_value(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    m = df.agg(F.avg(nan_to_null(col(column), dtype)).alias("m")).collect()[0]["m"]
    return _truncate(m, dtype)


def median_value(df: DataFrame, column: str):
    """Exact interpolated median; truncated toward zero for integer columns."""
    dtype = df.schema[column].dataType
    _, (med,) = ordered.exact_quantiles(df, nan_to_null(col(column), dtype).cast("double"), [0.5])
    return _truncate(med, dtype)


def mode_value(df: DataFrame, column: str):
    """Most frequent non-null value; the smallest value wins a tie."""
    dtype = df.schema[column].dataType
    v = nan_to_null(col(column), dtype)
    top = (df.select(v.alias("v")).where(F.col("v").isNotNull())
           .groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
           .orderBy(F.col("cnt").desc(), F.col("v").asc()).limit(1).collect())
    return top[0]["v"] if top else None


def fill_value(df: DataFrame, column: str, value) -> DataFrame:
    """Nulls (and NaN) of one column become ``value``; other values are unchanged."""
    if value is None:
        return df
    dtype = df.schema[column].dataType
    c = col(column)
    missing = c.isNull() | F.isnan(c) if is_floating(dtype) else c.isNull()
    return df.select(*[(F.when(missing, F.lit(value).cast(dtype)).otherwise(c).alias(x) if x == column
                        else col(x)) for x in df.columns])


def impute(df: DataFrame, column: str, strategy: str, order_by: str | None = None,
           default=None) -> DataFrame:
    """Fill one column with one strategy."""
    dtype = df.schema[column].dataType
    if strategy == "mean":
        return fill_value(df, column, mean_value(df, column))
    if strategy == "median":
        return fill_value(df, column, median_value(df, column))
    if strategy == "mode":
        return fill_value(df, column, mode_value(df, column))
    if strategy == "zero":
        return fill_value(df, column, 0)
    if strategy == "default":
        return fill_value(df, column, default)
    if strategy in ("ffill", "bfill"):
        if order_by is None:
            raise ValueError("directional fill needs order_by")
        return ordered.directional_fill(df, [column], order_by, backward=(strategy == "bfill"))
    if strategy == "remove":
        if is_temporal(dtype):
            raise ValueError("remove is not accepted for datetime columns")
        return drop_missing_rows(df, [column])
    raise ValueError(f"unknown strategy {strategy}; knn is not implemented")


def drop_missing_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are neither null nor NaN."""
    cond = F.lit(True)
    for c in columns:
        dtype = df.schema[c].dataType
        cond = cond & col(c).isNotNull()
        if is_floating(dtype):
            cond = cond & ~F.isnan(col(c))
    return df.where(cond)


def default_strategy(dtype: T.DataType, numeric_strategy="median", categorical_strategy="mode",
                     datetime_strategy="ffill") -> str:
    if is_temporal(dtype):
        return datetime_strategy
    if is_numeric(dtype):
        return numeric_strategy
    return categorical_strategy


def fill_missing(df: DataFrame, order_by: str | None = None, numeric_strategy: str = "median",
                 categorical_strategy: str = "mode", datetime_strategy: str = "ffill",
                 threshold: float = 0.8, target: str | None = None, default_date=None,
                 custom: Mapping[str, str] | None = None, only_custom: bool = False
                 ) -> tuple[DataFrame, list[tuple[str, int, str]]]:
    """The missing-value policy: drop sparse columns, then fill by type.

    Numeric columns first, then text and boolean, then datetime, each in
    schema order. Statistics come from the input, except that a ``remove``
    step changes what later columns see. Returns the table and one report
    row (column_name, missing, action) per input column.
    """
    for s in (numeric_strategy, categorical_strategy, datetime_strategy, *(custom or {}).values()):
        if s not in STRATEGIES:
            raise ValueError(f"unknown or unimplemented strategy {s}")
    n, non_null = missing_counts(df)
    dropped = sparse_columns(df, threshold, target, (n, non_null))
    report = {c: (c, n - non_null[c], "dropped") for c in dropped}
    out = df.select(*[col(c) for c in df.columns if c not in dropped])
    fields = [f for f in out.schema.fields if f.name != target]
    groups = ([f for f in fields if is_numeric(f.dataType)],
              [f for f in fields if is_string(f.dataType) or isinstance(f.dataType, T.BooleanType)],
              [f for f in fields if is_temporal(f.dataType)])
    fills: dict[str, object] = {}
    directional: dict[str, list[str]] = {"ffill": [], "bfill": []}

    def filled(rows: DataFrame) -> DataFrame:
        """Apply all fills decided so far."""
        rows = _apply_fills(rows, fills)
        fills.clear()
        for how, cols in directional.items():
            if cols:
                if order_by is None:
                    raise ValueError("directional fill needs order_by")
                rows = ordered.directional_fill(rows, cols, order_by, backward=(how == "bfill"))
                directional[how] = []
        return rows

    for group in groups:
        for f in group:
            c = f.name
            if custom and c in custom:
                strategy = custom[c]
            elif only_custom:
                continue
            else:
                strategy = default_strategy(f.dataType, numeric_strategy, categorical_strategy,
                                            datetime_strategy)
            missing = n - non_null[c]
            if missing == 0:
                report[c] = (c, 0, "none")
                continue
            report[c] = (c, missing, strategy)
            if strategy in ("ffill", "bfill"):
                directional[strategy].append(c)
            elif strategy == "remove":
                out = drop_missing_rows(filled(out), [c])
            elif strategy == "mean":
                fills[c] = mean_value(out, c)
            elif strategy == "median":
                fills[c] = median_value(out, c)
            elif strategy == "mode":
                fills[c] = mode_value(out, c)
            elif strategy == "zero":
                fills[c] = 0
            elif strategy == "default":
                fills[c] = default_date
    out = filled(out)
    for c in df.columns:
        report.setdefault(c, (c, n - non_null[c], "none" if n == non_null[c] else "skipped"))
    return out, [report[c] for c in df.columns]


def _apply_fills(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    if not fills:
        return df
    exprs = []
    for f in df.schema.fields:
        c = col(f.name)
        if f.name in fills and fills[f.name] is not None:
            missing = c.isNull() | F.isnan(c) if is_floating(f.dataType) else c.isNull()
            exprs.append(F.when(missing, F.lit(fills[f.name]).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)
