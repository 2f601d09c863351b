"""Exact-duplicate removal and its report.

Rows equal in every column (nulls equal) collapse with one hash aggregate on
all columns; the map-side partial aggregate collapses a heavily repeated row
before it is shuffled, so a hot duplicate group never lands whole in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.names import col


def remove_duplicates(df: DataFrame, order_by: str | None = None, keep: str = "first") -> DataFrame:
    """Distinct rows. With ``order_by``, keep the first (or last) position of each.

    Keeping a position only matters for the value of ``order_by`` itself,
    which is then excluded from the comparison.
    """
    if order_by is None:
        return df.dropDuplicates()
    data = [c for c in df.columns if c != order_by]
    pick = F.min if keep == "first" else F.max
    kept = df.groupBy(*[col(c) for c in data]).agg(pick(col(order_by)).alias(order_by))
    return kept.select(*[col(c) for c in df.columns])


def duplicate_report(df: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, removed and the column count, from one aggregate."""
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_cnt"))
    return groups.agg(F.sum("_cnt").cast("bigint").alias("rows_before"),
                      F.count(F.lit(1)).cast("bigint").alias("rows_after")).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("removed"),
        F.lit(len(df.columns)).cast("int").alias("columns"))
