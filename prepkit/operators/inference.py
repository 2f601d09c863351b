"""Type and role inference for text-heavy tables (the fixed test cascade).

Every test for every column is computed in one aggregate over the table
(``count_if`` per layout, ``bool_or`` for the entry patterns) plus the
shared value-count pass for distinct counts, so a wide table costs two
scans whatever its width. Decisions are then taken on the small summary
and applied as one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions import parsing as P
from prepkit.functions.names import col, is_atomic, is_numeric, is_string, is_temporal
from prepkit.operators.profile import distinct_summary

DATE_THRESHOLD = 0.75
NUMERIC_THRESHOLD = 0.8
CATEGORY_THRESHOLD = 0.1
IDENTIFIER_THRESHOLD = 0.6


@dataclass
class ColumnInference:
    column_name: str
    role: str
    data_type: str
    date_format: str | None = None
    datetime_entered: bool = False
    date_ratio: float | None = None
    numeric_ratio: float = 0.0
    distinct_values: int = 0
    non_null: int = 0
    is_boolean: bool = False
    identifier_entered: bool = False
    is_identifier: bool = False
    is_low_cardinality: bool = False


def _layouts():
    out = [(name, fmt) for name, fmt in P.INFERENCE_LAYOUTS]
    out.append(("generic", None))
    return out


def inference_summary(df: DataFrame, date_threshold: float = DATE_THRESHOLD,
                      num_threshold: float = NUMERIC_THRESHOLD, cat_threshold: float = CATEGORY_THRESHOLD,
                      ident_threshold: float = IDENTIFIER_THRESHOLD) -> list[ColumnInference]:
    """Run every test on every column and take the first outcome that applies."""
    fields = [f for f in df.schema.fields if is_atomic(f.dataType)]
    text = [f.name for f in fields if is_string(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(text):
        x = col(c)
        aggs.append(F.bool_or(x.rlike(P.DATE_VALUE_PATTERN)).alias(f"d{i}"))
        for j, (_, fmt) in enumerate(_layouts()):
            parsed = P.parse_timestamp(x, fmt) if fmt else P.parse_timestamp_any(x)
            aggs.append(F.count_if(parsed.isNotNull()).alias(f"f{i}_{j}"))
        aggs.append(F.count_if(P.parse_decimal(x).isNotNull()).alias(f"num{i}"))
        aggs.append(F.bool_and(F.when(x.isNotNull(), x.rlike(P.IDENTIFIER_PATTERN))).alias(f"id{i}"))
    row = df.agg(*aggs).collect()[0]
    n = row["__n"]
    distinct = distinct_summary(df, [f.name for f in fields])
    out = []
    for f in fields:
        c = f.name
        d = distinct[c]
        info = ColumnInference(c, "unclassified", f.dataType.simpleString(),
                               distinct_values=d["distinct"], non_null=d["non_null"])
        ratio = d["distinct"] / d["non_null"] if d["non_null"] else None
        info.identifier_entered = ratio is not None and (ratio > ident_threshold or ratio == 1)
        info.is_low_cardinality = ratio is not None and ratio < cat_threshold
        vals = d.get("values") or []
        info.is_boolean = d["distinct"] == 2 and all(v in P.BOOLEAN_WORDS for v in vals)
        if c in text:
            i = text.index(c)
            info.numeric_ratio = row[f"num{i}"] / n if n else 0.0
            info.is_identifier = info.identifier_entered and bool(row[f"id{i}"])
            name_hit = any(w in c.lower() for w in P.DATE_NAME_WORDS)
            info.datetime_entered = bool(name_hit or row[f"d{i}"])
            if info.datetime_entered:
                best = 0.0
                for j, (fmt_name, _) in enumerate(_layouts()):
                    r = row[f"f{i}_{j}"] / n if n else 0.0
                    best = max(best, r)
                    if r > date_threshold:
                        info.date_format, info.date_ratio = fmt_name, r
                        break
                if info.date_format is None:
                    info.date_ratio = best
            info.role, info.data_type = _text_role(info, num_threshold)
        else:
            info.role, info.data_type = _native_role(f.dataType, info)
        out.append(info)
    return out


def _text_role(info: ColumnInference, num_threshold: float) -> tuple[str, str]:
    if info.non_null == 0:
        return "unclassified", "string"
    if info.datetime_entered:
        return ("datetime", "timestamp_ntz") if info.date_format else ("categorical", "string")
    if info.numeric_ratio > num_threshold:
        return "continuous", "double"
    if info.is_boolean:
        return "boolean", "boolean"
    if info.identifier_entered:
        return ("identifier", "string") if info.is_identifier else ("unclassified", "string")
    return "categorical", "string"


def _native_role(dtype: T.DataType, info: ColumnInference) -> tuple[str, str]:
    name = dtype.simpleString()
    if isinstance(dtype, T.BooleanType):
        return "boolean", name
    if is_temporal(dtype):
        return "datetime", name
    if is_numeric(dtype):
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) and info.identifier_entered:
            return "identifier", name
        return "continuous", name
    return "unclassified", name


def convert_inferred(df: DataFrame, summary: list[ColumnInference]) -> DataFrame:
    """Apply the inferred storage types as one projection."""
    by_name = {s.column_name: s for s in summary}
    layouts = dict(P.INFERENCE_LAYOUTS)
    exprs = []
    for f in df.schema.fields:
        s = by_name.get(f.name)
        x = col(f.name)
        if s is None or not is_string(f.dataType):
            exprs.append(x)
            continue
        if s.role == "datetime":
            fmt = layouts.get(s.date_format)
            e = P.parse_timestamp(x, fmt) if fmt else P.parse_timestamp_any(x)
        elif s.role == "continuous":
            e = P.parse_decimal(x)
        elif s.role == "boolean":
            e = F.when(x.isin(*P.TRUE_WORDS), True).when(x.isNotNull(), False)
        else:
            e = x
        exprs.append(e.alias(f.name))
    return df.select(*exprs)


def detect_data_types(df: DataFrame, **thresholds) -> tuple[DataFrame, list[ColumnInference]]:
    """Infer roles and storage types; return the converted table and the report rows."""
    summary = inference_summary(df, **thresholds)
    return convert_inferred(df, summary), summary
