"""Column reshaping and formatting: each function maps a DataFrame to a DataFrame.

All of them are single projections of built-in expressions (no Python UDF),
so they fuse into the scan's code-generated stage and cost no shuffle. The
two that depend on row order (:func:`split_half`) use a distributed order
statistic instead of a global window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions import parsing as P
from prepkit.functions.names import col, is_integer, is_numeric, is_string, is_temporal, require_columns
from prepkit.operators import ordered


def _replace(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Replace one column in place, keeping column order."""
    return df.select(*[(expr.alias(c) if c == name else col(c)) for c in df.columns])


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename several columns at once; swaps work because all renames are simultaneous."""
    require_columns(df, mapping.keys())
    return df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])


def duplicate_column(df: DataFrame, column: str, new_name: str | None = None) -> DataFrame:
    require_columns(df, [column])
    new_name = new_name or f"{column}_copy"
    if new_name in df.columns:
        raise ValueError(f"column {new_name} already exists")
    return df.select("*", col(column).alias(new_name))


def drop_columns(df: DataFrame, columns: Sequence[str], target: str | None = None) -> DataFrame:
    """Drop listed columns, skipping unknown names and the target."""
    present = [c for c in columns if c in df.columns and c != target]
    if not present:
        raise ValueError("none of the listed columns can be dropped")
    return df.select(*[col(c) for c in df.columns if c not in present])


def cast_numeric(df: DataFrame, column: str, to: str = "float") -> DataFrame:
    """Lenient text-to-number conversion; unparseable values become null.

    ``float`` gives double. ``int`` gives bigint when every parsed value is
    whole, else double. Converting a column to its own type changes nothing.
    """
    require_columns(df, [column])
    dtype = _dtype(df, column)
    if to not in ("int", "float"):
        raise ValueError(f"unknown numeric type {to}")
    if to == "float" and isinstance(dtype, T.DoubleType):
        return df
    if to == "int" and is_integer(dtype):
        return df
    parsed = parse_numeric_expr(col(column), dtype)
    if to == "int":
        frac = df.agg(F.bool_or(parsed != F.floor(parsed)).alias("f")).collect()[0]["f"]
        if not frac:
            return _replace(df, column, parsed.cast("bigint"))
    return _replace(df, column, parsed)


def parse_numeric_expr(c: Column, dtype: T.DataType) -> Column:
    if is_numeric(dtype):
        return c.cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    return P.parse_decimal(c)


def cast_datetime(df: DataFrame, column: str, layouts: Sequence[str] = P.GENERIC_DATETIME_LAYOUTS) -> DataFrame:
    """Lenient conversion to a zone-less timestamp with the first fitting layout."""
    require_columns(df, [column])
    dtype = _dtype(df, column)
    if isinstance(dtype, T.TimestampNTZType):
        return df
    if is_temporal(dtype):
        return _replace(df, column, col(column).cast("timestamp_ntz"))
    return _replace(df, column, P.parse_timestamp_any(col(column), layouts))


def cast_boolean(df: DataFrame, column: str) -> DataFrame:
    """Two-valued column to boolean: True/1 give true, False/0 false, others null."""
    require_columns(df, [column])
    distinct = df.agg(F.count_distinct(col(column)).alias("n")).collect()[0]["n"]
    if distinct != 2:
        raise ValueError(f"column {column} has {distinct} distinct values, boolean needs exactly 2")
    dtype = _dtype(df, column)
    c = col(column)
    if isinstance(dtype, T.BooleanType):
        return df
    if is_numeric(dtype):
        expr = F.when(c == 1, True).when(c == 0, False)
    else:
        expr = F.when(c.isin("True", "1"), True).when(c.isin("False", "0"), False)
    return _replace(df, column, expr.cast("boolean"))


def words_to_boolean(df: DataFrame, column: str, true: Sequence[str] = ("True", "1"),
                     false: Sequence[str] = ("False", "0")) -> DataFrame:
    """True and false for the listed words, compared exactly; null for anything else."""
    require_columns(df, [column])
    text = col(column).cast("string")
    return _replace(df, column, F.when(text.isin(*true), True).when(text.isin(*false), False))


def cast_string(df: DataFrame, column: str) -> DataFrame:
    """To text; timestamps are written yyyy-MM-dd HH:mm:ss."""
    require_columns(df, [column])
    dtype = _dtype(df, column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _replace(df, column, F.date_format(col(column), "yyyy-MM-dd HH:mm:ss"))
    return _replace(df, column, col(column).cast("string"))


DATETIME_PARTS = ("Year", "Month", "Day", "Hour", "Minute", "Second", "Week", "DayOfWeek",
                  "Quarter", "DayOfYear", "IsLeapYear")


def _part(ts: Column, part: str) -> Column:
    y = F.year(ts)
    return {
        "Year": y, "Month": F.month(ts), "Day": F.dayofmonth(ts), "Hour": F.hour(ts),
        "Minute": F.minute(ts), "Second": F.second(ts), "Week": F.weekofyear(ts),
        "DayOfWeek": F.weekday(ts), "Quarter": F.quarter(ts), "DayOfYear": F.dayofyear(ts),
        "IsLeapYear": ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0),
    }[part]


def datetime_parts(df: DataFrame, columns: Mapping[str, Sequence[str]] | Sequence[str],
                   keep_original: bool = True) -> DataFrame:
    """Append calendar and clock parts named ``<col>_<Part>``.

    Week is the ISO week, DayOfWeek counts Monday as 0. Text columns are
    parsed first with the generic layouts.
    """
    spec = columns if isinstance(columns, Mapping) else {c: DATETIME_PARTS for c in columns}
    require_columns(df, spec.keys())
    extra = []
    for c, parts in spec.items():
        dtype = _dtype(df, c)
        ts = col(c) if is_temporal(dtype) else P.parse_timestamp_any(col(c))
        for p in parts:
            if p not in DATETIME_PARTS:
                raise ValueError(f"unknown datetime part {p}")
            e = _part(ts, p)
            extra.append((e if p == "IsLeapYear" else e.cast("int")).alias(f"{c}_{p}"))
    kept = [col(c) for c in df.columns if keep_original or c not in spec]
    return df.select(*kept, *extra)


def combine_date_time(df: DataFrame, date_col: str, time_col: str, new_name: str | None = None,
                      keep_original: bool = True) -> DataFrame:
    """Timestamp from the date of one column and the HH:MM:SS time of another."""
    require_columns(df, [date_col, time_col])
    new_name = new_name or f"{date_col}_{time_col}"
    d = col(date_col)
    if not is_temporal(_dtype(df, date_col)):
        d = P.parse_timestamp_any(d)
    t = col(time_col)
    if is_temporal(_dtype(df, time_col)):
        t = F.date_format(t, "HH:mm:ss")
    else:
        t = P.strip_text(t)
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)
    expr = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    kept = [col(c) for c in df.columns if keep_original or c not in (date_col, time_col)]
    return df.select(*kept, expr.alias(new_name))


ARITHMETIC = ("add", "subtract", "multiply", "divide")


def combine_columns(df: DataFrame, col1: str, col2: str, operation: str, new_name: str | None = None,
                    keep_original: bool = True) -> DataFrame:
    """Arithmetic on two numeric columns, or ``concat`` of two text columns.

    Division by zero gives null; concatenation keeps null as null.
    """
    require_columns(df, [col1, col2])
    a, b = col(col1), col(col2)
    ta, tb = _dtype(df, col1), _dtype(df, col2)
    if operation == "concat":
        if not (is_string(ta) and is_string(tb)):
            raise ValueError("concat needs two text columns")
        expr = F.concat(a, F.lit(" "), b)
    elif operation in ARITHMETIC:
        if not (is_numeric(ta) and is_numeric(tb)):
            raise ValueError(f"{operation} needs two numeric columns")
        if operation == "add":
            expr = a + b
        elif operation == "subtract":
            expr = a - b
        elif operation == "multiply":
            expr = a * b
        else:
            expr = F.when(b == 0, F.lit(None)).otherwise(a.cast("double") / b.cast("double"))
    else:
        raise ValueError(f"unknown operation {operation}")
    new_name = new_name or f"{col1}_{operation}_{col2}"
    kept = [col(c) for c in df.columns if keep_original or c not in (col1, col2)]
    return df.select(*kept, expr.alias(new_name))


def split_delimiter(df: DataFrame, column: str, delimiter: str, new_names: Sequence[str] | None = None,
                    keep_original: bool = True) -> DataFrame:
    """Split at the first literal ``delimiter``; Part2 keeps the remainder or is null."""
    require_columns(df, [column])
    if not delimiter:
        raise ValueError("delimiter must not be empty")
    n1, n2 = new_names or (f"{column}_Part1", f"{column}_Part2")
    c = col(column).cast("string")
    pos = F.locate(delimiter, c)
    part1 = F.when(pos > 0, F.substr(c, F.lit(1), pos - 1)).otherwise(c)
    part2 = F.when(pos > 0, F.substr(c, pos + F.lit(len(delimiter))))
    kept = [col(x) for x in df.columns if keep_original or x != column]
    return df.select(*kept, part1.alias(n1), part2.alias(n2))


def split_half(df: DataFrame, column: str, order_by: str, new_names: Sequence[str] | None = None,
               keep_original: bool = True) -> DataFrame:
    """Split a column by row position along a unique ``order_by``.

    The first floor(n / 2) rows fill Part1, the rest Part2. The boundary is
    one exact order statistic of the order key, so no window over all rows.
    """
    require_columns(df, [column, order_by])
    n1, n2 = new_names or (f"{column}_Part1", f"{column}_Part2")
    n = df.count()
    first = ordered.first_rows_flag(df, order_by, n // 2)
    dtype = _dtype(df, column)
    c = col(column)
    kept = [col(x) for x in df.columns if keep_original or x != column]
    return df.select(*kept, F.when(first, c).cast(dtype).alias(n1),
                     F.when(~first, c).cast(dtype).alias(n2))


# Characters kept by special-character removal: Unicode letters, numbers,
# underscore and white space.
SPECIAL_CHARACTERS = r"(?U)[^\p{L}\p{N}_\s]"


def remove_special_characters(df: DataFrame, spec: Mapping[str, Mapping] | Sequence[str]) -> DataFrame:
    """Replace special characters, or listed ones, in text columns.

    ``spec`` maps a column to ``{"characters_to_remove": "all" or [chars],
    "replace_with": text}``; a plain list of columns means all, with ''.
    """
    if not isinstance(spec, Mapping):
        spec = {c: {"characters_to_remove": "all", "replace_with": ""} for c in spec}
    require_columns(df, spec.keys())
    out = df
    for c, opts in spec.items():
        if not is_string(_dtype(df, c)):
            raise ValueError(f"column {c} is not text")
        chars = opts.get("characters_to_remove", "all")
        repl = opts.get("replace_with", "")
        if chars == "all":
            pattern = SPECIAL_CHARACTERS
        else:
            pattern = "[" + "".join("\\" + ch if not ch.isalnum() else ch for ch in chars) + "]"
        repl = repl.replace("\\", "\\\\").replace("$", "\\$")
        out = _replace(out, c, F.regexp_replace(col(c), pattern, repl))
    return out


def add_affix(df: DataFrame, spec: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """Add ``text`` as a ``prefix`` or ``suffix`` with a separator; null stays null."""
    require_columns(df, spec.keys())
    out = df
    for c, (text, position, sep) in spec.items():
        if position == "prefix":
            expr = F.concat(F.lit(text), F.lit(sep), col(c).cast("string"))
        elif position == "suffix":
            expr = F.concat(col(c).cast("string"), F.lit(sep), F.lit(text))
        else:
            raise ValueError(f"position must be prefix or suffix, not {position}")
        out = _replace(out, c, expr)
    return out


def capitalize(c: Column) -> Column:
    """First character upper case, the rest lower case, for the whole value."""
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def format_text(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """lower, upper, capitalize, strip (both ends) or stripall (all white space).

    Unknown and non-text columns are skipped.
    """
    out = df
    for c, how in spec.items():
        if c not in df.columns or not is_string(_dtype(df, c)):
            continue
        x = col(c)
        if how == "lower":
            e = F.lower(x)
        elif how == "upper":
            e = F.upper(x)
        elif how == "capitalize":
            e = capitalize(x)
        elif how == "strip":
            e = P.strip_text(x)
        elif how == "stripall":
            e = F.coalesce(F.regexp_replace(x, r"(?U)\s", ""), F.lit(""))
        else:
            raise ValueError(f"unknown text format {how}")
        out = _replace(out, c, e)
    return out


def fixed_decimals(df: DataFrame, columns: Sequence[str], decimal_places: int = 2,
                   as_text: bool = False) -> DataFrame:
    """Round to ``decimal_places`` with halves to even on the scaled value.

    With ``as_text`` the result is zero-padded text instead of a number.
    """
    require_columns(df, columns)
    scale = float(10 ** decimal_places)
    out = df
    for c in columns:
        rounded = F.rint(col(c).cast("double") * scale) / scale
        if as_text:
            rounded = F.format_string(f"%.{decimal_places}f", rounded)
        out = _replace(out, c, rounded)
    return out
