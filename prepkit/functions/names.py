"""Column-name and type helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def q(name: str) -> str:
    """Back-quote a column name so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def type_name(dtype: T.DataType) -> str:
    """Spark's short type name, for example bigint, string or array<double>."""
    return dtype.simpleString()


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, type_name(f.dataType)) for f in df.schema.fields]


def is_integer(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.CharType, T.VarcharType))


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def is_atomic(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    """NaN counts as missing in every statistic, as null does."""
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def require_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")
