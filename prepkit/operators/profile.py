"""Column profiling: frequencies, text and moment statistics, name flags.

Every column is read on its own into rows of (column_name, value), and all
columns share one aggregate with a map-side part, so a hot value is counted
where it lies instead of being shipped. A task holds the values of one column
only, and the generated code stays short enough to be compiled, however wide
the table is. Different values are dealt out over more tasks as tables grow, so
that no task has to hold more of them. The results are a handful of numbers per
column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.names import col, is_atomic, is_floating, is_numeric, is_string, is_temporal

# Word lists for column-name flags. A flag is set when the lower-cased name
# contains any listed word as a plain substring.
TIME_TERMS = [
    'date', 'time', 'day', 'month', 'year', 'quarter', 'week', 'hour',
    'minute', 'second', 'timestamp', 'dt', 'period', 'datetime', 'created',
    'modified', 'updated', 'start', 'end', 'from', 'to', 'since', 'until',
    'expiry', 'exp', 'deadline', 'birth', 'dob', 'joined', 'left', 'duration',
    'elapsed', 'schedule', 'calendar', 'event_time', 'log_time', 'run_time',
    'recorded', 'registered', 'entry', 'exit', 'anniversary', 'epoch',
    'instantevent', 'session', 'timeline', 'occurrence',
]
INDICATOR_TERMS = [
    'is_', 'has_', 'flag', 'indicator', 'status', 'active', 'enabled',
    'count', 'total', 'sum', 'avg', 'mean', 'amount', 'balance', 'score',
    'ratio', 'rate', 'percentage', 'percent', 'number', 'num', 'cnt',
    'check', 'valid', 'invalid', 'exists', 'present', 'missing', 'deleted',
    'error', 'success', 'failure', 'complete', 'incomplete', 'approved',
    'rejected', 'verified', 'confirmed', 'locked', 'unlocked', 'returned',
    'used', 'unused', 'opted', 'optout', 'selected', 'chosen', 'cancelled',
    'min', 'max', 'median', 'stddev', 'variance', 'threshold', 'index',
    'level', 'delta', 'diff', 'gap', 'spread', 'weight', 'scorecard',
    'load', 'frequency', 'utilization', 'consumption', 'rateof', 'density',
    'revenue', 'profit', 'loss', 'margin', 'cost', 'expense', 'budget',
    'roi', 'investment', 'valuation', 'premium', 'penalty', 'fee', 'credit', 'debit',
    'signal', 'status_code', 'metric', 'reading', 'measure', 'value',
    'trend', 'health', 'quality', 'grade', 'rating', 'tier', 'risk',
]
DIMENSION_TERMS = [
    'id', 'category', 'type', 'group', 'segment', 'class', 'tier',
    'level', 'grade', 'rank', 'name', 'code', 'description', 'desc',
    'label', 'tag', 'bucket', 'cluster', 'zone', 'division', 'region',
    'location', 'state', 'area', 'district', 'province', 'country',
    'department', 'team', 'unit', 'section', 'batch', 'line',
    'brand', 'model', 'series', 'variant', 'sku', 'item', 'product',
    'service', 'module', 'feature', 'component', 'asset', 'portfolio',
    'user', 'customer', 'client', 'account', 'profile', 'subscriber',
    'role', 'membership', 'plan', 'tier', 'level', 'access',
    'industry', 'sector', 'category_code', 'class_code', 'license',
    'make', 'build', 'vehicle', 'version', 'edition',
    'tag', 'dimension', 'factor', 'variable', 'attribute', 'field',
    'indicator', 'reference', 'taxonomy', 'key', 'option',
]

YEAR_PATTERN = r"\b(19|20)\d{2}\b"
# Digest long text before counting so the shuffle stays narrow; the marker
# keeps a digest from ever equalling a stored short value.
_LONG_TEXT = 64


def value_repr(c: Column, dtype: T.DataType) -> Column:
    """A string that is equal exactly when the values are equal.

    NaN counts as missing; -0.0 and 0.0 are one value; long text is
    represented by its SHA-256 digest.
    """
    if is_floating(dtype):
        c = F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
        return c.cast("string")
    if is_string(dtype):
        return F.when(F.length(c) > _LONG_TEXT, F.concat(F.lit("\u0001\u0001"), F.sha2(c, 256))).otherwise(c)
    return c.cast("string")


def plain_columns(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, so that they can be profiled like other columns."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(*[F.to_json(col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else col(f.name)
                       for f in df.schema.fields])


def column_by_column(df: DataFrame, values: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """(column_name, ...): for each column in ``values`` its expressions, over the rows where it is not null."""
    return reduce(DataFrame.unionByName, [df.where(col(c).isNotNull()).select(F.lit(c).alias("column_name"), *[e.alias(n) for n, e in named.items()])
                                          for c, named in values.items()])


#: Rows and bytes that are counted at a time where they lie, and different values that one task puts together.
COUNTED_ROWS = 1 << 17
COUNTED_BYTES = 32 << 20
VALUES_PER_TASK = 1_000_000


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive batches put together, so that more rows are counted at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= COUNTED_ROWS or sum(b.nbytes for b in held) >= COUNTED_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(column_name, value, cnt) of the rows of several batches at a time."""
    for rows in gathered(batches):
        groups = rows.group_by(["column_name", "value"], use_threads=False).aggregate([([], "count_all")])
        yield from groups.select(["column_name", "value", "count_all"]).rename_columns(["column_name", "value", "cnt"]).to_batches()


def frequency_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, cnt) for every distinct non-null value of each column."""
    values = {f.name: {"value": value_repr(col(f.name), f.dataType)} for f in df.schema.fields
              if is_atomic(f.dataType) and (columns is None or f.name in columns)}
    if not values:
        return df.sparkSession.createDataFrame([], "column_name string, value string, cnt bigint")
    tasks = -(-df.count() * len(values) // VALUES_PER_TASK)
    return (column_by_column(df, values).where(F.col("value").isNotNull())
            .mapInArrow(_counted, "column_name string, value string, cnt bigint")
            .repartition(max(1, tasks), "column_name", "value")
            .groupBy("column_name", "value").agg(F.sum("cnt").alias("cnt")))


def frequency_summary(freq: DataFrame) -> DataFrame:
    """Per column: distinct, non_null, top count, the two extreme values and entropy terms."""
    return freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.sum("cnt").alias("non_null"),
        F.max("cnt").alias("top_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.col("cnt") * F.log2(F.col("cnt"))).alias("cnt_log2_cnt"),
    )


def distinct_summary(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Distinct and non-null counts per column; with two or fewer values, the values."""
    rows = frequency_summary(frequency_table(df, columns)).collect()
    out = {c: {"distinct": 0, "non_null": 0, "values": [], "top_count": 0} for c in columns}
    for r in rows:
        vals = [v for v in {r["min_value"], r["max_value"]} if v is not None] if r["distinct"] <= 2 else []
        out[r["column_name"]] = {"distinct": r["distinct"], "non_null": r["non_null"], "values": vals,
                                 "top_count": r["top_count"]}
    return out


def _entropy(m: Column, s: Column, log) -> Column:
    """Shannon entropy from m = sum(cnt) and s = sum(cnt * log2(cnt))."""
    h2 = F.log2(m) - s / m
    return h2 if log == 2 else h2 * F.log(F.lit(2.0))


def profile_frequencies(df: DataFrame) -> DataFrame:
    """nunique, unique_ratio (over all rows), most_freq_ratio, base-2 entropy, is_binary."""
    n = df.count()
    s = frequency_summary(frequency_table(df))
    order = _order_frame(df)
    return (s.join(order, "column_name")
            .select("column_name", F.col("distinct").alias("nunique"),
                    (F.col("distinct") / F.lit(n)).alias("unique_ratio"),
                    (F.col("top_count") / F.col("non_null")).alias("most_freq_ratio"),
                    F.when(F.col("distinct") <= 1, F.lit(0.0))
                    .otherwise(_entropy(F.col("non_null"), F.col("cnt_log2_cnt"), 2)).alias("entropy"),
                    (F.col("distinct") == 2).alias("is_binary"), "_pos")
            .orderBy("_pos").drop("_pos"))


def _order_frame(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(f.name, i) for i, f in enumerate(df.schema.fields)],
                                 "column_name string, _pos int")


def profile_text(df: DataFrame) -> DataFrame:
    """avg_str_len and contains_year_in_values for text columns; 0 and false otherwise.

    The year test looks at the whole column.
    """
    values = {f.name: {"length": F.length(col(f.name)), "year": col(f.name).rlike(YEAR_PATTERN)} if is_string(f.dataType)
              else {"length": F.lit(0), "year": F.lit(False)} for f in df.schema.fields if is_atomic(f.dataType)}
    return column_by_column(df, values).groupBy("column_name").agg(
        F.avg("length").alias("avg_str_len"), F.bool_or("year").alias("contains_year_in_values"))


def moment_columns(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    return F.when(F.isnan(c.cast("double")), F.lit(None)).otherwise(c.cast("double"))


def smallest_values(df: DataFrame, values: Mapping[str, Column]) -> dict[str, float]:
    """The smallest value of each expression, 0 where there is none.

    Moments of values less their minimum keep their precision when all values
    are large, as ids are.
    """
    if not values:
        return {}
    row = df.agg(*[F.min(v).alias(f"v{i}") for i, v in enumerate(values.values())]).first()
    return {c: low if (low := row[f"v{i}"]) is not None and abs(low) < float("inf") else 0.0
            for i, c in enumerate(values)}


def moments(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """(column_name, m, mean, std, skew, kurtosis, zeros) of the numbers that ``values`` has for each column.

    ``m`` numbers are not null and ``zeros`` of them are 0. A column without any value has no row.
    """
    low = smallest_values(df, values)
    x = F.col("x") - F.col("low")
    return (column_by_column(df, {c: {"x": v, "low": F.lit(float(low[c]))} for c, v in values.items()})
            .groupBy("column_name", "low").agg(F.count("x").alias("m"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.skewness(x).alias("skew"),
                                               F.kurtosis(x).alias("kurtosis"), F.count_if(F.col("x") == 0).alias("zeros"))
            .withColumn("mean", F.col("mean") + F.col("low")).drop("low"))


def profile_moments(df: DataFrame) -> DataFrame:
    """mean, sample std, population skew and excess kurtosis of numeric columns.

    Needs more than 2 non-null values; skew and kurtosis are 0 unless
    std > 1e-8. Other columns get 0 in all four.
    """
    values = {f.name: moment_columns(col(f.name), f.dataType) if is_numeric(f.dataType) or isinstance(f.dataType, T.BooleanType)
              else F.lit(None).cast("double") for f in df.schema.fields if is_atomic(f.dataType)}
    enough = F.col("m") > 2
    shape = enough & (F.col("std") > 1e-8)
    return moments(df, values).select("column_name", *[
        F.coalesce(F.when(needed, F.col(k)), F.lit(0.0)).alias(k)
        for k, needed in (("mean", enough), ("std", enough), ("skew", shape), ("kurtosis", shape))])


def _terms_hit(name: str, terms: list[str]) -> bool:
    low = name.lower()
    return any(t in low for t in terms)


def type_flags(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = []
    for f in df.schema.fields:
        d = f.dataType
        rows.append((f.name, bool(is_numeric(d) or isinstance(d, T.BooleanType)), bool(is_string(d)),
                     isinstance(d, T.BooleanType), bool(is_temporal(d)),
                     _terms_hit(f.name, TIME_TERMS), _terms_hit(f.name, INDICATOR_TERMS),
                     _terms_hit(f.name, DIMENSION_TERMS), len(rows)))
    return spark.createDataFrame(rows, "column_name string, is_numeric boolean, is_object boolean, "
                                       "is_bool boolean, is_datetime boolean, contains_time_term boolean, "
                                       "contains_indicator_term boolean, contains_dimension_term boolean, "
                                       "_pos int")


FEATURE_COLUMNS = ["nunique", "unique_ratio", "most_freq_ratio", "entropy", "is_binary", "avg_str_len",
                   "contains_year_in_values", "mean", "std", "skew", "kurtosis", "is_numeric", "is_object",
                   "is_bool", "is_datetime", "contains_time_term", "contains_indicator_term",
                   "contains_dimension_term"]


def column_features(df: DataFrame) -> DataFrame:
    """The 18 features per column with a non-null value."""
    spark = df.sparkSession
    freq = profile_frequencies(df)
    text = profile_text(df)
    moments = profile_moments(df)
    flags = type_flags(spark, df)
    return (freq.join(text, "column_name").join(moments, "column_name").join(flags, "column_name")
            .orderBy("_pos").select("column_name", *FEATURE_COLUMNS))


NUMERIC_FEATURES = ["nunique", "unique_ratio", "most_freq_ratio", "entropy", "avg_str_len", "mean", "std",
                    "skew", "kurtosis"]
FLAG_FEATURES = ["is_binary", "contains_year_in_values", "is_numeric", "is_object", "is_bool", "is_datetime",
                 "contains_time_term", "contains_indicator_term", "contains_dimension_term"]


def scale_features(features: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Min-max scale numeric features and code flags 0/1, refitted per table.

    Null and infinite values become 0 first; a constant feature becomes 0.
    With ``group_by`` (for example table_name) each group is scaled on its
    own, through one grouped aggregate joined back on the group keys.
    """
    # The feature table has one row per column: caching it is cheap and saves
    # recomputing the profile for the bounds and for the projection.
    clean = features.select(
        *group_by, "column_name",
        *[F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
                 | (F.abs(F.col(c).cast("double")) == float("inf")), F.lit(0.0))
          .otherwise(F.col(c).cast("double")).alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in FLAG_FEATURES]).cache()
    bounds = clean.groupBy(*group_by).agg(*[F.min(c).alias(f"_lo_{c}") for c in NUMERIC_FEATURES],
                                          *[F.max(c).alias(f"_hi_{c}") for c in NUMERIC_FEATURES])
    if group_by:
        # One row per table in the bounds: a bounded broadcast.
        joined = clean.join(F.broadcast(bounds), list(group_by))
    else:
        b = bounds.collect()[0]
        joined = clean.select("*", *[F.lit(b[k]).alias(k) for k in bounds.columns])
    return joined.select(
        *group_by, "column_name",
        *[F.coalesce(F.try_divide(F.col(c) - F.col(f"_lo_{c}"), F.col(f"_hi_{c}") - F.col(f"_lo_{c}")),
                     F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *FLAG_FEATURES)
