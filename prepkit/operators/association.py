"""Association statistics between columns and statistical target scoring.

Pairs of columns are handled together: each family of tests (Pearson for
two numeric columns, chi-square for two categorical, one-way ANOVA for one
of each) runs all its pairs together. Pairs of columns with few levels are
counted where the rows lie, and only distinct cells are shuffled. Where a column
has many levels, as times do, its rows are shuffled once by level with all the
columns it is paired with. Each unordered pair is tested once; p-values are
computed on the executors (:mod:`prepkit.functions.distributions`).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions import distributions as D
from prepkit.functions.names import col, is_atomic, is_floating, is_integer, is_numeric, nan_to_null
from prepkit.operators import ordered
from prepkit.operators.profile import column_by_column, frequency_summary, frequency_table, moments

MISSING_TEXT = "missing_value"


def is_numeric_role(dtype: T.DataType) -> bool:
    """Numbers and booleans are numeric; everything else, timestamps included, is categorical."""
    return is_numeric(dtype) or isinstance(dtype, T.BooleanType)


def numeric_value(c: Column, dtype: T.DataType) -> Column:
    x = c.cast("double")
    if is_floating(dtype):
        x = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(x)
    return x


def category_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


# ------------------------------------------------------------------ single columns

def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - mean) / population sd per column, or 0 when sd is 0; nulls and NaN become null."""
    vals = {c: numeric_value(col(c), df.schema[c].dataType) for c in columns}
    row = df.agg(*[F.avg(v).alias(f"m_{i}") for i, v in enumerate(vals.values())],
                 *[F.stddev_pop(v).alias(f"s_{i}") for i, v in enumerate(vals.values())]).collect()[0]
    exprs = []
    names = list(vals)
    for c in df.columns:
        if c in vals:
            i = names.index(c)
            m, s = row[f"m_{i}"], row[f"s_{i}"]
            v = vals[c]
            e = F.when(v.isNull(), F.lit(None).cast("double")).otherwise(
                (v - F.lit(m)) / F.lit(s) if s else F.lit(0.0))
            exprs.append(e.alias(c))
        else:
            exprs.append(col(c))
    return df.select(*exprs)


def distribution_stats(df: DataFrame) -> DataFrame:
    """Per column over its non-null values: n_unique, unique_ratio, is_binary,
    natural-log entropy; for numeric columns std_dev, skewness (m > 2),
    kurtosis (m > 3) and zero_fraction."""
    fields = [f for f in df.schema.fields if is_atomic(f.dataType)]
    s = frequency_summary(frequency_table(df))
    spark = df.sparkSession
    values = {f.name: numeric_value(col(f.name), f.dataType) for f in fields if is_numeric_role(f.dataType)}
    if values:
        m = F.col("m")
        numbers = moments(df, values).select(
            "column_name", F.col("std").alias("std_dev"), F.when(m > 2, F.col("skew")).alias("skewness"),
            F.when(m > 3, F.col("kurtosis")).alias("kurtosis"), F.when(m > 0, F.col("zeros") / m).alias("zero_fraction"))
    else:
        numbers = spark.createDataFrame([], "column_name string, std_dev double, skewness double, "
                                            "kurtosis double, zero_fraction double")
    order = spark.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "column_name string, _pos int")
    return (s.join(order, "column_name").join(numbers, "column_name", "left")
            .select("column_name", F.col("distinct").alias("n_unique"),
                    (F.col("distinct") / F.col("non_null")).alias("unique_ratio"),
                    (F.col("distinct") == 2).alias("is_binary"),
                    F.when(F.col("distinct") <= 1, F.lit(0.0)).otherwise(
                        (F.log2("non_null") - F.col("cnt_log2_cnt") / F.col("non_null")) * F.log(F.lit(2.0))
                    ).alias("entropy"),
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                      for c in ("std_dev", "skewness", "kurtosis", "zero_fraction")], "_pos")
            .orderBy("_pos").drop("_pos"))


#: Up to this many levels, a category is handled where its rows lie; with more, they are shuffled by level.
MANY_LEVELS = 1_000

#: Texts that hold more than this share of the rows are coded in place, at most 100 in a column.
FREQUENT_SHARE = 0.01


def encode_columns(df: DataFrame) -> DataFrame:
    """Every column as a number, for model features.

    All-null columns are dropped. Numeric and boolean columns become double
    with nulls set to the exact median. Other columns become text (null as
    ``missing_value``) coded 0..k-1 in code-point order. Where a column has many,
    frequent texts get their code from a short list and only the others from a
    join, so that no task holds all rows with one text.
    """
    fields = [f for f in df.schema.fields if is_atomic(f.dataType)]
    values = {f.name: (numeric_value if is_numeric_role(f.dataType) else category_value)(col(f.name), f.dataType) for f in fields}
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(col(f.name)).alias(f"n{i}") for i, f in enumerate(fields)],
                    *[F.count(v).alias(f"v{i}") for i, v in enumerate(values.values())]).first()
    keep, texts = [], []
    for i, f in enumerate(fields):
        if not counts[f"n{i}"]:
            continue
        value = values[f.name]
        if not is_numeric_role(f.dataType):
            texts.append(f.name)
            value = F.coalesce(value, F.lit(MISSING_TEXT))
        elif counts[f"v{i}"] < counts["rows"]:
            _, (median,) = ordered.exact_quantiles(df, value, [0.5])
            value = F.coalesce(value, F.lit(median).cast("double"))
        keep.append(value.alias(f.name))
    out = df.select(*keep)
    if not texts:
        return out
    found = (out.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), col(c).alias("v")) for c in texts])).alias("e"))
             .groupBy("e.c", "e.v").agg(F.count(F.lit(1)).alias("rows"))).cache()
    distinct = {r["c"]: r["n"] for r in found.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    few = [c for c, n in distinct.items() if n <= MANY_LEVELS]
    listed: dict[str, list[str]] = {c: [] for c in distinct}
    for r in found.where(F.col("c").isin(few) | (F.col("rows") >= FREQUENT_SHARE * counts["rows"])).select("c", "v").collect():
        listed[r["c"]].append(r["v"])
    found.unpersist()
    for c, n in distinct.items():
        out = _with_listed_codes(out, c, listed[c]) if 100 < n <= MANY_LEVELS else _with_codes(out, c, sorted(listed[c], key=str.encode), n)
    return out


def _with_listed_codes(df: DataFrame, name: str, texts: list[str]) -> DataFrame:
    """Replace the texts of a column by their places in ``texts``, all that it has, in code-point order; no row is moved."""
    codes = df.sparkSession.createDataFrame([(v, i) for i, v in enumerate(sorted(texts, key=str.encode))], "_v string, _code int")
    return df.join(F.broadcast(codes), col(name) == F.col("_v"), "left").withColumn(name, F.col("_code")).select(*map(col, df.columns))


def _with_codes(df: DataFrame, name: str, frequent: list[str], distinct: int) -> DataFrame:
    """Replace the texts of a column by their places in code-point order."""
    codes, rest = dict(zip(frequent, range(distinct))), None
    if len(frequent) < distinct:
        texts = df.select(col(name).alias("_v")).distinct().withColumn("cnt", F.lit(1))
        rest = ordered.cumulative_counts(texts, "_v").select("_v", F.col("cum_before").cast("int").alias("_code"))
        codes = {r["_v"]: r["_code"] for r in rest.where(F.col("_v").isin(frequent)).collect()} if frequent else {}
    known = F.lit(None).cast("int")
    for v, code in codes.items():
        known = F.when(col(name) == F.lit(v), code).otherwise(known)
    if rest is None:
        return df.withColumn(name, known)
    # Coded rows look for a text that is not there, each for its own, so that they stay spread out.
    sought = F.when(F.col("_known").isNull(), col(name)).otherwise(F.concat(F.lit("\0"), F.xxhash64(*map(col, df.columns))))
    staged = df.withColumn("_known", known).withColumn("_sought", sought)
    return (staged.join(rest, F.col("_sought") == F.col("_v"), "left")
            .withColumn(name, F.coalesce("_known", "_code")).select(*map(col, df.columns)))


# ------------------------------------------------------------------ pairwise tests

#: A pair of columns to test: table, column, column.
TablePair = tuple[str, str, str]


def _pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return list(itertools.combinations(columns, 2))


def _from_smallest(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Numeric columns less their smallest value, so that large ids keep their differences."""
    types = {c: df.schema[c].dataType for c in columns}
    row = df.agg(*[F.min(nan_to_null(col(c), t)).alias(f"v{i}") for i, (c, t) in enumerate(types.items())]).first()
    out = {}
    for i, (c, t) in enumerate(types.items()):
        value, low = numeric_value(col(c), t), row[f"v{i}"]
        if low is None or abs(low) == float("inf"):
            out[c] = value
        elif is_integer(t):
            # A difference beyond the range of long is so large that a double will do.
            out[c] = F.coalesce(F.try_subtract(col(c).cast("long"), F.lit(low).cast("long")).cast("double"), value - float(low))
        else:
            out[c] = value - float(low)
    return out


def _level_counts(tables: Mapping[str, DataFrame], columns: set[tuple[str, str]]) -> dict[tuple[str, str], int]:
    """About how many levels each (table, column) has."""
    parts = [column_by_column(df, {c: {"v": level(df, c)} for t, c in sorted(columns) if t == name}).select(F.lit(name).alias("t"), "*")
             for name, df in tables.items() if any(t == name for t, _ in columns)]
    counts = reduce(DataFrame.unionByName, parts).groupBy("t", "column_name").agg(F.approx_count_distinct("v").alias("n")).collect()
    return dict.fromkeys(columns, 0) | {(r["t"], r["column_name"]): r["n"] for r in counts}


def level(df: DataFrame, column: str) -> Column:
    """A 64-bit hash of a category's value; times are equal within a second. Null stays null."""
    c = col(column)
    value = F.date_trunc("second", c) if isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)) else c
    return F.when(c.isNotNull(), F.xxhash64(value))


def _pair_values(tables: Mapping[str, DataFrame], pairs: Sequence[TablePair], second: Callable, many: bool) -> tuple[DataFrame, DataFrame]:
    """(first, other, a, b) for every row with both values, and the names of the columns numbered ``first`` and ``other``.

    ``a`` is a level and ``b`` what ``second`` makes of a table and its column.
    With ``many``, rows are dealt out by level, each once for all its pairs.
    """
    others: dict[tuple[str, str], list[str]] = {}
    for t, a, b in pairs:
        others.setdefault((t, a), []).append(b)
    rows = reduce(DataFrame.unionByName, [
        tables[t].where(col(a).isNotNull()).select(F.lit(i).alias("first"), level(tables[t], a).alias("a"),
                                                   F.array(*[second(tables[t], b) for b in bs]).alias("bs"))
        for i, ((t, a), bs) in enumerate(others.items())])
    if many:
        rows = rows.repartition("first", "a")
    names = [(i, j, t, a, b) for i, ((t, a), bs) in enumerate(others.items()) for j, b in enumerate(bs)]
    return (rows.select("first", "a", F.posexplode("bs").alias("other", "b")).where(F.col("b").isNotNull()),
            F.broadcast(rows.sparkSession.createDataFrame(names, "first int, other int, table_name string, column_a string, column_b string")))


def _pearson(tables: Mapping[str, DataFrame], pairs: Sequence[TablePair]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        mine = [(a, b) for t, a, b in pairs if t == name]
        if not mine:
            continue
        values = _from_smallest(df, sorted({c for p in mine for c in p}))
        aggs, rows = [], []
        for i, (a, b) in enumerate(mine):
            both = values[a].isNotNull() & values[b].isNotNull()
            x, y = F.when(both, values[a]), F.when(both, values[b])
            aggs += [F.count(x).alias(f"n{i}"), F.covar_pop(x, y).alias(f"c{i}"), F.stddev_pop(x).alias(f"sx{i}"),
                     F.stddev_pop(y).alias(f"sy{i}")]
            n, spread = F.col(f"n{i}"), F.col(f"sx{i}") * F.col(f"sy{i}")
            r = F.when((n >= 2) & (spread > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"c{i}") / spread)))
            rows.append(F.struct(F.lit(name).alias("table_name"), F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                 n.alias("n"), r.alias("r")))
        parts.append(df.agg(*aggs).select(F.explode(F.array(*rows)).alias("e")).select("e.*"))
    return reduce(DataFrame.unionByName, parts).select("*", D.pearson_pvalue(F.col("r"), F.col("n")).alias("p_value"))


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(column_a, column_b, n, r, p_value) over rows where both are non-null.

    r is null when a side is constant or fewer than 2 rows remain.
    """
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n bigint, r double, p_value double")
    return _pearson({"": df}, [("", *p) for p in pairs]).drop("table_name")


def _chi_square(tables: Mapping[str, DataFrame], pairs: Sequence[TablePair], min_rows: int, many_levels: int = MANY_LEVELS,
                levels: Mapping[tuple[str, str], int] | None = None) -> DataFrame:
    levels = levels or _level_counts(tables, {(t, c) for t, *both in pairs for c in both})
    # The column with more levels comes first: its rows spread best.
    ordered_pairs = [(t, a, b) if levels[t, a] >= levels[t, b] else (t, b, a) for t, a, b in pairs]
    parts = []
    for many in (False, True):
        chosen = [p for p in ordered_pairs if (levels[p[:2]] > many_levels) == many]
        if chosen:
            parts.append(_chi_square_sums(*_pair_values(tables, chosen, level, many)))
    asked = next(iter(tables.values())).sparkSession.createDataFrame(
        [(*p, *q) for p, q in zip(pairs, ordered_pairs)], "table_name string, column_a string, column_b string, t string, a string, b string")
    found = reduce(DataFrame.unionByName, parts).where((F.col("n") >= min_rows) & (F.col("la") >= 2) & (F.col("lb") >= 2))
    res = (found.join(F.broadcast(asked), ["t", "a", "b"])
           .select("table_name", "column_a", "column_b", "n", "statistic", ((F.col("la") - 1) * (F.col("lb") - 1)).alias("dof")))
    return res.select("*", D.chi2_sf(F.col("statistic"), F.col("dof").cast("double")).alias("p_value"))


def _chi_square_sums(values: DataFrame, names: DataFrame) -> DataFrame:
    """(t, a, b, n, la, lb, statistic) per pair: complete rows, levels on both sides and chi-square.

    With O rows in a cell, chi-square is n * sum(O^2 / (row total * column total)) - n.
    Row totals are known within a level of ``a``; what they leave is then summed by ``b``,
    which gives the column totals, so that no totals are joined to the cells.
    """
    cells = (values.groupBy("first", "a", "other", "b").agg(F.count(F.lit(1)).alias("o"))
             .withColumn("ra", F.sum("o").over(Window.partitionBy("first", "a", "other"))))
    columns = cells.groupBy("first", "other", "b").agg(
        F.sum(F.col("o") * F.col("o") / F.col("ra")).alias("s"), F.sum("o").alias("cb"), F.sum(F.col("o") / F.col("ra")).alias("la"),
        F.min("ra").alias("least"), F.max("ra").alias("most"))
    sums = columns.groupBy("first", "other").agg(
        F.sum("cb").alias("n"), F.round(F.sum("la")).cast("bigint").alias("la"), F.count(F.lit(1)).alias("lb"), F.sum(F.col("s") / F.col("cb")).alias("s"),
        (F.min("least").cast("double") * F.max("most") * F.min("cb") * F.max("cb")).alias("totals"))
    n = F.col("n").cast("double")
    plain = F.greatest(n * F.col("s") - n, F.lit(0.0))
    # In a 2 x 2 table all cells are equally far from what is expected; Yates' correction takes half a row off that.
    scale = n * n * n / F.col("totals")
    yates = F.greatest(F.sqrt(plain / scale) - 0.5, F.lit(0.0)) ** 2 * scale
    return (sums.join(names, ["first", "other"])
            .select(F.col("table_name").alias("t"), F.col("column_a").alias("a"), F.col("column_b").alias("b"), "n", "la", "lb",
                    F.when((F.col("la") == 2) & (F.col("lb") == 2), yates).otherwise(plain).alias("statistic")))


def chi_square_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], min_rows: int = 3) -> DataFrame:
    """(column_a, column_b, n, statistic, dof, p_value) for categorical pairs.

    Only pairs with at least ``min_rows`` complete rows and 2 levels on each
    side get a row. With 1 degree of freedom, Yates' correction applies.
    """
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "column_a string, column_b string, n bigint, statistic double, dof bigint, p_value double")
    return _chi_square({"": df}, [("", *p) for p in pairs], min_rows).drop("table_name")


def _anova(tables: Mapping[str, DataFrame], pairs: Sequence[TablePair], min_rows: int, many_levels: int = MANY_LEVELS,
           levels: Mapping[tuple[str, str], int] | None = None) -> DataFrame:
    levels = levels or _level_counts(tables, {p[:2] for p in pairs})
    number = lambda df, c: numeric_value(col(c), df.schema[c].dataType)
    parts = []
    for many in (False, True):
        chosen = [p for p in pairs if (levels[p[:2]] > many_levels) == many]
        if chosen:
            parts.append(_anova_sums(*_pair_values(tables, chosen, number, many)))
    res = (reduce(DataFrame.unionByName, parts)
           .where((F.col("n_all") >= min_rows) & (F.col("groups") >= 2))
           .select("table_name", F.col("column_a").alias("categorical_column"), F.col("column_b").alias("numeric_column"), "n",
                   (F.col("groups") - 1).cast("bigint").alias("df_between"),
                   (F.col("n") - F.col("groups")).cast("bigint").alias("df_within"), "ssb", "ssw"))
    # Groups without any spread inside them differ beyond all doubt; 0 / 0 stays undefined.
    f = F.when((F.col("ssw") == 0) & (F.col("ssb") > 0), float("inf")).otherwise(
        F.try_divide(F.col("ssb") / F.col("df_between"), F.col("ssw") / F.col("df_within")))
    return res.select("table_name", "categorical_column", "numeric_column", "n", f.alias("f_statistic"), "df_between",
                      "df_within",
                      D.f_sf(f, F.col("df_between").cast("double"), F.col("df_within").cast("double"))
                      .alias("p_value"))


def _anova_sums(values: DataFrame, names: DataFrame) -> DataFrame:
    """Per pair: all complete rows, those in groups of several rows, such groups, and the squares between and within them."""
    groups = (values.groupBy("first", "a", "other")
              .agg(F.count(F.lit(1)).alias("k"), F.avg("b").alias("mean"), F.var_pop("b").alias("var")))
    kept = groups.where(F.col("k") > 1)
    grand = kept.groupBy("first", "other").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("groups"),
                                               (F.sum(F.col("k") * F.col("mean")) / F.sum("k")).alias("gm"))
    sums = (kept.join(F.broadcast(grand), ["first", "other"])
            .groupBy("first", "other", "n", "groups").agg(F.sum(F.col("k") * (F.col("mean") - F.col("gm")) ** 2).alias("ssb"),
                                                          F.sum(F.col("k") * F.col("var")).alias("ssw")))
    rows = groups.groupBy("first", "other").agg(F.sum("k").alias("n_all"))
    return sums.join(F.broadcast(rows), ["first", "other"]).join(names, ["first", "other"])


def anova_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], min_rows: int = 3) -> DataFrame:
    """(categorical_column, numeric_column, n, f_statistic, df_between, df_within, p_value).

    Each pair is (categorical, numeric). Single-row groups are dropped and at
    least 2 groups must remain.
    """
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "categorical_column string, numeric_column string, n bigint, f_statistic double, "
                "df_between bigint, df_within bigint, p_value double")
    return _anova({"": df}, [("", *p) for p in pairs], min_rows).drop("table_name")


def correlation_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: mean |r|, max |r| and count of |r| > 0.8 over defined pairs."""
    pairs = _pairs(columns)
    tests = pearson_pairs(df, pairs).where(F.col("r").isNotNull())
    both = (tests.select(F.col("column_a").alias("column_name"), F.abs("r").alias("a"))
            .unionByName(tests.select(F.col("column_b").alias("column_name"), F.abs("r").alias("a"))))
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    agg = both.groupBy("column_name").agg(F.avg("a").alias("avg_correlation"),
                                          F.max("a").alias("max_pairwise_corr_with_others"),
                                          F.count_if(F.col("a") > 0.8).alias("num_high_corr_with_others"))
    return (names.join(agg, "column_name", "left")
            .select("column_name", F.coalesce("avg_correlation", F.lit(0.0)).alias("avg_correlation"),
                    F.coalesce("max_pairwise_corr_with_others", F.lit(0.0)).alias("max_pairwise_corr_with_others"),
                    F.coalesce("num_high_corr_with_others", F.lit(0)).cast("bigint").alias("num_high_corr_with_others"),
                    "_pos").orderBy("_pos").drop("_pos"))


def association_tests(tables: Mapping[str, DataFrame], min_rows: int = 3) -> DataFrame:
    """Every unordered column pair within a table tested once by the test its types call for.

    Rows: (table_name, column_a, column_b, test, p_value, r). For ANOVA, column_a
    is the categorical column. All tables share the aggregates of each test.
    """
    numeric: list[TablePair] = []
    categorical: list[TablePair] = []
    mixed: list[TablePair] = []
    for t, df in tables.items():
        fields = [f for f in df.schema.fields if is_atomic(f.dataType)]
        num = [f.name for f in fields if is_numeric_role(f.dataType)]
        cat = [f.name for f in fields if not is_numeric_role(f.dataType)]
        numeric += [(t, *p) for p in _pairs(num)]
        categorical += [(t, *p) for p in _pairs(cat)]
        mixed += [(t, g, x) for g in cat for x in num]
    none = F.lit(None).cast("double").alias("r")
    categories = {(t, c) for t, *both in categorical for c in both} | {p[:2] for p in mixed}
    levels = _level_counts(tables, categories) if categories else {}
    parts = []
    if numeric:
        parts.append(_pearson(tables, numeric).where(F.col("n") >= min_rows)
                     .select("table_name", "column_a", "column_b", F.lit("pearson").alias("test"), "p_value", "r"))
    if categorical:
        parts.append(_chi_square(tables, categorical, min_rows, levels=levels)
                     .select("table_name", "column_a", "column_b", F.lit("chi_square").alias("test"), "p_value", none))
    if mixed:
        parts.append(_anova(tables, mixed, min_rows, levels=levels)
                     .select("table_name", F.col("categorical_column").alias("column_a"),
                             F.col("numeric_column").alias("column_b"), F.lit("anova").alias("test"), "p_value", none))
    if not parts:
        return next(iter(tables.values())).sparkSession.createDataFrame(
            [], "table_name string, column_a string, column_b string, test string, p_value double, r double")
    return reduce(DataFrame.unionByName, parts)


def rank_targets(tables: Mapping[str, DataFrame], threshold: float = 0.05, weight: float = 1.0, top: int | None = 5,
                 min_abs_r: float = 0.2) -> DataFrame:
    """Score the columns of each table as likely prediction targets from significant tests.

    A chi-square or ANOVA with p < threshold adds ``weight``; a Pearson test
    with p < threshold and |r| > 0.2 adds weight * |r|. With k such tests
    among C columns: (sum / k) * (1 + min(1, k / max(1, C - 1))), else 0.
    Returns the ``top`` scores of each table, ties to the smaller name, with a position.
    """
    gain = (F.when(F.col("test") == "pearson", F.when(F.abs("r") > min_abs_r, F.lit(weight) * F.abs("r")))
            .otherwise(F.lit(weight)))
    scored = (association_tests(tables).where(F.col("p_value") < threshold)
              .select("table_name", F.explode(F.array("column_a", "column_b")).alias("column_name"), gain.alias("g"))
              .where(F.col("g").isNotNull()))
    agg = scored.groupBy("table_name", "column_name").agg(F.sum("g").alias("s"), F.count(F.lit(1)).alias("k"))
    columns = [(t, f.name, float(max(1, len(fields) - 1))) for t, df in tables.items()
               for fields in [[f for f in df.schema.fields if is_atomic(f.dataType)]] for f in fields]
    names = next(iter(tables.values())).sparkSession.createDataFrame(columns, "table_name string, column_name string, others double")
    score = F.when(F.coalesce(F.col("k"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        (F.col("s") / F.col("k")) * (1 + F.least(F.lit(1.0), F.col("k") / F.col("others"))))
    w = Window.partitionBy("table_name").orderBy(F.col("score").desc(), F.col("column_name").asc())
    ranked = (names.join(agg, ["table_name", "column_name"], "left").select("table_name", "column_name", score.alias("score"))
              .withColumn("position", F.row_number().over(w).cast("int")))
    if top is not None:
        ranked = ranked.where(F.col("position") <= top)
    return ranked.orderBy("table_name", "position")


def target_stats_score(df: DataFrame, **options) -> DataFrame:
    """The ranking of :func:`rank_targets` for one table."""
    return rank_targets({"": df}, **options).drop("table_name")
