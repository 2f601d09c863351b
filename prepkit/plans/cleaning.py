"""Cleaning jobs over the metering tables: type inference, missing values,
duplicates and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.names import nan_to_null
from prepkit.operators import dedup, inference, missing, outliers
from prepkit.session import job_dir
from prepkit.sources.store import TableStore
from prepkit.sources.tables import read_table

# ------------------------------------------------------------ type inference

_INFER_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("date_format", T.StringType()),
    T.StructField("parsed_ratio", T.DoubleType()), T.StructField("role", T.StringType())])


def _inspections_summary(spark: SparkSession, data_dir: str):
    return inference.inference_summary(read_table(spark, data_dir, "inspections"))


def inspection_datetime_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(s.column_name, s.date_format, float(s.date_ratio or 0.0),
             "datetime" if s.date_format else "categorical")
            for s in _inspections_summary(spark, data_dir) if s.datetime_entered]
    return spark.createDataFrame(rows, _INFER_SCHEMA)


def inspection_numeric_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(s.column_name, float(s.numeric_ratio), s.numeric_ratio > inference.NUMERIC_THRESHOLD)
            for s in _inspections_summary(spark, data_dir)]
    return spark.createDataFrame(rows, "column_name string, parsed_ratio double, is_numeric boolean")


def inspection_boolean_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(s.column_name, int(s.distinct_values), bool(s.is_boolean))
            for s in _inspections_summary(spark, data_dir)]
    return spark.createDataFrame(rows, "column_name string, distinct_values bigint, is_boolean boolean")


def inspection_identifier_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for s in _inspections_summary(spark, data_dir):
        ratio = s.distinct_values / s.non_null if s.non_null else None
        rows.append((s.column_name, ratio, bool(s.identifier_entered), bool(s.is_identifier)))
    return spark.createDataFrame(rows, "column_name string, distinct_ratio double, entered boolean, "
                                       "is_identifier boolean")


def inspection_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for s in _inspections_summary(spark, data_dir):
        ratio = s.distinct_values / s.non_null if s.non_null else None
        rows.append((s.column_name, int(s.distinct_values), int(s.non_null), ratio, bool(s.is_low_cardinality)))
    return spark.createDataFrame(rows, "column_name string, distinct_values bigint, non_null bigint, "
                                       "distinct_ratio double, is_low_cardinality boolean")


def inspection_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and storage type per inspections column; the converted table is stored."""
    converted, summary = inference.detect_data_types(read_table(spark, data_dir, "inspections"))
    TableStore(spark, job_dir(spark, "typed", data_dir)).save("inspections", converted)
    return spark.createDataFrame([(s.column_name, s.role, s.data_type) for s in summary],
                                 "column_name string, role string, data_type string")


# ------------------------------------------------------------ missing values

def site_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null values per sites column and whether it is dropped; the reduced table is stored."""
    sites = read_table(spark, data_dir, "sites")
    n, non_null = _raw_counts(sites)
    rows = [(c, non_null[c], non_null[c] < n * 0.8) for c in sites.columns]
    TableStore(spark, job_dir(spark, "dense", data_dir)).save("sites", sites.select([c for c, _, dropped in rows if not dropped]))
    return spark.createDataFrame(rows, "column_name string, non_null bigint, dropped boolean")


def _raw_counts(df: DataFrame):
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).collect()[0]
    return row["__n"], {c: row[f"c{i}"] for i, c in enumerate(df.columns)}


def meter_multiplier_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute(read_table(spark, data_dir, "meters"), "multiplier", "mean")


def site_budget_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute(read_table(spark, data_dir, "sites"), "monthly_budget", "median")


def site_city_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute(read_table(spark, data_dir, "sites"), "city", "mode")


def reading_energy_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute(read_table(spark, data_dir, "readings"), "kwh", "zero")


def meter_installed_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute(read_table(spark, data_dir, "meters"), "installed", "ffill", order_by="meter_id")


def meter_firmware_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute(read_table(spark, data_dir, "meters"), "firmware", "bfill", order_by="meter_id")


def readings_with_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.drop_missing_rows(read_table(spark, data_dir, "readings"), ["kwh"])


def meters_default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = missing.fill_missing(read_table(spark, data_dir, "meters"), order_by="meter_id")
    return out


def meters_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    meters = read_table(spark, data_dir, "meters")
    n, non_null = missing.missing_counts(meters)
    dropped = set(missing.sparse_columns(meters, 0.8, None, (n, non_null)))
    rows = []
    for f in meters.schema.fields:
        miss = n - non_null[f.name]
        if f.name in dropped:
            action = "dropped"
        elif miss == 0:
            action = "none"
        else:
            action = missing.default_strategy(f.dataType)
        rows.append((f.name, miss, action))
    return spark.createDataFrame(rows, "column_name string, missing bigint, action string")


# ------------------------------------------------------------ duplicates

def inspections_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.remove_duplicates(read_table(spark, data_dir, "inspections"))


def inspections_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_report(read_table(spark, data_dir, "inspections"))


# ------------------------------------------------------------ outliers

_READINGS_VALUE = ["kwh", "voltage"]


def energy_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    fit = outliers.fit_iqr(readings, "kwh")
    n = outliers.count_outliers(readings, fit)
    return spark.createDataFrame([("kwh", fit.q1, fit.q3, fit.lower, fit.upper, n)],
                                 "column_name string, q1 double, q3 double, lower_fence double, "
                                 "upper_fence double, outliers bigint")


def energy_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    fit = outliers.fit_zscore(readings, "kwh")
    n = outliers.count_outliers(readings, fit)
    return spark.createDataFrame([("kwh", fit.mean, fit.std, n)],
                                 "column_name string, mean double, std double, outliers bigint")


def reading_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    rows = [(t.column, t.n, t.test, t.statistic, t.p_value, t.is_normal)
            for t in outliers.normality_tests(readings, _READINGS_VALUE)]
    return spark.createDataFrame(rows, "column_name string, n bigint, test string, statistic double, "
                                       "p_value double, is_normal boolean")


def reading_auto_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    rows = []
    for t in outliers.normality_tests(readings, _READINGS_VALUE):
        fit = outliers.fit_zscore(readings, t.column) if t.is_normal else outliers.fit_iqr(readings, t.column)
        rows.append((t.column, fit.method, outliers.count_outliers(readings, fit)))
    return spark.createDataFrame(rows, "column_name string, method string, outliers bigint")


def readings_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = outliers.handle_outliers(read_table(spark, data_dir, "readings"), "IQR", "remove",
                                      columns=_READINGS_VALUE)
    return out


def energy_outliers_to_median(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = outliers.handle_outliers(read_table(spark, data_dir, "readings"), "IQR", "median",
                                      columns=["kwh"])
    return out


def energy_outliers_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = outliers.handle_outliers(read_table(spark, data_dir, "readings"), "IQR", "adjust",
                                      columns=["kwh"])
    return out


def readings_mixed_outlier_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    policy = {"kwh": {"outlier_detection_method": "IQR", "outlier_handling_method": "remove"},
              "voltage": {"outlier_detection_method": "z_score", "outlier_handling_method": "median"}}
    out, _ = outliers.handle_outliers(read_table(spark, data_dir, "readings"), custom=policy,
                                      only_custom=True)
    return out


def readings_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, steps = outliers.handle_outliers(read_table(spark, data_dir, "readings"), "IQR", "remove",
                                        columns=_READINGS_VALUE)
    total = sum(s.rows_removed for s in steps)
    rows = [(s.column, s.method, s.handling, s.outliers, total) for s in steps if s.outliers > 0]
    return spark.createDataFrame(rows, "column_name string, method string, handling string, outliers bigint, "
                                       "rows_removed bigint")


def energy_approx_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fences: rank error at most 0.001 * m through a 10,000-accuracy sketch."""
    readings = read_table(spark, data_dir, "readings")
    x = nan_to_null(F.col("kwh"), T.DoubleType())
    q = readings.agg(F.percentile_approx(x, [0.25, 0.75], 10_000).alias("q")).collect()[0]["q"]
    q1, q3 = (q[0], q[1]) if q else (None, None)
    lower = q1 - 1.5 * (q3 - q1) if q1 is not None else None
    upper = q3 + 1.5 * (q3 - q1) if q1 is not None else None
    n = readings.agg(F.count_if((x < lower) | (x > upper)).alias("n")).collect()[0]["n"] if q1 is not None else 0
    return spark.createDataFrame([("kwh", q1, q3, lower, upper, n)],
                                 "column_name string, q1 double, q3 double, lower_fence double, "
                                 "upper_fence double, outliers bigint")


def readings_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts, made exact where the count is small.

    HyperLogLog++ at 1% relative error gives every estimate; a column whose
    estimate is below 2,000 is then counted exactly in a second pass whose
    shuffle is bounded by those small distinct counts.
    """
    readings = read_table(spark, data_dir, "readings")
    cols = readings.columns
    row = readings.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                       *[F.approx_count_distinct(F.col(c), 0.01).alias(f"a{i}") for i, c in enumerate(cols)]
                       ).collect()[0]
    small = [c for i, c in enumerate(cols) if row[f"a{i}"] < 2000]
    exact = {}
    if small:
        freq = ordered_distinct_counts(readings, small)
        exact.update(freq)
    rows = [(c, row[f"n{i}"], exact.get(c, row[f"a{i}"])) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, non_null bigint, approx_distinct bigint")


def ordered_distinct_counts(df: DataFrame, columns) -> dict[str, int]:
    """Exact distinct non-null counts; NaN is one value."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    rows = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("value").isNotNull())
            .groupBy("column_name", "value").count().groupBy("column_name").count().collect())
    out = {c: 0 for c in columns}
    out.update({r["column_name"]: r["count"] for r in rows})
    return out



# Reference SQL (DuckDB dialect, tables as views under their names).
MEAN_MULTIPLIER_FILL_SQL = """
SELECT * REPLACE (coalesce(multiplier, (SELECT CAST(trunc(avg(multiplier)) AS INTEGER) FROM meters)) AS multiplier)
FROM meters
"""
MEDIAN_BUDGET_FILL_SQL = """
SELECT * REPLACE (coalesce(monthly_budget, (SELECT quantile_cont(monthly_budget, 0.5) FROM sites)) AS monthly_budget)
FROM sites
"""
MODE_CITY_FILL_SQL = """
SELECT * REPLACE (coalesce(city, (SELECT city FROM sites WHERE city IS NOT NULL GROUP BY city
                                  ORDER BY count(*) DESC, city LIMIT 1)) AS city)
FROM sites
"""
ZERO_ENERGY_FILL_SQL = """
SELECT * REPLACE (CASE WHEN kwh IS NULL OR isnan(kwh) THEN 0.0 ELSE kwh END AS kwh) FROM readings
"""
FORWARD_FILLED_INSTALLED_SQL = """
SELECT * REPLACE (coalesce(installed, last_value(installed IGNORE NULLS) OVER (ORDER BY meter_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS installed)
FROM meters
"""
BACKWARD_FILLED_FIRMWARE_SQL = """
SELECT * REPLACE (coalesce(firmware, first_value(firmware IGNORE NULLS) OVER (ORDER BY meter_id
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS firmware)
FROM meters
"""
READINGS_WITH_ENERGY_SQL = "SELECT * FROM readings WHERE kwh IS NOT NULL AND NOT isnan(kwh)"
DISTINCT_INSPECTIONS_SQL = "SELECT DISTINCT * FROM inspections"
INSPECTION_REPEATS_SQL = """
SELECT count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM inspections)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inspections)) AS removed,
       CAST(10 AS INTEGER) AS columns
FROM inspections
"""
ENERGY_IQR_SQL = """
WITH v AS (SELECT kwh AS x FROM readings WHERE kwh IS NOT NULL AND NOT isnan(kwh)),
     q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT 'kwh' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q
"""
ENERGY_ZSCORE_SQL = """
WITH v AS (SELECT kwh AS x FROM readings WHERE kwh IS NOT NULL AND NOT isnan(kwh)),
     s AS (SELECT avg(x) AS mean, stddev_pop(x) AS std FROM v)
SELECT 'kwh' AS column_name, mean, std,
       (SELECT count(*) FROM v WHERE std > 0 AND abs(x - mean) / std > 3) AS outliers
FROM s
"""
ENERGY_OUTLIERS_CLIPPED_SQL = """
WITH v AS (SELECT kwh AS x FROM readings WHERE kwh IS NOT NULL AND NOT isnan(kwh)),
     q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
     f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT r.* REPLACE (CASE WHEN isnan(r.kwh) THEN r.kwh WHEN r.kwh < f.lo THEN f.lo WHEN r.kwh > f.hi THEN f.hi
                         ELSE r.kwh END AS kwh)
FROM readings r, f
"""
ENERGY_OUTLIERS_TO_MEDIAN_SQL = """
WITH v AS (SELECT kwh AS x FROM readings WHERE kwh IS NOT NULL AND NOT isnan(kwh)),
     q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.5) AS med FROM v)
SELECT r.* REPLACE (CASE WHEN NOT isnan(r.kwh) AND (r.kwh < q.q1 - 1.5 * (q.q3 - q.q1)
                                                 OR r.kwh > q.q3 + 1.5 * (q.q3 - q.q1))
                         THEN q.med ELSE r.kwh END AS kwh)
FROM readings r, q
"""
