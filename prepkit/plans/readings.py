"""Meter-reading curation and forecast scoring.

The feed repeats rows exactly and sends corrections later under the same
``reading_id``. Keeping the latest version is one hash aggregate on
``reading_id`` (``max_by`` over ``received_at``), which spreads evenly even
when one meter owns a large share of the rows; the daily roll-up after it
pre-aggregates on the map side, so a hot meter is summed where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.names import col
from prepkit.operators import forecast, outliers
from prepkit.session import job_dir
from prepkit.sources.store import TableStore
from prepkit.sources.tables import read_table

#: Size of the changes kept beside a stored table, as a share of its own, from which they are merged into it.
MAX_CHANGES = 0.25


def latest_versions(readings: DataFrame, key: str = "reading_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so any of them may stand.
    """
    others = [c for c in readings.columns if c != key]
    latest = (readings.groupBy(col(key))
              .agg(F.max_by(F.struct(*[col(c) for c in others]), col(version)).alias("_row")))
    return latest.select(col(key), *[F.col("_row")[c].alias(c) for c in others]).select(*[col(c) for c in readings.columns])


def normalized_status(c: Column) -> Column:
    """Status codes trimmed at both ends (Unicode spaces included) and upper-cased."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def conform_readings(readings: DataFrame) -> DataFrame:
    """Stateless cleaning: normalised status and NaN energy as null."""
    return readings.select(*[
        normalized_status(col(c)).alias(c) if c == "status"
        else F.when(F.isnan(col(c)), F.lit(None).cast("double")).otherwise(col(c)).alias(c) if c == "kwh"
        else col(c) for c in readings.columns])


def daily_consumption(readings: DataFrame) -> DataFrame:
    """Energy per meter and calendar day of ``read_at`` from the latest versions."""
    return daily_consumption_of_latest(
        latest_versions(readings.select("reading_id", "received_at", "meter_id", "read_at", "kwh")))


def daily_consumption_of_latest(latest: DataFrame) -> DataFrame:
    """Energy per meter and calendar day of ``read_at`` where ``latest`` has one row per reading."""
    valid = latest.where(F.col("kwh").isNotNull() & ~F.isnan(F.col("kwh")))
    return (valid.groupBy("meter_id", F.to_date("read_at").alias("day"))
            .agg(F.sum("kwh").alias("kwh_total"), F.count("reading_id").alias("reads")))


def late_arrivals(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Per meter, how many reads first arrived more than ``hours`` after they were taken, and how late.

    A read counts once, by its earliest row; corrections and re-deliveries do not.
    """
    reads = (readings.select("reading_id", "received_at", "meter_id", "read_at").groupBy("reading_id")
             .agg(F.min_by(F.struct("meter_id", "read_at"), "received_at").alias("read"),
                  F.min("received_at").alias("received_at")))
    delay = F.timestamp_diff("MICROSECOND", F.col("read.read_at"), F.col("received_at")) / 3.6e9
    late = F.when(delay > hours, delay)
    return (reads.groupBy("read.meter_id")
            .agg(F.count("*").alias("reads"), F.count(late).alias("late_reads"), F.avg(late).alias("mean_late_hours"),
                 F.max(late).alias("max_late_hours")))


def curated_readings(readings: DataFrame) -> DataFrame:
    """Latest version per reading, normalised status, NaN as null, energy outliers removed."""
    conformed = conform_readings(latest_versions(readings))
    out, _ = outliers.handle_outliers(conformed, "IQR", "remove", columns=["kwh"])
    return out


def upsert_latest(store: TableStore, name: str, batch: DataFrame, key: str = "reading_id",
                  version: str = "received_at", max_changes: float = MAX_CHANGES) -> DataFrame:
    """Merge a batch into a stored table and return the latest version per key.

    Only the batch is written, beside the table. Once all such changes exceed
    ``max_changes`` of the table's size, they are merged into a new version of it,
    which becomes visible only when complete. Merging a batch again, after
    a stop at any point, gives the same table.
    """
    if not store.exists(name):
        return store.save(name, latest_versions(batch, key, version))
    store.add_changes(name, latest_versions(batch, key, version))
    latest = read_latest(store, name, key, version)
    return store.save(name, latest) if store.changes_share(name) > max_changes else latest


def read_latest(store: TableStore, name: str, key: str = "reading_id", version: str = "received_at") -> DataFrame:
    """The latest version per key of a table that batches were merged into.

    Only stored rows whose key has changed are compared with the changes; the
    others pass as they are, without a shuffle while the changed keys fit a broadcast.
    """
    stored, changes = store.read(name), store.changes(name)
    if changes is None:
        return stored
    changed = changes.select(col(key))
    same = stored[f"`{key}`"].eqNullSafe(changed[f"`{key}`"])
    compared = stored.join(changed, same, "left_semi").unionByName(changes)
    return stored.join(changed, same, "left_anti").unionByName(latest_versions(compared, key, version))


# ----------------------------------------------------------------- jobs

def readings_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_consumption(read_table(spark, data_dir, "readings"))


def build_curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated readings table (a rerun writes a new version over it)."""
    store = TableStore(spark, job_dir(spark, "curated", data_dir))
    # Fitting the fences reads the latest-version table several times, so it
    # is persisted once instead of repeating its shuffle on every pass.
    conformed = conform_readings(latest_versions(read_table(spark, data_dir, "readings"))).persist()
    try:
        out, _ = outliers.handle_outliers(conformed, "IQR", "remove", columns=["kwh"])
        return store.save("readings", out)
    finally:
        conformed.unpersist()


def merge_readings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole readings feed into a curated latest-version table."""
    store = TableStore(spark, job_dir(spark, "latest", data_dir))
    return upsert_latest(store, "readings_latest", read_table(spark, data_dir, "readings"))


def readings_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, data_dir, "readings"))


def forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "forecasts")
    return forecast.explode_forecast(forecasts, ["forecast_id", "site_id", "meter_kind", "model_name"],
                                     "predicted", start="first_day")


def model_accuracy(forecasts: DataFrame, readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Score each model against actual daily energy per site and meter kind.

    Readings are rolled up per meter and day before the join to meters, so
    the join and the second roll-up see one row per meter-day.
    """
    daily = daily_consumption(readings)
    m = meters.select("meter_id", "site_id", "meter_kind").where(F.col("site_id").isNotNull())
    actual = (daily.join(m, "meter_id")
              .groupBy("site_id", "meter_kind", "day").agg(F.sum("kwh_total").alias("y")))
    preds = (forecast.explode_forecast(forecasts, ["site_id", "meter_kind", "model_name"], "predicted",
                                       start="first_day", value_name="p", day_name="day")
             .where(F.col("p").isNotNull()))
    pairs = preds.join(actual, ["site_id", "meter_kind", "day"])
    return forecast.forecast_metrics(pairs, "y", "p", ["model_name"])


def forecast_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_accuracy(read_table(spark, data_dir, "forecasts"), read_table(spark, data_dir, "readings"),
                          read_table(spark, data_dir, "meters"))


# Reference SQL (DuckDB dialect, tables as views under their names).
LATEST_READINGS_SQL = """
SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1
"""
LATE_ARRIVALS_SQL = """
WITH reads AS (SELECT *, date_diff('microsecond', read_at, received_at) / 3.6e9 AS delay FROM readings
               QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1)
SELECT meter_id, count(*) AS reads, count(*) FILTER (delay > 24) AS late_reads,
       avg(delay) FILTER (delay > 24) AS mean_late_hours, max(delay) FILTER (delay > 24) AS max_late_hours
FROM reads GROUP BY meter_id
"""
DAILY_CONSUMPTION_SQL = """
WITH latest AS (""" + LATEST_READINGS_SQL + """)
SELECT meter_id, CAST(read_at AS DATE) AS day, sum(kwh) AS kwh_total, count(reading_id) AS reads
FROM latest WHERE kwh IS NOT NULL AND NOT isnan(kwh) GROUP BY 1, 2
"""
FORECAST_DAYS_SQL = """
SELECT forecast_id, site_id, meter_kind, model_name, CAST(i - 1 AS INTEGER) AS step,
       CAST(first_day + CAST(i - 1 AS INTEGER) AS DATE) AS forecast_day, predicted[i] AS predicted_kwh
FROM (SELECT *, generate_subscripts(predicted, 1) AS i FROM forecasts)
"""
MODEL_ACCURACY_SQL = """
WITH daily AS (""" + DAILY_CONSUMPTION_SQL + """),
actual AS (
  SELECT m.site_id, m.meter_kind, d.day, sum(d.kwh_total) AS y
  FROM daily d JOIN meters m ON d.meter_id = m.meter_id WHERE m.site_id IS NOT NULL GROUP BY 1, 2, 3),
preds AS (
  SELECT model_name, site_id, meter_kind, CAST(first_day + CAST(i - 1 AS INTEGER) AS DATE) AS day,
         predicted[i] AS p
  FROM (SELECT *, generate_subscripts(predicted, 1) AS i FROM forecasts)),
pairs AS (SELECT p.model_name, a.y, p.p FROM preds p JOIN actual a USING (site_id, meter_kind, day)
          WHERE p.p IS NOT NULL)
SELECT model_name, count(*) AS pairs,
       least(greatest(avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END), 0), 1) AS mape,
       avg(CASE WHEN y <> 0 THEN abs(y - p) / ((abs(y) + abs(p)) / 2) END) AS smape,
       sum(CASE WHEN y <> 0 THEN abs(y - p) END) / sum(CASE WHEN y <> 0 THEN abs(y) END) AS wmape,
       sqrt(avg((y - p) * (y - p))) AS rmse
FROM pairs GROUP BY model_name
"""
