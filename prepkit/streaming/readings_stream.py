"""Structured Streaming over the readings feed.

Every query keeps a checkpoint, so a stopped query resumes where it left off.
Most write to a folder sink, whose commit log makes the output exactly-once;
the others merge batches into a stored table, which may safely be repeated. The batch jobs of the library define what each stream must
converge to; the streams compute the same thing incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.names import col
from prepkit.operators import outliers
from prepkit.plans.readings import conform_readings, daily_consumption_of_latest, read_latest, upsert_latest
from prepkit.session import job_dir
from prepkit.sources.store import TableStore
from prepkit.sources.tables import table_path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or single file) as a stream, with the stored schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        # A stream source must be a folder: watch the parent for this one file name.
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def run_to_folder(stream: DataFrame, output: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now into a Parquet folder, then stop.

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    query = (stream.writeStream.format("parquet").outputMode(output_mode)
             .option("path", output).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ operators

def deduplicate(stream: DataFrame, keys: Sequence[str] = ("reading_id", "received_at"),
                watermark: tuple[str, str] | None = None) -> DataFrame:
    """Pass each distinct row on once.

    State is keyed on ``keys``, which must determine the whole row. Without
    a watermark the state keeps every key seen (exact over any lateness);
    with ``watermark=(column, delay)`` state older than the delay is
    dropped, for feeds whose copies are known to arrive within it.
    """
    if watermark:
        return stream.withWatermark(*watermark).dropDuplicatesWithinWatermark(list(keys))
    return stream.dropDuplicates(list(keys))


def flag_outliers(stream: DataFrame, fit: outliers.Fit, column: str = "kwh",
                  flag_name: str = "kwh_outlier") -> DataFrame:
    """Append a flag: true strictly outside fences fitted beforehand on stored data."""
    x = F.when(F.isnan(col(column)), F.lit(None)).otherwise(col(column))
    return stream.select("*", outliers.outlier_flag(fit, x).alias(flag_name))


def merge_latest(stream: DataFrame, store: TableStore, name: str, checkpoint: str) -> DataFrame:
    """Merge everything available now into a stored table and return the latest version of every reading.

    A correction replaces the earlier version whenever it arrives, and exact
    re-deliveries change nothing. Neither does merging a batch twice, so one
    that was cut off is simply merged again.
    """
    def merge(batch: DataFrame, _: int) -> None:
        upsert_latest(TableStore(batch.sparkSession, store.root), name, batch)

    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return read_latest(store, name)


# ------------------------------------------------------------------ jobs

def _paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    base = job_dir(spark, f"streams/{name}", data_dir)
    return f"{base}/output", f"{base}/checkpoint"


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered rows of the readings feed, each passed on once."""
    output, checkpoint = _paths(spark, "readings-dedup", data_dir)
    run_to_folder(deduplicate(read_stream(spark, table_path(data_dir, "readings"))), output, checkpoint)
    return spark.read.parquet(output)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every reading, merged into a stored table batch by batch."""
    base = job_dir(spark, "streams/readings-latest", data_dir)
    return merge_latest(read_stream(spark, table_path(data_dir, "readings")), TableStore(spark, base), "readings",
                        f"{base}/checkpoint")


def stream_conformed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with normalised status and NaN energy as null, every row once."""
    output, checkpoint = _paths(spark, "readings-conform", data_dir)
    run_to_folder(conform_readings(read_stream(spark, table_path(data_dir, "readings"))), output, checkpoint)
    return spark.read.parquet(output)


def stream_flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings flagged against energy fences fitted once on the stored table."""
    path = table_path(data_dir, "readings")
    fit = outliers.fit_iqr(spark.read.parquet(path), "kwh")
    output, checkpoint = _paths(spark, "readings-flag", data_dir)
    run_to_folder(flag_outliers(read_stream(spark, path), fit), output, checkpoint)
    return spark.read.parquet(output)


def stream_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per meter from the latest versions that the readings stream has brought."""
    base = job_dir(spark, "streams/readings-by-day", data_dir)
    needed = read_stream(spark, table_path(data_dir, "readings")).select(
        "reading_id", "received_at", "meter_id", "read_at", "kwh")
    return daily_consumption_of_latest(merge_latest(needed, TableStore(spark, base), "readings", f"{base}/checkpoint"))


# Reference SQL (DuckDB dialect) for what the streams converge to.
DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM readings"
STREAM_DAILY_CONSUMPTION_SQL = """
WITH latest AS (SELECT * FROM readings
                QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1)
SELECT meter_id, CAST(read_at AS DATE) AS day, sum(kwh) AS kwh_total, count(reading_id) AS reads
FROM latest WHERE kwh IS NOT NULL AND NOT isnan(kwh) GROUP BY 1, 2
"""
