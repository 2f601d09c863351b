"""Ingest and storage jobs: uploads, source databases, appends, saves and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.parsing import parse_timestamp_any, strip_text
from prepkit.session import job_dir, work_dir
from prepkit.sources import ingest as I
from prepkit.sources.store import TableStore
from prepkit.sources.tables import read_table, read_tables

DELIVERED_SOURCE_TABLES = ("tariffs", "tariff_bands", "sites", "meters", "readings")


def import_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every uploaded CSV file into its own stored table; report records per file."""
    store = TableStore(spark, job_dir(spark, "uploads", data_dir))
    return I.import_csv_lines(store, read_table(spark, data_dir, "upload_lines"))


SURVEY_HEADER = "resp_id,site_code,answered_on,rating,would_recommend,comment"


def survey_responses(upload_lines: DataFrame) -> DataFrame:
    """The distinct records of all field-survey files, typed.

    Records count as equal when all six fields are equal as text. Dates, ratings
    and answers that do not parse become null.
    """
    files = upload_lines.where((F.col("line_no") == 1) & (F.col("line") == SURVEY_HEADER)).select("file_name").distinct()
    lines = upload_lines.where("line_no > 1").join(files, "file_name", "left_semi")
    fields = SURVEY_HEADER.split(",")
    records = I.parse_csv_lines(lines, fields).select(*fields).distinct()
    day = parse_timestamp_any(F.col("answered_on"), ("yyyy-M-d", "d-M-yyyy", "M/d/yyyy", "d MMM yyyy"))
    return records.select(
        "resp_id", "site_code", day.cast("date").alias("answered_on"),
        strip_text(F.col("rating")).try_cast("bigint").alias("rating"),
        F.when(F.col("would_recommend") == "Yes", True).when(F.col("would_recommend") == "No", False).alias("would_recommend"),
        "comment")


def combined_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the records of all survey uploads as one table."""
    store = TableStore(spark, job_dir(spark, "surveys", data_dir))
    return store.save("survey_responses", survey_responses(read_table(spark, data_dir, "upload_lines")))


def _catalog_tables(spark: SparkSession, data_dir: str):
    catalog = read_table(spark, data_dir, "catalog_columns")
    declared_names = [r[0] for r in catalog.select("table_name").distinct().collect()]
    present = [t for t in DELIVERED_SOURCE_TABLES if t in declared_names]
    return catalog, present


def ingest_source_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, conform, and store raw and working copies of every delivered source table."""
    catalog, present = _catalog_tables(spark, data_dir)
    declared = I.declared_columns(catalog, present)
    store = TableStore(spark, job_dir(spark, "source-db", data_dir))
    rows = I.ingest_tables(store, read_tables(spark, data_dir, present), declared)
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns int")


def source_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type, conformed Spark type and conversion success per source column."""
    catalog, present = _catalog_tables(spark, data_dir)
    declared = I.declared_columns(catalog, present)
    rows = []
    for t in present:
        for c, d, s, ok in I.conform_report(read_table(spark, data_dir, t), declared.get(t, {})):
            rows.append((t, c, d, s, ok))
    return spark.createDataFrame(rows, "table_name string, column_name string, declared_type string, "
                                       "spark_type string, converted boolean")


def readings_with_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "catalog_columns")
    declared = I.declared_columns(catalog, ["readings"]).get("readings", {})
    return I.conform_types(read_table(spark, data_dir, "readings"), declared)


def append_readings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all readings as one batch to a new stored table.

    Each run starts a store of its own, since appending the batch again would
    double every row.
    """
    store = TableStore(spark, work_dir(spark, "append"))
    return store.append("readings_store", read_table(spark, data_dir, "readings"))


def save_sites_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sites as its working copy, then replace it, schema included, without notes."""
    store = TableStore(spark, job_dir(spark, "working", data_dir))
    sites = read_table(spark, data_dir, "sites")
    store.save("sites", sites)
    current = store.read("sites")
    return store.save("sites", current.drop("notes"))


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the tables stored as ``<name>.parquet`` in a folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName()[: -len(".parquet")] for s in fs.listStatus(path)
                  if s.getPath().getName().endswith(".parquet"))


def scan_tables(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Every stored table whose name starts with ``prefix``, with its row count.

    A prefix that matches nothing is an error.
    """
    names = [t for t in list_tables(spark, data_dir) if t.startswith(prefix)]
    if not names:
        raise ValueError(f"no table name starts with {prefix!r}")
    parts = [read_table(spark, data_dir, t).groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_tariff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_tables(spark, data_dir, "tariff")


# Reference SQL (DuckDB dialect, tables as views under their names).
TARIFF_TABLE_COUNTS_SQL = """
SELECT 'tariffs' AS table_name, count(*) AS rows FROM tariffs
UNION ALL SELECT 'tariff_bands', count(*) FROM tariff_bands
"""
SITES_WITHOUT_NOTES_SQL = "SELECT * EXCLUDE (notes) FROM sites"
ALL_READINGS_SQL = "SELECT * FROM readings"
