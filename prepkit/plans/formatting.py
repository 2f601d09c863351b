"""Formatting jobs over the metering tables: one projection each, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators import columns as C
from prepkit.sources.tables import read_table


def rename_site_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the site_name and city headers and rename floor_area, all at once."""
    sites = read_table(spark, data_dir, "sites")
    return C.rename_columns(sites, {"site_name": "city", "city": "site_name", "floor_area": "area_m2"})


def copy_meter_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_column(read_table(spark, data_dir, "meters"), "serial")


def drop_site_contact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_columns(read_table(spark, data_dir, "sites"), ["notes", "contact_email", "fax_number"])


def inspection_temperature_as_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_numeric(read_table(spark, data_dir, "inspections"), "temp_c", "float")


def site_opening_as_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_datetime(read_table(spark, data_dir, "sites"), "opened")


def tariff_green_flag_as_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_boolean(read_table(spark, data_dir, "tariffs"), "is_green")


def meter_installation_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_string(read_table(spark, data_dir, "meters"), "installed")


def reading_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.datetime_parts(read_table(spark, data_dir, "readings"), ["read_at"])


def tariff_band_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.combine_date_time(read_table(spark, data_dir, "tariff_bands"), "valid_from", "starts_at")


def energy_per_volt(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.combine_columns(read_table(spark, data_dir, "readings"), "kwh", "voltage", "divide")


def site_name_and_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.combine_columns(read_table(spark, data_dir, "sites"), "site_name", "city", "concat")


def split_site_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_delimiter(read_table(spark, data_dir, "sites"), "postcode", " ")


def split_meter_multiplier_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_half(read_table(spark, data_dir, "meters"), "multiplier", order_by="meter_id")


def clean_inspection_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.remove_special_characters(read_table(spark, data_dir, "inspections"), ["remarks"])


def prefix_meter_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.add_affix(read_table(spark, data_dir, "meters"), {"serial": ("MTR", "prefix", "-")})


def capitalize_inspection_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.format_text(read_table(spark, data_dir, "inspections"), {"category": "capitalize"})


def trim_site_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.format_text(read_table(spark, data_dir, "sites"), {"city": "strip"})


def round_reading_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fixed_decimals(read_table(spark, data_dir, "readings"), ["kwh"], 2)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns.
RENAMED_SITES_SQL = """
SELECT site_id, site_code, site_name AS city, city AS site_name, postcode, opened, floor_area AS area_m2,
       has_solar, tariff_code, monthly_budget, contact_email, notes
FROM sites
"""
METER_SERIAL_COPY_SQL = "SELECT *, serial AS serial_copy FROM meters"
SITES_WITHOUT_CONTACT_SQL = "SELECT * EXCLUDE (notes, contact_email) FROM sites"
METER_INSTALLED_TEXT_SQL = """
SELECT meter_id, site_id, serial, meter_kind, strftime(installed, '%Y-%m-%d %H:%M:%S') AS installed,
       multiplier, firmware
FROM meters
"""
READING_TIME_PARTS_SQL = """
SELECT *, CAST(year(read_at) AS INTEGER) AS read_at_Year, CAST(month(read_at) AS INTEGER) AS read_at_Month,
       CAST(day(read_at) AS INTEGER) AS read_at_Day, CAST(hour(read_at) AS INTEGER) AS read_at_Hour,
       CAST(minute(read_at) AS INTEGER) AS read_at_Minute, CAST(second(read_at) AS INTEGER) AS read_at_Second,
       CAST(weekofyear(read_at) AS INTEGER) AS read_at_Week, CAST(isodow(read_at) - 1 AS INTEGER) AS read_at_DayOfWeek,
       CAST(quarter(read_at) AS INTEGER) AS read_at_Quarter, CAST(dayofyear(read_at) AS INTEGER) AS read_at_DayOfYear,
       (year(read_at) % 4 = 0 AND year(read_at) % 100 <> 0) OR year(read_at) % 400 = 0 AS read_at_IsLeapYear
FROM readings
"""
TARIFF_BAND_START_SQL = """
SELECT *, TRY_CAST(strftime(valid_from, '%Y-%m-%d') || ' ' || starts_at AS TIMESTAMP) AS valid_from_starts_at
FROM tariff_bands
"""
ENERGY_PER_VOLT_SQL = """
SELECT *, CASE WHEN voltage = 0 THEN NULL ELSE kwh / voltage END AS kwh_divide_voltage FROM readings
"""
SITE_NAME_AND_CITY_SQL = "SELECT *, site_name || ' ' || city AS site_name_concat_city FROM sites"
SPLIT_POSTCODE_SQL = """
SELECT *,
       CASE WHEN strpos(postcode, ' ') > 0 THEN substr(postcode, 1, strpos(postcode, ' ') - 1)
            ELSE postcode END AS postcode_Part1,
       CASE WHEN strpos(postcode, ' ') > 0 THEN substr(postcode, strpos(postcode, ' ') + 1) END AS postcode_Part2
FROM sites
"""
SPLIT_MULTIPLIER_SQL = """
SELECT * EXCLUDE (rn, n), CASE WHEN rn <= n // 2 THEN multiplier END AS multiplier_Part1,
          CASE WHEN rn > n // 2 THEN multiplier END AS multiplier_Part2
FROM (SELECT *, row_number() OVER (ORDER BY meter_id) AS rn, count(*) OVER () AS n FROM meters)
"""
PREFIXED_SERIAL_SQL = """
SELECT meter_id, site_id, 'MTR-' || serial AS serial, meter_kind, installed, multiplier, firmware FROM meters
"""
CAPITALIZED_CATEGORY_SQL = """
SELECT * REPLACE (upper(substr(category, 1, 1)) || lower(substr(category, 2)) AS category) FROM inspections
"""
