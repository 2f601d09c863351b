"""Each job against the reference SQL stated beside it, run by DuckDB on the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from prepkit.plans import cleaning as CL
from prepkit.plans import discovery as DI
from prepkit.plans import formatting as FO
from prepkit.plans import ingest as IN
from prepkit.plans import readings as RE
from prepkit.streaming import readings_stream as ST

CASES = [
    (DI.source_table_sizes, DI.SOURCE_TABLE_SIZES_SQL),
    (FO.rename_site_columns, FO.RENAMED_SITES_SQL),
    (FO.copy_meter_serial, FO.METER_SERIAL_COPY_SQL),
    (FO.drop_site_contact_columns, FO.SITES_WITHOUT_CONTACT_SQL),
    (FO.meter_installation_as_text, FO.METER_INSTALLED_TEXT_SQL),
    (FO.reading_time_parts, FO.READING_TIME_PARTS_SQL),
    (FO.tariff_band_start, FO.TARIFF_BAND_START_SQL),
    (FO.energy_per_volt, FO.ENERGY_PER_VOLT_SQL),
    (FO.site_name_and_city, FO.SITE_NAME_AND_CITY_SQL),
    (FO.split_site_postcode, FO.SPLIT_POSTCODE_SQL),
    (FO.split_meter_multiplier_by_position, FO.SPLIT_MULTIPLIER_SQL),
    (FO.prefix_meter_serial, FO.PREFIXED_SERIAL_SQL),
    (FO.capitalize_inspection_category, FO.CAPITALIZED_CATEGORY_SQL),
    (CL.meter_multiplier_mean_fill, CL.MEAN_MULTIPLIER_FILL_SQL),
    (CL.site_budget_median_fill, CL.MEDIAN_BUDGET_FILL_SQL),
    (CL.site_city_mode_fill, CL.MODE_CITY_FILL_SQL),
    (CL.reading_energy_zero_fill, CL.ZERO_ENERGY_FILL_SQL),
    (CL.meter_installed_forward_fill, CL.FORWARD_FILLED_INSTALLED_SQL),
    (CL.meter_firmware_backward_fill, CL.BACKWARD_FILLED_FIRMWARE_SQL),
    (CL.readings_with_energy, CL.READINGS_WITH_ENERGY_SQL),
    (CL.inspections_without_repeats, CL.DISTINCT_INSPECTIONS_SQL),
    (CL.inspections_repeat_report, CL.INSPECTION_REPEATS_SQL),
    (CL.energy_iqr_fences, CL.ENERGY_IQR_SQL),
    (CL.energy_zscore_outliers, CL.ENERGY_ZSCORE_SQL),
    (CL.energy_outliers_clipped, CL.ENERGY_OUTLIERS_CLIPPED_SQL),
    (CL.energy_outliers_to_median, CL.ENERGY_OUTLIERS_TO_MEDIAN_SQL),
    (RE.readings_daily_consumption, RE.DAILY_CONSUMPTION_SQL),
    (RE.merge_readings_feed, RE.LATEST_READINGS_SQL),
    (RE.forecast_days, RE.FORECAST_DAYS_SQL),
    (RE.readings_late_arrivals, RE.LATE_ARRIVALS_SQL),
    (RE.forecast_model_accuracy, RE.MODEL_ACCURACY_SQL),
    (IN.scan_tariff_tables, IN.TARIFF_TABLE_COUNTS_SQL),
    (IN.save_sites_without_notes, IN.SITES_WITHOUT_NOTES_SQL),
    (IN.append_readings_batch, IN.ALL_READINGS_SQL),
    (ST.stream_distinct_readings, ST.DISTINCT_READINGS_SQL),
    (ST.stream_latest_readings, RE.LATEST_READINGS_SQL),
    (ST.stream_daily_consumption, ST.STREAM_DAILY_CONSUMPTION_SQL),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck(data_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{scale} not present")
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert _rows(df.collect()) == _rows(expected)
