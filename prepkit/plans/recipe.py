"""Cleaning recipes: a saved list of steps run as one job, with an audit trail.

A recipe names operations and their parameters. Before anything runs, all of its
steps are tried on an empty table with the same columns, so that unknown
operations, parameters, methods and columns are rejected up front, also where a
step needs a column that an earlier one makes. The result is stored as the
table's working copy and one audit row per step is appended; a preview stores
nothing.
"""

from __future__ import annotations

import datetime as dt
import inspect
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prepkit.functions.names import col, require_columns
from prepkit.operators import columns as C
from prepkit.operators import dedup, inference, missing, outliers
from prepkit.session import job_dir, scratch_dir
from prepkit.sources.store import TableStore
from prepkit.sources.tables import read_table


def format_case(df: DataFrame, columns: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """One text format, or several in turn, for each column."""
    require_columns(df, columns)
    for column, hows in columns.items():
        for how in ([hows] if isinstance(hows, str) else hows):
            df = C.format_text(df, {column: how})
    return df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return df.select(*[col(c) for c in columns])


def handle_outliers(df: DataFrame, columns: Sequence[str] | None = None, method: str = "IQR", handling: str = "remove",
                    z_thresh: float = 3.0, custom: Mapping[str, Mapping] | None = None,
                    only_custom: bool = False) -> DataFrame:
    require_columns(df, [*(columns or []), *(custom or {})])
    return outliers.handle_outliers(df, method, handling, z_thresh=z_thresh, columns=columns, custom=custom,
                                    only_custom=only_custom)[0]


def fill_missing(df: DataFrame, order_by: str | None = None, numeric_strategy: str = "median",
                 categorical_strategy: str = "mode", datetime_strategy: str = "ffill", threshold: float = 0.8,
                 target: str | None = None, default_date: str | None = None, custom: Mapping[str, str] | None = None,
                 only_custom: bool = False) -> DataFrame:
    require_columns(df, [c for c in (order_by, target, *(custom or {})) if c is not None])
    return missing.fill_missing(df, order_by, numeric_strategy, categorical_strategy, datetime_strategy, threshold,
                                target, default_date, custom, only_custom)[0]


def detect_data_types(df: DataFrame, date_threshold: float = inference.DATE_THRESHOLD,
                      num_threshold: float = inference.NUMERIC_THRESHOLD) -> DataFrame:
    return inference.detect_data_types(df, date_threshold=date_threshold, num_threshold=num_threshold)[0]


OPERATIONS = {
    "remove_duplicates": dedup.remove_duplicates,
    "outliers_remove": handle_outliers,
    "handle_outliers": handle_outliers,
    "fill_missing": fill_missing,
    "impute": missing.impute,
    "drop_missing_rows": missing.drop_missing_rows,
    "drop_sparse_columns": missing.drop_sparse_columns,
    "detect_data_types": detect_data_types,
    "format_case": format_case,
    "select_columns": select_columns,
    "rename_columns": C.rename_columns,
    "duplicate_column": C.duplicate_column,
    "drop_columns": C.drop_columns,
    "cast_numeric": C.cast_numeric,
    "cast_datetime": C.cast_datetime,
    "cast_boolean": C.words_to_boolean,
    "cast_string": C.cast_string,
    "datetime_parts": C.datetime_parts,
    "combine_date_time": C.combine_date_time,
    "combine_columns": C.combine_columns,
    "split_delimiter": C.split_delimiter,
    "split_half": C.split_half,
    "remove_special_characters": C.remove_special_characters,
    "add_affix": C.add_affix,
    "fixed_decimals": C.fixed_decimals,
}

#: Operations that can change the number of rows; their results are stored and counted.
ROW_FILTERS = {"remove_duplicates", "outliers_remove", "handle_outliers", "fill_missing", "impute", "drop_missing_rows"}


def validate_recipe(df: DataFrame, steps: Sequence[tuple[str, Mapping]]) -> None:
    """Raise a ValueError that names the first step that could not run on ``df``."""
    trial = df.sparkSession.createDataFrame([], df.schema)
    for i, (name, params) in enumerate(steps, 1):
        if name not in OPERATIONS:
            raise ValueError(f"step {i}: unknown operation {name}")
        try:
            inspect.signature(OPERATIONS[name]).bind(trial, **params)
            trial = OPERATIONS[name](trial, **params)
        except (TypeError, ValueError) as problem:
            raise ValueError(f"step {i}: {name}: {problem}") from problem


AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("sequence", T.IntegerType()),
    T.StructField("operation", T.StringType()), T.StructField("parameters", T.StringType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
    T.StructField("applied_on", T.TimestampNTZType()),
])


def run_recipe(df: DataFrame, steps: Sequence[tuple[str, Mapping]], table_name: str, folder: str
               ) -> tuple[DataFrame, DataFrame]:
    """Apply the steps; return the result and its audit rows.

    What a step leaves that can change the number of rows is written below
    ``folder``, so neither counting it nor a later step runs it again. The
    result reads from there.
    """
    validate_recipe(df, steps)
    rows = df.count()
    audit = []
    out = df
    for i, (name, params) in enumerate(steps, 1):
        before = rows
        out = OPERATIONS[name](out, **params)
        if name in ROW_FILTERS:
            out.write.parquet(f"{folder}/{i}")
            out = df.sparkSession.read.schema(out.schema).parquet(f"{folder}/{i}")
            rows = out.count()
        audit.append((table_name, i, name, json.dumps(params, sort_keys=True, default=str), before, rows,
                      dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
    return out, df.sparkSession.createDataFrame(audit, AUDIT_SCHEMA)


def preview_recipe(df: DataFrame, steps: Sequence[tuple[str, Mapping]], rows: int = 20) -> DataFrame:
    """The first rows that a recipe would give; nothing is stored or counted."""
    validate_recipe(df, steps)
    for name, params in steps:
        df = OPERATIONS[name](df, **params)
    return df.limit(rows)


INSPECTION_RECIPE = [
    ("remove_duplicates", {}),
    ("format_case", {"columns": {"category": ["strip", "lower"]}}),
    ("cast_numeric", {"column": "score", "to": "float"}),
    ("outliers_remove", {"columns": ["score"], "method": "IQR", "handling": "remove"}),
]


SITE_RECIPE = [
    ("format_case", {"columns": {"city": ["strip", "upper"], "tariff_code": ["strip", "upper"]}}),
    ("impute", {"column": "city", "strategy": "mode"}),
    ("cast_datetime", {"column": "opened", "layouts": ["yyyy-M-d H:m:s", "yyyy-M-d", "d-M-yyyy", "M/d/yyyy", "d MMM yyyy"]}),
    ("datetime_parts", {"columns": {"opened": ["Year"]}}),
    ("cast_numeric", {"column": "floor_area"}),
    ("handle_outliers", {"columns": ["floor_area"], "method": "IQR", "handling": "adjust"}),
    ("impute", {"column": "floor_area", "strategy": "median"}),
    ("impute", {"column": "monthly_budget", "strategy": "median"}),
    ("cast_boolean", {"column": "has_solar", "true": ["Yes"], "false": ["No"]}),
    ("split_delimiter", {"column": "postcode", "delimiter": " "}),
    ("select_columns", {"columns": ["site_id", "site_code", "site_name", "city", "postcode_Part1", "postcode_Part2",
                                    "opened", "opened_Year", "floor_area", "has_solar", "tariff_code", "monthly_budget",
                                    "contact_email"]}),
]


def apply_recipe(store: TableStore, df: DataFrame, steps, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Run a recipe, save the result as the working table and append its audit rows."""
    with scratch_dir(df.sparkSession, "recipe-steps") as folder:
        out, audit = run_recipe(df, steps, table_name, folder)
        saved = store.save(f"working/{table_name}", out)
    store.append("applied_steps", audit)
    return saved, audit


def inspections_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved inspections recipe and store the result as the working table."""
    store = TableStore(spark, job_dir(spark, "recipes", data_dir))
    saved, _ = apply_recipe(store, read_table(spark, data_dir, "inspections"), INSPECTION_RECIPE, "inspections")
    return saved


def inspections_recipe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inspections recipe; return the audit rows that this run added to the stored ones."""
    store = TableStore(spark, job_dir(spark, "recipes", data_dir))
    _, audit = apply_recipe(store, read_table(spark, data_dir, "inspections"), INSPECTION_RECIPE, "inspections")
    return audit


def curated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved sites recipe and store the result as the working table."""
    store = TableStore(spark, job_dir(spark, "recipes", data_dir))
    saved, _ = apply_recipe(store, read_table(spark, data_dir, "sites"), SITE_RECIPE, "sites")
    return saved
