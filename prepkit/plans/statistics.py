"""Profiling, association and target-detection jobs over the metering tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import association as A
from prepkit.operators import profile as P
from prepkit.operators import target as TG
from prepkit.session import job_dir
from prepkit.sources.tables import read_table

METERING_TABLES = ("tariffs", "tariff_bands", "sites", "meters", "readings", "forecasts", "inspections")


def site_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_frequencies(read_table(spark, data_dir, "sites"))


def site_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_text(read_table(spark, data_dir, "sites"))


def meter_moment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_moments(read_table(spark, data_dir, "meters"))


def site_column_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_features(read_table(spark, data_dir, "sites"))


def site_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.scale_features(P.column_features(read_table(spark, data_dir, "sites")))


def all_tables_column_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-feature profile of every column of every delivered metering table."""
    parts = [P.column_features(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in METERING_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def meter_distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distribution_stats(read_table(spark, data_dir, "meters"))


def meter_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.encode_columns(read_table(spark, data_dir, "meters"))


def reading_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.standardize(read_table(spark, data_dir, "readings"), ["kwh", "voltage"])


def reading_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_summary(read_table(spark, data_dir, "readings"),
                                 ["reading_id", "meter_id", "kwh", "voltage"])


def meter_kind_firmware_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    res = A.chi_square_pairs(read_table(spark, data_dir, "meters"), [("meter_kind", "firmware")])
    return res.select("column_a", "column_b", "statistic", "dof", "p_value")


def energy_by_band_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    res = A.anova_pairs(read_table(spark, data_dir, "readings"), [("band", "kwh")])
    return res.select("categorical_column", "numeric_column", "f_statistic", "df_between", "df_within", "p_value")


def energy_voltage_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    res = A.pearson_pairs(read_table(spark, data_dir, "readings"), [("kwh", "voltage")])
    return (res.where((F.col("n") >= 3) & F.col("r").isNotNull())
            .select("column_a", "column_b", "n", "r", "p_value"))


def meter_target_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.target_stats_score(read_table(spark, data_dir, "meters"))


def detect_target(df: DataFrame, table_name: str) -> DataFrame:
    """The likely prediction target by the statistical path (no trained model)."""
    if df.isEmpty():
        raise ValueError(f"table {table_name} is empty")
    top = A.target_stats_score(df, top=1)
    return top.select(F.lit(table_name).alias("table_name"), F.col("column_name").alias("target_column"),
                      F.lit(None).cast("double").alias("confidence"))


def meter_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_target(read_table(spark, data_dir, "meters"), "meters")


def bounded_sample(df: DataFrame, sample_size: int = 30_000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, sample_size) rows.

    Rows are ranked by a seeded hash of their content (ties by content), and
    the smallest ``sample_size`` are kept. Only rows with a hash just small
    enough for that many are ranked; should repeated rows leave too few of
    them, all are.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    n = df.count()
    share = (sample_size + 10 * sample_size ** 0.5 + 10) / max(n, 1)
    if share < 1:
        small = df.where(key <= F.lit(int(share * 2 ** 64) - 2 ** 63))
        if small.count() >= sample_size:
            df = small
    return df.orderBy(key, *cols).limit(sample_size)


def readings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_sample(read_table(spark, data_dir, "readings"))


# ------------------------------------------------------------------ target candidates

def meter_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mutual information of each meters column with every other column."""
    meters = TG.EncodedTable(read_table(spark, data_dir, "meters"))
    return meters.finish(meters.mutual_information())


def meter_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated power of each meters column alone to predict the others."""
    meters = TG.EncodedTable(read_table(spark, data_dir, "meters"))
    return meters.finish(meters.predictive_power())


def meter_target_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated score of a forest predicting each meters column from all others."""
    meters = TG.EncodedTable(read_table(spark, data_dir, "meters"))
    return meters.finish(meters.forests().select("column_name", "mean_cv_score_as_target"))


def meter_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed and non-zero importances of the other columns in each column's forest."""
    meters = TG.EncodedTable(read_table(spark, data_dir, "meters"))
    return meters.finish(meters.forests().drop("mean_cv_score_as_target"))


def meter_target_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 target-candidate features per meters column."""
    return TG.target_features({"meters": read_table(spark, data_dir, "meters")}).drop("table_name")


def delivered_table_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a target model to the labelled columns, save it, and find the target of every delivered table with it.

    The model is kept in the job's folder, where ``PipelineModel.load`` finds it
    for :func:`prepkit.operators.target.detect_targets` on other tables.
    """
    tables = {t: read_table(spark, data_dir, t) for t in METERING_TABLES}
    tables = {t: df for t, df in tables.items() if not df.isEmpty()}
    features = TG.target_features(tables)
    path = f"{job_dir(spark, 'models', data_dir)}/targets"
    TG.fit_target_model(features, read_table(spark, data_dir, "column_labels")).write().overwrite().save(path)
    return TG.detect_targets(tables, PipelineModel.load(path), features)
