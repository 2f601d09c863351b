"""Key and relationship discovery jobs over stored tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The heavy lifting is in :mod:`prepkit.operators.keys`: one
value-count shuffle per table and one inclusion join; what reaches the
driver is one summary row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.names import col
from prepkit.operators import keys as K
from prepkit.session import job_dir
from prepkit.sources.store import TableStore
from prepkit.sources.tables import read_tables

STAR_SCHEMA_TABLES = ("region", "nation", "supplier", "customer", "part", "orders", "lineitem")
SOURCE_TABLES = ("tariffs", "tariff_bands", "sites", "meters", "readings", "forecasts")


def star_schema_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and relationships of the seven star-schema tables, from data alone."""
    found = K.discover(read_tables(spark, data_dir, STAR_SCHEMA_TABLES))
    return K.edges_frame(spark, found)


def source_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and relationships of the metering source tables, from data alone."""
    found = K.discover(read_tables(spark, data_dir, SOURCE_TABLES))
    return K.edges_frame(spark, found)


def relationships_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rediscovery with user-chosen keys and the forecasts table left out."""
    user_keys = {"sites": ["site_code"], "meters": ["meter_id"], "tariffs": ["tariff_code"],
                 "tariff_bands": ["tariff_code", "band"]}
    found = K.discover(read_tables(spark, data_dir, SOURCE_TABLES), keys=user_keys,
                       exclude=["forecasts"])
    return K.edges_frame(spark, found)


def source_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source tables in ascending row count, ties by name."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return table_sizes(tables)


def table_sizes(tables) -> DataFrame:
    counts = None
    for t, df in tables.items():
        c = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    # One row per table: a global window over this tiny frame is safe.
    w = Window.orderBy("rows", "table_name")
    return counts.select("table_name", "rows", F.row_number().over(w).cast("int").alias("position"))


def source_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = K.profile_keys(read_tables(spark, data_dir, SOURCE_TABLES))
    rows = [(k.table, k.columns[0]) for k in K.candidate_keys(profile)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def source_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = K.profile_keys(read_tables(spark, data_dir, SOURCE_TABLES))
    rows = [(k.table, list(k.columns)) for k in K.composite_keys(profile)]
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>")


def source_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = K.profile_keys(read_tables(spark, data_dir, SOURCE_TABLES))
    refs = K.single_references(profile, K.candidate_keys(profile))
    rows = [(r.parent.table, r.parent.columns[0], r.child_table, r.child_columns[0], float(r.coverage))
            for r in refs]
    return spark.createDataFrame(rows, "parent_table string, parent_column string, child_table string, "
                                       "child_column string, coverage double")


def source_composite_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = K.profile_keys(read_tables(spark, data_dir, SOURCE_TABLES))
    single = K.candidate_keys(profile)
    refs = K.composite_references(profile, K.composite_keys(profile, 2, single))
    rows = [(r.parent.table, list(r.parent.columns), r.child_table, list(r.child_columns)) for r in refs]
    return spark.createDataFrame(rows, "parent_table string, parent_key array<string>, "
                                       "child_table string, child_key array<string>")


_COUNT_SCHEMA = "table_name string, key_columns array<string>, references bigint"


def source_key_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    found = K.discover(read_tables(spark, data_dir, SOURCE_TABLES))
    rows = [(k.table, list(k.columns), n) for k, n in found.counted]
    return spark.createDataFrame(rows, _COUNT_SCHEMA)


def source_final_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    found = K.discover(read_tables(spark, data_dir, SOURCE_TABLES))
    rows = [(t, list(k.columns), n) for t, (k, n) in found.final.items()]
    return spark.createDataFrame(rows, _COUNT_SCHEMA)


CARDINALITY_LINKS = (
    ("meters", ("site_id",), "sites", ("site_id",)),
    ("forecasts", ("site_id",), "sites", ("site_id",)),
    ("readings", ("meter_id",), "meters", ("meter_id",)),
    ("readings", ("tariff_code", "band"), "tariff_bands", ("tariff_code", "band")),
)


def link_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one or one-to-many for given parent-child links, from the child's data."""
    tables = read_tables(spark, data_dir, ("sites", "meters", "readings", "forecasts", "tariff_bands"))
    return cardinality_of_links(spark, tables, CARDINALITY_LINKS)


def cardinality_of_links(spark, tables, links) -> DataFrame:
    """Label each (child, child_key, parent, parent_key) link.

    All single-column child keys of one table are measured in one aggregate:
    the largest multiplicity of any value, nulls grouped together, is 1
    exactly when the distinct count with null as a value equals the rows.
    """
    out = []
    by_child: dict[str, list] = {}
    for link in links:
        by_child.setdefault(link[0], []).append(link)
    for child, child_links in by_child.items():
        df = tables[child]
        for link in child_links:
            top = (df.groupBy(*[F.col(c) for c in link[1]]).agg(F.count(F.lit(1)).alias("cnt"))
                   .agg(F.max("cnt").alias("m")).collect()[0]["m"])
            rel = K.ONE_TO_ONE if (top is None or top <= 1) else K.ONE_TO_MANY
            out.append((link[0], list(link[1]), link[2], list(link[3]), rel))
    return spark.createDataFrame(out, "child_table string, child_key array<string>, parent_table string, "
                                      "parent_key array<string>, relation_type string")


DECLARED_SCHEMA = T.StructType([
    T.StructField("constraint_name", T.StringType()),
    T.StructField("parent_table", T.StringType()),
    T.StructField("parent_key", T.ArrayType(T.StringType())),
    T.StructField("child_table", T.StringType()),
    T.StructField("child_key", T.ArrayType(T.StringType())),
    T.StructField("relation_type", T.StringType()),
])


def declared_foreign_keys(catalog_keys: DataFrame, delivered) -> DataFrame:
    """Declared foreign keys whose both tables are delivered, columns aligned by ordinal."""
    fk = catalog_keys.where(F.col("constraint_type") == "FOREIGN KEY")
    names = list(delivered)
    grouped = (fk.groupBy("constraint_name")
               .agg(F.first("table_name").alias("child_table"),
                    F.first("ref_table").alias("parent_table"),
                    F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name", "ref_column")))
                    .alias("cols"),
                    F.bool_and(F.col("table_name").isin(names) & F.col("ref_table").isin(names)).alias("ok")))
    return (grouped.where("ok")
            .select("constraint_name", "parent_table",
                    F.transform("cols", lambda s: s["ref_column"]).alias("parent_key"),
                    "child_table", F.transform("cols", lambda s: s["column_name"]).alias("child_key")))


def declared_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared foreign keys from the catalog, each measured for cardinality."""
    delivered = ("tariffs", "tariff_bands", "sites", "meters", "readings")
    tables = read_tables(spark, data_dir, delivered)
    catalog = read_tables(spark, data_dir, ["catalog_keys"])["catalog_keys"]
    links = declared_foreign_keys(catalog, delivered).collect()
    rows = []
    for r in links:
        df = tables[r["child_table"]]
        top = (df.groupBy(*[F.col(c) for c in r["child_key"]]).agg(F.count(F.lit(1)).alias("cnt"))
               .agg(F.max("cnt").alias("m")).collect()[0]["m"])
        rel = K.ONE_TO_ONE if (top is None or top <= 1) else K.ONE_TO_MANY
        rows.append((r["constraint_name"], r["parent_table"], list(r["parent_key"]), r["child_table"],
                     list(r["child_key"]), rel))
    return spark.createDataFrame(rows, DECLARED_SCHEMA)


def declared_constraints(catalog_keys: DataFrame, delivered: Sequence[str]) -> DataFrame:
    """Declared keys among delivered tables, with their columns in ordinal order."""
    return (catalog_keys.groupBy("constraint_name")
            .agg(F.max("constraint_type").alias("constraint_type"), F.max("table_name").alias("table_name"),
                 F.max("ref_table").alias("ref_table"),
                 F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name", "ref_column"))).alias("columns"))
            .where(F.col("table_name").isin(*delivered) & F.coalesce(F.col("ref_table").isin(*delivered), F.lit(True))))


def rows_without_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows with a null in ``key``, and all rows of every key that occurs more than once."""
    complete = reduce(Column.__and__, [col(c).isNotNull() for c in key])
    repeated = (df.where(complete).groupBy(*[col(c).alias(f"_k{i}") for i, c in enumerate(key)])
                .agg(F.count("*").alias("_n")).where("_n > 1"))
    same = [col(c) == F.col(f"_k{i}") for i, c in enumerate(key)]
    return df.where(~complete).unionAll(df.join(repeated, same, "left_semi"))


def rows_without_parent(df: DataFrame, key: Sequence[str], parent: DataFrame, parent_key: Sequence[str]) -> DataFrame:
    """Rows with a complete ``key`` whose values stand together in no row of ``parent``."""
    known = parent.select(*[col(c).alias(f"_k{i}") for i, c in enumerate(parent_key)]).distinct()
    same = [col(c) == F.col(f"_k{i}") for i, c in enumerate(key)]
    return df.where(reduce(Column.__and__, [col(c).isNotNull() for c in key])).join(known, same, "left_anti")


def check_constraints(tables: Mapping[str, DataFrame], catalog_keys: DataFrame, store: TableStore) -> DataFrame:
    """A row per declared key with the rows of its table and how many break it.

    The breaking rows are stored as JSON text in the table ``broken_rows``, with
    the constraint that they break. A foreign key that names no parent is not checked.
    """
    spark = catalog_keys.sparkSession
    constraints = declared_constraints(catalog_keys, list(tables)).collect()
    broken, checked = [], []
    for c in constraints:
        df, key, parent_key = tables[c["table_name"]], [k["column_name"] for k in c["columns"]], [k["ref_column"] for k in c["columns"]]
        if c["constraint_type"] == "PRIMARY KEY":
            rows = rows_without_unique_key(df, key)
        elif c["ref_table"] is None or None in parent_key:
            continue
        else:
            rows = rows_without_parent(df, key, tables[c["ref_table"]], parent_key)
        checked.append(c["constraint_name"])
        broken.append(rows.select(F.lit(c["constraint_name"]).alias("constraint_name"), F.lit(c["table_name"]).alias("table_name"),
                                  F.to_json(F.struct(*[col(x) for x in df.columns]), {"ignoreNullFields": "false"}).alias("row")))
    counts = {}
    if broken:
        stored = store.save("broken_rows", reduce(DataFrame.unionAll, broken))
        counts = dict(stored.groupBy("constraint_name").count().collect())
    sizes = {t: tables[t].count() for t in {c["table_name"] for c in constraints}}
    return spark.createDataFrame(
        [(c["constraint_name"], c["constraint_type"], c["table_name"], sizes[c["table_name"]],
          counts.get(c["constraint_name"], 0) if c["constraint_name"] in checked else None) for c in constraints],
        "constraint_name string, constraint_type string, table_name string, rows bigint, violations bigint")


def declared_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source database's declared keys and set the rows that break them aside."""
    tables = read_tables(spark, data_dir, ("tariffs", "tariff_bands", "sites", "meters", "readings"))
    return check_constraints(tables, read_tables(spark, data_dir, ["catalog_keys"])["catalog_keys"],
                             TableStore(spark, job_dir(spark, "declared-keys", data_dir)))


# Reference SQL (DuckDB dialect, tables as views under their names).
SOURCE_TABLE_SIZES_SQL = """
SELECT table_name, rows, CAST(row_number() OVER (ORDER BY rows, table_name) AS INTEGER) AS position
FROM (SELECT 'tariffs' AS table_name, count(*) AS rows FROM tariffs
      UNION ALL SELECT 'tariff_bands', count(*) FROM tariff_bands
      UNION ALL SELECT 'sites', count(*) FROM sites
      UNION ALL SELECT 'meters', count(*) FROM meters
      UNION ALL SELECT 'readings', count(*) FROM readings
      UNION ALL SELECT 'forecasts', count(*) FROM forecasts)
"""
