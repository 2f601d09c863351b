"""Getting data in: uploaded CSV files, source databases and their declared types.

* :func:`import_csv_lines` turns raw CSV lines (one row per line, as an
  upload arrives) into one typed table per file. Lines are parsed with the
  built-in ``from_csv`` on the executors; the per-file type decisions come
  from one aggregate grouped by file.
* :func:`conform_types` casts each column to the canonical type of its
  declared SQL type, keeping the delivered type where a value would not
  convert; the check is one aggregate per table.
* :func:`read_jdbc_table` is a partitioned JDBC scan for live sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions import parsing as P
from prepkit.functions.names import col, is_floating, is_integer, is_string
from prepkit.sources.store import TableStore

# Declared SQL Server type -> canonical Spark type.
SQL_TYPE_MAP = {
    "bigint": "bigint", "int": "bigint", "smallint": "bigint", "tinyint": "bigint",
    "bit": "boolean",
    "decimal": "double", "numeric": "double", "money": "double", "smallmoney": "double",
    "float": "double", "real": "double",
    "date": "timestamp_ntz", "datetime": "timestamp_ntz", "datetime2": "timestamp_ntz",
    "smalldatetime": "timestamp_ntz",
    "time": "string", "char": "string", "varchar": "string", "text": "string",
    "nchar": "string", "nvarchar": "string", "ntext": "string",
}

# Tokens read as missing in uploaded CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "null", "nan")
INTEGER_TEXT = r"^[+-]?[0-9]+$"
BOOLEAN_TEXT = ("True", "False", "true", "false", "TRUE", "FALSE")


def spark_type_for(declared: str) -> str:
    return SQL_TYPE_MAP.get((declared or "").strip().lower(), "string")


def _conversion(c: Column, source: T.DataType, target: str) -> tuple[Column, Column]:
    """(converted value, true where a non-null value fails to convert)."""
    if target == "boolean":
        if isinstance(source, T.BooleanType):
            return c, F.lit(False)
        if is_string(source):
            low = F.lower(c)
            return F.when(low == "true", True).when(low == "false", False), c.isNotNull() & ~low.isin("true", "false")
        if is_integer(source) or is_floating(source):
            return F.when(c == 1, True).when(c == 0, False), c.isNotNull() & ~c.isin(0, 1)
    if target == "bigint":
        if is_integer(source):
            return c.cast("bigint"), F.lit(False)
        if is_floating(source):
            ok = ~F.isnan(c) & (c == F.floor(c))
            return F.when(ok, c.try_cast("bigint")), c.isNotNull() & (~ok | c.try_cast("bigint").isNull())
    if target == "double" and is_string(source):
        v = P.parse_decimal(c)
        return v, c.isNotNull() & v.isNull()
    converted = c.try_cast(target)
    return converted, c.isNotNull() & converted.isNull()


def conform_report(df: DataFrame, declared: Mapping[str, str]) -> list[tuple[str, str, str, bool]]:
    """(column, declared_type, spark_type, converted) for the declared columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c in declared if c in fields]
    aggs = []
    for i, c in enumerate(names):
        _, fails = _conversion(col(c), fields[c], spark_type_for(declared[c]))
        aggs.append(F.count_if(fails).alias(f"f{i}"))
    row = df.agg(*aggs).collect()[0] if aggs else {}
    out = []
    for i, c in enumerate(names):
        target = spark_type_for(declared[c])
        ok = row[f"f{i}"] == 0
        out.append((c, declared[c], target if ok else fields[c].simpleString(), ok))
    return out


def conform_types(df: DataFrame, declared: Mapping[str, str],
                  report: Sequence[tuple[str, str, str, bool]] | None = None) -> DataFrame:
    """Cast each declared column to its canonical type where every value converts."""
    report = conform_report(df, declared) if report is None else report
    ok = {c: spark_type_for(d) for c, d, _, converted in report if converted}
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for c in df.columns:
        if c in ok and fields[c].simpleString() != ok[c]:
            value, _ = _conversion(col(c), fields[c], ok[c])
            exprs.append(value.cast(ok[c]).alias(c))
        else:
            exprs.append(col(c))
    return df.select(*exprs)


def clean_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def declared_columns(catalog_columns: DataFrame, tables: Sequence[str]) -> dict[str, dict[str, str]]:
    """{table: {column: declared type}} in ordinal order, from a catalog table.

    The catalog holds one row per declared column, so it is small.
    """
    rows = (catalog_columns.where(F.col("table_name").isin(list(tables)))
            .select("table_name", "column_name", "data_type", "ordinal_position")
            .orderBy("table_name", "ordinal_position").collect())
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        out.setdefault(r["table_name"], {})[r["column_name"]] = r["data_type"]
    return out


def ingest_tables(store: TableStore, tables: Mapping[str, DataFrame],
                  declared: Mapping[str, Mapping[str, str]]) -> list[tuple[str, int, int]]:
    """Conform, skip empty, save a raw copy and a working copy read from it.

    Every run writes new versions of both copies, so a rerun or a restart
    overwrites rather than appends. Returns (table, rows, columns).
    """
    out = []
    for name, df in tables.items():
        conformed = clean_column_names(conform_types(df, declared.get(name, {})))
        if conformed.isEmpty():
            continue
        raw = store.save(f"raw/{name}", conformed)
        working = store.save(f"working/{name}", raw)
        rows = working.count()
        out.append((name, rows, len(working.columns)))
    return out


def table_name_for_file(file_name: Column) -> Column:
    """File name up to its first dot, with '-' replaced by '_'."""
    return F.replace(F.substring_index(file_name, ".", 1), F.lit("-"), F.lit("_"))


def _csv_fields(header_line: str) -> list[str]:
    """Split a header line, honouring quotes and doubled quotes."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(header_line):
        ch = header_line[i]
        if quoted:
            if ch == '"' and i + 1 < len(header_line) and header_line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def parse_csv_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse CSV record lines of one layout into string columns, missing tokens as null."""
    width = len(header)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = lines.select("file_name", "line_no",
                          F.from_csv(F.col("line"), schema, {"quote": '"', "escape": '"', "nullValue": "\u0000",
                                                             "mode": "PERMISSIVE"}).alias("r"))
    out = [F.col("file_name"), F.col("line_no")]
    for i, name in enumerate(header):
        v = F.col("r")[f"c{i}"]
        out.append(F.when(v.isin(*MISSING_TOKENS), F.lit(None)).otherwise(v).alias(name))
    return parsed.select(*out)


def _column_kind(value: Column) -> Column:
    """The type, as text, that all values of a group convert to."""
    text = P.strip_text(value)
    every = lambda fits: F.bool_and(F.when(value.isNotNull(), fits))
    integer = text.rlike(INTEGER_TEXT)
    return (F.when(every(integer & text.try_cast("bigint").isNotNull()), "bigint")
            .when(every(integer & text.try_cast("decimal(38,0)").isNotNull()), "decimal(38,0)")
            .when(every(text.rlike(P.DECIMAL_PATTERN)), "double")
            .when(every(value.isin(*BOOLEAN_TEXT)), "boolean").otherwise("string"))


def _as_kind(value: Column, kind: str) -> Column:
    if kind in ("bigint", "decimal(38,0)"):
        return P.strip_text(value).try_cast(kind)
    return P.parse_decimal(value) if kind == "double" else F.lower(value) == "true" if kind == "boolean" else value


def import_csv_lines(store: TableStore, upload_lines: DataFrame) -> DataFrame:
    """One typed table per uploaded file; returns (table_name, rows) per file.

    Types per file and column: bigint when every value is an integer (a
    38-digit decimal when some need more than 64 bits),
    double when every value is a decimal number, boolean for True/False
    words, else string. A table that already exists is left unchanged.

    Files with the same header and types are written together, so the number
    of jobs depends on how many kinds of files there are, not on how many files.
    """
    headers = upload_lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min("line").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in headers.select("header").distinct().collect():
        layouts.setdefault(tuple(_csv_fields(r["header"])), []).append(r["header"])
    stored = upload_lines.sparkSession.createDataFrame([(n,) for n in store.table_names()], "stored string")
    new = headers.join(stored, table_name_for_file(F.col("file_name")) == F.col("stored"), "left_anti")
    records = upload_lines.where(F.col("line_no") > 1).join(new, "file_name")
    for header, lines in layouts.items():
        parsed = parse_csv_lines(records.where(F.col("header").isin(lines)), header).persist()
        names = [h.replace(" ", "_") for h in header]
        table_name = max(names, key=len) + "_"  # no column has this name
        kinds = parsed.groupBy("file_name").agg(F.array(*(_column_kind(col(h)) for h in header)).alias("kinds")).persist()
        for r in kinds.select("kinds").distinct().collect():
            alike = kinds.where(F.col("kinds") == F.array(*map(F.lit, r["kinds"]))).select("file_name")
            store.save_each(parsed.join(alike, "file_name", "left_semi")
                            .repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
                            .select(table_name_for_file(F.col("file_name")).alias(table_name),
                                    *(_as_kind(col(h), kind).alias(n) for h, n, kind in zip(header, names, r["kinds"], strict=True))),
                            table_name)
        kinds.unpersist()
        parsed.unpersist()
    counts = upload_lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("rows"))
    return counts.select(table_name_for_file(F.col("file_name")).alias("table_name"), F.col("rows").cast("bigint").alias("rows"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Full scan of one source-database table, split on a numeric column when given.

    The bounds only decide how rows are split among partitions; every row is
    read exactly once whatever they are.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            b = (spark.read.format("jdbc").option("url", url)
                 .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                 .options(**(properties or {})).load().collect()[0])
            lower_bound, upper_bound = b["lo"], b["hi"]
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    return reader.load()

