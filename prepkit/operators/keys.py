"""Primary-key, foreign-key and cardinality discovery from the data alone.

Every table is scanned once into a value-count table: one row per
(table, column, distinct non-null value) with its multiplicity. That single
shuffle, pre-aggregated on the map side so hot values never pile up in one
task, answers uniqueness, null counts, distinct counts and cardinality for
every column. Inclusion (is every value of column X also a value of key K?)
is then one equi-join of distinct child values against distinct key values
on (type, value); the fan-out of that join is bounded by the number of key
columns sharing a type, not by the data.

Only string and integer columns take part, with types as stored, so ``int``
and ``bigint`` never match each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.names import INTEGER_TYPES, col, is_integer, is_string, type_name

ONE_TO_ONE = "One-to-One (1:1)"
ONE_TO_MANY = "One-to-Many (1:M)"

# Pseudo column whose single value counts the rows of a table.
_ROWS = "\u0000rows"
# Long strings are compared through a digest to keep the shuffle narrow.
# The marker makes a digest longer than any string kept as it is, so the two
# forms can never be equal.
_LONG_TEXT = 64


def key_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(name, type) of the string and integer columns, in schema order."""
    out = []
    for f in df.schema.fields:
        if is_string(f.dataType):
            out.append((f.name, "string"))
        elif is_integer(f.dataType):
            out.append((f.name, type_name(f.dataType)))
    return out


def _string_repr(c):
    return F.when(F.length(c) > _LONG_TEXT,
                  F.concat(F.lit("\u0001" * 2), F.sha2(c, 256))).otherwise(c)


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, type_name, int_value, str_value, cnt).

    One row per distinct non-null value of each string or integer column,
    plus one row per table under a reserved column name whose ``cnt`` is
    the table's row count.
    """
    parts = []
    for table, df in tables.items():
        entries = [F.struct(F.lit(_ROWS).alias("column_name"), F.lit("").alias("type_name"),
                            F.lit(0).cast("bigint").alias("int_value"),
                            F.lit(None).cast("string").alias("str_value"))]
        for name, tname in key_columns(df):
            if tname == "string":
                iv, sv = F.lit(None).cast("bigint"), _string_repr(col(name))
            else:
                iv, sv = col(name).cast("bigint"), F.lit(None).cast("string")
            entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(tname).alias("type_name"),
                                    iv.alias("int_value"), sv.alias("str_value")))
        exploded = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                    .where(F.col("int_value").isNotNull() | F.col("str_value").isNotNull()))
        counted = (exploded.groupBy("column_name", "type_name", "int_value", "str_value")
                   .agg(F.count(F.lit(1)).alias("cnt"))
                   .select(F.lit(table).alias("table_name"), "column_name", "type_name",
                           "int_value", "str_value", "cnt"))
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class ColumnStat:
    table: str
    column: str
    type_name: str
    position: int
    distinct: int = 0
    non_null: int = 0
    max_repeat: int = 0
    min_value: int | None = None
    max_value: int | None = None


@dataclass
class Key:
    table: str
    columns: tuple[str, ...]
    types: tuple[str, ...]

    @property
    def is_integer(self) -> bool:
        return all(t in INTEGER_TYPES for t in self.types)


@dataclass
class Reference:
    parent: Key
    child_table: str
    child_columns: tuple[str, ...]
    coverage: float | None = None


@dataclass
class KeyProfile:
    """Per-column statistics of a set of tables, from one value-count pass."""

    tables: dict[str, DataFrame]
    rows: dict[str, int]
    columns: dict[tuple[str, str], ColumnStat]
    counts: DataFrame
    order: dict[str, list[str]] = field(default_factory=dict)

    def stat(self, table: str, column: str) -> ColumnStat:
        return self.columns[(table, column)]

    def table_columns(self, table: str) -> list[ColumnStat]:
        return [self.columns[(table, c)] for c in self.order[table]]


def profile_keys(tables: Mapping[str, DataFrame]) -> KeyProfile:
    """Run the value-count pass and fetch its per-column summary.

    The summary has one row per column, so what reaches the driver is
    bounded by the schema, not by the data.
    """
    tables = dict(tables)
    counts = value_counts(tables).persist()
    summary = (counts.groupBy("table_name", "column_name", "type_name")
               .agg(F.count(F.lit(1)).alias("distinct"), F.sum("cnt").alias("non_null"),
                    F.max("cnt").alias("max_repeat"), F.min("int_value").alias("min_value"),
                    F.max("int_value").alias("max_value"))
               .collect())
    rows = {t: 0 for t in tables}
    stats: dict[tuple[str, str], ColumnStat] = {}
    order: dict[str, list[str]] = {}
    for t, df in tables.items():
        order[t] = []
        for pos, (name, tname) in enumerate(key_columns(df)):
            stats[(t, name)] = ColumnStat(t, name, tname, pos)
            order[t].append(name)
    for r in summary:
        if r["column_name"] == _ROWS:
            rows[r["table_name"]] = int(r["non_null"])
            continue
        s = stats[(r["table_name"], r["column_name"])]
        s.distinct, s.non_null, s.max_repeat = int(r["distinct"]), int(r["non_null"]), int(r["max_repeat"])
        s.min_value, s.max_value = r["min_value"], r["max_value"]
    return KeyProfile(tables, rows, stats, counts, order)


def candidate_keys(profile: KeyProfile) -> list[Key]:
    """Single columns with no null and no repeated value, in schema order."""
    keys = []
    for t in profile.tables:
        n = profile.rows[t]
        if n == 0:
            continue
        for s in profile.table_columns(t):
            if s.non_null == n and s.max_repeat == 1:
                keys.append(Key(t, (s.column,), (s.type_name,)))
    return keys


#: Combinations of columns are first tried on one in so many of their values.
VALUE_SHARE = 64


def _repeated_combinations(df: DataFrame, entries: Sequence[Column], value_cols: Sequence[str], one_in: int = 1) -> set[int]:
    """Numbers of the combinations with a value that occurs more than once.

    Values are left out by their hash, so one that is looked at is counted in full.
    """
    rows = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    if one_in > 1:
        rows = rows.where(F.xxhash64("combo", *value_cols) % one_in == 0)
    counts = rows.groupBy("combo", *value_cols).agg(F.count(F.lit(1)).alias("cnt"))
    return {r["combo"] for r in counts.where("cnt > 1").select("combo").distinct().collect()}


def composite_keys(profile: KeyProfile, max_columns: int = 2,
                   single: Sequence[Key] | None = None) -> list[Key]:
    """Jointly unique combinations of 2..max_columns null-free columns.

    Only tables without a single-column key are searched. A combination
    whose distinct-count product is below the row count cannot be unique,
    which rules it out without a shuffle. Of the rest, most have repeats in a
    small share of their values already; only those without are checked on all
    rows, all combinations of one table in one aggregate.
    """
    single = candidate_keys(profile) if single is None else single
    has_key = {k.table for k in single}
    found: list[Key] = []
    for t, df in profile.tables.items():
        n = profile.rows[t]
        if t in has_key or n == 0:
            continue
        full = [s for s in profile.table_columns(t) if s.non_null == n]
        combos = []
        for width in range(2, max_columns + 1):
            for combo in itertools.combinations(full, width):
                product = 1
                for s in combo:
                    product *= s.distinct
                if product >= n:
                    combos.append(combo)
        if not combos:
            continue
        # Native-typed slots (integers as bigint, text through its compact
        # form) keep the shuffle narrow and avoid formatting numbers as text.
        entries = []
        for i, combo in enumerate(combos):
            slots = [F.lit(i).alias("combo")]
            for j in range(max_columns):
                s_ = combo[j] if j < len(combo) else None
                is_int = s_ is not None and s_.type_name in INTEGER_TYPES
                slots.append((col(s_.column).cast("bigint") if is_int else F.lit(None).cast("bigint")).alias(f"i{j}"))
                slots.append((_string_repr(col(s_.column)) if (s_ is not None and not is_int)
                              else F.lit(None).cast("string")).alias(f"s{j}"))
            entries.append(F.struct(*slots))
        value_cols = [c for j in range(max_columns) for c in (f"i{j}", f"s{j}")]
        repeated = _repeated_combinations(df, entries, value_cols, one_in=VALUE_SHARE)
        unique = set(range(len(combos))) - repeated
        if unique:
            unique -= _repeated_combinations(df, [entries[i] for i in sorted(unique)], value_cols)
        for i, combo in enumerate(combos):
            if i in unique:
                found.append(Key(t, tuple(s.column for s in combo), tuple(s.type_name for s in combo)))
    return found


def single_references(profile: KeyProfile, parents: Sequence[Key]) -> list[Reference]:
    """Columns of other tables whose non-null values all occur in a parent key.

    Pairs are pruned first with exact necessary conditions (same type, not
    all null, no more distinct values than the key, integer range inside
    the key's range); the survivors are decided by one join of distinct
    values.
    """
    parents = [p for p in parents if len(p.columns) == 1]
    pairs = []
    for p in parents:
        ps = profile.stat(p.table, p.columns[0])
        for (t, c), s in profile.columns.items():
            if t == p.table or s.type_name != ps.type_name or s.non_null == 0:
                continue
            if s.distinct > ps.distinct:
                continue
            if s.min_value is not None and ps.min_value is not None and (
                    s.min_value < ps.min_value or s.max_value > ps.max_value):
                continue
            pairs.append((p.table, p.columns[0], t, c))
    if not pairs:
        return []
    spark = profile.counts.sparkSession
    pair_df = spark.createDataFrame(pairs, "pt string, pc string, ct string, cc string")
    children = pair_df.select("ct", "cc").distinct()
    parent_cols = pair_df.select("pt", "pc").distinct()
    counts = profile.counts
    child_vals = (counts.join(F.broadcast(children),
                              (counts.table_name == children.ct) & (counts.column_name == children.cc))
                  .select("ct", "cc", "type_name", "int_value", "str_value"))
    parent_vals = (counts.join(F.broadcast(parent_cols),
                               (counts.table_name == parent_cols.pt) & (counts.column_name == parent_cols.pc))
                   .select("pt", "pc", F.col("type_name").alias("ptype"),
                           F.col("int_value").alias("pint"), F.col("str_value").alias("pstr")))
    matched = (child_vals.join(parent_vals,
                               (child_vals.type_name == parent_vals.ptype)
                               & child_vals.int_value.eqNullSafe(parent_vals.pint)
                               & child_vals.str_value.eqNullSafe(parent_vals.pstr))
               .join(F.broadcast(pair_df), ["pt", "pc", "ct", "cc"], "left_semi")
               .groupBy("pt", "pc", "ct", "cc").agg(F.count(F.lit(1)).alias("matched"))
               .collect())
    by_key = {(p.table, p.columns[0]): p for p in parents}
    refs = []
    for r in matched:
        child = profile.stat(r["ct"], r["cc"])
        parent = profile.stat(r["pt"], r["pc"])
        if r["matched"] == child.distinct:
            refs.append(Reference(by_key[(r["pt"], r["pc"])], r["ct"], (r["cc"],),
                                  child.distinct / parent.distinct if parent.distinct else None))
    refs.sort(key=lambda x: (x.parent.table, x.parent.columns, x.child_table,
                             profile.stat(x.child_table, x.child_columns[0]).position))
    return refs


def composite_references(profile: KeyProfile, parents: Sequence[Key]) -> list[Reference]:
    """Tables whose same-named columns reference a multi-column key.

    Child rows with a null in any key column are ignored; every other child
    combination must occur in the parent, which one anti-join decides.
    """
    refs = []
    for p in parents:
        if len(p.columns) < 2:
            continue
        parent_df = profile.tables[p.table]
        for t, df in profile.tables.items():
            if t == p.table or not all(c in df.columns for c in p.columns):
                continue
            if any(_non_null(profile, t, c) == 0 for c in p.columns):
                continue
            child = df.select(*[col(c).alias(f"k{i}") for i, c in enumerate(p.columns)]).dropna()
            parent = parent_df.select(*[col(c).alias(f"k{i}") for i, c in enumerate(p.columns)])
            child_types = [f.dataType for f in child.schema.fields]
            parent_types = [f.dataType for f in parent.schema.fields]
            if child_types != parent_types:
                child = child.select(*[F.col(f"k{i}").cast("string") for i in range(len(p.columns))])
                parent = parent.select(*[F.col(f"k{i}").cast("string") for i in range(len(p.columns))])
            keys = [f"k{i}" for i in range(len(p.columns))]
            missing = child.distinct().join(parent, keys, "left_anti")
            if missing.isEmpty():
                refs.append(Reference(p, t, tuple(p.columns)))
    return refs


def _non_null(profile: KeyProfile, table: str, column: str) -> int:
    if (table, column) in profile.columns:
        return profile.columns[(table, column)].non_null
    df = profile.tables[table]
    return df.where(col(column).isNotNull()).limit(1).count()


def reference_counts(keys: Sequence[Key], refs: Sequence[Reference]) -> list[tuple[Key, int]]:
    counts = []
    for k in keys:
        n = sum(1 for r in refs if r.parent.table == k.table and r.parent.columns == k.columns)
        counts.append((k, n))
    return counts


def finalize_keys(counted: Sequence[tuple[Key, int]]) -> dict[str, tuple[Key, int]]:
    """One key per table: the most referenced; ties as documented.

    Candidates are listed single columns first in schema order, then
    combinations. A tie above zero goes to the earliest listed; at zero,
    integer keys win over string keys, then the smaller name.
    """
    by_table: dict[str, list[tuple[Key, int]]] = {}
    for k, n in counted:
        by_table.setdefault(k.table, []).append((k, n))
    chosen = {}
    for t, cands in by_table.items():
        best = max(n for _, n in cands)
        if best > 0:
            chosen[t] = next((k, n) for k, n in cands if n == best)
        else:
            chosen[t] = min(cands, key=lambda kn: (0 if kn[0].is_integer else 1, list(kn[0].columns)))
    return chosen


def is_one_to_one(profile: KeyProfile, table: str, columns: Sequence[str]) -> bool:
    """True when the columns' distinct count, null as a value, equals the rows."""
    n = profile.rows[table]
    if len(columns) == 1 and (table, columns[0]) in profile.columns:
        s = profile.stat(table, columns[0])
        return s.distinct + (1 if s.non_null < n else 0) == n
    df = profile.tables[table]
    top = (df.groupBy(*[col(c) for c in columns]).agg(F.count(F.lit(1)).alias("cnt"))
           .agg(F.max("cnt").alias("m")).collect()[0]["m"])
    return top is None or top <= 1


def relation_type(profile: KeyProfile, table: str, columns: Sequence[str]) -> str:
    return ONE_TO_ONE if is_one_to_one(profile, table, columns) else ONE_TO_MANY


@dataclass
class Discovery:
    profile: KeyProfile
    single: list[Key]
    composite: list[Key]
    references: list[Reference]
    counted: list[tuple[Key, int]]
    final: dict[str, tuple[Key, int]]
    edges: list[tuple[Reference, str]]


def discover(tables: Mapping[str, DataFrame], max_columns: int = 2,
             keys: Mapping[str, Sequence[str]] | None = None,
             exclude: Sequence[str] = ()) -> Discovery:
    """Full key and relationship discovery over a set of tables.

    With ``keys``, those user-chosen keys are the only candidates and their
    uniqueness is not checked; every reference to them is kept. An empty
    selection runs the full search.
    """
    tables = {t: df for t, df in tables.items() if t not in set(exclude)}
    profile = profile_keys(tables)
    if keys:
        chosen = []
        for t, cols in keys.items():
            if t not in tables or not cols:
                continue
            types = dict(key_columns(tables[t]))
            chosen.append(Key(t, tuple(cols), tuple(types.get(c, "string") for c in cols)))
        single = [k for k in chosen if len(k.columns) == 1]
        composite = [k for k in chosen if len(k.columns) > 1]
    else:
        single = candidate_keys(profile)
        composite = composite_keys(profile, max_columns, single)
    refs = single_references(profile, single) + composite_references(profile, composite)
    counted = reference_counts(single + composite, refs)
    if keys:
        final = {k.table: (k, n) for k, n in counted}
    else:
        final = finalize_keys(counted)
    kept = [r for r in refs if r.parent.table in final
            and final[r.parent.table][0].columns == r.parent.columns]
    edges = [(r, relation_type(profile, r.child_table, r.child_columns)) for r in kept]
    # Every decision is taken; release the cached value counts.
    profile.counts.unpersist()
    return Discovery(profile, single, composite, refs, counted, final, edges)


EDGE_SCHEMA = T.StructType([
    T.StructField("parent_table", T.StringType()),
    T.StructField("parent_key", T.ArrayType(T.StringType())),
    T.StructField("child_table", T.StringType()),
    T.StructField("child_key", T.ArrayType(T.StringType())),
    T.StructField("relation_type", T.StringType()),
])


def edges_frame(spark: SparkSession, found: Discovery) -> DataFrame:
    rows = [(r.parent.table, list(r.parent.columns), r.child_table, list(r.child_columns), rel)
            for r, rel in found.edges]
    return spark.createDataFrame(rows, EDGE_SCHEMA)
