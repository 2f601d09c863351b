"""Declared keys, survey uploads, rule-based tags and predictive power on small built frames."""

import datetime as dt
from prepkit.plans.discovery import check_constraints
from prepkit.plans.ingest import SURVEY_HEADER, survey_responses
from prepkit.sources.store import TableStore


def test_rows_that_break_declared_keys_are_counted_and_stored(spark, tmp_path):
    catalog = spark.createDataFrame(
        [("pk", "PRIMARY KEY", "parent", "b", 2, None, None), ("pk", "PRIMARY KEY", "parent", "a", 1, None, None),
         ("fk", "FOREIGN KEY", "child", "y", 2, "parent", "b"), ("fk", "FOREIGN KEY", "child", "x", 1, "parent", "a"),
         ("open", "FOREIGN KEY", "child", "x", 1, None, None), ("gone", "FOREIGN KEY", "child", "x", 1, "absent", "a")],
        "constraint_name string, constraint_type string, table_name string, column_name string, ordinal_position int, "
        "ref_table string, ref_column string")
    parent = spark.createDataFrame([(1, "p"), (1, "p"), (1, "q"), (2, None)], "a int, b string")
    child = spark.createDataFrame([(1, "p"), (1, "q"), (1, "Q"), (2, "p"), (2, None), (None, "p")], "x int, y string")
    store = TableStore(spark, str(tmp_path))
    got = {r[0]: tuple(r)[2:] for r in check_constraints({"parent": parent, "child": child}, catalog, store).collect()}
    assert got == {"pk": ("parent", 4, 3), "fk": ("child", 6, 2), "open": ("child", 6, None)}
    stored = sorted(r["row"] for r in store.read("broken_rows").where("constraint_name = 'fk'").collect())
    assert stored == ['{"x":1,"y":"Q"}', '{"x":2,"y":"p"}']


def test_survey_records_of_all_files_are_combined_once(spark):
    # Made-up uploads: a repeated record across files, quotes, odd values and a file of another layout.
    record = '1,s1,8 Jul 2020,4,Yes,"a, ""b"" "'
    files = {"a": [SURVEY_HEADER, record, "2,NA,soon,n/a,yes,"], "b": [SURVEY_HEADER, record, "1,s1,08-07-2020,4,No,x"],
             "c": ["id,v", "1,2"]}
    rows = [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
    got = survey_responses(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    day = dt.date(2020, 7, 8)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("1", "s1", day, 4, True, 'a, "b" '), ("1", "s1", day, 4, False, "x"), ("2", None, None, None, None, None)], key=repr)
