"""What keeps profiles, quantiles and date parsing cheap on large tables."""

import re

import pytest

from prepkit.functions import parsing
from prepkit.operators import ordered
from prepkit.operators import profile as P


def _columns_read(df):
    """The columns of each scan in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+):", columns) for columns in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "t")
    spark.createDataFrame([(i, f"n{i % 7}", i / 3) for i in range(50)], "a long, b string, c double").write.parquet(path)
    return spark.read.parquet(path)


def test_a_task_counts_the_values_of_one_column(stored):
    counts = P.frequency_table(stored)
    assert _columns_read(counts) == [["a"], ["b"], ["c"]]
    assert {r["column_name"]: r["count"] for r in counts.groupBy("column_name").count().collect()} == {"a": 50, "b": 7, "c": 50}


def test_values_are_dealt_out_over_more_tasks_as_tables_grow(stored, monkeypatch):
    monkeypatch.setattr(P, "VALUES_PER_TASK", 10)
    monkeypatch.setattr(P, "COUNTED_ROWS", 20)
    counts = P.frequency_table(stored)
    assert counts.rdd.getNumPartitions() == 15  # 3 columns of 50 rows
    assert {r["value"]: r["cnt"] for r in counts.where("column_name = 'b'").collect()} == {f"n{i}": 8 if i == 0 else 7 for i in range(7)}


@pytest.mark.parametrize("profile", [P.profile_text, P.profile_moments])
def test_text_and_moments_are_summed_column_by_column(stored, profile):
    assert _columns_read(profile(stored)) == [["a"], ["b"], ["c"]]
    assert {r["column_name"] for r in profile(stored).collect()} == {"a", "b", "c"}


def test_text_without_the_shape_of_a_layout_is_not_parsed(spark):
    assert [bool(re.search(parsing.layout_shape("d-M-yyyy H:m:s"), t)) for t in ("7-12-2024 3:04:05", "7-12-2024", "TA10")] == [True, False, False]
    texts = {"2024-3-7": "yyyy-M-d", " 7 Mar 2024 ": "d MMM yyyy", "Mar 7, 2024": "MMM d, yyyy", "3/7/2024": "M/d/yyyy", "20240307": "yyyyMMdd",
             "7 o'clock": "yyyy-M-d"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, layout in texts.items():
        got = df.where(df.t == text).select(parsing.parse_timestamp(df.t, layout).alias("d")).first()["d"]
        assert str(got) == ("None" if "clock" in text else "2024-03-07 00:00:00")


def test_quartiles_share_one_sketch(spark, monkeypatch):
    sketches, sketch = [], ordered.F.percentile_approx
    monkeypatch.setattr(ordered.F, "percentile_approx", lambda *a: sketches.append(a) or sketch(*a))
    df = spark.range(10).selectExpr("cast(id * id as double) as v")
    assert ordered.exact_quantiles(df, "v", [0.25, 0.75]) == (10, [5.25, 45.75])
    assert len(sketches) == 1
