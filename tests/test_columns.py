import datetime as dt

import pytest

from prepkit.operators import columns as C


def test_rename_swaps_headers(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, x string, y string")
    out = C.rename_columns(df, {"x": "y", "y": "x"})
    assert out.columns == ["id", "y", "x"]
    assert out.collect()[0] == (1, "a", "b")
    with pytest.raises(ValueError):
        C.rename_columns(df, {"nope": "z"})


def test_drop_and_duplicate(spark):
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    assert C.drop_columns(df, ["s", "missing"]).columns == ["id"]
    with pytest.raises(ValueError):
        C.drop_columns(df, ["missing"])
    assert C.duplicate_column(df, "s").columns == ["id", "s", "s_copy"]
    with pytest.raises(ValueError):
        C.duplicate_column(df, "s", "id")


def test_cast_numeric_is_strict(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("21,5",), ("1d",), ("n/a",), ("",), (None,), ("-2e3",)], "t string")
    out = [r[0] for r in C.cast_numeric(df, "t").collect()]
    assert out == [1.5, None, None, None, None, None, -2000.0]


def test_cast_datetime_layouts(spark):
    vals = ["2020-07-08", "08-07-2020", "25-07-2020", "7/8/2020", "8 Jul 2020", "Jul 8, 2020",
            "2020-7-8 13:05:09", "unknown", None, " 2020/07/08 "]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    out = [r[0] for r in C.cast_datetime(df, "d").collect()]
    assert out == [dt.datetime(2020, 7, 8), dt.datetime(2020, 8, 7), None, dt.datetime(2020, 7, 8),
                   dt.datetime(2020, 7, 8), dt.datetime(2020, 7, 8), dt.datetime(2020, 7, 8, 13, 5, 9),
                   None, None, dt.datetime(2020, 7, 8)]


def test_cast_boolean(spark):
    df = spark.createDataFrame([("True",), ("False",), (None,)], "b string")
    assert [r[0] for r in C.cast_boolean(df, "b").collect()] == [True, False, None]
    bad = spark.createDataFrame([("Yes",), ("No",), ("Maybe",)], "b string")
    with pytest.raises(ValueError):
        C.cast_boolean(bad, "b")


def test_datetime_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1),), (dt.datetime(2024, 2, 29, 13, 4, 5),)], "t timestamp_ntz")
    rows = C.datetime_parts(df, ["t"]).collect()
    assert (rows[0]["t_Week"], rows[0]["t_DayOfWeek"], rows[0]["t_DayOfYear"], rows[0]["t_IsLeapYear"]) == (
        53, 4, 1, False)
    assert (rows[1]["t_Week"], rows[1]["t_DayOfWeek"], rows[1]["t_DayOfYear"], rows[1]["t_IsLeapYear"]) == (
        9, 3, 60, True)
    assert (rows[1]["t_Hour"], rows[1]["t_Minute"], rows[1]["t_Second"], rows[1]["t_Quarter"]) == (13, 4, 5, 1)


def test_split_delimiter_keeps_remainder(spark):
    df = spark.createDataFrame([("a@b@c",), ("ab",), (None,)], "s string")
    rows = [tuple(r)[1:] for r in C.split_delimiter(df, "s", "@").collect()]
    assert rows == [("a", "b@c"), ("ab", None), (None, None)]


def test_split_half_by_position(spark):
    df = spark.createDataFrame([(i, v) for i, v in [(5, 5), (3, 3), (1, 1), (4, None), (2, 2)]],
                               "k int, x int").repartition(3)
    rows = sorted(tuple(r) for r in C.split_half(df, "x", "k").collect())
    assert rows == [(1, 1, 1, None), (2, 2, 2, None), (3, 3, None, 3), (4, None, None, None), (5, 5, None, 5)]


def test_special_chars_and_case(spark):
    df = spark.createDataFrame([("café_1!",), ("aB cD",), ("°–…'-x",), (None,)], "s string")
    assert [r[0] for r in C.remove_special_characters(df, ["s"]).collect()] == ["café_1", "aB cD", "x", None]
    assert [r[0] for r in C.format_text(df, {"s": "capitalize"}).collect()][1] == "Ab cd"


def test_strip_and_affix(spark):
    df = spark.createDataFrame([("\t Brindle Cross  ",), (None,)], "s string")
    assert [r[0] for r in C.format_text(df, {"s": "strip"}).collect()] == ["Brindle Cross", None]
    assert [r[0] for r in C.format_text(df, {"s": "stripall"}).collect()] == ["BrindleCross", ""]
    assert [r[0] for r in C.add_affix(df, {"s": ("X", "prefix", "-")}).collect()][1] is None
    with pytest.raises(ValueError):
        C.add_affix(df, {"s": ("X", "middle", "-")})


def test_fixed_decimals_half_even(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1.005,), (2.665,), (float("nan"),), (None,)], "x double")
    out = [r[0] for r in C.fixed_decimals(df, ["x"]).collect()]
    assert out[:4] == [2.68, 0.12, 1.0, 2.66]
    assert out[4] != out[4] and out[5] is None


def test_combine_columns(spark):
    df = spark.createDataFrame([(1.0, 0.0, "a", "b"), (float("nan"), 2.0, None, "c"), (4.0, 2.0, "x ", "y")],
                               "a double, b double, s string, t string")
    div = [r[-1] for r in C.combine_columns(df, "a", "b", "divide").collect()]
    assert div[0] is None and div[1] != div[1] and div[2] == 2.0
    cat = [r[-1] for r in C.combine_columns(df, "s", "t", "concat").collect()]
    assert cat == ["a b", None, "x  y"]
    with pytest.raises(ValueError):
        C.combine_columns(df, "a", "s", "concat")
