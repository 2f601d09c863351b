"""What inference, outlier policies and the column classifier decide, against values worked out by hand."""

from pyspark.sql import functions as F

from prepkit.operators import inference, outliers


def test_roles_of_text_columns(spark):
    rows = [(f"2024-01-{k % 28 + 1:02d}", str(k * 1.5), "Yes" if k % 2 else "No", f"AB{k:04d}", "north" if k % 3 else "south", None, k)
            for k in range(40)]
    df = spark.createDataFrame(rows, "seen string, amount string, paid string, code string, region string, nothing string, n int")
    converted, summary = inference.detect_data_types(df)
    found = {s.column_name: (s.role, s.data_type) for s in summary}
    assert found["seen"] == ("datetime", "timestamp_ntz") and found["amount"] == ("continuous", "double")
    assert found["paid"] == ("boolean", "boolean") and found["code"] == ("identifier", "string")
    assert found["nothing"] == ("unclassified", "string") and found["n"] == ("identifier", "int")
    assert found["region"] == ("categorical", "string")
    first = converted.orderBy("n").first()
    assert (first["seen"].isoformat(), first["amount"], first["paid"]) == ("2024-01-01T00:00:00", 0.0, False)


def test_mixed_outlier_policy(spark):
    # 1000 goes by its quartile fences; without its row, 90 is over three deviations from the mean of b.
    rows = [(float(k % 5), 10.0) for k in range(19)] + [(2.0, 90.0), (1000.0, 10.0), (None, None), (float("nan"), 10.0)]
    policy = {"a": {"outlier_detection_method": "IQR", "outlier_handling_method": "remove"},
              "b": {"outlier_detection_method": "z_score", "outlier_handling_method": "median"}}
    out, steps = outliers.handle_outliers(spark.createDataFrame(rows, "a double, b double"), custom=policy, only_custom=True)
    assert [(s.column, s.method, s.handling, s.outliers, s.rows_removed) for s in steps] == [
        ("a", "IQR", "remove", 1, 1), ("b", "z_score", "median", 1, 0)]
    assert out.count() == 22 and out.where("a = 1000").isEmpty()
    assert [r["b"] for r in out.select("b").distinct().orderBy("b").collect()] == [None, 10.0]
