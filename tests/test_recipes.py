"""Recipes: what is rejected before running, the curated sites table, and text order keys."""

import pytest

from prepkit.operators import ordered
from prepkit.plans import recipe


@pytest.mark.parametrize("step", [
    ("foo", {}), ("outliers_remove", {"colums": ["n"]}), ("outliers_remove", {"columns": ["n"], "method": "DBSCAN"}),
    ("impute", {"column": "n", "strategy": "knn"}), ("cast_numeric", {"column": "absent"}), ("cast_numeric", {}),
    ("fill_missing", {"numeric_strategy": "knn"}), ("format_case", {"columns": {"absent": "lower"}})])
def test_steps_that_cannot_run_are_rejected_up_front(spark, step):
    rows = spark.createDataFrame([(1.0, "a")], "n double, t string")
    with pytest.raises(ValueError, match="step 2"):
        recipe.validate_recipe(rows, [("remove_duplicates", {}), step])


def test_sites_recipe(spark):
    # Made-up sites with the usual dirt.
    schema = ("site_id long, site_code string, site_name string, city string, postcode string, opened string, floor_area string, "
              "has_solar string, tariff_code string, monthly_budget double, contact_email string, notes string")
    rows = [(1, "A1", "x", " leeds ", "AB1 2CD", "8 Jul 2020", " 10 ", "Yes", "ta1 ", 5.0, None, "n"),
            (2, "A2", None, None, "AB1", "31-12-2021", "NA", "No", None, None, "e", None),
            (3, "A3", "z", "Leeds", None, "unknown", "30", "yes", "TA1", float("nan"), None, None)]
    out = recipe.preview_recipe(spark.createDataFrame(rows, schema), recipe.SITE_RECIPE).orderBy("site_id").collect()
    assert [r["city"] for r in out] == ["LEEDS"] * 3
    assert [(r["postcode_Part1"], r["postcode_Part2"]) for r in out] == [("AB1", "2CD"), ("AB1", None), (None, None)]
    assert [r["opened_Year"] for r in out] == [2020, 2021, None]
    assert [r["floor_area"] for r in out] == [10.0, 20.0, 30.0]
    assert [r["has_solar"] for r in out] == [True, False, None]
    assert [r["monthly_budget"] for r in out] == [5.0] * 3


def test_text_keys_with_one_long_prefix_are_spread_over_buckets(spark):
    keys = [f"https://example.org/{k:04d}" for k in range(400)]
    rows = spark.createDataFrame([(k, i if i % 3 == 0 else None) for i, k in enumerate(keys)], "k string, v int")
    assert ordered.with_bucket(rows, "k", 8).select("_bucket").distinct().count() > 4
    filled = ordered.directional_fill(rows, ["v"], "k", buckets=8).orderBy("k").collect()
    assert [r["v"] for r in filled] == [i - i % 3 for i in range(400)]
