"""Statistics with known values."""

import numpy as np
import pytest

from prepkit.functions.distributions import kolmogorov_pvalue
from prepkit.operators import association, profile
from prepkit.operators.missing import fill_missing
from prepkit.plans.statistics import bounded_sample


def test_moments_of_large_ids_are_exact(spark):
    ids = [3_100_000_000_000 + k for k in (0, 1, 1, 2, 5, 9, 19)]
    small = np.array(ids, float) - ids[0]
    z = (small - small.mean()) / small.std()
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for row in (association.distribution_stats(df).first(), profile.profile_moments(df).first()):
        got = row.asDict()
        assert got.get("std_dev", got.get("std")) == pytest.approx(small.std(ddof=1), rel=1e-12)
        assert got.get("skewness", got.get("skew")) == pytest.approx((z ** 3).mean(), rel=1e-9)
        assert got["kurtosis"] == pytest.approx((z ** 4).mean() - 3, rel=1e-9)


def test_groups_without_spread_inside_have_infinite_f(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0)] * 3 + [("b", 2.0, 5.0)] * 3, "g string, x double, same double")
    split, same = association.anova_pairs(df, [("g", "x"), ("g", "same")]).orderBy("numeric_column", ascending=False).collect()
    assert (split["f_statistic"], split["p_value"]) == (float("inf"), 0.0)
    assert same["f_statistic"] is None and same["p_value"] is None


def test_kolmogorov_smirnov_p_value(spark):
    assert kolmogorov_pvalue(0.01, 6000) == pytest.approx(0.58241, abs=1e-5)
    assert kolmogorov_pvalue(0.5, 10 ** 10) == 0
    assert kolmogorov_pvalue(1e-5, 10 ** 10) == pytest.approx(0.27, abs=1e-4)


def test_fills_come_before_a_later_removal(spark):
    df = spark.createDataFrame([(1, 7.0, None), (2, None, 1.0), (3, 8.0, 1.0)], "id long, a double, b double")
    out, _ = fill_missing(df, custom={"a": "ffill", "b": "remove"}, order_by="id", threshold=0.0)
    assert [(r["id"], r["a"]) for r in out.orderBy("id").collect()] == [(2, 7.0), (3, 8.0)]


def test_bounded_sample_has_exactly_the_rows_asked_for(spark):
    many = spark.range(20_000)
    assert bounded_sample(many, 100).count() == 100
    assert bounded_sample(many, 100).exceptAll(bounded_sample(many.repartition(7), 100)).isEmpty()
    copies = spark.range(3000).selectExpr("id % 2 as id")
    assert bounded_sample(copies, 50).count() == 50
