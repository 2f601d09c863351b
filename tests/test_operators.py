"""Edge cases of the fitted operators on small frames built here."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepkit.operators import association as A
from prepkit.operators import dedup, keys, missing, ordered, outliers, profile


def test_order_statistics_match_sorting(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 3.0, 9.0, -2.0, 7.5, 3.0, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(3)
    got = ordered.order_statistics(df, "v", range(len(vals)), count=len(vals), accuracy=4, limit=2)
    assert [got[i] for i in range(len(vals))] == sorted(vals)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=40), st.floats(0, 1))
def test_exact_quantile_matches_numpy(spark, values, p):
    import numpy as np

    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    _, (q,) = ordered.exact_quantiles(df, "v", [p])
    assert q == pytest.approx(float(np.percentile(values, p * 100)), abs=1e-9)


def test_fill_strategies(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 5), (4, 11), (5, None)], "k int, x bigint")
    assert missing.mean_value(df, "x") == 4
    assert missing.median_value(df, "x") == 3
    assert missing.mode_value(df, "x") == 1


def test_directional_fill_any_partitioning(spark):
    rows = [(1, None), (2, 1), (3, None), (4, 3), (5, None)]
    for parts in (1, 3):
        df = spark.createDataFrame(rows, "k int, x int").repartition(parts)
        fwd = sorted(tuple(r) for r in ordered.directional_fill(df, ["x"], "k", buckets=2).collect())
        bwd = sorted(tuple(r) for r in ordered.directional_fill(df, ["x"], "k", backward=True, buckets=2).collect())
        assert [r[1] for r in fwd] == [None, 1, 1, 3, 3]
        assert [r[1] for r in bwd] == [1, 1, 3, 3, None]


def test_sparse_columns_dropped(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 3), (4, None), (None, 5)], "a int, b int")
    assert missing.sparse_columns(df, 0.8) == ["b"]


def test_iqr_zscore_and_handling(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "x double")
    fit = outliers.fit_iqr(df, "x")
    assert (fit.lower, fit.upper) == (-1.0, 7.0)
    assert outliers.count_outliers(df, outliers.fit_zscore(df, "x")) == 0
    for how, want in (("mean", 22.0), ("median", 3.0), ("adjust", 7.0)):
        out, _ = outliers.handle_outliers(df, "IQR", how, columns=["x"])
        vals = [r[0] for r in out.collect()]
        assert want in vals and 100.0 not in vals and None in vals


def test_removal_is_sequential(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 9), (100, 9)], "a int, b int")
    out, steps = outliers.handle_outliers(df, "IQR", "remove")
    assert out.count() == 4
    assert [s.column for s in steps] == ["a", "b"]


def test_unimplemented_methods_rejected(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        outliers.handle_outliers(df, "dbscan", "remove")
    with pytest.raises(ValueError):
        missing.fill_missing(df, numeric_strategy="knn")


def test_shapiro_wilk_reference_values():
    # W for a small textbook sample; the p-value follows Royston's approximation.
    w, p = outliers.shapiro_wilk([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    assert w == pytest.approx(0.79, abs=0.01)
    assert p < 0.01


def test_dedup_idempotent_and_report(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "A")], "k int, s string")
    once = dedup.remove_duplicates(df)
    assert once.count() == 3 and dedup.remove_duplicates(once).count() == 3
    assert tuple(dedup.duplicate_report(df).collect()[0]) == (4, 3, 1, 2)


def test_moments_and_entropy(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 3.0, 4.0, 100.0]], "x double")
    m = profile.profile_moments(df).collect()[0]
    assert (m["mean"], round(m["std"], 6), round(m["skew"], 6), round(m["kurtosis"], 6)) == (
        22.0, 43.617657, 1.497537, 0.246716)
    f = profile.profile_frequencies(df).collect()[0]
    assert round(f["entropy"], 6) == 2.321928


def test_chi_square_yates_and_anova(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 20 + [("b", "y")] * 10
    chi = A.chi_square_pairs(spark.createDataFrame(rows, "a string, b string"), [("a", "b")]).collect()[0]
    assert chi["statistic"] == pytest.approx(5.4) and chi["dof"] == 1
    assert chi["p_value"] == pytest.approx(0.020137, abs=1e-6)
    g = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0), ("c", 99.0)]
    an = A.anova_pairs(spark.createDataFrame(g, "g string, x double"), [("g", "x")]).collect()[0]
    assert an["f_statistic"] == pytest.approx(13.5) and (an["df_between"], an["df_within"]) == (1, 4)


def test_constant_column_pair_is_skipped(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "x double, y double")
    r = A.pearson_pairs(df, [("x", "y")]).collect()[0]
    assert r["r"] is None and r["p_value"] is None


def test_pearson_pvalue(spark):
    df = spark.createDataFrame([(float(i), float(i * i % 7)) for i in range(20)], "x double, y double")
    r = A.pearson_pairs(df, [("x", "y")]).collect()[0]
    # The same p-value as a t-test with 18 degrees of freedom (critical |t| 2.101 at 0.05).
    t = r["r"] * math.sqrt(18 / (1 - r["r"] ** 2))
    assert 0 <= r["p_value"] <= 1 and (abs(t) > 2.1) == (r["p_value"] < 0.05)


def test_key_discovery_small(spark):
    parent = spark.createDataFrame([("n1", 2, 1), ("n2", 1, 2)], "name string, b int, a int")
    child = spark.createDataFrame([(1,), (2,), (None,)], "fk int")
    found = keys.discover({"p": parent, "c": child})
    assert found.final["p"][0].columns == ("b",) or found.final["p"][1] > 0
    alone = keys.discover({"p": parent})
    assert alone.final["p"][0].columns == ("a",)
    prof = keys.profile_keys({"c": child, "d": spark.createDataFrame([(1,), (None,), (None,)], "fk int")})
    assert keys.is_one_to_one(prof, "c", ["fk"]) and not keys.is_one_to_one(prof, "d", ["fk"])


def test_composite_keys_and_references(spark):
    turns = spark.createDataFrame([(1, 0, "u"), (1, 1, "a"), (1, 2, "u"), (2, 0, "u"), (2, 1, "a")],
                                  "conv_id long, turn long, role string")
    votes = spark.createDataFrame([(0, 1), (1, 1), (0, 2), (0, 2), (None, 2)], "turn long, conv_id long")
    found = keys.discover({"turns": turns, "votes": votes})
    assert [k.columns for k in found.composite if k.table == "turns"] == [("conv_id", "turn")]
    edges = [(r.parent.table, r.child_table, r.child_columns, rel) for r, rel in found.edges]
    assert ("turns", "votes", ("conv_id", "turn"), keys.ONE_TO_MANY) in edges


def test_encode_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", None), (None, 3.0), ("B", 2.0)], "s string, x double")
    rows = sorted((r["s"], r["x"]) for r in A.encode_columns(df).collect())
    # "B" < "a" < "b" < "missing_value" in code-point order; the null x takes the median 2.0
    assert rows == [(0, 2.0), (1, 2.0), (2, 1.0), (3, 3.0)]
