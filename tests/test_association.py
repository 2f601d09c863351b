"""Correlations of large ids, coded categories and the target ranking, against values worked out in plain Python."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from prepkit.operators import association as A


def _exact_r(pairs):
    """|r| from exact fractions."""
    n = len(pairs)
    mx, my = Fraction(sum(x for x, _ in pairs), n), Fraction(sum(y for _, y in pairs), n)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx, syy = sum((x - mx) ** 2 for x, _ in pairs), sum((y - my) ** 2 for _, y in pairs)
    return abs(float(sxy) / float(sxx * syy) ** 0.5)


@pytest.mark.parametrize("base", [7_000_000_000_000_000, 9_100_000_000_000_000_000])
def test_correlation_of_large_ids_is_exact(spark, base):
    rng = random.Random(2)
    ids = rng.sample(range(100_000), 3000)
    rows = [(base + i, 10_000_000_000 + rng.randint(0, 500) + i // 900, i % 7) for i in ids]
    df = spark.createDataFrame(rows, "a long, b long, c int").repartition(7)
    got = {r["column_name"]: r for r in A.correlation_summary(df, ["a", "b", "c"]).collect()}
    ab, ac, bc = (_exact_r([(r[i], r[j]) for r in rows]) for i, j in ((0, 1), (0, 2), (1, 2)))
    assert got["a"]["avg_correlation"] == pytest.approx((ab + ac) / 2, rel=1e-9)
    assert got["b"]["max_pairwise_corr_with_others"] == pytest.approx(max(ab, bc), rel=1e-9)


def test_frequent_and_rare_texts_are_coded_alike(spark):
    rng = random.Random(4)
    texts = [None] * 400 + ["common"] * 300 + [f"t{rng.randint(0, 400)}" for _ in range(500)] + ["é", "Z", " a"]
    rng.shuffle(texts)
    got = A.encode_columns(spark.createDataFrame(list(enumerate(texts)), "i int, t string")).collect()
    order = sorted({t or "missing_value" for t in texts}, key=lambda t: t.encode())
    assert {int(r["i"]): r["t"] for r in got} == {i: order.index(t or "missing_value") for i, t in enumerate(texts)}


def test_tables_are_ranked_as_if_alone(spark):
    rng = random.Random(6)
    def table(n):
        return spark.createDataFrame([(g := rng.choice("abc"), ord(g) + rng.random(), rng.random(), rng.choice("xy"))
                                      for _ in range(n)], "g string, v double, w double, k string")
    tables = {"one": table(60), "two": table(90), "few": table(2)}
    together = A.rank_targets(tables).collect()
    for name, df in tables.items():
        alone = [tuple(r) for r in A.target_stats_score(df).collect()]
        assert [tuple(r)[1:] for r in together if r["table_name"] == name] == alone
    assert {r["column_name"] for r in together if r["table_name"] == "two" and r["position"] <= 2} == {"g", "v"}


def _chi_square(pairs):
    """The statistic and degrees of freedom from all cells, with Yates' correction in a 2 x 2 table."""
    rows, columns, cells = (Counter(p[0] for p in pairs), Counter(p[1] for p in pairs), Counter(pairs))
    off = 0.5 if len(rows) == len(columns) == 2 else 0.0
    expected = {(a, b): rows[a] * columns[b] / len(pairs) for a in rows for b in columns}
    return sum(max(abs(cells[c] - e) - off, 0) ** 2 / e for c, e in expected.items()), (len(rows) - 1) * (len(columns) - 1)


@pytest.mark.parametrize("many_levels", [0, 1000])
def test_rows_dealt_out_by_level_give_the_same_tests(spark, many_levels):
    rng = random.Random(8)
    rows = [(f"t{rng.randint(0, 90)}", rng.choice("abc"), k := rng.choice(["x", "y", None]), rng.choice("pq" if k == "x" else "ppq"),
             rng.choice([None, 1.5, 2.0, 7.25])) for _ in range(400)]
    df = spark.createDataFrame(rows, "t string, g string, k string, h string, v double")
    pairs = [(a, b) for i, a in enumerate("tgkh") for b in "tgkh"[i + 1:]]
    got = {(r["column_a"], r["column_b"]): r for r in A._chi_square({"": df}, [("", *p) for p in pairs], 3, many_levels).collect()}
    for a, b in pairs:
        both = [(r["tgkh".index(a)], r["tgkh".index(b)]) for r in rows]
        both = [p for p in both if None not in p]
        statistic, dof = _chi_square(both)
        assert (got[a, b]["n"], got[a, b]["dof"]) == (len(both), dof)
        assert got[a, b]["statistic"] == pytest.approx(statistic, rel=1e-9)
    groups = {}
    for t, *_, v in rows:
        groups.setdefault(t, []).extend([v] if v is not None else [])
    groups = [g for g in groups.values() if len(g) > 1]
    n, mean = sum(map(len, groups)), sum(map(sum, groups)) / sum(map(len, groups))
    between = sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in groups) / (len(groups) - 1)
    within = sum((v - sum(g) / len(g)) ** 2 for g in groups for v in g) / (n - len(groups))
    anova = A._anova({"": df}, [("", "t", "v")], 3, many_levels).first()
    assert (anova["df_between"], anova["df_within"]) == (len(groups) - 1, n - len(groups))
    assert anova["f_statistic"] == pytest.approx(between / within, rel=1e-9)
