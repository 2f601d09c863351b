"""Order-dependent building blocks that never send all rows to one task.

* Exact order statistics and interpolated quantiles: ``percentile_approx``
  brackets each wanted rank, one more pass counts the rows below the bracket
  and sorts only the few values inside it. Spark's exact ``percentile`` keeps
  every distinct value of a column in one buffer; this keeps a bounded one.
* Directional fill and row-position splits over a caller-given order: rows
  are cut into range buckets by approximate quantiles of the order key, each
  bucket is processed by its own window, and the small per-bucket summary is
  carried across buckets and broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.names import is_string

# Relative rank error of the bracketing sketch.
SKETCH_ACCURACY = 20_000
# Most values ever gathered into one aggregate buffer to resolve a rank.
GATHER_LIMIT = 200_000


def _lerp(a, b, t):
    """Linear interpolation written the way NumPy's ``percentile`` does it."""
    if a is None or b is None:
        return None
    diff = b - a
    out = a + diff * t
    if t >= 0.5:
        out = b - diff * (1 - t)
    return out


def order_statistics(values: DataFrame, column: str, ranks: Sequence[int], count: int | None = None,
                     accuracy: int = SKETCH_ACCURACY, limit: int = GATHER_LIMIT) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the sorted non-null ``column``.

    ``values`` must already exclude nulls (and NaN). Each rank is resolved
    exactly: a sketch gives a bracket [lo, hi] that provably holds it, the
    rows equal to lo, equal to hi and below lo are counted, and only values
    strictly between lo and hi are sorted, in a buffer of at most ``limit``.
    A hot value holding many rows is resolved by the counts alone.
    """
    ranks = sorted(set(int(r) for r in ranks))
    if not ranks:
        return {}
    v = F.col(column)
    if count is None:
        count = values.count()
    if count == 0:
        return {r: None for r in ranks}
    result: dict[int, float] = {}
    # (rank, offset below region, lower bound exclusive?, lo, hi)
    pending = [(r, r, None, None) for r in ranks]
    region_sizes = {r: count for r in ranks}
    for _ in range(12):
        if not pending:
            break
        # Sketch each open region (lo, hi) once, for all pending ranks inside it.
        regions: dict[tuple, list[float]] = {}
        places = []
        for r, local, lo, hi in pending:
            probs = regions.setdefault((lo, hi), [])
            places.append(((lo, hi), len(probs)))
            d = 2.0 / accuracy
            f = local / max(region_sizes[r] - 1, 1)
            probs += [max(0.0, f - d), min(1.0, f + d)]
        srow = values.agg(*[F.percentile_approx(F.when(_region(v, *region), v), probs, accuracy)
                            for region, probs in regions.items()]).first()
        sketches = dict(zip(regions, srow))
        count_cols = []
        gather = []
        for i, (r, local, lo, hi) in enumerate(pending):
            region, at = places[i]
            blo, bhi = sketches[region][at:at + 2]
            inside_bound = 4.0 * region_sizes[r] / accuracy + 2
            region = _region(v, lo, hi)
            count_cols += [F.count_if(region & (v < blo)).alias(f"below{i}"),
                           F.count_if(region & (v == blo)).alias(f"atlo{i}"),
                           F.count_if(region & (v > blo) & (v < bhi)).alias(f"inside{i}"),
                           F.count_if(region & (v == bhi)).alias(f"athi{i}")]
            if inside_bound * 1.5 <= limit:
                gather.append(i)
                count_cols.append(F.sort_array(F.collect_list(F.when(region & (v > blo) & (v < bhi), v)))
                                  .alias(f"vals{i}"))
            pending[i] = (r, local, lo, hi, blo, bhi)
        crow = values.agg(*count_cols).collect()[0]
        nxt = []
        for i, (r, local, lo, hi, blo, bhi) in enumerate(pending):
            below, atlo, inside, athi = (crow[f"below{i}"], crow[f"atlo{i}"], crow[f"inside{i}"],
                                         crow[f"athi{i}"])
            idx = local - below
            if 0 <= idx < atlo:
                result[r] = blo
            elif atlo <= idx < atlo + inside:
                k = idx - atlo
                if i in gather and len(crow[f"vals{i}"]) == inside:
                    result[r] = crow[f"vals{i}"][k]
                else:
                    region_sizes[r] = inside
                    nxt.append((r, k, blo, bhi))
            elif atlo + inside <= idx < atlo + inside + athi:
                result[r] = bhi
            else:
                # The sketch missed (should not happen); fall back to a wider region.
                region_sizes[r] = region_sizes[r]
                nxt.append((r, local, lo, hi))
        pending = nxt
    if pending:
        raise RuntimeError("order statistics did not converge")
    return result


def _region(v: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v > lo)
    if hi is not None:
        cond = cond & (v < hi)
    return cond


def exact_quantiles(df: DataFrame, column: Column | str, probs: Sequence[float]) -> tuple[int, list]:
    """(m, [q...]): non-null count and linearly interpolated quantiles.

    Position of quantile p is (m - 1) * p among the m sorted non-null values,
    as in NumPy's and pandas' default; NaN must be removed by the caller.
    """
    c = F.col(column) if isinstance(column, str) else column
    values = df.select(c.alias("v")).where(F.col("v").isNotNull())
    m = values.count()
    if m == 0:
        return 0, [None for _ in probs]
    wanted = []
    for p in probs:
        pos = (m - 1) * p
        wanted += [math.floor(pos), math.ceil(pos)]
    stats = order_statistics(values, "v", wanted, count=m)
    out = []
    for p in probs:
        pos = (m - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(_lerp(float(stats[lo]), float(stats[hi]), pos - lo) if lo != hi else stats[lo])
    return m, out


def _bucket_bounds(df: DataFrame, key: str, buckets: int) -> list:
    """Values that cut ``key`` into ranges of about equal size.

    Text has no quantile sketch: its bounds are every 20th of the few values with the smallest hashes.
    """
    if buckets <= 1:
        return []
    if is_string(df.schema[key].dataType):
        drawn = df.select(F.col(key).alias("v")).dropna().orderBy(F.xxhash64("v"), "v").limit(20 * buckets)
        places = drawn.select("v", F.row_number().over(Window.orderBy("v")).alias("at"))
        return sorted({r["v"] for r in places.where("at % 20 = 0").collect()})
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(key), probs, 10_000).alias("b")).collect()[0]["b"]
    return sorted(set(b for b in (bounds or []) if b is not None))


def with_bucket(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: a range bucket of the order key from approximate quantiles."""
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bounds = _bucket_bounds(df, key, buckets)
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    arr = F.array(*[F.lit(b) for b in bounds])
    return df.withColumn("_bucket", F.size(F.filter(arr, lambda b: b <= F.col(key))))


def directional_fill(df: DataFrame, columns: Sequence[str], order_by: str, backward: bool = False,
                     buckets: int | None = None) -> DataFrame:
    """Carry the last (or next, with ``backward``) non-null value along ``order_by``.

    Leading (trailing) nulls stay null. ``order_by`` must be unique so that
    the order is total; the result does not depend on partitioning.
    """
    if not columns:
        return df
    original = df.columns
    key = "_order_key"
    b = with_bucket(df.withColumn(key, F.col(order_by)), key, buckets)
    order = F.col(key).desc() if backward else F.col(key).asc()
    w = (Window.partitionBy("_bucket").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = b
    for c in columns:
        filled = filled.withColumn(f"_in_{c}", F.last(F.col(c), ignorenulls=True).over(w))
    # Per bucket: the value carried out of it, i.e. its last non-null in fill order.
    pick = F.min_by if backward else F.max_by
    summary = b.groupBy("_bucket").agg(*[
        pick(F.col(c), F.when(F.col(c).isNotNull(), F.col(key))).alias(f"_out_{c}") for c in columns])
    # One row per bucket: a global window over this small frame is safe.
    sw = Window.orderBy(F.col("_bucket").desc() if backward else F.col("_bucket").asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select("_bucket", *[F.last(F.col(f"_out_{c}"), ignorenulls=True).over(sw)
                                        .alias(f"_carry_{c}") for c in columns])
    joined = filled.join(F.broadcast(carry), "_bucket", "left")
    out = []
    for name in original:
        if name in columns:
            out.append(F.coalesce(F.col(name), F.col(f"_in_{name}"), F.col(f"_carry_{name}")).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def first_rows_flag(df: DataFrame, order_by: str, k: int) -> Column:
    """Predicate true on the first ``k`` rows along a unique ``order_by``."""
    if k <= 0:
        return F.lit(False)
    values = df.select(F.col(order_by).alias("v")).where(F.col("v").isNotNull())
    kth = order_statistics(values, "v", [k - 1])[k - 1]
    return F.col(order_by) <= F.lit(kth)


def cumulative_counts(counts: DataFrame, key: str, cnt: str = "cnt", buckets: int | None = None) -> DataFrame:
    """Add ``cum_before`` and ``cum_incl``: running totals of ``cnt`` along ``key``.

    ``counts`` has one row per distinct key. Each range bucket sums its own
    rows with a window; the bucket totals, one row per bucket, are summed
    across buckets and broadcast back.
    """
    b = with_bucket(counts, key, buckets)
    w = (Window.partitionBy("_bucket").orderBy(F.col(key))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.withColumn("_in", F.sum(F.col(cnt)).over(w))
    totals = b.groupBy("_bucket").agg(F.sum(F.col(cnt)).alias("_tot"))
    # One row per bucket: a global window over this small frame is safe.
    sw = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_bucket", F.coalesce(F.sum("_tot").over(sw), F.lit(0)).alias("_carry"))
    out = inner.join(F.broadcast(carry), "_bucket")
    return (out.withColumn("cum_incl", F.col("_carry") + F.col("_in"))
            .withColumn("cum_before", F.col("cum_incl") - F.col(cnt))
            .drop("_bucket", "_in", "_carry"))
