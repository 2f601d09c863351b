"""Helpers shared by the corpus operators: written tables, labelled samples, text bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.names import col
from prepkit.session import work_dir

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts the lineage, so that a lost executor costs no more than the reading
    of files, and keeps costly columns from being computed twice.
    """
    path = work_dir(df.sparkSession, "llm", name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns of each row, whatever their names. Columns with maps count as their JSON text."""
    return F.xxhash64(*(F.to_json(F.struct(col(f.name))) if "map<" in f.dataType.simpleString() else col(f.name)
                        for f in df.schema))


#: A group is large if it holds more than one in this many of all rows, so there are fewer large groups than that.
LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Join ``rows`` with the one row of ``groups`` for their key, where ``n`` is how many rows have it.

    Large groups are broadcast and their rows stay where they are, so that none meets in one task.
    """
    is_large = F.col("n") > n_rows // LARGE_GROUPS
    large = F.broadcast(groups.filter(is_large).drop("n"))
    return rows.join(large, key).unionByName(
        rows.join(large.select(key), key, "left_anti").join(groups.filter(~is_large).drop("n"), key))


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; a null id gives 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    doc_id: str = "doc_id", columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """``columns``, ``label`` and ``weight`` of about ``per_class`` labelled documents of each class.

    ``weight`` is how many labelled documents of its class each one stands for.

    Ids are chosen by a hash, so every run gives the same documents. The chosen
    ids are few by construction and are broadcast, so texts are not shuffled.
    Null ids and null labels are never chosen.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("_label")).dropna()
    counts = known.groupBy("_label").count().collect()
    rate, weight = F.lit(0.0), F.lit(1.0)
    for row in counts:
        of_class = F.col("_label") == row["_label"]
        rate = F.when(of_class, min(1.0, per_class / row["count"])).otherwise(rate)
        weight = F.when(of_class, max(1.0, row["count"] / per_class)).otherwise(weight)
    chosen = (known.filter(F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(1 << 20)) < rate * (1 << 20))
              .groupBy("_id").agg(F.max("_label").alias("_label")))
    return (documents.select(F.col(doc_id).alias("_id"), *columns)
            .join(F.broadcast(chosen), "_id")
            .select(*columns, F.col("_label").alias(label), weight.alias("weight")))


def text_chunks(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of at most ``max_bytes``, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin, passed = 0, 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, passed + max_bytes, "right")))
        yield texts.slice(begin, end - begin)
        begin, passed = end, int(ends[end - 1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 places where texts begin and end.

    A null text is empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[places[0]:places[-1]] if data else np.empty(0, np.uint8)
    return flat, places - places[0]


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``; an empty stretch gives 0."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=totals[1:])
    return totals[starts[1:]] - totals[starts[:-1]]


def fit_logistic(features: np.ndarray, target: np.ndarray, counts: np.ndarray, penalty: float = 1.0,
                 steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the intercept.

    Each row counts in proportion to ``counts``, so that classes sampled at
    different rates keep their natural shares and 0.5 its meaning.
    """
    counts = counts / counts.mean()
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        share = logistic(x @ weights)
        slope = x.T @ (counts * (target - share)) - ridge @ weights
        weights = weights + np.linalg.solve((x * (counts * share * (1 - share))[:, None]).T @ x + ridge, slope)
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
