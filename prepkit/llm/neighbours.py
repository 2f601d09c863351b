"""Approximate nearest neighbours by multi-index hashing.

A rotation learnt from a sample turns vectors into binary codes whose Hamming
distance follows their angle. Codes are split into bytes and each byte is
indexed. If two codes differ in at most r bits, some byte differs in at most
r / (number of bytes) bits, so probing the bytes that close finds every code
within r. Those are ranked by the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.llm.common import table

#: Rotations learnt, each of which gives a bit per dimension.
ROTATIONS = 2

#: Most vectors that the codes are learnt from, and queries that set the radius.
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 200

#: Share of true neighbours in the sample that the radius has to take in.
RADIUS_SHARE = 0.97

#: Rows of a block of candidates and of a block of queries.
BLOCK_ROWS = 8192

_ONES = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class BinaryCodes:
    length: float  # of the longest vector
    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """A row of bytes per vector. One more dimension evens out the lengths of candidates,
        so that the smallest angle means the largest inner product."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        if query:
            vectors = vectors * (self.length / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)))
        return np.packbits((np.column_stack([vectors, rest]) - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(vectors: np.ndarray, length: float, k: int, seed: int = 5) -> BinaryCodes:
    """Rotate so that signs lose as little as possible, then measure how far neighbours' codes differ."""
    rng = np.random.default_rng(seed)
    rest = np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0))
    whole = np.column_stack([vectors, rest])
    centre = whole.mean(axis=0)
    rotations = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(whole.shape[1], whole.shape[1])))[0]
        for _ in range(15):
            turned = (whole - centre) @ turn
            left, _, right = np.linalg.svd((whole - centre).T @ np.where(turned > 0, 1.0, -1.0))
            turn = left @ right
        rotations.append(turn)
    codes = BinaryCodes(length, centre, np.column_stack(rotations))
    queries = rng.permutation(len(vectors))[:SAMPLE_QUERIES]
    near = vectors[queries] @ vectors.T
    near[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argsort(-near, axis=1)[:, :min(k, max(len(vectors) - 1, 1))]
    bits = np.bitwise_count(codes.encode(vectors, False)[nearest]
                            ^ codes.encode(vectors[queries], True)[:, None, :]).sum(axis=2)
    codes.radius = int(np.quantile(bits, RADIUS_SHARE))
    return codes


def codes_within(radius: int, queries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a query and a code that differ in at most ``radius`` bits, by query.

    For each byte of the codes there is an index from its values to a bitmap of
    rows; the bitmaps of all values close enough to the query's are united.
    """
    n_bytes = codes.shape[1]
    reach, spare = divmod(radius, n_bytes)
    probed = np.zeros((len(queries), -(-len(codes) // 8)), np.uint8)
    for k in range(n_bytes):
        near = reach if k <= spare else reach - 1
        if near < 0:
            continue
        buckets = np.packbits(np.arange(256)[:, None] == codes[None, :, k], axis=1)
        changes = np.flatnonzero(_ONES <= near)
        values, which = np.unique(queries[:, k], return_inverse=True)
        postings = np.stack([np.bitwise_or.reduce(buckets[value ^ changes], axis=0) for value in values])
        probed |= postings[which]
    query, row = np.nonzero(np.unpackbits(probed, axis=1, count=len(codes)))
    bits = np.zeros(len(query), np.uint16)
    for k in range(n_bytes):
        bits += np.bitwise_count(queries[query, k] ^ codes[row, k])
    return query[bits <= radius], row[bits <= radius]


def probe(radius: int, k: int, queries: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each query's place with the codes found for it.

    A query that finds fewer than ``k`` codes probes further out, until it has
    as many or there are no more.
    """
    waiting, k = np.arange(len(queries)), min(k, len(codes))
    while len(waiting):
        query, row = codes_within(radius, queries[waiting], codes)
        ends = np.searchsorted(query, np.arange(len(waiting) + 1))
        enough = np.diff(ends) >= k
        for at in np.flatnonzero(enough):
            yield waiting[at], row[ends[at]:ends[at + 1]]
        waiting, radius = waiting[~enough], radius + codes.shape[1]


def _search(codes: BinaryCodes, k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    """The ``k`` best rows of one block for each query of one block, among those that probing finds."""
    found = [[], [], []]
    if len(rows) and len(queries):
        ids, vectors = rows["id"].to_numpy(), _matrix(rows)
        row_codes = codes.encode(vectors, False)
        wanted = k + int(np.unique(ids, return_counts=True)[1].max())  # a query's own rows do not count
        for begin in range(0, len(queries), 256):
            part = queries.slice(begin, 256)
            query_ids, query_vectors = part["id"].to_numpy(), _matrix(part)
            for at, near in probe(codes.radius, wanted, codes.encode(query_vectors, True), row_codes):
                near = near[ids[near] != query_ids[at]]
                score = vectors[near] @ query_vectors[at]
                if len(near) > k:  # rounding may differ from the exact sums below
                    near = near[score >= np.partition(score, -k)[-k] - 1e-9 * codes.length ** 2]
                score = (vectors[near] * query_vectors[at]).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found[0].append(np.full(len(best), query_ids[at]))
                found[1].append(ids[near[best]])
                found[2].append(score[best])
    columns = [np.concatenate([np.empty(0, kind), *parts]) for kind, parts in zip((np.int64, np.int64, np.float64), found, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest found.

    Nearness is the inner product; ties go to the smaller id. Candidates are all
    rows but those with the query's own id. Null ids take no part, nor do vectors
    that are null, zero, hold null or non-finite numbers, or differ in length
    from the most common one. Repeated rows are candidates each.
    """
    spark = vectors.sparkSession
    value = F.col("vector")
    usable = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .filter(F.col("id").isNotNull() & value.isNotNull()
                      & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(value, lambda x: x != 0)))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("length")
    ).orderBy(F.desc("n"), "size").first()
    if sizes is None or not sizes["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == sizes["size"])
    share = min(1.0, SAMPLE_ROWS / sizes["n"])
    sample = usable.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)
                           ).select("id", "vector").toArrow().sort_by("id")
    if not len(sample):
        sample = usable.select("id", "vector").limit(1).toArrow()
    codes = learn_codes(_matrix(sample), float(np.sqrt(sizes["length"])), k)

    row_blocks, query_blocks = -(-sizes["n"] // BLOCK_ROWS), -(-sizes["queries"] // BLOCK_ROWS)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = usable.select("id", "vector", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    queries = usable.filter("is_query").select("id", "vector", every(row_blocks).alias("row_block"),
                                               block(query_blocks).alias("query_block"))
    found = (rows.groupBy("row_block", "query_block").cogroup(queries.groupBy("row_block", "query_block"))
             .applyInArrow(lambda a, b: _search(codes, k, a, b), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)
