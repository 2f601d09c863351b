"""Near-duplicate documents by SimHash, found with a Gray-ordered hierarchical index.

Two fingerprints that differ in at most r of 64 bits agree on at least b - r of
b blocks. So every fingerprint is filed under each choice of b - r blocks, which
also bounds how many different fingerprints one key can hold. The fingerprints
of a key are sorted by Gray rank, which puts similar ones side by side; upper
nodes keep the bits that all below them share, and whole pairs of nodes are
left out as soon as those bits differ in more than r places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import join_groups, row_hash, table, text_chunks, written

SHINGLE = 3
MAX_BITS = 2

#: Children of an index node.
FANOUT = 8

_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits that are set in over half of the hashes of all word shingles, repeats included.

    Words are split at ASCII white space and A-Z are lower-cased. With fewer
    words than a shingle the whole sequence is hashed; without words the result is 0.
    """
    words = (text or "").encode().translate(_TO_LOWER).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = np.concatenate([[0], ends[:-1]])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                          zip(begins[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist(), strict=True)),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Add ``fingerprint`` (a long that holds the 64 bits) to every row."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle) for part in text_chunks(texts) for t in part]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return documents.withColumn("fingerprint", fingerprints(F.col(text)))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The index over sorted codes, leaves first: shared bits, their mask, first child, number of children."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes)), np.zeros(len(codes), np.int64))]
    while True:
        bits, mask, _, _ = levels[-1]
        begins = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        sizes = np.diff(np.append(begins, len(groups)))
        if sizes.max(initial=0) <= 1:
            return levels
        place = np.arange(len(groups)) - np.repeat(begins, sizes)
        first = np.flatnonzero(place % FANOUT == 0)
        every, some = np.bitwise_and.reduceat(bits, first), np.bitwise_or.reduceat(bits, first)
        levels.append((every, np.bitwise_and.reduceat(mask, first) & ~(every ^ some), first,
                       np.diff(np.append(first, len(groups)))))
        groups = groups[first]


def close_pairs(codes: np.ndarray, groups: np.ndarray, max_bits: int,
                chunk: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of codes of the same group that differ in at most ``max_bits`` bits.

    Rows have to be sorted by group and Gray rank.
    """
    if not len(codes):
        return
    levels = _levels(codes, groups)
    roots = np.flatnonzero(levels[-1][3] > 0)
    waiting = [(len(levels) - 1, roots, roots)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > chunk:
            waiting.append((level, a[chunk:], b[chunk:]))
            a, b = a[:chunk], b[:chunk]
        bits, mask, first, size = levels[level]
        near = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            if len(a):
                yield a, b
            continue
        pairs = size[a] * size[b]
        parent = np.repeat(np.arange(len(a)), pairs)
        number = np.arange(len(parent)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left = first[a][parent] + number // size[b][parent]
        right = first[b][parent] + number % size[b][parent]
        new = (left < right) | ((left == right) & (level > 1))
        if new.any():
            waiting.append((level - 1, left[new], right[new]))


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let every place in ``root`` point to the smallest place that the pairs connect it with."""
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            return
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root[:] = root[root]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """One link per fingerprint to the first one that it is connected with under the same key."""
    table_ = pa.Table.from_batches(batches)
    if not table_.num_rows:
        return
    key = table_["key"].to_numpy()
    code = table_["fingerprint"].to_numpy().view(np.uint64)
    order = np.lexsort((gray_rank(code), key))
    key, code = key[order], code[order]
    root = np.arange(len(code))
    for a, b in close_pairs(code, key, max_bits):
        _join_roots(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(code)))
    yield pa.RecordBatch.from_arrays([pa.array(code[linked].view(np.int64)), pa.array(code[root[linked]].view(np.int64))],
                                     ["a", "b"])


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints within ``max_bits`` bits of each other."""
    blocks = max_bits + 4
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for left_out in combinations(range(blocks), max_bits):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in range(blocks) if k not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))
    filed = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
    return (filed.repartition("key").mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that every linked ``node`` can reach.

    Each pass hangs the larger neighbours of a node, and the node itself, on its
    smallest neighbour, in turn for all and for smaller neighbours, until
    nothing changes; the number of passes grows with the logarithm of the size.
    """
    links = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .filter("node <> root").distinct(), "links")
    state = None
    while True:
        both = links.select("node", "root").union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (links.join(least.withColumnRenamed("node", "root"), "root")
                 .select("node", F.col("least").alias("root")))
        hung = large.union(least.select("node", F.col("least").alias("root"))).filter("node <> root").distinct()
        small = hung.groupBy("node").agg(F.min("root").alias("least"))
        links = written(hung.join(small, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root"))
        )).alias("link")).select("link.*").filter("node <> root").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now


def _components(documents: DataFrame, text: str, doc_id: str, shingle: int, max_bits: int) -> DataFrame:
    """Per row: ``doc_id``, ``row`` (a hash of all columns), ``fingerprint``, ``root`` and ``component_id``."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), row_hash(documents).alias("row"),
                            F.col(text).alias("text"))
    marked = written(with_fingerprints(rows, "text", shingle).drop("text"), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n"))
    roots = connected(near_links(smallest, max_bits)).withColumnRenamed("node", "fingerprint")
    members = smallest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = members.groupBy("root").agg(F.min("smallest").alias("component_id"), F.count("*").alias("n"))
    n_rows = marked.count()
    groups = written(join_groups(members, least, "root", n_rows).drop("smallest"), "fingerprint-groups")
    return join_groups(marked, groups, "fingerprint", n_rows)


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id that can be reached through links of at
    most ``max_bits`` differing bits, the document's own included. Texts with
    equal fingerprints, empty and null ones too, are linked. A null id is
    passed over unless its component has no other.
    """
    return _components(documents, text, doc_id, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates, unchanged.

    The row with the smallest id stays, with null ids last; where rows repeat
    the id, the one whose columns have the smallest hash. Of fully equal rows
    one stays.
    """
    found = written(_components(documents, text, doc_id, shingle, max_bits), "components")
    first = written(found.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"),
                                              F.count("*").alias("n")), "first-rows")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row") == F.col("first.row"))
    ranked = join_groups(found, first, "root", found.count()).select("doc_id", "row", kept.alias("kept"))
    rows = documents.select(F.struct("*").alias("document"), row_hash(documents).alias("row"))
    left = rows.join(ranked.filter("not kept").select("row").distinct(), "row", "left_anti")
    repeated = ranked.filter("kept").groupBy("row").count().filter("count > 1").select("row")
    if not repeated.isEmpty():
        repeated = written(repeated, "repeated-rows")
        left = left.join(repeated, "row", "left_anti").unionByName(
            left.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return left.select("document.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
