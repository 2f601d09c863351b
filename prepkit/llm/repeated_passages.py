"""Cutting out passages that occur more than once anywhere in a corpus.

As when a suffix array is built by prefix doubling, places in the texts are
sorted by the pair of what they start with and what lies further on, and places
that have become unique drop out before the next, longer comparison. Two things
keep the sorted tables far smaller than the text. Only places chosen by their
content take part, so that equal passages have equal places. And the last, exact
comparison looks at the few passages whose places are shared by other texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.llm.common import table, text_chunks, utf8, written

#: Passages of this many bytes that occur again are cut out.
PASSAGE = 200
#: Among so many neighbouring places, the one with the smallest hash is chosen ...
NEIGHBOURS = 128
#: ... by this many bytes that start there: all are within every passage that holds the place.
SEED = PASSAGE - NEIGHBOURS + 1

#: Places with equal seeds are compared in one task, up to this many; more are sorted by passage.
CLASS_PLACES = 20_000
#: Bytes of text that one task compares.
BUCKET_BYTES = 8 << 20

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _MIX, _MIX2 = (int(x) * 2 + 1 for x in _RANDOM.integers(1 << 61, 1 << 62, 3))


class Hashes:
    """Hashes of any stretch of some bytes, from running sums of weighted bytes."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            out = np.full(len(data) + 1, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out, out=out)

        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * powers(_BASE)[:-1], out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 1 << 64))

    def __call__(self, begin, end) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[begin]) * self.back[begin])

    def all(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` bytes."""
        return self(slice(0, max(0, len(self.sums) - length)), slice(length, None))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(_MIX)
    return x ^ x >> np.uint64(29)


def _whole(starts: np.ndarray, length: int) -> np.ndarray:
    """Where stretches of ``length`` start that lie in one text; ``starts`` has the places where texts begin and end."""
    sizes = np.diff(starts)
    inside = np.maximum(sizes - length + 1, 0)
    return np.flatnonzero(np.repeat(np.tile([True, False], len(sizes)), np.column_stack([inside, sizes - inside]).ravel()))


def chosen_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The places that stand for all passages: text, first passage there, passages, seed hash and context hash.

    A passage stands with the place of the smallest hash in it, the first of
    equals. The context is all text of a place's passages.
    """
    passages = _whole(starts, PASSAGE)
    if not len(passages):
        return tuple(np.empty(0, t) for t in (np.int64, np.int32, np.int32, np.int64, np.int64))
    hashes = Hashes(data)
    seeds = hashes.all(SEED)
    least = seeds >> np.uint64(32) << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64)
    reach = 1
    while reach < NEIGHBOURS:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    place = (least[passages] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    begin, number, place = passages[first], last - first + 1, place[first]
    context = hashes(begin, begin + number + PASSAGE - 1)
    context = _mixed(context + ((place - begin) * NEIGHBOURS + number).astype(np.uint64) * np.uint64(_MIX2))
    text = np.searchsorted(starts, begin, "right") - 1
    return (text, (begin - starts[text]).astype(np.int32), number.astype(np.int32), seeds[place].view(np.int64),
            context.view(np.int64))


def _combined(text: np.ndarray, at: np.ndarray, n: np.ndarray, seed: np.ndarray,
              context: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same places, ``known`` to be repeated where another of them has the same context.

    One of each kind stands for all, or a line that fills a long text would meet
    in one task. Neighbours among the others become one row with a seed of its own.
    """
    order = np.lexsort([context, seed])
    same = (seed[order][1:] == seed[order][:-1]) & (context[order][1:] == context[order][:-1])
    known, other = np.zeros(len(seed), bool), np.zeros(len(seed), bool)
    known[order[1:][same]] = known[order[:-1][same]] = other[order[1:][same]] = True
    one, more = np.flatnonzero(~other), np.flatnonzero(other)
    if len(more):
        joined = (np.diff(text[more]) == 0) & (at[more][1:] == at[more][:-1] + n[more][:-1])
        new = np.flatnonzero(np.append(True, ~joined))
        n = n.copy()
        n[more[new]] = np.add.reduceat(n[more], new)
        more = more[new]
        seed = seed.copy()
        seed[more] = _mixed(context[more].view(np.uint64) + _mixed(more.astype(np.uint64))).view(np.int64)
    rows = np.concatenate([one, more])
    return text[rows], at[rows], n[rows], seed[rows], context[rows], known[rows]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_chunks(batch.column(2)):
            text, *columns = _combined(*chosen_places(*utf8(texts)))
            rows = pa.array(text + done)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, columns)],
                                             ["_id", "_twin", "at", "n", "seed", "context", "known"])
            done += len(texts)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of all wanted places; those of large classes as a hash for each passage instead."""
    names = ["_id", "_twin", "at", "seed", "passage", "hash"]
    for batch in batches:
        for k, (text, places) in enumerate(zip(batch.column(2), batch.column(3))):
            data = (text.as_py() or "").encode()
            places = places.values.flatten()
            at, n, seed, many = (c.to_numpy(zero_copy_only=False) for c in places)
            few = np.flatnonzero(~many)
            parts = [(at[few], seed[few], pa.array([data[at[i]:at[i] + n[i] + PASSAGE - 1] for i in few], pa.binary()),
                      pa.nulls(len(few), pa.int64()))]
            if many.any():
                each = np.concatenate([np.arange(at[i], at[i] + n[i], dtype=np.int32) for i in np.flatnonzero(many)])
                hashes = Hashes(np.frombuffer(data, np.uint8))(each, each + PASSAGE).view(np.int64)
                parts.append((each, np.repeat(seed[many], n[many]), pa.nulls(len(each), pa.binary()), pa.array(hashes)))
            for starts, seeds, passage, hash_ in parts:
                rows = pa.array(np.full(len(starts), k))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts),
                                                  pa.array(seeds), passage, hash_], names)


def _equal_passages(bucket: pa.Table) -> pa.Table:
    """Spans of the passages in ``bucket`` that another place has as well."""
    bucket = bucket.combine_chunks()
    data, starts = _binary(bucket["passage"])
    begins = _whole(starts, PASSAGE)
    row = np.searchsorted(starts, begins, "right") - 1
    hashes, seed = Hashes(data)(begins, begins + PASSAGE), bucket["seed"].to_numpy()[row]
    order = np.lexsort([seed, hashes])
    same = (hashes[order][1:] == hashes[order][:-1]) & (seed[order][1:] == seed[order][:-1])
    again = np.zeros(len(order), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    found, row = begins[again], row[again]
    new = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    last = np.append(new[1:], len(found)) - 1 if len(found) else new
    rows = pa.array(row[new])
    offset = bucket["at"].to_numpy()[row[new]] - starts[row[new]]
    return pa.table({"_id": bucket["_id"].take(rows), "_twin": bucket["_twin"].take(rows),
                     "begin": pa.array((found[new] + offset).astype(np.int32)),
                     "end": pa.array((found[last] + offset + PASSAGE).astype(np.int32))})


def _binary(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values in a row and the places where each begins and ends."""
    array = pa.concat_arrays(values.cast(pa.large_binary()).chunks)
    _, offsets, data = array.buffers()
    places = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    return np.frombuffer(data, np.uint8)[places[0]:places[-1]], places - places[0]


def repeated_spans(rows: DataFrame) -> DataFrame:
    """(_id, _twin, begin, end): bytes of ``rows`` that repeated passages cover; spans may overlap.

    ``rows`` has the columns _id, _twin and _text. A row of a places table is
    ``copied`` if a neighbour in the sorted order has the same context, so that
    all of its passages are repeated, and ``open`` if one has the same seed in
    another context, so that some may be.
    """
    key = f"_id {rows.schema['_id'].dataType.simpleString()}, _twin int"
    order = Window.partitionBy("seed").orderBy("context", "_id", "_twin", "at")
    near = [F.lag("context").over(order), F.lead("context").over(order)]
    either = lambda tests: F.coalesce(tests[0], F.lit(False)) | F.coalesce(tests[1], F.lit(False))
    shared = written(rows.mapInArrow(_places, f"{key}, at int, n int, seed long, context long, known boolean")
                     .withColumns({"copied": F.col("known") | either([c == F.col("context") for c in near]),
                                   "open": either([c != F.col("context") for c in near])})
                     .filter("copied or open").drop("context", "known"), "shared-places")
    copied = shared.filter("copied").select("_id", "_twin", F.col("at").alias("begin"),
                                            (F.col("at") + F.col("n") + PASSAGE - 1).alias("end"))

    of_class = F.count(F.lit(1)).over(Window.partitionBy("seed"))
    wanted = (shared.filter("open").withColumn("many", of_class > CLASS_PLACES)
              .groupBy("_id", "_twin").agg(F.collect_list(F.struct("at", "n", "seed", "many")).alias("places")))
    passages = written(_with(rows, wanted, "inner").select("_id", "_twin", "_text", "places")
                       .mapInArrow(_passages, f"{key}, at int, seed long, passage binary, hash long"), "shared-passages")
    few, many = passages.filter("passage is not null"), passages.filter("passage is null")
    buckets = 1 + few.count() * (PASSAGE + NEIGHBOURS) // BUCKET_BYTES
    spans = f"{key}, begin int, end int"
    found = (few.select("_id", "_twin", "at", "seed", "passage", F.pmod("seed", F.lit(buckets)).alias("bucket"))
             .groupBy("bucket").applyInArrow(_equal_passages, spans))
    order = Window.partitionBy("seed", "hash").orderBy("_id", "_twin", "at")
    of_many = (many.withColumn("again", F.lag("at").over(order).isNotNull() | F.lead("at").over(order).isNotNull())
               .filter("again").select("_id", "_twin", F.col("at").alias("begin"), (F.col("at") + PASSAGE).alias("end")))
    return copied.unionByName(found).unionByName(of_many)


def _with(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """``rows`` with the columns that ``other`` has for the same document."""
    other = other.withColumnsRenamed({"_id": "_id2", "_twin": "_twin2"})
    return (rows.join(other, rows["_id"].eqNullSafe(other["_id2"]) & (rows["_twin"] == other["_twin2"]), how)
            .drop("_id2", "_twin2"))


CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [])
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            kept, at, removed, count = [], 0, 0, 0
            if spans.is_valid:
                begins, ends = (c.to_numpy() for c in spans.values.flatten())
                order = np.argsort(begins, kind="stable")
                begins, ends = begins[order], np.maximum.accumulate(ends[order])
                new = np.flatnonzero(np.append(True, begins[1:] > ends[:-1]))
                for begin, end in zip(begins[new].tolist(), ends[np.append(new[1:], len(begins)) - 1].tolist()):
                    kept.append(data[at:begin])
                    at, removed, count = end, removed + end - begin, count + 1
            kept.append(data[at:])
            for column, value in zip(columns, (len(data), removed, count, b"".join(kept))):
                column.append(value)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns[:3], [pa.int64()] * 3),
                                          pa.array(columns[3], pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document without the passages that occur again, in it or in any other.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and
    ``kept``, the bytes that stay; these may end within a character. All
    occurrences go, the first one too. A null text is empty, and texts shorter
    than a passage stay whole. Repeated rows are copies of each other.
    """
    rows = documents.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.withColumn("_twin", F.hash("_text")).select("_id", "_twin", "_text")
    spans = repeated_spans(rows).groupBy("_id", "_twin").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    kind = documents.schema[doc_id].dataType.simpleString()
    return _with(rows, spans, "left").select("_id", "_text", "spans").mapInArrow(_cut, f"doc_id {kind}, {CUT}")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document, as a digest."""
    cut = without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
