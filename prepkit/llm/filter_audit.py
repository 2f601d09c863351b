"""How text filters interact: what each one removes in every order of application.

Whether a text repeats one with a smaller id is the only question that needs
other documents. A counting Bloom filter over all texts clears those that occur
once; only the others are shuffled and compared in full. All that an order of
filters does to the corpus then follows from how many documents fail each set
of filters, a table with at most 32 rows for each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import table, written

WORD_BREAK = r"[\x20\x09-\x0D]+"

#: The Bloom filter has this many counters for each text and looks at so many of them.
COUNTERS_PER_TEXT = 8
LOOKS = 3
#: It never has more counters than this; one bit of each is broadcast, 256 MB at most.
#: Beyond some 250 million texts it therefore clears fewer, and more are compared in full.
MOST_COUNTERS = 1 << 31
#: Counters are merged in stretches of this many.
STRETCH = 1 << 20


def failed_filters(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, each by its letter and what fails it."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


#: The letter of the filter for texts that repeat one with a smaller id.
REPEATED = "E"
LETTERS = "ABCDE"


def _counters(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``LOOKS`` counters of each hash, all different; ``size`` is a power of two."""
    hashes = hashes.view(np.uint64)
    step = hashes >> np.uint64(32) | np.uint64(1)
    return (hashes[:, None] + step[:, None] * np.arange(LOOKS, dtype=np.uint64)) & np.uint64(size - 1)


def repeat_sketch(hashes: DataFrame, texts: int) -> Callable[[Column], Column]:
    """A test of hashes that is true for all that ``hashes`` holds more than once, and for few others.

    Each task counts its hashes by itself; the counts are then added up, to two
    at most, and come to one bit each.
    """
    size = min(MOST_COUNTERS, max(STRETCH, 1 << (COUNTERS_PER_TEXT * texts - 1).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, times = np.unique(_counters(batch.column(0).to_numpy(), size), return_counts=True)
            places = np.repeat(places, np.minimum(times, 2))
            stretch, first = np.unique(places // STRETCH, return_index=True)
            parts = np.split((places % STRETCH).astype(np.uint32), first[1:])
            yield pa.RecordBatch.from_arrays([pa.array(stretch.astype(np.int32)),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], ["stretch", "places"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for stretch, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                more = np.bincount(np.frombuffer(places, np.uint32), minlength=STRETCH)
                counters[stretch] = np.minimum(counters.get(stretch, 0) + more, 2).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counters), pa.int32()),
             pa.array([np.packbits(c == 2).tobytes() for c in counters.values()], pa.binary())], ["stretch", "bits"])

    bits = np.zeros(size // 8, np.uint8)
    counted = hashes.mapInArrow(count, "stretch int, places binary")
    for row in counted.repartition("stretch").mapInArrow(merge, "stretch int, bits binary").toLocalIterator():
        begin = row["stretch"] * (STRETCH // 8)
        bits[begin:begin + STRETCH // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def occurs_again(hash_: pa.Array) -> pa.Array:
        places = _counters(hash_.to_numpy(), size)
        return pa.array((shared.value[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8) & 1)
                        .all(axis=1))

    return occurs_again


def failure_counts(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   part: str = "lang") -> DataFrame:
    """(part, failed, documents, good, toxic): documents by the set of filters that they fail.

    ``failed`` has the bit 2^k for the k-th letter. ``good`` and ``toxic`` count
    those that ``labels`` marks so. Null texts and parts count as empty. A
    document without an id neither repeats another nor is repeated.
    """
    rows = documents.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                            F.coalesce(F.col(part), F.lit("")).alias("part"))
    alone = failed_filters(F.col("_text"))
    facts = written(rows.select("_id", "part", F.xxhash64("_text").alias("_hash"),
                                sum(F.when(fails, 1 << LETTERS.index(k)).otherwise(0) for k, fails in alone.items())
                                .alias("_alone")), "filter-facts")
    occurs_again = repeat_sketch(facts.select("_hash"), facts.count())
    first = (rows.filter(F.col("_id").isNotNull()).withColumn("_hash", F.xxhash64("_text"))
             .filter(occurs_again(F.col("_hash")))
             .groupBy("_text").agg(F.min("_id").alias("_id"))
             .select("_id", F.xxhash64("_text").alias("_hash"), F.lit(True).alias("_first")).distinct())
    marks = labels.groupBy(F.col(doc_id).alias("_id")).agg(F.max((F.col("quality") == 1).cast("long")).alias("_good"),
                                                           F.max((F.col("toxic") == 1).cast("long")).alias("_toxic"))
    repeats = F.col("_id").isNotNull() & occurs_again(F.col("_hash")) & F.col("_first").isNull()
    return (facts.join(first, ["_id", "_hash"], "left").join(marks, "_id", "left")
            .withColumn("failed", F.col("_alone") + F.when(repeats, 1 << LETTERS.index(REPEATED)).otherwise(0))
            .groupBy("part", "failed").agg(F.count(F.lit(1)).alias("documents"),
                                           F.coalesce(F.sum("_good"), F.lit(0)).alias("good"),
                                           F.coalesce(F.sum("_toxic"), F.lit(0)).alias("toxic")))


def _bits(letters: Column) -> Column:
    return sum(F.when(F.contains(letters, F.lit(k)), 1 << i).otherwise(0) for i, k in enumerate(LETTERS))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each step of every order of the filters keeps and removes, by part.

    ``redundant`` documents fail the step's filter but were removed before it,
    ``unique_fails`` fail no other one, and ``shapley`` is what the filter
    removes in all orders together: of those in which a document fails k
    filters, each of the k comes first in one k-th.
    """
    orders = list(map("".join, permutations(LETTERS)))
    steps = (counts.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))))
             .withColumn("_before", _bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
             .withColumn("_own", _bits(F.substring("filter_order", F.col("step"), F.lit(1)))))
    failed = F.col("failed")
    fails, earlier = failed.bitwiseAND(F.col("_own")) != 0, failed.bitwiseAND(F.col("_before")) != 0
    total = lambda which, count="documents": F.sum(F.when(which, F.col(count)).otherwise(0))
    share = F.col("documents") * (len(orders) / F.bit_count("failed")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"), total(failed == F.col("_own")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"), total(fails & ~earlier, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))


def language_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the filters on the documents of each language."""
    return audit_orders(failure_counts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))
