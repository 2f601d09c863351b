"""A Katz backoff language model over words, counted and applied with Spark.

A word's probability depends on the word before it. Every pair of words that was
seen has a probability discounted by Good and Turing's estimate; all others back
off to the word alone, with weights that make the probabilities after each word
add up to 1. All words that were never seen count as one more.

Words and pairs at least as frequent as one in ``RESOLUTION`` tokens, of which
there are at most that many however large the corpus is, go to every task. All
other pairs are dealt out to slices by their keys, and so is what texts look up.
Only sorted keys travel, many to a row, since a row for each word of each text
would take several times the room of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import LOWER, remainder, table, text_chunks, utf8, written
from prepkit.session import scratch_dir

RESOLUTION = 1_000_000

#: Counts up to this many are discounted by Good and Turing's estimate.
LAST_DISCOUNTED = 5

#: Stands for the end of a text among the hashes of words.
END = 1

#: Frequent words are numbered from 1; this is what stands before the first word of a text.
START = 0

#: Set in the hashes of all other words, which makes these negative. They are even; keys of pairs with such a word are odd.
RARE = np.int64(-1 << 63)

#: Bytes of text that are taken at a time.
CHUNK = (2 << 20) - 1

#: Tokens for each slice of the pairs.
SLICE = 2_000_000

#: Gains are kept as whole numbers of this part of 1.
GAIN_UNIT = 2.0 ** -24

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_SHIFT = np.uint64(29)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd factor and of its inverse, modulo 2^64."""
    return tuple(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, f, np.uint64).cumprod(dtype=np.uint64)])
                 for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, with END after each text, and each one's text.

    Words are split at ASCII white space; A-Z count as lower case.
    """
    data, starts = utf8(texts)
    space = np.concatenate([[True], _SPACE[data], [True]])
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    begins = np.flatnonzero(~space[1:-1] & (space[:-2] | first[:-1]))
    ends = np.flatnonzero(~space[1:-1] & (space[2:] | first[1:])) + 1
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[data]] * power[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * inverse[begins]
    hashes = (hashes ^ (hashes >> _SHIFT)) * np.uint64(_FACTOR)
    hashes ^= hashes >> _SHIFT
    owner = np.searchsorted(starts, begins, "right") - 1
    places = np.searchsorted(owner, np.arange(len(texts)), "right")
    return (np.insert(hashes.view(np.int64), places, END), np.insert(owner, places, np.arange(len(texts))))


def _counted(batches: Iterator[pa.RecordBatch], keys_of: callable) -> Iterator[pa.RecordBatch]:
    """The different keys in each batch of texts with their counts."""
    for batch in batches:
        parts = [np.unique(keys_of(part), return_counts=True) for part in text_chunks(batch.column(0), 1 << 20)]
        if parts:
            keys, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([p[1] for p in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "count"])


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest takes.

    Their first bytes stand together, then their second ones, and so on, which compresses well.
    """
    numbers = numbers.astype(np.int64)
    width = 8 if numbers.min(initial=0) < 0 else max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    whole = np.zeros((parts.shape[1], 8), np.uint8)
    whole[:, :data[0]] = parts.T
    return whole.view(np.int64).ravel()


@dataclass
class Slices:
    """How pairs are dealt out: ``n`` slices, an odd number, and the ``bits`` that numbers of frequent words take."""

    n: int
    bits: int

    def keys(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The numbers of two frequent words side by side, or else a negative odd hash."""
        return np.where((before < 0) | (after < 0), mixed(before, after).view(np.int64) | RARE | 1, before << self.bits | after)

    def dealt(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each slice that has any of the keys, and where these are, in ascending order."""
        order = np.argsort(keys)
        part = (keys[order] % self.n).astype(np.min_scalar_type(self.n))
        by_part = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=self.n))
        for k in np.flatnonzero(np.diff(ends, prepend=0)):
            yield int(k), order[by_part[ends[k - 1] if k else 0:ends[k]]]

    def pack(self, keys: np.ndarray) -> bytes:
        """Ascending keys of one slice: the first, then how far each is from the last."""
        keys = keys // self.n
        return keys[:1].tobytes() + packed(np.diff(keys))

    def unpack(self, data: bytes, k: int) -> np.ndarray:
        if len(data) < 8:
            return np.empty(0, np.int64)
        return np.cumsum(np.concatenate([np.frombuffer(data, np.int64, 1), unpacked(data[8:])])) * self.n + k

    def pack_pairs(self, k: int, before: np.ndarray, after: np.ndarray, keys: np.ndarray, count: np.ndarray) -> dict:
        """A row with pairs of one slice in the order of their keys; those with a rare word come first."""
        n = np.searchsorted(keys, 0)
        return {"slice": k, "before": packed(before[:n]), "after": packed(after[:n]), "keys": self.pack(keys[n:]), "count": packed(count)}

    def unpack_pairs(self, rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """The slice, the words before, the words after and the counts in each row."""
        for row in rows.to_pylist():
            keys = self.unpack(row["keys"], row["slice"])
            yield (row["slice"], np.concatenate([unpacked(row["before"]), keys >> self.bits]),
                   np.concatenate([unpacked(row["after"]), keys & (1 << self.bits) - 1]), unpacked(row["count"]))


PAIRS = pa.schema({"slice": pa.int32(), "before": pa.binary(), "after": pa.binary(), "keys": pa.binary(), "count": pa.binary()})
PAIRS_DDL = "slice int, before binary, after binary, keys binary, count binary"
COUNTED = PAIRS.append(pa.field("repeats", pa.list_(pa.int64())))


def _counted_pairs(batches: Iterator[pa.RecordBatch], words: np.ndarray, slices: Slices) -> Iterator[pa.RecordBatch]:
    """The different pairs of words in each batch of texts with their counts, in a row for each slice."""
    for batch in batches:
        for part in text_chunks(batch.column(0), CHUNK):
            hashes, owner = word_hashes(part)
            after = word_codes(words, hashes)
            before = codes_before(after, owner)
            keys, first, counts = np.unique(slices.keys(before, after), return_index=True, return_counts=True)
            before, after = before[first], after[first]
            yield pa.RecordBatch.from_pylist([slices.pack_pairs(k, before[at], after[at], keys[at], counts[at])
                                              for k, at in slices.dealt(keys)], PAIRS)


def _summed_pairs(rows: pa.Table, slices: Slices) -> pa.Table:
    """One row for all pairs of a slice; ``repeats`` tells how many of them have each count up to LAST_DISCOUNTED + 1."""
    parts = list(slices.unpack_pairs(rows))
    before, after, counts = (np.concatenate([p[k] for p in parts]) for k in (1, 2, 3))
    keys, first, which = np.unique(slices.keys(before, after), return_index=True, return_inverse=True)
    counts = np.bincount(which, counts).astype(np.int64)
    repeats = np.bincount(np.minimum(counts, LAST_DISCOUNTED + 2), minlength=LAST_DISCOUNTED + 3)[:-1]
    return pa.Table.from_pylist([slices.pack_pairs(parts[0][0], before[first], after[first], keys, counts)
                                 | {"repeats": repeats.tolist()}], COUNTED)


def _pair_rows(batches: Iterator[pa.RecordBatch], slices: Slices, chosen: callable) -> Iterator[pa.RecordBatch]:
    """A row for each pair that ``chosen`` picks."""
    for batch in batches:
        for _, before, after, count in slices.unpack_pairs(batch):
            at = chosen(before, after, count)
            yield pa.RecordBatch.from_arrays([pa.array(x[at]) for x in (before, after, count)], ["before", "after", "count"])


def _followers(batches: Iterator[pa.RecordBatch], slices: Slices, shares: np.ndarray, kept: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What is known of the frequent words after each word, summed by slice."""
    for batch in batches:
        for _, before, after, count in slices.unpack_pairs(batch):
            before, after, count = (x[after >= 0] for x in (before, after, count))
            words, which = np.unique(before, return_inverse=True)
            sums = [np.bincount(which, x, len(words)) for x in (count, left_of(count, kept), shares[after])]
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                             ["before", "tokens", "listed", "lower"])


@dataclass
class BackoffModel:
    """Small tables that every task gets; ``words`` are the sorted hashes of frequent words."""

    words: np.ndarray
    word_counts: np.ndarray
    n_tokens: int
    n_words: int
    unseen: float  # tokens' worth of probability set aside for unknown words
    word_log: np.ndarray  # by number, as the next one
    backoff_log: np.ndarray
    pairs: np.ndarray  # frequent ones
    pair_log: np.ndarray
    slices: Slices  # of all others

    def log_probability(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the probability of the words ``after``, each following on one of ``before``.

        The second result tells frequent pairs; all others are given as backed
        off, with nothing for what rare words add to that.
        """
        backed_off = (np.where(before < 0, 0, self.backoff_log[np.maximum(before, 0)])
                      + np.where(after < 0, 0, self.word_log[np.maximum(after, 0)]))
        if not len(self.pairs):
            return backed_off, np.zeros(len(before), bool)
        key = np.where((before < 0) | (after < 0), -1, before << 32 | after)
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        frequent = self.pairs[place] == key
        return np.where(frequent, self.pair_log[place], backed_off), frequent


def word_codes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The numbers of frequent words and the marked hashes of all others."""
    if not len(words):
        return hashes & ~1 | RARE
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[place] == hashes, place + 1, hashes & ~1 | RARE)


def codes_before(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The word before each token; START before the first of a text."""
    return np.where(np.diff(owner, prepend=-1) != 0, START, np.roll(codes, 1))


def mixed(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair."""
    keys = before.view(np.uint64) * np.uint64(_FACTOR)
    keys = ((keys ^ (keys >> _SHIFT)) + after.view(np.uint64)) * np.uint64(_FACTOR)
    return keys ^ (keys >> _SHIFT)


def good_turing(counts_of_counts: dict[int, int]) -> np.ndarray:
    """What share of each count from 0 to LAST_DISCOUNTED is kept; 1 where the estimate makes no sense."""
    n = [counts_of_counts.get(r, 0) for r in range(LAST_DISCOUNTED + 2)]
    kept = np.ones(LAST_DISCOUNTED + 1)
    common = (LAST_DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1
    for r in range(1, LAST_DISCOUNTED + 1):
        if n[r] and common < 1:
            share = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
            kept[r] = share if 0 < share < 1 else 1
    return kept


def discounted(count: Column, kept: np.ndarray) -> Column:
    small = F.element_at(F.array(*[F.lit(float(k)) for k in kept]), (count + 1).cast("int"))
    return F.when(count <= LAST_DISCOUNTED, count * small).otherwise(count.cast("double"))


def left_of(count: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """What discounting leaves of each count."""
    return count * np.where(count <= LAST_DISCOUNTED, kept[np.minimum(count, LAST_DISCOUNTED)], 1.0)


def _context_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """log10 of what the counts after each word are divided by, and of its backoff weight.

    ``tokens`` follow on a word and ``listed`` is what discounting leaves of
    them; ``lower`` is the share of the words seen after it. If discounting
    leaves nothing for words not seen after it, one token's worth is set aside.
    """
    for batch in batches:
        tokens, listed, lower = (batch.column(c).to_numpy().astype(np.float64) for c in ("tokens", "listed", "lower"))
        total = np.where(tokens - listed < 1e-9 * tokens, listed + 1, tokens)
        yield pa.RecordBatch.from_arrays(
            [batch.column("before"), pa.array(np.log10(total)), pa.array(np.log10((1 - listed / total) / (1 - lower)))],
            ["before", "total_log", "backoff_log"])


GAINS = pa.schema({"slice": pa.int32(), "keys": pa.binary(), "known": pa.binary(), "score": pa.binary()})
GAINS_DDL = "slice int, keys binary, known binary, score binary"


def _packed_gains(slices: Slices, keys: np.ndarray, counts: np.ndarray, gains: np.ndarray) -> pa.RecordBatch:
    whole = np.rint(gains / GAIN_UNIT).astype(np.int32)
    return pa.RecordBatch.from_pylist([{"slice": k, "keys": slices.pack(keys[at]), "known": packed(counts[at]), "score": whole[at].tobytes()}
                                       for k, at in slices.dealt(keys)], GAINS)


def _frequent_gains(batches: Iterator[pa.RecordBatch], model: BackoffModel, total_log: np.ndarray, kept: np.ndarray,
                    least: int) -> Iterator[pa.RecordBatch]:
    """Gains of pairs that are not frequent themselves, but both of whose words are."""
    for batch in batches:
        for _, before, after, count in model.slices.unpack_pairs(batch):
            before, after, count = (x[(before >= 0) & (after >= 0) & (count < least)] for x in (before, after, count))
            gains = np.log10(left_of(count, kept)) - total_log[before] - model.backoff_log[before] - model.word_log[after]
            yield _packed_gains(model.slices, model.slices.keys(before, after), np.zeros(len(gains), np.int64), gains)


def _rare_gains(batches: Iterator[pa.RecordBatch], slices: Slices) -> Iterator[pa.RecordBatch]:
    """Gains of rare words, which have a null ``after``, and of pairs with such words."""
    for batch in batches:
        before, after, count, gain = (batch.column(c).fill_null(0).to_numpy() for c in ("before", "after", "count", "gain"))
        is_word = batch.column("after").is_null().to_numpy(zero_copy_only=False)
        yield _packed_gains(slices, np.where(is_word, before, slices.keys(before, after)), count, gain)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def fit_backoff_model(documents: DataFrame, text: str = "text", resolution: int = RESOLUTION) -> tuple[BackoffModel, DataFrame]:
    """Count words and pairs of words of all ``documents``.

    The second result has all words and pairs that are not in the model's own
    tables: the count of words in ``known``, and in ``score`` what each adds to
    the log10 probability of a text. It is written to the shared folder.
    """
    spark = documents.sparkSession
    with _shuffles_freed(spark), scratch_dir(spark, "language-model") as folder:
        return _fitted(documents.select(F.col(text).alias("text")), folder, resolution)


def _fitted(texts: DataFrame, folder: str, resolution: int) -> tuple[BackoffModel, DataFrame]:
    spark = texts.sparkSession

    def kept_for_now(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = kept_for_now(texts.mapInArrow(lambda b: _counted(b, lambda part: word_hashes(part)[0]), "key long, count long")
                         .groupBy("key").agg(F.sum("count").alias("count")), "word-counts")
    total = words.agg(F.sum("count").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("count") == 1).alias("once")).first()
    n_tokens = total["tokens"] or 0
    least = max(1, -(-n_tokens // resolution))
    is_frequent = F.col("count") >= least
    frequent = words.filter(is_frequent).toArrow().sort_by("key")
    known, known_counts = frequent["key"].to_numpy(), frequent["count"].to_numpy()
    shared_words = spark.sparkContext.broadcast(known)
    slices = Slices(13 + 2 * (n_tokens // (2 * SLICE)), max(1, len(known).bit_length()))
    pairs = kept_for_now(texts.mapInArrow(lambda b: _counted_pairs(b, shared_words.value, slices),
                                          PAIRS_DDL)
                         .groupBy("slice").applyInArrow(lambda rows: _summed_pairs(rows, slices),
                                                        f"{PAIRS_DDL}, repeats array<long>"),
                         "pair-counts")
    kept = good_turing({r["count"]: r["n"] for r in pairs.select(F.posexplode("repeats").alias("count", "n"))
                        .groupBy("count").agg(F.sum("n").alias("n")).collect()})

    def pair_rows(chosen: callable) -> DataFrame:
        return pairs.drop("repeats").mapInArrow(lambda b: _pair_rows(b, slices, chosen), "before long, after long, count long")

    unseen = max(1, total["once"])
    shares = np.concatenate([[0], known_counts / (n_tokens + unseen)])
    frequent_words = spark.createDataFrame(pa.table({"after": np.arange(1, len(known) + 1), "share": shares[1:]}))
    rare_words = words.filter(~is_frequent).select(F.col("key").bitwiseAND(F.lit(-2)).bitwiseOR(F.lit(int(RARE))).alias("after"), "count",
                                                   (F.col("count") / (n_tokens + unseen)).alias("share"))
    shared_shares = spark.sparkContext.broadcast(shares)
    by_frequent = pairs.drop("repeats").mapInArrow(lambda b: _followers(b, slices, shared_shares.value, kept),
                                                   "before long, tokens long, listed double, lower double")
    before_rare = kept_for_now(pair_rows(lambda before, after, count: after < 0).join(rare_words.drop("count"), "after"), "pairs-before-rare")
    by_rare = before_rare.select(
        "before", F.col("count").alias("tokens"), discounted(F.col("count"), kept).alias("listed"), F.col("share").alias("lower"))
    contexts = kept_for_now(by_frequent.unionByName(by_rare).groupBy("before").agg(*(F.sum(c).alias(c) for c in ("tokens", "listed", "lower")))
                            .mapInArrow(_context_weights, "before long, total_log double, backoff_log double"), "context-weights")
    frequent_contexts, rare_contexts = contexts.filter("before >= 0"), contexts.filter("before < 0")
    weights = frequent_contexts.toArrow()
    total_log, backoff_log = np.zeros((2, len(known) + 1))
    total_log[weights["before"].to_numpy()] = weights["total_log"].to_numpy()
    backoff_log[weights["before"].to_numpy()] = weights["backoff_log"].to_numpy()

    top = pair_rows(lambda before, after, count: count >= least).select(
        (F.shiftleft("before", 32) + F.col("after")).alias("key"), discounted(F.col("count"), kept).alias("left")).toArrow().sort_by("key")
    keys = top["key"].to_numpy()
    model = BackoffModel(known, known_counts, n_tokens, total["words"], unseen, np.concatenate([[0], np.log10(shares[1:])]),
                         backoff_log, keys, np.log10(top["left"].to_numpy()) - total_log[keys >> 32], slices)
    # a pair that was seen is given as backed off at first, so its gain takes that back
    shared = spark.sparkContext.broadcast((model, total_log, kept, least))
    frequent_gains = pairs.drop("repeats").mapInArrow(lambda b: _frequent_gains(b, *shared.value),
                                                      GAINS_DDL)
    after_rare = (pair_rows(lambda before, after, count: (before < 0) & (after >= 0)).join(F.broadcast(frequent_words), "after")
                  .unionByName(before_rare.filter("before < 0")))
    with_rare = (before_rare.filter("before >= 0").join(F.broadcast(frequent_contexts), "before")
                 .unionByName(after_rare.join(rare_contexts, "before")))
    pair_gains = with_rare.select(
        "before", "after", F.lit(0).cast("long").alias("count"),
        (F.log10(discounted(F.col("count"), kept)) - F.col("total_log") - F.col("backoff_log") - F.log10("share")).alias("gain"))
    # each rare word in a text is the next word once and then the one before
    word_gains = rare_words.withColumnRenamed("after", "before").join(rare_contexts, "before", "left").select(
        "before", F.lit(None).cast("long").alias("after"), "count",
        (F.log10("share") + F.coalesce("backoff_log", F.lit(0.0))).alias("gain"))
    rare_gains = pair_gains.unionByName(word_gains).mapInArrow(lambda b: _rare_gains(b, slices),
                                                               GAINS_DDL)
    return model, written(frequent_gains.unionByName(rare_gains), "gains")


#: ``places`` are those of texts in their chunk. The row with a chunk's ``documents`` has what the model's own tables tell.
SUMS = pa.schema({"chunk": pa.int64(), "documents": pa.binary(), "places": pa.binary(), "tokens": pa.binary(), "known": pa.binary(),
                  "base": pa.binary(), "score": pa.binary()})
ASKED = pa.schema([pa.field("slice", pa.int32()), pa.field("keys", pa.binary()), *SUMS])
SUMS_DDL = "chunk long, documents binary, places binary, tokens binary, known binary, base binary, score binary"


def _score_texts(batches: Iterator[pa.RecordBatch], model: BackoffModel) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of texts with what the model's own tables tell, and one for each slice in which to look up the rest.

    Pairs that are not frequent count as backed off so far.
    """
    base = np.log10((model.word_counts + 1) / (model.n_tokens + model.n_words + 1))
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        begin = 0
        for part in text_chunks(batch.column(1), CHUNK):
            n, documents = len(part), batch.column(0).slice(begin, len(part)).to_numpy()
            begin, chunk = begin + n, chunk + 1
            hashes, owner = word_hashes(part)
            after = word_codes(model.words, hashes)
            before, is_rare = codes_before(after, owner), after < 0
            scores, frequent = model.log_probability(before, after)
            known_base = np.where(is_rare, 0, base[np.maximum(after - 1, 0)] if len(base) else 0)
            own = lambda weights: np.bincount(owner, weights, n)
            rows = [{"slice": chunk % model.slices.n, "chunk": chunk, "documents": packed(documents), "places": packed(np.ones(n)),
                     "tokens": packed(np.bincount(owner, minlength=n)), "known": packed(own(~is_rare)), "base": own(known_base).tobytes(),
                     "score": own(scores).tobytes()}]
            keys = np.concatenate([after[is_rare], model.slices.keys(before, after)[~frequent]])
            places = np.concatenate([owner[is_rare], owner[~frequent]])
            rows += [{"slice": k, "chunk": chunk, "keys": model.slices.pack(keys[at]), "places": packed(places[at])}
                     for k, at in model.slices.dealt(keys)]
            yield pa.RecordBatch.from_pylist(rows, ASKED)


def _looked_up(batches: Iterator[pa.RecordBatch], slices: Slices, unseen: float, base_tokens: int) -> Iterator[pa.RecordBatch]:
    """Sums by text of what is known of the keys in each row.

    Rows come slice by slice; the gains of a slice, which have no chunk, come first.
    """
    at, gains, found = None, [], None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["slice"] != at:
                at, gains, found = row["slice"], [], None
            if row["chunk"] is None:
                gains.append((slices.unpack(row["keys"], at), unpacked(row["known"]), np.frombuffer(row["score"], np.int32)))
            elif row["documents"] is not None:
                rows.append({name: row[name] for name in SUMS.names})
            else:
                if found is None:  # the last key stands for all that are not there
                    none = np.array([np.iinfo(np.int64).max])
                    all_keys, counts, whole = (np.concatenate([*(g[k] for g in gains), none * (k == 0)]) for k in range(3))
                    order = np.argsort(all_keys)
                    found, gains = (all_keys[order], counts[order], whole[order] * GAIN_UNIT), []
                keys, places = slices.unpack(row["keys"], at), unpacked(row["places"])
                place = np.searchsorted(found[0], keys)
                is_there, is_word = found[0][place] == keys, (keys < 0) & (keys % 2 == 0)
                count = np.where(is_there, found[1][place], 0)
                sums = [np.bincount(places, x) for x in (
                    is_word & is_there, np.where(is_word, np.log10((count + 1) / base_tokens), 0),
                    np.where(is_there, found[2][place], np.where(is_word, unseen, 0)))]
                texts = np.flatnonzero(np.bincount(places))
                rows.append({"chunk": row["chunk"], "places": packed(np.diff(texts, prepend=-1)), "known": packed(sums[0][texts]),
                             "base": sums[1][texts].tobytes(), "score": sums[2][texts].tobytes()})
        yield pa.RecordBatch.from_pylist(rows, SUMS)


def _summed_texts(rows: pa.Table) -> pa.Table:
    """A row for each text of a chunk."""
    rows = rows.to_pylist()
    own = next(r for r in rows if r["documents"] is not None)
    documents, tokens = unpacked(own["documents"]), unpacked(own["tokens"])
    known, base, score = np.zeros((3, len(documents)))
    for r in rows:
        texts = np.cumsum(unpacked(r["places"])) - 1
        known[texts] += unpacked(r["known"])
        base[texts] += np.frombuffer(r["base"])
        score[texts] += np.frombuffer(r["score"])
    return pa.table({"document": documents, "n_tokens": tokens, "n_known": known.astype(np.int64), "base_score": base, "score": score})


def score_documents(documents: DataFrame, model: BackoffModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, by ``document`` (a hash of all columns of a row).

    ``score`` is the model's, ``base_score`` that of single words with one added
    to each count. A null text has its end alone. Equal rows give one row.
    ``counts`` is the table that comes with the model.
    """
    spark = documents.sparkSession
    shared, slices = spark.sparkContext.broadcast(model), model.slices
    unseen = math.log10(model.unseen / (model.n_tokens + model.unseen))
    base_tokens = model.n_tokens + model.n_words + 1
    rows = documents.select(F.xxhash64(*documents.columns).alias("document"), F.col(text).alias("text"))
    asked = rows.mapInArrow(lambda batches: _score_texts(batches, shared.value), f"slice int, keys binary, {SUMS_DDL}")
    return (asked.unionByName(counts, allowMissingColumns=True)
            .repartition("slice").sortWithinPartitions("slice", "chunk")
            .mapInArrow(lambda batches: _looked_up(batches, slices, unseen, base_tokens), SUMS_DDL)
            .groupBy("chunk").applyInArrow(_summed_texts, "document long, n_tokens long, n_known long, base_score double, score double")
            .dropDuplicates(["document"]))


def held_out_scores(documents: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id",
                    resolution: int = RESOLUTION) -> DataFrame:
    """Scores of all ``documents`` by a model of those that are not held out, one row for each row."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    model, counts = fit_backoff_model(rows.filter("not held_out"), "text", resolution)
    ids = rows.select("doc_id", "held_out", F.xxhash64(*rows.columns).alias("document"))
    return (ids.join(score_documents(rows, model, counts), "document")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learnt from six sevenths of them."""
    return held_out_scores(table(spark, data_dir, "documents"), remainder("doc_id", 7) == 2)
