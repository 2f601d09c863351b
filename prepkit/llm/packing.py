"""Best-fit packing of token sequences after a dominance reduction.

All that a packing depends on is how many pieces there are of each length, which
is a small table at any scale. On it, bins that provably belong to a best packing
are fixed first and the rest is packed best-fit, longest pieces first. The plan is
then applied to the pieces by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.llm.common import table, written

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2

#: How the vocabulary's byte-pair encoding first splits a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that the split pattern, which steps back through it, would give up.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")

#: Pieces of one length are ranked in buckets of about this many.
BUCKET_ROWS = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte-pair ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function that gives a text's token ids. Names of special tokens are ordinary text."""
    whole = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, begin = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last space belongs to the word behind it
            ids += whole.encode_ordinary(text[begin:run.start()]) + space.encode_ordinary(text[run.start():end])
            begin = end
        return ids + whole.encode_ordinary(text[begin:])

    return encode


def token_pieces(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", doc_id: str = "doc_id",
                 length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Every text as token ids with an end mark, in pieces of at most ``length``.

    Only longer documents are cut; then all pieces but the first are full. A
    null text is empty and has the end mark alone. ``with_ids`` adds the ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        for batch in batches:
            source, piece, start, size, crc, kept = [], [], [], [], [], []
            for k, value in enumerate(batch.column(1)):
                ids = np.array([*encode(value.as_py() or ""), END_OF_TEXT], "<u4")
                begin, number = 0, 0
                while begin < len(ids):
                    end = begin + ((len(ids) - begin) % length or length)
                    source.append(k)
                    piece.append(number)
                    start.append(begin)
                    size.append(end - begin)
                    crc.append(zlib.crc32(ids[begin:end]))
                    if with_ids:
                        kept.append(ids[begin:end].astype(np.int32))
                    begin, number = end, number + 1
            columns = [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([T.StructField("doc_id", documents.schema[doc_id].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32"))])
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))
    names = schema.names
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


#: A number of sequences that are filled alike: with so many pieces of each length.
Filling = tuple[int, dict[int, int]]


def fix_dominating(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Take out sequences that some best packing is bound to have; ``counts`` keeps the rest.

    For a piece, a partner that fills its sequence to the brim beats any set of
    other partners, since those could take the partner's place elsewhere. The
    same holds for the largest fitting partner where no two pieces fit beside it.
    """
    fixed: list[Filling] = []

    def fix(number: int, *lengths: int) -> None:
        filling: dict[int, int] = defaultdict(int)
        for size in lengths:
            filling[size] += 1
            counts[size] -= number
        fixed.append((number, dict(filling)))

    changed = True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            while counts.get(size, 0):
                room = capacity - size
                others = {s: n - (s == size) for s, n in counts.items() if s <= room and n > (s == size)}
                if not others:
                    fix(counts[size], size) if size * 2 > capacity else fix(1, size)
                elif room in others:
                    fix(counts[size] // 2 if room == size else min(counts[size], counts[room]), size, room)
                else:
                    least = sorted(others)[:2]
                    two = 2 * least[0] if others[least[0]] > 1 else sum(least) if len(least) > 1 else capacity + 1
                    if two <= room:
                        break
                    partner = max(others)
                    fix(1 if partner == size else min(counts[size], counts[partner]), size, partner)
                changed = True
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Pack the longest pieces first, each into the fullest sequence that has room for it."""
    open_: dict[int, list[Filling]] = {}
    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        left = counts[size]
        while left:
            room = min((r for r in open_ if r >= size), default=capacity)
            number, filling = open_[room].pop() if room in open_ else (left, {})
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // size, left)
            used = min(number, left // each)
            if filling and used < number:
                open_.setdefault(room, []).append((number - used, filling))
            open_.setdefault(room - each * size, []).append((used, {**filling, size: filling.get(size, 0) + each}))
            left -= used * each
    return [filling for group in open_.values() for filling in group]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[Filling]:
    """Fill as few sequences as possible with the pieces that ``counts`` has of each length."""
    rest = dict(counts)
    fixed = fix_dominating(rest, capacity)
    return fixed + best_fit(rest, capacity)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place there) to every piece."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, seen, first_sequence = [], defaultdict(int), 0
    for number, filling in plan_sequences(counts, capacity):
        offset = 0
        for size, each in filling.items():
            runs.append((size, seen[size], each, first_sequence, offset))
            seen[size] += number * each
            offset += each * size
        first_sequence += number
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
    #: length and first rank in one number, to search for both at once
    keys = runs[:, 0] * (1 << 48) + runs[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, nth = length.to_numpy(), rank.to_numpy()
        _, first, each, sequence, offset = runs[np.searchsorted(keys, size * (1 << 48) + nth, "right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + (nth - first) // each),
                                           pa.array(offset + (nth - first) % each * size)], ["sequence_id", "offset"])

    buckets = max(1, sum(counts.values()) // BUCKET_ROWS)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = (dealt.groupBy("length", "_bucket").count()
              .select("length", "_bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("_bucket"))
                                            - F.col("count")).alias("_before")))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("_rank", F.row_number().over(order) - 1).join(before, ["length", "_bucket"])
              .withColumn("_place", place("length", F.col("_before") + F.col("_rank"))))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", doc_id: str = "doc_id",
                   length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``length`` tokens.

    Null and empty texts are packed as an end mark alone; repeated rows are packed each.
    """
    return pack(written(token_pieces(documents, ranks, text, doc_id, length, with_ids), "pieces"), length)


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of ``byte_bpe_50k`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary())
