"""The prefix trie of conversations, and what sharing their openings saves.

Conversations become rows of turn ids, dealt out by range, so that those with
equal openings meet. Each range sorts its rows as a matrix: where a column or
one before it changes, a node starts, and all of a node's sums run from there
to the next start. Only the nodes on the first and last row of a range can go on
in another; those few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.common import written

#: A turn in a path: 16 bytes that name its role and text, and its number of words in 4.
TURN = np.dtype([("high", ">u8"), ("low", ">u8"), ("words", ">u4")])
#: Turns are compared in matrices of this many columns.
COLUMNS = 16
#: A range holds paths of about this many bytes.
RANGE_BYTES = 16 << 20
NOTHING = hashlib.sha256().hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PART = NODE + ", words long, node binary, parent binary"


def _turn(role: Column, text: Column) -> Column:
    """The turn as hex digits; its role's length keeps role and text apart."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text))), F.lpad(F.hex(words), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): all turns of each conversation in a row of bytes, ordered by turn, null first.

    Turns of equal number are ordered by content. ``conversations`` names those
    that are there without any turn. Rows without an id belong to none.
    """
    hexed = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "_turn"))), lambda t: t["_turn"]), "")
    paths = (turns.filter(F.col("conv_id").isNotNull())
             .select("conv_id", "turn", _turn(F.col("role"), F.col("text")).alias("_turn"))
             .groupBy("conv_id").agg(F.unhex(hexed).alias("path")))
    if conversations is not None:
        all_ids = conversations.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct()
        paths = all_ids.join(paths, "conv_id", "left")
    return paths.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("path", F.lit(b"")).alias("path"))


class Trie:
    """The trie over some paths, each with its number of conversations, smallest id and hash of ids."""

    def __init__(self, paths: list[bytes], members: np.ndarray, first: np.ndarray, hashes: list[str]):
        lengths = np.array([len(p) // TURN.itemsize for p in paths])
        begins = np.cumsum(lengths) - lengths
        turns = np.array([], TURN) if not lengths.any() else np.frombuffer(b"".join(paths), TURN)
        #: the rows between which all others lie
        edges = [paths.index(min(paths)), paths.index(max(paths))]
        self.paths = [paths[e] for e in edges]
        self.chains: list[list[int]] = [[0], [0]]
        parents, n_convs, conv_id, words = [np.array([-1])], [np.array([members.sum()])], [np.array([first.min()])], [np.array([0])]
        self.ends = {0: hashes[i] for i in np.flatnonzero(lengths == 0)}
        at = np.zeros(len(paths), np.int64)  # the node that each row has reached
        nodes, begin = 1, 0
        rows = np.flatnonzero(lengths > 0)
        while len(rows):
            width = min(COLUMNS, int(lengths[rows].max()) - begin)
            there = begin + np.arange(width) < lengths[rows, None]
            cells = turns[np.where(there, begins[rows, None] + begin + np.arange(width), 0)]
            high, low = (np.where(there, cells[name].astype(np.uint64), 0) for name in ("high", "low"))
            order = np.lexsort([k for c in reversed(range(width)) for k in (low[:, c], high[:, c])] + [at[rows]])
            rows, there, high, low, said = rows[order], there[order], high[order], low[order], cells["words"][order]
            changed = np.ones((len(rows), width), bool)
            changed[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            changed[1:, 0] |= at[rows[1:]] != at[rows[:-1]]
            np.logical_or.accumulate(changed, axis=1, out=changed)
            for c in range(width):
                live = np.flatnonzero(there[:, c])
                starts = np.flatnonzero(changed[live, c])
                on = rows[live]
                parents.append(at[on[starts]])
                n_convs.append(np.add.reduceat(members[on], starts))
                conv_id.append(np.minimum.reduceat(first[on], starts))
                words.append(said[live[starts], c].astype(np.int64))
                at[on] = nodes + np.cumsum(changed[live, c]) - 1
                for i in on[lengths[on] == begin + c + 1]:
                    self.ends[int(at[i])] = hashes[i]
                for chain, edge in zip(self.chains, edges):
                    if lengths[edge] > begin + c:
                        chain.append(int(at[edge]))
                nodes += len(starts)
            begin += width
            rows = rows[lengths[rows] > begin]
        self.depth = np.repeat(np.arange(len(parents)), [len(p) for p in parents])
        self.levels = np.cumsum([0] + [len(p) for p in parents])
        self.parent, self.n_convs, self.conv_id, self.words = map(np.concatenate, (parents, n_convs, conv_id, words))

    def parts(self) -> pa.RecordBatch:
        """All nodes; those on the first and last path are named by their path and have no sums of one another."""
        size = len(self.parent)
        names: dict[int, bytes] = {}
        for chain, path in zip(self.chains, self.paths):
            digest = hashlib.md5()
            for depth, node in enumerate(chain):
                digest.update(path[(depth - 1) * TURN.itemsize:depth * TURN.itemsize] if depth else b"")
                names[node] = digest.digest()
        open_ = np.zeros(size, bool)
        open_[list(names)] = True
        children, leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
        saved = np.where(open_, 0, (self.n_convs - 1) * self.words)
        for begin, end in zip(self.levels[-2:0:-1], self.levels[:1:-1]):
            leaves[begin:end] += (children[begin:end] == 0) & ~open_[begin:end]
            inner = begin + np.flatnonzero(~open_[begin:end])
            np.add.at(children, self.parent[inner], 1)
            for total in (leaves, saved):
                np.add.at(total, self.parent[inner], total[inner])
        above = np.maximum(self.parent, 0)
        known = ~open_ & ~open_[above]
        columns = [self.conv_id, self.depth, pa.array(self.conv_id[above], mask=~known), self.n_convs, children, leaves, saved,
                   [self.ends.get(n, NOTHING) for n in range(size)], self.words,
                   pa.array([names.get(n) for n in range(size)], pa.binary()),
                   pa.array([names.get(p) for p in self.parent.tolist()], pa.binary())]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                          [c.split()[0] for c in PART.split(", ")])


def _range_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the ids of equal paths as they come, smallest first, and builds the trie."""
    ends: dict[bytes, list] = {}
    for batch in batches:
        for path, ids, n, first in zip(*(batch.column(k).to_pylist() for k in range(4))):
            known = ends.get(path)
            if known is None:
                ends[path] = [hashlib.sha256(ids.encode()), n, first]
            else:
                known[0].update(b"," + ids.encode())
                known[1] += n
    if ends:
        hashes, members, first = zip(*ends.values())
        trie = Trie(list(ends), np.array(members), np.array(first), [h.hexdigest() for h in hashes])
        yield trie.parts()


def _joined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up the nodes between ranges, deepest first: a few for each range."""
    nodes = [row for part in parts for row in part.to_dict("records")]
    rows = {row["node"]: row for row in sorted(nodes, key=lambda row: -row["depth"])}
    for row in rows.values():
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        row["n_leaves"] += row["n_children"] == 0
        above = rows.get(row["parent"])
        row["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    if rows:
        out = pd.DataFrame(list(rows.values()))
        yield out.assign(parent_conv_id=out["parent_conv_id"].astype("Int64"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """A row for each distinct opening of the conversations in ``paths``, the empty one included.

    ``conv_id`` is the smallest conversation that starts so; with ``depth`` it
    names the node. ``saved_tokens`` counts the words that need not be read again
    when equal openings are read once. ``ends_sha256`` hashes the ids of the
    conversations that end there. No conversations give no rows. Needs memory for
    the turns of one conversation and for the distinct paths of one range.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    # Ids are gathered 65,536 at most at a time, however many conversations are alike.
    chunks = written(paths.groupBy("path", F.shiftright("conv_id", 16).alias("chunk"))
                     .agg(ids.alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")), "trie-paths")
    size = chunks.agg(F.sum(F.length("path") + F.lit(TURN.itemsize))).first()[0] or 0
    parts = written(chunks.repartitionByRange(1 + size // RANGE_BYTES, "path").sortWithinPartitions("chunk")
                    .select("path", "ids", "n", "first").mapInArrow(_range_trie, PART), "trie-parts")
    columns = [c.split()[0] for c in NODE.split(", ")]
    total = {c: F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    edges = written(
        parts.filter(F.col("node").isNotNull()).groupBy("node", "parent", "depth", "words")
        .agg(F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
             *(t.alias(c) for c, t in total.items()),
             F.coalesce(F.min(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))), F.lit(NOTHING)).alias("ends_sha256"))
        .select(parts.columns).repartition(1).mapInPandas(_joined, PART), "trie-edges")
    above = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    inner = parts.filter(F.col("node").isNull()).join(above, "parent", "left")
    return (inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(columns)
            .unionByName(edges.select(columns)))
