"""Find the prefixes that conversations share, as a tree, from their sorted order.

A conversation is a key: a 16-byte hash for each turn. In sorted order, those that begin
alike lie next to each other, and a prefix of some length is an interval in which
neighbours share at least that many turns. A sparse table answers what the least number
of shared turns in any range is, so every prefix finds both ends of its interval by
binary search, independently of all others. Sums over intervals give the figures.

The sorted keys lie in blocks, however many begin alike. An interval that crosses an edge
is found in parts, one in each block, and these few parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settleflow.llm.links import whole_groups
from settleflow.llm.shared import stored

TURN = 16  # bytes of a turn in a key
BLOCK = 50_000
IDS = 16  # bits of an id that share a piece of text

FIGURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``, in order of ``turn`` (null first, ties by content).

    A null role or text becomes empty; rows without a ``conv_id`` are left out.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def sequence_keys(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: ``key``, ``sizes`` of its texts, members ``n``, least ``id`` and ``ends``.

    ``ends`` is the SHA-256 of the members' ids. A third of all conversations may be the
    same, so ids are first joined in pieces, which then run through the hash one by one.
    """
    def hashed(turn: Column) -> Column:
        return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))

    rows = conversations.select("conv_id", F.unhex(F.array_join(F.transform("turns", hashed), "")).alias("key"),
                                F.transform("turns", lambda t: F.length(t["text"]).cast("long")).alias("sizes"))
    pieces = rows.groupBy("key", F.shiftright("conv_id", IDS).alias("piece")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("id"), F.first("sizes").alias("sizes"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if open_ and open_["key"] == row["key"]:
                    open_["n"] += row["n"]
                    digest.update(b",")
                else:
                    if open_:
                        done.append(open_ | {"ends": digest.hexdigest()})
                    open_, digest = {k: row[k] for k in ("key", "n", "id", "sizes")}, hashlib.sha256()
                digest.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if open_:
            yield pa.RecordBatch.from_pylist([open_ | {"ends": digest.hexdigest()}], schema)

    schema = pa.schema([("key", pa.binary()), ("n", pa.int64()), ("id", pa.int64()), ("sizes", pa.list_(pa.int64())),
                        ("ends", pa.string())])
    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(
        digest, "key binary, n long, id long, sizes array<long>, ends string")


class RangeMinimum:
    """The least value of any range of an array, from the minima of all ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (width := 1 << (len(self.levels) - 1)):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << int(k)) + 1])
        return found

    def last_above(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``start`` are ``limit`` or more."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            fits = at + 1 < len(values)
            fits[fits] = values[at[fits] + 1] >= limit[fits]
            at[fits] += 1 << k
        return at

    def first_above(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The first place from which all values after it, up to ``start``, are ``limit`` or more."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            first = at - (1 << k) + 1
            fits = first >= 1
            fits[fits] = self.levels[k][first[fits]] >= limit[fits]
            at[fits] -= 1 << k
        return at


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two keys have in common at their start."""
    n = min(len(one), len(other))
    differ = np.frombuffer(one, np.uint64, n // 8) != np.frombuffer(other, np.uint64, n // 8)
    return int(differ.argmax()) // 2 if differ.any() else n // TURN


def block_prefixes(keys: list[bytes], sizes: list[list[int]], n: np.ndarray, ids: np.ndarray, ends: np.ndarray,
                   before: bytes | None, after: bytes | None) -> pa.Table:
    """All prefixes of a block of sorted distinct keys, with the figures of the part that lies in the block.

    ``before`` and ``after`` are the keys next to the block. A prefix that one of them
    shares is open: it gets a name, ``node``, and so do the parents that are open.
    """
    m, depth = len(keys), np.array([len(k) // TURN for k in keys])
    shared = np.array([shared_turns(a, b) if a is not None and b is not None else -1 for a, b in
                       zip([before, *keys], [*keys, after])], np.int64)
    own, following = shared[:-1], shared[1:]  # with the key before, and with the one after

    # Text sizes up to each depth, all keys in one array.
    at = np.cumsum(depth + 1) - depth - 1
    upto = np.concatenate([np.cumsum([0, *s]) for s in sizes])
    total = upto[at + depth]
    fresh = total - upto[at + np.maximum(own, 0)]

    # A key brings the prefixes that the key before lacks; the first one brings all.
    first = own + 1
    first[0] = 0
    begins = np.cumsum(depth - first + 1) - (depth - first + 1)
    row = np.repeat(np.arange(m), depth - first + 1)
    deep = np.arange(len(row)) - begins[row] + first[row]
    neighbours, smallest = RangeMinimum(own), RangeMinimum(ids)
    last = neighbours.last_above(row, deep)
    up = np.maximum(deep - 1, 0)
    parent_row = neighbours.first_above(row, up)
    parent = begins[parent_row] + up - first[parent_row]

    def total_of(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[row]

    starts, convs, head = deep > own[row], total_of(n), upto[at[row] + up]
    # Every member reads its texts from this depth on; each distinct one is needed once.
    needed = total_of(fresh) - fresh[row] + np.where(starts, total[row] - head, fresh[row])
    is_open = ~starts | ((last == m - 1) & (deep <= following[-1]))
    counts = np.bincount(parent[starts & (deep > 0)], minlength=len(row))
    names = np.full(len(row), None, object)
    for i in np.flatnonzero(is_open):
        names[i] = hashlib.md5(keys[row[i]][:TURN * int(deep[i])]).digest()
    conv, has_parent = smallest.least(row, last), deep > 0
    return pa.table({
        "node": pa.array(names, pa.binary()), "parent": pa.array(np.where(has_parent, names[parent], None), pa.binary()),
        "depth": deep, "conv_id": conv, "parent_conv_id": pa.array(conv[parent], mask=~has_parent | is_open[parent]),
        "n_convs": convs, "n_children": counts, "n_leaves": total_of(following < depth),
        "saved_tokens": total_of(n * total) - convs * head - needed,
        "ends": pa.array(np.where(starts & (deep == depth[row]), ends[row], None), pa.string())})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The tree of all prefixes of conversations (``conv_id``, ``turns`` with ``role`` and ``text``), a row per prefix.

    ``conv_id`` is the smallest id of a conversation that begins so, ``depth`` the number of
    turns, ``parent_conv_id`` that of the prefix one turn shorter (null for the empty one).
    ``n_convs`` conversations begin so; ``n_children`` prefixes are one turn longer and
    ``n_leaves`` of all longer ones (or itself) have none. ``saved_tokens`` counts the
    characters of text that needn't be read again if each prefix from here on is read
    once. ``ends_sha256`` is the hash of the ids of the conversations that end here,
    ascending, joined by commas.

    A conversation without turns ends at the empty prefix; ids that repeat count each time.
    An empty table has no prefix. One conversation's hashes and sizes must fit in a task.
    """
    sequences = stored(sequence_keys(conversations.where("conv_id is not null")))
    blocks = -(-sequences.count() // BLOCK) or 1
    dealt = stored(sequences.repartitionByRange(blocks, "key").withColumn("block", F.spark_partition_id()))
    in_order = Window.orderBy("block")  # one row per block
    edges = dealt.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "block", F.array(F.lag("high").over(in_order), F.lead("low").over(in_order)).alias("keys"))
    with_edges = dealt.unionByName(edges.select("block", F.explode("keys").alias("key")).where("key is not null"), allowMissingColumns=True)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            for a, b in zip(bounds[:-1], bounds[1:]):
                group = table.slice(a, b - a)
                keys, inside = group["key"].to_pylist(), np.flatnonzero(group["n"].is_valid().to_numpy())
                i, j = int(inside[0]), int(inside[-1]) + 1
                group = group.slice(i, j - i)
                yield from block_prefixes(
                    keys[i:j], group["sizes"].to_pylist(), group["n"].to_numpy(), group["id"].to_numpy(),
                    np.array(group["ends"].to_pylist(), object), keys[0] if i else None,
                    keys[-1] if j < len(keys) else None).to_batches()

    found = stored(with_edges.repartition("block").sortWithinPartitions("block", "key").mapInArrow(
        find, f"node binary, parent binary, depth long, conv_id long, parent_conv_id long, {FIGURES}, ends string"))
    figures = [name.split()[0] for name in FIGURES.split(", ")]
    across = stored(found.where("node is not null").groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures],
        F.max("ends").alias("ends")))
    result = ["conv_id", "depth", "parent_conv_id", *figures,
              F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    nodes = found.where("node is null").unionByName(across, allowMissingColumns=True)
    parents = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("_conv"))
    return nodes.where("parent is null").select(*result).union(
        nodes.where("parent is not null").drop("parent_conv_id").join(parents, "parent").withColumnRenamed(
            "_conv", "parent_conv_id").select(*result))
