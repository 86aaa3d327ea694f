"""Pack token sequences into windows of fixed length by best-fit decreasing.

Best-fit decreasing takes pieces from the longest to the shortest and puts each
into the window with the least room that still fits. Pieces of one length are
alike, so the placement runs on the number of pieces of each length and yields
runs of equal placements. A segment tree over the possible remaining capacities
finds the tightest open window in logarithmic time. Numbering the pieces by
length then tells each piece its window and offset.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.shared import literal_table, numbered, read_table, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class RoomTree:
    """A segment tree over capacities 0 to ``most`` that tells which have an open window."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least capacity of ``length`` or more that an open window has."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1 and (node % 2 or not self.open[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], window: int) -> list[dict]:
    """Place ``counts[length]`` pieces of each length, longest first.

    Returns runs: pieces ``from_piece`` to ``to_piece`` (exclusive, numbered over
    all lengths in decreasing order) go ``per_window`` each into the windows from
    ``sequence`` on, the first at ``room_used``.
    """
    tree, groups, runs = RoomTree(window), defaultdict(list), []
    piece = sequences = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            groups[room].append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, per = window, window // length
                first, n = sequences, -(-left // per)
                sequences += n
            else:
                per = room // length
                first, n = groups[room].pop()
                if not groups[room]:
                    tree.mark(room, False)
            whole = min(n, left // per)
            some = left - whole * per if whole < n else 0
            placed = whole * per + some
            runs.append({"length": length, "from_piece": piece, "to_piece": piece + placed, "per_window": per,
                         "sequence": first, "room_used": window - room})
            leave(room - per * length, first, whole)
            if some:
                leave(room - some * length, first + whole, 1)
            used = whole + bool(some)
            leave(room, first + used, n - used)
            piece, left = piece + placed, left - placed
    return runs


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file; the free id after its ranks ends a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END: len(ranks)})


def cut_tokens(docs: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``window`` tokens.

    ``vocabulary`` is a rank file at the same path on every executor. A document
    is its ids and then ``end_id``; null texts are empty. Only the first piece
    of a longer document may be shorter than the window.
    """

    def pieces(batches):
        encoding = load_encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id)
                ids, start = ids.astype("<u4"), 0
                for n, end in enumerate(range((len(ids) - 1) % window + 1, len(ids) + 1, window)):
                    rows.append((doc_id, n, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack documents with ``doc_id, text``: one row per piece with its ``sequence_id`` and ``offset``.

    Repeated rows are packed as often as they come; an empty table gives no
    rows. The driver holds one count per length, ``window`` at most.
    """
    pieces = numbered(cut_tokens(docs, vocabulary, window, end_id),
                      [F.col("length").desc(), F.col("doc_id"), F.col("piece")], "_piece")
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = literal_table(docs.sparkSession, best_fit(counts, window),
                         "length bigint, from_piece bigint, to_piece bigint, per_window bigint, sequence bigint, "
                         "room_used bigint")
    place = F.col("_piece") - F.col("from_piece")
    placed = pieces.join(F.broadcast(runs), "length").where("_piece >= from_piece and _piece < to_piece")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(place / F.col("per_window"))).alias("sequence_id"),
        (F.col("room_used") + place % F.col("per_window") * F.col("length")).alias("offset"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary)
