"""Find nearest vectors with an index of pivot permutations.

A vector is described by its nearest pivots in order. Vectors are posted under
their pivots with the pivot's rank; near vectors see the pivots in a similar
order. The footrule distance, the sum of rank differences, is gathered from the
postings of a query's pivots, and the closest vectors are ranked again by their
true inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.shared import read_table, stored
from settleflow.llm.vectors import matrix, sample, usable

BLOCK = 8192
QUERIES = 2048
SAMPLE = 4096
CLOSE = 0.6


def spread_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows far from each other, so that a crowd of near copies gives one pivot."""
    chosen, distance = [0], np.full(len(vectors), np.inf)
    while len(vectors) and len(chosen) < min(n, len(vectors)):
        distance = np.minimum(distance, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(distance.argmax()))
    return vectors[chosen] if len(vectors) else vectors


class PivotIndex:
    """The pivot postings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, longest: float, prefix: int):
        self.pivots, self.longest, self.prefix = pivots, longest, min(prefix, len(pivots))
        # One more dimension gives all vectors one length, so that the largest product is the smallest angle.
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        closeness = self._closeness(vectors, rest)
        self.size, self.postings = len(vectors), []
        for column in closeness.T:
            rows = np.flatnonzero(column)
            self.postings.append((rows, column[rows]))

    def _closeness(self, vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """How far before the end of the prefix each pivot comes; 0 if it isn't among the nearest."""
        edge = np.sqrt(np.maximum(self.longest ** 2 - (self.pivots ** 2).sum(1), 0))
        order = np.argsort(-(vectors @ self.pivots.T + rest[:, None] * edge), axis=1, kind="stable")
        ranks = np.empty_like(order)
        np.put_along_axis(ranks, order, np.arange(len(self.pivots))[None], 1)
        return np.maximum(self.prefix - ranks, 0).astype(np.int16)

    def nearest(self, queries: np.ndarray, n: int):
        """Yield for each query the ``n`` rows at the least footrule distance, and all that are as close.

        Rows that share over ``CLOSE`` of the query's own order always belong to them, however many they are.
        """
        for own in self._closeness(queries, np.zeros(len(queries))):
            # Footrule distance is a constant less twice the sum of the smaller closeness at each shared pivot.
            shared = np.zeros(self.size, np.int32)
            for pivot in np.flatnonzero(own):
                rows, theirs = self.postings[pivot]
                shared[rows] += np.minimum(theirs, own[pivot])
            last = np.partition(shared, -n)[-n] if n < self.size else 0
            yield np.flatnonzero(shared >= min(last, CLOSE * own.sum()))


def search_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20, pivots: int = 128, prefix: int = 64,
                   share: float = 0.12, least: int = 1000) -> DataFrame:
    """The ``nearest`` other vectors of each query by inner product: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id, embedding``. The pivots are picked from 4096 rows
    chosen by a hash; the ``prefix`` nearest describe a vector. Vectors lie in
    blocks of about 8192, each with its own postings, and every block is asked by
    blocks of queries. In each, the closest ``share`` of the
    rows, ``least`` at least and all near copies, are ranked by their products in double precision. Ties go
    to the smaller id. Null, zero and non-finite vectors take no part; repeated ids count once.
    """
    good = stored(vectors.where(usable()).where("vec_id is not null").select("vec_id", "embedding").dropDuplicates(
        ["vec_id"]))
    asked = stored(queries.where(usable()).where("vec_id is not null").select("vec_id", "embedding").dropDuplicates(
        ["vec_id"]))
    chosen = spread_pivots(sample(good, SAMPLE), pivots)
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest = float(np.sqrt(good.agg(F.max(squares)).first()[0] or 1.0))
    blocks, parts = -(-good.count() // BLOCK) or 1, -(-asked.count() // QUERIES) or 1

    def dealt(rows: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64(F.lit(5), "vec_id"), F.lit(own))
        all_others = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        rows = rows.select("vec_id", "embedding", mine.alias("mine"), all_others.alias("other"))
        tile = F.col("other") * parts + F.col("mine") if is_query else F.col("mine") * parts + F.col("other")
        return rows.select(tile.alias("tile"), F.lit(is_query).alias("asks"), "vec_id", "embedding")

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, values = table["vec_id"].to_numpy(), matrix(table["embedding"])
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks])]
        own, rows, found = ids[order], values[order], []
        if len(own) and asks.any():
            index = PivotIndex(rows, chosen, longest, prefix)
            n = max(int(share * len(own)), least, nearest + 1)
            for query, vector, near in zip(ids[asks], values[asks], index.nearest(values[asks], n)):
                near = near[own[near] != query]
                scores = np.einsum("ij,j->i", rows[near], vector)
                best = np.argsort(-scores, kind="stable")[:nearest]
                found.append((np.full(len(best), query), own[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    tiles = dealt(good, blocks, parts, False).union(dealt(asked, parts, blocks, True))
    found = tiles.groupBy("tile").applyInArrow(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, nearest)
    # A query has at most ``nearest`` rows from each block.
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return ranked.select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.less")).alias("score"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return search_vectors(vectors, vectors.where("vec_id % 20 = 0"))
