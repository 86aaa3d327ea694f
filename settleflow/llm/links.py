"""Connected components of links between documents or vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (``a, b``) except the smallest of each component.

    Stars are contracted in turn: each id passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones, until nothing changes. An id
    with many links costs one row per link, which joins can split.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct())
    state = None
    while True:
        both = stars.union(stars.select("m", "v"))
        least = both.groupBy(F.col("v").alias("id")).agg(F.least(F.min("m"), F.first("v")).alias("least"))
        large = both.join(least, both["v"] == least["id"]).where("m > v").select(
            F.col("m").alias("v"), F.col("least").alias("m")).distinct()
        least = large.groupBy(F.col("v").alias("id")).agg(F.min("m").alias("least"))
        small = large.join(least, large["v"] == least["id"])
        stars = stored(small.select("v", F.col("least").alias("m")).union(
            small.where("m > least").select("m", "least")).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("v").alias("id"), F.col("m").alias("component_id"))
        state = now


def deal_groups(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """Deal the rows of each ``key`` into tiles of about ``2 * most`` rows at most, so that all pairs meet.

    A group above ``most`` rows is cut into blocks by a hash of ``item``; there
    is a tile for each block and for each pair of blocks. Adds ``block`` and
    ``tile``. Keys with one row are left out.
    """
    sizes = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / most).cast("int")
    dealt = rows.join(sizes, rows[key] == sizes["_key"]).withColumn("_blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(3), item), F.col("_blocks")).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    tile = F.least("block", "_other") * F.col("_blocks") + F.greatest("block", "_other")
    return dealt.withColumn("tile", tile).drop("_key", "_n", "_blocks", "_other")


def by_tile(dealt: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each tile together, sorted, for ``whole_groups``."""
    return dealt.repartition(key, "tile").sortWithinPartitions(key, "tile")


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted Arrow batches into tables that end where a group ends, with the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        change = np.zeros(max(table.num_rows - 1, 0), bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if any(batch[k][-1] != held[0][k][0] for k in keys):
            table = pa.Table.from_batches(held)
            bounds = cut(table)
            yield table.slice(0, bounds[-2]), bounds[:-1]
            held = table.slice(bounds[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def walk_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of ``n`` items, where ``linked(i, others)`` tells which others ``i`` links with.

    Items already reached are not compared again, so a dense group costs little
    more than one comparison per item.
    """
    left, forest = np.arange(n), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            hits = linked(i, left)
            forest += [(i, j) for j in left[hits]]
            queue += list(left[hits])
            left = left[~hits]
    return forest
