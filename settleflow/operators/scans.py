"""Cursor scans: the next batch of a source after a saved position.

Both scans are a pushed-down filter followed by an ordered limit, which Spark
plans as a per-partition top-k merged in one small task (the batch size
bounds what it holds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.session import ensure_checkpoint_dir


def scan_after_id(df: DataFrame, last_id: int, limit: int | None, id_col: str = "id") -> DataFrame:
    """Rows with ``id > last_id``: the first ``limit`` in id order, or all, unsorted, without a limit."""
    out = df.where(F.col(id_col) > F.lit(last_id))
    return out.orderBy(id_col).limit(limit) if limit else out


def after_position(last_ts, last_key: str, ts_col: str = "update_ts", key_col: str = "_id") -> Column:
    """Whether a row comes after ``(last_ts, last_key)`` in (time, key) order."""
    ts = F.lit(last_ts).cast("timestamp_ntz")
    return (F.col(ts_col) > ts) | ((F.col(ts_col) == ts) & (F.col(key_col) > F.lit(last_key)))


def scan_after_ts(df: DataFrame, last_ts, last_key: str, limit: int | None,
                  ts_col: str = "update_ts", key_col: str = "_id") -> DataFrame:
    """Rows strictly after ``(last_ts, last_key)`` in (time, key) order, at most ``limit``.

    Comparing the pair, not the time alone, means rows that share one update
    time are never skipped when a batch ends among them.
    """
    out = df.where(after_position(last_ts, last_key, ts_col, key_col))
    return out.orderBy(ts_col, key_col).limit(limit) if limit else out


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` sorted by ``order``, with each row's place from 0 as ``name``.

    The sort spreads the rows over range partitions. A row's place is its place in its
    partition plus the rows of the partitions before; only their counts reach the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(name, 33).cast("int")
    counts = dict(map(tuple, rows.groupBy(part).count().collect()))  # one row per partition
    starts = [0]
    for i in range(max(counts, default=0)):
        starts.append(starts[-1] + counts.get(i, 0))
    start = F.get(F.array(*[F.lit(n).cast("bigint") for n in starts]), part)
    return rows.withColumn(name, start + F.col(name).bitwiseAND((1 << 33) - 1))


def run_ends(positions: DataFrame, limit: int) -> list[tuple]:
    """Cut cursor positions, in their order, into runs of ``limit`` rows: each run's last position and number of rows.

    One sort of the positions finds the ends of all runs; only these reach the driver.
    """
    places = numbered(positions, positions.columns, "_place")
    total = places.count()
    ends = places.where((F.col("_place") % limit == limit - 1) | (F.col("_place") == total - 1)).orderBy("_place").collect()
    return [(tuple(r)[:-1], r["_place"] % limit + 1) for r in ends]
