"""Picking one row per key from versioned inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str] | str, sort: list[Column], tiebreak: bool = True) -> DataFrame:
    """Keep the first row per key under explicit sort orders (``col.asc()`` / ``col.desc()``).

    ``row_number() = 1`` over a key partition is planned with a partial
    per-partition top-1 before the shuffle (WindowGroupLimit), so repeated
    versions are dropped map-side. Differing rows that tie are broken by a hash
    of the whole row, which makes the choice the same in every run; exact
    repeats are interchangeable.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sort = list(sort)
    if tiebreak:
        sort.append(F.xxhash64(*[F.col(c) for c in df.columns]).desc())
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_by(df: DataFrame, keys: list[str] | str, order: list[Column] | Column,
              tiebreak: bool = True) -> DataFrame:
    """Keep the row with the greatest ``order`` per key."""
    order = [order] if isinstance(order, Column) else list(order)
    return first_by(df, keys, [o.desc() for o in order], tiebreak)


def earliest_by(df: DataFrame, keys: list[str] | str, order: list[Column] | Column,
                tiebreak: bool = True) -> DataFrame:
    """Keep the row with the smallest ``order`` per key."""
    order = [order] if isinstance(order, Column) else list(order)
    return first_by(df, keys, [o.asc() for o in order], tiebreak)


def latest_versions(docs: DataFrame, key: str = "_id", ts: str = "update_ts") -> DataFrame:
    """The current state of each document: its version with the greatest update time."""
    return latest_by(docs, key, [F.col(ts)])
