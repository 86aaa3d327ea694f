"""Merging a batch into a keyed table.

Each merge is a pure function from (target, batch) to the table's new
contents; ``TableStore.write`` then stores it as a new generation. Applying
the same batch twice gives the same result, so a crashed load can simply be
run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.operators.versions import latest_by


def _keys(keys: list[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: list[str] | str,
                order: list[Column] | None = None) -> DataFrame:
    """Insert new keys and overwrite all columns of known ones.

    Per key the row with the greatest ``order`` wins across target *and*
    batch, so an older version arriving late never replaces a newer one; on a
    tie (or without ``order``) the batch row wins, as the last write would.
    """
    keys = _keys(keys)
    cols = target.columns
    both = (target.select(*cols).withColumn("_src", F.lit(0))
            .unionByName(batch.select(*cols).withColumn("_src", F.lit(1))))
    sort = list(order or []) + [F.col("_src")]
    return latest_by(both, keys, sort).drop("_src")


def upsert_columns(target: DataFrame, batch: DataFrame, keys: list[str] | str,
                   update_cols: list[str]) -> DataFrame:
    """Insert new rows whole; on known keys change only ``update_cols``.

    Presence flags, not ``coalesce``, decide each column, so an update to NULL
    is kept. ``batch`` must hold one row per key.
    """
    keys = _keys(keys)
    cols = target.columns
    t = target.select(*cols, F.lit(True).alias("_in_t"))
    b = batch.select(*cols, F.lit(True).alias("_in_b"))
    j = t.alias("t").join(b.alias("b"), keys, "full")
    in_t, in_b = F.col("_in_t").isNotNull(), F.col("_in_b").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return j.select(*out)


def insert_missing(target: DataFrame, batch: DataFrame, keys: list[str] | str,
                   flag: str | None = None) -> DataFrame:
    """Append the batch rows whose key the target lacks (one per key); existing rows stay.

    With ``flag``, a boolean column of that name marks the added rows.
    """
    keys = _keys(keys)
    new = batch.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    if flag:
        return (target.withColumn(flag, F.lit(False))
                .unionByName(new.withColumn(flag, F.lit(True))))
    return target.unionByName(new)
