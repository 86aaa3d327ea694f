"""Stable surrogate keys.

A surrogate is the first 64 bits of the MD5 digest of the natural key, read as a
signed bigint. It depends only on the key text, so it is the same in every run,
row order, partitioning and batch split, and it survives full rebuilds of a
dimension (facts that hold it never go stale). Composite keys are encoded
unambiguously: each part is written as ``<length>:<text>`` (or ``~`` for NULL)
and the parts are joined with ``|``. Collisions are possible in principle
(about 1 in 3,700 at 100 million keys); ``find_key_collisions`` reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_key(*parts: Column | str) -> Column:
    """Unambiguous text for a (possibly composite) natural key."""
    if len(parts) == 1:
        return _col(parts[0]).cast("string")
    pieces = []
    for p in parts:
        text = _col(p).cast("string")
        pieces.append(F.when(text.isNull(), F.lit("~"))
                      .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws("|", *pieces)


def surrogate_key(*parts: Column | str) -> Column:
    """64-bit id of a natural key; NULL only when a single-part key is NULL."""
    digest = F.md5(encode_key(*parts))
    return F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint")


def find_key_collisions(df: DataFrame, key_col: str, id_col: str = "id") -> DataFrame:
    """Ids shared by more than one distinct natural key (empty when keys are safe)."""
    return (df.select(key_col, id_col).distinct()
            .groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("keys"), F.min(key_col).alias("first_key"),
                 F.max(key_col).alias("last_key"))
            .where(F.col("keys") > 1))
