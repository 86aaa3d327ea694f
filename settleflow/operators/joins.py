"""Lookup joins that stay balanced when many rows lack a key or share one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spread_nulls(df: DataFrame, right: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """``df`` left-joined to ``right`` on ``key``, with NULL keys spread over all partitions.

    All rows with a NULL key would hash to one shuffle partition, however many
    there are. For the join only, a NULL key is replaced by a per-row value
    built from ``spread_by`` that no real key can equal (it starts with a
    control character), so those rows spread like any other key and still
    match nothing. Deterministic, so a retried task builds the same values.
    """
    salt = F.concat_ws("|", *[F.col(c).cast("string") for c in spread_by])
    join_key = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("\u0000"), salt))
    left = df.withColumn("_jk", join_key)
    right = right.withColumnRenamed(key, "_jk")
    return left.join(right, "_jk", "left").drop("_jk")


PIECES = 16


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """The keys that would overfill a shuffle partition, with the number of ``pieces`` to cut each into.

    A key counts as frequent from a quarter of an even partition's rows on, so there are at
    most four per partition, however large the table is. A piece holds about 1/16 of a partition.
    """
    spark = df.sparkSession
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).persist()
    even = (counts.agg(F.sum("_rows")).first()[0] or 0) / int(spark.conf.get("spark.sql.shuffle.partitions"))
    frequent = counts.where(F.col("_rows") > even / 4).select(
        key, F.ceil(F.col("_rows") * PIECES / F.lit(max(even, 1.0))).cast("int").alias("pieces"))
    found = spark.createDataFrame(frequent.collect(), frequent.schema)  # at most four keys per partition
    counts.unpersist()
    return found


def left_join_split_keys(df: DataFrame, right: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """``df`` left-joined to ``right`` on ``key``, with the rows of frequent keys spread over all partitions.

    For lookup tables that may be too large to broadcast. Only the keys that ``frequent_keys``
    finds are cut into pieces, by a hash of ``spread_by``, and only their rows in ``right`` are
    copied, once per piece. All other rows are joined as usual; NULL keys are spread
    too and match nothing. The key column is counted once before the join.
    """
    frequent = F.broadcast(frequent_keys(df, key))
    piece = F.pmod(F.xxhash64(*spread_by), F.coalesce("pieces", F.lit(1))).cast("int")
    left = df.join(frequent, key, "left").withColumn("_piece", piece).drop("pieces")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
    right = right.join(frequent, key, "left").withColumn("_piece", copies).drop("pieces")
    spread = F.when(F.col(key).isNull(), F.xxhash64(*spread_by))  # NULL for every real key
    left = left.withColumn("_alone", F.coalesce(spread, F.lit(0)))
    right = right.where(F.col(key).isNotNull()).withColumn("_alone", F.lit(0).cast("bigint"))
    return left.join(right, [key, "_piece", "_alone"], "left").drop("_piece", "_alone")
