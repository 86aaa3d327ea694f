"""Large tables that are merged by key without being rewritten.

A table is a Parquet folder partitioned by a hash of its key. A merge reads and overwrites
only the partitions that its batch falls into, with Spark's own dynamic partition
overwrite; a batch of one key rewrites one partition, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.operators.merge import upsert_rows
from settleflow.session import ensure_checkpoint_dir

PART = "key_part"


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's rows, or None before the first merge."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path) or not any(f"{PART}=" in s.getPath().getName() for s in fs.listStatus(hadoop_path)):
        return None
    return spark.read.parquet(path)


def merge_keyed(path: str, batch: DataFrame, keys: list[str], parts: int = 64,
                merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Merge ``batch`` into the table at ``path``.

    ``merge(target, batch)`` gives the new rows of the touched partitions and must keep
    their known keys; by default the batch overwrites them. A merge that is the same when it
    is repeated can be run again after a stop. ``parts`` must not change during the table's life;
    choose it so that a part fits in a task.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    batch = batch.withColumn(PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).checkpoint()
    touched = [r[0] for r in batch.select(PART).distinct().collect()]  # at most ``parts``
    target = read_keyed(spark, path)
    if not touched:
        return
    old = target.where(F.col(PART).isin(touched)) if target is not None else batch.limit(0)
    merge = merge or (lambda old, new: upsert_rows(old, new, keys))
    # The rows are stored before the partitions that they come from are overwritten.
    merge(old, batch).repartition(PART).checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        PART).parquet(path)
