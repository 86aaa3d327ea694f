"""Find the version that was in force at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.operators.joins import left_join_spread_nulls


def version_in_force(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, name: str,
                     spread_by: list[str]) -> DataFrame:
    """Add ``name``: the greatest ``since`` of the row's ``key`` in ``versions`` that is not after ``at``.

    The times of a key's versions travel together in one array, so each row meets its
    key once and not every version of it; rows of a frequent key can be split like those
    of any skewed join. NULL if the key is unknown, NULL or had no version yet. The
    version itself is then one equality join on key and time away.
    """
    times = versions.where(F.col(since).isNotNull()).groupBy(key).agg(F.collect_set(since).alias("_times"))
    in_force = F.array_max(F.filter("_times", lambda t: t <= F.col(at)))
    return left_join_spread_nulls(rows, times, key, spread_by).withColumn(name, in_force).drop("_times")
