"""One stored registry of warehouse ids for all natural keys.

A hash alone gives stable ids but may give two keys the same one. The registry keeps every
id that was given: a new key whose hash is taken tries the next hash, and a registered key
is never touched again. Keys are registered month by month, so those of earlier loads
always come first.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.session import ensure_checkpoint_dir
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources

REGISTRY = "key_registry"
SCHEMA = "entity string, natural_key string, id bigint, registered_month date"
ID_LIMIT = 1 << 60
KEY_SOURCES = {"order": ("order_docs", "update_ts"), "restaurant": ("restaurant_docs", "update_ts"),
               "customer": ("user_docs", "update_ts"), "courier": ("courier_records", "fetched_at")}


def first_months(src: Sources) -> DataFrame:
    """Every natural key with the month in which it first appears: ``entity, natural_key, registered_month``."""
    keys = [src(table, F.col("_id").alias("natural_key"), F.col(ts).alias("ts")).groupBy("natural_key").agg(
        F.to_date(F.date_trunc("month", F.min("ts"))).alias("registered_month")).select(
        F.lit(entity).alias("entity"), "natural_key", "registered_month") for entity, (table, ts) in KEY_SOURCES.items()]
    return reduce(DataFrame.unionByName, keys).where("natural_key is not null")


def register_keys(store: TableStore, keys: DataFrame, month: date, id_limit: int = ID_LIMIT) -> None:
    """Give ids below ``id_limit`` to the ``keys`` (``entity, natural_key``, each once) that have none yet.

    Each turn, the keys left try their next hash. An id goes to the first key in text
    order that asks for it, unless it is taken. With at least twice as many ids as keys,
    half of the keys left find one in each turn, so few turns are enough. A stopped
    registration can be run again: what it stored is kept.
    """
    def registered() -> DataFrame:
        return store.read_or_empty(REGISTRY, SCHEMA)

    ensure_checkpoint_dir(store.spark)
    left = keys.select("entity", "natural_key").join(registered(), ["entity", "natural_key"], "left_anti").checkpoint()
    turn = 0
    while not left.isEmpty():
        asked = F.pmod(F.xxhash64(F.lit(turn), "natural_key"), F.lit(id_limit))
        first = left.groupBy("entity", asked.alias("id")).agg(F.min("natural_key").alias("natural_key"))
        free = first.join(registered().select("entity", "id"), ["entity", "id"], "left_anti").select(
            "entity", "natural_key", "id", F.lit(month).alias("registered_month")).checkpoint()
        store.append(REGISTRY, free)
        left = left.join(free, ["entity", "natural_key"], "left_anti").checkpoint()
        turn += 1


def run_key_registry(spark: SparkSession, tables_dir: str, id_limit: int = ID_LIMIT,
                     store: TableStore | None = None) -> DataFrame:
    """Warehouse ids of all orders, restaurants, customers and couriers, stored for later loads."""
    store = store or TableStore.for_run(spark, "key_registry")
    keys = store.write("key_months", first_months(Sources(spark, tables_dir)))
    for row in keys.select("registered_month").distinct().orderBy("registered_month").collect():  # one row per month
        register_keys(store, keys.where(F.col("registered_month").eqNullSafe(F.lit(row[0]))), row[0], id_limit)
    return store.read_or_empty(REGISTRY, SCHEMA)
