"""Checks of the source tables, as jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.money import to_money
from settleflow.functions.times import parse_api_time
from settleflow.operators import quality as q
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources

# Columns a delivery must carry to enter the delivery fact.
DELIVERY_REQUIRED = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts",
                     "rate", "sum", "tip_sum"]

# Product ids are stored in a column of at most 100 characters.
PRODUCT_ID_MAX_CHARS = 100


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery records lacking a required value, one row per missing column."""
    records = Sources(spark, tables_dir)("delivery_records")
    return q.check_not_null(records, DELIVERY_REQUIRED, ["delivery_id", "fetched_at"])


def run_check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier and delivery ids that occur in more than one record."""
    src = Sources(spark, tables_dir)
    return (q.check_unique(src("courier_records", "_id"), ["_id"], "courier_records")
            .unionByName(q.check_unique(src("delivery_records", "delivery_id"), ["delivery_id"],
                                        "delivery_records")))


def run_check_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative or missing rank values and product ids over 100 characters."""
    src = Sources(spark, tables_dir)
    ranks = src("loyalty_ranks", "id", "bonus_percent", "min_payment_threshold")
    rank_rules = {
        "rank_bonus_percent": (F.col("bonus_percent") >= 0, F.col("bonus_percent")),
        "rank_min_payment_threshold": (F.col("min_payment_threshold") >= 0, F.col("min_payment_threshold")),
    }
    items = (src("order_docs", "_id", "order_items").select("_id", F.explode("order_items").alias("_i"))
             .select("_id", F.col("_i")["id"].alias("product_id")))
    item_rules = {"product_id_length": (F.length("product_id") <= PRODUCT_ID_MAX_CHARS, F.col("product_id"))}
    return (q.check_rules(ranks, rank_rules, F.col("id"))
            .unionByName(q.check_rules(items.where(F.col("product_id").isNotNull()), item_rules, F.col("_id"))))


def run_check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery records naming an order or courier that does not exist."""
    src = Sources(spark, tables_dir)
    records = src("delivery_records", "delivery_id", "fetched_at", "order_id", "courier_id")
    rows = ["delivery_id", "fetched_at"]
    return (q.check_reference(records, "order_id", src("order_docs", "_id"), "_id", "order", rows)
            .unionByName(q.check_reference(records, "courier_id", src("courier_records", "_id"), "_id",
                                           "courier", rows)))


DELIVERY_TYPES = {
    "order_ts": parse_api_time,
    "delivery_ts": parse_api_time,
    "rate": lambda c: c.try_cast("int"),
    "sum": to_money,
    "tip_sum": to_money,
}


def run_conform_schema(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Delivery records coerced to declared types; rejected rows also go to a quarantine table."""
    store = store or TableStore.for_run(spark, "conform_schema")
    records = Sources(spark, tables_dir)("delivery_records")
    conformed = store.write("delivery_records_conformed",
                            q.conform(records, DELIVERY_TYPES, ["delivery_id", "fetched_at"]))
    store.write("delivery_records_rejected", conformed.where("rejected"))
    return conformed
