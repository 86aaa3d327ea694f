"""Compare the prices that customers paid with the menu prices in force when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.money import round_half_up, to_money
from settleflow.functions.payloads import payment_lines
from settleflow.operators.asof import version_in_force
from settleflow.operators.joins import left_join_spread_nulls
from settleflow.operators.versions import latest_by, latest_versions
from settleflow.sources.tables import Sources


def menu_prices(restaurant_docs: DataFrame) -> DataFrame:
    """``restaurant_key, menu_ts, product_key, prices``: the non-null prices of each item in each menu version."""
    versions = latest_by(restaurant_docs.select("_id", "update_ts", "menu"), ["_id", "update_ts"], [])
    items = versions.select(F.col("_id").alias("restaurant_key"), F.col("update_ts").alias("menu_ts"),
                            F.explode("menu").alias("_i"))
    return items.select("restaurant_key", "menu_ts", F.col("_i._id").alias("product_key"),
                        to_money(F.col("_i.price")).alias("price")).where("price is not null").groupBy(
        "restaurant_key", "menu_ts", "product_key").agg(F.collect_set("price").alias("prices"))


def sales_price_audit(lines: DataFrame, order_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """One row per payment line of a known order, with the menu price then in force and the overcharge.

    If a menu lists an item more than once, the price nearest to the paid one counts.
    """
    orders = latest_versions(order_docs.select("_id", "date", "restaurant", "update_ts")).select(
        F.col("_id").alias("order_key"), F.col("date").alias("ordered_at"), F.col("restaurant.id").alias("restaurant_key"))
    sales = lines.select("event_id", "line_no", "order_key", "product_key", "quantity",
                         F.col("price").alias("paid_price")).join(orders, "order_key")
    line = ["event_id", "line_no"]
    sales = version_in_force(sales, restaurant_docs.select(F.col("_id").alias("restaurant_key"), "update_ts"),
                             "restaurant_key", "ordered_at", "update_ts", "menu_ts", line)
    # One text key of the three parts, NULL if one of them is.
    parts = ("restaurant_key", "menu_ts", "product_key")
    item = F.when(F.greatest(*[F.col(c).isNull() for c in parts]), None).otherwise(
        F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in parts]))).alias("_item")
    sales = left_join_spread_nulls(sales.select("*", item), menu_prices(restaurant_docs).select(item, "prices"), "_item", line)
    nearest = F.array_min(F.transform("prices", lambda p: F.struct(
        F.abs(p - F.col("paid_price")).alias("off"), p.alias("price"))))["price"]
    sales = sales.withColumn("menu_price", nearest)
    over = F.col("quantity").cast("decimal(10,0)") * (F.col("paid_price") - F.col("menu_price"))
    return sales.select("event_id", "line_no", "order_key", "restaurant_key", "product_key", "ordered_at", "quantity",
                        "paid_price", "menu_price", round_half_up(over).alias("overcharge"))


def run_sales_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment line with the menu price in force at order time, to find wrong charges before payout."""
    src = Sources(spark, tables_dir)
    return sales_price_audit(payment_lines(src("loyalty_outbox", "id", "event_type", "event_value")),
                             src("order_docs", "_id", "date", "restaurant", "update_ts"),
                             src("restaurant_docs", "_id", "menu", "update_ts"))
