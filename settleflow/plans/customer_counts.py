"""Orders and distinct customers of restaurants over any span, from one stored summary per day.

Customers who come back make distinct counts impossible to add up. Each day therefore
keeps a sketch of its customers; sketches merge, so weeks and months follow from days
without another look at the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.plans.orders import order_state
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources

SKETCH_BITS = 12  # 4096 registers: a standard error of 1.6 percent, none for small counts
SPANS = ("day", "week", "month")


def daily_customers(orders: DataFrame, exact: bool = False) -> DataFrame:
    """``restaurant_key, day, orders_count, customers`` of closed orders.

    ``customers`` is a sketch, or with ``exact`` one customer, and then there is a row for each (and one for none).
    """
    closed = orders.where("order_status = 'CLOSED'").select(
        "restaurant_key", F.to_date("order_ts").alias("day"), F.concat(F.lit("u"), "user_key").alias("customers"))
    if exact:
        return closed.groupBy("restaurant_key", "day", "customers").agg(F.count("*").alias("orders_count"))
    return closed.groupBy("restaurant_key", "day").agg(
        F.count("*").alias("orders_count"), F.hll_sketch_agg("customers", SKETCH_BITS).alias("customers"))


def customer_counts(days: DataFrame, exact: bool = False) -> DataFrame:
    """Counts by restaurant, span and the span's first day, from the daily summaries alone."""
    starts = F.array(*[F.struct(F.lit(s).alias("span"), F.to_date(F.date_trunc(s, "day")).alias("span_start")) for s in SPANS])
    rows = days.select("restaurant_key", "orders_count", "customers", F.inline(starts))
    customers = F.countDistinct("customers") if exact else F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return rows.groupBy("restaurant_key", "span", "span_start").agg(
        F.sum("orders_count").alias("orders_count"), customers.alias("customers_count"))


def run_restaurant_customer_counts(spark: SparkSession, tables_dir: str, exact: bool = False,
                                   store: TableStore | None = None) -> DataFrame:
    """Orders and distinct customers of each restaurant by day, week and month."""
    store = store or TableStore.for_run(spark, "restaurant_customer_counts")
    docs = Sources(spark, tables_dir)("order_docs", "_id", "date", "final_status", "restaurant", "user", "order_items", "update_ts")
    days = store.write("restaurant_days_exact" if exact else "restaurant_days", daily_customers(order_state(docs), exact))
    return customer_counts(days, exact)
