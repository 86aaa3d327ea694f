"""Order-flow jobs over a folder of source tables.

Every ``run_*`` function takes a session and the folder holding the source
tables and returns a DataFrame; jobs that maintain tables write them to a
``TableStore``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.keys import find_key_collisions, surrogate_key
from settleflow.functions.payloads import BONUS_TRANSACTION, parse_bonus_events, payment_lines
from settleflow.operators.joins import left_join_split_keys
from settleflow.plans import orders as od
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources

ORDER_DOC_COLUMNS = ("_id", "date", "final_status", "restaurant", "user", "order_items", "update_ts")


def _src(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources(spark, tables_dir)


def bonus_event_quarantine(outbox: DataFrame) -> DataFrame:
    """Outbox rows that cannot be read: invalid JSON, or a payment event lacking its fields."""
    headers = parse_bonus_events(outbox)
    bad_payment = headers.where(F.col("missing_field")).select("id", F.lit(BONUS_TRANSACTION)
                                                              .alias("event_type"),
                                                              F.lit("missing_field").alias("reason"))
    malformed = (outbox.where(F.try_parse_json("event_value").isNull())
                 .select("id", "event_type", F.lit("malformed").alias("reason")))
    return malformed.unionByName(bad_payment)


def order_flow_inputs(spark: SparkSession, tables_dir: str, store: TableStore | None = None):
    """Sources, current order states and payment lines.

    With a ``store``, the order states are computed once and stored, so a job
    that uses them in several branches shuffles the order documents once.
    """
    src = _src(spark, tables_dir)
    orders = od.order_state(src("order_docs", *ORDER_DOC_COLUMNS))
    if store is not None:
        orders = store.write("order_state", orders)
    lines = payment_lines(src("loyalty_outbox", "id", "event_type", "event_value"))
    return src, orders, lines


def run_restaurant_settlement(spark: SparkSession, tables_dir: str, rules: str = "as_written",
                              store: TableStore | None = None) -> DataFrame:
    """Daily restaurant settlement; stores the event quarantine and overwrites the mart."""
    store = store or TableStore.for_run(spark, "restaurant_settlement")
    src, orders, lines = order_flow_inputs(spark, tables_dir, store)
    store.write("bonus_event_quarantine", bonus_event_quarantine(src("loyalty_outbox")))
    mart = od.restaurant_settlement(lines, orders, src("restaurant_docs", "_id", "name", "update_ts"), rules)
    return store.write("dm_settlement_report", mart).select(*od.SETTLEMENT_COLUMNS)


def run_restaurant_settlement_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily restaurant settlement counting every payment line once."""
    return run_restaurant_settlement(spark, tables_dir, rules="corrected")


def run_restaurant_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and sales per restaurant and order day, any order status."""
    _, orders, lines = order_flow_inputs(spark, tables_dir)
    per_order = od.order_payment_totals(lines, orders, "corrected")
    o = orders.select("order_key", "restaurant_key", F.to_date("order_ts").alias("order_day"))
    return (per_order.join(o, "order_key", "inner")
            .groupBy("restaurant_key", "order_day")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total").cast("decimal(14,2)").alias("total"),
                 F.sum("bonus_paid").cast("decimal(14,2)").alias("bonus_paid"),
                 F.sum("bonus_granted").cast("decimal(14,2)").alias("bonus_granted")))


def run_fact_product_sales(spark: SparkSession, tables_dir: str, rules: str = "as_written",
                           store: TableStore | None = None) -> DataFrame:
    """Product sales fact from loyalty payment lines of known orders (rules decide product matching)."""
    store = store or TableStore.for_run(spark, "fact_product_sales")
    src, orders, lines = order_flow_inputs(spark, tables_dir, store)
    store.write("bonus_event_quarantine", bonus_event_quarantine(src("loyalty_outbox")))
    restaurants = od.dim_restaurants(src("restaurant_docs", "_id", "name", "update_ts"))
    products = store.write("dm_products", od.dim_products(orders, restaurants))
    return store.write("fct_product_sales", od.product_sales(lines, orders, products, rules))


def run_fact_product_sales_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sales fact with one row per payment line and one matched product row."""
    return run_fact_product_sales(spark, tables_dir, rules="corrected")


def run_dim_restaurants(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Restaurant dimension from the latest restaurant documents."""
    store = store or TableStore.for_run(spark, "dim_restaurants")
    return store.write("dm_restaurants", od.dim_restaurants(_src(spark, tables_dir)("restaurant_docs", "_id", "name", "update_ts")))


def run_dim_products(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Product dimension: distinct restaurant, product id, name and price over current orders."""
    src = _src(spark, tables_dir)
    orders = od.order_state(src("order_docs", *ORDER_DOC_COLUMNS))
    store = store or TableStore.for_run(spark, "dim_products")
    return store.write("dm_products", od.dim_products(orders, od.dim_restaurants(src("restaurant_docs", "_id", "name", "update_ts"))))


def run_dim_users(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """User dimension: one surrogate per order-system user."""
    store = store or TableStore.for_run(spark, "dim_users")
    return store.write("dm_users", od.dim_users(_src(spark, tables_dir)("user_docs", "_id")))


def run_dim_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Order dimension: latest status with restaurant, time and user surrogates."""
    src = _src(spark, tables_dir)
    orders = od.order_state(src("order_docs", *ORDER_DOC_COLUMNS))
    store = store or TableStore.for_run(spark, "dim_orders")
    return store.write("dm_orders", od.dim_orders(orders, od.dim_restaurants(src("restaurant_docs", "_id", "name", "update_ts")),
                         od.dim_users(src("user_docs", "_id"))))


def run_product_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids that map to more than one product row."""
    orders = od.order_state(_src(spark, tables_dir)("order_docs", *ORDER_DOC_COLUMNS))
    return od.product_key_conflicts(orders)


def run_dimension_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with its restaurant surrogate; a miss keeps the row with found = false.

    A restaurant with a large share of the orders is spread over many tasks.
    """
    src = _src(spark, tables_dir)
    dim = od.dim_restaurants(src("restaurant_docs", "_id", "name", "update_ts")).select(
        F.col("restaurant_id").alias("restaurant_key"), F.col("id").alias("restaurant_id"))
    rows = src("order_docs", "_id", "update_ts", "restaurant").select(
        "_id", "update_ts", F.col("restaurant")["id"].alias("restaurant_key"))
    return (left_join_split_keys(rows, dim, "restaurant_key", ["_id", "update_ts"])
            .select("_id", "update_ts", "restaurant_key",
                    F.col("restaurant_id").isNotNull().alias("found"), "restaurant_id"))


def run_required_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lines of known orders with the order's status and restaurant."""
    _, orders, lines = order_flow_inputs(spark, tables_dir)
    return od.known_order_lines(lines, orders).select(
        F.col("event_id").alias("id"), "line_no", F.col("order_key").alias("order_id"),
        "order_status", "restaurant_key")


def run_snowflake_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment line -> order -> restaurant name and order date."""
    src, orders, lines = order_flow_inputs(spark, tables_dir)
    names = od.latest_restaurants(src("restaurant_docs", "_id", "name", "update_ts")).select(
        F.col("_id").alias("restaurant_key"), F.col("name").alias("restaurant_name"))
    return (od.known_order_lines(lines, orders).join(names, "restaurant_key", "left")
            .select(F.col("event_id").alias("id"), "line_no", F.col("order_key").alias("order_id"),
                    "restaurant_name", F.to_date("order_ts").alias("order_date"), "order_status"))


def run_bonus_event_quarantine(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Outbox events whose payload is not valid JSON or lacks its required fields."""
    store = store or TableStore.for_run(spark, "bonus_event_quarantine")
    outbox = _src(spark, tables_dir)("loyalty_outbox", "id", "event_type", "event_value")
    return store.write("bonus_event_quarantine", bonus_event_quarantine(outbox))


def run_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed header fields of every payment event, malformed payloads flagged."""
    outbox = _src(spark, tables_dir)("loyalty_outbox", "id", "event_ts", "event_type", "event_value")
    h = parse_bonus_events(outbox)
    return h.select("id", "user_id", "order_id", "order_date",
                    F.when(F.col("payments").isNotNull(), F.size("payments")).cast("int").alias("lines"),
                    "malformed")


def run_json_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per product payment of every valid payment event."""
    outbox = _src(spark, tables_dir)("loyalty_outbox", "id", "event_type", "event_value")
    return payment_lines(outbox).select(
        F.col("event_id").alias("id"), "line_no", F.col("product_key").alias("product_id"),
        "product_name", "quantity", "price", "product_cost", "bonus_payment", "bonus_grant")


def run_late_order_recovery(spark: SparkSession, tables_dir: str,
                            cutoff: str = "2022-04-01 00:00:00") -> DataFrame:
    """Sales that appear once order documents after ``cutoff`` arrive.

    The fact is rebuilt from all retained events with every order known now.
    An order first seen after the cutoff had no sales before it, so all its
    sales in the rebuilt fact are recovered ones.
    """
    src = _src(spark, tables_dir)
    docs = src("order_docs", *ORDER_DOC_COLUMNS)
    lines = payment_lines(src("loyalty_outbox", "id", "event_type", "event_value"))
    empty_products = spark.createDataFrame([], "product_id string, id bigint, restaurant_key string, "
                                               "product_price decimal(14,2)")
    fact = od.product_sales(lines, od.order_state(docs), empty_products, "corrected")
    late = (docs.groupBy(F.col("_id").alias("order_key")).agg(F.min("update_ts").alias("first_seen"))
            .where(F.col("first_seen") > F.lit(cutoff).cast("timestamp_ntz")))
    recovered = fact.join(late, "order_key", "left_semi")
    return (recovered.groupBy("order_key")
            .agg(F.count(F.lit(1)).alias("recovered_lines"),
                 F.sum(F.col("count").cast("decimal(10,0)") * F.col("price")).cast("decimal(14,2)")
                 .alias("recovered_total")))


def run_surrogate_keys(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """One stable 64-bit id per distinct order _id; ids shared by two keys are stored as a report."""
    store = store or TableStore.for_run(spark, "surrogate_keys")
    ids = store.write("order_keys", _src(spark, tables_dir)("order_docs", "_id").distinct()
                      .select("_id", surrogate_key("_id").alias("id")))
    collisions = store.write("order_key_collisions", find_key_collisions(ids, "_id"))
    if not collisions.isEmpty():
        import logging
        logging.getLogger(__name__).warning("surrogate key collisions among order ids: %d",
                                            collisions.count())
    return ids


def run_order_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose order-system amounts and loyalty payments disagree, with the finding."""
    src = _src(spark, tables_dir)
    outbox = src("loyalty_outbox", "id", "event_type", "event_value")
    return od.order_payment_reconciliation(payment_lines(outbox), src("order_docs"), parse_bonus_events(outbox))
