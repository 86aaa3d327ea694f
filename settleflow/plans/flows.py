"""The two flows of the warehouse as single jobs.

Order flow (``settlement_flow``): stage the order-system documents and the
loyalty outbox, rebuild the restaurant, time, product, user and order
dimensions and the product sales fact from staging, and overwrite the daily
restaurant settlement.

Delivery flow (``courier_flow``): stage the courier snapshot and the delivery
days, merge the courier dimension, add order and delivery times to the time
dimension, merge the delivery fact and replace every ledger month that holds a
loaded delivery's order time.

Both read the previous state from the ``TableStore`` they are given, so running
them again with no new input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.payloads import payment_lines
from settleflow.operators.merge import insert_missing
from settleflow.plans import orders as od
from settleflow.plans import staging as st
from settleflow.plans.courier_jobs import (delivery_instants, fact_months, merge_courier_dim,
                                           load_delivery_fact, refresh_ledger)
from settleflow.sources.store import CursorStore, TableStore
from settleflow.sources.tables import Sources

COURIER_PAYLOAD = "struct<_id string, name string>"
JSON_READ = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "mode": "FAILFAST"}


def staged_orders(store: TableStore) -> DataFrame:
    """Current order states from the typed columns of the staged orders."""
    return store.read("ordersystem_orders").select(
        F.col("object_id").alias("order_key"), F.col("date").alias("order_ts"),
        F.col("final_status").alias("order_status"), F.col("restaurant")["id"].alias("restaurant_key"),
        F.col("user")["id"].alias("user_key"), "order_items", "update_ts")


def staged_restaurants(store: TableStore) -> DataFrame:
    return store.read("ordersystem_restaurants").select(F.col("object_id").alias("_id"), "name", "update_ts")


def settlement_flow(store: TableStore, src: Sources, rules: str = "as_written",
                    batch_size: int | None = None) -> DataFrame:
    cursors = CursorStore(store)
    for collection in ("order_docs", "restaurant_docs", "user_docs"):
        st.stage_documents(store, collection, src(collection), batch_size=batch_size, cursors=cursors)
    st.stage_bonus_events(store, src("loyalty_outbox"), batch_size, cursors=cursors)

    from settleflow.plans.settlement_jobs import bonus_event_quarantine
    events = store.read("bonussystem_events")
    store.write("bonus_event_quarantine", bonus_event_quarantine(events))

    orders = staged_orders(store)
    restaurants = store.write("dm_restaurants", od.dim_restaurants(staged_restaurants(store)))
    users = store.write("dm_users", od.dim_users(store.read("ordersystem_users").select(
        F.col("object_id").alias("_id"))))
    times = store.read("dm_timestamps")
    new_times = od.dim_order_timestamps(orders)
    store.write("dm_timestamps", new_times if times is None else insert_missing(times, new_times, "ts"))
    products = store.write("dm_products", od.dim_products(orders, restaurants))
    orders_dim = store.write("dm_orders", od.dim_orders(orders, restaurants, users))
    fact = store.write("fct_product_sales",
                       od.product_sales(payment_lines(events), orders, products, rules))
    mart = od.settlement_from_fact(fact, orders_dim, restaurants)
    return store.write("dm_settlement_report", mart).select(*od.SETTLEMENT_COLUMNS)


def run_settlement_end_to_end(spark: SparkSession, tables_dir: str, rules: str = "as_written",
                              store: TableStore | None = None) -> DataFrame:
    """Order flow end to end: staging, dimensions, sales fact and the settlement mart."""
    store = store or TableStore.for_run(spark, "settlement_flow")
    return settlement_flow(store, Sources(spark, tables_dir), rules)


def courier_flow(store: TableStore, src: Sources, rules: str = "as_written",
                 load_ts: str = "2022-09-01 00:00:00") -> DataFrame:
    records = src("delivery_records")
    couriers_raw = src("courier_records", "_id", "name", "fetched_at")
    # Stage: the courier snapshot is replaced whole, deliveries day by day.
    staged_couriers = st.stage_couriers(store, couriers_raw, load_ts)
    st.stage_deliveries(store, records)

    # Courier dimension (type 1) from the staged snapshot.
    snap = staged_couriers.select(
        F.col("id"), F.col("courier_id"),
        F.from_json("object_value", COURIER_PAYLOAD, JSON_READ)["name"].alias("courier_name"))
    dim = store.read("dm_couriers")
    dim = store.write("dm_couriers", snap if dim is None else merge_courier_dim(dim, snap))

    # Order and delivery times join the time dimension.
    times = store.read("dm_timestamps")
    new_times = od.time_rows(delivery_instants(records))
    store.write("dm_timestamps", new_times if times is None else insert_missing(times, new_times, "ts"))

    # Delivery fact: first fetch decides the fields, latest fetch the courier; a known
    # delivery changes only its courier.
    fact = load_delivery_fact(store, records, src("order_docs", "_id"), couriers_raw)
    loaded = store.read("deliveries_classified").where(F.col("reason").isNull())

    # Replace the ledger months that hold a loaded delivery's order time.
    names = dim.select(F.col("courier_id").alias("courier_key"), "courier_name")
    months = fact_months(loaded)
    return refresh_ledger(store, fact, names, rules, months)


def run_courier_end_to_end(spark: SparkSession, tables_dir: str, rules: str = "as_written",
                           store: TableStore | None = None) -> DataFrame:
    """Delivery flow end to end: staging, courier dimension, delivery fact and ledger months."""
    store = store or TableStore.for_run(spark, "courier_flow")
    return courier_flow(store, Sources(spark, tables_dir), rules)


def loaded_on(df: DataFrame, day, ts_col: str = "fetched_at") -> DataFrame:
    """Rows whose load time falls on ``day`` (half-open day range, so the filter reaches the scan)."""
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(str(day)).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(ts_col) >= start) & (F.col(ts_col) < end))


def run_day_slice(spark: SparkSession, tables_dir: str, run_day: str = "2022-03-15") -> DataFrame:
    """Delivery records fetched on one run day."""
    records = Sources(spark, tables_dir)("delivery_records", "order_id", "delivery_id", "courier_id",
                                         "delivery_ts", "fetched_at")
    return loaded_on(records, run_day)
