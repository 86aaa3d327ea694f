"""Match payments with orders while both stream in, and report those that waited too long.

Both streams form one query, keyed by order: the state of an order is its first version's
time and its payments. A payment may come days before its order or after it, and no row
is dropped for coming late, so the result doesn't depend on arrival or batches. Every
micro-batch stores the payments whose order changed; one checkpoint covers both streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.money import dec, round_half_up, text_to_money
from settleflow.functions.payloads import int_text, parse_bonus_events
from settleflow.sources.keyed_tables import merge_keyed, read_keyed
from settleflow.sources.store import TableStore
from settleflow.streaming.jobs import run_stream
from settleflow.streaming.sources import stream_table

PAYMENT = "struct<event_id: bigint, order_key: string, event_ts: timestamp_ntz, amount: decimal(14,2)>"
PAYMENTS = "payments_matched"
CLOCK = "payments_clock"


def payment_amount(payments: str = "payments") -> Column:
    """The sum of quantity and price over the product payments of an event; lines that lack either add nothing."""
    return round_half_up(F.aggregate(payments, F.lit(0).cast("decimal(38,2)"), lambda total, p: (total + F.coalesce(
        int_text(p["quantity"]).cast("decimal(10,0)") * text_to_money(p["price"]), dec("0"))).cast("decimal(38,2)")))


def orders_with_payments(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    """By order: the time of its first version, its payments, and the latest time seen; for tables or streams."""
    # Payments without an order, and other events, get keys that no order has.
    alone = F.concat(F.lit("\u0000"), F.col("id").cast("string"))
    paid = parse_bonus_events(outbox, "event_ts").where("not malformed").select(
        F.coalesce("order_id", alone).alias("key"), F.lit(None).cast("timestamp_ntz").alias("seen_at"),
        F.struct(F.col("id").alias("event_id"), F.col("order_id").alias("order_key"), "event_ts",
                 F.coalesce(payment_amount(), dec("0")).cast("decimal(14,2)").alias("amount")).alias("payment"),
        F.col("event_ts").alias("ts"))
    nothing = F.lit(None).cast(PAYMENT).alias("payment")
    ticks = outbox.select(F.concat(F.lit("\u0000tick"), F.pmod("id", F.lit(64)).cast("string")).alias("key"),
                          F.lit(None).cast("timestamp_ntz").alias("seen_at"), nothing, F.col("event_ts").alias("ts"))
    seen = order_docs.select(F.col("_id").alias("key"), F.col("update_ts").alias("seen_at"), nothing,
                             F.col("update_ts").alias("ts"))
    return paid.union(ticks).union(seen).groupBy("key").agg(
        F.min("seen_at").alias("order_seen_at"), F.collect_list("payment").alias("payments"), F.max("ts").alias("ts"))


def overdue_payments(payments: DataFrame, clock: DataFrame, max_wait: str = "1 day") -> DataFrame:
    """Payments whose order came more than ``max_wait`` after them, or hasn't come although the clock is past that."""
    limit = F.col("event_ts") + F.expr(f"interval {max_wait}")
    now = F.lit(clock.agg(F.max("ts")).first()[0]).cast("timestamp_ntz")
    return payments.where(F.coalesce("order_seen_at", now) > limit).select(
        "event_id", "order_key", "event_ts", "order_seen_at", "amount")


def stream_late_payments(store: TableStore, outbox: DataFrame, order_docs: DataFrame, max_wait: str = "1 day") -> DataFrame:
    """Read what both streams hold, keep the matched payments stored, and report the overdue ones.

    ``payments_matched`` below the store has every payment, late ones included, with the time of its order.
    """
    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        rows = changed.select("order_seen_at", F.inline("payments")).select(
            "event_id", "order_key", "event_ts", "order_seen_at", "amount")
        merge_keyed(store.path(PAYMENTS), rows, ["event_id"])
        changed.agg(F.max("ts").alias("ts")).write.mode("overwrite").parquet(f"{store.path(CLOCK)}/batch={batch_id}")
        changed.unpersist()

    run_stream(orders_with_payments(outbox, order_docs), store, "late_payments", handle, output_mode="update")
    payments = read_keyed(store.spark, store.path(PAYMENTS))
    if payments is None:
        return store.spark.createDataFrame([], "event_id bigint, order_key string, event_ts timestamp_ntz, "
                                               "order_seen_at timestamp_ntz, amount decimal(14,2)")
    return overdue_payments(payments, store.spark.read.parquet(store.path(CLOCK)), max_wait)


def run_stream_late_payments(spark: SparkSession, tables_dir: str, max_wait: str = "1 day",
                             store: TableStore | None = None) -> DataFrame:
    """Payments whose order came too late or never, from the streams of events and order versions."""
    store = store or TableStore.for_run(spark, "stream_late_payments")
    return stream_late_payments(store, stream_table(spark, tables_dir, "loyalty_outbox"),
                                stream_table(spark, tables_dir, "order_docs"), max_wait)
