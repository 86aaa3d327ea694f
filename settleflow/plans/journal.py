"""The settlement as a journal: every change in what a restaurant is owed is a signed entry.

Entries are only ever added. Those posted since the last run come from the orders that
changed since then, and daily totals follow from the entries, so one changed order costs
one order, however many others its day has.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settleflow.functions.money import dec
from settleflow.functions.payloads import payment_lines
from settleflow.operators.versions import latest_by
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources

AMOUNT = "decimal(18,4)"
AMOUNTS = ("orders_change", "sales_change", "bonus_change", "reward_change")
JOURNAL, TOTALS = "settlement_journal", "settlement_totals"


def order_events(order_docs: DataFrame, outbox: DataFrame) -> DataFrame:
    """What became known of each order, and when: a row per order and time, with its version and the payments then."""
    v = order_docs.select("_id", "update_ts", "date", "final_status", F.col("restaurant.id").alias("restaurant_key"))
    versions = latest_by(v, ["_id", "update_ts"], []).select(
        F.col("_id").alias("order_key"), F.col("update_ts").alias("at"), F.struct(
            "restaurant_key", F.to_date("date").alias("day"), (F.col("final_status") == "CLOSED").alias("closed")).alias("version"))
    total = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    paid = payment_lines(outbox, "event_ts").where("order_key is not null").select(
        "order_key", F.col("event_ts").alias("at"), total.alias("sales"), F.col("bonus_payment").alias("bonus"), F.lit(1).alias("lines"))
    return versions.unionByName(paid, allowMissingColumns=True).groupBy("order_key", "at").agg(
        F.first("version", ignorenulls=True).alias("version"), *[
            F.coalesce(F.sum(c), dec("0")).cast("decimal(28,4)").alias(c) for c in ("sales", "bonus", "lines")])


def settlement_entries(events: DataFrame) -> DataFrame:
    """The signed entries of the orders in ``events``, which hold all that is known of them."""
    so_far = Window.partitionBy("order_key").orderBy("at")
    states = events.select("order_key", "at", F.last("version", ignorenulls=True).over(so_far).alias("v"), *[
        F.sum(c).over(so_far).alias(c) for c in ("sales", "bonus", "lines")])
    counts = F.coalesce(F.col("v.closed"), F.lit(False)) & (F.col("lines") > 0)
    state = F.when(counts, F.struct("v.restaurant_key", F.col("v.day").alias("settlement_date"), F.lit(1).alias("n"), "sales", "bonus"))
    states = states.select("order_key", "at", state.alias("new"))
    moves = states.withColumn("old", F.lag("new").over(so_far)).select("order_key", "at", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("s")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("s")))))
    sums = moves.where("col.s is not null").groupBy(
        "order_key", "col.s.restaurant_key", "col.s.settlement_date", F.col("at").alias("posted_at")).agg(*[
            F.sum(F.col("col.sign") * F.col(f"col.s.{c}")).alias(c) for c in ("n", "sales", "bonus")])
    return sums.where("n <> 0 or sales <> 0 or bonus <> 0").select(
        "order_key", "restaurant_key", "settlement_date", "posted_at", F.col("n").cast("int").alias("orders_change"),
        F.col("sales").cast(AMOUNT).alias("sales_change"), F.col("bonus").cast(AMOUNT).alias("bonus_change"),
        (F.col("sales") * dec("0.75") - F.col("bonus")).cast(AMOUNT).alias("reward_change"))


def post_settlement(store: TableStore, order_docs: DataFrame, outbox: DataFrame, until: datetime | None = None) -> None:
    """Add the entries up to ``until`` (all, if None) that the stored journal lacks, and bring the totals up to date.

    Run it after the sources are complete up to ``until``: what comes later with an
    earlier time isn't posted. Each run adds one folder of entries. The totals say up to
    when they count, so a run that was stopped can be repeated.
    """
    totals = store.read(TOTALS)
    since = totals.agg(F.max("counted_until")).first()[0] if totals is not None else None
    events = order_events(order_docs, outbox)
    if until is not None:
        events = events.where(F.col("at") <= F.lit(until).cast("timestamp_ntz"))
    if since is not None:
        changed = events.where(F.col("at") > F.lit(since)).select("order_key").distinct()
        events = events.join(changed, "order_key", "left_semi")
    entries = settlement_entries(events)
    if since is not None:
        entries = entries.where(F.col("posted_at") > F.lit(since))
    # Named by where it starts, a repeated run replaces its own folder only.
    folder = f"{store.path(JOURNAL)}/run={since.strftime('%Y%m%d%H%M%S%f') if since else 0}"
    entries.write.mode("overwrite").parquet(folder)
    new = store.spark.read.parquet(folder)
    last = new.agg(F.max("posted_at")).first()[0]
    if last is None:
        return
    place = ["restaurant_key", "settlement_date"]
    both = new.select(*place, *AMOUNTS)
    if totals is not None:
        both = both.unionByName(totals.select(*place, *AMOUNTS))
    store.write(TOTALS, both.groupBy(*place).agg(*[F.sum(c).alias(c) for c in AMOUNTS]).withColumn(
        "counted_until", F.lit(last).cast("timestamp_ntz")))


def run_settlement_journal(spark: SparkSession, tables_dir: str, until: datetime | None = None,
                           store: TableStore | None = None) -> DataFrame:
    """Signed entries for every change in what a restaurant is owed, added to the stored journal."""
    store = store or TableStore.for_run(spark, "settlement_journal")
    src = Sources(spark, tables_dir)
    post_settlement(store, src("order_docs", "_id", "update_ts", "date", "final_status", "restaurant"),
                    src("loyalty_outbox", "id", "event_ts", "event_type", "event_value"), until)
    return spark.read.parquet(store.path(JOURNAL)).drop("run")
