"""Delivery-flow jobs over a folder of source tables.

Every ``run_*`` function takes a session and the folder holding the source
tables and returns a DataFrame. Jobs that maintain warehouse tables write them
to a ``TableStore`` (a fresh one below the shared scratch folder unless one is
passed in) and return what they stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.keys import surrogate_key
from settleflow.functions.times import parse_api_time
from settleflow.operators.merge import insert_missing, upsert_columns
from settleflow.operators.versions import latest_versions
from settleflow.plans import deliveries as dl
from settleflow.plans.orders import time_rows
from settleflow.session import ensure_checkpoint_dir
from settleflow.sources.store import TableStore, in_periods
from settleflow.sources.tables import Sources


def _delivery_inputs(spark: SparkSession, tables_dir: str):
    src = Sources(spark, tables_dir)
    return (src("delivery_records"), src("order_docs", "_id"),
            src("courier_records", "_id", "name", "fetched_at"))


# The stored delivery fact is partitioned by order month, so refreshing a ledger
# month reads only that month's files.
FACT_PARTITIONS = ["order_year", "order_month"]


def with_fact_months(rows: DataFrame) -> DataFrame:
    return rows.withColumn("order_year", F.year("order_ts")).withColumn("order_month", F.month("order_ts"))


def store_delivery_fact(store: TableStore, rows: DataFrame) -> DataFrame:
    """Write fact rows as the fact's next generation, partitioned by order month."""
    return store.write("fct_deliveries", with_fact_months(rows), partition_by=FACT_PARTITIONS)


def build_delivery_fact(store: TableStore, records: DataFrame, order_docs: DataFrame,
                        courier_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve and classify deliveries once, then store the fact and the quarantine."""
    classified = dl.classify_deliveries(dl.resolve_deliveries(records), order_docs, courier_records)
    classified = store.write("deliveries_classified", classified)
    fact = store_delivery_fact(store, dl.delivery_fact_rows(classified))
    quarantine = store.write("delivery_quarantine", dl.delivery_quarantine_rows(classified))
    return fact, quarantine


def fact_months(fact: DataFrame) -> list[tuple[int, int]]:
    """Distinct (year, month) of order times in a fact (one row per month reaches the driver)."""
    if "order_year" in fact.columns:
        cols = [F.col("order_year").alias("y"), F.col("order_month").alias("m")]
    else:
        cols = [F.year("order_ts").alias("y"), F.month("order_ts").alias("m")]
    rows = fact.select(*cols).distinct().collect()
    return sorted((r.y, r.m) for r in rows if r.y is not None)


def refresh_ledger(store: TableStore, fact: DataFrame, names: DataFrame, rules: str,
                   months: list[tuple[int, int]]) -> DataFrame:
    """Recompute the listed months from the fact and replace them in the stored ledger."""
    ledger = dl.courier_ledger(fact, names, rules, months)
    if months:
        store.replace_periods("dm_courier_ledger", ledger, ["settlement_year", "settlement_month"], months)
    return store.read_or_empty("dm_courier_ledger", ledger.schema).select(*dl.LEDGER_COLUMNS)


def run_courier_ledger(spark: SparkSession, tables_dir: str, rules: str = "as_written",
                       months: list[tuple[int, int]] | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Monthly courier ledger: stores the delivery fact and quarantine, replaces the months."""
    store = store or TableStore.for_run(spark, "courier_ledger")
    records, orders, couriers = _delivery_inputs(spark, tables_dir)
    fact, _ = build_delivery_fact(store, records, orders, couriers)
    months = months or fact_months(fact)
    ledger = refresh_ledger(store, fact, dl.courier_names(couriers), rules, months)
    return ledger.where(dl.period_filter(months))


def run_courier_ledger_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly courier ledger with contiguous rating tiers and inclusive minimum payouts."""
    return run_courier_ledger(spark, tables_dir, rules="corrected")


def run_courier_ledger_month(spark: SparkSession, tables_dir: str, run_date: str = "2022-03-15",
                             rules: str = "as_written", store: TableStore | None = None) -> DataFrame:
    """Refresh the run date's month of the stored ledger, leaving the other months alone.

    Only deliveries with an order time in that month are resolved and looked up.
    Returns the run month's rows (none when the month has no deliveries, and then
    the month is cleared).
    """
    d = date.fromisoformat(run_date)
    store = store or TableStore.for_run(spark, "courier_ledger_month")
    records, orders, couriers = _delivery_inputs(spark, tables_dir)
    records = dl.records_of_month(records, d.year, d.month)
    ordered = orders.join(records.select(F.col("order_id").alias("_id")), "_id", "left_semi")
    fact, _ = dl.delivery_fact(records, ordered, couriers)
    ledger = refresh_ledger(store, fact, dl.courier_names(couriers), rules, [(d.year, d.month)])
    return ledger.where((F.col("settlement_year") == d.year) & (F.col("settlement_month") == d.month))


def run_courier_month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, amounts, tips and ratings per courier and order month."""
    records = Sources(spark, tables_dir)("delivery_records")
    return dl.courier_month_stats(dl.resolve_deliveries(records))


def run_tiered_payout(spark: SparkSession, tables_dir: str, rules: str = "as_written") -> DataFrame:
    """Sum of per-delivery payouts per courier and order month under one rule set."""
    records = Sources(spark, tables_dir)("delivery_records")
    return dl.tiered_payout(dl.resolve_deliveries(records), rules)


def run_monthly_rating_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its courier's mean rating for the order month."""
    records = Sources(spark, tables_dir)("delivery_records")
    return dl.monthly_rating_attach(dl.resolve_deliveries(records))


def load_delivery_fact(store: TableStore, records: DataFrame, order_docs: DataFrame,
                       courier_records: DataFrame) -> DataFrame:
    """Merge a load of API records into the stored delivery fact (created on the first load).

    New deliveries enter whole; a delivery already in the fact changes only its
    courier. The quarantine keeps the deliveries of earlier loads; one that is loaded
    again stays only if it still fails.
    """
    classified = dl.classify_deliveries(dl.resolve_deliveries(records), order_docs, courier_records)
    classified = store.write("deliveries_classified", classified)
    rejected, earlier = dl.delivery_quarantine_rows(classified), store.read("delivery_quarantine")
    if earlier is not None:
        rejected = rejected.unionByName(
            earlier.join(classified.select("delivery_id"), "delivery_id", "left_anti"))
    store.write("delivery_quarantine", rejected)
    batch = dl.delivery_fact_rows(classified)
    fact = store.read("fct_deliveries")
    if fact is None or fact.isEmpty():
        return store_delivery_fact(store, batch)
    merge_fact_months(fact, batch, store.current_path("fct_deliveries"))
    return store.read("fct_deliveries")


def merge_fact_months(fact: DataFrame, batch: DataFrame, path: str) -> None:
    """Merge ``batch`` into the fact stored at ``path``, rewriting only the order months that it changes.

    Those are the months of new deliveries, and of known ones that get another courier.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    held = fact.select("delivery_key", F.col("courier_key").alias("_courier"), F.struct(*FACT_PARTITIONS).alias("_month"))
    own = F.struct(F.year("order_ts").alias(FACT_PARTITIONS[0]), F.month("order_ts").alias(FACT_PARTITIONS[1]))
    changes = batch.join(held, "delivery_key", "left").where(
        F.col("_month").isNull() | ~F.col("courier_key").eqNullSafe(F.col("_courier"))).withColumn(
        "_month", F.coalesce("_month", own)).checkpoint()
    months = [tuple(r) for r in changes.select("_month.*").distinct().collect()]  # one row per month
    if months:
        merged = merge_delivery_fact(fact.where(in_periods(FACT_PARTITIONS, months)), changes)
        with_fact_months(merged).checkpoint().write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(*FACT_PARTITIONS).parquet(path)


def run_fact_deliveries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Delivery fact: one row per delivery, fields from its first fetch, courier from its latest."""
    store = store or TableStore.for_run(spark, "fact_deliveries")
    records, orders, couriers = _delivery_inputs(spark, tables_dir)
    return load_delivery_fact(store, records, orders, couriers).select(*FACT_COLUMNS)


FACT_COLUMNS = ("id", "delivery_key", "order_key", "order_id", "courier_key", "courier_id", "order_ts",
                "delivery_ts", "address", "rate", "sum", "tip_sum")


def merge_delivery_fact(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """A resend changes only the courier of a known delivery; new deliveries enter whole."""
    return upsert_columns(fact.select(*FACT_COLUMNS), batch.select(*FACT_COLUMNS), "delivery_key",
                          ["courier_key", "courier_id"])


def run_delivery_quarantine(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Deliveries that cannot enter the delivery fact, with the first reason that applies."""
    store = store or TableStore.for_run(spark, "delivery_quarantine")
    records, orders, couriers = _delivery_inputs(spark, tables_dir)
    _, quarantine = build_delivery_fact(store, records, orders, couriers)
    return quarantine


def couriers_snapshot(courier_records: DataFrame) -> DataFrame:
    """One row per courier in a fetched list: the latest record, ties to the greater name."""
    return (courier_records.groupBy(F.col("_id").alias("courier_id"))
            .agg(F.max(F.struct("fetched_at", "name")).alias("_r"))
            .select(surrogate_key("courier_id").alias("id"), "courier_id",
                    F.col("_r")["name"].alias("courier_name")))


def merge_courier_dim(dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Type 1: add new couriers, overwrite names, keep couriers missing from the snapshot."""
    return upsert_columns(dim, snapshot.select(*dim.columns), "courier_id", ["courier_name"])


def run_dim_couriers_scd1(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Courier dimension after merging the fetched courier lists into the stored dimension.

    Merging every fetched list at once, with the latest fetch deciding each
    name, gives the same dimension as merging the lists one fetch day at a
    time, in one job instead of one per day.
    """
    store = store or TableStore.for_run(spark, "dim_couriers")
    records = Sources(spark, tables_dir)("courier_records", "_id", "name", "fetched_at")
    dim = store.read_or_empty("dm_couriers", "id bigint, courier_id string, courier_name string")
    return store.write("dm_couriers", merge_courier_dim(dim, couriers_snapshot(records)))


def delivery_instants(records: DataFrame) -> DataFrame:
    """Parsed order and delivery times of API records, as one column ``ts``."""
    return records.select(F.explode(F.array(parse_api_time("order_ts"), parse_api_time("delivery_ts")))
                          .alias("ts"))


def run_dim_order_timestamps(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Time dimension: one row per distinct order instant, with calendar parts."""
    from settleflow.plans.orders import order_state
    store = store or TableStore.for_run(spark, "dim_timestamps")
    orders = order_state(Sources(spark, tables_dir)("order_docs"))
    return _add_instants(store, time_rows(orders.select(F.col("order_ts").alias("ts"))))


def _add_instants(store: TableStore, rows: DataFrame) -> DataFrame:
    """Store the instants that the time dimension lacks; existing rows stay as they are."""
    dim = store.read_or_empty("dm_timestamps", rows.schema)
    return store.write("dm_timestamps", insert_missing(dim, rows, "ts"))


def run_dim_delivery_timestamps(spark: SparkSession, tables_dir: str,
                                store: TableStore | None = None) -> DataFrame:
    """Time dimension from order times, then extended with API order and delivery times."""
    store = store or TableStore.for_run(spark, "dim_timestamps")
    run_dim_order_timestamps(spark, tables_dir, store)
    records = Sources(spark, tables_dir)("delivery_records", "order_ts", "delivery_ts")
    return _add_instants(store, time_rows(delivery_instants(records)))


def run_role_playing_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery record with the time dimension joined once per role (order, delivery)."""
    records = Sources(spark, tables_dir)("delivery_records", "delivery_id", "fetched_at", "order_ts",
                                         "delivery_ts")
    times = time_rows(delivery_instants(records)).select("ts", "date", "month")
    r = records.select("delivery_id", "fetched_at", parse_api_time("order_ts").alias("_ots"),
                       parse_api_time("delivery_ts").alias("_dts"))
    o = times.select(F.col("ts").alias("_ots"), F.col("date").alias("order_date"),
                     F.col("month").alias("order_month"))
    d = times.select(F.col("ts").alias("_dts"), F.col("date").alias("delivery_date"),
                     F.col("month").alias("delivery_month"))
    return (r.join(o, "_ots", "left").join(d, "_dts", "left")
            .select("delivery_id", "fetched_at", "order_date", "order_month", "delivery_date",
                    "delivery_month"))
