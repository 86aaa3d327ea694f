"""Load whole source tables, and report faults while they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.payloads import payload
from settleflow.functions.times import parse_api_time
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources

EVENTS = "bonussystem_events"
RANGE = "range_no"


def _bad_time(name: str) -> Column:
    return F.col(name).isNotNull() & parse_api_time(name).isNull()


def load_faults() -> dict[str, dict[str, Column]]:
    """By source table, the kinds of fault and whether a row has them."""
    missing = [F.col(c).isNull() for c in ("order_id", "order_ts", "courier_id", "address", "rate", "sum", "tip_sum")]
    return {
        "loyalty_ranks": {"bad_value": ~F.coalesce(
            (F.col("bonus_percent") >= 0) & (F.col("min_payment_threshold") >= 0), F.lit(False))},
        "loyalty_users": {"missing_value": F.col("order_user_id").isNull()},
        "loyalty_outbox": {"bad_payload": payload("event_value").isNull()},
        "order_docs": {"long_product_id": F.exists("order_items", lambda i: F.length(i["id"]) > 100)},
        "courier_records": {"missing_value": F.col("name").isNull()},
        "delivery_records": {"missing_value": F.greatest(*missing), "bad_time": _bad_time("order_ts") | _bad_time("delivery_ts")},
    }


def load_with_report(store: TableStore, table: str, rows: DataFrame, faults: dict[str, Column]) -> dict[str, int]:
    """Write ``rows`` as ``table`` and count its faults on the way; ``rows`` has the number of all rows."""
    seen = Observation(table)
    counts = [F.count_if(F.coalesce(is_faulty, F.lit(False))).alias(fault) for fault, is_faulty in faults.items()]
    store.write(table, rows.observe(seen, F.count(F.lit(1)).alias("rows"), *counts))
    return seen.get


def run_load_fault_report(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Source tables loaded whole, with each load's faulty rows by kind; no table is read a second time."""
    store = store or TableStore.for_run(spark, "load_fault_report")
    src, report = Sources(spark, tables_dir), []
    for table, faults in load_faults().items():
        found = load_with_report(store, table, src(table), faults)
        report += [(table, fault, found["rows"], found[fault]) for fault in faults]
    return spark.createDataFrame(report, "source_table string, fault string, rows_loaded bigint, faulty_rows bigint")


# ----------------------------------------------------------------- backfill in id ranges


def even_ranges(rows: DataFrame, ranges: int, id_col: str = "id") -> list[int]:
    """The last ids of all but the last of ``ranges`` ranges that hold nearly equal numbers of rows.

    They are approximate quantiles, which gaps between ids don't disturb. The error is a
    twentieth of a range. Few rows give fewer ranges.
    """
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(rows.agg(F.percentile_approx(id_col, shares, 40 * ranges)).first()[0] or []))


def load_ranges(store: TableStore, outbox: DataFrame, ends: list[int], only: list[int] | None = None) -> None:
    """Stage the outbox by id range, all at once or ``only`` some ranges (from 1).

    What an earlier load left of these ranges is replaced; the others stay as they are.
    """
    before = F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("id")) if ends else F.array()
    if only and min(only) > 1:  # the scan is spared what lies outside
        outbox = outbox.where(F.col("id") > ends[min(only) - 2])
    if only and max(only) <= len(ends):
        outbox = outbox.where(F.col("id") <= ends[max(only) - 1])
    rows = outbox.withColumn(RANGE, F.size(before) + 1)
    if only:
        rows = rows.where(F.col(RANGE).isin(only))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(
        store.path(EVENTS) + "/data")


def run_outbox_backfill(spark: SparkSession, tables_dir: str, ranges: int = 16, store: TableStore | None = None) -> DataFrame:
    """The whole outbox staged in id ranges of nearly equal size, each of which can be loaded again alone."""
    store = store or TableStore.for_run(spark, "outbox_backfill")
    outbox = Sources(spark, tables_dir)("loyalty_outbox", "id", "event_ts", "event_type", "event_value")
    load_ranges(store, outbox, even_ranges(outbox, ranges))
    staged = store.read_or_empty(EVENTS, "id bigint, range_no int")
    return staged.groupBy(F.col(RANGE).cast("int").alias(RANGE)).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("rows_loaded"))
