"""Merges are idempotent; cursor loads give the same table in any number of batches."""

import datetime

from pyspark.sql import functions as F

from settleflow.operators.merge import insert_missing, upsert_columns, upsert_rows
from settleflow.sources.store import TableStore

T0 = datetime.datetime(2022, 3, 1, 12, 0)


def test_upsert_rows_keeps_newest_across_target_and_batch(spark):
    target = spark.createDataFrame([("a", T0, "OPEN"), ("b", T0, "OPEN")], "_id string, update_ts timestamp_ntz, s string")
    late_old = datetime.datetime(2022, 2, 1)
    batch = spark.createDataFrame([("a", late_old, "STALE"), ("b", T0 + datetime.timedelta(days=1), "CLOSED"),
                                   ("c", T0, "NEW")], "_id string, update_ts timestamp_ntz, s string")
    once = upsert_rows(target, batch, "_id", [F.col("update_ts")])
    twice = upsert_rows(once, batch, "_id", [F.col("update_ts")])
    expect = {("a", "OPEN"), ("b", "CLOSED"), ("c", "NEW")}
    assert {(r._id, r.s) for r in once.collect()} == expect
    assert {(r._id, r.s) for r in twice.collect()} == expect


def test_upsert_columns_changes_only_named_columns_even_to_null(spark):
    schema = "k string, courier string, tip int"
    target = spark.createDataFrame([("d1", "c1", 10), ("d2", "c2", 20)], schema)
    batch = spark.createDataFrame([("d1", None, 99), ("d3", "c3", 30)], schema)
    got = {tuple(r) for r in upsert_columns(target, batch, "k", ["courier"]).collect()}
    assert got == {("d1", None, 10), ("d2", "c2", 20), ("d3", "c3", 30)}


def test_insert_missing_twice_changes_nothing(spark):
    target = spark.createDataFrame([(1,), (2,)], "k int")
    batch = spark.createDataFrame([(2,), (3,), (3,)], "k int")
    once = insert_missing(target, batch, "k")
    assert sorted(r.k for r in once.collect()) == [1, 2, 3]
    assert sorted(r.k for r in insert_missing(once, batch, "k").collect()) == [1, 2, 3]


def test_a_repeated_merge_writes_nothing_and_a_changed_row_is_merged(spark, store):
    import os
    schema = "id bigint, date timestamp_ntz, update_ts timestamp_ntz, a string, b string, items array<struct<x: string, y: string>>"
    merges = {"events": lambda rows: store.upsert("events", rows, ["id"]),
              "orders": lambda rows: store.merge_periods("orders", rows, ["id"], [F.col("update_ts")], ["b"])}
    first = [(1, T0, T0, "p", None, [(None, "q")]), (2, T0, T0, None, "p", [])]
    # A value that moves to a field that was null is a change.
    moved = [(1, T0, T0, None, "p", [(None, "q")]), (2, T0, T0, None, "p", [])]
    nested = [(1, T0, T0, None, "p", [("q", None)]), (2, T0, T0, None, "p", [])]

    def files(table):
        return {name for _, _, names in os.walk(store.path(table)) for name in names if name.endswith(".parquet")}

    for table, merge in merges.items():
        for rows in (first, moved, nested):
            batch = spark.createDataFrame(rows, schema)
            merge(batch)
            written = files(table)
            merge(batch)
            assert files(table) == written
            assert sorted(map(tuple, store.read(table).select(*batch.columns).collect())) == sorted(rows)


def test_older_version_never_replaces_newer(spark, store):
    schema = "_id string, update_ts timestamp_ntz, final_status string"
    newer = spark.createDataFrame([("a", T0, "CLOSED")], schema)
    older = spark.createDataFrame([("a", T0 - datetime.timedelta(hours=5), "OPEN")], schema)
    store.upsert("orders", newer, ["_id"], [F.col("update_ts")])
    store.upsert("orders", older, ["_id"], [F.col("update_ts")])
    assert [r.final_status for r in store.read("orders").collect()] == ["CLOSED"]


def test_replace_period_clears_an_empty_day(spark, store):
    d1, d2 = datetime.date(2022, 3, 1), datetime.date(2022, 3, 2)
    schema = "k string, v int, day date"
    store.replace_periods("t", spark.createDataFrame([("a", 1, d1), ("b", 2, d2)], schema), ["day"], [(d1,), (d2,)])
    store.replace_periods("t", spark.createDataFrame([], schema), ["day"], [(d1,)])
    assert [(r.k, r.day) for r in store.read("t").collect()] == [("b", d2)]


def test_full_refresh_reading_the_table_it_writes(spark, store):
    schema = "_id string, name string, update_ts timestamp_ntz"
    store.write("r", spark.createDataFrame([("a", "x", T0), ("a", "y", T0 + datetime.timedelta(1))], schema))
    from settleflow.operators.versions import latest_versions
    out = store.write("r", latest_versions(store.read("r")))
    assert [(r._id, r.name) for r in out.collect()] == [("a", "y")]
    empty = store.write("r", store.read("r").where("false"))
    assert empty.count() == 0


def test_courier_snapshots_merged_day_by_day_equal_one_merge(spark, tiny_dir):
    from settleflow.plans.courier_jobs import couriers_snapshot, merge_courier_dim
    from settleflow.sources.tables import Sources
    records = Sources(spark, tiny_dir)("courier_records", "_id", "name", "fetched_at")
    empty = spark.createDataFrame([], "id bigint, courier_id string, courier_name string")
    days = [r.d for r in records.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]
    dim = empty
    for day in days:
        dim = merge_courier_dim(dim, couriers_snapshot(records.where(F.to_date("fetched_at") == F.lit(day))))
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    once = merge_courier_dim(empty, couriers_snapshot(records))
    assert dim.exceptAll(once).isEmpty() and once.exceptAll(dim).isEmpty()


def test_delivery_fact_in_two_loads_equals_one_load(spark, tiny_dir):
    from settleflow.plans.courier_jobs import FACT_COLUMNS, load_delivery_fact
    from settleflow.sources.tables import Sources
    src = Sources(spark, tiny_dir)
    records, orders, couriers = (src("delivery_records"), src("order_docs", "_id"),
                                 src("courier_records", "_id"))
    cut = F.lit("2022-05-01 00:00:00").cast("timestamp_ntz")
    twice = TableStore.for_run(spark, "two_loads")
    load_delivery_fact(twice, records.where(F.col("fetched_at") < cut), orders, couriers)
    a = load_delivery_fact(twice, records, orders, couriers).select(*FACT_COLUMNS)
    b = load_delivery_fact(TableStore.for_run(spark, "one_load"), records, orders, couriers).select(*FACT_COLUMNS)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ledger_month_refresh_is_rerun_safe_and_clears_empty_months(spark, tiny_dir):
    from settleflow.plans.courier_jobs import run_courier_ledger, run_courier_ledger_month
    store = TableStore.for_run(spark, "ledger_month")
    run_courier_ledger(spark, tiny_dir, store=store)
    before = store.read("dm_courier_ledger").collect()
    assert len({(r.settlement_year, r.settlement_month) for r in before}) > 1
    first = run_courier_ledger_month(spark, tiny_dir, "2022-03-15", store=store).collect()
    assert first and {(r.settlement_year, r.settlement_month) for r in first} == {(2022, 3)}
    again = run_courier_ledger_month(spark, tiny_dir, "2022-03-15", store=store).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(map(tuple, store.read("dm_courier_ledger").collect())) == sorted(map(tuple, before))
    empty = run_courier_ledger_month(spark, tiny_dir, "2023-01-15", store=store)
    assert empty.count() == 0
    assert store.read("dm_courier_ledger").count() == len(before)
