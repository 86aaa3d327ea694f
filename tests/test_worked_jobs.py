"""Jobs over a small folder of tables, with results worked out by hand.

All records here are made up for the tests.
"""

import json
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from settleflow.plans import check_jobs, courier_jobs, settlement_jobs, staging_jobs

ITEMS = "array<struct<id string, name string, price double, quantity int>>"
LONG_ID = "x" * 101


def at(day, hour=0, minute=0, month=3, micro=0):
    return datetime(2022, month, day, hour, minute, 0, micro)


def event(id_, order, *lines, kind="bonus_transaction"):
    body = {"user_id": 1, "order_date": "2022-03-10 12:00:00", "product_payments": [
        {"product_id": p, "product_name": p, "price": price, "quantity": n, "product_cost": n * price,
         "bonus_payment": 0.0, "bonus_grant": 0.0} for p, n, price in lines]}
    return id_, at(10), kind, json.dumps(body | ({"order_id": order} if order else {}))


LATE = ("o9", "2022-03-10 10:00:00", "d2", "cX", None, "2022-03-10 11:00:00", None, 50.0, None, at(11))
TABLES = {
    "delivery_records": (
        "order_id string, order_ts string, delivery_id string, courier_id string, address string, "
        "delivery_ts string, rate bigint, sum double, tip_sum double, fetched_at timestamp_ntz",
        [("o1", "2022-03-10 23:50:00", "d1", "c1", "A 1", "2022-03-11 00:20:00.5", 5, 10.125, 1.0, at(12)),
         ("o1", "2022-03-10 23:50:00", "d1", "c2", "A 1", "2022-03-11 00:20:00.5", 5, 10.125, 2.0, at(13)),
         LATE, LATE,
         (None, "soon", "d3", None, "", "2022-03-12 09:00:00", 4, 10.0, 0.0, at(13))]),
    "courier_records": ("_id string, name string, fetched_at timestamp_ntz",
                        [("c1", "Zed", at(1)), ("c1", "Ann", at(2)), ("c2", None, at(1)), ("c2", " \"B\"", at(1)),
                         ("c3", None, at(1))]),
    "order_docs": (
        f"_id string, date timestamp_ntz, final_status string, restaurant struct<id string>, "
        f"user struct<id string>, order_items {ITEMS}, update_ts timestamp_ntz",
        [("o1", at(10, 23, 50), "OPEN", ("r1",), ("u1",), [(LONG_ID, "Soup", 10.0, 2)], at(10)),
         ("o1", at(10, 23, 50), "CLOSED", ("r1",), ("u1",), [("x" * 100, "Soup", 10.0, 2)], at(11)),
         ("o2", at(31), "CLOSED", ("r9",), None, None, at(2, month=4))]),
    "restaurant_docs": ("_id string, name string, update_ts timestamp_ntz",
                        [("r1", "New", at(5)), ("r1", "Old", at(1)), ("R9", "Other", at(1))]),
    "loyalty_ranks": ("id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
                      [(1, "a", D(0), D(5)), (2, "b", D(-1), None)]),
    "loyalty_outbox": (
        "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
        [event(1, "o1", ("p", 2, 10.0), ("q", 1, 5.5)), event(2, "o2", ("p", 3, 0.35)), event(3, "o2", ("p", 3, 0.35)),
         event(4, "o7", ("p", 1, 1.0)), event(5, None, ("p", 1, 1.0)), event(6, "o1", ("p", 1, 1.0), kind="user_balance"),
         (7, at(10), "bonus_transaction", '{"order_id": "o1", "product_payments": [')]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_staged_couriers(spark, tables):
    got = staging_jobs.run_stage_couriers(spark, tables, "2022-09-01 00:00:00").collect()
    assert {r.courier_id: json.loads(r.object_value) for r in got} == {
        "c1": {"_id": "c1", "name": "Ann"}, "c2": {"_id": "c2", "name": " \"B\""}, "c3": {"_id": "c3", "name": None}}
    assert len(got) == 3 and {r.load_dttm for r in got} == {datetime(2022, 9, 1)}


def test_staged_deliveries(spark, tables):
    got = {r.delivery_id: r for r in staging_jobs.run_stage_deliveries(spark, tables).collect()}
    assert {k: (r.load_dttm, r.delivery_ts) for k, r in got.items()} == {
        "d1": (at(13), at(11, 0, 20, micro=500_000)), "d2": (at(11), at(10, 11)), "d3": (at(13), at(12, 9))}
    assert json.loads(got["d1"].object_value) == {
        "order_id": "o1", "order_ts": "2022-03-10 23:50:00", "delivery_id": "d1", "courier_id": "c2", "address": "A 1",
        "delivery_ts": "2022-03-11 00:20:00.5", "rate": 5, "sum": 10.125, "tip_sum": 2.0}
    assert json.loads(got["d2"].object_value)["rate"] is None
    one_day = staging_jobs.run_stage_deliveries(spark, tables, days=[date(2022, 3, 11)])
    assert rows(one_day, "delivery_id") == [("d1",)]


def test_missing_values(spark, tables):
    assert rows(check_jobs.run_check_not_null(spark, tables)) == sorted(
        [("d2", at(11), c) for c in ("address", "rate", "tip_sum")] * 2
        + [("d3", at(13), c) for c in ("order_id", "courier_id")], key=str)


def test_repeated_keys(spark, tables):
    assert rows(check_jobs.run_check_unique(spark, tables)) == [
        ("courier_records", "c1", 2), ("courier_records", "c2", 2),
        ("delivery_records", "d1", 2), ("delivery_records", "d2", 2)]


def test_broken_value_rules(spark, tables):
    got = {(r.rule, r.row_key): r.value for r in check_jobs.run_check_values(spark, tables).collect()}
    assert got.pop(("product_id_length", "o1")) == LONG_ID
    assert D(got.pop(("rank_bonus_percent", "2"))) == -1
    assert got == {("rank_min_payment_threshold", "2"): None}


def test_broken_references(spark, tables):
    assert rows(check_jobs.run_check_references(spark, tables)) == sorted(
        [("d2", at(11), "order", "o9"), ("d2", at(11), "courier", "cX")] * 2, key=str)


def test_converted_records(spark, tables):
    got = rows(check_jobs.run_conform_schema(spark, tables),
               "delivery_id", "order_ts", "rate", "sum", "tip_sum", "rejected")
    ordered = at(10, 23, 50)
    assert got == sorted([("d1", ordered, 5, D("10.13"), D("1.00"), False), ("d1", ordered, 5, D("10.13"), D("2.00"), False),
                          ("d2", at(10, 10), None, D("50.00"), None, False), ("d2", at(10, 10), None, D("50.00"), None, False),
                          ("d3", None, 4, D("10.00"), D("0.00"), True)], key=str)


def test_order_and_delivery_days(spark, tables):
    late = ("d2", at(11), date(2022, 3, 10), 3, date(2022, 3, 10), 3)
    assert rows(courier_jobs.run_role_playing_lookup(spark, tables)) == sorted([
        ("d1", at(12), date(2022, 3, 10), 3, date(2022, 3, 11), 3),
        ("d1", at(13), date(2022, 3, 10), 3, date(2022, 3, 11), 3),
        late, late, ("d3", at(13), None, None, date(2022, 3, 12), 3)], key=str)


def test_restaurant_of_each_order(spark, tables):
    got = settlement_jobs.run_dimension_lookup(spark, tables)
    assert rows(got, "_id", "update_ts", "restaurant_key", "found") == [
        ("o1", at(10), "r1", True), ("o1", at(11), "r1", True), ("o2", at(2, month=4), "r9", False)]
    assert {(r.found, r.restaurant_id is None) for r in got.collect()} == {(True, False), (False, True)}


def test_payment_lines_with_their_orders(spark, tables):
    assert rows(settlement_jobs.run_required_lookup(spark, tables)) == [
        (1, 1, "o1", "CLOSED", "r1"), (1, 2, "o1", "CLOSED", "r1"), (2, 1, "o2", "CLOSED", "r9"),
        (3, 1, "o2", "CLOSED", "r9")]
    assert rows(settlement_jobs.run_snowflake_join(spark, tables)) == [
        (1, 1, "o1", "New", date(2022, 3, 10), "CLOSED"), (1, 2, "o1", "New", date(2022, 3, 10), "CLOSED"),
        (2, 1, "o2", None, date(2022, 3, 31), "CLOSED"), (3, 1, "o2", None, date(2022, 3, 31), "CLOSED")]


def test_payment_lines_need_no_order(spark, tables):
    assert rows(settlement_jobs.run_json_unnest(spark, tables), "id", "line_no", "product_id", "quantity") == [
        (1, 1, "p", 2), (1, 2, "q", 1), (2, 1, "p", 3), (3, 1, "p", 3), (4, 1, "p", 1), (5, 1, "p", 1)]


def test_sales_of_late_orders(spark, tables):
    """Twice three items at 0.35; the order was first seen in April."""
    got = settlement_jobs.run_late_order_recovery(spark, tables, "2022-04-01 00:00:00")
    assert rows(got, "order_key", "recovered_lines", "recovered_total") == [("o2", 2, D("2.10"))]


def test_ledger_of_one_month(spark, tables):
    """Only d1 is complete: its courier is the latest one, its tip the first one."""
    (row,) = courier_jobs.run_courier_ledger_month(spark, tables, "2022-03-31").collect()
    assert (row.courier_key, row.courier_name, row.orders_count, row.orders_total_sum, row.courier_tips_sum) == (
        "c2", " \"B\"", 1, D("10.13"), D("1.00"))
    assert courier_jobs.run_courier_ledger_month(spark, tables, "2022-04-01").count() == 0
