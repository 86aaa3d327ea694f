"""Reports checked on small made-up inputs with results worked out by hand."""

import json
from datetime import date, datetime
from decimal import Decimal as D

from settleflow.plans import courier_jobs as cj
from settleflow.plans import reports as rp

ORDERS = ("_id string, date timestamp_ntz, final_status string, restaurant struct<id string>, user struct<id string>, "
          "order_items array<struct<id string, name string, price double, quantity int>>, update_ts timestamp_ntz")
OUTBOX = "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
RECORDS = ("order_id string, order_ts string, delivery_id string, courier_id string, address string, "
           "delivery_ts string, rate bigint, sum double, tip_sum double, fetched_at timestamp_ntz")


def at(day, hour=12):
    return datetime(2022, 3, day, hour)


def order(key, day, status, updated, restaurant="r1"):
    return key, at(day), status, (restaurant,), ("u1",), [("p1", "Soup", 100.0, 1)], updated


def payment(number, when, order_key, price, bonus, user=1):
    line = {"product_id": "p1", "product_name": "Soup", "price": price, "quantity": 1, "product_cost": price,
            "bonus_payment": bonus, "bonus_grant": 1.5}
    return number, when, "bonus_transaction", json.dumps({"user_id": user, "order_id": order_key,
                                                          "product_payments": [line]})


def record(delivery, courier, fetched, order_key="o1", rate=5, amount=1000.0, tip=None):
    return (order_key, "2022-03-10 12:00:00", delivery, courier, "Main street", "2022-03-10 13:00:00", rate, amount, tip,
            fetched)


def test_adjustments_show_late_closings_cancellations_and_payments(spark):
    docs = spark.createDataFrame([
        order("late_close", 1, "OPEN", at(1, 13)), order("late_close", 1, "CLOSED", at(2)),
        order("cancelled", 2, "CLOSED", at(2, 13)), order("cancelled", 2, "CANCELLED", at(3)),
        order("late_payment", 3, "CLOSED", at(3, 13)),
        order("steady", 3, "CLOSED", at(3, 13)), order("steady", 3, "CLOSED", at(3, 13)),
        order("unchanged_day", 4, "CLOSED", at(4, 13)),
    ], ORDERS)
    outbox = spark.createDataFrame([
        payment(1, at(1), "late_close", 100.0, 5.0), payment(2, at(2), "cancelled", 200.0, 0.0),
        payment(3, at(4, 0), "late_payment", 40.0, 0.0), payment(4, at(3), "steady", 10.0, 0.0),
        payment(5, at(4), "unchanged_day", 10.0, 0.0)], OUTBOX)
    rows = {r.settlement_date.day: tuple(r)[2:] for r in rp.settlement_adjustments(docs, outbox).collect()}
    assert rows == {1: (D("0.00"), D("70.00"), D("70.00"), 1), 2: (D("150.00"), D("0.00"), D("-150.00"), 1),
                    3: (D("7.50"), D("37.50"), D("30.00"), 1)}


def test_menu_entries_that_return_start_a_new_period(spark):
    soup, tea = ("p1", "Soup", 10.0, "main"), ("p2", "Tea", 2.5, None)
    docs = spark.createDataFrame([
        ("r1", [soup, tea, tea], at(1)), ("r1", [soup, tea, tea], at(1)), ("r1", [soup], at(2)), ("r1", None, at(3)),
        ("r1", [soup], at(4))],
        "_id string, menu array<struct<_id string, name string, price double, category string>>, update_ts timestamp_ntz")
    rows = sorted((r.product_name, r.active_from, r.active_to) for r in rp.menu_price_history(docs).collect())
    assert rows == [("Soup", at(1), at(3)), ("Soup", at(4), datetime(2099, 12, 31)), ("Tea", at(1), at(2))]


def test_account_state_takes_the_latest_balance_and_skips_bad_payloads(spark):
    accounts = spark.createDataFrame([(1, "u1"), (2, None)], "id bigint, order_user_id string")
    ranks = spark.createDataFrame([(1, "Gold", D("0.05"), D(10)), (2, "Broken", D("-1"), D(10))],
                                  "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)")
    outbox = spark.createDataFrame([
        payment(1, at(1), "o1", 10.0, 2.5), payment(2, at(1), "o1", 10.0, 2.5),
        (3, at(2), "user_balance", '{"user_id": "1", "balance": "7.005"}'),
        (4, at(1), "user_balance", '{"user_id": 1, "balance": 99}'), (5, at(3), "user_balance", '{"user_id": 1, "bal'),
        (6, at(1), "user_rank", '{"user_id": 1, "rank_id": 1}'), (7, at(1), "user_rank", '{"user_id": 2, "rank_id": 2}'),
    ], OUTBOX)
    users = spark.createDataFrame([("u1", "Old", at(1)), ("u1", "New", at(2))],
                                  "_id string, name string, update_ts timestamp_ntz")
    rows = {r.account_id: tuple(r)[1:] for r in rp.loyalty_account_state(accounts, ranks, outbox, users).collect()}
    assert rows == {1: ("u1", "New", D("7.01"), 1, "Gold", D("0.05000"), 2, D("5.00"), D("3.00")),
                    2: (None, None, None, 2, None, None, 0, D("0.00"), D("0.00"))}


def test_a_second_load_keeps_the_deliveries_quarantined_before(spark, store):
    couriers = spark.createDataFrame([("c1", "Ann", at(10))], "_id string, name string, fetched_at timestamp_ntz")
    orders = spark.createDataFrame([("o1",)], "_id string")
    first = spark.createDataFrame([record("d1", "nobody", at(10)), record("d2", "nobody", at(10))], RECORDS)
    second = spark.createDataFrame([record("d2", "c1", at(11)), record("d3", "c1", at(11), "o9")], RECORDS)
    for load in (first, second):
        fact = cj.load_delivery_fact(store, load, orders, couriers)
    assert {tuple(r) for r in store.read("delivery_quarantine").collect()} == {("d1", "unknown_courier"),
                                                                               ("d3", "unknown_order")}
    assert [r.delivery_key for r in fact.collect()] == ["d2"]
