"""Worked cases of the two marts, under both rule sets.

All records here are made up for the tests.
"""

from decimal import Decimal

import pytest
from settleflow.plans import orders as od

D = Decimal

FACT_SCHEMA = "courier_key string, order_ts timestamp_ntz, rate int, sum decimal(14,2), tip_sum decimal(14,2)"


# (ratings, amounts, tips, rate_avg, as written (order sum, reward), corrected (order sum, reward))
LEDGER_CASES = {
    "L1": ([3, 3], [1000, 3000], 10, "3.00", ("250.00", "259.50"), ("250.00", "259.50")),
    "L2": ([3], [2000], 0, "3.00", ("0.00", "0.00"), ("100.00", "100.00")),
    "L3": ([4, 4], [1000, 3000], 100, "4.00", ("0.00", "95.00"), ("360.00", "455.00")),
    "L4": ([4, 5], [1000, 3000], 0, "4.50", ("415.00", "415.00"), ("415.00", "415.00")),
    "L5": ([4, 5], ["2187.50", 1000], 0, "4.50", ("175.00", "175.00"), ("350.00", "350.00")),
    "L6": ([5] * 9 + [4], [1000] * 10, 0, "4.90", ("0.00", "0.00"), ("2000.00", "2000.00")),
    "L7": ([5, 5, 5], [1000, 2000, 3000], 0, "5.00", ("500.00", "500.00"), ("700.00", "700.00")),
    "L8": ([5], ["2000.05"], "0.10", "5.00", ("200.01", "200.10"), ("200.01", "200.10")),
    "L9": ([5] * 26 + [4] * 3, [1000] * 29, 0, "4.90", ("5075.00", "5075.00"), ("5075.00", "5075.00")),
}


def settlement_inputs(spark, duplicate_product: bool):
    import datetime
    import json
    day = datetime.datetime(2022, 3, 10, 12, 0)
    item = "array<struct<id string, name string, price double, quantity int>>"
    schema = (f"_id string, date timestamp_ntz, final_status string, restaurant struct<id string>, "
              f"user struct<id string>, order_items {item}, update_ts timestamp_ntz")
    p2_price = 55.0 if duplicate_product else 50.1
    orders = spark.createDataFrame([
        ("o1", day, "CLOSED", ("r1",), ("u1",), [("p1", "Soup", 100.0, 2), ("p2", "Tea", 50.1, 1)], day),
        ("o2", day, "CLOSED", ("r1",), ("u1",), [("p1", "Soup", 100.0, 1)], day),
        ("o3", day, "CANCELLED", ("r1",), ("u1",), [("p1", "Soup", 100.0, 1)], day),
        ("o4", day, "CLOSED", ("r1",), ("u1",), [("p2", "Tea", p2_price, 1)], day),
    ], schema)

    def event(i, order, lines):
        pays = [{"product_id": p, "product_name": p, "price": pr, "quantity": q, "product_cost": pr * q,
                 "bonus_payment": bp, "bonus_grant": bg} for p, q, pr, bp, bg in lines]
        return (i, day, "bonus_transaction", json.dumps({"user_id": 1, "order_id": order, "order_date":
                                                         "2022-03-10 12:00:00", "product_payments": pays}))
    outbox = spark.createDataFrame([
        event(1, "o1", [("p1", 2, 100.0, 20.0, 9.0), ("p2", 1, 50.1, 0.0, 2.5)]),
        event(2, "o2", [("p1", 1, 100.0, 100.0, 0.0)]),
        event(3, "o3", [("p1", 1, 100.0, 0.0, 0.0)]),
        event(4, "o9", [("p1", 1, 100.0, 0.0, 0.0)]),
    ], "id bigint, event_ts timestamp_ntz, event_type string, event_value string")
    restaurants = spark.createDataFrame([("r1", "Canteen", day)], "_id string, name string, update_ts timestamp_ntz")
    return orders, outbox, restaurants


@pytest.mark.parametrize("duplicate_product,rules,total", [
    (False, "as_written", "350.10"), (False, "corrected", "350.10"),
    (True, "as_written", "400.20"), (True, "corrected", "350.10"),
])
def test_settlement_worked_case(spark, duplicate_product, rules, total):
    from settleflow.functions.payloads import payment_lines
    orders, outbox, restaurants = settlement_inputs(spark, duplicate_product)
    state = od.order_state(orders)
    row = od.restaurant_settlement(payment_lines(outbox), state, restaurants, rules).collect()
    assert len(row) == 1
    r = row[0]
    assert r.orders_count == 2
    assert str(r.orders_total_sum) == total
    if total == "350.10":
        assert (str(r.orders_bonus_payment_sum), str(r.orders_bonus_granted_sum)) == ("120.00", "11.50")
        assert (str(r.order_processing_fee), str(r.restaurant_reward_sum)) == ("87.53", "142.58")


def test_sales_fact_duplicates_only_as_written(spark):
    from settleflow.functions.payloads import payment_lines
    orders, outbox, restaurants = settlement_inputs(spark, duplicate_product=True)
    state = od.order_state(orders)
    products = od.dim_products(state, od.dim_restaurants(restaurants))
    lines = payment_lines(outbox)
    as_written = od.product_sales(lines, state, products, "as_written").collect()
    corrected = od.product_sales(lines, state, products, "corrected").collect()
    # o1, o2, o3 are known (o9 is not); o1's p2 line matches two product rows as written.
    assert len(corrected) == 4
    assert len(as_written) == 5
    assert all(r.product_id is not None for r in corrected)
    by_line = {(r.event_id, r.line_no): r.product_id for r in corrected}
    p2_rows = products.where("product_id = 'p2'").collect()
    same_price = [p.id for p in p2_rows if str(p.product_price) == "50.10"]
    assert by_line[(1, 2)] == same_price[0]


def test_reconciliation_findings(spark):
    """Each made-up order exercises one finding of the reconciliation."""
    import datetime
    import json
    from settleflow.functions.payloads import parse_bonus_events, payment_lines
    day = datetime.datetime(2022, 3, 10, 12, 0)
    schema = ("_id string, date timestamp_ntz, final_status string, restaurant struct<id string>, "
              "cost double, bonus_payment double, update_ts timestamp_ntz")
    docs = spark.createDataFrame([
        ("ok", day, "CLOSED", ("r1",), 200.0, 10.0, day),
        ("nopay", day, "CLOSED", ("r1",), 50.0, 0.0, day),
        ("twice", day, "CLOSED", ("r1",), 100.0, 0.0, day),
        ("amount", day, "CLOSED", ("r1",), 999.0, 0.0, day),
        ("bonus", day, "CLOSED", ("r1",), 100.0, 5.0, day),
        ("cancel", day, "CANCELLED", ("r1",), 100.0, 0.0, day),
    ], schema)

    def event(i, order, price, qty, bonus):
        pays = [{"product_id": "p", "price": price, "quantity": qty, "bonus_payment": bonus, "bonus_grant": 0}]
        return (i, day, "bonus_transaction", json.dumps({"order_id": order, "product_payments": pays}))
    outbox = spark.createDataFrame([
        event(1, "ok", 100.0, 2, 10.0), event(2, "twice", 100.0, 1, 0.0), event(3, "twice", 100.0, 1, 0.0),
        event(4, "amount", 100.0, 1, 0.0), event(5, "bonus", 100.0, 1, 0.0), event(6, "cancel", 100.0, 1, 0.0),
    ], "id bigint, event_ts timestamp_ntz, event_type string, event_value string")
    got = {r.order_key: r.reason for r in od.order_payment_reconciliation(
        payment_lines(outbox), docs, parse_bonus_events(outbox)).collect()}
    assert got == {"nopay": "missing_payment", "twice": "duplicate_events", "amount": "amount_mismatch",
                   "bonus": "bonus_mismatch", "cancel": "paid_not_closed"}
