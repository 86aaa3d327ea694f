"""Payload parsing: quoted numbers, escapes, nulls and truncated JSON. The payloads are made up."""

from settleflow.functions.payloads import parse_bonus_events, payment_lines

SCHEMA = "id bigint, event_ts timestamp_ntz, event_type string, event_value string"


def outbox(spark, rows):
    import datetime
    ts = datetime.datetime(2022, 3, 1)
    return spark.createDataFrame([(i, ts, t, v) for i, t, v in rows], SCHEMA)


def test_escaped_and_raw_unicode_decode_alike(spark):
    raw = '{"order_id": "o1", "product_payments": [{"product_id": "p", "product_name": "Борщ", "price": 1, "quantity": 1}]}'
    esc = '{"order_id":"o1","product_payments":[{"product_id":"p","product_name":"\\u0411\\u043e\\u0440\\u0449","price":1,"quantity":1}]}'
    rows = payment_lines(outbox(spark, [(1, "bonus_transaction", raw), (2, "bonus_transaction", esc)])).collect()
    assert [r.product_name for r in rows] == ["Борщ", "Борщ"]


def test_quoted_numbers_and_half_up_prices(spark):
    v = '{"order_id": "o1", "product_payments": [{"product_id": "p", "price": 2.675, "quantity": "3", "bonus_payment": "1.005", "bonus_grant": null}]}'
    r = payment_lines(outbox(spark, [(1, "bonus_transaction", v)])).collect()[0]
    assert r.quantity == 3
    assert str(r.price) == "2.68"
    assert str(r.bonus_payment) == "1.01"
    assert r.bonus_grant is None


def test_truncated_payload_is_malformed_and_gives_no_lines(spark):
    v = '{"order_id": "o1", "product_payments": [{"product_id": "p", "price": 1'
    df = outbox(spark, [(1, "bonus_transaction", v)])
    h = parse_bonus_events(df).collect()[0]
    assert h.malformed and h.order_id is None
    assert payment_lines(df).count() == 0


def test_json_null_is_sql_null_and_other_types_ignored(spark):
    v1 = '{"user_id": null, "order_id": "o1", "product_payments": []}'
    v2 = '{"user_id": 1, "balance": 10}'
    df = outbox(spark, [(1, "bonus_transaction", v1), (2, "user_balance", v2)])
    h = parse_bonus_events(df).collect()
    assert len(h) == 1 and h[0].user_id is None and h[0].order_id == "o1"
    assert payment_lines(df).count() == 0


def test_quarantine_reasons(spark):
    from settleflow.plans.settlement_jobs import bonus_event_quarantine
    df = outbox(spark, [
        (1, "bonus_transaction", '{"order_id": null, "product_payments": []}'),
        (2, "bonus_transaction", '{"order_id": "o", "product_payments": 7}'),
        (3, "user_rank", '{"user_id": 1'),
        (4, "bonus_transaction", '{"order_id": "o", "product_payments": [{"quantity": "2"}]}'),
    ])
    got = {(r.id, r.reason) for r in bonus_event_quarantine(df).collect()}
    assert got == {(1, "missing_field"), (2, "missing_field"), (3, "malformed")}
