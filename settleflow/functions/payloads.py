"""Loyalty event payloads.

An outbox row carries its payload as JSON text. ``try_parse_json`` decides
whether it is valid JSON at all, and one ``from_json`` reads the fields of a
valid payload. Leaves are read as text first and cast afterwards, so a quoted number such as ``"3"`` reads as 3 and a price is
rounded half-up from its decimal text rather than from a binary double.
Escaped (``\\u0411``) and raw Cyrillic decode alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.functions.money import text_to_money

BONUS_TRANSACTION = "bonus_transaction"

# Fields of one product payment, all read as text and cast afterwards.
PAYMENT_FIELDS = ("product_id", "product_name", "price", "quantity", "product_cost",
                  "bonus_payment", "bonus_grant")
PAYMENT_ARRAY_TYPE = "array<struct<" + ", ".join(f"{f} string" for f in PAYMENT_FIELDS) + ">>"


def payload(col: Column | str = "event_value") -> Column:
    """The payload as a variant; NULL when it is not valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def int_text(col: Column) -> Column:
    """Integer from JSON text (``3`` or ``"3"``)."""
    return col.try_cast("int")


# Header and payment fields of a bonus_transaction payload, leaves as text.
BONUS_PAYLOAD_TYPE = ("struct<user_id string, order_id string, order_date string, product_payments "
                      + PAYMENT_ARRAY_TYPE + ">")


def parse_bonus_events(events: DataFrame, *keep: str) -> DataFrame:
    """Typed header of every ``bonus_transaction`` event.

    Validity is decided by ``try_parse_json`` (a truncated payload is never
    half-read); fields come from one ``from_json`` with text leaves. Output: id,
    user_id, order_id, order_date, payments (array of text structs, NULL when
    absent or not an array of objects), malformed (payload is not valid JSON),
    missing_field (valid JSON without an order_id or a product_payments array),
    and the event columns named in ``keep``.
    """
    valid = payload("event_value").isNotNull()
    j = F.when(valid, F.from_json("event_value", BONUS_PAYLOAD_TYPE))
    parsed = (events.where(F.col("event_type") == BONUS_TRANSACTION)
              .select("id", *keep, (~valid).alias("malformed"), j.alias("_j")))
    out = parsed.select(
        "id", *keep,
        F.col("_j.user_id").try_cast("bigint").alias("user_id"),
        F.col("_j.order_id").alias("order_id"),
        F.col("_j.order_date").try_cast("timestamp_ntz").alias("order_date"),
        F.col("_j.product_payments").alias("payments"),
        "malformed",
    )
    return out.withColumn(
        "missing_field",
        ~F.col("malformed") & (F.col("order_id").isNull() | F.col("payments").isNull()))


def payment_lines(events: DataFrame, *keep: str) -> DataFrame:
    """One typed row per product payment of every valid ``bonus_transaction`` event.

    A payment without an order id keeps a NULL order_key. A single ``posexplode`` keeps the fields of one element together; empty or
    missing arrays give no rows. Output: event_id, line_no (1-based), order_key,
    product_key, product_name, quantity, price, product_cost, bonus_payment,
    bonus_grant (money rounded half-up to cents), and the event columns named in ``keep``.
    """
    headers = parse_bonus_events(events, *keep)
    # The validity conditions sit inside the exploded expression and the only
    # filter is on the generated position, so no predicate over the parsed
    # payload is pushed below the parse (which would parse every payload again).
    usable = ~F.col("malformed")
    lines = (headers.select(F.col("id").alias("event_id"), F.col("order_id").alias("order_key"), *keep,
                            F.posexplode_outer(F.when(usable, F.col("payments"))).alias("_pos", "_p"))
             .where(F.col("_pos").isNotNull()))
    p = F.col("_p")
    return lines.select(
        "event_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "order_key",
        p["product_id"].alias("product_key"),
        p["product_name"].alias("product_name"),
        int_text(p["quantity"]).alias("quantity"),
        text_to_money(p["price"]).alias("price"),
        text_to_money(p["product_cost"]).alias("product_cost"),
        text_to_money(p["bonus_payment"]).alias("bonus_payment"),
        text_to_money(p["bonus_grant"]).alias("bonus_grant"),
        *keep,
    )
