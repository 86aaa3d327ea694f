"""Order flow: dimensions, the product sales fact and the restaurant settlement.

Everything starts from the current state of each order document (its version
with the greatest ``update_ts``) and from the payment lines of the loyalty
system's ``bonus_transaction`` events. All money comes from the payment lines:
a closed order without a payment event is neither counted nor paid.

Two rule sets exist for matching payment lines to product rows. ``as_written``
joins on the product id alone, as the source system does, so a product id that
appears under several (restaurant, name, price) rows multiplies its sales.
``corrected`` matches each line to exactly one product row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.functions.keys import surrogate_key
from settleflow.functions.money import dec, round_half_up, to_money
from settleflow.functions.times import OPEN_END, PRODUCTS_ACTIVE_FROM, calendar_columns, ntz
from settleflow.operators.joins import left_join_spread_nulls
from settleflow.operators.versions import latest_versions

SETTLEMENT_COLUMNS = ("restaurant_id", "restaurant_key", "restaurant_name", "settlement_date",
                      "orders_count", "orders_total_sum", "orders_bonus_payment_sum",
                      "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum")

RULE_SETS = ("as_written", "corrected")


def _check_rules(rules: str) -> str:
    if rules not in RULE_SETS:
        raise ValueError(f"unknown rules {rules!r}; use one of {RULE_SETS}")
    return rules


def order_state(order_docs: DataFrame) -> DataFrame:
    """Current state of every order: order_key, order_ts, status, restaurant, user and items."""
    latest = latest_versions(order_docs.select(
        "_id", "date", "final_status", "restaurant", "user", "order_items", "update_ts"))
    return latest.select(
        F.col("_id").alias("order_key"), F.col("date").alias("order_ts"),
        F.col("final_status").alias("order_status"),
        F.col("restaurant")["id"].alias("restaurant_key"),
        F.col("user")["id"].alias("user_key"),
        "order_items", "update_ts")


def latest_restaurants(restaurant_docs: DataFrame) -> DataFrame:
    """Current version of every restaurant document."""
    return latest_versions(restaurant_docs.select("_id", "name", "update_ts"))


# ----------------------------------------------------------------- dimensions


def dim_restaurants(restaurant_docs: DataFrame) -> DataFrame:
    r = latest_restaurants(restaurant_docs)
    return r.select(surrogate_key("_id").alias("id"), F.col("_id").alias("restaurant_id"),
                    F.col("name").alias("restaurant_name"),
                    F.col("update_ts").alias("active_from"), ntz(OPEN_END).alias("active_to"))


def time_rows(ts: DataFrame) -> DataFrame:
    """Time dimension rows for a one-column frame of instants ``ts``."""
    t = ts.where(F.col("ts").isNotNull()).distinct()
    return t.select(surrogate_key(F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("id"),
                    "ts", *calendar_columns(F.col("ts")))


def dim_order_timestamps(orders: DataFrame) -> DataFrame:
    """One row per distinct order instant of the current order states."""
    return time_rows(orders.select(F.col("order_ts").alias("ts")))


def product_rows(orders: DataFrame) -> DataFrame:
    """Distinct (restaurant, product id, name, price) over the items of the current orders."""
    items = orders.select("restaurant_key", F.explode("order_items").alias("_i"))
    return items.select(
        "restaurant_key",
        F.col("_i")["id"].alias("product_id"),
        F.col("_i")["name"].alias("product_name"),
        to_money(F.col("_i")["price"]).alias("product_price"),
    ).distinct()


def dim_products(orders: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """The product dimension; restaurant_id is NULL for a restaurant without a document."""
    p = product_rows(orders)
    known = restaurants_dim.select(F.col("restaurant_id").alias("restaurant_key"),
                                   F.col("id").alias("restaurant_id"))
    return left_join_spread_nulls(p, known, "restaurant_key", ["product_id", "product_name"]).select(
        surrogate_key("restaurant_key", "product_id", "product_name", "product_price").alias("id"),
        "restaurant_id", "restaurant_key", "product_id", "product_name", "product_price",
        ntz(PRODUCTS_ACTIVE_FROM).alias("active_from"), ntz(OPEN_END).alias("active_to"))


def dim_users(user_docs: DataFrame) -> DataFrame:
    u = user_docs.select(F.col("_id").alias("user_id")).distinct()
    return u.select(surrogate_key("user_id").alias("id"), "user_id")


def dim_orders(orders: DataFrame, restaurants_dim: DataFrame, users_dim: DataFrame) -> DataFrame:
    """The order dimension with restaurant, time and user surrogates (NULL on a miss)."""
    rest = restaurants_dim.select(F.col("restaurant_id").alias("restaurant_key"),
                                  F.col("id").alias("restaurant_id"))
    users = users_dim.select(F.col("user_id").alias("user_key"), F.col("id").alias("user_id"))
    o = orders.select("order_key", "order_status", "restaurant_key", "order_ts", "user_key")
    joined = left_join_spread_nulls(o, rest, "restaurant_key", ["order_key"])
    joined = left_join_spread_nulls(joined, users, "user_key", ["order_key"])
    return (joined
            .select(surrogate_key("order_key").alias("id"), "order_key", "order_status",
                    "restaurant_key", "order_ts", "user_key", "restaurant_id",
                    surrogate_key(F.date_format("order_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
                    .alias("timestamp_id"),
                    "user_id"))


# ----------------------------------------------------------------- sales fact


def known_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment lines whose order exists, with the order's state attached."""
    o = orders.select("order_key", "order_status", "restaurant_key", "order_ts")
    return lines.join(o, "order_key", "inner")


def product_sales(lines: DataFrame, orders: DataFrame, products: DataFrame,
                  rules: str = "as_written") -> DataFrame:
    """The product sales fact.

    ``as_written``: every product row with the line's product id yields a fact
    row (NULL product_id when none). ``corrected``: one row per line, matched
    to the product row of the order's restaurant, then of the same price, then
    the lowest surrogate.
    """
    _check_rules(rules)
    known = known_order_lines(lines, orders)
    prod = products.select(F.col("product_id").alias("product_key"), F.col("id").alias("product_id"),
                           F.col("restaurant_key").alias("_p_restaurant"),
                           F.col("product_price").alias("_p_price"))
    if rules == "as_written":
        matched = left_join_spread_nulls(known, prod, "product_key", ["event_id", "line_no"])
    else:
        cand = known.select("event_id", "line_no", "product_key", "restaurant_key", "price").join(
            prod, "product_key", "inner")
        pref = F.struct(
            (~F.coalesce(F.col("_p_restaurant") == F.col("restaurant_key"), F.lit(False))).alias("a"),
            (~F.coalesce(F.col("_p_price") == F.col("price"), F.lit(False))).alias("b"),
            F.col("product_id").alias("c"))
        best = (cand.groupBy("event_id", "line_no").agg(F.min(pref).alias("_best"))
                .select("event_id", "line_no", F.col("_best")["c"].alias("product_id")))
        matched = known.join(best, ["event_id", "line_no"], "left")
    count = F.col("quantity")
    return matched.select(
        "event_id", "line_no", "order_key", "product_key",
        surrogate_key("order_key").alias("order_id"), "product_id",
        count.alias("count"), "price",
        round_half_up(count.cast("decimal(10,0)") * F.col("price")).alias("total_sum"),
        "bonus_payment", "bonus_grant")


def product_key_conflicts(orders: DataFrame) -> DataFrame:
    """Product ids with more than one product row (they multiply sales when joined on id alone)."""
    p = product_rows(orders)
    return (p.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.countDistinct("restaurant_key").alias("restaurants"),
                 F.countDistinct("product_price").alias("prices"))
            .where(F.col("variants") > 1))


def line_multiplicity(orders: DataFrame) -> DataFrame:
    """product_key -> number of product rows sharing it (the as-written duplication factor)."""
    p = product_rows(orders)
    return p.groupBy(F.col("product_id").alias("product_key")).agg(F.count(F.lit(1)).alias("m"))


# ----------------------------------------------------------------- settlement


def order_payment_totals(lines: DataFrame, orders: DataFrame, rules: str) -> DataFrame:
    """Per order: line totals, bonus paid and granted (as-written lines weighted by duplication)."""
    _check_rules(rules)
    l = lines.select("order_key", "product_key", "quantity", "price", "bonus_payment", "bonus_grant")
    if rules == "as_written":
        l = left_join_spread_nulls(l, line_multiplicity(orders), "product_key", ["order_key", "price", "quantity"])
        m = F.coalesce(F.col("m"), F.lit(1)).cast("decimal(10,0)")
    else:
        m = dec("1")
    line_total = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    return l.groupBy("order_key").agg(
        F.sum(m * line_total).alias("total"),
        F.sum(m * F.col("bonus_payment")).alias("bonus_paid"),
        F.sum(m * F.col("bonus_grant")).alias("bonus_granted"),
    )


def restaurant_settlement(lines: DataFrame, orders: DataFrame, restaurant_docs: DataFrame,
                          rules: str = "as_written") -> DataFrame:
    """Daily restaurant settlement over closed orders.

    Lines are first summed per order (partial aggregation, no skew: an order
    has at most a few dozen lines), then joined 1:1 to the order state on the
    order key, and only then grouped per restaurant and day, where a hot
    restaurant is absorbed by map-side partial aggregation.
    """
    per_order = order_payment_totals(lines, orders, rules)
    names = latest_restaurants(restaurant_docs).select(
        F.col("_id").alias("restaurant_key"), F.col("name").alias("restaurant_name"))
    return _settlement_rows(per_order, orders, names)


def settlement_from_fact(fact: DataFrame, orders_dim: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    """The settlement mart from the stored sales fact and dimensions (the warehouse path)."""
    per_order = fact.groupBy("order_key").agg(
        F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("bonus_paid"),
        F.sum("bonus_grant").alias("bonus_granted"))
    names = restaurants_dim.select(F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")
    return _settlement_rows(per_order, orders_dim, names)


def _settlement_rows(per_order: DataFrame, orders: DataFrame, names: DataFrame) -> DataFrame:
    """Settlement rows per restaurant and day from the payment totals of each order."""
    closed = orders.where(F.col("order_status") == "CLOSED").select(
        "order_key", "restaurant_key", F.to_date("order_ts").alias("settlement_date"))
    g = (per_order.join(closed, "order_key", "inner")
         .groupBy("restaurant_key", "settlement_date")
         .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("total").alias("total"),
              F.sum("bonus_paid").alias("bonus_paid"), F.sum("bonus_granted").alias("bonus_granted")))
    total, fee = F.col("total"), F.col("total") * dec("0.25")
    return g.join(names, "restaurant_key", "left").select(
        surrogate_key("restaurant_key").alias("restaurant_id"), "restaurant_key", "restaurant_name",
        "settlement_date", F.col("orders_count").cast("bigint").alias("orders_count"),
        round_half_up(total).alias("orders_total_sum"),
        round_half_up(F.col("bonus_paid")).alias("orders_bonus_payment_sum"),
        round_half_up(F.col("bonus_granted")).alias("orders_bonus_granted_sum"),
        round_half_up(fee).alias("order_processing_fee"),
        round_half_up(total - fee - F.col("bonus_paid")).alias("restaurant_reward_sum"))


# ----------------------------------------------------------------- reconciliation

RECONCILIATION_REASONS = ("paid_not_closed", "missing_payment", "duplicate_events", "amount_mismatch",
                          "bonus_mismatch")


def order_payment_reconciliation(lines: DataFrame, order_docs: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose order-system amounts disagree with their loyalty payment lines.

    Per order (current state): the order document's cost and bonus paid,
    against the sum of ``quantity × price`` and of bonus payments over its
    payment lines, and the number of payment events (parsed ``events``; one may have no lines). One row per order with a
    finding, the first that applies: ``paid_not_closed`` (payment lines for an
    order that is not CLOSED), ``missing_payment`` (a closed order without a
    payment event), ``duplicate_events`` (more than one payment event),
    ``amount_mismatch``, ``bonus_mismatch``. Orders are joined 1:1 with
    per-order line totals, so the plan is two aggregations and one join.
    """
    state = latest_versions(order_docs.select("_id", "date", "final_status", "restaurant", "cost",
                                              "bonus_payment", "update_ts"))
    o = state.select(F.col("_id").alias("order_key"), F.col("restaurant")["id"].alias("restaurant_key"),
                     F.to_date("date").alias("order_day"), F.col("final_status").alias("order_status"),
                     to_money(F.col("cost")).alias("order_cost"),
                     to_money(F.col("bonus_payment")).alias("order_bonus_payment"))
    totals = lines.groupBy("order_key").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("total"),
        F.sum("bonus_payment").alias("bonus"))
    counted = events.where(~F.col("malformed") & F.col("order_id").isNotNull()).groupBy(
        F.col("order_id").alias("order_key")).agg(F.count("*").alias("events"))
    paid = counted.join(totals, "order_key", "left").select(
        "order_key", "events", F.coalesce("total", F.lit(0)).cast("decimal(14,2)").alias("loyalty_total"),
        F.coalesce("bonus", F.lit(0)).cast("decimal(14,2)").alias("loyalty_bonus_payment"))
    j = o.join(paid, "order_key", "left")
    closed = F.col("order_status") == "CLOSED"
    has_lines = F.col("events").isNotNull()
    reason = (F.when(has_lines & ~closed, F.lit("paid_not_closed"))
              .when(closed & ~has_lines, F.lit("missing_payment"))
              .when(has_lines & (F.col("events") > 1), F.lit("duplicate_events"))
              .when(has_lines & ~F.col("order_cost").eqNullSafe(F.col("loyalty_total")), F.lit("amount_mismatch"))
              .when(has_lines & ~F.col("order_bonus_payment").eqNullSafe(F.col("loyalty_bonus_payment")),
                    F.lit("bonus_mismatch")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_key", "restaurant_key", "order_day", "order_status", "order_cost", "loyalty_total",
                    "order_bonus_payment", "loyalty_bonus_payment",
                    F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"), "reason"))
