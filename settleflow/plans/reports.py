"""Reports that explain the marts: what was known when, and who gets what.

* ``ledger_history``: every monthly courier ledger as it stood on each run date.
* ``settlement_adjustments``: how closed days of the restaurant settlement changed afterwards.
* ``order_settlement_breakdown``: the shares of restaurant, courier and company in each order.
* ``menu_price_history``: the validity periods of every menu entry.
* ``loyalty_account_state``: balance, rank and bonuses of each loyalty account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settleflow.functions.money import dec, round_half_up, text_to_money, to_money
from settleflow.functions.payloads import BONUS_TRANSACTION, PAYMENT_ARRAY_TYPE, payload, payment_lines
from settleflow.functions.tiers import payout_rules
from settleflow.functions.times import OPEN_END, ntz
from settleflow.operators.joins import left_join_spread_nulls
from settleflow.operators.versions import latest_by, latest_versions
from settleflow.plans import deliveries as dl
from settleflow.plans import orders as od
from settleflow.plans.staging import split_ranks
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources

SHARE = "decimal(18,4)"


# ----------------------------------------------------------------- ledger history


def delivery_periods(records: DataFrame) -> DataFrame:
    """What was known of each delivery, and when: one row per delivery and day that fetched it.

    The earliest record gives the fields, the latest one known on the day the
    courier. A row holds from ``known_from`` until before ``known_to`` (NULL:
    until now).
    """
    days = records.groupBy("delivery_id", F.to_date("fetched_at").alias("known_from")).agg(
        F.min(F.struct("fetched_at", *dl.FIRST_FIELDS)).alias("_first"),
        F.max(F.struct("fetched_at", "courier_id")).alias("_last"))
    w = Window.partitionBy("delivery_id").orderBy("known_from")
    rows = days.select("delivery_id", "known_from", F.lead("known_from").over(w).alias("known_to"),
                       F.first("_first").over(w).alias("_first"), F.col("_last")["courier_id"].alias("courier_key"))
    return rows.select("delivery_id", "known_from", "known_to", "courier_key", *dl.typed_fields(F.col("_first")))


def ledger_history(periods: DataFrame, names: DataFrame, rules: str = "as_written") -> DataFrame:
    """The ledger of every month on each day that fetched one of its deliveries.

    ``periods`` are classified delivery periods. Each adds its delivery to the
    sums of its courier's month when it starts and takes it away when it ends,
    so running totals over the days give every day's ledger without going
    through the month's deliveries again.
    """
    r = payout_rules(rules)
    month = ["year", "month"]
    p = periods.where(F.col("order_ts").isNotNull()).withColumns(
        {"year": F.year("order_ts"), "month": F.month("order_ts")})
    refreshes = p.select(F.col("known_from").alias("run_date"), *month).distinct()

    amounts = {"orders_count": F.lit(1), "rated": F.col("rate").isNotNull().cast("int"), "rate_sum": F.col("rate"),
               "priced": F.col("sum").isNotNull().cast("int"), "total": F.col("sum"),
               "tipped": F.col("tip_sum").isNotNull().cast("int"), "tips": F.col("tip_sum")}
    amounts |= {f"_{r.name}_{i}": r.delivery_payout(tier, F.col("sum")) for i, tier in enumerate(r.tiers)}
    changes = F.array(F.struct(F.col("known_from").alias("run_date"), F.lit(1).alias("sign")),
                      F.struct(F.col("known_to").alias("run_date"), F.lit(-1).alias("sign")))
    sums = (p.where(F.col("reason").isNull())
            .select("courier_key", *month, F.explode(changes).alias("_c"), *[v.alias(k) for k, v in amounts.items()])
            .where(F.col("_c.run_date").isNotNull())
            .groupBy("courier_key", *month, F.col("_c.run_date").alias("run_date"))
            .agg(*[F.sum(F.when(F.col("_c.sign") > 0, F.col(k)).otherwise(-F.col(k))).alias(k) for k in amounts]))

    # A row for every refresh since the courier's first delivery of the month.
    since = sums.groupBy("courier_key", *month).agg(F.min("run_date").alias("_since"))
    grid = since.join(refreshes, month).where(F.col("run_date") >= F.col("_since")).drop("_since")
    w = Window.partitionBy("courier_key", *month).orderBy("run_date")
    state = (grid.join(sums, ["courier_key", *month, "run_date"], "left")
             .select("courier_key", *month, "run_date", *[F.sum(k).over(w).alias(k) for k in amounts])
             .where(F.col("orders_count") > 0)
             .withColumns({"total": F.when(F.col("priced") > 0, F.col("total")),
                           "tips": F.when(F.col("tipped") > 0, F.col("tips"))}))
    return dl.ledger_rows(dl.pick_payouts(state, [r]), names, r, "run_date")


def run_ledger_history(spark: SparkSession, tables_dir: str, rules: str = "as_written",
                       store: TableStore | None = None) -> DataFrame:
    """Every monthly courier ledger as each run date knew it, so a payout can be traced.

    Adds the run dates that the stored history lacks. ``ledger_deliveries`` holds
    the deliveries behind the rows with their periods, quarantined ones with the reason.
    """
    store = store or TableStore.for_run(spark, "ledger_history")
    src = Sources(spark, tables_dir)
    couriers = src("courier_records", "_id", "name", "fetched_at")
    periods = store.write("ledger_deliveries", dl.classify_deliveries(
        delivery_periods(src("delivery_records")), src("order_docs", "_id"), couriers))
    rows = ledger_history(periods, dl.courier_names(couriers), rules)
    stored = store.read("ledger_history")
    if stored is not None:
        rows = rows.join(stored.select("run_date").distinct(), "run_date", "left_anti")
    store.append("ledger_history", rows)
    return store.read("ledger_history")


# ----------------------------------------------------------------- settlement


def settlement_adjustments(order_docs: DataFrame, outbox: DataFrame) -> DataFrame:
    """Restaurant days whose reward changed after the midnight that ended them.

    One pass over the versions of an order gives its status now and at close;
    its payment lines are then summed once for both times.
    """
    v = order_docs.select("_id", "update_ts", F.col("restaurant")["id"].alias("restaurant_key"),
                          F.to_date("date").alias("day"), F.col("final_status").alias("status"))
    newest_first = Window.partitionBy("_id").orderBy(F.desc("update_ts"), F.xxhash64(*v.columns).desc())
    v = v.select("*", F.row_number().over(newest_first).alias("_n"),
                 F.date_add(F.first("day").over(newest_first), 1).cast("timestamp_ntz").alias("close_ts"))
    orders = v.groupBy(F.col("_id").alias("order_key")).agg(
        F.min_by(F.struct("restaurant_key", "day", "close_ts", "status"), "_n").alias("_now"),
        F.min(F.when(F.col("update_ts") < F.col("close_ts"), F.struct("_n", "status"))).alias("_then"))
    orders = orders.select("order_key", "_now.restaurant_key", F.col("_now.day").alias("settlement_date"),
                           "_now.close_ts", _is_closed("_now").alias("closed_now"), _is_closed("_then").alias("closed_then"))

    quantity = F.col("quantity").cast("decimal(10,0)")
    reward = (F.coalesce(quantity * F.col("price"), dec("0")) * dec("0.75")
              - F.coalesce(F.col("bonus_payment"), dec("0")))
    lines = payment_lines(outbox, "event_ts").select("order_key", "event_ts", reward.alias("reward"))
    per_order = (lines.join(orders.where("closed_now or closed_then"), "order_key")
                 .groupBy("order_key", "restaurant_key", "settlement_date")
                 .agg(F.sum(F.when(F.col("closed_now"), F.col("reward")).otherwise(dec("0"))).alias("now"),
                      F.sum(F.when(F.col("closed_then") & (F.col("event_ts") < F.col("close_ts")), F.col("reward"))
                            .otherwise(dec("0"))).alias("at_close")))
    days = (per_order.groupBy("restaurant_key", "settlement_date")
            .agg(round_half_up(F.sum("at_close")).alias("reward_at_close"), round_half_up(F.sum("now")).alias("reward_now"),
                 F.count_if(F.col("now") != F.col("at_close")).alias("orders_changed")))
    return days.where(F.col("orders_changed") > 0).select(
        "restaurant_key", "settlement_date", "reward_at_close", "reward_now",
        (F.col("reward_now") - F.col("reward_at_close")).cast("decimal(14,2)").alias("adjustment"), "orders_changed")


def _is_closed(version: str) -> Column:
    return F.coalesce(F.col(version)["status"] == "CLOSED", F.lit(False))


def run_settlement_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant days whose settlement changed after the day closed."""
    src = Sources(spark, tables_dir)
    return settlement_adjustments(src("order_docs", "_id", "date", "final_status", "restaurant", "update_ts"),
                                  src("loyalty_outbox", "id", "event_ts", "event_type", "event_value"))


def order_courier_pay(fact: DataFrame, rules: str) -> DataFrame:
    """Courier pay and tips per order, every delivery paid at its courier's tier of the month."""
    r = payout_rules(rules)
    month = ["courier_key", "year", "month"]
    d = fact.select("order_key", "courier_key", F.year("order_ts").alias("year"), F.month("order_ts").alias("month"),
                    "rate", "sum", "tip_sum")
    ratings = d.groupBy(*month).agg(F.count("rate").alias("rated"), F.coalesce(F.sum("rate"), F.lit(0)).alias("rate_sum"))
    pay = r.by_tier([r.delivery_payout(tier, F.col("sum")) for tier in r.tiers], F.col("rate_sum"), F.col("rated"))
    return (d.drop("rate").join(ratings, month).groupBy("order_key")
            .agg(F.sum(pay).alias("courier_pay"), F.sum("tip_sum").alias("tips")))


def order_settlement_breakdown(orders: DataFrame, lines: DataFrame, fact: DataFrame,
                               rules: str = "as_written") -> DataFrame:
    """Per order: what the restaurant, the courier and the company get of it."""
    paid = od.order_payment_totals(lines, orders, rules).select("order_key", "total", "bonus_paid")
    o = (orders.select("order_key", "order_status", "restaurant_key", F.to_date("order_ts").alias("order_day"))
         .join(paid, "order_key", "left").join(order_courier_pay(fact, rules), "order_key", "left"))
    counted = F.col("order_status") == "CLOSED"
    o = o.select("order_key", "order_status", "restaurant_key", "order_day",
                 *[F.coalesce(F.when(counted, F.col(c)), dec("0")).cast(SHARE).alias(name)
                   for c, name in (("total", "sales_total"), ("bonus_paid", "bonus_paid"))],
                 *[F.coalesce(F.col(c), dec("0")).cast(SHARE).alias(c) for c in ("courier_pay", "tips")])
    sales, bonus, tips = F.col("sales_total"), F.col("bonus_paid"), F.col("tips")
    o = o.withColumns({"restaurant_reward": (sales * dec("0.75") - bonus).cast(SHARE),
                       "courier_reward": (F.col("courier_pay") + tips * dec("0.95")).cast(SHARE)})
    company = sales - bonus + tips - F.col("restaurant_reward") - F.col("courier_reward")
    return o.select("order_key", "order_status", "restaurant_key", "order_day", "sales_total", "bonus_paid",
                    "restaurant_reward", "courier_pay", "tips", "courier_reward",
                    company.cast(SHARE).alias("company_share"))


def run_order_settlement_breakdown(spark: SparkSession, tables_dir: str, rules: str = "as_written",
                                   store: TableStore | None = None) -> DataFrame:
    """What restaurant, courier and company get of every order."""
    store = store or TableStore.for_run(spark, "order_settlement_breakdown")
    src = Sources(spark, tables_dir)
    orders = store.write("order_state", od.order_state(src("order_docs")))
    fact, _ = dl.delivery_fact(src("delivery_records"), orders.select(F.col("order_key").alias("_id")),
                               src("courier_records", "_id"))
    lines = payment_lines(src("loyalty_outbox", "id", "event_type", "event_value"))
    return order_settlement_breakdown(orders, lines, store.write("fct_deliveries", fact), rules)


# ----------------------------------------------------------------- menus and accounts


def menu_price_history(restaurant_docs: DataFrame) -> DataFrame:
    """One row per menu entry and unbroken run of restaurant versions that hold it."""
    docs = latest_by(restaurant_docs.select("_id", "update_ts", "menu"), ["_id", "update_ts"], [])
    versions = Window.partitionBy("_id").orderBy("update_ts")
    items = F.transform(F.filter("menu", lambda i: i.isNotNull()), lambda i: F.struct(
        i["_id"].alias("product_id"), i["name"].alias("product_name"), to_money(i["price"]).alias("product_price"),
        i["category"].alias("category")))
    entries = docs.select(F.col("_id").alias("restaurant_key"), "update_ts",
                          F.row_number().over(versions).alias("_n"), F.lead("update_ts").over(versions).alias("_next"),
                          F.array_distinct(items).alias("_items")).select(
        "restaurant_key", "update_ts", "_n", "_next", F.inline("_items"))
    entry = ["restaurant_key", "product_id", "product_name", "product_price", "category"]
    # Version number less position among the versions that hold the entry: constant within an unbroken run.
    held = F.row_number().over(Window.partitionBy(*entry).orderBy("_n"))
    return (entries.withColumn("_run", F.col("_n") - held).groupBy(*entry, "_run")
            .agg(F.min("update_ts").alias("active_from"), F.max_by("_next", "_n").alias("_end"))
            .select(*entry, "active_from", F.coalesce("_end", ntz(OPEN_END)).alias("active_to")))


def run_menu_price_history(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validity periods of every menu entry, to compare an order with the price then in force."""
    store = store or TableStore.for_run(spark, "menu_price_history")
    return store.write("menu_price_history", menu_price_history(Sources(spark, tables_dir)("restaurant_docs")))


ACCOUNT_PAYLOAD = ("struct<user_id string, balance string, rank_id string, product_payments "
                   + PAYMENT_ARRAY_TYPE + ">")


def account_events(outbox: DataFrame) -> DataFrame:
    """Per account: latest balance and rank, number of payments, bonuses paid and granted."""
    valid = payload("event_value").isNotNull()
    e = outbox.select("id", "event_ts", "event_type",
                      F.when(valid, F.from_json("event_value", ACCOUNT_PAYLOAD)).alias("_j"))
    is_payment = F.col("event_type") == BONUS_TRANSACTION

    def bonus(field: str) -> Column:
        amount = F.aggregate("_j.product_payments", F.lit(0).cast("decimal(38,2)"), lambda total, p: (
            total + F.coalesce(text_to_money(p[field]), dec("0"))).cast("decimal(38,2)"))
        return F.when(is_payment, amount)

    def latest(event_type: str, value: Column) -> Column:
        return F.max(F.when(F.col("event_type") == event_type, F.struct("event_ts", "id", value.alias("value"))))["value"]
    rows = e.select("id", "event_ts", "event_type", F.col("_j.user_id").try_cast("bigint").alias("account_id"),
                    text_to_money("_j.balance").alias("balance"), F.col("_j.rank_id").try_cast("bigint").alias("rank_id"),
                    bonus("bonus_payment").alias("paid"), bonus("bonus_grant").alias("granted"))
    return rows.groupBy("account_id").agg(
        latest("user_balance", F.col("balance")).alias("balance"), latest("user_rank", F.col("rank_id")).alias("rank_id"),
        F.count_if(is_payment).alias("payments"), F.sum("paid").alias("bonus_paid"), F.sum("granted").alias("bonus_granted"))


def loyalty_account_state(accounts: DataFrame, ranks: DataFrame, outbox: DataFrame, user_docs: DataFrame) -> DataFrame:
    """One row per loyalty account, with or without events."""
    names = latest_versions(user_docs.select("_id", "name", "update_ts")).select(
        F.col("_id").alias("customer_key"), F.col("name").alias("customer_name"))
    a = accounts.select(F.col("id").alias("account_id"), F.col("order_user_id").alias("customer_key"))
    a = left_join_spread_nulls(a, names, "customer_key", ["account_id"])
    a = a.join(account_events(outbox), "account_id", "left")
    known_ranks = split_ranks(ranks)[0].select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"),
                                               "bonus_percent")
    return a.join(known_ranks, "rank_id", "left").select(
        "account_id", "customer_key", "customer_name", "balance", "rank_id", "rank_name", "bonus_percent",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        *[F.coalesce(c, dec("0")).cast("decimal(14,2)").alias(c) for c in ("bonus_paid", "bonus_granted")])


def run_loyalty_account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner, balance, rank and bonuses of each loyalty account."""
    src = Sources(spark, tables_dir)
    return loyalty_account_state(src("loyalty_users"), src("loyalty_ranks"), src("loyalty_outbox"),
                                 src("user_docs", "_id", "name", "update_ts"))
