"""Jobs that keep stored tables up to date: repeated, stopped and split runs give the same tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from settleflow.functions.keys import surrogate_key
from settleflow.functions.payloads import payment_lines
from settleflow.plans import courier_jobs, journal, load_reports
from settleflow.plans.customer_counts import customer_counts, daily_customers
from settleflow.plans.key_registry import register_keys, run_key_registry
from settleflow.plans.orders import order_state, restaurant_settlement
from settleflow.sources.keyed_tables import PART, merge_keyed, read_keyed
from settleflow.sources.store import TableStore
from settleflow.sources.tables import Sources
from tests.sql_compare import diff, duckdb_rows, spark_rows


def rows(df):
    return sorted(map(repr, df.collect()))


def parts_changed(spark, path, change):
    def files():
        names = spark.read.parquet(path).select(F.input_file_name().alias("file"))
        return {r.part: r.files for r in names.groupBy(F.element_at(F.split("file", "/"), -2).alias("part")).agg(
            F.sort_array(F.collect_set("file")).alias("files")).collect()}
    before = files()
    change()
    after = files()
    return {k for k in after if before.get(k) != after[k]}


def test_a_merge_of_one_key_rewrites_one_partition(spark, store):
    path = store.path("keyed")
    merge_keyed(path, spark.range(500).selectExpr("id", "'old' as v"), ["id"], parts=16)
    one = spark.createDataFrame([(7, "new")], "id long, v string")
    assert len(parts_changed(spark, path, lambda: merge_keyed(path, one, ["id"], parts=16))) == 1
    merge_keyed(path, one.limit(0), ["id"], parts=16)
    merge_keyed(path, spark.createDataFrame([(900, "new")], one.schema), ["id"], parts=16)
    found = {r.id: r.v for r in read_keyed(spark, path).drop(PART).collect()}
    assert found == {i: "new" if i in (7, 900) else "old" for i in [*range(500), 900]}


def test_journal_posted_in_steps_equals_one_posting_and_the_settlement(spark, odd_dir):
    src = Sources(spark, odd_dir)
    docs, outbox = src("order_docs"), src("loyalty_outbox")
    once, steps = TableStore.for_run(spark, "once"), TableStore.for_run(spark, "steps")
    journal.post_settlement(once, docs, outbox)
    for until in (datetime(2022, 3, 1), datetime(2022, 3, 1), datetime(2022, 5, 20, 13), None, None):
        journal.post_settlement(steps, docs, outbox, until)
    entries = [spark.read.parquet(s.path(journal.JOURNAL)).drop("run") for s in (once, steps)]
    assert rows(entries[0]) == rows(entries[1])
    totals = [s.read(journal.TOTALS).drop("counted_until") for s in (once, steps)]
    assert rows(totals[0]) == rows(totals[1])
    mart = restaurant_settlement(payment_lines(outbox), order_state(docs), src("restaurant_docs"), "corrected")
    mart = {(r.restaurant_key, r.settlement_date): (r.orders_count, r.orders_total_sum, r.orders_bonus_payment_sum)
            for r in mart.collect()}
    found = {(r.restaurant_key, r.settlement_date): (r.orders_change, r.sales_change, r.bonus_change)
             for r in totals[1].where("orders_change <> 0").collect()}
    assert {k: tuple(map(float, v)) for k, v in found.items()} == {
        k: tuple(float(x or 0) for x in v) for k, v in mart.items()}


def test_ids_stay_unique_and_stable_when_hashes_collide(spark, store):
    # Half as many keys as ids, so that most of them collide.
    keys = spark.range(600).selectExpr("if(id % 3 = 0, 'a', 'b') as entity", "cast(id as string) as natural_key")
    early = keys.where("natural_key < '3'")
    register_keys(store, early, date(2022, 1, 1), 800)
    before = set(map(tuple, store.read("key_registry").collect()))
    for _ in range(2):
        register_keys(store, keys, date(2022, 2, 1), 800)
    after = store.read("key_registry").collect()
    assert before <= set(map(tuple, after)) and len(after) == 600
    assert len({(r.entity, r.id) for r in after}) == 600 and all(0 <= r.id < 800 for r in after)


def test_registry_holds_every_key_with_its_first_month(spark, tiny_dir):
    found = run_key_registry(spark, tiny_dir)
    expected = duckdb_rows(tiny_dir, " UNION ALL ".join(
        f"SELECT '{entity}' AS entity, _id AS natural_key, CAST(date_trunc('month', min({ts})) AS DATE) AS registered_month "
        f"FROM {table} GROUP BY _id" for entity, table, ts in (
            ("order", "order_docs", "update_ts"), ("restaurant", "restaurant_docs", "update_ts"),
            ("customer", "user_docs", "update_ts"), ("courier", "courier_records", "fetched_at"))))
    assert diff(spark_rows(found.drop("id")), expected) is None


@pytest.mark.parametrize("ranges", [1, 7, 16])
def test_backfill_ranges_are_even_despite_gaps(spark, store, ranges):
    # Made-up events: ids double in distance from time to time.
    events = spark.range(3000).selectExpr("id * id * (1 + id div 900) + id as id", "'x' as event_type").repartition(5)
    ends = load_reports.even_ranges(events, ranges)
    load_reports.load_ranges(store, events, ends)
    path = store.path(load_reports.EVENTS) + "/data"
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("range_no").count().collect()]
    assert len(sizes) == ranges and all(abs(n - 3000 / ranges) <= 600 / ranges + 1 for n in sizes)
    before = rows(spark.read.parquet(path))
    changed = parts_changed(spark, path, lambda: load_reports.load_ranges(store, events, ends, [ranges]))
    assert changed == {f"range_no={ranges}"} and rows(spark.read.parquet(path)) == before
    assert before == rows(events.join(spark.read.parquet(path).select("id", "range_no"), "id"))


def test_customer_sketches_stay_close_to_exact_counts(spark):
    # Made-up orders: many customers come on several days.
    orders = spark.range(60_000).selectExpr(
        "'CLOSED' as order_status", "concat('r', id % 3) as restaurant_key", "if(id % 50 = 0, null, cast(id * 7919 % 9001 as string)) as user_key",
        "timestamp_ntz'2022-03-01 12:00:00' + make_dt_interval(cast(id % 40 as int)) as order_ts")
    exact, close = ({(r.restaurant_key, r.span, r.span_start): (r.orders_count, r.customers_count) for r in customer_counts(
        daily_customers(orders, e), e).collect()} for e in (True, False))
    assert exact.keys() == close.keys()
    errors = [abs(close[k][1] / exact[k][1] - 1) for k in exact]
    assert all(close[k][0] == exact[k][0] for k in exact) and max(errors) < 0.1
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_a_resend_rewrites_only_its_order_month(spark, tiny_dir, store):
    src = Sources(spark, tiny_dir)
    records, orders, couriers = src("delivery_records"), src("order_docs", "_id"), src("courier_records", "_id")
    fact = courier_jobs.load_delivery_fact(store, records, orders, couriers).checkpoint()
    one = fact.where("order_month = 3").orderBy("delivery_key").first()
    other = couriers.where(F.col("_id") != one.courier_key).orderBy("_id").first()[0]
    resent = records.where(F.col("delivery_id") == one.delivery_key).withColumn("courier_id", F.lit(other)).withColumn(
        "tip_sum", F.lit(999.0))
    path = store.current_path("fct_deliveries")
    changed = parts_changed(spark, path, lambda: courier_jobs.load_delivery_fact(
        store, resent, orders, couriers))
    assert changed == {"order_month=3"}
    expected = fact.withColumns({c: F.when(F.col("delivery_key") == one.delivery_key, v).otherwise(F.col(c)) for c, v in (
        ("courier_key", F.lit(other)), ("courier_id", surrogate_key(F.lit(other))))})
    now = store.read("fct_deliveries").select(*courier_jobs.FACT_COLUMNS)
    assert rows(now) == rows(expected.select(*courier_jobs.FACT_COLUMNS))
