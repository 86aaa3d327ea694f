"""Surrogate keys and physical plans."""

from pyspark.sql import functions as F

from settleflow.functions.keys import encode_key, find_key_collisions, surrogate_key


def test_surrogate_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    a = {r.k: r.id for r in df.repartition(7).select("k", surrogate_key("k").alias("id")).collect()}
    b = {r.k: r.id for r in df.coalesce(1).select("k", surrogate_key("k").alias("id")).collect()}
    assert a == b and len(set(a.values())) == 2000


def test_composite_keys_are_unambiguous(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("x", None)], "p string, q string")
    ids = [r.id for r in df.select(surrogate_key("p", "q").alias("id")).collect()]
    assert len(set(ids)) == 4 and None not in ids
    texts = [r.t for r in df.select(encode_key("p", "q").alias("t")).collect()]
    assert texts[2] == "~|1:x"


def test_collision_finder_reports_shared_ids(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "k string, id bigint")
    rows = find_key_collisions(df, "k").collect()
    assert len(rows) == 1 and rows[0].keys == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_plan_has_no_python(spark, tiny_dir):
    from settleflow.plans.settlement_jobs import order_flow_inputs
    from settleflow.plans import orders as od
    src, orders, lines = order_flow_inputs(spark, tiny_dir)
    plan = _plan(od.restaurant_settlement(lines, orders, src("restaurant_docs", "_id", "name", "update_ts")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_cursor_filter_reaches_the_scan(spark, tiny_dir):
    from settleflow.operators.scans import scan_after_id
    from settleflow.sources.tables import Sources
    df = scan_after_id(Sources(spark, tiny_dir)("loyalty_outbox"), 100, 10)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,100)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_null_keys_are_kept_unmatched_and_spread(spark):
    from settleflow.operators.joins import left_join_spread_nulls
    left = spark.range(400).select(F.col("id").alias("row"),
                                   F.when(F.col("id") % 4 == 0, F.lit("k")).alias("key"))
    right = spark.createDataFrame([("k", "hit")], "key string, v string")
    out = left_join_spread_nulls(left, right, "key", ["row"])
    rows = out.collect()
    assert len(rows) == 400
    assert sum(1 for r in rows if r.v == "hit") == 100
    assert all(r.v is None for r in rows if r.key is None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = (left_join_spread_nulls(left, right, "key", ["row"]).where("key is null")
                 .groupBy(F.spark_partition_id().alias("p")).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 1


def test_rows_of_a_frequent_key_are_spread_evenly(spark):
    from settleflow.operators.joins import frequent_keys, left_join_split_keys
    # Nine of ten rows share one key; some keys are unknown to the lookup table, some are NULL, and one is in it twice.
    key = F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") % 100 > 0, F.concat(F.lit("k"), F.col("id") % 997))
    left = spark.range(40000).select(F.col("id").alias("row"), key.alias("key"))
    right = spark.range(900).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").alias("v")).union(
        spark.createDataFrame([("hot", -1), ("k10", -2), (None, -3)], "key string, v long"))
    assert [r.key for r in frequent_keys(left, "key").collect()] == ["hot"]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = left_join_split_keys(left, right, "key", ["row"])
        sizes = sorted(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect())
        plain = left.join(right, "key", "left")
        assert found.count() == plain.count() and found.exceptAll(plain).isEmpty()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(sizes) == 8 and sizes[-1] <= 2 * sizes[4]
    assert left_join_split_keys(left.limit(0), right, "key", ["row"]).count() == 0
