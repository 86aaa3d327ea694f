"""Delivery times of restaurants, and deliveries loaded from the API's stored answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settleflow.functions.money import text_to_money
from settleflow.functions.payloads import int_text, payload
from settleflow.functions.times import parse_api_time
from settleflow.operators.versions import latest_by, latest_versions
from settleflow.plans.deliveries import resolve_deliveries
from settleflow.sources.store import TableStore
from settleflow.sources.tables import DELIVERY_API_FIELDS, Sources

MONTH_OF_RESTAURANT = ["restaurant_key", "year", "month"]
PAGE_SIZE = 50


def exact_percentiles(rows: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """By group, the number of rows and the smallest ``value`` that each percentage of them doesn't exceed.

    Values are first counted by their whole part. That tells in which whole number a
    percentile lies, so only the values there are put in order, not a group's every row.
    """
    whole = F.floor(value).alias("_whole")
    counts = rows.groupBy(*group, whole).agg(F.count("*").alias("_n"))
    in_order = Window.partitionBy(*group).orderBy("_whole")
    counts = counts.select("*", (F.sum("_n").over(in_order) - F.col("_n")).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(*group)).alias("_all"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("_all") * percent / F.lit(100).cast("decimal(3,0)")).alias(
        "place")) for name, percent in percents.items()])
    places = counts.select(*group, "_whole", "_n", "_before", "_all", F.inline(wanted)).where(
        (F.col("place") > F.col("_before")) & (F.col("place") <= F.col("_before") + F.col("_n")))
    at = places.select(*[F.col(c).alias(f"_p_{c}") for c in (*group, "_whole")], "_all", "name",
                       (F.col("place") - F.col("_before")).alias("place"))
    values = rows.groupBy(*group, whole, value).agg(F.count("*").alias("_n"))
    on = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in (*group, "_whole")]
    up_to = Window.partitionBy(*group, "name").orderBy(value)
    reached = values.join(at, on).select(*group, "name", "_all", value, "place", F.sum("_n").over(up_to).alias("_upto"))
    return reached.where("_upto >= place").groupBy(*group).agg(F.first("_all").alias("n"), *[
        F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])


def restaurant_delivery_times(records: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Median and 90th percentile of the minutes from order to delivery, by restaurant and order month."""
    orders = latest_versions(order_docs.select("_id", "restaurant", "update_ts")).select(
        F.col("_id").alias("order_key"), F.col("restaurant.id").alias("restaurant_key"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("delivery_ts")) / 60e6
    waits = resolve_deliveries(records).join(orders, "order_key").select(
        "restaurant_key", F.year("order_ts").alias("year"), F.month("order_ts").alias("month"), minutes.alias("minutes")).where(
        "minutes is not null")
    found = exact_percentiles(waits, MONTH_OF_RESTAURANT, "minutes", {"median_minutes": 50, "p90_minutes": 90})
    return found.select(*MONTH_OF_RESTAURANT, F.col("n").alias("deliveries"), "median_minutes", "p90_minutes")


def run_restaurant_delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each restaurant's customers wait, month by month."""
    src = Sources(spark, tables_dir)
    return restaurant_delivery_times(src("delivery_records"), src("order_docs", "_id", "restaurant", "update_ts"))


# ----------------------------------------------------------------- stored answers of the API


def usable_pages(answers: DataFrame) -> DataFrame:
    """The last usable answer for each page of a run, with its ``records``; failed and cut-off ones don't count."""
    is_list = payload("body").isNotNull() & F.col("body").rlike(r"^\s*\[")
    records = F.from_json("body", "array<struct<" + ", ".join(f"{f} string" for f in DELIVERY_API_FIELDS) + ">>")
    good = answers.where((F.col("status") == 200) & is_list)
    pages = latest_by(good, ["run_id", "page_offset"], [F.col("request_id")], tiebreak=False)
    return pages.select("run_id", "zone", "window_from", "window_to", "page_offset", records.alias("records"))


def run_ends(pages: DataFrame) -> DataFrame:
    """By run, ``end``: the offset of its first empty page if no page before it is missing, else NULL."""
    in_order = Window.partitionBy("run_id").orderBy("page_offset")
    on_grid = pages.where(F.col("page_offset") % PAGE_SIZE == 0).select(
        "run_id", "page_offset", (F.size("records") == 0).alias("empty"), (F.row_number().over(in_order) - 1).alias("before"))
    whole = F.col("empty") & (F.col("page_offset") == F.col("before") * PAGE_SIZE)
    return on_grid.groupBy("run_id").agg(F.min(F.when(whole, F.col("page_offset"))).alias("end"))


def deliveries_of_runs(pages: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per delivery in the latest complete run of each zone and week."""
    window = ["zone", "window_from", "window_to"]
    runs = pages.select("run_id", *window).distinct().join(ends.where("end is not null"), "run_id")
    loaded = latest_by(runs, window, [F.col("run_id")], tiebreak=False).select("run_id", "end")
    records = pages.join(loaded, "run_id").where("page_offset < end").select("run_id", "page_offset", F.inline("records"))
    last = latest_by(records.where("delivery_id is not null"), "delivery_id", [F.col("run_id"), F.col("page_offset")])
    return last.select("delivery_id", "order_id", parse_api_time("order_ts").alias("order_ts"), "courier_id", "address",
                       parse_api_time("delivery_ts").alias("delivery_ts"), int_text(F.col("rate")).alias("rate"),
                       text_to_money("sum").alias("sum"), text_to_money("tip_sum").alias("tip_sum"), "run_id")


def run_delivery_page_load(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Deliveries from the API's stored answers; ``incomplete_runs`` below the store lists what to fetch again."""
    store = store or TableStore.for_run(spark, "delivery_page_load")
    answers = Sources(spark, tables_dir)("delivery_api_pages")
    pages = store.write("delivery_pages", usable_pages(answers))
    ends = run_ends(pages)
    asked = answers.select("run_id", "zone", "window_from", "window_to").distinct()
    store.write("incomplete_runs", asked.join(ends.where("end is not null"), "run_id", "left_anti"))
    return store.write("deliverysystem_page_deliveries", deliveries_of_runs(pages, ends))
