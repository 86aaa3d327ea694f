"""Staging jobs over a folder of source tables.

Each job loads into a fresh warehouse below the shared scratch folder unless a
``TableStore`` is passed in, and returns the staged table or a load report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.documents import envelope
from settleflow.operators.scans import scan_after_id, scan_after_ts
from settleflow.plans import staging as st
from settleflow.sources.store import CursorStore, TableStore
from settleflow.sources.tables import Sources


def run_scan_after_id(spark: SparkSession, tables_dir: str, last_id: int = st.ID_CURSOR_START,
                      limit: int = st.EVENTS_BATCH) -> DataFrame:
    """The next batch of outbox rows after an id cursor, in id order."""
    outbox = Sources(spark, tables_dir)("loyalty_outbox", "id", "event_ts", "event_type", "event_value")
    return scan_after_id(outbox, last_id, limit)


def run_scan_after_ts(spark: SparkSession, tables_dir: str, last_ts: str = st.DOCUMENT_CURSOR_START,
                      last_key: str = "", limit: int = st.DOCUMENTS_BATCH) -> DataFrame:
    """The next batch of order documents after an (update time, id) cursor."""
    docs = Sources(spark, tables_dir)("order_docs", "_id", "update_ts", "final_status")
    return scan_after_ts(docs, last_ts, last_key, limit)


def run_document_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant documents as staging envelopes with canonical JSON text."""
    return envelope(Sources(spark, tables_dir)("restaurant_docs"))


def _staged(store: TableStore, table: str) -> DataFrame:
    return store.read(table)


def run_stage_bonus_events(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Outbox copied into staging by id cursor, every event type kept."""
    store = store or TableStore.for_run(spark, "stage_bonus_events")
    st.stage_bonus_events(store, Sources(spark, tables_dir)("loyalty_outbox"))
    return _staged(store, "bonussystem_events")


def run_stage_bonus_ranks(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Loyalty ranks staged with exact decimals; bad values quarantined."""
    store = store or TableStore.for_run(spark, "stage_bonus_ranks")
    st.stage_bonus_ranks(store, Sources(spark, tables_dir)("loyalty_ranks"))
    return _staged(store, "bonussystem_ranks")


def run_stage_bonus_users(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Loyalty accounts staged by id cursor."""
    store = store or TableStore.for_run(spark, "stage_bonus_users")
    st.stage_bonus_users(store, Sources(spark, tables_dir)("loyalty_users"))
    return _staged(store, "bonussystem_users")


def _stage_collection(spark, tables_dir, collection, store):
    store = store or TableStore.for_run(spark, f"stage_{collection}")
    st.stage_documents(store, collection, Sources(spark, tables_dir)(collection))
    return _staged(store, st.DOCUMENT_TABLES[collection][1]).select(*st.ENVELOPE_COLUMNS)


def run_stage_orders(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest version of every order document staged as an envelope, by (update time, id) cursor."""
    return _stage_collection(spark, tables_dir, "order_docs", store)


def run_stage_restaurants(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest version of every restaurant document staged as an envelope."""
    return _stage_collection(spark, tables_dir, "restaurant_docs", store)


def run_stage_users(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest version of every customer document staged as an envelope."""
    return _stage_collection(spark, tables_dir, "user_docs", store)


def run_stage_couriers(spark: SparkSession, tables_dir: str, load_ts: str = "2022-09-01 00:00:00",
                       store: TableStore | None = None) -> DataFrame:
    """Staged courier snapshot replaced by the fetched courier list."""
    store = store or TableStore.for_run(spark, "stage_couriers")
    return st.stage_couriers(store, Sources(spark, tables_dir)("courier_records"), load_ts)


def run_stage_deliveries(spark: SparkSession, tables_dir: str, days: list | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Staged deliveries reloaded day by day, replacing only the listed days."""
    store = store or TableStore.for_run(spark, "stage_deliveries")
    staged = st.stage_deliveries(store, Sources(spark, tables_dir)("delivery_records"), days)
    return staged.select("id", "delivery_id", "load_dttm", "delivery_ts", "object_value")


def run_cursor_state(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The outbox load's cursor history, one row per run; the last run is the first empty batch."""
    store = store or TableStore.for_run(spark, "cursor_state")
    report = st.stage_bonus_events(store, Sources(spark, tables_dir)("loyalty_outbox"))
    rows = [(r.run_no, int(r.cursor_before), int(r.cursor_after), r.batch_rows) for r in report.runs]
    return spark.createDataFrame(rows, "run_no int, cursor_before bigint, cursor_after bigint, batch_rows bigint")


def bonus_system_sync(store: TableStore, src: Sources) -> DataFrame:
    """Events, ranks and users staged until caught up; one row per workflow with its final cursor."""
    cursors = CursorStore(store)
    loads = [
        (st.stage_bonus_events(store, src("loyalty_outbox"), cursors=cursors), "loyalty_outbox"),
        (st.stage_bonus_ranks(store, src("loyalty_ranks"), cursors=cursors), "loyalty_ranks"),
        (st.stage_bonus_users(store, src("loyalty_users"), cursors=cursors), "loyalty_users"),
    ]
    parts = []
    for report, source_table in loads:
        staged = store.read(report.table)
        parts.append(staged.agg(F.max("id").cast("bigint").alias("last_loaded_id"),
                                F.count(F.lit(1)).cast("bigint").alias("rows_staged"))
                     .select(F.lit(report.workflow).alias("workflow_key"),
                             F.lit(source_table).alias("source_table"), "last_loaded_id", "rows_staged"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_bonus_system_sync(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The three loyalty staging loads run until caught up; final cursor per workflow."""
    return bonus_system_sync(store or TableStore.for_run(spark, "bonus_system_sync"), Sources(spark, tables_dir))


def order_system_sync(store: TableStore, src: Sources) -> DataFrame:
    """Orders, restaurants and users staged until caught up; one row per collection with its cursor."""
    cursors = CursorStore(store)
    rows = []
    for collection in ("order_docs", "restaurant_docs", "user_docs"):
        report = st.stage_documents(store, collection, src(collection), cursors=cursors)
        state = cursors.get(report.workflow) or {}
        staged = store.read(report.table)
        n = staged.select("object_id").distinct().count()
        ts = state.get("last_loaded_ts")
        rows.append((report.workflow, collection, datetime.fromisoformat(ts) if ts else None,
                     state.get("last_loaded_key"), n))
    return store.spark.createDataFrame(
        rows, "workflow_key string, source_table string, last_loaded_ts timestamp_ntz, "
              "last_loaded_key string, rows_staged bigint")


def run_order_system_sync(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The three document staging loads run until caught up; final cursor per collection."""
    return order_system_sync(store or TableStore.for_run(spark, "order_system_sync"), Sources(spark, tables_dir))


def run_catch_up_loads(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Capped loads repeated until each source returns an empty batch; runs needed per source."""
    store = store or TableStore.for_run(spark, "catch_up_loads")
    src = Sources(spark, tables_dir)
    cursors = CursorStore(store)
    reports = [
        ("loyalty_outbox", st.stage_bonus_events(store, src("loyalty_outbox"), cursors=cursors), "id"),
        ("loyalty_users", st.stage_bonus_users(store, src("loyalty_users"), st.LOYALTY_USERS_BATCH, cursors), "id"),
        ("order_docs", st.stage_documents(store, "order_docs", src("order_docs"), st.DOCUMENTS_BATCH, cursors),
         "object_id"),
    ]
    rows = []
    for source_table, report, key in reports:
        staged = store.read(report.table)
        rows.append((source_table, report.run_count, staged.select(key).distinct().count()))
    return spark.createDataFrame(rows, "source_table string, runs bigint, rows_staged bigint")
