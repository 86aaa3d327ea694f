"""Loads and marts over source tables without rows end with empty tables of the usual columns."""

import pytest

from settleflow.plans import courier_jobs, flows, staging_jobs
from settleflow.plans.orders import SETTLEMENT_COLUMNS
from settleflow.sources.tables import SOURCE_TABLES, read_source, table_path


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    import os
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in SOURCE_TABLES:
        read_source(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name).limit(0).write.parquet(
            table_path(folder, name))
    return folder


@pytest.mark.parametrize("job,columns", [
    (staging_jobs.run_stage_bonus_events, ("id", "event_ts", "event_type", "event_value")),
    (staging_jobs.run_stage_orders, ("id", "object_id", "object_value", "update_ts")),
    (staging_jobs.run_stage_deliveries, ("id", "delivery_id", "load_dttm", "delivery_ts", "object_value")),
    (flows.run_settlement_end_to_end, SETTLEMENT_COLUMNS),
])
def test_empty_sources_give_empty_tables(spark, empty_dir, job, columns):
    df = job(spark, empty_dir)
    assert tuple(df.columns) == tuple(columns)
    assert df.isEmpty()


def test_stored_times_keep_their_fractions(spark, tiny_dir, store):
    flows.run_settlement_end_to_end(spark, tiny_dir, store=store)
    dim = courier_jobs.run_dim_order_timestamps(spark, tiny_dir)
    stored = store.read("dm_timestamps")
    assert stored.exceptAll(dim).isEmpty() and dim.exceptAll(stored).isEmpty()
