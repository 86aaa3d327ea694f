"""Loads store their tables as often as data arrives, not once for every file or capped run."""

import json
import os

import pytest

from settleflow.operators.scans import numbered
from settleflow.sources.store import TableStore
from settleflow.sources.tables import SOURCE_TABLES, read_source, table_path
from settleflow.streaming import late_payments


@pytest.fixture(scope="module")
def many_files_dir(spark, tiny_dir):
    folder = TableStore.for_run(spark, "many_files").root
    for name in SOURCE_TABLES:
        read_source(spark, tiny_dir, name).repartition(4).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("run", [
    late_payments.run_stream_late_payments,
])
def test_waiting_files_are_merged_together(spark, many_files_dir, tiny_dir, store, run):
    found, expected = run(spark, many_files_dir, store=store), run(spark, tiny_dir)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    checkpoints = store.path("_checkpoints")
    for name in os.listdir(checkpoints):
        done = []
        for batch in os.listdir(f"{checkpoints}/{name}/sources/0"):
            if batch.isdigit():
                with open(f"{checkpoints}/{name}/sources/0/{batch}", encoding="utf-8") as log:
                    done.append(len(log.read().splitlines()) - 1)  # the first line is a version
        assert done == [4]


def test_rows_are_numbered_in_order(spark):
    rows = numbered(spark.range(1000).selectExpr("id * 7 % 1000 as x"), ["x"], "n").collect()
    assert sorted(r.n for r in rows) == list(range(1000)) and all(r.n == r.x for r in rows)


def merges(monkeypatch, method: str) -> list[str]:
    """The tables that the store merges into from now on, one entry per merge."""
    seen, merge = [], getattr(TableStore, method)

    def counted(self, table, *args, **kwargs):
        seen.append(table)
        return merge(self, table, *args, **kwargs)
    monkeypatch.setattr(TableStore, method, counted)
    return seen
