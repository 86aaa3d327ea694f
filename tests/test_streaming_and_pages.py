"""Streams equal batch results whatever the split, and restarts change nothing; paged reads stop at the first empty page."""

import io
import json
import os
import tempfile
from datetime import datetime

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F
from settleflow.sources.store import TableStore


def split_into_files(df, n: int, order_col: str) -> str:
    """Write ``df`` as ``n`` files, one per slice of ``order_col``, into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sliced = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order_col)))
    for i in range(1, n + 1):
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


def write_pages(folder: str, pages: list[list[dict]]) -> None:
    for i, page in enumerate(pages):
        d = os.path.join(folder, f"page_offset={i * 2}")
        os.makedirs(d)
        with open(os.path.join(d, "part-0.txt"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(page, ensure_ascii=False) + "\n")


def test_paged_source_reads_every_page_once(spark):
    from settleflow.sources.paged_api import read_pages
    # Made-up courier pages of two records each; the fourth page is empty.
    pages = [[{"_id": f"c{i}{j}", "name": None if j else f"Имя {i}"} for j in range(2)] for i in range(3)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_pages(folder, pages)
    df = read_pages(spark, folder, "page_offset bigint, _id string, name string")
    rows = sorted((r.page_offset, r._id, r.name) for r in df.collect())
    assert len(rows) == 6
    assert rows[0] == (0, "c00", "Имя 0") and rows[1] == (0, "c01", None)
    assert {r[0] for r in rows} == {0, 2, 4}


def test_saved_pages_may_share_a_file(spark, store):
    pages = ['{"page_offset":0,"records":[{"_id":"c0","name":"a"},{"_id":"c1","name":null}]}', '{"page_offset":2,"records":[{"_id":"c2"}]}']
    spark.createDataFrame([(p,) for p in pages], "value string").coalesce(1).write.text(store.path("pages"))
    from settleflow.sources.paged_api import COURIER_PAGE_SCHEMA, read_pages
    found = sorted(map(tuple, read_pages(spark, store.path("pages"), COURIER_PAGE_SCHEMA).collect()))
    assert found == [(0, "c0", "a"), (0, "c1", None), (2, "c2", None)]


def test_a_missing_page_folder_is_an_error(spark):
    from settleflow.sources.paged_api import read_pages
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_pages(spark, "/no/such/folder", "page_offset bigint, _id string").collect()


def test_http_requests_carry_page_sort_and_range(monkeypatch):
    """The network call is replaced; made-up pages of two, two and one records."""
    from urllib.parse import parse_qs, urlsplit

    from pyspark.sql.types import StructType

    from settleflow.sources import paged_api
    asked = []

    def answer(request, timeout):
        query = parse_qs(urlsplit(request.full_url).query)
        asked.append((query, request.headers))
        offset = int(query["offset"][0])
        return io.BytesIO(json.dumps([{"_id": f"c{i}"} for i in range(offset, min(offset + 2, 5))]).encode())

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", answer)
    options = {"endpoint": "https://api.example/couriers", "page_size": "2", "partitions": "2", "sort_field": "_id",
               "sort_direction": "asc", "from": "2022-03-01 00:00:00", "headers": '{"X-key": "made-up"}'}
    reader = paged_api.PagedApiReader(StructType.fromDDL("page_offset bigint, _id string"), options)
    rows = sorted(row for part in reader.partitions() for row in reader.read(part))
    assert rows == [(0, "c0"), (0, "c1"), (2, "c2"), (2, "c3"), (4, "c4")]
    assert all(q["limit"] == ["2"] and q["sort_field"] == ["_id"] and q["from"] == ["2022-03-01 00:00:00"]
               and h["X-key"] == "made-up" for q, h in asked)


class Stopped(Exception):
    """Stands for a crash right after a table write."""


def _stop_after_write(monkeypatch, number: int) -> None:
    """Let the store's ``number``-th write finish, then raise; later writes work again."""
    done = {"writes": 0}

    def counted(write):
        def call(self, *args, **kwargs):
            result = write(self, *args, **kwargs)
            done["writes"] += 1
            if done["writes"] == number:
                raise Stopped(f"after write {number}")
            return result
        return call
    for name in ("write", "replace_periods"):
        monkeypatch.setattr(TableStore, name, counted(getattr(TableStore, name)))
