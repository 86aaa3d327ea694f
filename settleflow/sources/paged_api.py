"""Paged JSON API as a Spark data source.

The delivery API returns JSON arrays of records, ``limit`` per request, at an
``offset``. ``PagedApiDataSource`` reads such an endpoint in parallel: input
partition ``i`` of ``n`` requests pages ``i, i + n, i + 2n, ...`` on an
executor and stops at its first empty page. Pages are contiguous, so every
page before the first empty one is read exactly once, whatever the page count,
and nothing passes through the Spark driver.

Options:
    endpoint         ``http(s)://host/path`` of the API
    page_size        records per request (default 50)
    partitions       parallel readers (default 4)
    sort_field, sort_direction, from, to
                     passed to the API as query parameters
    headers          JSON object of request headers (credentials)
    timeout          seconds per request (default 30)

Each output row carries ``page_offset`` (offset of its page) plus the fields of
the requested schema taken from the record by name; leaves are kept as the API
sent them (numbers as numbers, text as text, JSON null as NULL).
"""

from __future__ import annotations

import json
import sys
import urllib.parse
import urllib.request

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

DEFAULT_PAGE_SIZE = 50


def fetch_page(options: dict, offset: int) -> list[dict]:
    """One page of records at ``offset``."""
    endpoint = options["endpoint"]
    limit = int(options.get("page_size", DEFAULT_PAGE_SIZE))
    params = {"limit": limit, "offset": offset}
    for key in ("sort_field", "sort_direction", "from", "to"):
        if options.get(key):
            params[key] = options[key]
    url = endpoint + ("&" if "?" in endpoint else "?") + urllib.parse.urlencode(params)
    headers = json.loads(options.get("headers", "{}"))
    req = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(req, timeout=float(options.get("timeout", 30))) as resp:
        body = resp.read().decode("utf-8")
    records = json.loads(body) if body.strip() else []
    if not isinstance(records, list):
        raise ValueError(f"page at offset {offset} is not a JSON array")
    return records


class PageRange(InputPartition):
    def __init__(self, index: int, stride: int):
        self.index = index
        self.stride = stride


class PagedApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.options = dict(options)

    def partitions(self):
        n = int(self.options.get("partitions", 4))
        return [PageRange(i, n) for i in range(n)]

    def read(self, partition: PageRange):
        size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        fields = [f.name for f in self.schema.fields if f.name != "page_offset"]
        page = partition.index
        while True:
            offset = page * size
            records = fetch_page(self.options, offset)
            if not records:
                return
            for rec in records:
                yield (offset, *[rec.get(name) for name in fields])
            page += partition.stride


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").schema(...).option("endpoint", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        raise ValueError("the paged API source needs an explicit schema")

    def reader(self, schema: StructType) -> PagedApiReader:
        return PagedApiReader(schema, self.options)


def register(spark) -> None:
    """Register the source. Its code is shipped by value, so executors need only PySpark."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiDataSource)


# Schema of a delivery record as the API returns it, with its page offset.
DELIVERY_PAGE_SCHEMA = ("page_offset bigint, order_id string, order_ts string, delivery_id string, "
                        "courier_id string, address string, delivery_ts string, rate bigint, sum double, "
                        "tip_sum double")
COURIER_PAGE_SCHEMA = "page_offset bigint, _id string, name string"


def read_page_archive(spark, folder: str, schema: str):
    """Read saved pages, on any file system Spark reads.

    The folder has either ``page_offset=<k>/`` folders of JSON arrays, or files with one
    line per page: ``{"page_offset": <k>, "records": [...]}``. The second form suits many pages,
    which would need a folder each. A missing folder is an error.
    """
    fields = StructType([f for f in StructType.fromDDL(schema) if f.name != "page_offset"])
    records = f"array<{fields.simpleString()}>"
    pages = spark.read.text(folder)
    if "page_offset" in pages.columns:
        return pages.select(F.col("page_offset").cast("long").alias("page_offset"), F.inline(F.from_json("value", records)))
    page = F.from_json("value", f"page_offset bigint, records {records}").alias("page")
    return pages.select(page).select("page.page_offset", F.inline("page.records"))


def read_pages(spark, endpoint: str, schema: str, partitions: int = 4, **options):
    """Read every page of an endpoint, or of a folder of saved pages, into a DataFrame."""
    if not endpoint.startswith(("http://", "https://")):
        return read_page_archive(spark, endpoint, schema)
    register(spark)
    reader = (spark.read.format("paged_api").schema(schema).option("endpoint", endpoint)
              .option("partitions", str(partitions)))
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, value if isinstance(value, str) else json.dumps(value)
                                   if isinstance(value, dict) else str(value))
    return reader.load()
