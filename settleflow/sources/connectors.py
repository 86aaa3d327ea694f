"""Readers for the live source systems.

The loyalty system is a relational database: read it over JDBC. A cursor
batch pushes both the ``id > cursor`` filter and the ordered limit into the
database through the ``query`` option, so only the batch crosses the network;
a backfill reads an id range in parallel partitions. The order system's
document collections arrive as JSON lines (one document per line, as a
document-store export writes them) and are read with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the document collections (the fields the warehouse reads).
ORDER_DOC_SCHEMA = ("_id string, date timestamp_ntz, final_status string, restaurant struct<id string>, "
                    "user struct<id string>, order_items array<struct<id string, name string, price double, "
                    "quantity int>>, bonus_payment double, bonus_grant double, cost double, payment double, "
                    "statuses array<struct<status string, dttm timestamp_ntz>>, update_ts timestamp_ntz")
RESTAURANT_DOC_SCHEMA = ("_id string, name string, menu array<struct<_id string, name string, price double, "
                         "category string>>, update_ts timestamp_ntz")
USER_DOC_SCHEMA = "_id string, name string, login string, registration_ts timestamp_ntz, update_ts timestamp_ntz"


def read_jdbc_after_id(spark: SparkSession, url: str, table: str, columns: list[str], last_id: int,
                       limit: int | None, id_col: str = "id", properties: dict | None = None) -> DataFrame:
    """The next cursor batch of a database table, filtered and limited inside the database."""
    cols = ", ".join(columns)
    query = f"SELECT {cols} FROM {table} WHERE {id_col} > {int(last_id)} ORDER BY {id_col}"
    if limit:
        query += f" LIMIT {int(limit)}"
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc_range(spark: SparkSession, url: str, table: str, id_col: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """A backfill of an id range, read by ``partitions`` parallel database queries."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", id_col).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_documents(spark: SparkSession, path: str, schema: str, strict: bool = False) -> DataFrame:
    """Documents exported as JSON lines, read with a declared schema.

    Zone-less times are read as ``timestamp_ntz``. ``strict`` fails on a
    malformed line; otherwise the line's fields are NULL and its text is kept
    in ``_corrupt_record`` for quarantine.
    """
    reader = spark.read.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    if strict:
        return reader.schema(schema).option("mode", "FAILFAST").json(path)
    return (reader.schema(schema + ", _corrupt_record string").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))
