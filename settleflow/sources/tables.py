"""The raw inputs of the warehouse, as the loaders receive them.

Each source system lands as one Parquet table per entity in a folder:

    loyalty_ranks, loyalty_users, loyalty_outbox       loyalty database
    restaurant_docs, user_docs, order_docs             order system documents (versioned)
    courier_records, delivery_records                  delivery API records

Readers select only the columns a job uses, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "loyalty_ranks", "loyalty_users", "loyalty_outbox",
    "restaurant_docs", "user_docs", "order_docs",
    "courier_records", "delivery_records",
)

# Fields of one delivery as the API returns it.
DELIVERY_API_FIELDS = ("order_id", "order_ts", "delivery_id", "courier_id", "address",
                       "delivery_ts", "rate", "sum", "tip_sum")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str,
                columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one source table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


class Sources:
    """Convenience accessor for the source tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_source(self.spark, self.tables_dir, name, list(columns) or None)
