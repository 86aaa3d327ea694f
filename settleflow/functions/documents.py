"""Canonical JSON text of documents, for staging envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# to_json options: zone-less times to the second, nulls written out.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "false"}


def _sorted(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        # A null object stays null instead of becoming an object of nulls.
        return F.when(col.isNotNull(), F.struct(*[_sorted(col[f.name], f.dataType).alias(f.name) for f in fields]))
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, (StructType, ArrayType)):
        return F.transform(col, lambda x: _sorted(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.map_from_entries(F.array_sort(F.map_entries(col)))
    return col


def canonical_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row as a JSON object with keys sorted at every level.

    Unicode is written as itself, arrays keep their order, NULLs are written
    as ``null`` and zone-less timestamps as 'YYYY-MM-DD HH:MM:SS' (fractions
    cut). Equal rows give equal text.
    """
    columns = columns or df.columns
    fields = [f for f in df.schema.fields if f.name in columns]
    struct_type = StructType(fields)
    row = F.struct(*[F.col(f.name) for f in fields])
    return F.to_json(_sorted(row, struct_type), JSON_OPTIONS)


def envelope(df: DataFrame, key_col: str = "_id", ts_col: str = "update_ts") -> DataFrame:
    """Staging envelope rows: object_id, object_value (canonical JSON of the whole row), update_ts."""
    return df.select(F.col(key_col).cast("string").alias("object_id"),
                     canonical_json(df).alias("object_value"),
                     F.col(ts_col).alias("update_ts"))
