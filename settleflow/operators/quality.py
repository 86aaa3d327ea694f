"""Table checks.

Parquet accepts whatever is written, so the constraints a relational
warehouse would enforce (NOT NULL, unique and foreign keys, value rules, column
types) are checks that return the offending rows. A load fails on them by
default or sets the rows aside in a quarantine table. Every check is a single
pass (or one anti join), with no data brought to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, required: list[str], row_cols: list[str]) -> DataFrame:
    """One row per (row, required column that is NULL): ``row_cols`` plus ``column_name``.

    Empty text is not NULL. All columns are tested in one pass.
    """
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.select(*row_cols, F.explode(F.filter(missing, lambda x: x.isNotNull())).alias("column_name"))


def check_unique(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values occurring in more than one row: table_name, key_value (text), occurrences.

    Rows with a NULL key part are not key values and are ignored. A composite
    key is shown as a JSON object of its parts.
    """
    all_present = F.lit(True)
    for k in keys:
        all_present = all_present & F.col(k).isNotNull()
    keyed = df.where(all_present)
    value = F.col(keys[0]).cast("string") if len(keys) == 1 else F.to_json(F.struct(*keys))
    return (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), value.alias("key_value"),
                    F.col("occurrences").cast("bigint").alias("occurrences")))


def check_rules(df: DataFrame, rules: dict[str, tuple[Column, Column]], row_key: Column) -> DataFrame:
    """Rows breaking value rules: rule, row_key, value (text).

    ``rules`` maps a rule name to (holds, value): a row breaks the rule when
    ``holds`` is not true (a NULL counts as broken). All rules run in one pass.
    """
    broken = F.array(*[F.when(~F.coalesce(holds, F.lit(False)),
                              F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))
                       for name, (holds, value) in rules.items()])
    return (df.select(row_key.cast("string").alias("row_key"),
                      F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("_b"))
            .select(F.col("_b")["rule"].alias("rule"), "row_key", F.col("_b")["value"].alias("value")))


def check_reference(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                    reference: str, row_cols: list[str]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key: row_cols, reference, missing_value."""
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    c = child.where(F.col(child_key).isNotNull())
    return (c.join(parents, c[child_key] == parents["_pk"], "left_anti")
            .select(*row_cols, F.lit(reference).alias("reference"),
                    F.col(child_key).cast("string").alias("missing_value")))


def conform(df: DataFrame, converters: dict[str, Callable[[Column], Column]], keep: list[str]) -> DataFrame:
    """Convert columns to declared types; ``rejected`` marks rows where a non-NULL input became NULL."""
    converted = [conv(F.col(c)).alias(c) for c, conv in converters.items()]
    lost = [F.col(c).isNotNull() & conv(F.col(c)).isNull() for c, conv in converters.items()]
    rejected = F.greatest(*lost) if len(lost) > 1 else lost[0]
    return df.select(*keep, *converted, rejected.alias("rejected"))
