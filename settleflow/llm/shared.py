"""Helpers that several corpus operators use."""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.session import scratch_root
from settleflow.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read the named columns of one table."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the cluster's shared scratch folder and read it back.

    This cuts the lineage in storage that outlives executors, and later joins
    know the table's true size.
    """
    path = f"{scratch_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, Column]]:
    """Rename the columns that an operator doesn't use, so that none clashes with those it adds.

    Returns the renamed table and, by name, the expressions that give all columns back.
    """
    names = {c: f"_other{i}" for i, c in enumerate(docs.columns) if c not in used}
    own = {c: F.col(names.get(c, c)).alias(c) for c in docs.columns}
    return docs.select(*used, *[F.col(f"`{c}`").alias(name) for c, name in names.items()]), own


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of constants that lives in the plan itself."""
    data = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(data))


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Store ``df`` with its rows numbered from 0 in ``order``.

    The sort spreads rows over range partitions; each row's number is its place
    in its partition plus the rows of the partitions before. Only those
    partition counts are summed in one place. The sort reads its input twice, to
    sample it first, so the input is stored too.
    """
    rows = stored(stored(df).orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).collect()
    before, total = [], 0
    for part_id, n in sorted(map(tuple, counts)):
        before.append({"_part": part_id, "_before": total})
        total += n
    offsets = literal_table(df.sparkSession, before, "_part bigint, _before bigint")
    joined = rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop(
        "_part", "_before", "_at")


def text_slices(texts: pa.Array, limit: int = 1 << 20):
    """Yield (from, to) ranges of rows whose texts together hold about ``limit`` bytes.

    A text above the limit gets a range of its own, so memory follows the
    longest text and not the size of the Arrow batch.
    """
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def crc32_of_id(column: str = "doc_id") -> Column:
    """The crc32 of an id written as text; splits rows into stable folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))
