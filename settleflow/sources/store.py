"""Where the warehouse keeps its tables.

Plain Parquet folders below one root, in three shapes:

* **Rewritten tables** (staging merges, dimensions, facts, the settlement
  mart). Every write goes to a new generation folder ``<table>/v000001``,
  ``v000002``, ... and readers take the newest generation that Spark committed
  (it holds ``_SUCCESS``). A merge may therefore read the table it writes,
  and a crash in mid-write leaves the previous generation current. Old
  generations stay for the operator's retention policy.
* **Period tables** (staged deliveries by day, staged orders and the courier
  ledger by month). One folder per period under ``<table>/data``; replacing a
  period overwrites only that folder, and an empty batch still clears it. A merge
  rewrites only the periods that hold keys of its batch.
  A merge whose rows are all stored already, as after a restart, writes nothing.
* **Append tables** (fetched API pages): Spark appends, never deduplicates.

Writes are single-writer per table. Cursors are stored after data, so a rerun
after a crash repeats an idempotent merge.
"""

from __future__ import annotations

import json
import re
import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settleflow.operators.merge import upsert_rows
from settleflow.operators.versions import latest_by
from settleflow.session import ensure_checkpoint_dir

_GEN = re.compile(r"^v(\d{6})$")


def in_periods(columns: list[str], periods: list[tuple]) -> Column:
    """Whether a row is in one of the listed periods, where a missing value is a period too."""
    return reduce(or_, (reduce(and_, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, period)))
                        for period in periods), F.lit(False))


def _all_stored(batch: DataFrame, target: DataFrame, keys: list[str]) -> bool:
    """Whether ``target`` holds every row of ``batch`` exactly as it is.

    Rows of one key are compared by a hash, so only keys and hashes are shuffled. It covers the
    row's text too, because a hash of values passes over nulls and the text shows where they stand.
    """
    row = F.xxhash64(*batch.columns, F.struct(*batch.columns).cast("string")).alias("_row")
    return batch.select(*keys, row).join(target.select(*keys, row), [*keys, "_row"], "left_anti").isEmpty()


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        """A fresh warehouse below the shared scratch folder, for one run of a job."""
        base = ensure_checkpoint_dir(spark)
        return cls(spark, f"{base}/settleflow/{job}-{uuid.uuid4().hex[:12]}")

    # -- file system helpers (Hadoop FS, so any cluster file system works) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- rewritten tables --
    def _generations(self, table: str) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_GEN.match, self._children(self.path(table))) if m)

    def current_path(self, table: str) -> str | None:
        for gen in reversed(self._generations(table)):
            path = f"{self.path(table)}/v{gen:06d}"
            if self._exists(path + "/_SUCCESS"):
                return path
        return None

    def _has_data(self, table: str) -> bool:
        """Whether a period or append table has committed files; a stopped first write leaves only hidden folders."""
        return any(name[0] not in "_." for name in self._children(self.path(table) + "/data"))

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None or self._has_data(table)

    def read(self, table: str) -> DataFrame | None:
        path = self.current_path(table)
        if path is not None:
            return self.spark.read.parquet(path)
        if self._has_data(table):
            return self.spark.read.parquet(self.path(table) + "/data")
        return None

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        df = self.read(table)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's next generation and return the committed table."""
        gens = self._generations(table)
        path = f"{self.path(table)}/v{(gens[-1] + 1 if gens else 1):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if partition_by and not any("=" in name for name in self._children(path)):
            return self.write(table, df)  # without rows there are no partition folders to hold the schema
        return self.spark.read.parquet(path)

    def write_for_batch(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Store a micro-batch's result once; a replay of the batch gets what the first attempt stored."""
        name = f"{table}/batch={batch_id:012d}"
        stored = self.read(name)
        return stored if stored is not None else self.write(name, df)

    def upsert(self, table: str, batch: DataFrame, keys: list[str], order: list | None = None) -> None:
        """Merge a batch into a rewritten table on ``keys`` (newest ``order`` wins, batch on ties).

        Incremental loads mostly bring new keys. When no batch key is already
        in the table, the batch files are appended to the current generation
        (one atomic Spark append) instead of rewriting the table, so a run
        costs the batch plus a probe of the key column, not the whole table. A batch that
        is stored already, as when a stopped load is repeated, writes nothing.
        A frame read from the table before the call may see the appended files,
        so store anything needed from the old contents first.
        """
        batch = latest_by(batch, keys, list(order or []))
        current = self.current_path(table)
        if current is None:
            self.write(table, batch)
            return
        target = self.spark.read.parquet(current)
        found = (batch.select(*keys).join(target.select(*keys, F.lit(True).alias("_known")), keys, "left")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count("_known").alias("known")).first())
        if found.known == 0:
            batch.select(*target.columns).write.mode("append").parquet(current)
        elif found.known < found.rows or not _all_stored(batch.select(*target.columns), target, keys):
            self.write(table, upsert_rows(target, batch.select(*target.columns), keys, order))

    def merge_periods(self, table: str, batch: DataFrame, keys: list[str], order: list[Column],
                      partition_cols: list[str]) -> None:
        """Merge a batch into a period table on ``keys`` (newest ``order`` wins, batch on ties).

        Only periods that hold a key of the batch, before or after the merge, are read whole and
        rewritten. A batch of new keys is appended. A merge that was stopped can be run again;
        if all its rows are stored already, nothing is written.
        """
        batch, target, known = latest_by(batch, keys, order), self.read(table), []
        if target is not None:
            ensure_checkpoint_dir(self.spark)
            batch = batch.checkpoint(eager=True)
            # Without a filled period the types of the period columns can't be told from the folders.
            target = target.withColumns({c: F.col(c).cast(batch.schema[c].dataType) for c in partition_cols})
            found = target.join(batch.select(*keys), keys, "left_semi").groupBy(*partition_cols).count().collect()
            known = [tuple(r)[:-1] for r in found]  # one row per period
            if (known and sum(tuple(r)[-1] for r in found) == batch.count()
                    and _all_stored(batch, target.where(in_periods(partition_cols, known)), keys)):
                return
        if known:
            new = batch.select(*partition_cols).distinct().collect()  # one row per period
            periods = list({*known, *map(tuple, new)})
            rows = upsert_rows(target.where(in_periods(partition_cols, periods)), batch, keys, order)
            self.replace_periods(table, rows, partition_cols, periods)
            return
        data = self.path(table) + "/data"
        batch.write.mode("append").partitionBy(*partition_cols).parquet(data)
        if target is None and not any("=" in name for name in self._children(data)):
            self.replace_periods(table, batch, partition_cols, [(None,) * len(partition_cols)])

    # -- append tables --
    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table) + "/data")

    # -- period tables --
    def replace_periods(self, table: str, df: DataFrame, partition_cols: list[str],
                        periods: list[tuple]) -> None:
        """Replace exactly the listed periods with the rows of ``df`` for them.

        ``df`` must hold only rows of the listed periods. Periods with rows are
        replaced by one dynamic-overwrite job; listed periods without rows are
        cleared by overwriting their folder with an empty file.
        """
        data = self.path(table) + "/data"
        # Materialise once (lineage cut in the shared checkpoint folder), so listing the
        # periods present and writing them do not compute the frame twice.
        ensure_checkpoint_dir(self.spark)
        df = df.checkpoint(eager=True)
        rows = df.select(*partition_cols).distinct().collect()  # at most len(periods) rows
        present = {tuple(r) for r in rows}
        unknown = present - {tuple(p) for p in periods}
        if unknown:
            raise ValueError(f"rows outside the listed periods: {sorted(unknown)[:5]}")
        if present:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_cols).parquet(data))
        empty_schema = StructType([f for f in df.schema.fields if f.name not in partition_cols])
        for period in periods:
            if tuple(period) in present:
                continue
            folder = data + "/" + "/".join(
                f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_cols, period))
            self.spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(folder)


class CursorStore:
    """Saved load cursors: per workflow key, a map of settings.

    Each save writes one small JSON file ``<table>/<workflow>/<sequence>.json``
    through the cluster file system (a new file per save, so a save is never
    half-visible), with one line per run; the last line of the newest file is
    the workflow's cursor. ``table()`` shows all workflows as a DataFrame.
    """

    TABLE = "srv_wf_settings"
    SCHEMA = "workflow_key string, workflow_settings map<string,string>"

    def __init__(self, store: TableStore):
        self.store = store

    def _folder(self, workflow: str) -> str:
        return f"{self.store.path(self.TABLE)}/{workflow}"

    def _latest(self, workflow: str) -> str | None:
        names = sorted(n for n in self.store._children(self._folder(workflow)) if n.endswith(".json"))
        return f"{self._folder(workflow)}/{names[-1]}" if names else None

    def get(self, workflow: str) -> dict[str, str] | None:
        path = self._latest(workflow)
        if path is None:
            return None
        fs, p = self.store._fs_path(path)
        stream = fs.open(p)
        try:
            text = self.store.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return dict(json.loads(text.splitlines()[-1])["workflow_settings"])

    def save(self, workflow: str, *runs: dict[str, str]) -> None:
        """Store the settings of one or more runs, the last of which count."""
        latest = self._latest(workflow)
        seq = int(latest.rsplit("/", 1)[1][:-5]) + 1 if latest else 1
        body = "\n".join(json.dumps({"workflow_key": workflow,
                                     "workflow_settings": {k: str(v) for k, v in settings.items()}})
                         for settings in runs)
        fs, p = self.store._fs_path(f"{self._folder(workflow)}/{seq:012d}.json")
        out = fs.create(p, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()

    def table(self) -> DataFrame:
        rows = []
        for workflow in self.store._children(self.store.path(self.TABLE)):
            settings = self.get(workflow)
            if settings is not None:
                rows.append((workflow, settings))
        return self.store.spark.createDataFrame(rows, self.SCHEMA)
