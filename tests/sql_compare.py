"""Run a job and its SQL statement over one table folder and compare the results.

Used by the test suite; also runnable by hand:
``python -m tests.sql_compare <tables_dir> [job ...]``.
"""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent <= -1 else str(v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, columns: list[str] | None = None, limit: int = 5) -> str | None:
    """None when both results hold the same multiset of rows (over ``columns``)."""
    scols, srows = spark_result
    dcols, drows = duck_result
    columns = columns or scols
    missing = [c for c in columns if c not in dcols]
    if missing:
        return f"SQL result lacks columns {missing}"
    si = [scols.index(c) for c in columns]
    di = [dcols.index(c) for c in columns]
    s = Counter(tuple(_norm(r[i]) for i in si) for r in srows)
    d = Counter(tuple(_norm(r[i]) for i in di) for r in drows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (f"{sum(s.values())} job rows vs {sum(d.values())} SQL rows\n"
            f"  only in job: {only_s}\n  only in SQL result: {only_d}")


if __name__ == "__main__":
    import sys
    import time

    sys.path.insert(0, os.getcwd())
    from settleflow.plans.job_sql import available, job_sql
    from settleflow.plans.registry import JOBS
    from settleflow.session import build_session

    spark = build_session("local[8]", shuffle_partitions=8)
    spark.sparkContext.setLogLevel("ERROR")
    tables_dir = sys.argv[1]
    names = sys.argv[2:] or available()
    for name in names:
        t = time.time()
        try:
            res = diff(spark_rows(JOBS[name](spark, tables_dir)), duckdb_rows(tables_dir, job_sql(name)))
        except Exception as ex:
            res = f"ERROR {type(ex).__name__}: {str(ex)[:800]}"
        print(f"{'PASS' if res is None else 'FAIL'} {name} ({time.time() - t:.1f}s)" + ("" if res is None else "\n  " + res))
