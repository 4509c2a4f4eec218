"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, digits=6):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (2, f"{v:.{digits}g}")
    if isinstance(v, int):
        # exact; a whole number below 10 ** digits reads as the same float would
        return (2, f"{v:.{digits}g}" if abs(v) < 10 ** digits else str(v))
    return (3, str(v))


def rows_equal(spark_df, tables_dir: str, sql: str, digits: int = 6):
    """Assert the two results hold the same multiset of rows (floats to ``digits``)."""
    expected, names = duck(tables_dir, sql)
    got = [tuple(r) for r in spark_df.select(*names).collect()]
    a = sorted(tuple(_norm(v, digits) for v in r) for r in got)
    b = sorted(tuple(_norm(v, digits) for v in r) for r in expected)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} reference rows; spark only: {only_spark}; "
            f"reference only: {only_duck}")
    return len(a)
