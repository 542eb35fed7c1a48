"""Compare a Spark result with an independent DuckDB formulation over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
PROJECT_TABLES = ["yield_log", "staff_log", "dept_log", "sensor_lines", "sensor_name_lines",
                  "production_lines", "access_log", "order_lines", "product_lines",
                  "topic_messages", "text_files"]


def duck(folder: str, tables=PROJECT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, digits), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, df.select(*cols).collect()


def assert_same(actual_df, sql: str, folder: str, drop=(), digits: int = 9, max_show: int = 8):
    """Assert the Spark DataFrame equals the DuckDB query as a multiset of rows."""
    cols, actual_rows = rows_of_spark(actual_df, drop)
    rel = duck(folder).sql(sql)
    exp_cols = [c for c in rel.columns if c not in drop]
    assert exp_cols == cols, f"columns differ: {cols} vs {exp_cols}"
    expected_rows = rel.select(*[f'"{c}"' for c in exp_cols]).fetchall()
    a = Counter(tuple(_norm(v, digits) for v in r) for r in actual_rows)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected_rows)
    if a != e:
        only_a = list((a - e).elements())[:max_show]
        only_e = list((e - a).elements())[:max_show]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"only in spark {only_a}; only in duckdb {only_e}")


def assert_same_large(actual_df, sql: str, folder: str, drop=()):
    """Multiset comparison done inside DuckDB, for results too large to collect."""
    cols = [c for c in actual_df.columns if c not in drop]
    out = tempfile.mkdtemp(prefix="tidemill-cmp-")
    path = os.path.join(out, "actual")
    actual_df.select(*cols).write.parquet(path)
    con = duck(folder)
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW expected AS SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} "
                f"FROM ({sql})")
    n1 = con.sql("SELECT count(*) FROM (SELECT * FROM actual EXCEPT ALL SELECT * FROM expected)"
                 ).fetchall()[0][0]
    n2 = con.sql("SELECT count(*) FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM actual)"
                 ).fetchall()[0][0]
    assert n1 == 0 and n2 == 0, f"{n1} rows only in spark, {n2} only in duckdb"
