"""Row-set comparison of Spark results with SQL results, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW = ["marketing_perf_raw", "conversion_raw", "crm_events_raw", "campaign_budgets_dim", "spend_plan"]


def sql_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and isinstance(v, float):
        return v
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    cols, expected = sql_rows(source_dir, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = []
    for g, w in zip(got, want):
        if not all(close(x, y, rel, abs_tol) for x, y in zip(g, w)):
            bad.append((g, w))
            if len(bad) >= 5:
                break
    assert not bad, "mismatched rows (spark, sql):\n" + "\n".join(f"{g}\n{w}\n" for g, w in bad)
