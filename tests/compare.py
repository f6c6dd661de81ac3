"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = (
    "categories", "retailers", "coupon", "customer_user", "customer_scans", "customer_fcm",
    "coupon_transactions", "scratch_card_transactions", "scan_win_transactions", "notification_click",
    "customer_gem_transactions", "customer_points_transactions",
    "rewards", "reward_transactions", "spin_wheel_transactions", "engagement_log",
)


def duckdb_connection(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime, str, int, bool)):
        return v
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    only_a = [r for r in a if r not in set(b)][:limit]
    only_b = [r for r in b if r not in set(a)][:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark {only_a}; only in sql {only_b}"
