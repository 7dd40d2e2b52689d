"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["order_events", "sensor_readings", "activity_lines", "cities", "city_versions",
          "user_visits", "shop_orders", "order_payments", "trade_binlog", "profile_messages",
          "text_lines", "drink_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match rows that differ only by float rounding."""
    missing, extra = Counter(missing), Counter(extra)
    for m in list(missing.elements()):
        for e in extra:
            if extra[e] > 0 and _close(m, e):
                extra[e] -= 1
                missing[m] -= 1
                break
    return +missing, +extra


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns, df.columns
    got = normalise(spark_rows(df))
    con = duck(tables_dir)
    cols = ', '.join(f'"{c}"' for c in df.columns)
    want = normalise(con.execute(f"SELECT {cols} FROM ({sql})").fetchall())
    missing = want - got
    extra = got - want
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
    return sum(got.values())
