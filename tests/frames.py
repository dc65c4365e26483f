"""Order-insensitive comparison of a Spark result with a DuckDB reference result.

Rows are compared as Python values (``collect()`` against ``fetchall()``), which keeps null and
NaN apart. Floats are compared to 12 significant digits, so float32 values match exactly and
doubles computed in another order still match.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "driver_stats", "customer_stats", "driver_zone_stats", "market_conditions", "order_spine",
    "driver_updates", "lookup_requests", "events", "lineitem", "dispatch_offers",
]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2,)
        return (3, float(f"{v:.12g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same(actual_cols, actual_rows, expected_cols, expected_rows) -> None:
    assert list(actual_cols) == list(expected_cols), (list(actual_cols), list(expected_cols))
    a, e = normalize(actual_rows), normalize(expected_rows)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"


def assert_matches(df, folder: str, sql: str) -> None:
    """Assert that the Spark DataFrame holds exactly the rows the SQL returns over ``folder``."""
    cols, rows = duck(folder, sql)
    assert_same(df.columns, [tuple(r) for r in df.collect()], cols, rows)
