"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("bike_hours", "bike_trips", "bike_stations", "pizza_menu", "pizza_stores", "sentiment_lexicon", "diners",
          "pizza_orders", "pizza_order_lines", "pizza_reviews")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, math.inf) if math.isnan(v) else (1, float(f"{v:.9g}"))
    if isinstance(v, (int, Decimal)):
        return (1, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (2, v.isoformat())
    return (3, str(v))


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(columns: list[str], rows: list[tuple], ref_columns: list[str], ref_rows: list[tuple]) -> None:
    assert list(columns) == list(ref_columns), f"columns {columns} != {ref_columns}"
    assert len(rows) == len(ref_rows), f"{len(rows)} rows, expected {len(ref_rows)}"
    got = sorted((tuple(r) for r in rows), key=lambda r: [_key(v) for v in r])
    want = sorted((tuple(r) for r in ref_rows), key=lambda r: [_key(v) for v in r])
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"row {g} != {w}"


def assert_matches_sql(df, folder: str, sql: str) -> None:
    ref_columns, ref_rows = run_sql(folder, sql)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], ref_columns, ref_rows)
