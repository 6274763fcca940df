"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("transaction_feed", "run_day_feed", "terminal_feed", "passport_feed", "bank_clients", "bank_accounts",
          "bank_cards", "client_history", "account_history", "card_history", "load_marks")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.01")), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> int:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} extra rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}")
    return sum(got.values())
