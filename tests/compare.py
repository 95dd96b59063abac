"""Order-insensitive comparison of a Spark result with an independent DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "exposure_working", "product_group_lookup", "association_lookup", "location_elevation",
    "edm_portfolio", "edm_portacct", "edm_account", "edm_policy", "edm_location",
    "event_losses", "analysis_pairs", "job_status_log", "period_losses", "ledger_entries", "config_rows", "platform_catalogue",
)


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize() if v != 0 else decimal.Decimal(0), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == int(v) and abs(v) < 1e15:
            return ("num", str(int(v)))
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same_rows(spark_df, base_dir: str, sql: str):
    expected_cols, expected = duck_rows(base_dir, sql)
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    actual.sort(key=_key)
    expected.sort(key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
