"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_events", "export_lines", "event_messages", "score_log", "stream_metrics"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df, data_dir: str, sql: str, tol: float = 1e-9, row_limit: int = 10):
    """Rows of ``df`` equal rows of ``sql`` (as multisets, columns by position)."""
    expected = duck(data_dir).sql(sql)
    exp_cols = [c.lower() for c in expected.columns]
    got_cols = [c.lower() for c in df.columns]
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    exp_rows = sorted((tuple(_norm(v) for v in r) for r in expected.fetchall()), key=_key)
    got_rows = sorted((tuple(_norm(v) for v in tuple(r)) for r in df.collect()), key=_key)
    assert len(got_rows) == len(exp_rows), f"row counts differ: {len(got_rows)} vs {len(exp_rows)}"
    bad = [(g, e) for g, e in zip(got_rows, exp_rows) if not _close(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:row_limit]}"
