"""Order-insensitive comparison of query results with SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3f}" if isinstance(v, float) else str(v))
                 for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        # Sums that cancel out may leave a rest about zero.
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9 if 0 in (a, b) else 0)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        assert len(rg) == len(rw), f"{label}: row width {len(rg)} vs {len(rw)}"
        for a, b in zip(rg, rw):
            assert _same(a, b), f"{label}: row {i} differs: {rg} vs {rw}"
