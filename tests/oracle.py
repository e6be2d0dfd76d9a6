"""Comparison of a Spark result with reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "blotter" / "plans" / "sql"
TABLES = ("crime_incidents", "extract_lines", "etl_log_lines", "iucr_codes", "police_beats")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _coarse(v):
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (0, "" if v is None else str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> tuple[bool, list, list]:
    """Multiset equality with floats compared to a relative 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: tuple(_coarse(v) for v in r))
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: tuple(_coarse(v) for v in r))
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return True, [], []
    ca, cb = normalise(got), normalise(expected)
    return False, list((ca - cb).elements())[:5], list((cb - ca).elements())[:5]


def compare(df, name: str, root: str, ordered: bool = False) -> None:
    """Assert the DataFrame equals the named reference SQL: same columns and
    the same multiset of rows (floats to a relative 1e-9)."""
    cols, expected = run_duckdb(reference_sql(name), root)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, f"{name}: columns {df.columns} != {cols}"
    ok, only_got, only_exp = same_rows(got, expected)
    if not ok:
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(expected)} expected; "
            f"only in result {only_got}; only in reference {only_exp}"
        )
    if ordered:
        assert all(_close(tuple(_norm(v) for v in x), tuple(_norm(v) for v in y)) for x, y in zip(got, expected)), (
            f"{name}: order differs"
        )
