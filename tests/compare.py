"""Order-insensitive comparison of result tables, with a float tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["company_names", "page_fetches", "failure_logs", "checkpoints", "published_results",
          "export_records", "lead_sheet"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, t) + ".parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(v):
    return (v is None, str(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def same(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    moments = (datetime.date, pd.Timestamp)
    if isinstance(a, moments) and isinstance(b, moments):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(want.columns)
    assert list(got.columns)[:len(columns)] == columns or set(columns) <= set(got.columns)
    g, w = rows(got, columns), rows(want, columns)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, x, y in zip(columns, rg, rw):
            assert same(x, y), f"row {i} column {c}: {x!r} != {y!r}\n{rg}\n{rw}"
