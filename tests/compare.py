"""Frame comparison for tests: same rows in any order, doubles within a tight tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = (
    "daily_bars", "quote_ticks", "web_pages", "presets", "subscribers", "profiles",
    "signal_log", "tick_log", "index_performance",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.datetime) or isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    return a == b


def diff(left: pd.DataFrame, right: pd.DataFrame, columns: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between two frames as messages (empty when they agree)."""
    a, b = rows(left, columns), rows(right, columns)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    a.sort(key=_key)
    b.sort(key=_key)
    problems = []
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            if not _close(va, vb, rel):
                problems.append(f"{c}: {va!r} vs {vb!r} in {ra[:4]}")
                break
        if len(problems) > 10:
            break
    return problems
