"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["state_log", "worklist", "periods", "category_samples", "trend_points"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = str(v)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def part(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 4), "")
        return (2, 0.0, str(v))
    return tuple(part(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                ignore: tuple[str, ...] = ("computed_at",), rel: float = 1e-7, abs_: float = 1e-6,
                loose: dict[str, float] | None = None) -> None:
    """Assert two results hold the same multiset of rows, floats within tolerance.

    Rows are matched after sorting on ``keys`` (all columns if None).
    ``loose`` gives a wider absolute tolerance for named columns.
    """
    loose = loose or {}
    cols = [c for c in actual.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in expected.columns if c not in ignore), (cols, list(expected.columns))
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    order = keys or cols
    ordered = order + [c for c in cols if c not in order]
    a = sorted(_rows(actual, ordered), key=_key)
    e = sorted(_rows(expected, ordered), key=_key)
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(ordered, ra, re_):
            tol = loose.get(c, abs_)
            if not _close(x, y, rel, tol):
                bad.append((c, x, y, ra[: len(order)]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
