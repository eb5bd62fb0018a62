"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table under ``root`` registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_value(a, b, rel: float = 1e-7, abs_: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame,
                        key: list[str] | None = None) -> None:
    """Same columns in the same order and the same rows as a multiset."""
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ:\n{list(actual.columns)}\n{list(expected.columns)}")
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    cols = list(actual.columns)
    order = key or cols
    idx = [cols.index(k) for k in order]
    a = sorted(_rows(actual, cols), key=lambda r: _key(tuple(r[i] for i in idx)))
    e = sorted(_rows(expected, cols), key=lambda r: _key(tuple(r[i] for i in idx)))
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if not same_value(x, y):
                bad.append((c, ra[idx[0]], x, y))
    assert not bad, f"{len(bad)} cells differ, first: {bad[:5]}"


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame as pandas with plain Python objects."""
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame.from_records(rows, columns=df.columns) if rows else pd.DataFrame(
        columns=df.columns)
