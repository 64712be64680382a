"""Comparison helpers for tests: DuckDB reference queries and tolerant frame equality."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["mirna_expression", "sample_meta", "mirna_catalog", "seq_corpus", "fasta_lines",
          "profile_lines", "fold_scores", "phys_properties", "pair_matrices", "reduced_alphabets"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(left: pd.DataFrame, right: pd.DataFrame, key: list[str], tol: float = 1e-9):
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    a = {tuple(_norm(v) for v in r[:len(key)]): r for r in rows_of(left, key + [c for c in cols if c not in key])}
    b = {tuple(_norm(v) for v in r[:len(key)]): r for r in rows_of(right, key + [c for c in cols if c not in key])}
    assert len(a) == len(left), "duplicate keys on the left"
    assert len(b) == len(right), "duplicate keys on the right"
    assert a.keys() == b.keys(), (sorted(a.keys() - b.keys())[:5], sorted(b.keys() - a.keys())[:5])
    bad = [(k, a[k], b[k]) for k in a if not _close(a[k], b[k], tol)]
    assert not bad, bad[:5]
