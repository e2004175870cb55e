"""Order-free comparison of two result tables."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, absol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; doubles equal within tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, got.columns), rows_of(want, want.columns)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                ok = (x is None and y is None) or (
                    x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=absol))
            else:
                ok = x == y
            assert ok, f"column {col}: {x!r} != {y!r}\nrow {a}\nexpected {b}"
