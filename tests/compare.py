"""Row-set comparison of a Spark result with a pandas or DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9, abs_=1e-9):
    """Same columns, same rows (matched by key), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    cols = list(actual.columns)
    a = {tuple(_norm(v) for v in r[:len(keys)]): r
         for r in rows_of(actual, keys + [c for c in cols if c not in keys])}
    e = {tuple(_norm(v) for v in r[:len(keys)]): r
         for r in rows_of(expected, keys + [c for c in cols if c not in keys])}
    assert len(a) == len(actual), "duplicate keys in actual"
    assert set(a) == set(e), (sorted(set(a) - set(e), key=_key)[:5],
                              sorted(set(e) - set(a), key=_key)[:5])
    for k, ra in a.items():
        re_ = e[k]
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (k, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (k, ra, re_)
            else:
                assert x == y, (k, ra, re_)
