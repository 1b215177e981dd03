"""Comparison of a job's rows with expected rows, keyed, with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _same(a, b, tol: float) -> bool:
    if not pd.isna(a) and not pd.isna(b) and a == b:
        return True
    if pd.isna(a) or pd.isna(b):
        return bool(pd.isna(a) and pd.isna(b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> None:
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert not got.duplicated(keys).any(), "duplicate keys in result"
    assert len(got) == len(exp), (len(got), len(exp))
    m = got.merge(exp, on=keys, how="outer", indicator=True, suffixes=("_got", "_exp"))
    missing = m[m["_merge"] != "both"]
    assert missing.empty, missing.head(10).to_string()
    for c in got.columns:
        if c in keys:
            continue
        bad = [i for i, (a, b) in enumerate(zip(m[c + "_got"], m[c + "_exp"])) if not _same(a, b, tol)]
        assert not bad, f"column {c} differs:\n" + m.iloc[bad[:5]].to_string()
