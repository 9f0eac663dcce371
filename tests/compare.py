"""Multiset comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):+.4f}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, float) != isinstance(b, float) and a is not None and b is not None:
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected) -> None:
    a = sorted((tuple(_norm(v) for v in tuple(r)) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in tuple(r)) for r in expected), key=_sort_key)
    if len(a) != len(e):
        raise AssertionError(f"{len(a)} actual rows vs {len(e)} expected; first actual {a[:3]}; first expected {e[:3]}")
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_same(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"row differs: actual {ra} expected {re_}")
