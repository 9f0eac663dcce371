"""Correction chains and region ancestors against SQL and a brute-force walk."""

from __future__ import annotations

import pytest

from indikit.plans import regions as rg
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_ancestors_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(rg.region_ancestors_from_tables(spark, tables).collect(), duck(tables, rg.REGION_ANCESTORS_SQL))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_chains_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(rg.code_fix_chains_from_tables(spark, tables).collect(), duck(tables, rg.CODE_FIX_CHAINS_SQL))


def brute_force(fixes):
    latest = {}
    for src, dst, row in sorted(fixes, key=lambda r: r[2]):
        latest[src.upper()] = dst.upper()
    out = {}
    for start in latest:
        seen, cur, hops = [start], start, 0
        while cur in latest:
            nxt = latest[cur]
            hops += 1
            if nxt == cur:
                out[start] = (cur, hops)
                break
            if nxt in seen:
                out[start] = (None, len(set(seen)))
                break
            seen.append(nxt)
            cur = nxt
        else:
            out[start] = (cur, hops)
    return out


def test_chains_odd_cases(spark):
    # Invented corrections: a chain, a self-map, a two-cycle, a lasso, mixed case and a
    # repeated key where the later row wins.
    fixes = [("a", "B", 1), ("b", "c", 2), ("S", "s", 3), ("X", "Y", 4), ("Y", "X", 5),
             ("L", "M", 6), ("M", "N", 7), ("N", "M", 8), ("r", "q", 9), ("R", "Z", 10)]
    df = spark.createDataFrame(fixes, "buurt_code string, buurt_code_correctie string, sheet_row long")
    got = {r.buurt_code: (r.final_code, r.hops) for r in rg.code_fix_chains(df).collect()}
    assert got == brute_force(fixes)
    assert got["A"] == ("C", 2) and got["S"] == ("S", 1) and got["X"] == (None, 2) and got["L"] == (None, 3)
