"""Repeated-row and null profiles against counts taken in Python, and the size check before broadcasts."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from indikit.operators.profiles import null_profile, repeated_rows

SCHEMA = "a string, b string, x double, n bigint"
# Invented rows: values that differ only in where their nulls sit, copies, signed zeros,
# and a row repeated many times (a hot group).
ODD_ROWS = [
    (None, "a", 1.0, 1), ("a", None, 1.0, 1), ("a", None, 1.0, 1),
    ("k", "k", 0.0, 2), ("k", "k", -0.0, 2),
    ("u", "v", None, None), ("u", "v", None, None), ("u", "v", None, 3),
    ("s", "s", 2.5, 4),
] + [("hot", "hot", 9.0, 9)] * 40


def _python_counts(rows, ignore_idx=()):
    keys = [tuple(0.0 if v == 0.0 and isinstance(v, float) else v for i, v in enumerate(r) if i not in ignore_idx)
            for r in rows]
    return len(keys), len(set(keys))


def test_repeated_rows_odd_rows(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    got = repeated_rows(df).collect()[0]
    n, d = _python_counts(ODD_ROWS)
    assert (got.n_rows, got.n_distinct, got.n_extra) == (n, d, n - d)


def test_repeated_rows_ignores_columns(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    got = repeated_rows(df, ignore=["n"]).collect()[0]
    n, d = _python_counts(ODD_ROWS, ignore_idx=(3,))
    assert (got.n_rows, got.n_distinct) == (n, d)


def test_repeated_rows_empty(spark):
    got = repeated_rows(spark.createDataFrame([], SCHEMA)).collect()[0]
    assert (got.n_rows, got.n_distinct, got.n_extra) == (0, 0, 0)


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
@pytest.mark.parametrize("table,key", [("projects", ["plan_id"]), ("form_entries", ["source_file", "line_no"])])
def test_copy_key_counts_whole_rows(spark, request, folder, table, key):
    df = spark.read.parquet(os.path.join(request.getfixturevalue(folder), f"{table}.parquet"))
    by_key = repeated_rows(df, copy_key=key).collect()[0]
    by_row = repeated_rows(df).collect()[0]
    rows = [tuple(r) for r in df.collect()]
    assert (by_key.n_rows, by_key.n_distinct) == (by_row.n_rows, by_row.n_distinct) == (len(rows), len(set(rows)))


def test_null_profile(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    got = {r.a: r for r in null_profile(df, "a", ["b", "x"]).collect()}
    assert got["a"].n_rows == 2 and got["a"].null_b == 2 and got["a"].null_x == 0
    assert got[None].n_rows == 1 and got[None].null_b == 0
    assert got["u"].null_x == 3


def test_bounded_broadcast_checks_size(spark):
    from indikit.operators.lookups import bounded_broadcast

    small = spark.range(10)
    assert "strategy=broadcast" in _plan(spark.range(1000).join(bounded_broadcast(small, 10), "id"))
    big = spark.range(11)
    assert "strategy=broadcast" not in _plan(spark.range(1000).join(bounded_broadcast(big, 10), "id"))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue()


def test_rows_are_compared_without_shuffling_their_texts(spark):
    from indikit.operators.profiles import repeated_rows

    long = "x" * 1000
    rows = [("a", None, long), (None, "a", long), ("a", None, long), ("a", "", long), ("", "a", long)]
    report = repeated_rows(spark.createDataFrame(rows, "p string, q string, note string"))
    assert tuple(report.first()) == (5, 4, 1)
    shuffled = [x for x in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert shuffled and not any("note" in x for x in shuffled)
