"""Form export jobs against reference SQL and the hand-built fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from indikit.plans import forms as fm
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (fm.form_indicators_from_tables, fm.FORM_INDICATORS_SQL),
    (fm.form_period_labels_from_tables, fm.FORM_PERIOD_LABELS_SQL),
    (fm.form_row_quarantine_from_tables, fm.FORM_ROW_QUARANTINE_SQL),
    (fm.steward_column_audit_from_tables, fm.STEWARD_COLUMN_AUDIT_SQL),
    (fm.form_wide_pivot_from_tables, fm.FORM_WIDE_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


SCHEMA = "source_file string, line_no int, indicator_nr string, invoerveld string, datum_van_invoer string, peildatum string"
# Invented form rows: K1 has a null value first, K2 an override date, K3 an invalid override.
ROWS = [
    ("a", 1, "K1", None, "2-6-2025", None),
    ("a", 2, "K1", "5", "3-6-2025", None),
    ("a", 3, "K1", "9", "4-6-2025", None),
    ("a", 4, "K2", "no", "10-6-2025", "19-5-2025"),
    ("a", 5, "K3", "7", "1-6-2025", "unknown"),
    ("b", 1, "K1", "6", "30-6-2025", None),
]


def test_first_value_fixture(spark):
    out = fm.form_indicators(spark.createDataFrame(ROWS, SCHEMA)).collect()
    got = sorted((r.source_file, r.indicator_nr, r.period, r.value) for r in out)
    assert got == [("a", "K1", "m6y2025", "5"), ("a", "K2", "m5y2025", "no"), ("b", "K1", "m6y2025", "6")]


def test_quarantine_fixture(spark):
    out = fm.form_row_quarantine(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted((r.source_file, r.line_no, r.reason) for r in out) == [("a", 1, "no_value"), ("a", 5, "bad_override_date")]


@pytest.mark.parametrize(
    "text,expected",
    [("2-6-2025", dt.date(2025, 6, 2)), ("02-06-2025", dt.date(2025, 6, 2)), ("2025-06-02", None),
     ("31-2-2025", None), (" 2-6-2025", None), ("  ", None), ("onbekend", None)],
)
def test_date_rules(spark, text, expected):
    df = spark.createDataFrame([("f", 1, "K", "1", text, None)], SCHEMA)
    assert fm.form_period_labels(df).collect()[0].ref_date == expected


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("f", 1, "K", "1")], "source_file string, line_no int, indicator_nr string, invoerveld string")
    with pytest.raises(KeyError):
        fm.form_indicators(df)


def test_steward_column_dropped_with_warning(spark):
    # Made-up steward handle for the test.
    df = spark.createDataFrame([("f", 1, "K", "1", "1-1-2025", None, "someone")], SCHEMA + ", operationeel_databewaker string")
    with pytest.warns(UserWarning):
        out = fm.form_indicators(df)
    assert "operationeel_databewaker" not in out.columns
