"""Fact table, profile, publishing and rendering."""

from __future__ import annotations

import csv
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indikit.plans import facts as fc
from indikit.session import scratch_dir
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (fc.indicator_fact_table_from_tables, fc.INDICATOR_FACT_TABLE_SQL),
    (fc.indicator_profile_from_tables, fc.INDICATOR_PROFILE_SQL),
    (fc.publish_indicator_files_from_tables, fc.PUBLISH_INDICATOR_FILES_SQL),
    (fc.duplicate_row_report_from_tables, fc.DUPLICATE_ROW_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def test_render_matches_python(spark, sf01):
    rows = fc.decimal_comma_render_from_tables(spark, sf01).collect()
    assert rows
    for r in rows:
        if r.value is None:
            assert r.text is None and r.short_text is None
            continue
        assert r.text.replace(",", ".") == repr(r.value).replace("e", "E") or float(r.text.replace(",", ".")) == r.value
        assert "E" not in r.text and "e" not in r.text and "." not in r.text
        assert r.short_text == f"{r.value:.1f}".replace(".", ",")


@pytest.mark.parametrize(
    "value,text",
    [(3.0, "3,0"), (0.00012, "0,00012"), (-15.5, "-15,5"), (1532.0, "1532,0"), (1e22, "10000000000000000000000,0"),
     (0.1 + 0.2, "0,30000000000000004"), (-0.0001, "-0,0001")],
)
def test_shortest_text(spark, value, text):
    from indikit.functions.numbers import decimal_comma_text

    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(decimal_comma_text("v")).first()[0] == text


@pytest.mark.parametrize("value", [0.25, 0.35, -0.04, 2.45, 37.5, 1234567.25, -0.05])
def test_one_decimal_matches_python_format(spark, value):
    from indikit.functions.numbers import one_decimal_comma

    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(one_decimal_comma("v")).first()[0] == f"{value:.1f}".replace(".", ",")


def test_replace_indicators(spark):
    schema = ("indicator string, geolevel string, geoitem string, period string, dims map<string,string>, "
              "value double, value_text string")
    stored = spark.createDataFrame([("a", "l", "g", "1", {}, 1.0, None), ("b", "l", "g", "1", {}, 2.0, None),
                                    ("b", "l", "g", "1", {}, 2.0, None)], schema)
    batch = spark.createDataFrame([("a", "l", "g", "2", {}, 5.0, None)], schema)
    once = fc.replace_indicators(stored, batch)
    twice = fc.replace_indicators(once, batch)
    expected = [("a", "l", "g", "2", {}, 5.0, None), ("b", "l", "g", "1", {}, 2.0, None), ("b", "l", "g", "1", {}, 2.0, None)]
    assert_same_rows(once.collect(), expected)
    assert_same_rows(twice.collect(), expected)
    path = scratch_dir(spark, "merge-test")
    local = path.removeprefix("file:")
    fc.write_fact_table(stored, path)
    first = os.path.join(local, "version=0")
    before = {d: sorted(os.listdir(os.path.join(first, d))) for d in ("indicator=a", "indicator=b")}
    fc.merge_into_fact_table(batch, path)
    fc.merge_into_fact_table(batch, path)
    # Earlier files are kept as they were, the replaced indicator's included.
    assert {d: sorted(os.listdir(os.path.join(first, d))) for d in before} == before
    assert sorted(d for d in os.listdir(local) if d.startswith("version=")) == ["version=0", "version=1", "version=2"]
    assert_same_rows(fc.read_fact_table(spark, path).collect(), expected)


def _published_measure(text):
    """A measure as read back: empty is None, a decimal-comma or point number a float, else text."""
    if text is None or text == "":
        return None
    if re.fullmatch(r"[+-]?[0-9]+([.,][0-9]*)?", text):
        return float(text.replace(",", "."))
    return text


@settings(max_examples=12, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=300))
def test_rendered_numbers_read_back_exactly(spark, values):
    from indikit.functions.numbers import decimal_comma_text

    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", decimal_comma_text("v").alias("t")).collect():
        assert "e" not in r.t.lower() and r.t.count(",") == 1 and "." not in r.t
        assert float(r.t.replace(",", ".")) == r.v


def test_full_run_names_files_and_headers_by_published_code(spark, sf001):
    out = scratch_dir(spark, "test-catalog")
    report = {x.indicator: x for x in fc.indicator_catalog(spark, sf001, out, fc.PUBLISHED_CODES).collect()}
    headers = {
        "mo_10a": "geoitem;geolevel;period;MO_10a", "d_39a": "geoitem;geolevel;period;D_39a", "d_39aa": "geoitem;geolevel;period;D_39aa",
        "d_40a": "geoitem;geolevel;period;d_40a", "d_40b": "geoitem;geolevel;period;d_40b", "d_41a": "geoitem;geolevel;period;d_41a",
        "mo_11a": "geoitem;geolevel;mo_11a;period", "mo_11b": "geoitem;MO_11b;dim_tevredenheid_1;period;geolevel",
        "mo_12d": "geoitem;period;mo_12d;geolevel",
    }
    folder = out.removeprefix("file:")
    assert sorted(x for x in os.listdir(folder) if x.endswith(".csv")) == sorted(x.file_name for x in report.values())
    for indicator, row in report.items():
        assert row.header == headers.get(indicator, f"geoitem;geolevel;period;{indicator}")
        assert row.file_name == fc.PUBLISHED_CODES.get(indicator, indicator) + ".csv"
        with open(os.path.join(folder, row.file_name), encoding="utf-8", newline="") as file:
            records = list(csv.reader(file, delimiter=";"))
        assert ";".join(records[0]) == row.header and len(records) == row.data_rows + 1
        if indicator == "d_41a":
            assert all(re.fullmatch(r"-?[0-9]+,[0-9]", x[-1]) for x in records[1:])
