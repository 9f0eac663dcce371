"""Files as they are delivered: original headers, wide tables, extensions in any case, odd numbers.

All file contents are made up for the test.
"""

import zipfile

import pytest

from indikit.functions.numbers import fraction_text, to_double, to_int_or_zero
from indikit.operators.graph import region_closure
from indikit.plans.survey import survey_files_to_shares
from indikit.sources.published import read_published


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12d", "1.5f", "NaN", "Infinity", "", "-", " 12.5 ", "-3", ".5", "1e3", None]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "k int, x string")
    got = rows.orderBy("k").select(to_double("x").alias("d"), to_int_or_zero("x").alias("i"), fraction_text("x").alias("f")).collect()
    assert [x.d for x in got] == [None] * 6 + [12.5, -3.0, 0.5, 1000.0, None]
    assert [x.i for x in got] == [0] * 6 + [12, -3, 0, 1000, 0]
    assert got[0].f is None


def test_cyclic_hierarchy_fails(spark):
    regions = spark.createDataFrame([("a", "b", "x"), ("b", "a", "x")], "code string, parent_code string, level string")
    with pytest.raises(ValueError, match="cycle"):
        region_closure(regions)


def _workbook(path, rows: str, styles: str = "", settings: str = "") -> None:
    """A workbook with one sheet, whose rows are given as XML."""
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook>{settings}<sheets><sheet name="Blad1" id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet><sheetData>{rows}</sheetData></worksheet>")
        if styles:
            zf.writestr("xl/styles.xml", f"<styleSheet>{styles}</styleSheet>")


def test_published_files_of_any_layout(spark, tmp_path):
    (tmp_path / "k_1.csv").write_text('period;dim_x;k_1;geoitem;geolevel\n2024;1;-61,4;nl00;nederland\n2025;1;"veel;\nmeer";nl00;nederland\n', encoding="utf-8")
    (tmp_path / "k_2.csv").write_text('geoitem,geolevel,period,k_2\npv31,prov_id,2024,"0,5"\npv31,prov_id,2024,"0,5"\npv31,prov_id,2025,\n', encoding="utf-8")
    got = sorted(((x.indicator, x.geoitem, x.period, x.dims, x.value, x.value_text) for x in read_published(spark, str(tmp_path)).collect()), key=str)
    assert got == [
        ("k_1", "nl00", "2024", {"dim_x": "1"}, -61.4, None),
        ("k_1", "nl00", "2025", {"dim_x": "1"}, None, "veel;\nmeer"),
        ("k_2", "pv31", "2024", {}, 0.5, None),
        ("k_2", "pv31", "2024", {}, 0.5, None),
        ("k_2", "pv31", "2025", {}, None, None),
    ]


def test_survey_files_in_both_header_orders(spark, tmp_path):
    codes = spark.createDataFrame([("pv31", "Heuvelland")], "code string, name string")
    (tmp_path / "a.csv").write_text('"Provincies";"Home satisfaction|So, so|2024"\n"Heuvelland";"12.7"\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text('"Home satisfaction|2024|Social rent|Very happy";"Nederland"\n"-";"Nederland"\n".";"Nederland"\n', encoding="utf-8")
    got = sorted((x.geoitem, x.dim_eigendom_1, x.dim_tevredenheid_1, x.period, x.mo_11b) for x in survey_files_to_shares(spark, str(tmp_path), codes).collect())
    assert got == [("nl00", "social_rent", "very_happy", "2024", 0), ("pv31", None, "so_so", "2024", 12)]
