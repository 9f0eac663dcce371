"""Release of reviewed form values, and rows counted while a run goes on."""

import pytest

from indikit.operators.checks import SensitiveColumnWarning
from indikit.operators.stages import StageCounts
from indikit.plans import construction, facts, forms, liveability, release
from indikit.session import read_table


def test_only_reviewed_values_of_clean_files_are_published(spark, tmp_path):
    # Made-up form rows.
    row = lambda file, line, code, value, check, steward=None, day="1-2-2024": (file, line, code, value, day, None, check, steward)
    rows = [
        row("a", 1, "K_1", "5", "WAAR"), row("a", 1, "K_1", "5", "WAAR"), row("a", 2, "K_1", "6", "WAAR"), row("a", 3, "K_2", "7", None),
        row("a", 4, "K_2", "8", "WAAR"), row("b", 1, "K_1", "9", "WAAR"), row("b", 2, None, None, None, "someone"), row("a", 5, "K_3", "x;y", "waar"),
    ]
    table = spark.createDataFrame(rows, "source_file string, line_no int, indicator_nr string, invoerveld string, datum_van_invoer string, peildatum string, check_1 string, operationeel_databewaker string")
    with pytest.warns(SensitiveColumnWarning, match="^b: not released"):
        values = release.release_forms(table, str(tmp_path / "out"), str(tmp_path / "held")).collect()
    assert sorted((x.source_file, x.indicator_nr, x.value, x.status) for x in values) == [
        ("a", "K_1", "5", "released"), ("a", "K_2", "7", "not_checked"), ("a", "K_3", "x;y", "not_checked"), ("b", "K_1", "9", "steward_data"),
    ]
    assert [x.name for x in (tmp_path / "out").glob("*.csv")] == ["K_1.csv"]
    held = spark.read.parquet(str(tmp_path / "held"))
    assert held.count() == 3 and "someone" not in str(held.collect())


def test_released_and_held_values_are_the_form_indicators(spark, sf01):
    entries = read_table(spark, sf01, "form_entries")
    columns = ["source_file", "indicator_nr", "period", "value"]
    values, plain = release.reviewed_values(entries).select(columns), forms.form_indicators(entries).select(columns)
    assert values.exceptAll(plain).isEmpty() and plain.exceptAll(values).isEmpty()


def test_stage_counts(spark):
    counts = StageCounts()
    rows = counts.watch("p")("source", spark.range(100).repartition(5))
    rows = counts.watch("p")("even", rows.filter("id % 2 = 0"))
    counts.watch("p")("none", rows.filter("id < 0")).collect()
    assert [tuple(x) for x in counts.accounting(spark).collect()] == [("p", "even", 100, 50), ("p", "none", 50, 0)]


def test_row_accounting_of_the_full_run(spark, sf01):
    got = {(x.pipeline, x.stage): (x.rows_in, x.rows_out) for x in release.run_row_accounting_from_tables(spark, sf01).collect()}
    table = lambda name: read_table(spark, sf01, name)
    members = liveability.province_scores(table("nbhd_scores"), table("code_fixes"), table("nbhd_regions"))
    assert got["liveability", "province"] == (table("nbhd_scores").count(), members.count())
    assert got["liveability", "years"][1] == members.filter(members.jaar.isin(list(liveability.ROLLUP_YEARS))).count()
    assert got["projects", "kpis"][1] == construction.construction_kpis(table("projects"), table("source_files")).count()
    assert got["forms", "first"][1] == forms.form_indicators(table("form_entries")).count()
    assert got["fact_table", "publish"][1] == facts.indicator_fact_table_from_tables(spark, sf01).count()
    assert len(got) == 14
