"""Construction KPI jobs against reference SQL and the hand-built fixture."""

from __future__ import annotations

import pytest

from indikit.plans import construction as cn
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (cn.construction_kpis_from_tables, cn.CONSTRUCTION_KPIS_SQL),
    (cn.construction_all_regions_from_tables, cn.CONSTRUCTION_ALL_REGIONS_SQL),
    (cn.construction_by_municipality_from_tables, cn.CONSTRUCTION_BY_MUNICIPALITY_SQL),
    (cn.construction_by_price_class_from_tables, cn.CONSTRUCTION_BY_PRICE_CLASS_SQL),
    (cn.construction_series_from_tables, cn.CONSTRUCTION_SERIES_SQL),
    (cn.project_row_checks_from_tables, cn.PROJECT_ROW_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def _projects(spark, rows):
    return spark.createDataFrame(
        [(i, "f.xlsx", None, corop, None, add, rem, None, cls, None, None, None) for i, (corop, cls, add, rem) in enumerate(rows)],
        "plan_id long, source_file string, gemeente string, corop string, soort string, aantal_toevoegingen long, "
        "aantal_onttrekkingen long, huur_koop string, prijsklasse string, woningtype string, locatie string, toelichting string",
    )


def test_kpi_fixture(spark):
    # Invented rows: North has an affordable and an expensive row, South a surplus of
    # removals, East one affordable row with nothing added.
    projects = _projects(spark, [
        ("Noord", "Goedkope sociale huur", 30, 5), ("Noord", "Dure koop", 50, 10),
        ("Zuid", "Dure koop", 10, 25), ("Oost", "Goedkope sociale huur", 0, None),
    ])
    files = spark.createDataFrame([("f.xlsx", "projects", 2024)], "source_file string, kind string, period int")
    out = cn.construction_kpis(projects, files, regions={"Noord": "n", "Zuid": "s", "Oost": "e"}).collect()
    got = {(r.indicator, r.geoitem): r.value for r in out}
    assert got == {
        ("d_40a", "n"): 80.0, ("d_40b", "n"): 65.0, ("d_41a", "n"): 37.5,
        ("d_40a", "s"): 10.0, ("d_40b", "s"): -15.0,
        ("d_40a", "e"): 0.0, ("d_40b", "e"): 0.0, ("d_41a", "e"): None,
    }


def test_series_is_ordered(spark, sf01):
    rows = cn.construction_series_from_tables(spark, sf01).collect()
    keys = [(r.geoitem is None, r.geoitem or "", r.period is None, r.period or 0) for r in rows]
    assert keys == sorted(keys)


def test_approx_plans_close_to_exact(spark, sf01):
    approx = {(r[0], r[1]): r[2] for r in cn.approx_distinct_plans_from_tables(spark, sf01).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(sf01, cn.APPROX_DISTINCT_PLANS_EXACT_SQL)}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.02 * n
