"""Building beside population, and similar neighbourhoods."""

from __future__ import annotations

import pytest

from indikit.plans import comparison as cp
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (cp.dwellings_and_population_from_tables, cp.DWELLINGS_AND_POPULATION_SQL),
    (cp.similar_neighbourhoods_from_tables, cp.SIMILAR_NEIGHBOURHOODS_SQL),
]
SCORES = "bu_code string, jaar int, lbm double, won double, fys double, soc double, onv double, vrz double"
REGIONS = "bu_code string, bu_naam string, gm_code string, gm_naam string, corop_naam string, prov_code string, sheet_row int"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    rows = job(spark, tables).collect()
    assert rows
    assert_same_rows(rows, duck(tables, sql))


def test_names_and_missing_years(spark):
    # Made-up municipalities.
    projects = spark.createDataFrame(
        [(" Oost-Dorp", "a", 10, 3), ("oost dorp", "a", 5, None), ("Oost Dorp", "b", None, None), ("West", "b", 1, 0), (None, "b", 9, 0)],
        "gemeente string, source_file string, aantal_toevoegingen long, aantal_onttrekkingen long")
    files = spark.createDataFrame([("a", "2020"), ("b", "2021")], "source_file string, period string")
    records = spark.createDataFrame(
        [(1, "Oost-Dorp (GM)", "2019JJ00", 900.0, None), (2, "OOST-DORP (gm)", "2020", 1000.0, None), (3, "West (GM)", "2021JJ00", 0.0, None)],
        "ID long, RegioS string, Perioden string, BevolkingAanHetEindeVanDePeriode_15 double, fetched_at timestamp")
    got = cp.dwellings_and_population(projects, files, records).collect()
    assert_same_rows(got, [("oost dorp", 2020, 12, 1000.0, 100.0, 12.0), ("oost dorp", 2021, 0, None, None, None), ("west", 2021, 1, 0.0, None, None)])


def test_ties_copies_and_small_blocks(spark, monkeypatch):
    # Made-up scores: B, C and D are equally far from A, E has no score for one theme, F is unknown.
    row = lambda code, won, lbm=1.0, vrz=0.0: (code, 2024, lbm, won, 0.0, 0.0, 0.0, vrz)
    scores = [row("A", 0.0), row("A", 2.0, None), row("D", 2.0, 4.0), row("C", 0.0, None), row("b", 0.0), row("E", 1.0, vrz=None), row("F", 1.0), row("G", 9.0)]
    regions = [(x, x, "gm1", "x", "y", "pv31" if x == "A" else "pv20", k) for k, x in enumerate("ABCDEG")]
    fixes = spark.createDataFrame([], "buurt_code string, buurt_code_correctie string, sheet_row int")
    args = spark.createDataFrame(scores, SCORES), fixes, spark.createDataFrame(regions, REGIONS)
    wanted = [("A", 1, "B", 1.0, 0.0), ("A", 2, "C", 1.0, None), ("A", 3, "D", 1.0, 3.0), ("A", 4, "G", 8.0, 0.0)]
    assert_same_rows(cp.similar_neighbourhoods(*args).collect(), wanted)
    monkeypatch.setattr(cp, "ROWS_TOGETHER", 2)
    assert_same_rows(cp.similar_neighbourhoods(*args, k=2).collect(), wanted[:2])


def test_many_neighbourhoods_with_the_same_scores(spark):
    # Made-up scores: all but the last are alike.
    codes = [f"B{k:02}" for k in range(40)]
    scores = [(x, 2024, float(k), 0.5, 0.0, 0.0, 0.0, 1.0 if x == "B39" else 0.0) for k, x in enumerate(codes)]
    regions = [(x, x, "gm1", "x", "y", "pv31" if x in ("B00", "B20", "B39") else "pv20", k) for k, x in enumerate(codes)]
    fixes = spark.createDataFrame([], "buurt_code string, buurt_code_correctie string, sheet_row int")
    got = cp.similar_neighbourhoods(spark.createDataFrame(scores, SCORES), fixes, spark.createDataFrame(regions, REGIONS), k=2).collect()
    assert_same_rows(got, [("B00", 1, "B01", 0.0, 1.0), ("B00", 2, "B02", 0.0, 2.0), ("B20", 1, "B00", 0.0, -20.0),
                           ("B20", 2, "B01", 0.0, -19.0), ("B39", 1, "B00", 1.0, -39.0), ("B39", 2, "B01", 1.0, -38.0)])
