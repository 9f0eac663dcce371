"""Survey cross-tab and year-grid jobs against reference SQL and hand-built cases."""

from __future__ import annotations

import pytest

from indikit.plans import survey as sv
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (sv.survey_satisfaction_shares_from_tables, sv.SURVEY_SATISFACTION_SHARES_SQL),
    (sv.survey_tenure_shares_from_tables, sv.SURVEY_TENURE_SHARES_SQL),
    (sv.survey_year_grid_from_tables, sv.SURVEY_YEAR_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def test_cross_tab_fixture(spark):
    df = spark.createDataFrame(
        [("North", "41.9", ".", "-", "", None)],
        "regio string, `Sat__very_happy__2021` string, `Sat__so_so__2021` string, `Sat__unhappy__2021` string, "
        "`Sat__unhappy__2024` string, `Sat__happy__2024` string",
    )
    codes = spark.createDataFrame([], "code string, name string, level string, parent_code string, area_km2 double")
    out = sv.survey_satisfaction_shares(df, codes).collect()
    got = sorted((r.dim_tevredenheid_1, r.period, r.mo_11b) for r in out)
    assert got == [("happy", "2024", 0), ("so_so", "2021", 0), ("unhappy", "2024", 0), ("very_happy", "2021", 41)]


def test_year_grid_fixture(spark):
    cells = [(0, 1, "2012"), (0, 2, "2015"), (0, 3, "jaar 2018"), (1, 0, "Happy"), (1, 1, "0.5"), (1, 2, "x"),
             (1, 3, "0.75"), (2, 0, "Note"), (7, 0, "Bron")]
    df = spark.createDataFrame([("enquete_a.xlsx", "Tabel 1", r, c, v) for r, c, v in cells],
                               "source_file string, sheet string, row_no int, col_no int, value string")
    got = sorted((r.category, r.year, r.value) for r in sv.year_grid_to_long(df, n_rows=3).collect())
    assert got == [("Happy", 2012, 50.0), ("Happy", 2015, None), ("Note", 2012, None), ("Note", 2015, None)]
