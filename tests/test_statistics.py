"""Statistics-record jobs against reference SQL and the hand-built fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from indikit.plans import statistics as st
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (st.stat_name_cleaning_from_tables, st.STAT_NAME_CLEANING_SQL),
    (st.stat_region_selection_from_tables, st.STAT_REGION_SELECTION_SQL),
    (st.area_per_thousand_from_tables, st.AREA_PER_THOUSAND_SQL),
    (st.population_whole_years_from_tables, st.POPULATION_WHOLE_YEARS_SQL),
    (st.area_per_thousand_all_regions_from_tables, st.AREA_PER_THOUSAND_ALL_REGIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def test_area_fixture(spark):
    t = dt.datetime(2026, 1, 1)
    # Invented records: one whole year, a month, a null population, another level, the country.
    records = spark.createDataFrame(
        [(1, "Noord-Heuvelland (CR)", "2023", 250000.0, None, None, t),
         (2, "Noord-Heuvelland (CR)", "2023 januari", 249000.0, None, None, t),
         (3, "Noord-Heuvelland (CR)", "2024JJ00", None, None, None, t),
         (4, "Noord-Heuvelland (PV)", "2023", 900000.0, None, None, t),
         (5, "Nederland", "2023", 16000000.0, None, None, t)],
        "ID long, RegioS string, Perioden string, BevolkingAanHetEindeVanDePeriode_15 double, "
        "LevendGeborenen_21 double, Overledenen_37 double, fetched_at timestamp_ntz",
    )
    codes = spark.createDataFrame([("cr37", "Noord-Heuvelland", "corop", None, 500.0), ("nl00", "Nederland", "land", None, 40000.0)],
                                  "code string, name string, level string, parent_code string, area_km2 double")
    got = sorted((r.geoitem, r.period, r.mo_12d, r.geolevel) for r in st.area_per_thousand(records, codes).collect())
    assert got == [("cr37", "2023", 2.0, "corop_id"), ("nl00", "2023", 2.5, "nederland")]


def test_missing_population_column_fails(spark):
    df = spark.createDataFrame([(1, "Nederland", "2023")], "ID long, RegioS string, Perioden string")
    with pytest.raises(KeyError):
        st.area_per_thousand(df, df)
