"""Liveability jobs against their reference SQL, plus hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from indikit.plans import liveability as lv
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (lv.liveability_rollup_from_tables, lv.LIVEABILITY_ROLLUP_SQL),
    (lv.liveability_rollup_chained_from_tables, lv.LIVEABILITY_ROLLUP_CHAINED_SQL),
    (lv.nbhd_code_correction_from_tables, lv.NBHD_CODE_CORRECTION_SQL),
    (lv.province_neighbourhoods_from_tables, lv.PROVINCE_NEIGHBOURHOODS_SQL),
    (lv.parent_region_lookup_from_tables, lv.PARENT_REGION_LOOKUP_SQL),
    (lv.liveability_by_municipality_from_tables, lv.LIVEABILITY_BY_MUNICIPALITY_SQL),
    (lv.liveability_by_municipality_chained_from_tables, lv.LIVEABILITY_BY_MUNICIPALITY_CHAINED_SQL),
    (lv.liveability_all_levels_from_tables, lv.LIVEABILITY_ALL_LEVELS_SQL),
    (lv.score_drop_reasons_from_tables, lv.SCORE_DROP_REASONS_SQL),
    (lv.score_null_profile_from_tables, lv.SCORE_NULL_PROFILE_SQL),
    (lv.neighbourhood_liveability_change_from_tables, lv.NEIGHBOURHOOD_LIVEABILITY_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duck(tables, sql))


def test_rollup_fixture(spark):
    # Invented rows: bu99 is corrected to BU01; BU01 and BU02 lie in North.
    scores = spark.createDataFrame(
        [("bu01", 2020, 4.0), ("BU02", 2020, 5.0), ("bu99", 2020, 6.0), ("BU02", 2020, None),
         ("XX01", 2020, 1.0), ("BU01", 2019, 9.0)],
        "bu_code string, jaar int, lbm double",
    ).withColumns({"fys": F.lit(None).cast("double"), "vrz": F.lit(1.0)})
    fixes = spark.createDataFrame([("BU99", "bu01", 1)], "buurt_code string, buurt_code_correctie string, sheet_row long")
    regions = spark.createDataFrame(
        [("BU01", "n", "GM1", "g", "North", "pv31", 1), ("BU02", "n", "GM1", "g", "North", "pv31", 2)],
        "bu_code string, bu_naam string, gm_code string, gm_naam string, corop_naam string, prov_code string, sheet_row long",
    )
    codes = spark.createDataFrame([("cr01", "North", "corop", "pv31", 1.0)],
                                  "code string, name string, level string, parent_code string, area_km2 double")
    out = lv.liveability_rollup(scores, fixes, regions, codes, years=[2020]).collect()
    got = {(r.indicator, r.geoitem, r.period): r.value for r in out}
    assert got == {("mo_10a", "cr01", 2020): 5.0, ("d_39a", "cr01", 2020): None, ("d_39aa", "cr01", 2020): 1.0}


def test_rollup_fails_without_members(spark):
    scores = spark.createDataFrame([("BU01", 2020, 4.0, 0.0, 0.0)], "bu_code string, jaar int, lbm double, fys double, vrz double")
    fixes = spark.createDataFrame([], "buurt_code string, buurt_code_correctie string, sheet_row long")
    regions = spark.createDataFrame(
        [("BU01", "n", "GM1", "g", "North", "pv20", 1)],
        "bu_code string, bu_naam string, gm_code string, gm_naam string, corop_naam string, prov_code string, sheet_row long",
    )
    codes = spark.createDataFrame([], "code string, name string, level string, parent_code string, area_km2 double")
    with pytest.raises(ValueError):
        lv.liveability_rollup(scores, fixes, regions, codes)


def test_latest_row_wins_for_duplicate_lookup_keys(spark):
    regions = spark.createDataFrame(
        [("BU01", "n", "GM1", "g", "North", "pv31", 1), ("BU01", "n", "GM2", "g", "South", "pv20", 5)],
        "bu_code string, bu_naam string, gm_code string, gm_naam string, corop_naam string, prov_code string, sheet_row long",
    )
    from indikit.operators.lookups import province_neighbourhoods

    assert province_neighbourhoods(regions, "pv31").count() == 0


def test_approx_counts_close_to_exact(spark, sf01):
    approx = {(r[0], r[1]): r[2] for r in lv.approx_scored_neighbourhoods_from_tables(spark, sf01).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(sf01, lv.APPROX_SCORED_NEIGHBOURHOODS_SQL)}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf01):
    import math

    out = lv.approx_score_quantiles_from_tables(spark, sf01).collect()
    rows = duck(sf01, f"with {lv._SCORE_CTES} select c.code, jaar, lbm from with_parents w "
                      "left join region_codes c on c.name = w.corop_naam where prov_code = 'pv31' and lbm is not null")
    groups: dict = {}
    for code, jaar, v in rows:
        groups.setdefault((code, jaar), []).append(v)
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.geoitem, r.jaar)])
        n = len(vals)
        assert r.n_values == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_chained_rollup_follows_whole_chain(spark):
    # Invented rows: OLD -> MID -> BU01 is a two-hop chain; C1 <-> C2 is a cycle.
    scores = spark.createDataFrame(
        [("old", 2020, 2.0), ("BU01", 2020, 4.0), ("c1", 2020, 8.0)], "bu_code string, jaar int, lbm double"
    ).withColumns({"fys": F.lit(1.0), "vrz": F.lit(1.0)})
    fixes = spark.createDataFrame(
        [("OLD", "mid", 1), ("MID", "BU01", 2), ("C1", "C2", 3), ("c2", "c1", 4)],
        "buurt_code string, buurt_code_correctie string, sheet_row long",
    )
    regions = spark.createDataFrame(
        [("BU01", "n", "GM1", "g", "North", "pv31", 1), ("C1", "n", "GM1", "g", "North", "pv31", 2)],
        "bu_code string, bu_naam string, gm_code string, gm_naam string, corop_naam string, prov_code string, "
        "sheet_row long",
    )
    codes = spark.createDataFrame([("cr37", "North")], "code string, name string")
    chained = {r.indicator: r.value for r in lv.liveability_rollup_chained(scores, fixes, regions, codes).collect()}
    one_hop = {r.indicator: r.value for r in lv.liveability_rollup(scores, fixes, regions, codes).collect()}
    # Chained: OLD reaches BU01 (2.0 and 4.0); C1 sits on a cycle, keeps its own code (8.0).
    assert chained["mo_10a"] == pytest.approx((2.0 + 4.0 + 8.0) / 3)
    # One hop: OLD stops at MID (unknown) and C1 becomes C2 (unknown): only 4.0 is kept.
    assert one_hop["mo_10a"] == pytest.approx(4.0)
