"""Changes between runs and the overview per region and year."""

from __future__ import annotations

import pytest

from indikit.plans import overview as ov

CASES = [
    (ov.publication_changes_from_tables, ov.PUBLICATION_CHANGES_SQL),
    (ov.region_year_overview_from_tables, ov.REGION_YEAR_OVERVIEW_SQL),
]
FACTS = "indicator string, geolevel string, geoitem string, period string, dims map<string,string>, value double, value_text string"


def test_changes_between_two_runs(spark):
    # Made-up rows: 2020 is repeated, 2021 has a new text, 2022 is gone, 2023 is new, 2024 differs past 6 decimals.
    row = lambda period, value, text=None, dims=None: ("x", "corop_id", "cr37", period, dims or {}, value, text)
    old = [row("2020", 1.0), row("2021", None, "a"), row("2022", 3.0), row("2024", 1.0, None, {"a": "1", "b": "2"})]
    new = [row("2020", 1.0), row("2020", 1.0), row("2021", None, "b"), row("2023", 3.0), row("2024", 1.00000001, None, {"b": "2", "a": "1"})]
    got = ov.publication_changes(spark.createDataFrame(new, FACTS), spark.createDataFrame(old, FACTS)).collect()
    assert [tuple(x) for x in got] == [("x", 1, 1, 1, 2)]


def test_overview_counts_copies_once(spark):
    # Made-up rows: one value twice, another year format, a month, and another region.
    row = lambda name, region, period, value, dims=None: (name, "corop_id", region, period, dims or {}, value, None)
    facts = [
        row("d_40a", "cr37", "2020", 10.0), row("d_40a", "cr37", "2020", 10.0), row("d_40a", "cr37", "2020", 40.0),
        row("mo_12d", "cr37", "2020JJ00", 5.0), row("mo_12d", "cr37", "m1y2021", 7.0), row("d_40a", "cr01", "2020", 1.0),
        row("mo_11b", "cr37", "2020", 61.0, {"dim_tevredenheid_1": "happy"}), row("K_1", "cr37", "2022", 1.0),
    ]
    (got,) = ov.region_year_overview(spark.createDataFrame(facts, FACTS)).collect()
    assert {k: v for k, v in got.asDict().items() if v is not None} == {"geoitem": "cr37", "year": 2020, "d_40a": 25.0, "mo_12d": 5.0, "happy": 61.0}
