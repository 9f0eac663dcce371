"""Reports over whole indicator tables: what a new run changes, and indicators side by side.

Both reduce the long fact table with partially aggregating groupings only, so a run with many
repeated rows shuffles each distinct row once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.plans.facts import FACT_INPUTS, INDICATOR_FACT_TABLE_SQL, as_facts, complete_facts, fact_parts
from indikit.plans.liveability import ROLLUP_YEARS
from indikit.plans.shortage import (
    NATIONAL_SHORTAGE,
    SHORTAGE_COUNT_SHEET_SQL,
    SHORTAGE_FRACTION_SHEETS_SQL,
    SHORTAGE_NEED_SHEET_SQL,
    housing_shortage_series,
)
from indikit.session import read_table

# The last publication: what had arrived before this moment, and its liveability years.
LAST_PUBLISHED = "2026-05-06 00:00:00"
LAST_PUBLISHED_YEARS = (2014, 2016, 2018, 2020, 2022)
# Column by which each input tells when a row (or, in the manifest, a file) arrived.
ARRIVAL_COLUMNS = {"source_files": "delivered_at", "form_entries": "received_at", "stat_records": "fetched_at"}

OVERVIEW_REGIONS = ("cr37", "cr38", "cr39", "nl00")
OVERVIEW_INDICATORS = ("mo_10a", "d_39a", "d_39aa", "mo_11a", "mo_12d", "d_40a", "d_40b", "d_41a")
# Answers of the satisfaction indicator (mo_11b), each a column of its own.
OVERVIEW_ANSWERS = ("very_happy", "happy", "so_so", "unhappy", "very_unhappy")


def arrived_before(tables: Mapping[str, DataFrame], moment: str) -> dict[str, DataFrame]:
    """The tables as they were at ``moment``: rows, and files of the manifest, that arrived earlier."""
    return {
        name: table.filter(F.col(ARRIVAL_COLUMNS[name]) < F.lit(moment).cast("timestamp")) if name in ARRIVAL_COLUMNS else table
        for name, table in tables.items()
    }


def publication_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per indicator, how many keys a new run adds, removes, changes and leaves as they were.

    A key is indicator, level, region, period and dims; its content is the set of its distinct values
    (to 6 decimals) and texts, so repeated rows never count as a change.
    """
    key = ["indicator", "geolevel", "geoitem", "period", "dims"]

    def side(facts: DataFrame, is_new: bool) -> DataFrame:
        return facts.select(
            *key[:-1], F.array_sort(F.map_entries("dims")).alias("dims"), F.round("value", 6).alias("value"), "value_text",
            F.lit(is_new).alias("in_new"), F.lit(not is_new).alias("in_old"),
        )

    contents = side(new, True).unionByName(side(old, False)).groupBy(*key, "value", "value_text").agg(
        F.bool_or("in_new").alias("in_new"), F.bool_or("in_old").alias("in_old")
    )
    keys = contents.groupBy(*key).agg(
        F.bool_or("in_new").alias("in_new"), F.bool_or("in_old").alias("in_old"),
        F.bool_and(F.col("in_new") & F.col("in_old")).alias("same"),
    )
    return keys.groupBy("indicator").agg(
        F.count_if(~F.col("in_old")).alias("added"),
        F.count_if(~F.col("in_new")).alias("removed"),
        F.count_if(F.col("in_new") & F.col("in_old") & ~F.col("same")).alias("changed"),
        F.count_if("same").alias("unchanged"),
    )


def region_year_overview(facts: DataFrame, regions: Sequence[str] = OVERVIEW_REGIONS) -> DataFrame:
    """One row per region and year with a column for each yearly indicator and satisfaction answer.

    Years are periods like ``2023`` and ``2023JJ00``; other periods are left out. A cell is the mean of
    the distinct values there, so copies never weigh double, and null without any.
    """
    answer = F.when(F.col("indicator") == "mo_11b", F.try_element_at("dims", F.lit("dim_tevredenheid_1")))
    named = F.when(F.col("indicator").isin(list(OVERVIEW_INDICATORS)), F.col("indicator"))
    columns = [*OVERVIEW_INDICATORS, *OVERVIEW_ANSWERS]
    cells = (
        facts.filter(F.col("geoitem").isin(list(regions)) & F.col("period").rlike("^[0-9]{4}(JJ00)?$") & F.col("value").isNotNull())
        .select("geoitem", F.substring("period", 1, 4).cast("int").alias("year"), F.coalesce(named, answer).alias("name"), "value")
        .filter(F.col("name").isin(columns))
        .distinct()
    )
    return cells.groupBy("geoitem", "year").agg(*[F.avg(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in columns])


# --- entries over a folder of named parquet tables -------------------------------


def publication_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a run over all rows changes against the run of the last publication."""
    tables = {name: read_table(spark, tables_dir, name) for name in FACT_INPUTS}
    new = fact_parts(*tables.values(), years=ROLLUP_YEARS)
    old = fact_parts(*arrived_before(tables, LAST_PUBLISHED).values(), years=LAST_PUBLISHED_YEARS)
    return publication_changes(complete_facts(new), complete_facts(old))


def region_year_overview_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = complete_facts(fact_parts(*[read_table(spark, tables_dir, name) for name in FACT_INPUTS]))
    shortage = housing_shortage_series(read_table(spark, tables_dir, "sheet_cells"), read_table(spark, tables_dir, "region_codes"))
    return region_year_overview(facts.unionByName(as_facts(shortage, F.lit("mo_11a"), F.col("mo_11a"))))


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------


def _side_sql(facts: str) -> str:
    return (
        "select distinct indicator, geolevel, geoitem, period, cast(dims as varchar) as dims, "
        f"round(value, 6) as value, value_text from ({facts})"
    )


_LAST_FACTS_SQL = INDICATOR_FACT_TABLE_SQL.replace(str(ROLLUP_YEARS), str(LAST_PUBLISHED_YEARS))
_ARRIVED_SQL = ", ".join(
    f"{name} as (select * from main.{name} where {column} < timestamp '{LAST_PUBLISHED}')" for name, column in ARRIVAL_COLUMNS.items()
)
PUBLICATION_CHANGES_SQL = f"""
with new_rows as ({_side_sql(INDICATOR_FACT_TABLE_SQL)}),
old_rows as (with {_ARRIVED_SQL} {_side_sql(_LAST_FACTS_SQL)}),
new_keys as (select indicator, geolevel, geoitem, period, dims,
             list_sort(list(coalesce(cast(value as varchar), '-') || '|' || coalesce(value_text, '-'))) as content from new_rows group by all),
old_keys as (select indicator, geolevel, geoitem, period, dims,
             list_sort(list(coalesce(cast(value as varchar), '-') || '|' || coalesce(value_text, '-'))) as content from old_rows group by all)
select coalesce(n.indicator, o.indicator) as indicator,
       count(*) filter (where o.indicator is null) as added, count(*) filter (where n.indicator is null) as removed,
       count(*) filter (where n.content <> o.content) as changed, count(*) filter (where n.content = o.content) as unchanged
from new_keys n full join old_keys o using (indicator, geolevel, geoitem, period, dims)
group by 1
"""

_NATIONAL_SQL = ", ".join(f"('nl00', {year}, {value})" for year, value in NATIONAL_SHORTAGE.items())
REGION_YEAR_OVERVIEW_SQL = f"""
with cells as (
  select geoitem, period, value,
         case when indicator = 'mo_11b' then map_extract(dims, 'dim_tevredenheid_1')[1] else indicator end as name
  from ({INDICATOR_FACT_TABLE_SQL}) where indicator in {(*OVERVIEW_INDICATORS, "mo_11b")}
  union all
  select geoitem, cast(period as varchar), mo_11a, 'mo_11a' from (
    select geoitem, period, mo_11a from ({SHORTAGE_FRACTION_SHEETS_SQL})
    union all select geoitem, period, mo_11a from ({SHORTAGE_COUNT_SHEET_SQL})
    union all select geoitem, period, mo_11a from ({SHORTAGE_NEED_SHEET_SQL})
    union all select * from (values {_NATIONAL_SQL}))),
years as (select distinct geoitem, cast(left(period, 4) as integer) as year, name, value from cells
          where geoitem in {OVERVIEW_REGIONS} and value is not null and regexp_full_match(period, '[0-9]{{4}}(JJ00)?')
            and name in {(*OVERVIEW_INDICATORS, *OVERVIEW_ANSWERS)})
select geoitem, year, {", ".join(f"avg(value) filter (where name = '{c}') as {c}" for c in (*OVERVIEW_INDICATORS, *OVERVIEW_ANSWERS))}
from years group by geoitem, year
"""
