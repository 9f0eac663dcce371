"""The long indicator fact table: assembly, profile, replacement, rendering and publishing.

Every indicator job converts to one shape,
``indicator, geolevel, geoitem, period, dims, value, value_text``, where ``dims`` holds
optional dimensions (e.g. the survey answer) and ``value_text`` holds hand-entered text.
The fact table is stored as an append-only versioned table partitioned by ``indicator``:
replacing the indicators of a new run writes only those indicators as a new version,
and nothing stored earlier is deleted.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.functions.numbers import decimal_comma_text, one_decimal_comma
from indikit.operators.checks import SensitiveColumnWarning
from indikit.operators.profiles import repeated_rows_report
from indikit.plans.construction import construction_rows
from indikit.plans.forms import form_indicators
from indikit.plans.liveability import ROLLUP_YEARS, liveability_rollup
from indikit.plans.shortage import housing_shortage_series
from indikit.plans.statistics import area_per_thousand
from indikit.plans.survey import survey_satisfaction_shares
from indikit.session import read_table, scratch_dir
from indikit.sinks.publish import FACT_COLUMNS, publish_indicators
from indikit.sinks.versions import append_version, latest_rows, next_version

# A number with '.' decimals as typed in a form (``61.4``, ``2525``); ``65,13`` is text.
POINT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Column orders of the published files that differ from the default layout.
PUBLISHED_LAYOUTS = {
    "mo_11a": ("geoitem", "geolevel", "*measure", "period"),
    "mo_11b": ("geoitem", "*measure", "*dims", "period", "geolevel"),
    "mo_12d": ("geoitem", "period", "*measure", "geolevel"),
}

# Codes under which the computed indicators are published; hand-entered ones keep their own.
PUBLISHED_CODES = {
    "mo_10a": "MO_10a", "mo_11a": "MO_11a", "mo_11b": "MO_11b", "mo_12d": "MO_12d", "d_39a": "D_39a",
    "d_39aa": "D_39aa", "d_40a": "D_40a", "d_40b": "D_40b", "d_41a": "D_41a",
}
# Of these the published code also heads the column of values.
CODE_AS_HEADER = ("mo_10a", "mo_11b", "d_39a", "d_39aa")
ONE_DECIMAL_INDICATORS = ("d_41a",)


def _no_dims() -> Column:
    return F.create_map().cast("map<string,string>")


def as_facts(
    df: DataFrame,
    indicator: Column,
    value: Column,
    dims: Column | None = None,
    value_text: Column | None = None,
) -> DataFrame:
    """Project an indicator result onto the fact shape (period as text)."""
    return df.select(
        indicator.alias("indicator"),
        F.col("geolevel").cast("string").alias("geolevel"),
        F.col("geoitem").cast("string").alias("geoitem"),
        F.col("period").cast("string").alias("period"),
        (dims if dims is not None else _no_dims()).alias("dims"),
        value.cast("double").alias("value"),
        (value_text if value_text is not None else F.lit(None)).cast("string").alias("value_text"),
    )


def fact_parts(
    scores: DataFrame,
    code_fixes: DataFrame,
    nbhd_regions: DataFrame,
    region_codes: DataFrame,
    survey_answers: DataFrame,
    stat_records: DataFrame,
    history: DataFrame,
    projects: DataFrame,
    source_files: DataFrame,
    form_entries: DataFrame,
    years: Sequence[int] = ROLLUP_YEARS,
) -> DataFrame:
    """Union of all indicator outputs in fact shape, before the completeness filter; liveability of ``years``."""
    live = liveability_rollup(scores, code_fixes, nbhd_regions, region_codes, years=years)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", SensitiveColumnWarning)
        forms = form_indicators(form_entries)
    return joined_facts(
        live, survey_satisfaction_shares(survey_answers, region_codes), area_per_thousand(stat_records, region_codes),
        construction_rows(history, projects, source_files), forms,
    )


def joined_facts(live: DataFrame, survey: DataFrame, area: DataFrame, series: DataFrame, forms: DataFrame) -> DataFrame:
    """The results of the five groups of indicators in fact shape."""
    form_value = F.when(F.col("value").rlike(POINT_NUMBER), F.col("value").try_cast("double"))
    parts = [
        as_facts(live, F.col("indicator"), F.col("value")),
        as_facts(
            survey, F.lit("mo_11b"), F.col("mo_11b"),
            dims=F.create_map(F.lit("dim_tevredenheid_1"), F.col("dim_tevredenheid_1")),
        ),
        as_facts(area, F.lit("mo_12d"), F.col("mo_12d")),
        as_facts(series, F.col("indicator"), F.col("value")),
        as_facts(forms, F.col("indicator_nr"), form_value, value_text=F.col("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def complete_facts(facts: DataFrame) -> DataFrame:
    """Drop rows without region, level or period, or without any value."""
    return facts.filter(
        F.col("geoitem").isNotNull()
        & F.col("geolevel").isNotNull()
        & F.col("period").isNotNull()
        & (F.col("value").isNotNull() | F.col("value_text").isNotNull())
    )


def indicator_profile(facts: DataFrame) -> DataFrame:
    """Per indicator: rows, distinct regions, period range (text order) and rows without a value."""
    return facts.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("geoitem").alias("n_geoitems"),
        F.min("period").alias("min_period"),
        F.max("period").alias("max_period"),
        F.count_if(F.col("value").isNull() & F.col("value_text").isNull()).alias("n_null_values"),
    )


def write_fact_table(facts: DataFrame, path: str) -> None:
    """Store the fact table at a new ``path`` as its first version, partitioned by indicator."""
    append_version(facts.select(*FACT_COLUMNS), path, 0, ["indicator"])


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact table: for every indicator, the rows of its latest version."""
    return latest_rows(spark, path, ["indicator"], distinct=False).select(*FACT_COLUMNS)


def replace_indicators(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """All rows of ``batch`` plus the stored rows of indicators the batch does not produce."""
    produced = batch.select("indicator").distinct()
    kept = stored.join(produced, "indicator", "left_anti")
    return batch.select(*FACT_COLUMNS).unionByName(kept.select(*FACT_COLUMNS))


def merge_into_fact_table(batch: DataFrame, path: str) -> None:
    """Replace, in the stored table at ``path``, every indicator the batch produces.

    The batch is appended as a new version partitioned by indicator, so only the
    batch's indicators are written; readers take each indicator from its latest
    version, and the files of earlier versions stay as they were. The result is
    ``replace_indicators(stored, batch)``. Merges into one table run one at a time: the
    new version number is one more than the highest stored.
    """
    spark = batch.sparkSession
    append_version(batch.select(*FACT_COLUMNS), path, next_version(spark, path), ["indicator"])


def decimal_comma_render(history: DataFrame) -> DataFrame:
    """Every history value as publication text: shortest digits and one-decimal style."""
    return history.select(
        "variablecode", "geoitemcode", "periodcode", "value",
        decimal_comma_text("value").alias("text"),
        one_decimal_comma("value").alias("short_text"),
    )


# Raw inputs checked for repeated rows, with columns that do not make rows different
# (workbook row positions, download times).
DUPLICATE_CHECK_TABLES = {
    "nbhd_scores": (),
    "projects": (),
    "history": (),
    "form_entries": (),
    "stat_records": ("fetched_at",),
    "nbhd_regions": ("sheet_row",),
    "code_fixes": ("sheet_row",),
}


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct rows and repeated rows for each raw input table."""
    tables = {name: read_table(spark, tables_dir, name) for name in DUPLICATE_CHECK_TABLES}
    return repeated_rows_report(tables, DUPLICATE_CHECK_TABLES)


# --- entries over a folder of named parquet tables -------------------------------

FACT_INPUTS = (
    "nbhd_scores", "code_fixes", "nbhd_regions", "region_codes", "survey_answers",
    "stat_records", "history", "projects", "source_files", "form_entries",
)


def fact_parts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_parts(*[read_table(spark, tables_dir, t) for t in FACT_INPUTS])


def indicator_fact_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, persist (partitioned by indicator) and return the complete fact table."""
    path = scratch_dir(spark, "fact-table")
    write_fact_table(complete_facts(fact_parts_from_tables(spark, tables_dir)), path)
    return read_fact_table(spark, path)


def indicator_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_profile(fact_parts_from_tables(spark, tables_dir))


def publish_indicator_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = indicator_fact_table_from_tables(spark, tables_dir)
    return publish_indicators(facts, scratch_dir(spark, "published")).drop("header")


def indicator_catalog(
    spark: SparkSession, tables_dir: str, out_dir: str, codes: Mapping[str, str] | None = None
) -> DataFrame:
    """Full run: every indicator including the shortage series, persisted and published.

    Files are named after ``codes`` (as ``PUBLISHED_CODES``), or after the indicator where it has
    none there. Publishing comes last, so a failure in any job publishes nothing.
    """
    shortage = housing_shortage_series(read_table(spark, tables_dir, "sheet_cells"), read_table(spark, tables_dir, "region_codes"))
    _, report = store_and_publish(fact_parts_from_tables(spark, tables_dir), shortage, out_dir, codes)
    return report


def store_and_publish(
    parts: DataFrame, shortage: DataFrame, out_dir: str, codes: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Store all complete facts, the housing shortage among them, and publish them; returns them and the files' report."""
    codes, spark = codes or {}, parts.sparkSession
    path = scratch_dir(spark, "catalog-facts")
    write_fact_table(complete_facts(parts.unionByName(as_facts(shortage, F.lit("mo_11a"), F.col("mo_11a")))), path)
    facts = read_fact_table(spark, path)
    return facts, publish_indicators(
        facts, out_dir, layouts=PUBLISHED_LAYOUTS, one_decimal_indicators=ONE_DECIMAL_INDICATORS,
        file_stems=codes, measure_names={x: code for x, code in codes.items() if x in CODE_AS_HEADER},
    )


def indicator_catalog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full run with every file named after its indicator."""
    return indicator_catalog(spark, tables_dir, scratch_dir(spark, "catalog-published")).drop("header")


def indicator_catalog_layouts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name, header line and row count of every file that the full run publishes."""
    report = indicator_catalog(spark, tables_dir, scratch_dir(spark, "catalog-published"), PUBLISHED_CODES)
    return report.select("indicator", "file_name", "header", "data_rows")


def decimal_comma_render_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decimal_comma_render(read_table(spark, tables_dir, "history"))


def duplicate_row_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_row_report(spark, tables_dir)


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------

DUPLICATE_ROW_REPORT_SQL = """
select 'nbhd_scores' as table_name, (select count(*) from nbhd_scores) as n_rows,
       (select count(*) from (select distinct * from nbhd_scores)) as n_distinct
union all select 'projects', (select count(*) from projects), (select count(*) from (select distinct * from projects))
union all select 'history', (select count(*) from history), (select count(*) from (select distinct * from history))
union all select 'form_entries', (select count(*) from form_entries),
  (select count(*) from (select distinct * from form_entries))
union all select 'stat_records', (select count(*) from stat_records),
  (select count(*) from (select distinct * exclude (fetched_at) from stat_records))
union all select 'nbhd_regions', (select count(*) from nbhd_regions),
  (select count(*) from (select distinct * exclude (sheet_row) from nbhd_regions))
union all select 'code_fixes', (select count(*) from code_fixes),
  (select count(*) from (select distinct * exclude (sheet_row) from code_fixes))
"""
DUPLICATE_ROW_REPORT_SQL = f"select table_name, n_rows, n_distinct, n_rows - n_distinct as n_extra from ({DUPLICATE_ROW_REPORT_SQL})"


def _fact_sql() -> str:
    from indikit.plans.construction import CONSTRUCTION_SERIES_SQL
    from indikit.plans.forms import FORM_INDICATORS_SQL
    from indikit.plans.liveability import LIVEABILITY_ROLLUP_SQL
    from indikit.plans.statistics import AREA_PER_THOUSAND_SQL
    from indikit.plans.survey import SURVEY_SATISFACTION_SHARES_SQL

    empty = "cast(map() as map(varchar, varchar))"
    return f"""
select indicator, geolevel, geoitem, cast(period as varchar) as period, {empty} as dims,
       cast(value as double) as value, cast(null as varchar) as value_text
from ({LIVEABILITY_ROLLUP_SQL})
union all
select 'mo_11b', geolevel, geoitem, period, map {{'dim_tevredenheid_1': dim_tevredenheid_1}},
       cast(mo_11b as double), null
from ({SURVEY_SATISFACTION_SHARES_SQL})
union all
select 'mo_12d', geolevel, geoitem, period, {empty}, mo_12d, null from ({AREA_PER_THOUSAND_SQL})
union all
select indicator, geolevel, geoitem, cast(period as varchar), {empty}, value, null from ({CONSTRUCTION_SERIES_SQL})
union all
select indicator_nr, geolevel, geoitem, period, {empty},
       case when regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') then try_cast(value as double) end,
       value
from ({FORM_INDICATORS_SQL})
"""


FACT_PARTS_SQL = _fact_sql()

INDICATOR_FACT_TABLE_SQL = f"""
select * from ({FACT_PARTS_SQL})
where geoitem is not null and geolevel is not null and period is not null
  and (value is not null or value_text is not null)
"""

INDICATOR_PROFILE_SQL = f"""
select indicator, count(*) as n_rows, count(distinct geoitem) as n_geoitems, min(period) as min_period,
       max(period) as max_period, count(*) filter (where value is null and value_text is null) as n_null_values
from ({FACT_PARTS_SQL}) group by indicator
"""

PUBLISH_INDICATOR_FILES_SQL = f"""
select indicator, indicator || '.csv' as file_name, count(*) as data_rows
from ({INDICATOR_FACT_TABLE_SQL}) group by indicator
"""
