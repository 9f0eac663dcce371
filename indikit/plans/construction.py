"""Completed-construction rows to dwelling KPIs per region and year.

Each yearly projects workbook holds one row per completed plan with dwellings added and
removed. A file's year comes from the file manifest (``source_files.period``), never
from the order files are listed in. Gross additions, net additions and the affordable
share are computed in a single aggregation per region and year: partial sums on the
map side, one shuffle of small partial rows, so the hot municipality never sits whole
in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.functions.numbers import to_double
from indikit.operators.checks import require_columns
from indikit.operators.lookups import bounded_broadcast
from indikit.operators.profiles import row_fingerprint
from indikit.operators.stages import Watch, unwatched
from indikit.session import read_table
from indikit.sources.workbooks import read_sheet_tables

# Price classes counted as affordable for the affordable-share indicator.
AFFORDABLE_CLASSES = (
    "Goedkope sociale huur",
    "Betaalbare sociale huur",
    "Dure sociale huur",
    "Middeldure huur",
    "Betaalbaar laag koop",
    "Betaalbaar midden koop",
    "Betaalbaar hoog koop",
)

# COROP names of the focus province (and the country row) -> region codes.
FOCUS_REGIONS = {
    "Noord-Heuvelland": "cr37",
    "Midden-Heuvelland": "cr38",
    "Zuid-Heuvelland": "cr39",
    "Nederland": "nl00",
}

PROJECT_COLUMNS = ("source_file", "corop", "aantal_toevoegingen", "aantal_onttrekkingen", "prijsklasse")


# Headers of the delivered project workbooks -> column names.
PROJECT_HEADERS = {
    "Gemeente": "gemeente",
    "COROP": "corop",
    "Soort": "soort",
    "Aantal toevoegingen": "aantal_toevoegingen",
    "Aantal onttrekkingen": "aantal_onttrekkingen",
    "Huur/Koop": "huur_koop",
    "Prijsklasse": "prijsklasse",
    "Woningtype": "woningtype",
    "In-/uitbreidingslocatie": "locatie",
}
HISTORY_COLUMNS = ("variablecode", "geoitemcode", "geolevelcode", "periodcode", "value")


def is_affordable(price_class: Column | str, classes: Sequence[str] = AFFORDABLE_CLASSES) -> Column:
    """True for an exact affordable price class; false for others and for null."""
    c = F.col(price_class) if isinstance(price_class, str) else price_class
    return F.coalesce(c.isin(list(classes)), F.lit(False))


def with_file_period(projects: DataFrame, source_files: DataFrame) -> DataFrame:
    """Attach each row's year from the file manifest (a broadcast: one row per delivered file)."""
    manifest = bounded_broadcast(source_files.select("source_file", F.col("period").cast("int").alias("period")))
    return projects.join(manifest, "source_file", "inner")


def _kpi_aggregates(classes: Sequence[str]) -> list[Column]:
    aff = is_affordable("prijsklasse", classes)
    return [
        F.coalesce(F.sum("aantal_toevoegingen"), F.lit(0)).alias("gross"),
        F.coalesce(F.sum("aantal_onttrekkingen"), F.lit(0)).alias("removed"),
        F.coalesce(F.sum(F.when(aff, F.col("aantal_toevoegingen"))), F.lit(0)).alias("affordable"),
        F.count_if(aff).alias("n_affordable_rows"),
    ]


def _share(affordable: Column, gross: Column) -> Column:
    return F.try_divide(affordable.cast("double") * F.lit(100.0), F.when(gross != 0, gross).cast("double"))


def kpis_by(
    rows: DataFrame, key_col: str, geolevel: str, classes: Sequence[str] = AFFORDABLE_CLASSES
) -> DataFrame:
    """d_40a, d_40b and d_41a per ``key_col`` (the geoitem) and period as long indicator rows."""
    agg = rows.groupBy(key_col, "period").agg(*_kpi_aggregates(classes))
    wide = agg.select(
        F.col(key_col).alias("geoitem"),
        "period",
        F.col("gross").cast("double").alias("d_40a"),
        (F.col("gross") - F.col("removed")).cast("double").alias("d_40b"),
        F.when(F.col("n_affordable_rows") > 0, _share(F.col("affordable"), F.col("gross"))).alias("d_41a"),
        (F.col("n_affordable_rows") > 0).alias("_has_affordable"),
    )
    long = wide.unpivot(["geoitem", "period", "_has_affordable"], ["d_40a", "d_40b", "d_41a"], "indicator", "value")
    return long.filter((F.col("indicator") != "d_41a") | F.col("_has_affordable")).select(
        "indicator", "geoitem", F.lit(geolevel).alias("geolevel"), F.col("period").cast("int").alias("period"), "value"
    )


def summed_projects(projects: DataFrame) -> DataFrame:
    """Dwellings added up per file, COROP name and price class: fewer rows that give the same ``construction_kpis``."""
    return projects.groupBy("source_file", "corop", "prijsklasse").agg(*[F.sum(x).alias(x) for x in ("aantal_toevoegingen", "aantal_onttrekkingen")])


def construction_kpis(
    projects: DataFrame,
    source_files: DataFrame,
    regions: Mapping[str, str] | None = None,
    classes: Sequence[str] = AFFORDABLE_CLASSES,
    watch: Watch = unwatched,
) -> DataFrame:
    """Gross, net and affordable share per focus COROP region and file year.

    ``watch`` is called with the name and the rows of each stage and returns the rows to go on with.
    """
    require_columns(projects, PROJECT_COLUMNS, "projects")
    regions = regions or FOCUS_REGIONS
    lookup = F.create_map(*[F.lit(x) for kv in regions.items() for x in kv])
    rows = (
        watch("regions", projects.filter(F.col("corop").isin(list(regions))))
        .withColumn("geoitem", F.try_element_at(lookup, F.col("corop")))
        .transform(lambda df: with_file_period(df, source_files))
    )
    return watch("kpis", kpis_by(rows, "geoitem", "corop_code", classes))


def construction_all_regions(
    projects: DataFrame, source_files: DataFrame, region_codes: DataFrame, classes: Sequence[str] = AFFORDABLE_CLASSES
) -> DataFrame:
    """As construction_kpis for every COROP region named exactly as in the region list."""
    corops = bounded_broadcast(
        region_codes.filter(F.col("level") == "corop").select(F.col("name").alias("corop"), F.col("code").alias("geoitem"))
    )
    rows = with_file_period(projects.join(corops, "corop", "inner"), source_files)
    return kpis_by(rows, "geoitem", "corop_code", classes)


def construction_by_municipality(
    projects: DataFrame, source_files: DataFrame, classes: Sequence[str] = AFFORDABLE_CLASSES
) -> DataFrame:
    """Gross, net, affordable additions and affordable share per municipality and file year."""
    rows = with_file_period(projects.filter(F.col("gemeente").isNotNull()), source_files)
    agg = rows.groupBy("gemeente", "period").agg(*_kpi_aggregates(classes))
    return agg.select(
        "gemeente",
        F.col("period").cast("int").alias("period"),
        F.col("gross").cast("bigint").alias("gross"),
        (F.col("gross") - F.col("removed")).cast("bigint").alias("net"),
        F.col("affordable").cast("bigint").alias("affordable"),
        F.when(F.col("n_affordable_rows") > 0, _share(F.col("affordable"), F.col("gross"))).alias("share"),
    )


def construction_by_price_class(
    projects: DataFrame,
    source_files: DataFrame,
    regions: Mapping[str, str] | None = None,
    classes: Sequence[str] = AFFORDABLE_CLASSES,
) -> DataFrame:
    """Dwellings added and removed per focus region, file year and price class, with the affordable flag."""
    regions = regions or FOCUS_REGIONS
    lookup = F.create_map(*[F.lit(x) for kv in regions.items() for x in kv])
    rows = with_file_period(
        projects.filter(F.col("corop").isin(list(regions))).withColumn("geoitem", F.try_element_at(lookup, F.col("corop"))),
        source_files,
    )
    agg = rows.groupBy("geoitem", "period", "prijsklasse").agg(
        F.coalesce(F.sum("aantal_toevoegingen"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.sum("aantal_onttrekkingen"), F.lit(0)).cast("bigint").alias("removed"),
    )
    return agg.select(
        "geoitem", F.col("period").cast("int").alias("period"), "prijsklasse", "added", "removed",
        is_affordable("prijsklasse", classes).alias("affordable"),
    )


def history_series(history: DataFrame, indicators: Sequence[str] = ("d_40a", "d_40b", "d_41a")) -> DataFrame:
    """Long history rows of the listed variable codes (exact case) as indicator rows."""
    return history.filter(F.col("variablecode").isin(list(indicators))).select(
        F.col("variablecode").alias("indicator"),
        F.col("geoitemcode").alias("geoitem"),
        F.col("geolevelcode").alias("geolevel"),
        F.col("periodcode").cast("int").alias("period"),
        F.col("value").cast("double").alias("value"),
    )


def construction_rows(history: DataFrame, projects: DataFrame, source_files: DataFrame) -> DataFrame:
    """History plus every file's KPIs, in no order."""
    return history_series(history).unionByName(construction_kpis(projects, source_files))


def construction_series(history: DataFrame, projects: DataFrame, source_files: DataFrame) -> DataFrame:
    """History plus every file's KPIs as one series, ordered by region then year (nulls last)."""
    return construction_rows(history, projects, source_files).orderBy(F.asc_nulls_last("geoitem"), F.asc_nulls_last("period"))


def construction_series_from_workbooks(spark: SparkSession, folder: str, source_files: DataFrame) -> DataFrame:
    """The construction series from the delivered workbooks of ``folder``.

    ``source_files`` says which workbooks hold the history and which a year's projects, and of which year.
    """
    of_kind = lambda kind: source_files.filter(F.col("kind") == kind).select("source_file")
    return construction_series(history_from_workbooks(spark, folder, of_kind("history")), projects_from_workbooks(spark, folder, of_kind("projects")), source_files)


def projects_from_workbooks(spark: SparkSession, folder: str | list[str], only: DataFrame | None = None) -> DataFrame:
    """Rows of delivered project workbooks, with whole numbers of dwellings."""
    rows = read_sheet_tables(spark, folder, PROJECT_HEADERS, only)
    return rows.withColumns({x: to_double(x).cast("bigint") for x in ("aantal_toevoegingen", "aantal_onttrekkingen")})


def history_from_workbooks(spark: SparkSession, folder: str | list[str], only: DataFrame | None = None) -> DataFrame:
    """Rows of delivered history workbooks."""
    rows = read_sheet_tables(spark, folder, {x: x for x in HISTORY_COLUMNS}, only)
    return rows.withColumns({"value": to_double("value"), "periodcode": to_double("periodcode").cast("int")})


def approx_distinct_plans(projects: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct plan ids per file and COROP name (null is its own group).

    A mergeable HLL sketch per group (exact while small, about 0.4% error at ``lg_k``
    16) bounds each group's state regardless of its row count.
    """
    return projects.groupBy("source_file", "corop").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("plan_id", lg_k)).alias("approx_plans")
    )


def project_row_checks(projects: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Per project file: rows, unmapped COROP names, null counts and repeated rows.

    A row is repeated if it equals an earlier one in every column. Rows are compared by
    their fingerprints, so the shuffle holds no other text than the file name.
    """
    corops = bounded_broadcast(
        region_codes.filter(F.col("level") == "corop").select(F.col("name").alias("_corop_name")).distinct()
    )
    flagged = projects.join(corops, projects["corop"] == corops["_corop_name"], "left")
    per_plan = flagged.groupBy("source_file", *row_fingerprint(projects.columns)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_corop_name").isNull()).alias("unmapped"),
        F.count_if(F.col("aantal_toevoegingen").isNull()).alias("null_added"),
        F.count_if(F.col("aantal_onttrekkingen").isNull()).alias("null_removed"),
        F.count_if(F.col("prijsklasse").isNull()).alias("null_price"),
    )
    return per_plan.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("unmapped").cast("bigint").alias("n_unmapped_corop"),
        F.sum("null_added").cast("bigint").alias("n_null_added"),
        F.sum("null_removed").cast("bigint").alias("n_null_removed"),
        F.sum("null_price").cast("bigint").alias("n_null_price"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
    )


# --- entries over a folder of named parquet tables -------------------------------


def construction_kpis_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return construction_kpis(read_table(spark, tables_dir, "projects"), read_table(spark, tables_dir, "source_files"))


def construction_all_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return construction_all_regions(
        read_table(spark, tables_dir, "projects"),
        read_table(spark, tables_dir, "source_files"),
        read_table(spark, tables_dir, "region_codes"),
    )


def construction_by_municipality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return construction_by_municipality(
        read_table(spark, tables_dir, "projects"), read_table(spark, tables_dir, "source_files")
    )


def construction_by_price_class_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return construction_by_price_class(
        read_table(spark, tables_dir, "projects"), read_table(spark, tables_dir, "source_files")
    )


def construction_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return construction_series(
        read_table(spark, tables_dir, "history"),
        read_table(spark, tables_dir, "projects"),
        read_table(spark, tables_dir, "source_files"),
    )


def approx_distinct_plans_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_plans(read_table(spark, tables_dir, "projects"))


def project_row_checks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_row_checks(read_table(spark, tables_dir, "projects"), read_table(spark, tables_dir, "region_codes"))


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------

_AFFORDABLE_SQL = (
    "('Goedkope sociale huur', 'Betaalbare sociale huur', 'Dure sociale huur', 'Middeldure huur', "
    "'Betaalbaar laag koop', 'Betaalbaar midden koop', 'Betaalbaar hoog koop')"
)

_KPI_SELECT = f"""
  select geoitem, cast(s.period as integer) as period,
         coalesce(sum(aantal_toevoegingen), 0) as gross,
         coalesce(sum(aantal_onttrekkingen), 0) as removed,
         coalesce(sum(case when prijsklasse in {_AFFORDABLE_SQL} then aantal_toevoegingen end), 0) as affordable,
         count(case when prijsklasse in {_AFFORDABLE_SQL} then 1 end) as n_aff
"""

_KPI_UNPIVOT = """
select 'd_40a' as indicator, geoitem, 'corop_code' as geolevel, period, cast(gross as double) as value from k
union all
select 'd_40b', geoitem, 'corop_code', period, cast(gross - removed as double) from k
union all
select 'd_41a', geoitem, 'corop_code', period,
       case when gross = 0 then null else 100.0 * affordable / gross end from k where n_aff > 0
"""

CONSTRUCTION_KPIS_SQL = f"""
with k as (
{_KPI_SELECT}
  from (select *, case corop when 'Noord-Heuvelland' then 'cr37' when 'Midden-Heuvelland' then 'cr38'
                             when 'Zuid-Heuvelland' then 'cr39' when 'Nederland' then 'nl00' end as geoitem
        from projects) p
  join source_files s on p.source_file = s.source_file
  where geoitem is not null group by 1, 2)
{_KPI_UNPIVOT}
"""

CONSTRUCTION_ALL_REGIONS_SQL = f"""
with k as (
{_KPI_SELECT}
  from (select p.*, c.code as geoitem from projects p join region_codes c on c.level = 'corop' and c.name = p.corop) p
  join source_files s on p.source_file = s.source_file
  group by 1, 2)
{_KPI_UNPIVOT}
"""

CONSTRUCTION_BY_MUNICIPALITY_SQL = f"""
with k as (
{_KPI_SELECT.replace("select geoitem,", "select gemeente as geoitem,")}
  from projects p join source_files s on p.source_file = s.source_file
  where gemeente is not null group by 1, 2)
select geoitem as gemeente, period, cast(gross as bigint) as gross, cast(gross - removed as bigint) as net,
       cast(affordable as bigint) as affordable,
       case when n_aff > 0 and gross <> 0 then 100.0 * affordable / gross end as share
from k
"""

CONSTRUCTION_BY_PRICE_CLASS_SQL = f"""
select geoitem, cast(s.period as integer) as period, prijsklasse,
       cast(coalesce(sum(aantal_toevoegingen), 0) as bigint) as added,
       cast(coalesce(sum(aantal_onttrekkingen), 0) as bigint) as removed,
       coalesce(prijsklasse in {_AFFORDABLE_SQL}, false) as affordable
from (select *, case corop when 'Noord-Heuvelland' then 'cr37' when 'Midden-Heuvelland' then 'cr38'
                           when 'Zuid-Heuvelland' then 'cr39' when 'Nederland' then 'nl00' end as geoitem
      from projects) p
join source_files s on p.source_file = s.source_file
where geoitem is not null
group by 1, 2, 3
"""

CONSTRUCTION_SERIES_SQL = f"""
select variablecode as indicator, geoitemcode as geoitem, geolevelcode as geolevel,
       cast(periodcode as integer) as period, value
from history where variablecode in ('d_40a', 'd_40b', 'd_41a')
union all
select * from ({CONSTRUCTION_KPIS_SQL})
"""

PROJECT_ROW_CHECKS_SQL = """
select source_file, count(*) as n_rows,
       count(*) filter (where corop is null or corop not in (select name from region_codes where level = 'corop'))
         as n_unmapped_corop,
       count(*) filter (where aantal_toevoegingen is null) as n_null_added,
       count(*) filter (where aantal_onttrekkingen is null) as n_null_removed,
       count(*) filter (where prijsklasse is null) as n_null_price,
       count(*) - (select count(*) from (select distinct * from projects q where q.source_file = p.source_file))
         as n_repeated
from projects p group by source_file
"""

APPROX_DISTINCT_PLANS_EXACT_SQL = """
select source_file, corop, count(distinct plan_id) as approx_plans from projects group by 1, 2
"""
