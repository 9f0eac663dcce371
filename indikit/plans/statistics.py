"""Regional statistics records: name cleaning, region selection and area per inhabitant.

Records of a downloaded statistics table name their region as text with a level tag,
e.g. ``Noord-Heuvelland (CR)``, and their period as ``2023``, ``2023JJ00``, quarters or
months. The jobs clean the names, select the focus regions plus the country, turn
names into codes and compute land area per 1,000 inhabitants for whole years. All
lookups go to the fixed-size region list, which is broadcast, so no step shuffles the
records except the per-region deduplication of population_whole_years.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.functions.numbers import safe_ratio
from indikit.functions.text import clean_region_name, level_tag, strip_level_tag
from indikit.operators.checks import require_columns
from indikit.operators.lookups import bounded_broadcast
from indikit.operators.stages import Watch, unwatched
from indikit.session import read_table

POPULATION = "BevolkingAanHetEindeVanDePeriode_15"
RECORD_COLUMNS = ("ID", "RegioS", "Perioden", POPULATION, "LevendGeborenen_21", "Overledenen_37", "fetched_at")
WHOLE_YEAR = r"^[0-9]{4}(JJ00)?$"
NATIONAL_NAME = "nederland"
NATIONAL_CODE = "nl00"
# Cleaned names of the focus province's COROP regions -> region codes.
FOCUS_COROPS = {"noord heuvelland": "cr37", "midden heuvelland": "cr38", "zuid heuvelland": "cr39"}
# Level tag of a statistics name -> level of the region list and published geolevel.
LEVELS = {"pv": ("provincie", "prov_id"), "cr": ("corop", "corop_id")}


def is_whole_year(period: Column | str) -> Column:
    p = F.col(period) if isinstance(period, str) else period
    return p.rlike(WHOLE_YEAR)


def stat_name_cleaning(records: DataFrame) -> DataFrame:
    """Each distinct region name with its cleaned text, level tag and bare name."""
    names = records.select("RegioS").distinct()
    cleaned = names.withColumn("cleaned", clean_region_name("RegioS")).withColumn("level", level_tag("cleaned"))
    return cleaned.withColumn("name", strip_level_tag("cleaned", "level"))


def stat_region_selection(records: DataFrame, regions: Mapping[str, str] | None = None, tag: str = "cr") -> DataFrame:
    """Records of the focus COROP regions (names to codes) plus the national records (as nl00).

    One filter over the records: a record is national or selected, never both, so each
    record appears once.
    """
    require_columns(records, ["RegioS"], "statistics records")
    regions = regions or FOCUS_COROPS
    cleaned = clean_region_name("RegioS")
    suffix = f"({tag})"
    bare = F.trim(F.replace(cleaned, F.lit(suffix), F.lit("")))
    selected = cleaned.endswith(suffix) & F.exists(
        F.array(*[F.lit(n) for n in regions]), lambda n: F.contains(bare, n)
    )
    national = F.lower(F.col("RegioS")) == NATIONAL_NAME
    lookup = F.create_map(*[F.lit(x) for kv in regions.items() for x in kv])
    new_name = F.when(national, F.lit(NATIONAL_CODE)).otherwise(F.coalesce(F.try_element_at(lookup, bare), bare))
    cols = [new_name.alias("RegioS") if c == "RegioS" else F.col(c) for c in records.columns]
    return records.filter(national | selected).select(*cols)


def area_per_thousand(records: DataFrame, region_codes: DataFrame, whole_years: bool = True, watch: Watch = unwatched) -> DataFrame:
    """Land area per 1,000 inhabitants (mo_12d) for the selected regions and the country.

    Note the direction: area divided by population, the inverse of a density.
    ``watch`` is called with the name and the rows of each stage and returns the rows to go on with.
    """
    require_columns(records, ["RegioS", "Perioden", POPULATION], "statistics records")
    sel = watch("regions", stat_region_selection(records))
    if whole_years:
        sel = watch("whole_years", sel.filter(is_whole_year("Perioden")))
    areas = bounded_broadcast(region_codes.select(F.col("code").alias("RegioS"), "area_km2"))
    rated = sel.join(areas, "RegioS", "inner").withColumn(
        "mo_12d", safe_ratio(F.col("area_km2"), F.col(POPULATION)) * F.lit(1000.0)
    )
    return watch("rates", rated.filter(F.col("mo_12d").isNotNull()).select(
        F.col("RegioS").alias("geoitem"),
        F.col("Perioden").alias("period"),
        "mo_12d",
        F.when(F.col("RegioS") == NATIONAL_CODE, F.lit("nederland")).otherwise(F.lit("corop_id")).alias("geolevel"),
    ))


def population_whole_years(records: DataFrame) -> DataFrame:
    """Population at the end of each whole year per cleaned name and level.

    Records fetched again replace earlier ones: the latest ``fetched_at`` wins, ties by
    the highest ID. ``max_by`` aggregates partially, so a hot region is never one task.
    """
    rows = records.filter(is_whole_year("Perioden") & F.col(POPULATION).isNotNull())
    cleaned = clean_region_name("RegioS")
    lvl = level_tag(cleaned)
    rows = rows.select(
        strip_level_tag(cleaned, lvl).alias("name"),
        lvl.alias("level"),
        F.substring("Perioden", 1, 4).cast("int").alias("year"),
        POPULATION,
        "fetched_at",
        "ID",
    )
    return rows.groupBy("name", "level", "year").agg(
        F.max_by(F.col(POPULATION), F.struct("fetched_at", "ID")).alias("population"),
        F.count(F.lit(1)).alias("n_records"),
    )


def area_per_thousand_all_regions(records: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Area per 1,000 inhabitants for every province, COROP region and the country per whole year."""
    pop = population_whole_years(records).filter(
        F.col("level").isin(list(LEVELS)) | ((F.col("name") == NATIONAL_NAME) & F.col("level").isNull())
    )
    list_level = F.when(F.col("level").isNull(), F.lit("land"))
    geolevel = F.when(F.col("level").isNull(), F.lit("nederland"))
    for tag, (rc_level, published) in LEVELS.items():
        list_level = list_level.when(F.col("level") == tag, F.lit(rc_level))
        geolevel = geolevel.when(F.col("level") == tag, F.lit(published))
    codes = bounded_broadcast(
        region_codes.select(
            clean_region_name("name").alias("_name"), F.col("level").alias("_level"), "code", "area_km2"
        )
    )
    joined = pop.join(codes, (pop["name"] == codes["_name"]) & (list_level == codes["_level"]), "inner")
    value = safe_ratio(F.col("area_km2"), F.col("population")) * F.lit(1000.0)
    return joined.select(
        F.col("code").alias("geoitem"), geolevel.alias("geolevel"), "year", value.alias("value")
    ).filter(F.col("value").isNotNull())


# --- entries over a folder of named parquet tables -------------------------------


def stat_name_cleaning_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stat_name_cleaning(read_table(spark, tables_dir, "stat_records"))


def stat_region_selection_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stat_region_selection(read_table(spark, tables_dir, "stat_records"))


def area_per_thousand_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_per_thousand(read_table(spark, tables_dir, "stat_records"), read_table(spark, tables_dir, "region_codes"))


def population_whole_years_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_whole_years(read_table(spark, tables_dir, "stat_records"))


def area_per_thousand_all_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_per_thousand_all_regions(
        read_table(spark, tables_dir, "stat_records"), read_table(spark, tables_dir, "region_codes")
    )


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------

_CLEAN = "trim(replace(lower({c}), '-', ' '))"
_LEVEL = (
    "case when regexp_matches({c}, '\\(([^(]*)\\)$') then regexp_extract({c}, '\\(([^(]*)\\)$', 1) end"
)

STAT_NAME_CLEANING_SQL = f"""
with c as (select distinct RegioS, {_CLEAN.format(c='RegioS')} as cleaned from stat_records),
l as (select *, {_LEVEL.format(c='cleaned')} as level from c)
select RegioS, cleaned, level,
       case when level is null then cleaned else trim(replace(cleaned, '(' || level || ')', '')) end as name
from l
"""

STAT_REGION_SELECTION_SQL = f"""
with c as (select *, trim(replace({_CLEAN.format(c='RegioS')}, '(cr)', '')) as bare,
                  {_CLEAN.format(c='RegioS')} as cleaned from stat_records)
select ID,
       case when lower(RegioS) = 'nederland' then 'nl00'
            when bare = 'noord heuvelland' then 'cr37' when bare = 'midden heuvelland' then 'cr38'
            when bare = 'zuid heuvelland' then 'cr39' else bare end as RegioS,
       Perioden, BevolkingAanHetEindeVanDePeriode_15, LevendGeborenen_21, Overledenen_37, fetched_at
from c
where lower(RegioS) = 'nederland'
   or (ends_with(cleaned, '(cr)') and (contains(bare, 'noord heuvelland') or contains(bare, 'midden heuvelland')
                                       or contains(bare, 'zuid heuvelland')))
"""

AREA_PER_THOUSAND_SQL = f"""
select s.RegioS as geoitem, s.Perioden as period,
       r.area_km2 / s.BevolkingAanHetEindeVanDePeriode_15 * 1000 as mo_12d,
       case when s.RegioS = 'nl00' then 'nederland' else 'corop_id' end as geolevel
from ({STAT_REGION_SELECTION_SQL}) s join region_codes r on r.code = s.RegioS
where regexp_full_match(s.Perioden, '[0-9]{{4}}(JJ00)?')
  and s.BevolkingAanHetEindeVanDePeriode_15 is not null and s.BevolkingAanHetEindeVanDePeriode_15 <> 0
"""

POPULATION_WHOLE_YEARS_SQL = f"""
with n as ({STAT_NAME_CLEANING_SQL})
select n.name, n.level, cast(substr(s.Perioden, 1, 4) as integer) as year,
       arg_max(s.BevolkingAanHetEindeVanDePeriode_15, (s.fetched_at, s.ID)) as population,
       count(*) as n_records
from stat_records s join n on n.RegioS = s.RegioS
where regexp_full_match(s.Perioden, '[0-9]{{4}}(JJ00)?') and s.BevolkingAanHetEindeVanDePeriode_15 is not null
group by 1, 2, 3
"""

AREA_PER_THOUSAND_ALL_REGIONS_SQL = f"""
with p as ({POPULATION_WHOLE_YEARS_SQL})
select r.code as geoitem,
       case when p.level is null then 'nederland' when p.level = 'pv' then 'prov_id' else 'corop_id' end as geolevel,
       p.year, r.area_km2 / p.population * 1000 as value
from p join region_codes r
  on {_CLEAN.format(c='r.name')} = p.name
 and r.level = case when p.level is null then 'land' when p.level = 'pv' then 'provincie'
                    when p.level = 'cr' then 'corop' end
where (p.level in ('pv', 'cr') or (p.name = 'nederland' and p.level is null)) and p.population <> 0
"""
