"""Region hierarchy jobs: final codes of correction chains and flattened ancestors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.operators.graph import region_closure, resolve_chains
from indikit.operators.lookups import bounded_broadcast, correction_map, current_neighbourhoods
from indikit.session import read_table


def code_fix_chains(code_fixes: DataFrame) -> DataFrame:
    """Every corrected code followed to its current code (or null on a cycle), with the hop count."""
    return resolve_chains(correction_map(code_fixes))


def region_ancestors(nbhd_regions: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Every current neighbourhood with each ancestor: municipality, COROP region and up to the country."""
    nbhd = current_neighbourhoods(nbhd_regions)
    municipality = nbhd.select("bu_code", F.lit(1).alias("depth"), F.col("gm_code").alias("ancestor"),
                               F.lit("gemeente").alias("level"))
    corop_codes = bounded_broadcast(region_codes.select(F.col("name").alias("corop_naam"), F.col("code").alias("_corop")))
    closure = bounded_broadcast(region_closure(region_codes))
    upper = (
        nbhd.join(corop_codes, "corop_naam", "inner")
        .join(closure, F.col("_corop") == closure["code"], "inner")
        .select("bu_code", (F.col("dist") + 2).alias("depth"), "ancestor", "level")
    )
    return municipality.unionByName(upper).select("bu_code", F.col("depth").cast("int").alias("depth"), "ancestor", "level")


def code_fix_chains_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_fix_chains(read_table(spark, tables_dir, "code_fixes"))


def region_ancestors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_ancestors(read_table(spark, tables_dir, "nbhd_regions"), read_table(spark, tables_dir, "region_codes"))


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------

REGION_ANCESTORS_SQL = """
with recursive nb as (
  select bu_code, arg_max(gm_code, sheet_row) as gm_code, arg_max(corop_naam, sheet_row) as corop_naam
  from nbhd_regions group by 1),
up(bu_code, depth, ancestor, level, parent) as (
  select nb.bu_code, 2, c.code, c.level, c.parent_code from nb join region_codes c on c.name = nb.corop_naam
  union all
  select up.bu_code, up.depth + 1, c.code, c.level, c.parent_code
  from up join region_codes c on c.code = up.parent)
select bu_code, 1 as depth, gm_code as ancestor, 'gemeente' as level from nb
union all
select bu_code, depth, ancestor, level from up
"""

CODE_FIX_CHAINS_SQL = """
with recursive m as (
  select upper(buurt_code) as f, arg_max(upper(buurt_code_correctie), sheet_row) as t from code_fixes group by 1),
walk(start, cur, nxt, path, hops, state) as (
  select f, f, t, [f], 1, null::varchar from m
  union all
  select start, nxt, m2.t, list_append(path, nxt), hops + 1,
         case when m2.t is null then 'end' end
  from walk left join m m2 on m2.f = walk.nxt
  where state is null and nxt <> cur and not list_contains(path, nxt) and m2.f is not null
),
ends as (
  select start, cur, nxt, path, hops,
         case when nxt = cur then 'self' when list_contains(path, nxt) then 'cycle'
              when nxt not in (select f from m) then 'end' end as kind
  from walk)
select start as buurt_code,
       case kind when 'cycle' then null else nxt end as final_code,
       cast(case kind when 'cycle' then len(path) else hops end as integer) as hops
from ends where kind is not null
"""
