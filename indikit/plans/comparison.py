"""Comparisons between regions: building beside population, and neighbourhoods that score alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indikit.functions.text import clean_region_name
from indikit.operators.lookups import province_neighbourhoods
from indikit.operators.nearest import nearest_points
from indikit.plans.construction import with_file_period
from indikit.plans.liveability import _SCORE_CTES, FOCUS_PROVINCE, corrected_scores
from indikit.plans.statistics import _CLEAN, POPULATION_WHOLE_YEARS_SQL, population_whole_years
from indikit.session import checkpoint_root, read_table

#: Scores that say how alike two neighbourhoods are.
ALIKE_BY = ("won", "fys", "soc", "onv", "vrz")
#: Distances closer than this are equal.
SAME_DISTANCE = 1e-9
#: Neighbourhoods that are compared with each other at once.
ROWS_TOGETHER = 2_000


def dwellings_and_population(projects: DataFrame, source_files: DataFrame, records: DataFrame) -> DataFrame:
    """Net dwellings added beside population change, per municipality and year with project rows.

    Names are compared without regard to case, hyphens and outer spaces. Dwellings are summed before
    they meet the populations, so both sides of the joins are as small as the list of municipalities.
    """
    added = lambda column: F.coalesce(F.sum(column), F.lit(0))
    rows = with_file_period(projects.filter(F.col("gemeente").isNotNull()), source_files)
    built = rows.groupBy(clean_region_name("gemeente").alias("gemeente"), F.col("period").alias("year")).agg(
        (added("aantal_toevoegingen") - added("aantal_onttrekkingen")).cast("bigint").alias("dwellings_added")
    )
    people = population_whole_years(records).filter("level = 'gm'").select(F.col("name").alias("gemeente"), "year", F.col("population").cast("double").alias("population"))
    before = people.select("gemeente", (F.col("year") + 1).alias("year"), F.col("population").alias("before"))
    joined = built.join(people, ["gemeente", "year"], "left").join(before, ["gemeente", "year"], "left")
    return joined.select(
        "gemeente", "year", "dwellings_added", "population", (F.col("population") - F.col("before")).alias("population_change"),
        (F.try_divide(F.col("dwellings_added").cast("double"), F.col("population")) * 1000).alias("added_per_thousand"),
    )


def similar_neighbourhoods(scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, province: str = FOCUS_PROVINCE, year: int = 2024, k: int = 10) -> DataFrame:
    """For each neighbourhood of ``province`` the ``k`` of the whole country whose mean scores are nearest.

    Every neighbourhood with all five scores is a candidate, but only those in reach are compared. Neighbourhoods
    with the same scores are compared as one, which its first ``k + 1`` codes then stand for. Equal distances go by
    code. ``lbm_difference`` is positive where the similar neighbourhood scores better overall.
    """
    rows = corrected_scores(scores.filter(F.col("jaar") == year), code_fixes)
    means = rows.groupBy("bu_code").agg(*(F.avg(x).alias(x) for x in (*ALIKE_BY, "lbm"))).dropna(subset=list(ALIKE_BY))
    means = means.join(nbhd_regions.select("bu_code").distinct(), "bu_code", "left_semi").filter(" and ".join(f"abs({x}) < double('infinity')" for x in ALIKE_BY))
    own = province_neighbourhoods(nbhd_regions, province).select("bu_code", F.lit(True).alias("asked"))
    checkpoint_root(scores.sparkSession)
    means = means.join(own, "bu_code", "left").fillna(False, "asked").checkpoint()
    spots = means.groupBy(*ALIKE_BY).agg(F.min("bu_code").alias("spot"), F.bool_or("asked").alias("asked"))
    near = nearest_points(spots, "spot", ALIKE_BY, k + 1, 1000 * SAME_DISTANCE, ROWS_TOGETHER)
    at_spot = means.join(spots.drop("asked"), list(ALIKE_BY))
    asked = at_spot.filter("asked").select("spot", "bu_code", F.col("lbm").alias("own_lbm"))
    first = F.row_number().over(Window.partitionBy("spot").orderBy("bu_code"))
    others = at_spot.withColumn("_n", first).filter(F.col("_n") <= k + 1).select(F.col("spot").alias("near"), F.col("bu_code").alias("similar_bu_code"), "lbm")
    pairs = near.join(asked, "spot").join(others, "near").filter("bu_code != similar_bu_code").withColumn("lbm_difference", F.col("lbm") - F.col("own_lbm"))
    by_distance = Window.partitionBy("bu_code").orderBy("distance")
    further = F.col("distance") - F.lag("distance").over(by_distance) >= SAME_DISTANCE
    pairs = pairs.withColumn("further", F.coalesce(further, F.lit(False)).cast("int")).withColumn("step", F.sum("further").over(by_distance))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("bu_code").orderBy("step", "similar_bu_code")))
    return ranked.filter(F.col("rank") <= k).select("bu_code", "rank", "similar_bu_code", "distance", "lbm_difference")


def dwellings_and_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwellings_and_population(*(read_table(spark, tables_dir, x) for x in ("projects", "source_files", "stat_records")))


def similar_neighbourhoods_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_neighbourhoods(*(read_table(spark, tables_dir, x) for x in ("nbhd_scores", "code_fixes", "nbhd_regions")))


DWELLINGS_AND_POPULATION_SQL = f"""
with people as (select name, year, population from ({POPULATION_WHOLE_YEARS_SQL}) where level = 'gm'),
built as (
  select {_CLEAN.format(c='p.gemeente')} as gemeente, cast(f.period as integer) as year,
         coalesce(sum(p.aantal_toevoegingen), 0) - coalesce(sum(p.aantal_onttrekkingen), 0) as dwellings_added
  from projects p join source_files f using (source_file) where p.gemeente is not null group by 1, 2)
select b.gemeente, b.year, cast(b.dwellings_added as bigint), cast(p.population as double), cast(p.population - q.population as double),
       case when p.population <> 0 then b.dwellings_added / p.population * 1000 end
from built b left join people p on p.name = b.gemeente and p.year = b.year
             left join people q on q.name = b.gemeente and q.year = b.year - 1
"""

SIMILAR_NEIGHBOURHOODS_SQL = f"""
with {_SCORE_CTES},
means as (
  select bu_code, avg(won) as won, avg(fys) as fys, avg(soc) as soc, avg(onv) as onv, avg(vrz) as vrz, avg(lbm) as lbm
  from fixed where jaar = 2024 and bu_code in (select bu_code from nbhd_regions) group by 1
  having count(won) > 0 and count(fys) > 0 and count(soc) > 0 and count(onv) > 0 and count(vrz) > 0),
pairs as (
  select a.bu_code, b.bu_code as similar_bu_code, b.lbm - a.lbm as lbm_difference,
         sqrt((a.won - b.won) ** 2 + (a.fys - b.fys) ** 2 + (a.soc - b.soc) ** 2 + (a.onv - b.onv) ** 2 + (a.vrz - b.vrz) ** 2) as distance
  from means a join means b on a.bu_code <> b.bu_code
  where a.bu_code in (select bu_code from current_nbhd where prov_code = 'pv31'))
select bu_code, row_number() over (partition by bu_code order by round(distance, 8), similar_bu_code) as rank, similar_bu_code, distance, lbm_difference
from pairs qualify rank <= 10
"""
