"""Neighbourhood liveability scores to regional yearly means.

Score rows carry a neighbourhood code that may be outdated, lower-cased or padded. The
jobs here upper-case it, apply one hop of code corrections, attach the neighbourhood's
current municipality, COROP region and province from the hierarchy workbook, and
average the scores per region and year.

The code corrections and the hierarchy are first composed into one lookup (old or
current code -> corrected code and parents), so the score facts take part in a single
join: a broadcast while the lookup is small, and otherwise one shuffle of the facts,
never one per dimension table. Means are averaged partially on the map side before
the final aggregation; the year filter reaches the parquet scan, and the dimension
tables are deduplicated before they are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indikit.functions.text import upper_code
from indikit.operators.checks import require_columns, require_non_empty
from indikit.operators.graph import resolve_chains
from indikit.operators.lookups import (
    correct_codes,
    corrected_parents,
    correction_map,
    current_neighbourhoods,
    name_to_code,
    province_neighbourhoods,
)
from indikit.operators.stages import Watch, unwatched
from indikit.plans.regions import CODE_FIX_CHAINS_SQL
from indikit.session import read_table

FOCUS_PROVINCE = "pv31"
# Survey years of the liveability monitor that are published as indicators.
ROLLUP_YEARS = (2014, 2018, 2020, 2022, 2024)
# Indicator code -> score column averaged for it.
ROLLUP_MEASURES = {"mo_10a": "lbm", "d_39a": "fys", "d_39aa": "vrz"}
SCORE_COLUMNS = ("lbm", "won", "fys", "soc", "onv", "vrz")
SCORE_FILE_KEYS = ["source_file", "corop_naam", "jaar"]


def corrected_scores(
    scores: DataFrame, code_fixes: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Every score row with ``bu_code`` upper-cased and corrected; ``bu_code_raw`` keeps the original.

    ``corrections`` (``from_code``, ``to_code``) defaults to one hop of ``code_fixes``.
    """
    require_columns(scores, ["bu_code", "jaar"], "scores")
    if corrections is None:
        corrections = correction_map(code_fixes)
    out = correct_codes(scores, corrections, "bu_code", raw_col="bu_code_raw")
    return out.select("bu_code_raw", "bu_code", "jaar", *SCORE_COLUMNS)


def scores_with_parents(
    scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Corrected score rows with gm_code, corop_naam and prov_code of the current neighbourhood row.

    One left join of the score rows with the composed correction-and-parent lookup; a
    code without a parent row keeps its corrected code and gets null parents.
    """
    require_columns(scores, ["bu_code", "jaar"], "scores")
    if corrections is None:
        corrections = correction_map(code_fixes)
    columns = ["gm_code", "corop_naam", "prov_code"]
    lookup = corrected_parents(corrections, current_neighbourhoods(nbhd_regions), columns)
    key = upper_code("bu_code")
    joined = scores.join(lookup, key == lookup["_key"], "left")
    return joined.select(
        F.coalesce(F.col("_code"), key).alias("bu_code"), "jaar", "lbm", "fys", "vrz", *columns
    )


def chain_corrections(code_fixes: DataFrame) -> DataFrame:
    """Upper-cased old code -> the code its correction chain ends at.

    Codes on a cycle have no current code and get no correction (they stay as given).
    """
    chains = resolve_chains(correction_map(code_fixes))
    return chains.filter(F.col("final_code").isNotNull()).select(
        F.col("buurt_code").alias("from_code"), F.col("final_code").alias("to_code")
    )


def province_scores(
    scores: DataFrame,
    code_fixes: DataFrame,
    nbhd_regions: DataFrame,
    province: str = FOCUS_PROVINCE,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Corrected score rows whose neighbourhood currently lies in ``province``, with its COROP name.

    ``corrections`` (``from_code``, ``to_code``; one row per ``from_code``) defaults to
    one hop of ``code_fixes``.
    """
    if corrections is None:
        corrections = correction_map(code_fixes)
    members = province_neighbourhoods(nbhd_regions, province).select("bu_code", "corop_naam")
    lookup = corrected_parents(corrections, members, ["corop_naam"]).filter(F.col("corop_naam").isNotNull())
    joined = scores.join(lookup, upper_code("bu_code") == lookup["_key"], "inner")
    return joined.withColumn("bu_code", F.col("_code")).drop("_key", "_code")


def liveability_rollup(
    scores: DataFrame,
    code_fixes: DataFrame,
    nbhd_regions: DataFrame,
    region_codes: DataFrame,
    province: str = FOCUS_PROVINCE,
    years: Sequence[int] = ROLLUP_YEARS,
    measures: dict[str, str] | None = None,
    check_members: bool = True,
    corrections: DataFrame | None = None,
    watch: Watch = unwatched,
) -> DataFrame:
    """Yearly means per COROP region of ``province`` as long indicator rows.

    Output: ``indicator, geoitem, geolevel, period, value``, one row per indicator,
    region and year with at least one kept score row; a mean of only nulls is null.
    Fails when no score row passes province membership.
    ``watch`` is called with the name and the rows of each stage and returns the rows to go on with.
    """
    measures = measures or ROLLUP_MEASURES
    members = watch("province", province_scores(scores, code_fixes, nbhd_regions, province, corrections))
    if check_members:
        require_non_empty(members, f"no score row lies in a neighbourhood of {province}")
    means = (
        watch("years", members.filter(F.col("jaar").isin(list(years))))
        .groupBy("corop_naam", "jaar")
        .agg(*[F.avg(col).alias(ind) for ind, col in measures.items()])
    )
    long = means.unpivot(["corop_naam", "jaar"], list(measures), "indicator", "value")
    coded = name_to_code(long, F.col("corop_naam"), region_codes, "geoitem")
    return watch("means", coded.select(
        "indicator",
        "geoitem",
        F.lit("corop_id").alias("geolevel"),
        F.col("jaar").cast("int").alias("period"),
        F.col("value").cast("double").alias("value"),
    ))


def score_file_sums(
    scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, province: str = FOCUS_PROVINCE, years: Sequence[int] = ROLLUP_YEARS
) -> DataFrame:
    """Sums and counts of every score per score file, COROP region of ``province`` and year."""
    members = province_scores(scores, code_fixes, nbhd_regions, province).filter(F.col("jaar").isin(list(years)))
    sums = [f(x).alias(f"{x}_{name}") for x in ROLLUP_MEASURES.values() for name, f in (("sum", F.sum), ("n", F.count))]
    return members.groupBy(*SCORE_FILE_KEYS).agg(*sums)


def score_file_means(sums: DataFrame, score_files: DataFrame, region_codes: DataFrame) -> DataFrame:
    """The rows of ``liveability_rollup`` from ``score_file_sums``, without the files that a row of ``score_files`` replaces."""
    replaced = score_files.select(F.col("replaces_file").alias("source_file"))
    mean = lambda x: F.try_divide(F.sum(f"{x}_sum"), F.sum(f"{x}_n"))
    means = sums.join(replaced, "source_file", "left_anti").groupBy("corop_naam", "jaar").agg(*[mean(x).alias(ind) for ind, x in ROLLUP_MEASURES.items()])
    long = means.unpivot(["corop_naam", "jaar"], list(ROLLUP_MEASURES), "indicator", "value")
    coded = name_to_code(long, F.col("corop_naam"), region_codes, "geoitem")
    return coded.select("indicator", "geoitem", F.lit("corop_id").alias("geolevel"), F.col("jaar").cast("int").alias("period"), "value")


def liveability_rollup_chained(
    scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, region_codes: DataFrame
) -> DataFrame:
    """As ``liveability_rollup``, with every code corrected through its whole correction chain.

    One hop leaves a neighbourhood renamed twice (old -> older -> current) at an
    intermediate code the hierarchy no longer lists, so its scores drop out of the
    means; following the chain to its end keeps them.
    """
    return liveability_rollup(
        scores, code_fixes, nbhd_regions, region_codes, corrections=chain_corrections(code_fixes)
    )


def liveability_by_municipality(
    scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Per municipality and year: row count and means of lbm, fys and vrz (all provinces)."""
    rows = scores_with_parents(scores, code_fixes, nbhd_regions, corrections).filter(F.col("gm_code").isNotNull())
    return rows.groupBy("gm_code", "jaar").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("lbm").alias("lbm"), F.avg("fys").alias("fys"), F.avg("vrz").alias("vrz")
    )


# grouping_id bits over (prov_code, corop_code, gm_code, jaar); a set bit marks a
# column rolled up in that grouping set.
_GID_COUNTRY, _GID_PROVINCE, _GID_COROP = 0b1110, 0b0110, 0b1010


def liveability_all_levels(
    scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, region_codes: DataFrame
) -> DataFrame:
    """Mean lbm per year at country, province, COROP and municipality level in one pass.

    One grouping-sets aggregation: the rows are expanded four ways and partially
    averaged on the map side, so the country group never sits whole in one task. Each
    mean is over neighbourhood rows, not a mean of means.
    """
    rows = scores_with_parents(scores, code_fixes, nbhd_regions).filter(F.col("gm_code").isNotNull())
    rows = name_to_code(rows, F.col("corop_naam"), region_codes, "corop_code")
    agg = rows.groupingSets(
        [["jaar"], ["prov_code", "jaar"], ["corop_code", "jaar"], ["gm_code", "jaar"]],
        "prov_code",
        "corop_code",
        "gm_code",
        "jaar",
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("lbm").alias("lbm"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == _GID_COUNTRY, F.lit("nederland"))
        .when(F.col("_gid") == _GID_PROVINCE, F.lit("prov_code"))
        .when(F.col("_gid") == _GID_COROP, F.lit("corop_id"))
        .otherwise(F.lit("gemeente"))
    )
    geoitem = (
        F.when(F.col("_gid") == _GID_COUNTRY, F.lit("nl00"))
        .when(F.col("_gid") == _GID_PROVINCE, F.col("prov_code"))
        .when(F.col("_gid") == _GID_COROP, F.col("corop_code"))
        .otherwise(F.col("gm_code"))
    )
    out = agg.select(level.alias("level"), geoitem.alias("geoitem"), "jaar", "n_rows", "lbm", "_gid")
    # COROP names without a code are left out of the COROP level only.
    return out.filter(~((F.col("_gid") == _GID_COROP) & F.col("geoitem").isNull())).drop("_gid")


def approx_scored_neighbourhoods(
    scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, lg_k: int = 14
) -> DataFrame:
    """Approximate distinct corrected neighbourhood codes per COROP name and year.

    A mergeable HLL sketch per group (exact while a group is small, about 0.8% error
    at ``lg_k`` 14) keeps each group's state to a few KB however many rows it has.
    """
    rows = scores_with_parents(scores, code_fixes, nbhd_regions).filter(F.col("corop_naam").isNotNull())
    return rows.groupBy("corop_naam", "jaar").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("bu_code", lg_k)).alias("approx_neighbourhoods")
    )


def approx_score_quantiles(
    scores: DataFrame,
    code_fixes: DataFrame,
    nbhd_regions: DataFrame,
    region_codes: DataFrame,
    province: str = FOCUS_PROVINCE,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of lbm per focus COROP region and year.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    n / ``accuracy``) that merges across partitions.
    """
    members = province_scores(scores, code_fixes, nbhd_regions, province).filter(F.col("lbm").isNotNull())
    q = members.groupBy("corop_naam", "jaar").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("lbm", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    coded = name_to_code(q, F.col("corop_naam"), region_codes, "geoitem")
    return coded.select(
        "geoitem",
        F.col("jaar").cast("int").alias("jaar"),
        "n_values",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def score_drop_reasons(
    scores: DataFrame,
    code_fixes: DataFrame,
    nbhd_regions: DataFrame,
    province: str = FOCUS_PROVINCE,
    years: Sequence[int] = ROLLUP_YEARS,
) -> DataFrame:
    """Account for every score row of the rollup: kept, not in the province, or year not selected."""
    members = province_neighbourhoods(nbhd_regions, province).select("bu_code", F.lit(True).alias("_member"))
    lookup = corrected_parents(correction_map(code_fixes), members, ["_member"])
    tagged = scores.select("bu_code", "jaar").join(lookup, upper_code("bu_code") == lookup["_key"], "left")
    reason = (
        F.when(F.col("_member").isNull(), F.lit("not_in_province"))
        .when(~F.col("jaar").isin(list(years)), F.lit("year_not_selected"))
        .otherwise(F.lit("kept"))
    )
    return tagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def neighbourhood_liveability_change(
    scores: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, province: str = FOCUS_PROVINCE
) -> DataFrame:
    """Mean lbm per neighbourhood of ``province`` and year, and its change since the year measured before.

    Scores under an old code and under its correction form one series. The first year of a
    neighbourhood has no previous year and no change. Scores are averaged before the window,
    which then holds one row per year of a neighbourhood.
    """
    members = province_neighbourhoods(nbhd_regions, province).select("bu_code", "prov_code", "gm_code")
    lookup = corrected_parents(correction_map(code_fixes), members, ["prov_code", "gm_code"]).filter(F.col("prov_code").isNotNull())
    rows = scores.filter(F.col("lbm").isNotNull()).select(upper_code("bu_code").alias("_found"), F.col("jaar").cast("int").alias("jaar"), "lbm")
    means = rows.join(lookup, F.col("_found") == lookup["_key"]).groupBy(F.col("_code").alias("bu_code"), "gm_code", "jaar").agg(F.avg("lbm").alias("lbm"))
    before = Window.partitionBy("bu_code").orderBy("jaar")
    return means.select(
        "bu_code", "gm_code", "jaar", "lbm", F.lag("jaar").over(before).alias("previous_jaar"), (F.col("lbm") - F.lag("lbm").over(before)).alias("change")
    )


def score_null_profile(scores: DataFrame) -> DataFrame:
    """Per year: row count and nulls per score column."""
    from indikit.operators.profiles import null_profile

    return null_profile(scores, "jaar", SCORE_COLUMNS)


# --- entries over a folder of named parquet tables -------------------------------


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "nbhd_scores"),
        read_table(spark, tables_dir, "code_fixes"),
        read_table(spark, tables_dir, "nbhd_regions"),
    )


def liveability_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, fixes, regions = _inputs(spark, tables_dir)
    return liveability_rollup(scores, fixes, regions, read_table(spark, tables_dir, "region_codes"))


def liveability_rollup_chained_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liveability_rollup_chained(*_inputs(spark, tables_dir), read_table(spark, tables_dir, "region_codes"))


def nbhd_code_correction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, fixes, _ = _inputs(spark, tables_dir)
    return corrected_scores(scores, fixes)


def province_neighbourhoods_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    regions = read_table(spark, tables_dir, "nbhd_regions")
    return province_neighbourhoods(regions, FOCUS_PROVINCE).select("bu_code", "gm_code", "gm_naam", "corop_naam")


def parent_region_lookup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_with_parents(*_inputs(spark, tables_dir))


def liveability_by_municipality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liveability_by_municipality(*_inputs(spark, tables_dir))


def liveability_by_municipality_chained_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality means over every year, with codes corrected through their whole chain."""
    scores, fixes, regions = _inputs(spark, tables_dir)
    return liveability_by_municipality(scores, fixes, regions, chain_corrections(fixes))


def liveability_all_levels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liveability_all_levels(*_inputs(spark, tables_dir), read_table(spark, tables_dir, "region_codes"))


def approx_scored_neighbourhoods_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_scored_neighbourhoods(*_inputs(spark, tables_dir))


def approx_score_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_score_quantiles(*_inputs(spark, tables_dir), read_table(spark, tables_dir, "region_codes"))


def score_drop_reasons_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_drop_reasons(*_inputs(spark, tables_dir))


def neighbourhood_liveability_change_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbourhood_liveability_change(*_inputs(spark, tables_dir))


def score_null_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_null_profile(read_table(spark, tables_dir, "nbhd_scores"))


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------

_SCORE_CTES = """
fixes as (
  select upper(buurt_code) as from_code, arg_max(upper(buurt_code_correctie), sheet_row) as to_code
  from code_fixes group by 1),
current_nbhd as (
  select bu_code, arg_max(gm_code, sheet_row) as gm_code, arg_max(corop_naam, sheet_row) as corop_naam,
         arg_max(prov_code, sheet_row) as prov_code, arg_max(gm_naam, sheet_row) as gm_naam
  from nbhd_regions group by 1),
fixed as (
  select s.bu_code as bu_code_raw, coalesce(f.to_code, upper(s.bu_code)) as bu_code,
         s.jaar, s.lbm, s.won, s.fys, s.soc, s.onv, s.vrz
  from nbhd_scores s left join fixes f on upper(s.bu_code) = f.from_code),
with_parents as (
  select f.*, n.gm_code, n.corop_naam, n.prov_code
  from fixed f left join current_nbhd n on f.bu_code = n.bu_code)
"""

LIVEABILITY_ROLLUP_SQL = f"""
with {_SCORE_CTES},
kept as (select * from with_parents where prov_code = 'pv31' and jaar in (2014, 2018, 2020, 2022, 2024)),
means as (select corop_naam, jaar, avg(lbm) as lbm, avg(fys) as fys, avg(vrz) as vrz from kept group by 1, 2)
select l.indicator, c.code as geoitem, 'corop_id' as geolevel, cast(l.jaar as integer) as period, l.value
from (select 'mo_10a' as indicator, corop_naam, jaar, lbm as value from means
      union all select 'd_39a', corop_naam, jaar, fys from means
      union all select 'd_39aa', corop_naam, jaar, vrz from means) l
left join region_codes c on c.name = l.corop_naam
"""

# The rollup with the one-hop correction table replaced by the end of each chain.
LIVEABILITY_ROLLUP_CHAINED_SQL = (
    LIVEABILITY_ROLLUP_SQL[: LIVEABILITY_ROLLUP_SQL.index("fixes as (")]
    + "fixes as (select buurt_code as from_code, final_code as to_code "
    + f"from ({CODE_FIX_CHAINS_SQL}) where final_code is not null),\n"
    + LIVEABILITY_ROLLUP_SQL[LIVEABILITY_ROLLUP_SQL.index("current_nbhd as ("):]
)

NEIGHBOURHOOD_LIVEABILITY_CHANGE_SQL = f"""
with {_SCORE_CTES},
means as (select bu_code, gm_code, cast(jaar as integer) as jaar, avg(lbm) as lbm
          from with_parents where prov_code = 'pv31' and lbm is not null group by all)
select m.bu_code, m.gm_code, m.jaar, m.lbm, p.jaar as previous_jaar, m.lbm - p.lbm as change
from means m left join means p on p.bu_code = m.bu_code
  and p.jaar = (select max(e.jaar) from means e where e.bu_code = m.bu_code and e.jaar < m.jaar)
"""

NBHD_CODE_CORRECTION_SQL = f"""
with {_SCORE_CTES}
select bu_code_raw, bu_code, jaar, lbm, won, fys, soc, onv, vrz from fixed
"""

PROVINCE_NEIGHBOURHOODS_SQL = f"""
with {_SCORE_CTES}
select bu_code, gm_code, gm_naam, corop_naam from current_nbhd where prov_code = 'pv31'
"""

PARENT_REGION_LOOKUP_SQL = f"""
with {_SCORE_CTES}
select bu_code, jaar, lbm, fys, vrz, gm_code, corop_naam, prov_code from with_parents
"""

LIVEABILITY_BY_MUNICIPALITY_SQL = f"""
with {_SCORE_CTES}
select gm_code, jaar, count(*) as n_rows, avg(lbm) as lbm, avg(fys) as fys, avg(vrz) as vrz
from with_parents where gm_code is not null group by 1, 2
"""

# The municipality means with the one-hop correction table replaced by the end of each chain.
LIVEABILITY_BY_MUNICIPALITY_CHAINED_SQL = (
    LIVEABILITY_BY_MUNICIPALITY_SQL[: LIVEABILITY_BY_MUNICIPALITY_SQL.index("fixes as (")]
    + "fixes as (select buurt_code as from_code, final_code as to_code "
    + f"from ({CODE_FIX_CHAINS_SQL}) where final_code is not null),\n"
    + LIVEABILITY_BY_MUNICIPALITY_SQL[LIVEABILITY_BY_MUNICIPALITY_SQL.index("current_nbhd as ("):]
)

LIVEABILITY_ALL_LEVELS_SQL = f"""
with {_SCORE_CTES},
rows as (select * from with_parents where gm_code is not null)
select 'nederland' as level, 'nl00' as geoitem, jaar, count(*) as n_rows, avg(lbm) as lbm from rows group by jaar
union all
select 'prov_code', prov_code, jaar, count(*), avg(lbm) from rows group by prov_code, jaar
union all
select 'corop_id', c.code, jaar, count(*), avg(lbm)
from rows r join region_codes c on c.name = r.corop_naam group by c.code, jaar
union all
select 'gemeente', gm_code, jaar, count(*), avg(lbm) from rows group by gm_code, jaar
"""

SCORE_DROP_REASONS_SQL = f"""
with {_SCORE_CTES}
select case when coalesce(prov_code, '') <> 'pv31' then 'not_in_province'
            when jaar not in (2014, 2018, 2020, 2022, 2024) then 'year_not_selected'
            else 'kept' end as reason, count(*) as rows
from with_parents group by 1
"""

SCORE_NULL_PROFILE_SQL = """
select jaar, count(*) as n_rows, count(*) - count(lbm) as null_lbm, count(*) - count(won) as null_won,
       count(*) - count(fys) as null_fys, count(*) - count(soc) as null_soc,
       count(*) - count(onv) as null_onv, count(*) - count(vrz) as null_vrz
from nbhd_scores group by jaar
"""

APPROX_SCORED_NEIGHBOURHOODS_SQL = f"""
with {_SCORE_CTES}
select corop_naam, jaar, count(distinct bu_code) as approx_neighbourhoods
from with_parents where corop_naam is not null group by 1, 2
"""
