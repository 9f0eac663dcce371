"""Runs that say what they let through: the release of hand-entered values and the row accounting of a full run."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.operators.checks import STEWARD_COLUMN, SensitiveColumnWarning
from indikit.operators.stages import StageCounts
from indikit.plans import facts
from indikit.plans.construction import construction_kpis, history_series
from indikit.plans.forms import FORM_GEOITEM, FORM_GEOLEVEL, TICKED, form_indicators, usable_form_rows
from indikit.plans.liveability import liveability_rollup
from indikit.plans.statistics import area_per_thousand
from indikit.plans.survey import survey_satisfaction_shares
from indikit.session import read_table, scratch_dir
from indikit.sinks.publish import publish_indicators


def reviewed_values(forms: DataFrame) -> DataFrame:
    """Every hand-entered value with its ``status``: ``steward_data``, ``not_checked`` or ``released``.

    A file with a data steward's handle in any row releases nothing. A value is released only if the row that
    it comes from is marked as checked; a later, checked row doesn't take its place.
    """
    has_steward = F.max(F.col(STEWARD_COLUMN).isNotNull()) if STEWARD_COLUMN in forms.columns else F.max(F.lit(False))
    files = forms.groupBy("source_file").agg(has_steward.alias("_steward"))
    supplier = F.min_by(F.struct(F.col("invoerveld").alias("value"), "check_1"), "line_no").alias("_own")
    values = usable_form_rows(forms).groupBy("source_file", "indicator_nr", "period").agg(supplier).join(files, "source_file")
    checked = F.coalesce(F.col("_own.check_1") == TICKED, F.lit(False))
    status = F.when(F.col("_steward"), "steward_data").when(~checked, "not_checked").otherwise("released")
    return values.select("source_file", "indicator_nr", "period", F.col("_own.value").alias("value"), status.alias("status"))


def release_forms(forms: DataFrame, out_dir: str, held_dir: str) -> DataFrame:
    """Publish the released values, one file an indicator, and write the held ones with their reasons to ``held_dir``.

    Warns of each file with steward data by its name. Returns all values with their status.
    """
    values = reviewed_values(forms)
    if STEWARD_COLUMN in forms.columns:
        for x in forms.filter(F.col(STEWARD_COLUMN).isNotNull()).select("source_file").distinct().toLocalIterator():
            warnings.warn(f"{x.source_file}: not released, as it holds {STEWARD_COLUMN!r}", SensitiveColumnWarning, stacklevel=2)
    values.filter("status != 'released'").write.parquet(held_dir)
    released = values.filter("status = 'released'").withColumns({"geolevel": F.lit(FORM_GEOLEVEL), "geoitem": F.lit(FORM_GEOITEM)})
    number = F.when(F.col("value").rlike(facts.POINT_NUMBER), F.col("value").try_cast("double"))
    publish_indicators(facts.as_facts(released, F.col("indicator_nr"), number, value_text=F.col("value")), out_dir)
    return values


def reviewed_form_release_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_forms(read_table(spark, tables_dir, "form_entries"), scratch_dir(spark, "released"), scratch_dir(spark, "held"))


def run_row_accounting_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact table and tell how many rows went into and out of each stage of that run."""
    counts, tables = StageCounts(), {x: read_table(spark, tables_dir, x) for x in facts.FACT_INPUTS}
    source = lambda pipeline, name: counts.watch(pipeline)("source", tables[name])
    codes = tables["region_codes"]
    live = liveability_rollup(source("liveability", "nbhd_scores"), tables["code_fixes"], tables["nbhd_regions"], codes, check_members=False, watch=counts.watch("liveability"))
    area = area_per_thousand(source("statistics", "stat_records"), codes, watch=counts.watch("statistics"))
    kpis = construction_kpis(source("projects", "projects"), tables["source_files"], watch=counts.watch("projects"))
    history = counts.watch("history")("indicators", history_series(source("history", "history")))
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", SensitiveColumnWarning)
        forms = form_indicators(source("forms", "form_entries"), watch=counts.watch("forms"))
    survey = counts.watch("survey")("shares", survey_satisfaction_shares(source("survey", "survey_answers"), codes))
    table = counts.watch("fact_table")
    parts = table("source", facts.joined_facts(live, survey, area, history.unionByName(kpis), forms))
    facts.write_fact_table(table("publish", facts.complete_facts(parts)), scratch_dir(spark, "accounted-facts"))
    return counts.accounting(spark)
