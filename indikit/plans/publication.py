"""The history of publications: what readers saw, from which run on and until when.

Every run publishes a whole fact table as the version of its day. A reader takes the latest completed
run before a day, never a mixture of two, and the runs together tell when each value appeared, was
revised or was withdrawn.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indikit.plans.construction import construction_rows, summed_projects
from indikit.plans.facts import complete_facts, joined_facts
from indikit.plans.forms import form_indicators
from indikit.plans.liveability import score_file_means, score_file_sums
from indikit.plans.statistics import area_per_thousand
from indikit.plans.survey import survey_satisfaction_shares
from indikit.session import checkpoint_root
from indikit.sinks.publish import FACT_COLUMNS
from indikit.sinks.versions import VERSION, append_version, committed_rows, committed_versions

#: Values closer than this are equal: sums may be added up in another order in each run.
SAME_VALUE = 1e-9


def sums_of_files(score_rows: DataFrame, code_fixes: DataFrame, nbhd_regions: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores and dwellings added up per delivered file and stored, so that no run reads the rows again."""
    checkpoint_root(projects.sparkSession)
    return score_file_sums(score_rows, code_fixes, nbhd_regions).checkpoint(), summed_projects(projects).checkpoint()


def facts_before(
    day: date, score_sums: DataFrame, project_sums: DataFrame, score_files: DataFrame, region_codes: DataFrame,
    survey_answers: DataFrame, stat_records: DataFrame, history: DataFrame, source_files: DataFrame, form_entries: DataFrame,
) -> DataFrame:
    """The complete facts from what arrived before ``day``, as if later files didn't exist.

    The first two tables are those of ``sums_of_files``. A score file that another one has replaced by then doesn't count.
    """
    start = F.lit(day).cast("timestamp")
    arrived = lambda rows, column: rows.filter(F.col(column) < start)
    files, scored = arrived(source_files, "delivered_at"), arrived(score_files, "delivered_at")
    live = score_file_means(score_sums.join(scored, "source_file", "left_semi"), scored, region_codes)
    delivered_history = history if not files.filter("kind = 'history'").isEmpty() else history.limit(0)
    return complete_facts(joined_facts(
        live, survey_satisfaction_shares(survey_answers, region_codes), area_per_thousand(arrived(stat_records, "fetched_at"), region_codes),
        construction_rows(delivered_history, project_sums, files), form_indicators(arrived(form_entries, "received_at")),
    ))


def run_number(day: date) -> int:
    """The version under which the run of ``day`` is stored."""
    return day.year * 10_000 + day.month * 100 + day.day


def publish_run(facts: DataFrame, path: str, day: date) -> None:
    """Publish a whole fact table as the run of ``day``; readers see it once all of it is stored."""
    append_version(facts.select(*FACT_COLUMNS), path, run_number(day))


def published_on(spark: SparkSession, path: str, day: date) -> DataFrame:
    """The published table as readers saw it at the end of ``day``: the latest run completed by then."""
    runs = [x for x in committed_versions(spark, path) if x <= run_number(day)]
    return committed_rows(spark, path).filter(F.col(VERSION) == max(runs, default=-1)).select(*FACT_COLUMNS)


def published_spans(spark: SparkSession, path: str) -> DataFrame:
    """Each different published row with the first and last run of every unbroken series of runs that hold it.

    ``last_run`` is null while the row is still published. Repeated rows of a run count once. A row
    whose value moved by less than ``SAME_VALUE`` is the same row.
    """
    runs = sorted(committed_versions(spark, path))
    number = F.array_position(F.array(*[F.lit(x).cast("long") for x in runs]), F.col(VERSION)).cast("int") - 1
    dims = F.array_sort(F.map_entries("dims"))
    own = ["indicator", "geolevel", "geoitem", "period", "entries", "value_text"]
    rows = committed_rows(spark, path).withColumn("entries", dims).withColumn("run", number)
    rows = rows.groupBy(*own, "value").agg(F.collect_set("run").alias("runs"))
    by_value = Window.partitionBy(*own).orderBy("value")
    apart = F.coalesce(F.col("value") - F.lag("value").over(by_value) >= SAME_VALUE, F.col("value").isNotNull())
    rows = rows.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(by_value))
    held = rows.groupBy(*own, "group").agg(F.min("value").alias("value"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"))
    starts = F.filter("runs", lambda x: ~F.array_contains("runs", x - 1))
    ends = F.filter("runs", lambda x: ~F.array_contains("runs", x + 1))
    spans = held.select(*own, "value", F.inline(F.arrays_zip(starts.alias("start"), ends.alias("end"))))
    day = lambda run: F.to_date(F.get(F.array(*[F.lit(str(x)) for x in runs]), run), "yyyyMMdd")
    last = F.when(F.col("end") < len(runs) - 1, day(F.col("end")))
    return spans.select("indicator", "geolevel", "geoitem", "period", F.map_from_entries("entries").alias("dims"), "value", "value_text", day(F.col("start")).alias("first_run"), last.alias("last_run"))
