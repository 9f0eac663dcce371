"""Publications that readers see as a whole, and their history."""

from datetime import date

from pyspark.sql import functions as F

from indikit.plans import publication
from indikit.plans.construction import construction_kpis
from indikit.plans.liveability import liveability_rollup, score_file_means
from indikit.session import read_table
from tests.compare import assert_same_rows

SCHEMA = "indicator string, geolevel string, geoitem string, period string, dims map<string,string>, value double, value_text string"


def test_runs_don_t_read_the_rows_of_delivered_files_again(spark, sf01):
    table = lambda name: read_table(spark, sf01, name)
    fixes, regions, codes, projects, files = map(table, ("code_fixes", "nbhd_regions", "region_codes", "projects", "source_files"))
    sums = publication.sums_of_files(table("score_rows"), fixes, regions, projects)
    others = map(table, ("score_files", "region_codes", "survey_answers", "stat_records", "history", "source_files", "form_entries"))
    run = publication.facts_before(date(2027, 1, 1), *sums, *others)
    assert {"score_rows", "projects", "history"} & {x.split("/")[-1].removesuffix(".parquet") for x in run.inputFiles()} == {"history"}
    assert_same_rows(construction_kpis(sums[1], files).collect(), construction_kpis(projects, files).collect())
    replaced = table("score_files").select(F.col("replaces_file").alias("source_file"))
    current = table("score_rows").join(replaced, "source_file", "left_anti")
    assert_same_rows(score_file_means(sums[0], table("score_files"), codes).collect(), liveability_rollup(current, fixes, regions, codes).collect())
