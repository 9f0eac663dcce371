"""Streaming and incremental indicator jobs that survive restarts.

All jobs read arriving files with Structured Streaming's file source, whose checkpoint
records which files were processed, so a restart resumes where it stopped. Outputs are
append-only versioned tables (``indikit.sinks.versions``) with the micro-batch id as
version: nothing written earlier is deleted, and readers take the latest rows per key.

- Form exports and project deliveries: each micro-batch recomputes the keys it touches
  (whole source files, or whole periods) and appends them; a file delivered again, or
  a batch replayed after a crash, gives the same rows for its key.
- Score files: the running sum and count of every score per region and year live in
  the stream's state store (checkpointed with it), so a year may arrive in any number
  of files and earlier files are never reread; each batch appends the groups it
  changed.
- Scores while codes and boundaries change: the state is kept per code as given, and the
  corrections and regions that have arrived are applied when the means are read.
- Statistics pages: area per inhabitant is row-wise, so the stream appends to a file
  sink, which commits each batch exactly once through its own log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indikit.functions.text import upper_code
from indikit.operators.checks import STEWARD_COLUMN
from indikit.operators.lookups import corrected_parents, correction_map, current_neighbourhoods, name_to_code
from indikit.plans.construction import construction_kpis
from indikit.plans.forms import form_indicators
from indikit.plans.liveability import FOCUS_PROVINCE, ROLLUP_MEASURES, ROLLUP_YEARS, SCORE_FILE_KEYS, province_scores, score_file_means, score_file_sums
from indikit.plans.statistics import area_per_thousand
from indikit.sinks.versions import append_version, committed_rows, committed_versions, latest_rows, next_version
from indikit.sources.stat_pages import PAGE_SCHEMA

FORM_ENTRIES_SCHEMA = (
    "source_file string, line_no int, indicator_nr string, invoerveld string, eenheid string, toelichting string, "
    "gewenste_visualisatie string, bron string, verversingsfrequentie string, bijlagen string, "
    "datum_van_invoer string, peildatum string, check_1 string, check_2 string, pc_cyclus string, "
    "operationeel_databewaker string, received_at timestamp_ntz"
)
PROJECTS_SCHEMA = (
    "plan_id bigint, source_file string, gemeente string, corop string, soort string, aantal_toevoegingen bigint, "
    "aantal_onttrekkingen bigint, huur_koop string, prijsklasse string, woningtype string, locatie string, "
    "toelichting string"
)
SCORES_SCHEMA = "bu_code string, jaar int, lbm double, won double, fys double, soc double, onv double, vrz double"

SCORE_ROWS_SCHEMA = "source_file string, bu_code string, jaar int, lbm double, fys double, vrz double"

CODE_FIXES_SCHEMA = "buurt_code string, buurt_code_correctie string, sheet_row long"
NBHD_REGIONS_SCHEMA = "bu_code string, bu_naam string, gm_code string, gm_naam string, corop_naam string, prov_code string, sheet_row long"
MUNICIPAL_MEASURES = ("lbm", "fys", "vrz")


#: Bytes of input of one micro-batch where the number of files doesn't say how much there is to do.
BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, schema: str, input_dir: str, files_per_batch: int | None, kind: str = "parquet") -> DataFrame:
    """Arriving files, ``files_per_batch`` at a time, or without it as many as make up ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).format(kind).load(input_dir)


def _with_delivery(stream: DataFrame) -> DataFrame:
    return stream.withColumn("_delivery", F.struct("_metadata.file_modification_time", "_metadata.file_path"))


def _last_delivered(rows: DataFrame) -> DataFrame:
    """Each source file's rows from the last input file that holds it, if one batch has several."""
    last = rows.groupBy("source_file").agg(F.max("_delivery").alias("_delivery"))
    return rows.join(last, ["source_file", "_delivery"], "left_semi").drop("_delivery")


def _run(stream: DataFrame, checkpoint_dir: str, batch: Callable[[DataFrame, int], None], wait: bool) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def run_form_indicator_stream(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None, wait: bool = True
) -> StreamingQuery:
    """Keep first form values per file, code and month current as export files arrive.

    Each input file holds all rows of one or more whole source files. Output is a
    versioned table keyed by ``source_file``; the data-steward column is dropped before
    writing.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = _last_delivered(df.drop(STEWARD_COLUMN))
        append_version(form_indicators(rows), output_dir, batch_id)

    return _run(_with_delivery(_file_stream(spark, FORM_ENTRIES_SCHEMA, input_dir, files_per_batch)), checkpoint_dir, batch, wait)


def read_form_indicator_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current form values: each source file's rows from the latest batch that held it."""
    return latest_rows(spark, output_dir, ["source_file"]).select(
        "source_file", "geolevel", "geoitem", "period", "indicator_nr", "value"
    )


def run_project_deliveries(
    spark: SparkSession,
    input_dir: str,
    source_files: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    wait: bool = True,
) -> StreamingQuery:
    """Recompute construction KPIs per delivered projects file; its period's rows replace earlier ones.

    ``input_dir`` receives the announcements of ``announce_delivery``, so a delivery is taken as a whole
    however many files hold it. Processed deliveries are recorded by the stream checkpoint and in
    ``<output_dir>/_deliveries`` (source files per batch).
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.sparkSession.read.schema(PROJECTS_SCHEMA).parquet(*[x.value for x in df.collect()])
        append_version(construction_kpis(rows, source_files), output_dir, batch_id, ["period"])
        delivered = rows.select("source_file").distinct()
        append_version(delivered, f"{output_dir.rstrip('/')}/_deliveries", batch_id)

    return _run(_file_stream(spark, "value string", input_dir, files_per_batch, "text"), checkpoint_dir, batch, wait)


def announce_delivery(spark: SparkSession, folder: str, announcement: str) -> None:
    """Say in a small text file, in the new folder ``announcement``, that all parquet files of a delivery are in ``folder``."""
    spark.range(1).select(F.lit(folder).alias("value")).coalesce(1).write.text(announcement)


def read_kpi_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current construction KPIs: each period's rows from the latest batch that held it."""
    return latest_rows(spark, output_dir, ["period"]).select(
        "indicator", "geoitem", "geolevel", F.col("period").cast("int").alias("period"), "value"
    )


def run_score_years(
    spark: SparkSession,
    input_dir: str,
    code_fixes: DataFrame,
    nbhd_regions: DataFrame,
    region_codes: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    wait: bool = True,
    province: str = FOCUS_PROVINCE,
    years: Sequence[int] = ROLLUP_YEARS,
) -> StreamingQuery:
    """Regional liveability means per year, kept current as score files arrive.

    Score rows are corrected and matched to the province's neighbourhoods as they
    stream in (joins with the static dimension tables), then averaged per COROP region
    and year by a streaming aggregation whose state holds each group's sum and count.
    A year can be spread over several files and batches. Each batch appends the groups
    it changed; ``read_score_means_output`` gives the rows of ``liveability_rollup``.
    """
    scores = _file_stream(spark, SCORES_SCHEMA, input_dir, files_per_batch)
    members = province_scores(scores, code_fixes, nbhd_regions, province).filter(F.col("jaar").isin(list(years)))
    means = members.groupBy("corop_naam", "jaar").agg(
        *[F.avg(col).alias(ind) for ind, col in ROLLUP_MEASURES.items()]
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        long = df.unpivot(["corop_naam", "jaar"], list(ROLLUP_MEASURES), "indicator", "value")
        coded = name_to_code(long, F.col("corop_naam"), region_codes, "geoitem")
        rows = coded.select(
            "indicator", "corop_naam", "geoitem", F.lit("corop_id").alias("geolevel"),
            F.col("jaar").cast("int").alias("period"), F.col("value").cast("double").alias("value"),
        )
        append_version(rows, output_dir, batch_id)

    query = (
        means.writeStream.outputMode("update")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_score_means_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current means: every region, year and indicator from the latest batch that changed it."""
    keys = ["indicator", "corop_naam", "period"]
    # A replayed batch may sum in another order and differ in the last digit: one row per key.
    return latest_rows(spark, output_dir, keys, distinct=False).dropDuplicates(keys).select(
        "indicator", "geoitem", "geolevel", "period", "value"
    )


def run_score_files(
    spark: SparkSession, input_dir: str, code_fixes: DataFrame, nbhd_regions: DataFrame, output_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, wait: bool = True, province: str = FOCUS_PROVINCE, years: Sequence[int] = ROLLUP_YEARS,
) -> StreamingQuery:
    """Sums and counts of every score per score file, region and year, so that a file can be taken back later.

    Each input file holds all rows of one or more whole score files; one that is read again
    replaces what it gave before.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        append_version(score_file_sums(_last_delivered(df), code_fixes, nbhd_regions, province, years), output_dir, batch_id)

    return _run(_with_delivery(_file_stream(spark, SCORE_ROWS_SCHEMA, input_dir, files_per_batch)), checkpoint_dir, batch, wait)


def read_score_files_output(spark: SparkSession, output_dir: str, score_files: DataFrame, region_codes: DataFrame) -> DataFrame:
    """The regional means over all score files that no row of ``score_files`` replaces; empty without any."""
    if not next_version(spark, output_dir):
        return spark.createDataFrame([], "indicator string, geoitem string, geolevel string, period int, value double")
    sums = latest_rows(spark, output_dir, ["source_file"], distinct=False).dropDuplicates(SCORE_FILE_KEYS)
    return score_file_means(sums, score_files, region_codes)


def run_code_sums(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 4, wait: bool = True) -> StreamingQuery:
    """Running sums and counts of every score per year and neighbourhood code as given, in upper case.

    They say nothing about where a neighbourhood lies or what its code was corrected to, so both may
    change later without a score being read again. The state grows with the codes and years, not with the scores.
    """
    scores = _file_stream(spark, SCORES_SCHEMA, input_dir, files_per_batch)
    sums = [f(x).alias(f"{x}_{name}") for x in MUNICIPAL_MEASURES for name, f in (("sum", F.sum), ("n", F.count))]
    totals = scores.groupBy(upper_code("bu_code").alias("code"), "jaar").agg(F.count("*").alias("n_rows"), *sums)
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: append_version(df, output_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def run_sheet_rows(spark: SparkSession, schema: str, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 4, wait: bool = True) -> StreamingQuery:
    """Collect the rows of a growing workbook table; a row that is read again is the same row."""
    rows = _file_stream(spark, schema, input_dir, files_per_batch)
    return _run(rows, checkpoint_dir, lambda df, batch_id: append_version(df, output_dir, batch_id), wait)


def read_municipal_means(spark: SparkSession, sums_dir: str, fixes_dir: str, regions_dir: str) -> DataFrame:
    """Mean scores per municipality and year under the corrections and regions that have arrived so far.

    Gives the rows of ``liveability_by_municipality`` over all scores read until now. Sums of codes that a
    correction brings together are added up; a folder that nothing has arrived in counts as an empty table.
    """
    arrived = lambda path, schema: committed_rows(spark, path) if committed_versions(spark, path) else spark.createDataFrame([], schema)
    lookup = corrected_parents(correction_map(arrived(fixes_dir, CODE_FIXES_SCHEMA)), current_neighbourhoods(arrived(regions_dir, NBHD_REGIONS_SCHEMA)), ["gm_code"])
    mean = lambda x: F.try_divide(F.sum(f"{x}_sum"), F.sum(f"{x}_n"))
    if not committed_versions(spark, sums_dir):
        return spark.createDataFrame([], "gm_code string, jaar int, n_rows bigint, lbm double, fys double, vrz double")
    sums = latest_rows(spark, sums_dir, ["code", "jaar"], distinct=False).dropDuplicates(["code", "jaar"])
    members = sums.join(lookup.filter(F.col("gm_code").isNotNull()), F.col("code") == F.col("_key"))
    return members.groupBy("gm_code", "jaar").agg(F.sum("n_rows").alias("n_rows"), *(mean(x).alias(x) for x in MUNICIPAL_MEASURES))


def run_area_stream(
    spark: SparkSession,
    pages_dir: str,
    region_codes: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 8,
    wait: bool = True,
) -> StreamingQuery:
    """Area per 1,000 inhabitants appended while statistics pages arrive (exactly-once file sink)."""
    pages = spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option(
        "multiLine", True
    ).json(pages_dir)
    records = pages.select(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), F.inline("value"))
    rates = area_per_thousand(records, region_codes)
    query = (
        rates.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_area_output(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select("geoitem", "period", "mo_12d", "geolevel")
