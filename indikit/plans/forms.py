"""Hand-entered indicator values from form exports.

A form export file holds one row per entered value: an indicator code, the value (a
number or text), an entry date and an optional reference date that overrides it. The
jobs resolve each row's reference month, keep the first value per file, code and month
in file order, and list the rows that cannot be used with the reason, so that data
stewards can fix them. The data-steward column is personal data and is dropped before
anything else.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.functions.dates import month_label, parse_dmy, reference_date_text
from indikit.operators.checks import (
    STEWARD_COLUMN,
    SensitiveColumnWarning,
    drop_sensitive_columns,
    require_columns,
)
from indikit.operators.reshape import collect_wide, first_value_per_key
from indikit.operators.stages import Watch, unwatched
from indikit.session import read_table
from indikit.sources.forms import FORM_TEXT_COLUMNS, read_form_csv
from indikit.sources.mixed import read_mixed_forms

FORM_GEOLEVEL = "prov_id"
FORM_GEOITEM = "pv31"
REQUIRED_FORM_COLUMNS = ("indicator_nr", "invoerveld", "datum_van_invoer")


def with_reference_month(forms: DataFrame) -> DataFrame:
    """Add ``date_text``, ``ref_date``, ``period`` and ``used_override`` to every form row.

    The override column is optional; without it the entry date is used.
    """
    override = F.col("peildatum") if "peildatum" in forms.columns else F.lit(None).cast("string")
    return (
        forms.withColumn("date_text", reference_date_text(override, F.col("datum_van_invoer")))
        .withColumn("ref_date", parse_dmy("date_text"))
        .withColumn("period", month_label("ref_date"))
        .withColumn("used_override", override.isNotNull())
    )


def usable_form_rows(forms: DataFrame, watch: Watch = unwatched) -> DataFrame:
    """Form rows with a code, a value and a valid reference month; steward column dropped."""
    require_columns(forms, REQUIRED_FORM_COLUMNS, "form export")
    rows = with_reference_month(drop_sensitive_columns(forms, what="form export"))
    complete = watch("complete", rows.filter(F.col("indicator_nr").isNotNull() & F.col("invoerveld").isNotNull()))
    return watch("dated", complete.filter(F.col("ref_date").isNotNull()))


def form_indicators(forms: DataFrame, watch: Watch = unwatched) -> DataFrame:
    """First value per file, indicator code and reference month, in file (line) order.

    ``watch`` is called with the name and the rows of each stage and returns the rows to go on with.
    """
    first = first_value_per_key(
        usable_form_rows(forms, watch), ["source_file", "indicator_nr", "period"], "invoerveld", "line_no", "value"
    )
    return watch("first", first.select(
        "source_file",
        F.lit(FORM_GEOLEVEL).alias("geolevel"),
        F.lit(FORM_GEOITEM).alias("geoitem"),
        "period",
        "indicator_nr",
        "value",
    ))


def form_indicators_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """First values per file, code and month from form exports as shipped, text files and workbooks; empty text is null."""
    rows = read_mixed_forms(spark, folder)
    return form_indicators(rows.withColumns({x: F.nullif(x, F.lit("")) for x in FORM_TEXT_COLUMNS}))


def form_wide_pivot(forms: DataFrame) -> DataFrame:
    """One row per file and month with a map from each indicator code to its first value."""
    wide = collect_wide(form_indicators(forms), ["source_file", "period"], "indicator_nr", "value")
    return wide.select(
        "source_file", F.lit(FORM_GEOLEVEL).alias("geolevel"), F.lit(FORM_GEOITEM).alias("geoitem"), "period", "values"
    )


def form_period_labels(forms: DataFrame) -> DataFrame:
    """Every form row with its date text, parsed reference date, month label and override flag."""
    return with_reference_month(forms).select(
        "source_file", "line_no", "date_text", "ref_date", "period", "used_override"
    )


def form_row_quarantine(forms: DataFrame) -> DataFrame:
    """Every form row the indicator job drops, with the first reason that applies."""
    rows = with_reference_month(forms)
    override = F.col("peildatum") if "peildatum" in forms.columns else F.lit(None).cast("string")
    reason = (
        F.when(F.col("indicator_nr").isNull(), F.lit("no_code"))
        .when(F.col("invoerveld").isNull(), F.lit("no_value"))
        .when(override.isNotNull() & F.col("ref_date").isNull(), F.lit("bad_override_date"))
        .when(F.col("ref_date").isNull(), F.lit("no_date"))
    )
    return rows.select("source_file", "line_no", "indicator_nr", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


CODEBOOK_TEXTS = ("eenheid", "toelichting", "gewenste_visualisatie", "bron", "verversingsfrequentie", "pc_cyclus")
#: How the form application writes a tick.
TICKED = "WAAR"


def indicator_codebook(forms: DataFrame) -> DataFrame:
    """Per indicator code its latest reference date, and the descriptions and review marks given with it.

    Rows without a code or a valid date don't count; rows without a value do. Of rows with the latest date
    the last in file order speaks. ``checked`` and ``visualised`` tell whether the two review marks are ticked.
    """
    require_columns(forms, ["indicator_nr", "datum_van_invoer"], "form export")
    rows = with_reference_month(drop_sensitive_columns(forms, what="form export")).filter("indicator_nr is not null and ref_date is not null")
    marks = [F.coalesce(F.col(x) == TICKED, F.lit(False)).alias(y) for x, y in (("check_1", "checked"), ("check_2", "visualised"))]
    latest = rows.groupBy("indicator_nr").agg(F.max_by(F.struct("ref_date", *CODEBOOK_TEXTS, *marks), F.struct("ref_date", "source_file", "line_no")).alias("own"))
    return latest.select("indicator_nr", "own.*")


def indicator_codebook_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook from the form application's text exports in ``folder``."""
    return indicator_codebook(read_form_csv(spark, folder, required=("indicator_nr", "datum_van_invoer")))


def steward_column_audit(forms: DataFrame) -> DataFrame:
    """Files that still carry data-steward values: row count and first line. Handles are never output."""
    if STEWARD_COLUMN not in forms.columns:
        return forms.sparkSession.createDataFrame([], "source_file string, rows_with_steward bigint, first_line int")
    return (
        forms.filter(F.col(STEWARD_COLUMN).isNotNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows_with_steward"), F.min("line_no").alias("first_line"))
    )


# --- entries over a folder of named parquet tables -------------------------------


def _forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "form_entries")


def form_indicators_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", SensitiveColumnWarning)
        return form_indicators(_forms(spark, tables_dir))


def form_wide_pivot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", SensitiveColumnWarning)
        return form_wide_pivot(_forms(spark, tables_dir))


def form_period_labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form_period_labels(_forms(spark, tables_dir))


def form_row_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form_row_quarantine(_forms(spark, tables_dir))


def steward_column_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steward_column_audit(_forms(spark, tables_dir))


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------

_FORM_DATES = """
labelled as (
  select *, coalesce(peildatum, datum_van_invoer) as date_text,
         case when regexp_full_match(coalesce(peildatum, datum_van_invoer), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              then cast(try_strptime(coalesce(peildatum, datum_van_invoer), '%d-%m-%Y') as date) end as ref_date
  from form_entries)
"""

FORM_PERIOD_LABELS_SQL = f"""
with {_FORM_DATES}
select source_file, line_no, date_text, ref_date,
       case when ref_date is not null then 'm' || month(ref_date) || 'y' || year(ref_date) end as period,
       peildatum is not null as used_override
from labelled
"""

FORM_INDICATORS_SQL = f"""
with {_FORM_DATES}
select source_file, 'prov_id' as geolevel, 'pv31' as geoitem,
       'm' || month(ref_date) || 'y' || year(ref_date) as period, indicator_nr,
       arg_min(invoerveld, line_no) as value
from labelled
where indicator_nr is not null and invoerveld is not null and ref_date is not null
group by source_file, period, indicator_nr
"""

FORM_WIDE_PIVOT_SQL = f"""
select source_file, geolevel, geoitem, period, map_from_entries(list(struct_pack(k := indicator_nr, v := value)))
from ({FORM_INDICATORS_SQL}) group by source_file, geolevel, geoitem, period
"""

FORM_ROW_QUARANTINE_SQL = f"""
with {_FORM_DATES}
select * from (
  select source_file, line_no, indicator_nr,
         case when indicator_nr is null then 'no_code' when invoerveld is null then 'no_value'
              when peildatum is not null and ref_date is null then 'bad_override_date'
              when ref_date is null then 'no_date' end as reason
  from labelled) where reason is not null
"""

STEWARD_COLUMN_AUDIT_SQL = """
select source_file, count(*) as rows_with_steward, min(line_no) as first_line
from form_entries where operationeel_databewaker is not null group by source_file
"""
