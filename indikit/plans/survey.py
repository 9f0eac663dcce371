"""Housing-satisfaction surveys: packed cross-tabs and workbook year grids to long shares.

Cross-tabs arrive one row per region with one text column per combination of answer,
year (and tenure), the dimensions packed into the header as ``title__answer__year``.
The unpivot is narrow (no shuffle); region labels are coded through the fixed-size
region list, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.functions.numbers import to_double, to_int_or_zero
from indikit.operators.lookups import bounded_broadcast
from indikit.operators.reshape import unpivot_packed
from indikit.session import read_table
from indikit.sources.forms import read_records

NATIONAL_LABEL = "Nederland"
FOCUS_PROVINCE_NAME = "Heuvelland"


def label_codes(df: DataFrame, region_codes: DataFrame, label_col: str = "regio",
                province_name: str = FOCUS_PROVINCE_NAME) -> DataFrame:
    """Add ``geoitem`` and ``geolevel`` derived from a survey region label.

    ``Nederland`` is the country; ``<province>: <name>`` is a COROP region coded by its
    name; any other label is coded when it equals a region name exactly, else stays
    without a code.
    """
    label = F.col(label_col)
    prefix = f"{province_name}: "
    lookup_name = F.when(label.startswith(prefix), F.substr(label, F.lit(len(prefix) + 1))).otherwise(label)
    codes = bounded_broadcast(region_codes.select(F.col("name").alias("_lookup"), F.col("code").alias("_code")))
    joined = df.withColumn("_lookup_name", lookup_name).join(codes, F.col("_lookup_name") == F.col("_lookup"), "left")
    geoitem = F.when(label == NATIONAL_LABEL, F.lit("nl00")).otherwise(F.col("_code"))
    geolevel = (
        F.when(label == NATIONAL_LABEL, F.lit("nederland"))
        .when(label.contains(": "), F.lit("corop_id"))
        .otherwise(F.lit("prov_code"))
    )
    return joined.withColumn("geoitem", geoitem).withColumn("geolevel", geolevel).drop("_lookup_name", "_lookup", "_code")


def satisfaction_shares(
    survey: DataFrame,
    region_codes: DataFrame,
    parts: Sequence[str | None],
    dims: dict[str, str],
    label_col: str = "regio",
) -> DataFrame:
    """Packed cross-tab to long integer shares (mo_11b).

    ``parts`` names the header parts in order (``None`` for the title); ``dims`` maps a
    part name to its output dimension column. Cells exactly ``-`` are dropped; other
    unreadable cells count as 0, and numbers are truncated toward zero.
    """
    return _coded_shares(unpivot_packed(survey, [label_col], parts, "cell"), region_codes, dims, label_col)


def _coded_shares(long: DataFrame, region_codes: DataFrame, dims: dict[str, str], label_col: str = "regio") -> DataFrame:
    long = long.filter(~F.col("cell").eqNullSafe("-"))
    coded = label_codes(long, region_codes, label_col)
    return coded.select(
        label_col,
        "geoitem",
        "geolevel",
        *[F.col(part).alias(out) for part, out in dims.items()],
        F.col("year").alias("period"),
        to_int_or_zero("cell").alias("mo_11b"),
    )


def survey_satisfaction_shares(survey_answers: DataFrame, region_codes: DataFrame) -> DataFrame:
    """``title__answer__year`` headers to shares per region, answer and year."""
    return satisfaction_shares(
        survey_answers, region_codes, [None, "answer", "year"], {"answer": "dim_tevredenheid_1"}
    )


def survey_tenure_shares(survey_tenure: DataFrame, region_codes: DataFrame) -> DataFrame:
    """``title__year__tenure__answer`` headers to shares per region, year, tenure and answer."""
    return satisfaction_shares(
        survey_tenure,
        region_codes,
        [None, "year", "tenure", "answer"],
        {"tenure": "dim_eigendom_1", "answer": "dim_tevredenheid_1"},
    )


def survey_files_to_shares(spark: SparkSession, folder: str, region_codes: DataFrame) -> DataFrame:
    """Delivered survey files to shares per region, tenure (null if not asked for), answer and year.

    Each semicolon file has one column of region labels, whatever its header, and further ones headed
    ``title|answer|year`` or ``title|year|tenure|answer``, in any order.
    """
    _, rows = read_records(spark, folder, name=lambda header: F.regexp_replace(header, "^\\ufeff", ""))
    columns = F.arrays_zip("_header", "cells")
    label = F.get(F.filter(columns, lambda x: ~x["_header"].contains("|")), F.lit(0))["cells"]
    long = rows.select(label.alias("regio"), F.inline(columns)).withColumn("parts", F.split("_header", "\\|")).filter(F.size("parts") > 2)
    part = lambda short, tenure: F.when(F.size("parts") == 3, F.get("parts", F.lit(short)) if short else None).otherwise(F.get("parts", F.lit(tenure)))
    word = lambda text: F.regexp_replace(F.replace(F.lower(F.trim(text)), F.lit(","), F.lit("")), " ", "_")
    named = long.select("regio", F.col("cells").alias("cell"), word(part(1, 3)).alias("answer"), part(2, 1).alias("year"), word(part(0, 2)).alias("tenure"))
    return _coded_shares(named, region_codes, {"tenure": "dim_eigendom_1", "answer": "dim_tevredenheid_1"})


def year_grid_to_long(
    cells: DataFrame,
    n_rows: int = 6,
    n_cols: int = 6,
    scale: float = 100.0,
    file_prefix: str = "enquete_",
    sheet: str = "Tabel 1",
) -> DataFrame:
    """Category x year grids in workbook cells to long values per file, category and year.

    Row 0 holds the years in columns 1..n_cols-1 (columns whose header is not a whole
    number give no rows); rows 1..n_rows-1 hold a category in column 0 and values.
    The block is cut by row and column number, so cells below or beside it never count.
    """
    block = cells.filter(
        F.col("source_file").startswith(file_prefix)
        & (F.col("sheet") == sheet)
        & F.col("row_no").between(0, n_rows - 1)
        & F.col("col_no").between(0, n_cols - 1)
    )
    # One scan and one shuffle: each file's block (at most n_rows x n_cols cells of one
    # sheet) becomes a map from "row:col" to the cell text; collect_set combines on the
    # map side, so copies of a cell never grow a group.
    position = F.concat_ws(":", F.col("row_no").cast("string"), F.col("col_no").cast("string"))
    grids = block.groupBy("source_file").agg(
        F.map_from_entries(F.collect_set(F.struct(position.alias("k"), F.col("value").alias("v")))).alias("_cells")
    )

    def at(row: Column, col: Column) -> Column:
        return F.col("_cells")[F.concat_ws(":", row.cast("string"), col.cast("string"))]

    spots = grids.select(
        "source_file", "_cells",
        F.explode(F.sequence(F.lit(1), F.lit(n_rows - 1))).alias("row_no"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(n_cols - 1))).alias("_col"))
    header_num = to_double(at(F.lit(0), F.col("_col")))
    value = to_double(at(F.col("row_no"), F.col("_col"))) * F.lit(scale)
    out = spots.select(
        "source_file",
        F.col("row_no").cast("int").alias("row_no"),
        at(F.col("row_no"), F.lit(0)).alias("category"),
        F.when(header_num == F.floor(header_num), header_num.cast("int")).alias("year"),
        value.alias("value"),
        # A category cell that is present counts, even when its text is null.
        F.map_contains_key("_cells", F.concat_ws(":", F.col("row_no").cast("string"), F.lit("0"))).alias("_row"),
    ).filter(F.col("_row") & F.col("year").isNotNull()).drop("_row")
    return out.filter(~F.col("category").eqNullSafe(F.col("value").cast("string")))


# --- entries over a folder of named parquet tables -------------------------------


def survey_satisfaction_shares_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_satisfaction_shares(
        read_table(spark, tables_dir, "survey_answers"), read_table(spark, tables_dir, "region_codes")
    )


def survey_tenure_shares_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_tenure_shares(read_table(spark, tables_dir, "survey_tenure"), read_table(spark, tables_dir, "region_codes"))


def survey_year_grid_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_grid_to_long(read_table(spark, tables_dir, "sheet_cells"))


def _label_sql() -> str:
    return """
  case when regio = 'Nederland' then 'nl00' else c.code end as geoitem,
  case when regio = 'Nederland' then 'nederland' when contains(regio, ': ') then 'corop_id' else 'prov_code' end
    as geolevel"""


def _cell_sql(c: str) -> str:
    return f"coalesce(try_cast(trunc(try_cast({c} as double)) as integer), 0)"


# --- reference SQL (DuckDB dialect) over the same named tables ----------------------

_UNPIVOT_SQL = """
  select regio, header, nullif(cell, '<null>') as cell from (
    unpivot (select regio, coalesce(columns(* exclude (regio)), '<null>') from {table})
    on columns(* exclude (regio)) into name header value cell)"""

SURVEY_SATISFACTION_SHARES_SQL = f"""
with l2 as (select regio, split_part(header, '__', 2) as answer, split_part(header, '__', 3) as year, cell
            from ({_UNPIVOT_SQL.format(table='survey_answers')}))
select regio, {_label_sql()}, answer as dim_tevredenheid_1, year as period, {_cell_sql('cell')} as mo_11b
from l2 left join region_codes c
  on c.name = case when starts_with(regio, 'Heuvelland: ') then substr(regio, 13) else regio end
where cell is distinct from '-'
"""

SURVEY_TENURE_SHARES_SQL = f"""
with l2 as (select regio, split_part(header, '__', 2) as year, split_part(header, '__', 3) as tenure,
                   split_part(header, '__', 4) as answer, cell
            from ({_UNPIVOT_SQL.format(table='survey_tenure')}))
select regio, {_label_sql()}, tenure as dim_eigendom_1, answer as dim_tevredenheid_1, year as period,
       {_cell_sql('cell')} as mo_11b
from l2 left join region_codes c
  on c.name = case when starts_with(regio, 'Heuvelland: ') then substr(regio, 13) else regio end
where cell is distinct from '-'
"""

SURVEY_YEAR_GRID_SQL = """
with b as (select * from sheet_cells where starts_with(source_file, 'enquete_') and sheet = 'Tabel 1'
           and row_no between 0 and 5 and col_no between 0 and 5),
y as (select source_file, col_no, cast(try_cast(value as double) as integer) as year from b
      where row_no = 0 and col_no >= 1 and try_cast(value as double) = floor(try_cast(value as double))),
c as (select source_file, row_no, value as category from b where row_no >= 1 and col_no = 0),
g as (select c.source_file, c.row_no, c.category, y.year, y.col_no from c join y using (source_file))
select g.source_file, g.row_no, g.category, g.year, try_cast(v.value as double) * 100 as value
from g left join b v on v.source_file = g.source_file and v.row_no = g.row_no and v.col_no = g.col_no
where g.category is distinct from cast(try_cast(v.value as double) * 100 as varchar)
"""
