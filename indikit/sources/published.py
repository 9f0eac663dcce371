"""Published indicator files, each in its own layout, back to one long indicator table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.sources.forms import read_records
from indikit.sources.scores import numbered_lines

KEYS = ("geolevel", "geoitem", "period")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every file: ``indicator, geolevel, geoitem, period, dims, value, value_text``.

    The indicator is the file's name without its ending. Columns are found by their headers, in any
    order: the region, level and period, the dimensions (``dim_...``), and the measure, which is the one
    left. A measure that is not a number with a decimal comma is given as text. A file whose header
    holds a semicolon is separated by semicolons, others by commas.
    """
    first = numbered_lines(spark, folder).filter("line_no = 1")
    semicolons = F.col("value").contains(";")
    parts = []
    for sep, own in ((";", semicolons), (",", ~semicolons)):
        _, rows = read_records(spark, folder, name=lambda header: F.regexp_replace(header, "^\\ufeff", ""), sep=sep)
        parts.append(rows.join(first.filter(own).select("source_file"), "source_file", "left_semi"))
    columns = F.arrays_zip("_header", "cells")
    dims = F.filter(columns, lambda x: x["_header"].startswith("dim_"))
    rest = F.filter(columns, lambda x: ~x["_header"].startswith("dim_") & ~x["_header"].isin(*KEYS))
    rows = parts[0].unionByName(parts[1]).withColumn("measure", F.get(rest, F.lit(0))["cells"])
    number = F.when(F.col("measure").rlike("^-?[0-9]+(,[0-9]+)?$"), F.replace("measure", F.lit(","), F.lit(".")).try_cast("double"))
    return rows.select(
        F.regexp_replace("source_file", "(?i)\\.csv$", "").alias("indicator"),
        *[F.get("cells", F.nullif(F.array_position("_header", F.lit(x)), F.lit(0)).cast("int") - 1).alias(x) for x in KEYS],
        F.map_from_arrays(F.transform(dims, lambda x: x["_header"]), F.transform(dims, lambda x: x["cells"])).alias("dims"),
        number.alias("value"),
        F.when(number.isNull() & (F.col("measure") != ""), F.col("measure")).alias("value_text"),
    )
