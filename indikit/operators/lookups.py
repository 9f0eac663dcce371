"""Region lookups: deduplicated dimension tables, code corrections and parent regions.

Dimension tables that grow with the data (neighbourhood hierarchy, code corrections)
are deduplicated with one aggregation and then joined without a broadcast hint: Spark
broadcasts them only when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans with runtime sizes, with a
sort-merge join beyond that. Tables of fixed size (the region code list, the file
manifest) are hinted for broadcast through ``bounded_broadcast``, which first checks
their row count against a bound and leaves the join to the planner beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indikit.functions.text import upper_code

# Largest row count of a dimension table that is hinted for broadcast: far above a
# region list or file manifest, far below what would strain executor memory.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast once its row count is checked to be at most ``max_rows``.

    The check asks whether any row lies beyond the first ``max_rows`` of a static table:
    one small job that stops after ``max_rows + 1`` rows and reads no columns. A larger
    table is returned without the hint, so the planner picks a shuffle join and AQE may
    still broadcast it when runtime sizes allow.
    """
    if df.offset(max_rows).isEmpty():
        return F.broadcast(df)
    return df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """One row per key: the values of the row with the highest ``order_col``.

    Rows tied on ``order_col`` must be copies (as workbook row numbers guarantee).
    ``max_by`` aggregates partially on the map side, so a hot key never lands whole
    in one task.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order_col)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


def correction_map(code_fixes: DataFrame) -> DataFrame:
    """Upper-cased old code -> upper-cased corrected code, highest sheet row winning."""
    fixes = code_fixes.select(
        upper_code("buurt_code").alias("from_code"),
        upper_code("buurt_code_correctie").alias("to_code"),
        "sheet_row",
    )
    return latest_per_key(fixes, ["from_code"], "sheet_row", ["to_code"])


def correct_codes(
    df: DataFrame, corrections: DataFrame, code_col: str = "bu_code", raw_col: str | None = None
) -> DataFrame:
    """Upper-case ``code_col`` and apply one hop of corrections; unlisted codes stay.

    The row count never changes: ``corrections`` has one row per ``from_code``.
    ``raw_col`` optionally keeps the original text.
    """
    upper = upper_code(code_col)
    base = df.withColumn("_code_upper", upper)
    if raw_col:
        base = base.withColumn(raw_col, F.col(code_col))
    joined = base.join(corrections, base["_code_upper"] == corrections["from_code"], "left")
    return joined.withColumn(code_col, F.coalesce(F.col("to_code"), F.col("_code_upper"))).drop(
        "_code_upper", "from_code", "to_code"
    )


def current_neighbourhoods(nbhd_regions: DataFrame) -> DataFrame:
    """One row per exact ``bu_code``: its row with the highest ``sheet_row``."""
    return latest_per_key(
        nbhd_regions,
        ["bu_code"],
        "sheet_row",
        ["bu_naam", "gm_code", "gm_naam", "corop_naam", "prov_code"],
    )


def province_neighbourhoods(nbhd_regions: DataFrame, province: str) -> DataFrame:
    """Current neighbourhoods whose latest row lies in ``province``."""
    return current_neighbourhoods(nbhd_regions).filter(F.col("prov_code") == province)


def attach_parents(
    df: DataFrame, parents: DataFrame, code_col: str = "bu_code", columns: Sequence[str] = ()
) -> DataFrame:
    """Left-join parent columns on the exact code; unmatched rows get nulls.

    ``parents`` must have one row per code, so the row count is unchanged.
    """
    p = parents.select(F.col("bu_code").alias("_parent_code"), *columns)
    return df.join(p, df[code_col] == p["_parent_code"], "left").drop("_parent_code")


def corrected_parents(corrections: DataFrame, parents: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Code as found in fact rows (upper-cased) -> its corrected code and that code's parents.

    Output ``_key``, ``_code`` and ``columns``, one row per key: every corrected
    ``from_code`` with the parent columns of its ``to_code`` (nulls when the target has
    no parent row), and every code of ``parents`` that no correction rewrites, with its
    own parent columns. ``parents`` has one row per ``bu_code``. Fact rows then need one
    join on the upper-cased code instead of one for the correction and another for the
    parents, so they are shuffled at most once even when neither table can be
    broadcast; the two dimension tables are joined with each other instead.
    """
    p = parents.select(F.col("bu_code").alias("_target"), *columns)
    fixed = corrections.join(p, corrections["to_code"] == p["_target"], "left").select(
        F.col("from_code").alias("_key"), F.col("to_code").alias("_code"), *columns
    )
    kept = parents.join(corrections, parents["bu_code"] == corrections["from_code"], "left_anti").select(
        F.col("bu_code").alias("_key"), F.col("bu_code").alias("_code"), *columns
    )
    return fixed.unionByName(kept)


def region_code_for_name(
    region_codes: DataFrame, level: str | None = None
) -> DataFrame:
    """Region name -> code table (optionally one level), broadcast after its size check."""
    rc = region_codes if level is None else region_codes.filter(F.col("level") == level)
    return bounded_broadcast(rc.select(F.col("name").alias("_region_name"), F.col("code").alias("_region_code")))


def name_to_code(
    df: DataFrame, name: Column, region_codes: DataFrame, out_col: str, level: str | None = None
) -> DataFrame:
    """Add ``out_col`` = code of the region whose name equals ``name`` exactly, else null."""
    lookup = region_code_for_name(region_codes, level)
    return (
        df.join(lookup, name == lookup["_region_name"], "left")
        .withColumnRenamed("_region_code", out_col)
        .drop("_region_name")
    )
