"""Reshaping: packed cross-tab headers to long rows, first values per key, wide pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_packed(
    df: DataFrame,
    id_cols: Sequence[str],
    part_names: Sequence[str | None],
    value_name: str = "cell",
    sep: str = "__",
    packed_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Wide cross-tab to long rows, one per id row and packed column (nulls kept).

    Each packed header such as ``title__answer__year`` is split on ``sep``; part ``i``
    becomes column ``part_names[i]``, and parts named ``None`` (the title) are dropped.
    All packed cells are read as text. The unpivot is a narrow transformation.
    """
    cols = list(packed_cols) if packed_cols is not None else [c for c in df.columns if c not in id_cols]
    if not cols:
        raise ValueError("no packed columns to unpivot")
    as_text = df.select(*id_cols, *[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    long = as_text.unpivot(list(id_cols), cols, "_header", value_name)
    parts = F.split(F.col("_header"), sep.replace("|", r"\|"))
    named = [F.get(parts, i).alias(n) for i, n in enumerate(part_names) if n is not None]
    return long.select(*id_cols, *named, value_name)


def first_value_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, order_col: str, out_col: str | None = None
) -> DataFrame:
    """Per key, the non-null ``value_col`` of the row with the lowest ``order_col``.

    ``min_by`` is deterministic (unlike ``first``) and aggregates partially on the map
    side.
    """
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(F.col(value_col), F.col(order_col)).alias(out_col or value_col))
    )


def collect_wide(
    df: DataFrame, keys: Sequence[str], name_col: str, value_col: str, out_col: str = "values"
) -> DataFrame:
    """Gather one map ``name -> value`` per key: the wide row without a fixed schema.

    ``df`` must have one row per key and name. The map holds one entry per indicator
    code of a file and month, so its size is bounded by the form's code list.
    """
    return df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(name_col, value_col))).alias(out_col))
