"""Data-quality profiles: null counts per group and repeated-row counts per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Per group: ``n_rows`` and ``null_<c>`` = rows where ``c`` is null."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]
    return df.groupBy(group_col).agg(*aggs)


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that stand for a whole row, so that comparing rows never moves their texts.

    Equal rows have equal fingerprints (nulls equal). For two different rows among a billion to share
    both hashes is as likely as one in 10^20.
    """
    cells = [F.col(f"`{c}`") for c in columns]
    nulls = [x.isNull() for x in cells]  # a hash alone passes over nulls
    return [F.xxhash64(*cells, *nulls).alias("_hash"), F.xxhash64(F.lit("other"), *nulls, *reversed(cells)).alias("_other_hash")]


def repeated_rows(df: DataFrame, ignore: Sequence[str] = (), copy_key: Sequence[str] = ()) -> DataFrame:
    """One row: ``n_rows``, ``n_distinct`` (over all columns but ``ignore``; nulls equal) and ``n_extra``.

    Rows are grouped with map-side combining, then the group sizes are summed: one job,
    one shuffle. Without ``copy_key`` the fingerprints of all compared columns are grouped. A
    ``copy_key`` names columns on which equal rows are known to be copies of each
    other; distinct rows are then exactly the distinct keys, so only the key columns
    are read and shuffled, never the wide text columns of the row.
    """
    cols = [F.col(f"`{c}`") for c in copy_key] or row_fingerprint([c for c in df.columns if c not in set(ignore)])
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


def repeated_rows_report(
    tables: Mapping[str, DataFrame],
    ignore: Mapping[str, Sequence[str]],
    copy_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """``repeated_rows`` for several named tables, one row per table."""
    copy_keys = copy_keys or {}
    parts = [
        repeated_rows(df, ignore.get(name, ()), copy_keys.get(name, ())).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
