"""Comparing all members of a group in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_pairs_of_blocks(members: DataFrame, groups: list[str], order: str, weight: str, most: int) -> DataFrame:
    """Cut each group into blocks of about ``most`` in ``weight`` and send each row to all pairs with its block.

    Adds ``low``, ``high`` (the pair) and ``side`` (this row's block). Any two rows of a group meet in
    the pair of their blocks: rows of one block in ``low = high``, others where each is on its side.
    A group of one block, the usual case, is sent once. Group sizes are summed before the shuffle.
    """
    sizes = members.groupBy(*groups).agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"), F.count("*").alias("members"))
    side = F.pmod(F.xxhash64(order), F.col("blocks")).cast("int")
    sent = members.join(sizes.filter("members > 1"), groups).withColumn("side", side)
    sent = sent.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks"), F.lit(1)) - 1)))
    return sent.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", "blocks", "members")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most this many, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of about this many rows from batches sorted by ``key``, none of which cuts a group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            end = int(np.searchsorted(table[key].to_numpy(), table[key][-1].as_py()))
            if end:
                yield table.slice(0, end)
                held = table.slice(end).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)
