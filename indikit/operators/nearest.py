"""The nearest points of a large table, found without comparing all pairs.

Points are dealt into cells that each hold about as many of them: the table is halved again and
again at the median of its widest axis, as a sample shows it. A point first looks in its own cell;
how far its nearest there are bounds the search, and only cells within that reach are looked at too.
The sample decides how evenly the cells are filled, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table is halved so many times at most.
MOST_HALVINGS = 12
#: Sampled points for each cell.
SAMPLED = 32


def halvings(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The axis and the place of each cut; cut ``n`` is followed by ``2n + 1`` below it and ``2n + 2`` above it."""
    axes, cuts, parts = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1), [points]
    for n in range(len(cuts)):
        part = parts[n]
        if len(part):
            axes[n] = np.argmax(np.ptp(part, axis=0))
            cuts[n] = np.median(part[:, axes[n]])
        low = part[:, axes[n]] <= cuts[n]
        parts += [part[low], part[~low]]
    return axes, cuts


def in_cells(points: DataFrame, axes: Sequence[str], together: int) -> DataFrame:
    """Add the ``cell`` of each point; a cell holds about ``together`` points at most."""
    count = points.count()
    depth = min(MOST_HALVINGS, max(0, int(np.ceil(np.log2(max(count, 1) / together)))))
    sample = points.select(*axes).sample(min(1.0, SAMPLED * 2**depth / max(count, 1)), seed=1).limit(2 * SAMPLED * 2**depth).toArrow()
    at, cuts = halvings(np.column_stack([sample[x].to_numpy() for x in axes]), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = np.column_stack([batch[x].to_numpy(zero_copy_only=False) for x in axes])
            cut = np.zeros(len(where), int)
            for _ in range(depth):
                cut = 2 * cut + 1 + (where[np.arange(len(where)), at[cut]] > cuts[cut])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cut - len(cuts), pa.int32())], [*batch.schema.names, "cell"])

    return points.mapInArrow(place, points.withColumn("cell", F.lit(0)).schema)


def cells_in_reach(placed: DataFrame, key: str, axes: Sequence[str], k: int, slack: float) -> DataFrame:
    """Each point with ``asked`` beside every ``cell`` that may hold one of its ``k`` nearest, and its ``reach``."""
    boxes = placed.groupBy("cell").agg(*[f(x).alias(f"{x}_{name}") for x in axes for name, f in (("low", F.min), ("high", F.max))]).toArrow()
    cells = boxes["cell"].to_numpy()
    low, high = (np.column_stack([boxes[f"{x}_{name}"].to_numpy() for x in axes]) for name in ("low", "high"))
    names = [key, *axes, "reach", "cell"]

    def reach(points: pa.Table) -> pa.Table:
        where = np.column_stack([points[x].to_numpy() for x in axes])
        asked, found = np.flatnonzero(points["asked"].to_numpy()), []
        for start in range(0, len(asked), 100):
            rows = asked[start : start + 100]
            far = np.full(len(rows), np.inf)
            if len(where) >= k:
                away = sum((where[rows, x, None] - where[:, x]) ** 2 for x in range(len(axes))) ** 0.5
                far = np.partition(away, k - 1, axis=1)[:, k - 1] + slack
            gap = sum(np.maximum(np.maximum(low[:, x] - where[rows, x, None], where[rows, x, None] - high[:, x]), 0) ** 2 for x in range(len(axes))) ** 0.5
            row, cell = np.nonzero(gap <= far[:, None])
            found.append(pa.table([points[key].take(pa.array(rows[row])), *where[rows[row]].T.copy(), far[row], cells[cell]], names=names))
        return pa.concat_tables(found) if found else pa.table([pa.array([], pa.string()), *[pa.array([], pa.float64())] * (len(axes) + 1), pa.array([], pa.int32())], names=names)

    return placed.groupBy("cell").applyInArrow(reach, f"{key} string, {', '.join(f'{x} double' for x in axes)}, reach double, cell int")


def nearest_points(points: DataFrame, key: str, axes: Sequence[str], k: int, slack: float, together: int) -> DataFrame:
    """The ``k`` nearest points of each one with ``asked``, itself among them, and any that are up to ``slack`` farther.

    ``points`` has a text ``key``, finite numbers in ``axes`` and the flag ``asked``. Returns ``key``, ``near`` (the
    other's key) and ``distance``. Some points beyond the ``k`` nearest may be among the rows, but none nearer is missing.
    """
    placed = in_cells(points, axes, together).checkpoint()
    names = [key, "near", "distance"]

    def nearest(asks: pa.Table, others: pa.Table) -> pa.Table:
        numbers = lambda table, x: table[x].to_numpy()
        found = [pa.table([pa.array([], x) for x in (pa.string(), pa.string(), pa.float64())], names=names)]
        for start in range(0, len(asks), 100):
            part = asks.slice(start, 100)
            away = sum((numbers(part, x)[:, None] - numbers(others, x)) ** 2 for x in axes) ** 0.5
            last = min(k, len(others)) - 1
            far = np.minimum(numbers(part, "reach"), np.partition(away, last, axis=1)[:, last] + slack)
            row, column = np.nonzero(away <= far[:, None])
            found.append(pa.table([part[key].take(pa.array(row)), others[key].take(pa.array(column)), away[row, column]], names=names))
        return pa.concat_tables(found)

    asks = cells_in_reach(placed, key, axes, k, slack)
    return asks.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(nearest, f"{key} string, near string, distance double")
