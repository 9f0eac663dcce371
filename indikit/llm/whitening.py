"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are rounded to a grid of 64 steps a unit, so that equal and nearly equal vectors become identical.
Identical ones are grouped, and the fit and the whitening see each once: its number of copies, or one, is
its weight in the covariance. Vectors are centred exactly, in integers, before they are multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.llm.vectors import matrix
from indikit.session import checkpoint_root, read_table

#: Components kept at most: those of largest variance.
COMPONENTS = 32
#: A component with less than this share of the largest variance is noise of rounding and can't be scaled.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """Weight and sums of the vectors of one length, with unit ``directions`` (one a column) by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, exactly."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Components of unit variance; undefined (NaN) along directions without any."""
        usable = self.variances > LEAST_VARIANCE * max(self.variances.max(initial=0), 1e-300)
        scale = np.where(usable, np.sqrt(np.where(usable, self.variances, 1)), np.nan)
        return self.centred(x) / self.n @ self.directions / scale


def on_grid(vector: str) -> Column:
    """Each entry as the whole number of 64ths below it, plus a million; entries beyond 2**34 count as that."""
    bounded = lambda c: F.greatest(F.least(c.cast("double"), F.lit(2.0**34)), F.lit(-(2.0**34)))
    return F.transform(vector, lambda c: F.floor(bounded(c) * 64) + 1_000_000)


def finite(vector: str) -> Column:
    """True for vectors that are not null or empty and hold no null, infinite or undefined entry."""
    whole = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, whole), F.lit(False))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, vectors and weights for each length of vector in a batch."""
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, matrix(batch["x"].take(pa.array(rows)), np.int64), batch["weight"].to_numpy()[rows]


def _summed(distinct: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Sum over all vectors, by their length, of ``part(vectors, weights)``, a matrix of the same shape for one length.

    Tasks add up their rows, and each of the matrix's lines is added up over the tasks; the driver gets one matrix a length.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x, weights in _by_length(batch):
                size = x.shape[1]
                found[size] = found.get(size, 0) + part(x, weights)
        for size, values in found.items():
            for k, line in enumerate(values):
                yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([k]), pa.array([line])], names=["size", "line", "entries"])

    kind = "long" if part is _weighted_sums else "double"
    schema = f"size long, line long, entries array<{kind}>"

    def total(lines: pa.Table) -> pa.Table:
        return lines.slice(0, 1).set_column(2, "entries", pa.array([matrix(lines["entries"], np.int64 if kind == "long" else np.float64).sum(0)]))

    summed = distinct.mapInArrow(add, schema).groupBy("size", "line").applyInArrow(total, schema).toArrow().sort_by([("size", "ascending"), ("line", "ascending")])
    sizes = summed["size"].to_numpy()
    return {int(s): matrix(summed["entries"].filter(pa.array(sizes == s)), np.int64 if kind == "long" else np.float64) for s in np.unique(sizes)}


def _weighted_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The total weight, then the weighted sum of each dimension."""
    return np.concatenate([[weights.sum()], weights @ x])[None]


def fit(distinct: DataFrame) -> dict[int, Whitening]:
    """A whitening for each length of vector in ``distinct`` (``x, size, weight``)."""
    sums = {size: (int(x[0, 0]), x[0, 1:]) for size, x in _summed(distinct, _weighted_sums).items()}

    def products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n, totals = sums[x.shape[1]]
        centred = (n * x - totals) / n
        return (centred * weights[:, None]).T @ centred

    models = {}
    for size, product in _summed(distinct, products).items():
        n, totals = sums[size]
        variances, directions = np.linalg.eigh((product + product.T) / (2 * n))
        order = np.argsort(-variances, kind="stable")[:COMPONENTS]
        models[size] = Whitening(n, totals, directions[:, order], np.maximum(variances[order], 0), float(np.trace(product) / n))
    return models


def identity_errors(distinct: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """For each length, the largest entry of the whitened vectors' covariance minus the identity."""

    def products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        own = np.nan_to_num(models[x.shape[1]].whitened(x))
        return np.concatenate([(own * weights[:, None]).T @ own, (weights @ own)[None]])

    errors = {}
    for size, found in _summed(distinct, products).items():
        n, mean = models[size].n, found[-1] / models[size].n
        covariance = found[:-1] / n - np.outer(mean, mean)
        used = covariance.diagonal() > 0
        errors[size] = float(np.abs(covariance - np.eye(len(mean)))[np.ix_(used, used)].max(initial=0))
    return errors


def whiten(rows: DataFrame, vector: str = "embedding", weigh_copies: bool = True) -> DataFrame:
    """``rows`` with a finite vector, each with its whitened one.

    Added after the columns of ``rows``, replacing any of these names: ``n`` (weight of the fit), ``deviation``
    (squared distance from the mean in grid steps, times n squared; null beyond the range of a long), ``whitened``
    and ``explained`` (arrays by falling variance, at most ``COMPONENTS`` long) and ``identity_error``. Vectors of
    different lengths are fitted apart. Identical vectors count once each, or once for all if not ``weigh_copies``.
    Along directions in which the vectors don't differ the whitened entries are null.
    """
    checkpoint_root(rows.sparkSession)
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = rows.drop(*added).filter(finite(vector)).withColumn("_x", on_grid(vector))
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = rows.groupBy(F.col("_x").alias("x")).agg(weight.alias("weight")).withColumn("size", F.size("x").cast("long")).checkpoint()
    models = fit(distinct)
    errors = identity_errors(distinct, models)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x, _ in _by_length(batch):
                model = models[x.shape[1]]
                apart, far = model.centred(x), (model.centred(x).astype(float) ** 2).sum(1) > 9e18
                share = model.variances / model.total_variance if model.total_variance else np.zeros(len(model.variances))
                whitened = pa.array(model.whitened(x).ravel(), from_pandas=True)
                k = len(model.variances)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(np.arange(0, len(x) * k + 1, k), pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [batch["x"].take(pa.array(at)), pa.array(np.full(len(x), model.n)), pa.array((apart**2).sum(1), mask=far),
                     lists(whitened), lists(pa.array(np.tile(share, len(x)))), pa.array(np.full(len(x), errors[x.shape[1]]))],
                    names=["_x", *added])

    schema = "_x array<long>, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    return rows.join(distinct.mapInArrow(transform, schema), "_x").drop("_x")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row each."""
    found = whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    rows = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error")
