"""Nearest neighbours by balanced posting lists.

The vectors are dealt to lists around centroids, which halving a sample at medians makes about equally
full. A vector near the boundary of several lists goes to each of them. Centroids are searched by a
beam over a graph that links each one to its nearest others; a query visits the lists whose centroids
are at most a given ratio further away than the nearest. Lists and their queries are cut into blocks, so
no task holds an unbounded list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indikit.llm.vectors import comparable, lengths, matrix
from indikit.session import read_table

#: Vectors from which centroids are made at most (those of smallest hash), and lists at most.
SAMPLE = 65_536
LISTS = 4_096
LIST_SIZE = 256
BLOCK = 8_192


class CentroidGraph:
    """Centroids of balanced lists, each linked to its nearest others and a few random ones."""

    def __init__(self, sample: np.ndarray, lists: int, neighbours: int = 24) -> None:
        rng = np.random.default_rng(3)
        parts = [sample]
        while len(parts) < lists and min(map(len, parts)) > 1:
            parts = [half for part in parts for half in self._halves(part, rng)]
        self.centroids = np.stack([x.mean(0) for x in parts]).astype(np.float32)
        n = len(self.centroids)
        near = np.argsort(self._distances(self.centroids, np.arange(n)[None, :].repeat(n, 0)), axis=1)[:, 1 : neighbours + 1] if n > 1 else np.zeros((1, 1), int)
        self.links = np.concatenate([near, rng.integers(0, n, (n, 4))], 1)  # random links join far regions
        self.entries = rng.permutation(n)[: min(n, 16)]

    @staticmethod
    def _halves(part: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Cut at the median along the line between the means of two clusters."""
        a, b = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(4):
            first = part @ (a - b) > (a @ a - b @ b) / 2
            if first.all() or not first.any():
                break
            a, b = part[first].mean(0), part[~first].mean(0)
        order = np.argsort(part @ (a - b), kind="stable")
        return part[order[: len(part) // 2]], part[order[len(part) // 2 :]]

    def _distances(self, vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its own list of centroids."""
        own = (self.centroids**2).sum(1)[to]
        if len(vectors) == to.shape[1] == len(self.centroids):
            return own - 2 * vectors @ self.centroids.T + (vectors**2).sum(1)[:, None]
        return own - 2 * np.einsum("nd,nkd->nk", vectors, self.centroids[to]) + (vectors**2).sum(1)[:, None]

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``width`` centroids of each vector that a beam of this width finds, and their distances."""
        n, width = len(vectors), min(width, len(self.centroids))
        rows = np.arange(n)[:, None]
        seen = np.zeros((n, len(self.centroids)), bool)
        beam = np.repeat(self.entries[None, :], n, 0)
        seen[rows, beam] = True
        away, done = self._distances(vectors, beam), np.zeros(beam.shape, bool)
        while True:
            # The nearest centroids not yet expanded, four at a time.
            todo = np.argsort(np.where(done, np.inf, away), axis=1)[:, :4]
            if np.take_along_axis(done, todo, 1).all():
                break
            fresh = ~np.take_along_axis(done, todo, 1)
            np.put_along_axis(done, todo, True, 1)
            to = self.links[np.take_along_axis(beam, todo, 1)].reshape(n, -1)
            new = ~seen[rows, to] & np.repeat(fresh, self.links.shape[1], 1)
            order = np.argsort(to, axis=1, kind="stable")  # one centroid may be linked from several
            ranked = np.take_along_axis(np.where(new, to, -1), order, 1)
            twice = np.zeros(to.shape, bool)
            np.put_along_axis(twice, order[:, 1:], (ranked[:, 1:] == ranked[:, :-1]), 1)
            new &= ~twice
            seen[rows, to] = True
            beam = np.concatenate([beam, to], 1)
            away = np.concatenate([away, np.where(new, self._distances(vectors, to), np.inf)], 1)
            done = np.concatenate([done, ~new], 1)
            best = np.argsort(away, axis=1)[:, :width]
            beam, away, done = (np.take_along_axis(x, best, 1) for x in (beam, away, done))
        best = np.argsort(away, axis=1)
        return np.take_along_axis(beam, best, 1), np.take_along_axis(away, best, 1)


def nearest(rows: DataFrame, queries: Column, k: int = 20, width: int | None = None, ratio: float = 1.5, copies: float = 1.1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``queries`` selects, its ``k`` nearest others by inner product.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, nearest first, ties to the
    smaller id. A query visits lists up to ``ratio`` times as far away as its nearest, ``width`` at most.
    Unless given, ``width`` is 64 for up to 256 lists and grows with the root of their number, since
    true neighbours lie in ever more lists. A vector joins lists up to ``copies`` times as far, four at
    most. Vectors that are null, zero or hold a null or non-finite component, and rows without id, take no
    part; those with different numbers of components are searched apart. Of equal vectors only the
    ``k + 1`` smallest ids can be among anyone's nearest, so only these are kept. A further component
    makes all vectors equally long, so that the nearest by distance are the largest by product.
    """
    own = rows.filter(F.col(id_col).isNotNull() & comparable(vector_col)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asking"))
    found = [_nearest(own.filter(F.size("vector") == size), count, k, width, ratio, copies) for size, count in lengths(own, "vector").items()]
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    return (reduce(DataFrame.union, found) if found else empty).withColumnRenamed("id", id_col)


def _nearest(rows: DataFrame, count: int, k: int, width: int | None, ratio: float, copies: float) -> DataFrame:
    """The search among ``count`` vectors of one length (``id, vector, asking``)."""
    spark = rows.sparkSession
    usable, asking = rows.select("id", "vector"), rows.filter("asking").select("id", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = usable.agg(F.max(square)).first()[0]
    sample = matrix(usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"], np.float32)

    def lifted(vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest * (1 + 1e-6) - (vectors.astype(np.float64) ** 2).sum(1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    lists = 2 ** int(np.clip(np.ceil(np.log2(max(1, count / LIST_SIZE))), 0, np.log2(LISTS)))
    width = width or max(64, round(4 * lists**0.5))
    graph = spark.sparkContext.broadcast(CentroidGraph(lifted(sample), lists))

    def deal(asked: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    part = batch.slice(at, 512)
                    vectors = matrix(part["vector"], np.float32)
                    # A query's further component is 0: it has no length to make up for.
                    vectors = np.column_stack([vectors, np.zeros(len(vectors), np.float32)]) if asked else lifted(vectors)
                    found, away = graph.value.search(vectors, width if asked else 16)
                    away = np.sqrt(np.maximum(away, 0))
                    near = away <= away[:, :1] * (ratio if asked else copies) + 1e-6
                    near[:, width if asked else 4 :] = False
                    row, place = np.nonzero(near)
                    taken = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found[row, place], pa.int32())], names=[*part.schema.names, "list"])

        return send

    by_vector = Window.partitionBy("vector").orderBy("id")
    distinct = usable.withColumn("k", F.row_number().over(by_vector)).filter(F.col("k") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    kind = usable.schema["vector"].dataType.simpleString()
    posted = distinct.mapInArrow(deal(False), f"vector {kind}, ids array<bigint>, list int")
    asked = asking.mapInArrow(deal(True), f"id long, vector {kind}, list int")
    # How many blocks each list and its queries need: as many rows as there are lists.
    blocks = lambda table, name: table.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(posted, "rows").join(blocks(asked, "asks"), "list"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
    posted = posted.join(sizes, "list").withColumn("row_block", own("ids", "rows")).withColumn("ask_block", every("asks")).drop("rows", "asks")
    asked = asked.join(sizes, "list").withColumn("ask_block", own("id", "asks")).withColumn("row_block", every("rows")).drop("rows", "asks")

    def compare(table: pa.Table, asks: pa.Table) -> pa.Table:
        if not len(table) or not len(asks):
            return pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        vectors, wanted, out = matrix(table["vector"]), matrix(asks["vector"]), []
        for at in range(0, len(wanted), 512):
            part = wanted[at : at + 512]
            scores = part @ vectors.T
            most = min(k + 1, len(vectors))
            least = np.partition(scores, len(vectors) - most, axis=1)[:, len(vectors) - most]
            row, column = np.nonzero(scores >= least[:, None] - 1e-12)
            # Summed anew in one fixed order, so that a pair has one score wherever it is found.
            out.append((row + at, column, (part[row] * vectors[column]).sum(1)))
        row, column, score = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"query_id": asks["id"].combine_chunks().take(pa.array(row)), "ids": table["ids"].combine_chunks().take(pa.array(column)), "score": score})

    keys = ["list", "row_block", "ask_block"]
    found = posted.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query_id long, ids array<bigint>, score double")
    # A vector of several lists may be found in each.
    found = found.groupBy("query_id", F.col("ids")[0].alias("first")).agg(F.first("ids").alias("ids"), F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.select("query_id", "score", F.explode("ids").alias("id")).filter("id != query_id").withColumn("rank", F.row_number().over(order))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
