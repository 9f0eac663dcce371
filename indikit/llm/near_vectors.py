"""Near copies among embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if it lies within a cap around it. Directions are products
of two random codes, one for each half of the components, so all directions that a vector passes
are listed from two short score tables without trying every one. Vectors that pass a common filter
are compared exactly. Two near vectors pass many filters together; their link is counted under the
first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.llm.blocks import in_pairs_of_blocks, whole_groups
from indikit.llm.components import connected_components, smallest_reachable
from indikit.llm.near_copies import LINKS
from indikit.llm.vectors import comparable, lengths, matrix
from indikit.session import checkpoint_root, read_table

#: Filters that a vector passes on average, with 64 codes and more for each doubling of their number: caps get
#: narrower with more directions, so two near vectors would share a filter less often.
PASSED, MORE_PASSED = 24, 8
TOGETHER = 2048


class CapFilters:
    """Product code of ``size`` x ``size`` directions for vectors of ``length`` components."""

    def __init__(self, length: int, size: int, passed: float | None = None) -> None:
        passed = passed or PASSED + MORE_PASSED * max(0.0, np.log2(size / 64))
        rng = np.random.default_rng(5)
        self.half, self.size = max(1, length // 2), size
        unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
        self.codes = unit(rng.normal(size=(size, self.half))), unit(rng.normal(size=(size, max(1, length - self.half))))
        # The cap's width comes from random vectors: the score that the wanted number of directions exceeds, found
        # by halving. Sorted scores count the directions without listing them.
        first, second = self._scores(unit(rng.normal(size=(256, length))))
        second.sort(axis=1)
        low, high = -2.0, 2.0
        for _ in range(40):
            self.least = (low + high) / 2
            found = sum(size * size - np.searchsorted(b, self.least - a).sum() for a, b in zip(first, second, strict=True))
            low, high = (self.least, high) if found > passed * len(first) else (low, self.least)

    def _scores(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = unit[:, self.half :] if unit.shape[1] > self.half else np.zeros((len(unit), 1))
        return unit[:, : self.half] @ self.codes[0].T, rest @ self.codes[1].T

    def passed(self, unit: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters that each vector passes, in order."""
        out = []
        for first, second in zip(*self._scores(unit), strict=True):
            order = np.argsort(-second)
            ranked = -second[order]
            counts = np.searchsorted(ranked, first - self.least, "right")  # by first code, how many second ones suffice
            some = np.flatnonzero(counts)
            found = [k * self.size + order[: counts[k]] for k in some]
            out.append(np.sort(np.concatenate(found)) if found else np.array([int(first.argmax()) * self.size + int(order[0])]))
        return out


def _near_pairs(unit: np.ndarray, bucket: np.ndarray, similarity: float, small: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with equal ``bucket`` (sorted) and at least this cosine."""
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.append(starts, len(bucket)))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, size in zip(starts[sizes > small], sizes[sizes > small], strict=True):
        part = unit[start : start + size]
        a, b = np.nonzero(np.triu(part @ part.T >= similarity, 1))
        left.append(a + start)
        right.append(b + start)
    few = np.repeat(sizes <= small, sizes)
    for step in range(1, int(min(small, sizes.max()))):
        a = np.flatnonzero((bucket[step:] == bucket[:-step]) & few[step:])
        for at in range(0, len(a), 50_000):
            part = a[at : at + 50_000]
            near = part[np.einsum("nd,nd->n", unit[part], unit[part + step]) >= similarity]
            left.append(near)
            right.append(near + step)
    return np.concatenate(left), np.concatenate(right)


def _first_met(a: np.ndarray, b: np.ndarray, filters: pa.ChunkedArray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that pass no common filter before the one they were found under.

    Looks up the filters of ``a`` among those of ``b`` one after the other. Near vectors share most filters,
    so nearly all pairs are decided after the first few.
    """
    filters = filters.combine_chunks()
    starts = np.concatenate([[0], np.cumsum(filters.value_lengths().to_numpy())])
    passed = filters.flatten().to_numpy().astype(np.int64)
    keys = passed + (np.repeat(np.arange(len(filters)), np.diff(starts)) << 32)  # sorted: each row's filters are in order
    first, open_pairs, at = np.zeros(len(a), bool), np.arange(len(a)), starts[a]
    while len(open_pairs):
        tried = passed[at]
        reached = tried >= here[a[open_pairs]]
        first[open_pairs[reached]] = True
        wanted = tried + (b[open_pairs] << 32)
        more = ~reached & (keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] != wanted)
        open_pairs, at = open_pairs[more], at[more] + 1
    return a[first], b[first]


def _linked(usable: DataFrame, length: int, count: int, similarity: float) -> DataFrame:
    """``id, component, links`` of ``count`` vectors (``id, vector, label``) of one length."""
    spark = usable.sparkSession
    heads = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # More vectors need more directions, so that the vectors under one stay few.
    size = int(np.clip(2 ** np.ceil(np.log2(max(1, count) ** 0.5)), 64, 2048))
    filters = spark.sparkContext.broadcast(CapFilters(length, size))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                vectors = matrix(part["vector"])
                passed = filters.value.passed(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
                row = np.repeat(np.arange(len(part)), [len(x) for x in passed])
                taken = part.take(pa.array(row))
                lists = pa.array(passed, pa.list_(pa.int32())).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, lists, pa.array(np.concatenate(passed), pa.int32())], names=[*part.schema.names, "filters", "filter"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            ids, copies, bucket = (table[x].to_numpy() for x in ("id", "copies", "bucket"))
            vectors = matrix(table["vector"])
            a, b = _near_pairs(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), bucket, similarity)
            side = table["side"].to_numpy()
            # Rows of one block are compared where it meets itself.
            new = (side[a] != side[b]) | (table["low"].to_numpy() == table["high"].to_numpy())[a]
            a, b = _first_met(a[new], b[new], table["filters"], table["filter"].to_numpy())
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            least = smallest_reachable(ids, a, b)
            some = links > 0
            yield from pa.table({"id": ids[some], "links": links[some].astype(np.int64), "least": least[some]}).combine_chunks().to_batches()

    kind = heads.schema
    schema = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in kind) + ", filters array<int>, filter int"
    passing = heads.mapInArrow(decode, schema).withColumn("one", F.lit(1))
    met = in_pairs_of_blocks(passing, ["label", "filter"], "id", "one", TOGETHER).withColumn("bucket", F.xxhash64("label", "filter", "low", "high"))
    found = met.drop("label", "one").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, LINKS).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    heads = heads.join(links, "id", "left").join(groups, "id", "left").select("label", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return usable.join(heads, ["label", "vector"]).select("id", "component", "links")


def near_vectors(rows: DataFrame, similarity: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per vector its links to vectors of the same label with at least this cosine, and its component.

    Returns one row per row of ``rows``: the id (long), ``n_links``, ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (whether that is its own). Rows without a
    label or id, and vectors that are null, zero or hold a null or non-finite component, link with
    nothing. Vectors are compared with those of their own length. Equal vectors are compared once
    and counted as often as they occur.
    """
    checkpoint_root(rows.sparkSession)
    ids = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = ids.filter(comparable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    found = rows.sparkSession.createDataFrame([], "id long, component long, links long")
    for length, count in lengths(usable, "vector").items():
        found = found.unionByName(_linked(usable.filter(F.size("vector") == length), length, count, similarity))
    members = found.groupBy("id").agg(F.min("component").alias("component"), F.max("links").alias("links"))
    result = ids.select("id").join(members, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
