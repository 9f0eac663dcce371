"""Near copies among documents: a Jaccard join on word n-grams by MinHash bands.

A document is the set of its five-word runs. Documents with equal sets form a class, of which one
stands for all. Bands of MinHash values bring similar documents together; their number and length are
chosen for a target recall at the similarity asked for. Documents that meet in a band, directly or
over others, make a candidate group, and within each group all full n-gram sets are compared. Links
are counted where they are found, and only each document's link to the smallest one it reaches leaves the
task, so a group of thousands of near copies never becomes a table of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.llm.blocks import in_pairs_of_blocks
from indikit.llm.components import connected_components, smallest_reachable
from indikit.llm.grams import batch_words, mix, window_hashes
from indikit.session import checkpoint_root, read_table

#: n-grams compared with each other in one task at most, but for single documents with more.
GRAMS_TOGETHER = 1_000_000
_COLUMNS = 4096


def choose_bands(similarity: float, recall: float, most: int = 192) -> tuple[int, int]:
    """Number and length of bands: the longest, so the most selective, that need at most ``most`` hashes."""
    found = None
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows))) if similarity < 1 else 1
        if bands * rows <= most:
            found = bands, rows
    if not found:
        raise ValueError("no band layout reaches this recall with so few hashes")
    return found


def gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text; one of fewer words has one, of all its words; none without words."""
    for _, words, firsts in batch_words(column):
        grams = window_hashes(words, n)
        for start, end in zip(firsts[:-1], firsts[1:], strict=True):
            if end - start >= n:
                yield np.unique(grams[start : end - n + 1])
            else:
                yield window_hashes(words[start:end], end - start) if end > start else np.empty(0, np.uint64)


def texts_by_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and ``text_key``, a hash that tells apart the texts of one id."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))


def sketches(texts: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per text with words: ``id``, ``text_key``, the fingerprint ``same`` of its n-gram set, its size and its bands' hashes."""
    rng = np.random.default_rng(11)
    times = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    plus = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, same, sizes, keys = [], [], [], []
            for row, grams in enumerate(gram_sets(batch.column(1), n)):
                if not len(grams):
                    continue
                short = (grams >> np.uint64(32)).astype(np.uint32)
                least = np.full(bands * rows, 2**32 - 1, np.uint32)
                for at in range(0, len(short), 1024):
                    np.minimum(least, (short[at : at + 1024, None] * times + plus).min(0), out=least)
                ids.append(row)
                sizes.append(len(grams))
                same.append(mix(grams).sum().tobytes() + np.bitwise_xor.reduce(mix(grams + np.uint64(1))).tobytes())
                keys.append(window_hashes_of_rows(least.reshape(bands, rows)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(ids, pa.int64())) for k in (0, 2)), pa.array(same, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "text_key", "same", "grams", "bands"],
            )

    return texts.filter("id is not null").mapInArrow(sketch, "id long, text_key long, same binary, grams long, bands array<long>")


def window_hashes_of_rows(values: np.ndarray) -> np.ndarray:
    """One hash for each row of small numbers; the row's place counts, so equal bands at two places differ."""
    total = np.arange(1, len(values) + 1, dtype=np.uint64)
    for column in values.T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total.view(np.int64)


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """A matrix of which sets have at least this Jaccard similarity, from counts of common members."""
    sizes = np.array([len(x) for x in sets], np.int64)
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # what only one set has adds to no common count
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [at, at + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, int(column[b - 1]) - at + 1)), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes - common
    return common >= similarity * union - 1e-3


def count_links(ids: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> pa.Table:
    """From a matrix of links: each row's number of linked documents, copies included, and the smallest one it reaches."""
    np.fill_diagonal(linked, False)
    return pa.table({"id": ids, "links": linked @ copies, "least": smallest_reachable(ids, *np.nonzero(np.triu(linked)))})


LINKS = "id long, links long, least long"


def grouped_texts(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.9995, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per id and text with words its class, its group and its number of near copies.

    An id may have several texts, each of which is compared. Returns ``id``, ``text_key`` (see
    ``texts_by_key``), the columns that ``near_copies`` describes, and ``is_first``: true for the one
    text of each group that has the smallest id, among those of one id the smallest key.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts, own = texts_by_key(docs, id_col, text_col), ["id", "text_key"]
    sketched = sketches(texts, n, *choose_bands(similarity, recall)).checkpoint()
    # Numbers in the order of the ids, so that the smallest number of a group has its smallest id.
    numbers = sketched.select(own).distinct().orderBy(own).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = sketched.select(*own, "same", "grams").join(numbers, own)
    classes = numbered.groupBy("same", "grams").agg(F.min("number").alias("head"), F.count("*").alias("copies"))
    members = numbered.join(classes, ["same", "grams"]).select(*own, "number", "head", "copies").distinct().checkpoint()
    heads = members.filter("number = head")

    met = sketched.join(heads.select(*own, "number"), own).select(F.col("number").alias("id"), F.explode("bands").alias("band"))
    least = met.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most").select("band", "least")
    groups = connected_components(met.join(least, "band").select(F.col("id").alias("a"), F.col("least").alias("b")))

    wanted = groups.withColumnRenamed("node", "number").join(heads.select(*own, "number", "copies"), "number")
    texts = texts.join(wanted, own).dropDuplicates(own).select(F.col("number").alias("id"), "text", "component", "copies")
    texts = texts.withColumn("weight", F.octet_length("text") / 6 + GRAMS_TOGETHER // 1000)  # at most a thousand documents

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        linked = similar_pairs(list(gram_sets(table["text"].combine_chunks(), n)), similarity)
        if table["low"][0] != table["high"][0]:  # pairs within a block are counted where it meets itself
            side = table["side"].to_numpy()
            linked &= side[:, None] != side
        return count_links(ids, copies, linked)

    found = in_pairs_of_blocks(texts, ["component"], "id", "weight", GRAMS_TOGETHER).groupBy("component", "low", "high").applyInArrow(compare, LINKS).checkpoint()
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    described = heads.join(linked.withColumnRenamed("id", "number"), "number", "left").join(groups.withColumnRenamed("node", "number"), "number", "left")
    described = described.select("head", F.col("id").alias("class_id"), F.coalesce("component", "head").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    described = described.join(heads.select(F.col("number").alias("first"), F.col("id").alias("group_id")), "first")
    return members.select(*own, "number", "head").join(described, "head").select(*own, "class_id", "group_id", "n_links", (F.col("number") == F.col("first")).alias("is_first"))


def near_copies(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.9995, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its class, its group and its number of near copies.

    Returns one row per row of ``docs``: the id (long), ``class_id`` (smallest id with the same set of
    n-grams), ``group_id`` (smallest id reachable over links of at least ``similarity``) and
    ``n_links`` (other documents linked directly, copies included). Null and empty texts, and
    rows with a null id, link with nothing. Rows with equal ids are each described by their own text.
    """
    own = ["id", "text_key"]
    described = grouped_texts(docs, similarity, n, recall, id_col, text_col)
    return texts_by_key(docs, id_col, text_col).select(own).join(described, own, "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("group_id", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies of every document: five-word runs, Jaccard similarity of 0.8 or more."""
    return near_copies(read_table(spark, tables_dir, "documents"))
