"""Passages that repeat across or within documents, found by doubling the length of repeated windows.

Documents lie in blocks of at most about 8 MB in the order of their ids, so an earlier block holds earlier
documents. At the first level each block names windows of half the length: for every full window
the one inside it of smallest hash. Equal full windows name equal halves, so a window can only repeat
if its half does. Full windows around halves that occur again, here or elsewhere, go to the second level,
where every block learns which of its windows an earlier block has. A repeat of any greater length
consists of such windows, so no further doubling changes what is removed. Each block sends a window
once however often it holds it, so a passage that a third of all documents share makes one row a block.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_right
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indikit.llm.grams import batch_words, text_buffers, window_hashes
from indikit.session import read_table

BLOCK_BYTES = 8 << 20
#: Characters by which the texts of one id are dealt to ranges.
_BEGINNING = 100


def _starts(rows: DataFrame, key: str, block_bytes: int) -> list:
    """Where blocks begin in ``rows``, sorted within ranges by ``id`` and ``key``, by the running total of ``bytes``.

    A text is given by its beginning, as far as it differs from the text before it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, before = None, (None, None)
        for batch in batches:
            starts = []
            for own, text, size in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if total is None or total + size > block_bytes:
                    # Texts in the range before differ from this one in their beginnings, by which the ranges are cut.
                    same = _BEGINNING if total is None else len(os.path.commonprefix([before[1] or "", text or ""])) if own == before[0] else 0
                    starts.append((own, text and text[: same + 1]))
                    total = 0
                total, before = total + size, (own, text)
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in starts], pa.int64()), pa.array([x[1] for x in starts], pa.string())], names=["id", "text"])

    return [(x.id, x.text) for x in rows.select("id", F.expr(key).alias("text"), "bytes").mapInArrow(cut, "id long, text string").collect()]


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id``, ``text``, ``copies`` and ``block``: blocks of bounded size in the order of the ids, null first, then of the texts.

    Blocks begin where the running total of bytes asks for it. Only where the texts of one id are more than a
    block are they cut among themselves; equal ones then become one row, and ``copies`` counts them.
    Only the beginnings of blocks reach the program that builds the query.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    sizes = docs.groupBy("id").agg(F.sum(size).alias("bytes"))
    ids = sorted(x for x, _ in _starts(sizes.filter("id is not null").repartitionByRange("id").sortWithinPartitions("id"), "string(null)", block_bytes))
    large = [x.id for x in sizes.filter(F.col("bytes") > block_bytes).select("id").collect()]
    docs, inner = docs.withColumn("copies", F.lit(1).cast("long")), {}
    if large:
        chosen = F.broadcast(docs.sparkSession.createDataFrame([(x,) for x in large], "large long"))
        marked = docs.join(chosen, F.col("id").eqNullSafe(F.col("large")), "left_semi")
        whole = marked.groupBy("id", "text").agg(F.count("*").alias("copies"))
        ranges = whole.withColumn("bytes", size).repartitionByRange("id", F.substring("text", 1, _BEGINNING)).sortWithinPartitions("id", "text")
        for own, text in _starts(ranges, "text", block_bytes):
            inner.setdefault(own, []).append(text or "")
        docs = docs.join(chosen, F.col("id").eqNullSafe(F.col("large")), "left_anti").unionByName(whole)
    inner = {own: sorted(set(texts)) for own, texts in inner.items()}
    # Blocks that begin inside an id's texts move the later ones on.
    cut_ids = sorted(x for x in inner if x is not None)
    before = np.cumsum([len(inner.get(None, [])) + 1, *(len(inner[x]) + 1 for x in cut_ids)])
    known = docs.sparkSession.sparkContext.broadcast((np.array(ids, np.int64), np.array(cut_ids, np.int64), before, inner))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cut_ids, before, inner = known.value
        for batch in batches:
            own = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            null = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            blocks = np.where(null, 0, np.searchsorted(ids, own, "right") + before[np.searchsorted(cut_ids, own)])
            for k in np.flatnonzero(null | np.isin(own, cut_ids)) if inner else ():
                blocks[k] += bisect_right(inner.get(batch.column(0)[k].as_py(), []), batch.column(1)[k].as_py() or "")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], names=["id", "text", "copies", "block"])

    return docs.select("id", "text", "copies").mapInArrow(place, "id long, text string, copies long, block long")


def _smallest_of(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each n consecutive values."""
    size = 1
    while size * 2 <= n:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (n - size)], values[n - size :]) if n > size else values


class _Block:
    """The words of a block's documents in order, and the hashes of its windows."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table = table.select(["id", "text", "copies"]).combine_chunks().sort_by([("id", "ascending"), ("text", "ascending")])
        if len(self.table):  # null ids come first
            null = self.table["id"].is_null().to_numpy()
            self.table = self.table.take(np.argsort(~null, kind="stable"))
        words, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, hashes, firsts in batch_words(self.table["text"]):
            words.append(hashes)
            sizes.append(np.diff(firsts))
        words, self.sizes, self.window = np.concatenate(words), np.concatenate(sizes), window
        self.ends = np.cumsum(self.sizes)
        full = window_hashes(words, window)
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        inside = row[: len(full)] == row[window - 1 :] if len(full) else np.empty(0, bool)
        self.starts = np.flatnonzero(inside)
        self.full = full[self.starts].view(np.int64)
        half = window // 2
        self.half = _smallest_of(window_hashes(words, half), window - half + 1)[self.starts].view(np.int64) if len(full) else self.full

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct half named, and whether it occurs at more than one place in this block."""
        if not len(self.half):
            return self.half, np.empty(0, bool)
        first = np.flatnonzero(np.concatenate([[True], (self.half[1:] != self.half[:-1]) | (np.diff(self.starts) > 1)]))
        length = np.diff(np.append(first, len(self.half)))
        # One place serves at most this many windows in a row.
        long = length > self.window - self.window // 2 + 1
        values, at, count = np.unique(self.half[first], return_inverse=True, return_counts=True)
        again = count > 1
        np.logical_or.at(again, at, long)
        return values, again

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Which words stand in a repeated window."""
        steps = np.zeros(int(self.sizes.sum()) + 1, np.int64)
        np.add.at(steps, self.starts[repeated], 1)
        np.add.at(steps, self.starts[repeated] + self.window, -1)
        return np.cumsum(steps[:-1]) > 0


def _among(values: np.ndarray, table: pa.Table) -> np.ndarray:
    return np.isin(values, table["window"].to_numpy()) if len(table) else np.zeros(len(values), bool)


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Remove from every document the words of each ``window``-word passage that also starts earlier.

    Earlier means in a document of smaller id, or further up in the same one. Passages are judged
    on the texts as given. Returns one row per row of ``docs``: the id (long), ``n_words``,
    ``n_removed`` and ``kept_sha256``, the digest of the kept words joined by one space, and with
    ``with_text`` those words as ``kept``. Null, empty and short texts have nothing removed. Rows
    with equal ids follow the order of their texts; null ids count as smallest. Windows are compared
    by 64-bit hashes.
    """
    blocks = in_blocks(docs, id_col, text_col)

    def name_halves(table: pa.Table) -> pa.Table:
        values, again = _Block(table, window).halves()
        return pa.table({"window": values, "block": np.full(len(values), table["block"][0].as_py() if len(table) else 0), "again": again})

    def full_windows(table: pa.Table, repeated: pa.Table) -> pa.Table:
        block = _Block(table, window)
        values = np.unique(block.full[_among(block.half, repeated)])
        return pa.table({"window": values, "block": np.full(len(values), table["block"][0].as_py() if len(table) else 0)})

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        block = _Block(table, window)
        repeated = _among(block.full, earlier)
        order = np.argsort(block.full, kind="stable")
        ranked = block.full[order]
        repeated[order[1:][ranked[1:] == ranked[:-1]]] = True  # all but the first in this block
        covered = block.covered(repeated)
        data, rows = text_buffers(block.table["text"])
        removed, digests, texts = [], [], []
        for k, end in enumerate(block.ends):
            gone = covered[end - block.sizes[k] : end]
            words = data[rows[k] : rows[k + 1]].tobytes().split()
            kept = b" ".join(compress(words, ~gone) if gone.any() else words)
            removed.append(int(gone.sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            if with_text:
                texts.append(kept.decode())
        more = {"kept": pa.array(texts, pa.string())} if with_text else {}
        return pa.table({id_col: block.table["id"], "copies": block.table["copies"], "n_words": pa.array(block.sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())} | more)

    by_window = Window.partitionBy("window")
    halves = blocks.groupBy("block").applyInArrow(name_halves, "window long, block long, again boolean")
    halves = halves.withColumn("blocks", F.count("*").over(by_window)).filter("blocks > 1 or again").select("window", "block")
    full = blocks.groupBy("block").cogroup(halves.groupBy("block")).applyInArrow(full_windows, "window long, block long")
    earlier = full.withColumn("first", F.min("block").over(by_window)).filter("first < block").select("window", "block")
    schema = f"`{id_col}` long, copies long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    found = blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(cut, schema)
    # A further copy starts no passage: it keeps its words only if it is shorter than a window.
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    gone = (F.col("copy") > 1) & (F.col("n_words") >= window)
    found = found.withColumns({"n_removed": F.when(gone, F.col("n_words")).otherwise(F.col("n_removed")), "kept_sha256": F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.col("kept_sha256"))})
    if with_text:
        found = found.withColumn("kept", F.when(gone, "").otherwise(F.col("kept")))
    return found.drop("copies", "copy")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document, or its own beginning, has."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
