"""A quality classifier: random-indexing word vectors pooled per document, then a two-layer network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum of the random vectors
of its neighbours in the training texts, so words used alike have vectors alike; a word that training
did not see takes the vector of its shape (``Aa.`` for ``Then.``). A document's input to the network is
the mean and the spread of its words' vectors, and its length. The network is trained with numpy on a
bounded sample of labelled documents, and a temperature fitted on rows kept apart makes its outputs
probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indikit.llm.blocks import small_batches
from indikit.session import read_table

#: Labelled documents the model is fitted on at most: those of smallest hash.
TRAINING_ROWS = 4_000
#: Bytes of text it is fitted on at most: documents are taken by their hash until these are full.
TRAINING_BYTES = 128_000_000
VOCABULARY = 20_000
SIZE = 48
_RUNS = re.compile(r"[A-Z]+|[^\W\d_A-Z]+|\d+|([^\w\s])\1*")


def word_shape(word: str) -> str:
    """``A``, ``a`` and ``0`` for runs of capitals, other letters and digits; a repeated sign doubled."""
    shape = _RUNS.sub(lambda m: (m[1] * min(2, len(m[0])) if m[1] else "0" if m[0][0].isdigit() else "A" if "A" <= m[0][0] <= "Z" else "a"), word[:40])
    return f"\0{shape[:12]}"


def _random_vector(word: str) -> np.ndarray:
    """Eight entries of plus or minus 1 at places that the word alone decides."""
    vector = np.zeros(SIZE, np.float32)
    rng = np.random.default_rng(zlib.crc32(word.encode()))
    vector[rng.integers(0, SIZE, 8)] = rng.choice([-1, 1], 8)
    return vector


class QualityModel:
    """Scores texts from 0 to 1; higher where label 1 is likelier."""

    def __init__(self, texts: list[str], labels: np.ndarray, seed: int = 0) -> None:
        labels, words, shapes = np.asarray(labels, np.float64), Counter(), Counter()
        for x in texts:  # split anew in each pass: all words at once would take ten times the texts' memory
            words.update(x.split())
        for word, n in words.items():
            shapes[word_shape(word)] += n
        known = [x for x, n in words.most_common(VOCABULARY) if n >= 5] + [x for x, _ in shapes.most_common(VOCABULARY // 4)]
        self.number = {x: k for k, x in enumerate(known)}
        self.vectors = np.zeros((len(known) + 1, SIZE), np.float32)  # the last is that of words without any
        del words, shapes
        self._learn_vectors(texts, np.stack([*map(_random_vector, known), np.zeros(SIZE, np.float32)]))
        inputs = np.stack([self.pooled(x) for x in texts])
        self.centre, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        rng = np.random.default_rng(seed)
        apart = rng.random(len(labels)) < 0.15
        apart[:2] = [True, False]
        x = (inputs - self.centre) / self.scale
        self._fit(x[~apart], labels[~apart], rng)
        self.temperature = 1.0
        logits, wanted = self._logits(x[apart]), labels[apart]
        loss = lambda t: np.logaddexp(0, np.where(wanted == 1, -logits, logits) / t).mean()
        self.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))

    def _ids(self, words: list[str]) -> list[int]:
        get = self.number.get
        return [k if (k := get(x)) is not None else get(word_shape(x), len(self.number)) for x in words]

    def _learn_vectors(self, texts: list[str], fixed: np.ndarray) -> None:
        shape_of = np.array([self.number.get(word_shape(x), len(self.number)) for x in self.number] + [len(self.number)])
        for text in texts:
            ids = np.array(self._ids(text.split()), np.int64)
            around = np.zeros((len(ids), SIZE), np.float32)
            for step in (1, 2):
                around[step:] += fixed[ids[:-step]]
                around[:-step] += fixed[ids[step:]]
            np.add.at(self.vectors, ids, around)
            np.add.at(self.vectors, shape_of[ids], around)
        self.vectors += fixed
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True) + 1e-6

    def pooled(self, text: str) -> np.ndarray:
        counts = Counter(text.split())
        if not counts:
            return np.zeros(2 * SIZE + 3, np.float32)
        times = np.fromiter(counts.values(), np.float32, len(counts))
        n = times.sum()
        own = self.vectors[self._ids(list(counts))]
        mean = times @ own / n
        spread = np.sqrt(np.maximum(times @ own**2 / n - mean**2, 0))
        return np.concatenate([mean, spread, [np.log1p(n), len(counts) / n, times.max() / n]]).astype(np.float32)

    def _fit(self, x: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, hidden: int = 32, rounds: int = 60) -> None:
        """Adam on the logistic loss with a small weight decay."""
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        means, squares, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                inner = np.maximum(x[rows] @ self.layers[0] + self.layers[1], 0)
                error = (1 / (1 + np.exp(-np.clip(inner @ self.layers[2] + self.layers[3], -30, 30))) - wanted[rows]) / len(rows)
                back = np.outer(error, self.layers[2]) * (inner > 0)
                step += 1
                for k, slope in enumerate((x[rows].T @ back + 1e-3 * self.layers[0], back.sum(0), inner.T @ error + 1e-3 * self.layers[2], error.sum(keepdims=True))):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                    self.layers[k] = self.layers[k] - 2e-3 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.layers[0] + self.layers[1], 0) @ self.layers[2] + self.layers[3]

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        x = (np.stack([self.pooled(x) for x in texts]) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self._logits(x) / self.temperature, -30, 30)))


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit a model on at most ``rows`` labelled documents that are not held out; ``None`` without both labels.

    Rows without an id, a label of 0 or 1, or a text are not used; of an id's labels the smallest counts,
    and of its texts the one of smallest hash.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    sample = usable.groupBy(id_col).agg(F.min(label_col).alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    # One text of each id, picked before anything is sorted: an id may have a third of all rows.
    texts = docs.select(id_col, F.col(text_col).alias("text")).filter("text is not null").join(F.broadcast(sample), id_col)
    texts = texts.groupBy(id_col).agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.min("label").alias("label"))
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("text"), "label", id_col).rowsBetween(Window.unboundedPreceding, 0))
    found = texts.withColumn("so_far", so_far).filter(F.col("so_far") <= TRAINING_BYTES).select("text", "label").toArrow()
    wanted = np.array(found["label"].to_pylist(), np.float64)
    return QualityModel(found["text"].to_pylist(), wanted) if len(set(wanted)) == 2 else None


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on) after its columns.

    A null text is scored as an empty one. Without a model every score is 0.5. Columns of
    these two names are replaced; all others pass through.
    """
    docs = docs.drop("score", "predicted")
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [x or "" for x in batch.column(at).to_pylist()]
            scores = shared.value.scores(texts) if shared.value else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(scores >= threshold).cast(pa.int32())], names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
