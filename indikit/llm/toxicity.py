"""Toxicity: does a text read more like toxic texts or like ordinary ones?

Two class-conditional Kneser-Ney models hold how many toxic and how many ordinary documents use an
expression: the first four and the first five letters of a word, so that insults which share a stem
support each other. As in Kneser-Ney smoothing, counts are of distinct documents, not of occurrences,
and each class count is discounted towards a backoff count that both classes share. The discount is
the count's sampling error: what chance explains is left to the shared count, so rare expressions, and
common ones that both classes use alike, weigh nothing. A document's evidence is the difference between
its two log-likelihoods, divided by its length in different words; a logistic curve, fitted on documents
that the models did not count, turns it into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.llm.blocks import small_batches
from indikit.llm.quality import held_out
from indikit.operators.lookups import bounded_broadcast
from indikit.session import read_table

#: Letters of a word's beginning that make an expression.
LENGTHS = (4, 5)
#: Standard errors that a class count is discounted by.
DISCOUNT = 2.5
#: Expressions in a smaller share of both classes' documents keep to the shared count. With that, a corpus
#: has at most (different words in an average document) / LEAST_SHARE expressions of each length in the models.
LEAST_SHARE = 1e-4
#: Words added to a document's length, so that a single word does not decide about a very short text.
EXTRA_WORDS = 20
#: Labelled documents that the logistic curve is fitted on at most: those of smallest hash.
CURVE_ROWS = 20_000
#: Labels that are sent to every task at most (about 50 MB); more are joined by a shuffle of the texts.
SENT_LABELS = 2_000_000
_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Log-likelihood ratio of each expression, and slope and intercept of the logistic curve."""

    evidence: dict[str, float]
    slope: float
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence_of(texts, self.evidence) + self.intercept, -30, 30)))


def expressions(text: str | None) -> tuple[list[str], int]:
    """The expressions of each different word of a text, and the number of these words; case does not count."""
    words = set(_WORD.findall((text or "").lower()))
    return [word[:n] for word in words for n in LENGTHS if n == LENGTHS[0] or len(word) >= n], len(words)


def evidence_of(texts: list[str | None], evidence: dict[str, float]) -> np.ndarray:
    """Length-normalised difference of the two log-likelihoods for each text."""
    found = np.zeros(len(texts))
    for k, text in enumerate(texts):
        own, n_words = expressions(text)
        found[k] = sum(evidence.get(x, 0.0) for x in own) / (n_words + EXTRA_WORDS)
    return found


def smoothed_ratio(toxic: Column, ordinary: Column, n_toxic: int, n_ordinary: int) -> Column:
    """Log of how much likelier an expression is in toxic documents, each count discounted towards the shared one."""
    ratio = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((ordinary + 0.5) / (n_ordinary + 1))
    chance = DISCOUNT * F.sqrt(1 / (toxic + 0.5) + 1 / (ordinary + 0.5))
    return F.signum(ratio) * F.greatest(F.abs(ratio) - chance, F.lit(0.0))


def count_expressions(labelled: DataFrame) -> DataFrame:
    """``expression``, ``toxic`` and ``ordinary`` (documents of each class with it) from ``text`` and ``label``.

    The expression of no letters holds the number of documents. Every task adds up its batches first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        def flush() -> Iterator[pa.RecordBatch]:
            for label, counts in enumerate(found):
                if counts:
                    numbers = pa.array(counts.values(), pa.int64())
                    none = pa.array(np.zeros(len(counts), np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), *((numbers, none) if label else (none, numbers))], names=["expression", "toxic", "ordinary"])
                    counts.clear()
        for batch in small_batches(batches):
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                found[label].update({"", *expressions(text)[0]})
            if sum(map(len, found)) > 500_000:
                yield from flush()
        yield from flush()

    counted = labelled.select("text", "label").mapInArrow(count, "expression string, toxic long, ordinary long")
    return counted.groupBy("expression").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve, by Newton steps with a slight pull towards zero."""
    scale = evidence.std() or 1.0
    x, weights = np.stack([evidence / scale, np.ones(len(evidence))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + 0.01 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        weights = np.clip(weights, -50, 50)
    return float(max(weights[0], 0) / scale), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", curve_rows: int = CURVE_ROWS) -> ToxicityModel | None:
    """Count expressions in all labelled documents that are not held out; ``None`` without both labels.

    Rows without an id or a label of 0 or 1 are not used; an id that is labelled both ways counts as toxic.
    A fourth of the documents, by the checksum of their id, is kept from the counts for the logistic curve.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    wanted = usable.groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    for_curve = F.crc32(F.col(id_col).cast("string")) % 5 == 1
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    counts = count_expressions(texts.join(bounded_broadcast(wanted.filter(~for_curve), SENT_LABELS), id_col)).persist()
    total = counts.filter("expression = ''").first()
    if total is None or not total["toxic"] or not total["ordinary"]:
        counts.unpersist()
        return None
    ratio = smoothed_ratio(F.col("toxic"), F.col("ordinary"), total["toxic"], total["ordinary"])
    common = (F.col("toxic") >= LEAST_SHARE * total["toxic"]) | (F.col("ordinary") >= LEAST_SHARE * total["ordinary"])
    kept = counts.filter(common & (F.col("expression") != "")).select("expression", ratio.alias("ratio")).filter("ratio != 0").toArrow()
    counts.unpersist()
    evidence = dict(zip(kept["expression"].to_pylist(), kept["ratio"].to_pylist(), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(evidence_of(batch["text"].to_pylist(), shared.value)), batch["label"]], names=["evidence", "label"])

    sample = wanted.filter(for_curve).orderBy(F.xxhash64(id_col), id_col).limit(curve_rows)
    weighed = texts.join(F.broadcast(sample), id_col).select("text", "label").mapInArrow(weigh, "evidence double, label int").limit(curve_rows).toArrow()
    x, y = weighed["evidence"].to_numpy(), weighed["label"].to_numpy()
    slope, intercept = fit_curve(x, y) if len(set(y)) == 2 else (1.0, float(np.log(total["toxic"] / total["ordinary"])))
    return ToxicityModel(evidence, slope, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic`` (1 from ``threshold`` on) after its columns.

    A null text is scored as an empty one. Without a model every score is 0. Columns of these two
    names are replaced; all others pass through.
    """
    docs = docs.drop("toxicity", "is_toxic")
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = shared.value.score(batch.column(at).to_pylist()) if shared.value else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(scores >= threshold).cast(pa.int32())], names=[*batch.schema.names, "toxicity", "is_toxic"])

    return docs.mapInArrow(score, docs.withColumns({"toxicity": F.lit(0.0), "is_toxic": F.lit(0)}).schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").alias("predicted"))
