"""Secrets in texts: fixed patterns, and formats learned from the credentials that the patterns find.

The values found in assignments, as access keys and as hexadecimal keys are labelled credentials.
For each kind a prefix tree of sample values, over classes of characters, is reduced to a
probabilistic automaton by merging states whose continuations do not differ significantly. Every
other string that could be a credential is scored by its likelihood under each automaton; one as
likely as the labelled credentials themselves, and as long, is a secret as well.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.llm.blocks import small_batches
from indikit.session import checkpoint_root, read_table

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: In the order in which spans with one start are listed; ``format`` marks those found by likelihood.
KINDS = ("assign", "access", "hex", "format")
#: Labelled credentials of each kind from which its format is learned, those of smallest hash.
LABELLED = 2_000
#: Characters of a credential that a format is learned from at most; longer ones are found by the patterns alone.
LONGEST_LEARNED = 1_000
_CLASSES = str.maketrans({x: c for c, letters in (("0", "0123456789"), ("a", "abcdefABCDEF"), ("z", "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ"), ("-", "+/_=.-")) for x in letters})


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, place in ``KINDS``, end and credential of each match of the fixed patterns."""
    spans = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans)


@dataclass
class Format:
    """A probabilistic automaton over character classes, with the lengths and likelihoods its credentials have."""

    moves: list[dict[str, tuple[int, float]]]  # by state: class -> next state, log probability
    ends: list[float]
    shortest: int = 0
    longest: int = 0
    least: float = -math.inf

    def likelihood(self, value: str) -> float:
        """Mean log probability of a character; steps the automaton never saw count as one in ten thousand."""
        state, total, unseen = 0, 0.0, math.log(1e-4)
        for x in value.translate(_CLASSES):
            state, step = self.moves[state].get(x, (0, unseen))
            total += step
        return (total + self.ends[state]) / (len(value) + 1)

    def fits(self, value: str) -> bool:
        return self.shortest <= len(value) <= self.longest and self.likelihood(value) >= self.least


def infer_format(values: list[str], alpha: float = 0.05) -> Format:
    """Learn a format from credentials: states merge unless Hoeffding's bound at ``alpha`` tells them apart."""
    nexts: list[dict[str, int]] = [{}]
    passed, ended = [0], [0]
    for value in values:
        state = 0
        passed[0] += 1
        for x in value.translate(_CLASSES):
            if x not in nexts[state]:
                nexts[state][x] = len(nexts)
                nexts.append({})
                passed.append(0)
                ended.append(0)
            state = nexts[state][x]
            passed[state] += 1
        ended[state] += 1
    steps = [{x: passed[k] for x, k in to.items()} for to in nexts]  # how often each move was taken
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = max(1, passed[a]), max(1, passed[b])
            most = bound * (n**-0.5 + m**-0.5)
            if most >= 1 and m == 1:
                continue  # a single string below here can contradict nothing
            if abs(ended[a] / n - ended[b] / m) > most:
                return False
            for x in steps[a].keys() | steps[b].keys():
                if abs(steps[a].get(x, 0) / n - steps[b].get(x, 0) / m) > most:
                    return False
                if x in nexts[a] and x in nexts[b]:
                    pairs.append((nexts[a][x], nexts[b][x]))
        return True

    def fold(a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            passed[a] += passed[b]
            ended[a] += ended[b]
            for x, k in nexts[b].items():
                steps[a][x] = steps[a].get(x, 0) + steps[b][x]
                if x in nexts[a]:
                    pairs.append((nexts[a][x], k))
                else:
                    nexts[a][x] = k

    kept, open_moves = [0], deque((0, x) for x in sorted(nexts[0]))
    while open_moves:
        state, x = open_moves.popleft()
        child = nexts[state][x]
        if child in kept:
            continue
        like = next((k for k in kept if alike(k, child)), None)
        if like is None:
            kept.append(child)
            open_moves.extend((child, y) for y in sorted(nexts[child]))
        else:
            nexts[state][x] = like
            fold(like, child)
            open_moves.extend((k, y) for k in kept for y in sorted(nexts[k]) if nexts[k][y] not in kept)
    number = {k: i for i, k in enumerate(kept)}
    log = lambda part, k: math.log(max(part, 0.1) / max(1, passed[k]))
    found = Format([{x: (number[to], log(steps[k][x], k)) for x, to in nexts[k].items()} for k in kept], [log(ended[k], k) for k in kept])
    scores, sizes = sorted(map(found.likelihood, values)), sorted(map(len, values))
    found.least, found.shortest, found.longest = scores[len(scores) // 50], max(16, sizes[0]), sizes[-1]
    return found


def learn_formats(docs: DataFrame, text_col: str = "text", labelled: int = LABELLED) -> list[Format]:
    """One format for each kind of credential of which the texts hold at least 20 different ones."""

    def credentials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, value) for text in batch.column(0) if text.is_valid for _, kind, _, value in pattern_spans(text.as_py())}
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.string())], names=["kind", "value"])

    checkpoint_root(docs.sparkSession)
    short = F.length("value") <= LONGEST_LEARNED
    found = docs.select(text_col).mapInArrow(credentials, "kind int, value string").filter(short).distinct().checkpoint()
    # Each task cuts its credentials to the sample's size before they meet.
    sample = [found.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(labelled) for kind in range(3)]
    values: dict[int, list[str]] = {}
    for row in reduce(DataFrame.union, sample).collect():
        values.setdefault(row.kind, []).append(row.value)
    return [infer_format(sorted(x)) for _, x in sorted(values.items()) if len(x) >= 20]


def secret_spans(text: str, formats: list[Format]) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of all secrets.

    Every candidate is scored but for those that lie within a pattern's span; one that reaches beyond it,
    as a longer credential does, is listed beside it.
    """
    spans = [x[:3] for x in pattern_spans(text)]
    if formats:
        taken = list(spans)
        for m in CANDIDATE.finditer(text):
            if any(a <= m.start() and m.end() <= b for a, _, b in taken):
                continue
            if any(x.fits(m[0]) for x in formats):
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, formats: list[Format], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of secrets of each pattern and all spans.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the patterns'
    spans) and ``spans``: ``kind:start:end``, comma-joined by start, in code points, the end
    exclusive. A null text counts as an empty one, without secrets. Rows with equal or null ids
    are scanned each for itself; an empty table gives an empty one; no other column is read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, listed = ([], [], []), [], []
            for text in batch.column(1):
                spans = secret_spans(text.as_py() or "", formats)
                said = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
                base = ",".join(x for x, span in zip(said, spans, strict=True) if span[1] < 3)
                for kind in range(3):
                    counts[kind].append(sum(x[1] == kind for x in spans))
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                listed.append(",".join(said))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()), pa.array(listed, pa.string())], names=[id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, formats: list[Format], text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mask``; null texts stay null."""
    at = docs.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = []
            for text in batch.column(at).to_pylist():
                parts, done = [], 0
                for start, _, end in secret_spans(text or "", formats):
                    if start >= done:
                        parts += [text[done:start], mask]
                    done = max(done, end)
                texts.append("".join([*parts, text[done:]]) if parts else text)
            yield batch.set_column(at, text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(replace, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, to mask them before training."""
    docs = read_table(spark, tables_dir, "documents")
    return find_secrets(docs, learn_formats(docs))
