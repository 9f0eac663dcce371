"""Byte-level BPE encoding and decoding that encodes passages shared by many documents once.

A rolling hash of the last 16 bytes cuts each text where its content says so, so equal passages are
cut alike wherever they stand. Documents are dealt to tasks by the smallest hash among their chunks,
which brings copies and near copies together; a task encodes each distinct chunk once. Where two
chunks meet, the text around the cut is encoded again, from a word start in the left chunk to a word
start in the right one, and further out until both chunks have a token boundary there.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from indikit.llm.blocks import small_batches
from indikit.llm.grams import text_buffers
from indikit.session import read_table

#: Chunks whose tokens a task remembers, about 50 MB.
CHUNKS_KEPT = 1 << 13
#: A cut comes where this many upper bits of the rolling hash are 0: each 2,048 bytes on average.
CUT_BITS = 11
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_SLICE = 1 << 20
#: A space after a letter or digit and before a letter: a new token starts there whatever stands around.
_WORD_START = re.compile(rb"(?<=[A-Za-z0-9]) (?=[A-Za-z])")
#: White space in one run that tiktoken takes at most; it fails somewhat below a million.
LONGEST_SPACE = 250_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONGEST_SPACE}}}")
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of a text's chunks, the text's own end last; never inside a character."""
    ends = []
    for at in range(0, len(data), _SLICE):
        start = max(0, at - 15)  # the hash of the first bytes needs those before them
        rolling = _GEAR[data[start : at + _SLICE]]
        for step in (1, 2, 4, 8):
            rolling[step:] += rolling[:-step] << np.uint32(step)
        found = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + start + 1
        found = found[(found > max(at, 15)) & (found < len(data))]
        ends += found[(data[found] & 0xC0) != 0x80].tolist()
    return [*ends, len(data)]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}


class Codec:
    """Encodes and decodes whole texts for a byte-level BPE tokenizer given as the text of its JSON file."""

    def __init__(self, definition: str) -> None:
        rules = json.loads(definition)
        model, split = rules["model"], rules["pre_tokenizer"] or {}
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        made = [model["vocab"][a + b] for a, b in pairs]
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or rules["normalizer"] or made != sorted(made):
            raise ValueError("the tokenizer must be byte-level BPE without normalizer, its merges numbered by rank")
        special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[x] for x in token): k for token, k in model["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.definition, self.library = definition, None
        self.lengths = np.zeros(self.encoding.n_vocab, np.int64)
        for token, k in (ranks | {x.encode(): k for x, k in special.items()}).items():
            self.lengths[k] = len(token)
        self.chunk_tokens: Callable[[bytes], tuple] = lru_cache(CHUNKS_KEPT)(self._chunk_tokens)

    def _tokens(self, data: bytes) -> np.ndarray:
        text = data.decode()
        if len(text) > LONGEST_SPACE and _LONG_SPACE.search(text):  # tiktoken can't split it; this library can, but slowly
            self.library = self.library or Tokenizer.from_str(self.definition)
            self.library.no_truncation()
            self.library.no_padding()
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def _chunk_tokens(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray, int | None, int | None]:
        """A chunk's tokens, where each ends, and the first and last word start with a token boundary."""
        tokens = self._tokens(chunk)
        ends = np.cumsum(self.lengths[tokens], dtype=np.int32 if len(chunk) < 2**31 else np.int64)

        def agrees(at: int) -> bool:
            k = np.searchsorted(ends, at)
            return k < len(ends) and ends[k] == at

        first = next((x.start() for x in _WORD_START.finditer(chunk) if agrees(x.start())), None)
        last, reach = first, 64
        while first is not None:
            tail = max(first, len(chunk) - reach)
            found = [x.start() for x in _WORD_START.finditer(chunk, tail) if agrees(x.start())]
            if found or tail == first:
                last = found[-1] if found else first
                break
            reach *= 4
        return tokens, ends, first, last

    def encode(self, data: bytes, ends: list[int]) -> np.ndarray:
        """Token ids of a whole text whose chunks end at ``ends``."""
        if len(ends) == 1:
            return self.chunk_tokens(data)[0]
        parts, done, start = [], 0, 0  # the text up to done is encoded
        for end in ends:
            tokens, token_ends, first, last = self.chunk_tokens(data[start:end])
            first, last = 0 if start == 0 else first, end - start if end == len(data) else last
            if first is not None and last is not None:
                if start + first > done:
                    parts.append(self._tokens(data[done : start + first]))
                a, b = np.searchsorted(token_ends, [first, last], "right")
                parts.append(tokens[a:b])
                done = start + last
            start = end
        if done < len(data):
            parts.append(self._tokens(data[done:]))
        return np.concatenate(parts)

    def decode(self, tokens: np.ndarray) -> bytes:
        """The text of token ids, special tokens included, in UTF-8."""
        return self.encoding.decode_bytes(tokens.tolist())


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec for all tasks of a worker."""
    return Codec(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", with_tokens: bool = False) -> DataFrame:
    """Encode every text, decode the tokens again, and describe both, one row per document.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8), and with ``with_tokens`` the
    ids themselves as ``tokens``. Special strings inside a text become their special tokens; none
    are added. A null text counts as an empty one, which has no tokens. Rows with equal or null
    ids are encoded each for itself; an empty table gives an empty one; no other column is read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = text_buffers(batch.column(1))
            near = []
            for start, end in zip(rows[:-1], rows[1:], strict=True):
                ends = chunk_ends(data[start:end])
                near.append(min(zlib.crc32(data[start + a : start + b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int64())], names=[id_col, text_col, "near"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition.value)
        for batch in small_batches(batches):
            data, rows = text_buffers(batch.column(1))
            counts, ids, texts, kept = [], [], [], []
            for start, end in zip(rows[:-1], rows[1:], strict=True):
                text = data[start:end]
                tokens = coder.encode(text.tobytes(), chunk_ends(text))
                counts.append(len(tokens))
                ids.append(hashlib.sha256(tokens.astype("<u4").tobytes()).hexdigest())
                texts.append(hashlib.sha256(coder.decode(tokens)).hexdigest())
                if with_tokens:
                    kept.append(tokens.astype(np.int32))
            more = [pa.array(kept, pa.list_(pa.int32()))] if with_tokens else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string()), *more], names=names)
        coder.chunk_tokens.cache_clear()  # the worker may live on; its next task has other documents

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *["tokens"] * with_tokens]
    kind = docs.schema[id_col].dataType.simpleString()
    dealt = docs.select(id_col, text_col).mapInArrow(deal, f"`{id_col}` {kind}, `{text_col}` string, near long")
    # Rebalancing splits a partition that many copies make too large.
    return dealt.hint("rebalance", "near").select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", tokens array<int>" * with_tokens
    )


def document_encoding(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of every document and their decoded text, as digests to compare tokenized copies of a corpus."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
