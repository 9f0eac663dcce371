"""Token counts of whole texts by merging adjacent pairs on a heap, without producing token identifiers.

For tokenizers that drop white space and merge symbols within words, a text has as many tokens as
its words have symbols, less the merges done. Each word's merges run on a linked list of symbols
with a heap of the adjacent pairs: the pair of lowest rank is merged first, and only its two
neighbours make new pairs, so a word of n symbols takes n log n steps however long it is.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from indikit.session import read_table

#: Words whose counts a worker remembers, about 100 MB.
WORDS_KEPT = 1 << 19
_WIDTH = 20  # bits of a symbol's number
_GONE = 1 << 60  # in place of a symbol merged into its left neighbour: no pair has it
_POSITION = (1 << 40) - 1


def count_symbols_left(symbols: list[int], ranks: dict[int, int], pairs: list[int], merged: list[int]) -> int:
    """Number of symbols left when no adjacent pair can be merged any more.

    A pair is ``left << 20 | right``. ``ranks`` has each pair's rank; ``pairs`` and ``merged``
    have, by rank, the pair and the symbol it becomes. The lowest rank goes first, the leftmost
    pair among equals: the heap holds ``rank << 40 | position``.
    """
    n = len(symbols)
    heap = []
    left = symbols[0]
    for at in range(1, n):
        right = symbols[at]
        if (rank := ranks.get(left << _WIDTH | right, -1)) >= 0:
            heap.append(rank << 40 | at - 1)
        left = right
    if not heap:
        return n
    heapq.heapify(heap)
    after, before, count = list(range(1, n + 1)), list(range(-1, n - 1)), n
    symbols.append(0)  # stands after the last one and pairs with nothing
    while heap:
        first = heappop(heap)
        rank, at = first >> 40, first & _POSITION
        right = after[at]
        if right == n or symbols[at] << _WIDTH | symbols[right] != pairs[rank]:
            continue  # one of the two was merged meanwhile
        symbol = symbols[at] = merged[rank]
        symbols[right] = _GONE
        following = after[at] = after[right]
        count -= 1
        if following != n:
            before[following] = at
            if (rank := ranks.get(symbol << _WIDTH | symbols[following], -1)) >= 0:
                heappush(heap, rank << 40 | at)
        previous = before[at]
        if previous >= 0 and (rank := ranks.get(symbols[previous] << _WIDTH | symbol, -1)) >= 0:
            heappush(heap, rank << 40 | previous)
    return count


@lru_cache(maxsize=2)
def text_counter(definition: str) -> Callable[[str], int]:
    """A function from a text to its token count, for a tokenizer given as the text of its JSON file.

    Special strings inside a text count as one token each, as the library has it by default.
    """
    rules, library = json.loads(definition), tokenizers.Tokenizer.from_str(definition)
    model, ending = rules["model"], rules["model"].get("end_of_word_suffix") or ""
    split = library.pre_tokenizer.pre_tokenize_str
    if model["type"] != "BPE" or model.get("continuing_subword_prefix") or len(split("a b")) != 2 or split("a b")[1][0] != "b":
        raise ValueError("counting by merges needs a BPE tokenizer that drops white space between words")
    number = model["vocab"]
    merges = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
    pairs = [number[left] << _WIDTH | number[right] for left, right in merges]
    merged = [number[left + right] for left, right in merges]
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    special = [re.escape(x["content"]) for x in rules["added_tokens"]]
    special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
    normalize = library.normalizer.normalize_str if library.normalizer else str
    # Words of plain letters are most of a text: they need no look at the library's rules beyond letter case.
    lower = normalize("Az") == "az"
    one_word = all(split(x) == [(x, (0, len(x)))] for x in ("az", "AZ", "aZ"))

    @lru_cache(maxsize=WORDS_KEPT)
    def word_count(word: str) -> int:
        symbols = [number[x] for x in word[:-1] if x in number]  # the library drops unknown symbols as well
        if word[-1] + ending in number:
            symbols.append(number[word[-1] + ending])
        return count_symbols_left(symbols, ranks, pairs, merged) if symbols else 0

    @lru_cache(maxsize=WORDS_KEPT)
    def piece_count(piece: str) -> int:
        if not piece:
            return 0
        word = piece[:-1] if piece[-1] in ".," and len(piece) > 1 else piece
        if one_word and word.isascii() and word.isalpha():
            return word_count(word.lower() if lower else word) + (word_count(piece[-1]) if word is not piece else 0)
        if special.search(piece):
            return len(special.findall(piece)) + sum(map(piece_count, special.split(piece)))
        return sum(word_count(word) for word, _ in split(normalize(piece)))

    # Only these two separators are cut here; the library's own rules treat all other white space.
    return lambda text: sum(map(piece_count, text.replace("\n", " ").split(" ")))


def token_counts(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    A null text counts as an empty one: 0 bytes, 0 tokens. Rows are independent: repeated ids
    and null ids come out as they went in, an empty table gives an empty one, and no other
    column of ``docs`` is read. The tokenizer file is read once, by the program that builds the
    query, and sent to the tasks (a few megabytes).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = text_counter(definition.value)
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            tokens = [tokens_of(x) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([x > max_tokens for x in tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document, to find those over a model's context length."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
