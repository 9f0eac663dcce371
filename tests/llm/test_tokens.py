"""Token counts and encoding against the tokenizers library itself."""

import hashlib
import os

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from indikit.llm import bpe_codec, token_counts

#: Made up for the test: unusual spaces, letter cases, joined signs, special strings, long runs.
TEXTS = [
    None, "", " ", "a", "It's we'LL 12345 ½ ² Ⅳ", "a\x1fb \x1c c", "x\x85y z\xa0w", "İstanbul ΣΑΣ ǅ ﬁ é ́a", "日本語テスト👩‍👩‍👧" * 200,
    "<|endoftext|>hi<|startoftext|> <|endoftext|>", "a" * 20_000, "ab'ab'd" * 900, " <|endoftext|> x y" * 400, " \n" * 3_000 + "a b", "The quick brown fox. " * 2_000,
]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, tokenizers.Tokenizer.from_file(path)


def table(spark, texts):
    return spark.createDataFrame([(k, x, "other") for k, x in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(spark):
    path, library = tokenizer("word_bpe_49k.json")
    got = {x.doc_id: x for x in token_counts.token_counts(table(spark, TEXTS), path).collect()}
    for k, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[k].n_bytes, got[k].n_tokens, got[k].over_limit) == (len((text or "").encode()), n, n > 2048)


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path, library = tokenizer("byte_bpe_50k.json")
    got = {x.doc_id: x for x in bpe_codec.encode_documents(table(spark, TEXTS), path, with_tokens=True).collect()}
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k].tokens == ids and got[k].n_tokens == len(ids)
        assert got[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[k].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_very_long_white_space(spark):
    path, library = tokenizer("byte_bpe_50k.json")
    texts = ["Some words. " + " " * 2_000_000 + "x and more", "\n" * 300_000 + "é", " a" * 300_000]
    for row in bpe_codec.encode_documents(table(spark, texts), path, with_tokens=True).collect():
        assert row.tokens == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_given_texts_equal_the_library(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    texts = {x.doc_id: x.text for x in docs.select("doc_id", "text").collect()}
    path, library = tokenizer("byte_bpe_50k.json")
    got = {x.doc_id: x.tokens for x in bpe_codec.encode_documents(docs, path, with_tokens=True).collect()}
    wanted = dict(zip(texts, (x.ids for x in library.encode_batch(list(texts.values()), add_special_tokens=False)), strict=True))
    assert got == wanted


def test_cuts_follow_the_content_and_never_split_a_character():
    passage = ("Straße über öffentliche Plätze, 東京 und zurück. " * 400).encode()
    alone = bpe_codec.chunk_ends(np.frombuffer(passage, np.uint8))
    behind = bpe_codec.chunk_ends(np.frombuffer(b"Another start. " + passage, np.uint8))
    assert {x + 15 for x in alone if x > 15} <= set(behind)
    for end in behind:
        (b"Another start. " + passage)[:end].decode()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizers_of_the_other_kind_are_refused(name):
    definition = open(tokenizer(name)[0], encoding="utf-8").read()
    with pytest.raises(ValueError):
        (token_counts.text_counter if name.startswith("byte") else bpe_codec.Codec)(definition)


def test_empty_tables(spark):
    empty = table(spark, TEXTS).filter(F.lit(False))
    assert token_counts.token_counts(empty, tokenizer("word_bpe_49k.json")[0]).count() == 0
    assert bpe_codec.encode_documents(empty, tokenizer("byte_bpe_50k.json")[0]).count() == 0
