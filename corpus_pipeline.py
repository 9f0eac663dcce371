"""From raw documents to tokens: filter, deduplicate, mask, mix and encode.

Each stage takes what the one before kept and returns a DataFrame; ``run`` writes it as Parquet and
hands the next stage what it reads back, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.llm import bpe_codec, mixing, near_copies, quality, secrets
from indikit.session import read_table, scratch_dir


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {x.lower() for x in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    own = {x: unused_name(docs, f"own_{x}") for x in docs.columns if x.lower() in ("score", "predicted")}
    scored = quality.score_quality(docs.withColumnsRenamed(own), model).filter("predicted = 1").drop("score", "predicted")
    return scored.withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document of smallest id; rows without id stay.

    Rows that share an id but not their text are documents of their own.
    """
    key = unused_name(docs, "text_key")
    own = ["doc_id", key]
    others = near_copies.grouped_texts(docs).filter("not is_first").select(F.col("id").alias("doc_id"), F.col("text_key").alias(key))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    distinct = keyed.filter("doc_id is not null").dropDuplicates(own).unionByName(keyed.filter("doc_id is null"))
    return distinct.join(others, own, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask, and bring ``n_chars`` up to date."""
    masked = secrets.mask_secrets(docs, secrets.learn_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out the domains that have more than their share of tokens; documents of mostly clean prose all stay."""
    key = unused_name(docs, "text_key")
    own = ["doc_id", key]
    docs, columns = docs.withColumn(key, F.xxhash64("text")), docs.columns
    rates = mixing.mix(docs.filter("doc_id is not null"), read_table(spark, sf_dir, "labels"), {"prose": 0.98, "junk": 0.01, "toxic": 0.01}, once="prose", more=[key])
    chance = F.pmod(F.xxhash64(*own), F.lit(1_000_000)) / 1_000_000
    left_out = rates.filter(F.col("rate") <= chance).select(own).distinct()
    return docs.join(left_out, own, "left_anti").select(columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document left."""
    return bpe_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_tokens=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
