"""Secrets, quality scores and mixing on small made-up tables, and held-out accuracy on the given one."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from indikit.llm import mixing, quality, secrets


def test_patterns_and_spans(spark):
    key = "0123456789abcdef01234567"  # made up for the test, as are all credentials here
    rows = [
        (1, f'the token = "{key}" here'), (2, "PASSWORD: hunter22, secret=short"), (3, f"öö AKIA{'A1' * 8} {key}"), (4, None), (5, ""),
        (6, "api_key:abcdef apikey=12345"), (None, f"x{key}"), (1, f'the token = "{key}" here'), (8, "AKIA123 no token here"),
    ]
    docs = spark.createDataFrame([(k, x, 7) for k, x in rows], "doc_id long, text string, spans int")
    got = secrets.find_secrets(docs, []).collect()
    spans = sorted((str(x.doc_id), x.spans) for x in got)
    assert spans == sorted([
        ("1", "assign:4:37,hex:13:37"), ("1", "assign:4:37,hex:13:37"), ("2", "assign:0:18"), ("3", "access:3:23,hex:24:48"),
        ("4", ""), ("5", ""), ("6", "assign:0:14"), ("None", "hex:1:25"), ("8", ""),
    ])
    assert all(x.base_sha256 == hashlib.sha256(x.spans.encode()).hexdigest() for x in got)
    masked = {x.text for x in secrets.mask_secrets(docs, []).collect()}
    assert "the [secret]\" here" in masked and None in masked and not any(key in (x or "") for x in masked)


def test_formats_learned_from_credentials_find_others(spark):
    rng = random.Random(4)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    rows = [(k, f"token = {key('0123456789abcdef', 40)}") for k in range(200)]
    unmarked = key("0123456789ABCDEF", 40)
    rows += [(500, f"see {unmarked} there"), (501, "an-ordinary-compound-word1 and 4929348385146306")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: x.spans for x in secrets.find_secrets(docs, secrets.learn_formats(docs)).collect()}
    assert got[500] == "format:4:44" and got[501] == ""
    assert secrets.learn_formats(docs.filter("doc_id > 400")) == []


def test_credentials_beyond_a_pattern_are_found_whole(spark):
    rng = random.Random(5)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    credential = lambda: key("GHIJKLMN", 18) + key("0123456789abcdef", 24) + key("GHIJKLMN", 18)
    docs = spark.createDataFrame([(k, f"token = {credential()}") for k in range(200)], "doc_id long, text string")
    whole = credential()
    spans = secrets.secret_spans(f"see {whole} there", secrets.learn_formats(docs))
    assert (22, 2, 46) in spans and (4, 3, 64) in spans


def test_training_takes_one_text_of_each_id(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(quality, "QualityModel", lambda texts, labels: taken.append(len(texts)))
    rows = [(1, f"text {k}") for k in range(3_000)] + [(k, "some text") for k in range(2, 60)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 60)], "doc_id long, quality int")
    quality.train(spark.createDataFrame(rows, "doc_id long, text string"), labels, rows=40)
    monkeypatch.setattr(quality, "TRAINING_BYTES", 100)
    quality.train(spark.createDataFrame(rows, "doc_id long, text string"), labels, rows=40)
    assert taken[0] == 40 and taken[1] in (10, 11)


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    right, n, clean, kept = scored.agg(*map(F.expr, ("count_if(predicted = quality)", "count(*)", "count_if(quality = 1)", "count_if(quality = 1 and predicted = 1)"))).first()
    assert right / n > 0.95 and kept / clean > 0.99


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "", 3), (3, "word " * 50_000, 3), (3, "word " * 50_000, 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert quality.train(docs, labels) is None
    assert [x.score for x in quality.score_quality(docs, None).collect()] == [0.5] * 4
    model = quality.QualityModel(["good words in a row here"] * 30 + ["| x | y | z |"] * 30, [1.0] * 30 + [0.0] * 30)
    scores = [x.score for x in quality.score_quality(docs, model).collect()]
    assert all(0 <= x <= 1 for x in scores) and scores[0] == scores[1] and scores[2] == scores[3]


def test_rates_meet_the_targets(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{x}.parquet") for x in ("documents", "labels"))
    rates = mixing.mix(docs, labels)
    share = lambda name: F.sum(F.col("rate") * F.col("n_tokens") * F.col("membership")[name]) / F.sum("n_tokens")
    found = rates.agg(F.count("*"), F.min("rate"), *(share(x) for x in mixing.DOMAINS)).first()
    assert found[0] == docs.count() and found[1] >= 0
    assert all(abs(a - b) < 1e-3 for a, b in zip(found[2:], mixing.TARGETS.values(), strict=True))
    assert not re.search("Python|Arrow|Pandas", mixing.with_posteriors(docs, labels)._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("rare", [1e-4, 5e-5])
def test_rates_of_a_rare_domain_meet_its_target(spark, rare):
    sizes = {0: 0.8, 1: 0.2 - rare, 2: rare}
    rows = [(int(size * 10_000_000), [0.999999 if k == own else 5e-7 for k in range(3)]) for own, size in sizes.items()]
    members = spark.createDataFrame(rows, "n_tokens long, membership array<double>")
    rated = members.withColumn("rate", mixing.fit_rates(members, [0.9, 0.08, 0.02], F.lit(0.0), F.lit(float("inf"))))
    found = rated.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("membership")[k]) / F.sum("n_tokens") for k in range(3))).first()
    assert all(abs(a - b) < 1e-5 for a, b in zip(found, (0.9, 0.08, 0.02), strict=True))


def test_rates_within_bounds_come_as_near_as_they_can(spark):
    rows = [(700, [1.0, 0.0, 0.0], 1.0), (200, [0.0, 1.0, 0.0], 0.0), (100, [0.0, 0.0, 1.0], 0.0)]
    members = spark.createDataFrame(rows, "n_tokens long, membership array<double>, lowest double")
    rate = mixing.fit_rates(members, [0.98, 0.01, 0.01], F.col("lowest"), F.lit(1.0))
    got = [x.rate for x in members.select("n_tokens", rate.alias("rate")).orderBy(F.desc("n_tokens")).collect()]
    assert np.allclose(got, [1, 0.05, 0.1], atol=1e-4)


def test_memberships_agree_with_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = mixing.with_posteriors(docs, labels.filter(~apart)).join(labels.filter(apart), "doc_id").filter("toxic = 0 and quality is not null")
    right = F.when(F.col("quality") == 1, F.col("membership")[0]).otherwise(F.col("membership")[1]) > 0.5
    good, bad = (found.filter(F.col("quality") == x).agg(F.avg(right.cast("int"))).first()[0] for x in (1, 0))
    assert good > 0.95 and bad > 0.7


def test_rates_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (3, "word " * 20_000), (3, "word " * 20_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 1, 0), (None, 0, 0), (4, None, None)], "doc_id long, quality int, toxic int")
    got = mixing.mix(docs, labels).collect()
    assert sorted(x.n_tokens for x in got) == [0, 0, 20_000, 20_000] and all(x.rate >= 0 for x in got)
    assert all(abs(sum(x.membership.values()) - 1) < 1e-9 for x in got)
    assert mixing.mix(docs.filter("doc_id = 9"), labels.filter("doc_id = 9")).count() == 0
