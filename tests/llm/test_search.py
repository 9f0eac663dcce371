"""Nearest neighbours by recall against brute force, archives by round trip, and the pipeline's stages."""

import base64
import gzip
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from indikit.llm import archives, neighbours
from indikit.session import scratch_dir


def test_neighbours_recall_and_scores(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    table = rows.select("vec_id", "embedding").toArrow()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"].to_pylist()).astype(float)
    got = {}
    for x in neighbours.nearest(rows, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    place, found = {int(x): k for k, x in enumerate(ids)}, []
    for query in ids[ids % 20 == 0].tolist():
        scores = vectors @ vectors[place[query]]
        best = [int(ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        mine = sorted(got[query])
        assert [x[0] for x in mine] == list(range(1, 21)) and [-x[2] for x in mine] == sorted(-x[2] for x in mine)
        assert all(abs(x[2] - scores[place[x[1]]]) < 1e-12 for x in mine)
        found.append(len({x[1] for x in mine} & set(best)) / 20)
    assert np.mean(found) >= 0.95


def test_neighbours_recall_with_thousands_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 8)
    vectors = np.random.default_rng(6).normal(size=(16_384, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors))}))
    got = {}
    for x in neighbours.nearest(rows, F.col("vec_id") < 100).collect():
        got.setdefault(x.query_id, set()).add(x.vec_id)
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -1)
    best = np.argsort(-scores, axis=1)[:, :20]
    recall = np.mean([len(got[k] & set(best[k].tolist())) / 20 for k in range(100)])
    assert recall >= 0.9, recall


def test_neighbours_of_odd_rows(spark):
    # Lengths differ, so the largest product is not the smallest distance; 30 equal vectors tie.
    rows = [(k, [1.0, 0.0]) for k in range(30)] + [(100, [5.0, 1.0]), (101, None), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]), (104, [1.0]), (None, [1.0, 1.0]), (105, [None, 1.0])]
    docs = spark.createDataFrame([(k, x, 1) for k, x in rows], "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest(docs, F.col("vec_id").isin(0, 5, 101, 102, 103, 104)).orderBy("query_id", "rank").collect()
    assert [x.vec_id for x in got if x.query_id == 0] == [100, *range(1, 20)]
    assert [x.vec_id for x in got if x.query_id == 5] == [100, 0, 1, 2, 3, 4, *range(6, 20)]
    assert {x.query_id for x in got} == {0, 5}
    assert neighbours.nearest(docs.filter("vec_id = 101"), F.lit(True)).count() == 0


def test_neighbours_of_every_length(spark):
    rows = [(k, [float(k), 1.0]) for k in range(5)] + [(10, [2.0]), (11, [3.0]), (12, [2.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    assert sorted(x[1:] for x in got if x.query_id == 10) == [(1, 11, 6.0), (2, 12, 4.0)]
    assert [x.vec_id for x in sorted(got, key=lambda x: x.rank) if x.query_id == 1] == [4, 3, 2, 0]


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_LINES", 7)
    html = ["<p>Grüße</p>", "", None, "<p>other</p>\r\n\r\nWARC/1.1\r\n\r\n", "x" * 300_000]
    rows = [(k, f"https://www.example{k % 9}.org/a?b={k}" if k % 5 else None, html[k % 5] if k % 2 else f"page {k}", "extra") for k in range(60)]
    rows += [(7, "http://[broken", html[1], "extra"), (None, "ftp://x/\r\ny", "no id", "extra")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string")
    folder = scratch_dir(spark, "warc")
    archives.write_archives(pages, folder)
    keys = spark.createDataFrame([(archives.capture_key(x[1], x[0]),) for x in rows] + [("absent",), ("",), (None,), ("zz",)], "key string")
    got = archives.read_records(archives.look_up(spark, folder, keys), folder, with_html=True).collect()
    first = {}
    for k, _, text, _ in rows:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    wanted = []
    for k, _, text, _ in rows:
        data, refers = (text or "").encode(), first.get(text or "")
        refers = None if refers == k else refers
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        wanted.append((k, len(data), digest, "response" if refers is None else "revisit", refers, (text or "") if refers is None else ""))
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    whole = spark.read.format("binaryFile").load(f"{folder}/archives").select("content").collect()
    assert sum(gzip.decompress(x.content).count(b"WARC-Record-ID") for x in whole) == len(rows)


def test_archives_of_no_pages(spark):
    folder = scratch_dir(spark, "warc")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert archives.look_up(spark, folder, spark.createDataFrame([("a",)], "key string")).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1 and toxic = 0").select("doc_id")
    path = scratch_dir(spark, "stages")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        after = spark.read.parquet(f"{path}/{k}")
        assert k == len(corpus_pipeline.STAGES) - 1 or after.columns == docs.columns
        if name not in ("near copies",):
            lost = docs.join(clean, "doc_id", "left_semi").join(after, "doc_id", "left_anti").count()
            assert lost <= 0.01 * clean.count(), name
        docs = after
    assert docs.count() > 700 and docs.filter("n_tokens != size(tokens)").count() == 0


def test_mixing_judges_texts_that_share_an_id_each(spark):
    # Made-up texts: one id has clean prose and hundreds of junk texts.
    folder = scratch_dir(spark, "mixing")
    labels = [(k, k % 2, 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    text = lambda good, k: " ".join(f"{'clean' if good else 'junk'}{x % 7}" for x in range(40 + k))
    rows = [(k, text(k % 2, k)) for k in range(200)] + [(999, text(k % 2, k)) for k in range(200, 400)]
    kept = corpus_pipeline.mix_domains(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).filter("doc_id = 999").collect()
    assert sum(x.text.startswith("clean") for x in kept) == 100 and len(kept) < 150


def test_stages_keep_columns_of_any_name(spark):
    # Made-up texts.
    folder = scratch_dir(spark, "names")
    spark.createDataFrame([(k, k % 2, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    text = lambda k: " ".join(f"{('junk', 'Clean')[k % 2]}{x % 7}" for x in range(20 + k))
    docs = spark.createDataFrame([(k, text(k), "a", k, 0.5) for k in range(40)], "doc_id long, text string, text_key string, Score int, predicted double")
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.mix_domains):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.schema == docs.schema
        assert all(x.text_key == "a" and x.Score == x.doc_id and x.predicted == 0.5 for x in kept.collect())
