"""Conversation repair, whitening and toxicity against brute force and held-out labels."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from indikit.llm import conversation_repair, toxicity, whitening


def best_by_trying(kinds):
    """The cheapest edits among all with at most two insertions at a place."""
    inserted = [(3 * len(x), "I" * len(x), x) for x in ("", "u", "a", "ua", "au")]
    steps = [inserted]
    for kind in kinds:
        own = [(4, "D", "")]
        if kind != "D":
            extra = 3 * kind.isupper()
            own += [(extra, "K", kind.lower()), (extra + 3, "R", "u"), (extra + 3, "R", "a")]
        steps += [own, inserted]
    found = [(sum(x[0] for x in way), "".join(x[1] for x in way)) for way in itertools.product(*steps) if re.fullmatch("(s?(ua)+)?", "".join(x[2] for x in way))]
    return min(found)


@pytest.mark.parametrize("kinds", ["", "u", "s", "sa", "uu", "aU", "Dsu", "usa", "xua", "SuA", "aaa", "uDu", "sss"])
def test_cheapest_edits(kinds):
    assert conversation_repair.cheapest_edits(kinds) == best_by_trying(kinds)


def test_one_split_a_span_is_enough():
    rng = np.random.default_rng(3)
    for _ in range(20):
        kinds = "".join(rng.choice(list("suaxUAD"), 40))
        cell = conversation_repair.turn_cell(kinds[0])
        for kind in kinds[1:]:
            cell = conversation_repair.combined(cell, conversation_repair.turn_cell(kind))
        assert min(cell[x] for x in ((0, 0), (0, 3)) if x in cell) == conversation_repair.cheapest_edits(kinds)


def test_faults_and_repaired_text(spark):
    # Made-up turns.
    rows = [
        (1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hello?", 7), (1, 1, "user", "Hello?", 7), (1, 3, "assistant", "I am", 7),
        (2, None, None, None, 7), (2, 4, "user", "\t \n", 7), (None, 1, "assistant", "Yes. \n", 7), (3, 1, "user", "é" * 30_000 + "!", 7),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {x.conv_id: x for x in conversation_repair.repair_conversations(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:] == (1, 0, 1, 1, 1, 7, "KKDK", sha("system:Be kind.\nuser:Hello?\nassistant:I am"))
    assert got[2][1:] == (0, 2, 0, 0, 1, 8, "DD", sha(""))
    assert got[None][1:] == (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Yes. \n"))
    assert got[3].audit == "KI" and got[3].repaired_sha256 == sha("user:" + "é" * 30_000 + "!\nassistant:")
    assert conversation_repair.repair_conversations(turns.filter("turn > 9")).count() == 0


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitened_vectors(spark, weigh_copies):
    rng = np.random.default_rng(5)
    vectors = [*rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))]
    vectors += [vectors[0]] * 40
    rows = [(k, [float(c) for c in x], 7) for k, x in enumerate(vectors)]
    rows += [(200, None, 7), (201, [1.0, None, 1.0, 1.0, 1.0], 7), (202, [float("nan")] * 5, 7), (203, [], 7), (204, [1.0, 2.0], 7), (205, [3e300, 2.0], 7)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int"), weigh_copies=weigh_copies).toPandas().set_index("vec_id")
    assert sorted(found.index) == [*range(100), 204, 205]
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fitted = x if weigh_copies else np.unique(x, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    wanted = (x - fitted.mean(0)) @ directions[:, ::-1] / np.sqrt(variances[::-1])
    found, others = found.sort_index().loc[:99], found.sort_index().loc[200:]
    assert np.allclose(np.abs(np.stack(found.whitened)), np.abs(wanted), atol=1e-8)
    assert np.allclose(np.stack(found.explained), variances[::-1] / variances.sum())
    assert list(found.deviation) == [int(y) for y in ((len(fitted) * x - fitted.sum(0)) ** 2).sum(1)]
    assert found.identity_error.max() < 1e-9 and set(found.n) == {len(fitted)} and set(others.n) == {2}
    assert np.isnan(np.array(others.whitened.loc[204], float)[1])


def test_whitening_without_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    toxic, caught, clean, kept = scored.agg(*map(F.expr, ("count_if(toxic = 1)", "count_if(toxic = 1 and predicted = 1)", "count_if(toxic = 0)", "count_if(toxic = 0 and predicted = 0)"))).first()
    assert caught / toxic > 0.9 and kept / clean > 0.99


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "", 3), (3, "word " * 50_000, 3), (3, "word " * 50_000, 3)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels) is None
    assert [x.toxicity for x in toxicity.score_toxicity(docs, None).collect()] == [0.0] * 4
    model = toxicity.ToxicityModel({"word": 1.0}, 8.0, -2.0)
    scores = [x.toxicity for x in toxicity.score_toxicity(docs, model).collect()]
    assert scores[0] == scores[1] < scores[2] == scores[3] < 1
