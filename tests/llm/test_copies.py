"""Near copies, repeated passages, components and near vectors against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from indikit.llm import near_copies, near_vectors, repeated_passages
from indikit.llm.components import connected_components, smallest_reachable

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Random texts with exact copies, near copies, shared passages, odd spaces and odd rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["é", "東京", "x\xa0y"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    rows, passage, long = [], text(60), text(300)
    for k in range(60):
        own = text(rng.randrange(1, 200))
        if k % 3 == 0:
            own[len(own) // 2 : len(own) // 2] = passage
        rows.append((k * 7 - 50, rng.choice([" ", "\n", " \t "]).join(own)))
    for k in range(40):  # a group of near copies, and one of copies
        near = list(long)
        near[rng.randrange(300)] = "changed"
        rows.append((1_000 + k, " ".join(near)))
        rows.append((2_000 + k, " ".join(passage)))
    return rows + [(5_000, None), (5_001, ""), (5_002, " \n"), (5_003, "one two"), (5_004, "one two"), (5_005, "same " * 500), (9_000_000_000, " ".join(text(30_000)))]


def components_of(nodes, links):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1_000 + k, 1_001 + k) for k in range(40)] + [(2_000, 2_000 + k) for k in range(300)]
    got = {x.node: x.component for x in connected_components(spark.createDataFrame([*links, (None, 3), (7, 7)], "a long, b long")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert got == components_of(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_smallest_reachable_row():
    rng = np.random.default_rng(3)
    for n, m in ((1, 0), (3, 2), (50, 30), (400, 380), (400, 2_000)):
        ids = rng.permutation(n * 10)[:n]
        a, b = rng.integers(0, n, m), rng.integers(0, n, m)
        wanted = components_of(ids.tolist(), zip(ids[a].tolist(), ids[b].tolist(), strict=True))
        assert smallest_reachable(ids, a, b).tolist() == [wanted[x] for x in ids.tolist()]
    chain = rng.permutation(2_000)
    assert not smallest_reachable(chain, np.arange(1_999), np.arange(1, 2_000)).any()


def test_chains_of_near_copies_and_near_vectors_are_one_group(spark):
    order = np.random.default_rng(4).permutation(40).tolist()  # neighbours on the chain have unrelated ids
    words = [f"word{k}" for k in range(1_000)]
    docs = spark.createDataFrame([(k, " ".join(words[at * 10 : at * 10 + 200])) for at, k in enumerate(order)], "doc_id long, text string")
    assert {x.group_id for x in near_copies.near_copies(docs).collect()} == {0}
    plane = np.linalg.qr(np.random.default_rng(4).normal(size=(16, 2)))[0]
    turns = [(k, (plane @ [np.cos(at * 0.12), np.sin(at * 0.12)]).tolist(), 1) for at, k in enumerate(order[:20])]
    rows = spark.createDataFrame(turns, "vec_id long, embedding array<double>, label int")
    assert {x.component_id for x in near_vectors.near_vectors(rows).collect()} == {min(order[:20])}


def test_near_copies_equal_brute_force(spark):
    rows = made_up_texts()
    sets = {k: frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := WORD.findall(x or "")) else frozenset() for k, x in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    groups, degrees = components_of(sets, links), Counter(x for pair in links for x in pair)
    docs = spark.createDataFrame([(k, x, 1) for k, x in [*rows, (None, "one two")]], "doc_id long, text string, links int")
    got = near_copies.near_copies(docs).collect()
    assert len(got) == len(rows) + 1
    for x in got:
        if x.doc_id is not None:
            same = min(k for k in sets if k == x.doc_id or sets[k] and sets[k] == sets[x.doc_id])
            assert (x.class_id, x.group_id, x.n_links) == (same, groups[x.doc_id], degrees[x.doc_id])
    assert near_copies.near_copies(docs.filter("doc_id = 3")).count() == 0


def test_texts_that_share_an_id_are_compared_each(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(7, text("a")), (7, text("b")), (7, text("c")), (7, text("c")), (3, text("b")), (9, text("a") + " more"), (9, None), (None, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(x) for x in near_copies.near_copies(docs).filter("doc_id is not null").collect())
    assert got == [(3, 3, 3, 1), (7, 3, 3, 1), (7, 7, 7, 1), (7, 7, 7, 1), (7, 7, 7, 1), (9, 9, 7, 1), (9, 9, 9, 0)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(str(x) for x in docs.collect()[:1] + docs.collect()[2:3] + docs.collect()[4:5] + docs.collect()[6:])


def test_groups_cut_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "GRAMS_TOGETHER", 1_500)
    docs = spark.createDataFrame([x for x in made_up_texts() if 1_000 <= x[0] < 3_000], "doc_id long, text string")
    assert {x.n_links for x in near_copies.near_copies(docs).collect()} == {39}


@pytest.mark.parametrize("block_bytes", [2_000, 8 << 20])
def test_repeats_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages.in_blocks, "__defaults__", (block_bytes,))
    rows = [*made_up_texts(), (None, "a b " * 30), (1_000, "another text of the same id")]
    docs = spark.createDataFrame([(k, x, "block") for k, x in rows], "doc_id long, text string, block string")
    got = sorted((str(x.doc_id), x.n_words, x.n_removed, x.kept_sha256, x.kept) for x in repeated_passages.remove_repeats(docs, with_text=True).collect())
    seen, wanted = set(), []
    for k, text in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if (window := tuple(words[i : i + 20])) in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, x in zip(words, gone, strict=True) if not x)
        wanted.append((str(k), len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert got == sorted(wanted)


def test_blocks_stay_small_for_crowded_repeated_and_null_ids(spark):
    text = lambda k: f"{k} " * 20
    rows = [(k, text(k)) for k in range(300)] + [(2**62, "far")] + [(own, text(k)) for own in (None, 77) for k in range(1_000, 1_300)] + [(5, "copy " * 30)] * 100
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.in_blocks(docs, "doc_id", "text", 2_000).collect()
    sizes, order = Counter(), sorted(found, key=lambda x: (x.id is not None, x.id or 0, x.text))
    for x in found:
        sizes[x.block] += len(x.text)
    assert max(sizes.values()) <= 4_000 and sum(x.copies for x in found) == len(rows)
    assert [x.block for x in order] == sorted(x.block for x in found)
    got = repeated_passages.remove_repeats(docs.filter("doc_id = 5"), with_text=True).collect()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repeated_passages.in_blocks, "__defaults__", (2_000,))
        assert sorted(got) == sorted(repeated_passages.remove_repeats(docs.filter("doc_id = 5"), with_text=True).collect())


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    near = np.concatenate([base, base[:80] * 3 + rng.normal(size=(80, 16)) * 0.05, np.repeat(base[:1], 150, 0), base[1] + rng.normal(size=(120, 16)) * 0.03])
    labels = rng.integers(0, 3, len(near))
    rows = [(k, x.tolist(), int(y)) for k, (x, y) in enumerate(zip(near, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None] * 8, 1), (904, base[0].tolist(), None), (905, [1.0], 1), (906, [float("inf")] * 16, 1)]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu((unit @ unit.T >= 0.98) & (labels[:, None] == labels), 1))
    links = list(zip(a.tolist(), b.tolist(), strict=True))
    groups, degrees = components_of(range(len(near)), links), Counter(x for pair in links for x in pair)
    got = {x.vec_id: x for x in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k, _, _ in odd)
    found = sum(got[k].n_links for k in range(len(near)))
    assert 0.99 * 2 * len(links) <= found <= 2 * len(links)
    assert all(got[k].n_links <= degrees[k] for k in range(len(near)))
    assert np.mean([got[k].component_id == groups[k] for k in range(len(near))]) > 0.99
    assert near_vectors.near_vectors(spark.createDataFrame(odd[:1], "vec_id long, embedding array<double>, label int")).count() == 1


def test_band_layout_reaches_the_recall():
    for similarity, recall in ((0.8, 0.9995), (0.5, 0.9), (0.95, 0.999)):
        bands, rows = near_copies.choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall and bands * rows <= 192
    assert F is not None


def test_near_vectors_of_every_length(spark):
    rows = [(k, [float(k + 1), 1.0], 1) for k in range(5)] + [(10, [1.0, 2.0, 3.0], 1), (11, [2.0, 4.0, 6.0], 1), (12, [3.0, -1.0, 0.0], 1)]
    got = {x.vec_id: x for x in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert (got[11].n_links, got[11].component_id, got[12].n_links) == (1, 10, 0) and got[4].n_links >= 1


@pytest.mark.parametrize("size", [64, 1024, 2048])
def test_near_vectors_share_a_filter(size):
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first, other = unit(rng.normal(size=(500, 64))), rng.normal(size=(500, 64))
    second = 0.98 * first + np.sqrt(1 - 0.98**2) * unit(other - (other * first).sum(1, keepdims=True) * first)
    filters = near_vectors.CapFilters(64, size)
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(filters.passed(first), filters.passed(second), strict=True)]
    assert np.mean(shared) > 0.95
