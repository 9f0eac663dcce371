"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indikit.session import checkpoint_root


def smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the smallest id reachable over the links between rows ``a`` and rows ``b``.

    A task that reports this for its rows, instead of all its links, keeps connected what it found connected.
    """
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    a, b, root = place[a], place[b], np.arange(len(ids))
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            return ids[order[root[place]]]
        for ends in (root[a], root[b], a, b):
            np.minimum.at(root, ends, least)
        while (root[root] != root).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b`` (long).

    Each round points every node's neighbours at the smallest node around, first the larger
    neighbours, then the smaller ones, until all point at their component's smallest node. The
    number of rounds grows with the logarithm of the component's size. Smallest neighbours are
    aggregated before they are shuffled, so a node with very many links is no burden, and each
    round's links are checkpointed. Links with a null end and links to itself say nothing.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("usable"))
    links, before = links.filter("usable").select("a", "b").distinct(), None
    while True:
        links = links.checkpoint()
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = larger.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()
