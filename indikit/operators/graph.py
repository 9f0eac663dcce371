"""Walks over code graphs: correction chains and the region hierarchy.

Both are frontier iterations of DataFrame joins: each round extends every open path
by one edge, finished paths leave the frontier, and the loop ends when the frontier is
empty. Each frontier is checkpointed to the session's checkpoint folder so lineage
stays one round deep and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indikit.operators.lookups import bounded_broadcast
from indikit.session import checkpoint_root


def resolve_chains(mapping: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Follow ``from_code -> to_code`` edges from every ``from_code`` to its end.

    ``mapping`` has one row per ``from_code``. Output: ``buurt_code``, ``final_code``,
    ``hops``. A path ends at a code without an edge (``hops`` = edges followed); a
    self-edge ends it at that code after counting the edge; a path that returns to a
    code it already visited ends with a null ``final_code`` and ``hops`` = the number
    of distinct codes on the path. Paths are arrays of the codes visited so far, so
    each round needs only the frontier and the mapping.
    """
    checkpoint_root(mapping.sparkSession)
    edges = mapping.select(F.col("from_code").alias("_from"), F.col("to_code").alias("_to"))
    frontier = mapping.select(
        F.col("from_code").alias("buurt_code"),
        F.array(F.col("from_code")).alias("path"),
        F.col("from_code").alias("cur"),
        F.col("to_code").alias("nxt"),
        F.lit(1).alias("hops"),
    )
    finished: list[DataFrame] = []
    rounds = 0
    while True:
        frontier = frontier.checkpoint(eager=True)
        if frontier.isEmpty():
            break
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"correction chains did not end within {max_rounds} rounds")
        self_edge = F.col("nxt") == F.col("cur")
        revisit = F.array_contains(F.col("path"), F.col("nxt"))
        finished.append(
            frontier.filter(self_edge).select("buurt_code", F.col("nxt").alias("final_code"), "hops")
        )
        finished.append(
            frontier.filter(~self_edge & revisit).select(
                "buurt_code", F.lit(None).cast("string").alias("final_code"), F.size("path").alias("hops")
            )
        )
        moving = frontier.filter(~self_edge & ~revisit).join(
            edges, F.col("nxt") == F.col("_from"), "left"
        )
        finished.append(
            moving.filter(F.col("_from").isNull()).select("buurt_code", F.col("nxt").alias("final_code"), "hops")
        )
        frontier = moving.filter(F.col("_from").isNotNull()).select(
            "buurt_code",
            F.array_append(F.col("path"), F.col("nxt")).alias("path"),
            F.col("nxt").alias("cur"),
            F.col("_to").alias("nxt"),
            (F.col("hops") + 1).alias("hops"),
        )
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("buurt_code", "final_code", F.col("hops").cast("int").alias("hops"))


def region_closure(region_codes: DataFrame) -> DataFrame:
    """Every region code with itself and each ancestor: ``code``, ``dist``, ``ancestor``, ``level``.

    The region list has a fixed size, so it is broadcast; the walk stops when no parent
    is left or after as many rounds as there are codes (a cycle guard).
    """
    checkpoint_root(region_codes.sparkSession)
    rc = bounded_broadcast(
        region_codes.select(
            F.col("code").alias("_code"), F.col("parent_code").alias("_parent"), F.col("level").alias("_level")
        )
    )
    limit = region_codes.count()
    frontier = region_codes.select(
        "code", F.lit(0).alias("dist"), F.col("code").alias("ancestor"), "level", F.col("parent_code").alias("next")
    )
    parts: list[DataFrame] = []
    for _ in range(limit + 2):
        frontier = frontier.checkpoint(eager=True)
        if frontier.isEmpty():
            break
        parts.append(frontier.select("code", "dist", "ancestor", "level"))
        frontier = (
            frontier.filter(F.col("next").isNotNull())
            .join(rc, F.col("next") == F.col("_code"))
            .select(
                "code",
                (F.col("dist") + 1).alias("dist"),
                F.col("_code").alias("ancestor"),
                F.col("_level").alias("level"),
                F.col("_parent").alias("next"),
            )
        )
    else:
        raise ValueError("the region hierarchy has a cycle")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
