"""Mixing documents to target weights of domains to which each belongs in part.

A naive Bayes classifier over word endings, counted on the labelled documents, gives every document a
probability for each domain. Rates, how often a document is to be taken, are then fitted by least
squares: the expected tokens of each domain shall match its target. Each step is one aggregation of a
few numbers for each domain; a document's rate follows from its own probabilities and one weight for
each domain, so no rates are stored or shuffled between steps. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indikit.session import checkpoint_root, read_table

#: What the labels say about a document, and the share of tokens that each domain shall have.
DOMAINS = {"prose": "quality = 1 and toxic = 0", "junk": "quality = 0 and toxic = 0", "toxic": "toxic = 1"}
TARGETS = {"prose": 0.9, "junk": 0.08, "toxic": 0.02}
ENDINGS = 4096
#: Labelled documents whose words are counted at most, those of smallest hash.
LABELLED = 20_000
#: Words that count in full towards a document's domain; more of them make it no surer.
SURE = 15


def _numbers(values: np.ndarray) -> Column:
    return F.expr(f"array({','.join(f'{x:.6f}D' for x in values)})")


def _endings(text: str) -> Column:
    """A number from 1 for each word's last three characters."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda x: x != "")
    return F.transform(words, lambda x: (F.pmod(F.xxhash64(F.substring(x, -3, 3)), F.lit(ENDINGS)) + 1).cast("int"))


def _sum_of(values: np.ndarray, places: str) -> Column:
    """The sum of the values at these places, counted from 1."""
    every = _numbers(values)
    return F.aggregate(places, F.lit(0.0), lambda total, x: total + F.element_at(every, x))


def with_posteriors(docs: DataFrame, labels: DataFrame, domains: dict[str, str] = DOMAINS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (its words) and ``membership``, a probability for each domain in order."""
    said = F.coalesce(*(F.when(F.expr(rule), k) for k, rule in enumerate(domains.values())))
    known = labels.select(id_col, said.alias("domain")).filter(F.col("domain").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("domain").alias("domain"))
    known = F.broadcast(known.orderBy(F.xxhash64(id_col), id_col).limit(LABELLED))
    seen = docs.select(id_col, text_col).join(known, id_col).select("domain", F.explode(_endings(text_col)).alias("ending")).groupBy("domain", "ending").count().collect()
    counts = np.full((len(domains), ENDINGS), 0.1)
    for row in seen:
        counts[row["domain"], row["ending"] - 1] += row["count"]
    logs = np.log(counts / counts.sum(1, keepdims=True))
    prior = np.log(counts.sum(1) / counts.sum())
    docs = docs.withColumn("_endings", _endings(text_col)).withColumn("n_tokens", F.size("_endings").cast("long"))
    # Sums stay apart from what uses them, or Spark would compute the endings once for each.
    for k, own in enumerate(logs):
        docs = docs.withColumn(f"_sum{k}", _sum_of(own, "_endings"))
    mean = lambda k: F.coalesce(F.try_divide(f"_sum{k}", "n_tokens"), F.lit(0.0)) * F.least("n_tokens", F.lit(SURE)) + float(prior[k])
    docs = docs.withColumn("_logs", F.array(*(mean(k) for k in range(len(domains)))))
    parts = F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs")))
    docs = docs.withColumn("_parts", parts).withColumn("_all", F.aggregate("_parts", F.lit(0.0), lambda a, b: a + b))
    out = docs.withColumn("membership", F.transform("_parts", lambda x: x / F.col("_all")))
    return out.drop("_endings", "_logs", "_parts", "_all", *(f"_sum{k}" for k in range(len(domains))))


def fit_rates(members: DataFrame, targets: list[float], lowest: Column, highest: Column) -> Column:
    """Rates between these bounds for which the expected tokens of each domain come nearest to ``targets`` of all.

    ``members`` has ``n_tokens`` and ``membership``. Of all such rates these are nearest to 1, so each is
    1 plus the document's memberships times one weight for each domain, cut at its bounds. Newton steps
    find the weights, each the best of four lengths. Large weights cost a little, less from level to
    level, so that steps stay short at first and a rare domain still gets the weight it needs. Fitting
    ends when the targets are met, or at the last level, when only the bounds keep the rates from them.
    """
    n, wanted = len(targets), np.array(targets, float) / sum(targets)
    pairs = [(a, b) for a in range(n) for b in range(a, n)]
    part = [F.col("membership")[k] for k in range(n)]
    free = lambda weights: sum((x * float(w) for x, w in zip(part, weights, strict=True)), F.lit(1.0))
    cut = lambda rate: F.least(highest, F.greatest(lowest, rate))

    def totals(tries: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
        """For each try its weights, the domains' tokens, how these grow with the weights, and what the weights are to make small."""
        rated = members.select("*", *(free(x).alias(f"free{k}") for k, x in enumerate(tries)))
        rated = rated.select("*", *(cut(F.col(f"free{k}")).alias(f"rate{k}") for k in range(len(tries))))
        sums = [F.sum("n_tokens")]
        for k in range(len(tries)):
            would, rate = F.col(f"free{k}"), F.col(f"rate{k}")
            moving = F.when((would > lowest) & (would < highest), F.col("n_tokens")).otherwise(0)
            sums += [F.sum(F.col("n_tokens") * rate * x) for x in part] + [F.sum(moving * part[a] * part[b]) for a, b in pairs]
            sums.append(F.sum(F.col("n_tokens") * rate * (would - rate / 2)))
        found = np.array([x or 0.0 for x in rated.agg(*(x.alias(f"s{k}") for k, x in enumerate(sums))).first()], float)
        out = []
        for weights, own in zip(tries, found[1:].reshape(len(tries), -1) / max(found[0], 1), strict=True):
            growth = np.zeros((n, n))
            for (a, b), x in zip(pairs, own[n:-1], strict=True):
                growth[a, b] = growth[b, a] = x
            out.append((weights, own[:n], growth, own[-1] - wanted @ weights))
        return out if found[0] else []

    if not (start := totals([np.zeros(n)])):
        return F.lit(1.0)
    now = start[0]
    for cost in (1e-3, 1e-5, 1e-7, 1e-9):
        height = lambda x: x[3] + cost * x[0] @ x[0] / 2
        while np.abs(wanted - now[1]).max() >= 1e-6:
            missing = wanted - now[1] - cost * now[0]
            if np.abs(missing).max() < 1e-6:
                break
            step = np.linalg.solve(now[2] + cost * np.eye(n), missing)
            best = min(totals([now[0] + step * x for x in (1, 0.25, 0.05, 0.005)]), key=height)
            if height(best) >= height(now):
                break  # as near as numbers of this precision come
            now = best
    return cut(free(now[0]))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, domains: dict[str, str] = DOMAINS, once: str | None = None, id_col: str = "doc_id", text_col: str = "text", more: Sequence[str] = ()) -> DataFrame:
    """Per document ``n_tokens``, the ``membership`` in each domain by name, and ``rate``, how often to take it.

    With ``once``, the name of a domain, documents that belong to it more than to all others together
    are taken exactly once, and no document more than once: the others are thinned out around them.
    One row per row of ``docs``. Null and empty texts have no tokens and the domains' prior
    probabilities. Without any labels all domains are equally likely. Rows with equal or null ids
    are rated each for itself; the columns ``more`` of ``docs`` are returned too, to tell them apart.
    """
    checkpoint_root(docs.sparkSession)
    members = with_posteriors(docs.select(id_col, text_col, *more), labels, domains, id_col, text_col).drop(text_col).checkpoint()
    bounds = F.lit(0.0), F.lit(float("inf"))
    if once:
        bounds = F.when(F.col("membership")[list(domains).index(once)] > 0.5, 1.0).otherwise(0.0), F.lit(1.0)
    rate = fit_rates(members, [targets[x] for x in domains], *bounds)
    named = F.create_map(*(y for k, x in enumerate(domains) for y in (F.lit(x), F.col("membership")[k])))
    return members.select(id_col, *more, "n_tokens", named.alias("membership"), rate.alias("rate"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that nine tenths of the tokens are clean prose."""
    return mix(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
