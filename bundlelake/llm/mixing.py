"""Mixing sources to target weights with an exact word budget per source."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.ordering import with_position
from bundlelake.sources.tables import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table (source, source_size): the words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn.  The budget,
    ``share`` times all words, is split by weight; what a source would get beyond
    ``most`` times its size is split again among the others."""
    last = sizes.withColumn("__null", F.col("source").isNull())
    turn = F.pmod(F.col("position"), F.lit(len(weights))).cast("int")
    rows = checkpointed(
        with_position(last, "__null", "source").drop("__null")
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
    )
    budget = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1  # words per unit of weight; sources at their cap
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        held, free, n = rows.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if not free or n == capped:
            break
        level, capped = (budget - (held or 0)) / free, n
    return rows.withColumn("target", F.least("cap", F.col("weight") * F.lit(level))).drop("weight", "cap", "position")


def fill(lengths: list[int], spare: list[int], budget: int) -> list[int]:
    """How many documents of each length to take, of ``spare`` at most, so that
    their words come as near to ``budget`` as can be without passing it.

    Bounded knapsack: bit s of ``reach`` says that the sum s can be made.  Counts
    are split into powers of two, so each length costs a few shifts."""
    within = (1 << (budget + 1)) - 1
    reach, steps = 1, []
    for i, (length, n) in enumerate(zip(lengths, spare)):
        n, lot = min(n, budget // length if length else 0), 1
        while n > 0 and not reach >> budget & 1:
            lot = min(lot, n)
            steps.append((i, lot, reach))
            reach |= (reach << length * lot) & within
            n, lot = n - lot, lot * 2
    taken, at = [0] * len(lengths), reach.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= lengths[i] * lot
    return taken


def plan_source(counts: pd.DataFrame) -> pd.DataFrame:
    """For one source's (size, docs) counts: ``whole``, the copies that every document
    gets, and ``extra``, how many documents of each size get one more.

    Every size gets its even share of the budget, rounded down.  What remains is
    taken from longer documents first until it is as small as two of the longest,
    and the knapsack fills the rest."""
    counts = counts.sort_values("size", ascending=False)
    sizes, docs = counts["size"].tolist(), counts["docs"].tolist()
    total, target = sum(s * n for s, n in zip(sizes, docs)), float(counts["target"].iloc[0])
    whole = int(target // total) if total else 1
    left = int(round(target - whole * total)) if total else 0
    extra = [n * left // total if total else 0 for n in docs]
    left -= sum(s * n for s, n in zip(sizes, extra))
    for i, size in enumerate(sizes):
        if size and left > 2 * sizes[0]:
            more = min(docs[i] - extra[i], (left - 2 * sizes[0]) // size + 1, left // size)
            extra[i] += more
            left -= more * size
    rest = fill(sizes, [n - e for n, e in zip(docs, extra)], left)
    return counts.assign(whole=whole, extra=[e + r for e, r in zip(extra, rest)])[["source", "size", "whole", "extra"]]


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (both of its source),
    taken (words, repeats counted) and copies.  Each source's taken words meet its
    target to the word wherever its document lengths allow.  Which documents of a
    length are taken depends on doc_id and ``seed`` alone, so reruns agree.

    A null text has size 0.  Documents without words follow their source: they
    are taken as often as their share, and count nothing.  Null is a source of its own.
    Repeated rows count each.  An empty table gives an empty result."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = checkpointed(docs.select("doc_id", "source", words.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("__turn")))
    counts = rows.groupBy("source", "size").agg(F.count("*").alias("docs"))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = checkpointed(source_targets(sizes, weights, share, most))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    budgets = counts.join(targets, same(counts, targets, "source")).select(counts["source"], "size", "docs", "target")
    plan = budgets.groupBy("source").applyInPandas(plan_source, "source string, size long, whole int, extra long")
    ordered = with_position(rows, "source", "size", "__turn", "doc_id")
    starts = ordered.groupBy("source", "size").agg(F.min("position").alias("start"))
    plan = plan.join(starts, same(plan, starts, "source", "size")).select(plan["source"], plan["size"], "whole", "extra", "start")
    plan = plan.join(targets, same(plan, targets, "source")).select(plan["source"], "size", "whole", "extra", "start", "source_size", "target")
    plan = checkpointed(plan)
    copies = F.col("whole") + F.when(F.col("position") - F.col("start") < F.col("extra"), 1).otherwise(0)
    return (
        ordered.join(plan, same(ordered, plan, "source", "size"))
        .select("doc_id", ordered["source"], ordered["size"], "source_size", "target", (ordered["size"] * copies).alias("taken"), copies.alias("copies"))
    )
