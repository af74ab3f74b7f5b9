"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.sources.tables import checkpointed

ONE_TASK = 1_000_000  # links that one task can join, in some 100 MB


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the pairs (a, b), one per node at most.

    Each linked node points to the smallest node it reaches.  Tasks call this on
    the pairs they find, so a dense group sends one row per node, not per pair."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        new = least.copy()
        np.minimum.at(new, least[left], low)
        np.minimum.at(new, least[right], low)
        new = new[new]
        if np.array_equal(new, least):
            break
        least = new
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def joined_at_once(links: DataFrame) -> DataFrame:
    """(node, component) for every node of at most ``ONE_TASK`` links, from a single task."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = pd.concat([pd.DataFrame({"a": [], "b": []}, dtype=np.int64), *batches])
        nodes, least = spanning_links(pairs["a"].to_numpy(), pairs["b"].to_numpy())
        roots = np.unique(least)
        yield pd.DataFrame({"node": np.concatenate([nodes, roots]), "component": np.concatenate([least, roots])})

    return links.coalesce(1).mapInPandas(join, "node long, component long")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links``, a table of pairs (a, b) of whole numbers.

    In each round every node joins the neighbour that a fresh random order puts
    first (itself, if it comes before all of them), and links are redrawn between the joined
    nodes.  The number of joined nodes falls by a constant factor per round, so
    long chains and large stars both end after about log(nodes) rounds.  Once the links are
    few enough for a single task, it joins the rest.
    ``component`` is one of the group's nodes.  No links give an empty table."""
    links = checkpointed(links.select("a", "b").where("a <> b").distinct())
    found = None
    turn = 0
    while links.count() > ONE_TASK:
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("up"))
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        joined = checkpointed(joined.select(F.col("a").alias("node"), F.least("first", rank("a"))["up"].alias("up")))
        found = checkpointed(followed(found, joined))
        ends = links.join(joined.select(F.col("node").alias("a"), F.col("up").alias("a2")), "a")
        ends = ends.join(joined.select(F.col("node").alias("b"), F.col("up").alias("b2")), "b")
        links = checkpointed(ends.select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct())
        turn += 1
    return checkpointed(followed(found, joined_at_once(links).withColumnRenamed("component", "up")))


def followed(found: DataFrame | None, step: DataFrame) -> DataFrame:
    """``found`` (node, component) with each component replaced by where ``step`` (node, up) leads from it."""
    if found is None:
        return step.select("node", F.col("up").alias("component"))
    step = step.select(F.col("node").alias("component"), "up")
    return found.join(step, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
