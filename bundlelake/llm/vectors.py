"""Links between vectors of high cosine, found with a product-quantised index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.components import components, spanning_links
from bundlelake.llm.saved import saved

TRAIN_ROWS = 16_384  # vectors that the index is fitted on; every vector is indexed
SUBSPACES = 8
CODES = 256
MOST_LISTS = 1024
BLOCK = 2048  # vectors of a list that one task compares with as many others


def k_means(points: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``k`` clusters."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        count = np.bincount(own, minlength=len(centres))
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(1) - 2 * points @ centres.T, axis=1)


class Index:
    """Coarse lists with product-quantised residuals, for unit vectors within ``radius``.

    Nothing in reach is missed.  A vector of another list lies beyond the plane
    between the two centres, so a list is probed unless that plane is over
    ``radius`` away.  A table distance is off by the residual's quantisation error at
    most, which is known for every vector and added to the radius."""

    def __init__(self, sample: np.ndarray, lists: int, radius: float, seed: int = 3):
        self.radius = radius
        self.centres = k_means(sample, lists, seed)
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(rest[:, p], CODES, seed) for p in self.parts]
        squares = np.square(self.centres).sum(1)
        self.apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centres @ self.centres.T, 1e-12))

    def probes(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(own list of each vector, mask of the lists to search for it)."""
        squares = np.square(self.centres).sum(1) - 2 * units @ self.centres.T
        own = np.argmin(squares, axis=1)
        plane = (squares - squares[np.arange(len(units)), own][:, None]) / (2 * self.apart[own])
        mask = plane <= self.radius + 1e-6
        mask[np.arange(len(units)), own] = True
        return own, mask

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what its codes stand for."""
        codes = np.stack([nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)], 1)
        off = sum(np.square(rest[:, p] - b[codes[:, i]]).sum(1) for i, (p, b) in enumerate(zip(self.parts, self.books)))
        return codes, np.sqrt(off)

    def candidates(self, queries: np.ndarray, codes: np.ndarray, off: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member of list ``at``) whose table distance allows a true one within the radius."""
        rest = queries - self.centres[at]
        distance = np.zeros((len(queries), len(codes)))
        for i, (p, book) in enumerate(zip(self.parts, self.books)):
            table = np.square(rest[:, p]).sum(1)[:, None] - 2 * rest[:, p] @ book.T + np.square(book).sum(1)
            distance += table[:, codes[:, i]]
        return np.nonzero(distance <= np.square(self.radius + off + 1e-6))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def link_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """Vectors of one label with a cosine of ``least`` or more: (vec_id, n_links, component_id, kept).

    ``rows`` has vec_id, embedding and label.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest vec_id that links reach, and
    ``kept`` marks that vector.  Cosines are taken in double precision.

    Equal vectors are compared once, for all their copies.  Large lists are cut into
    blocks that are compared pairwise in separate tasks, which send counts and
    spanning links, not pairs.  A null label, and a vector that is null, empty, zero or holds
    nulls or non-finite values, links with nothing.  Vectors of different length do
    not link.  Repeated rows count as copies.  An empty table gives an empty result."""
    v = F.col("embedding")
    fit = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = rows.select("vec_id", "label", "embedding", fit.alias("fit"))
    usable = rows.where("fit")
    distinct = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "distinct-vectors")
    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("vec"), "vec").limit(TRAIN_ROWS).select("embedding").toPandas()["embedding"]
    units = matrix(sample, width)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    # Unit vectors of cosine c are sqrt(2 - 2c) apart.
    index = Index(units, int(min(MOST_LISTS, max(1, total**0.5 / 4))), float(np.sqrt(max(0.0, 2 - 2 * least))))

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = matrix(batch["embedding"], width)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            own, mask = index.probes(units)
            yield pd.DataFrame({"vec": batch["vec"], "own": own, "lists": [np.flatnonzero(m).tolist() for m in mask]})

    lists = distinct.select("vec", "embedding").mapInPandas(probed, "vec long, own int, lists array<int>")
    placed = saved(distinct.withColumn("length", F.size("embedding")).join(lists, "vec"), "vector-lists")
    key = ["label", "length", "list"]
    members = placed.withColumn("list", F.col("own")).groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = saved(members, "list-blocks")
    searches = placed.withColumn("list", F.explode("lists")).join(members, key)
    block = F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    shape = [*key, "vec", "copies", "embedding"]
    # Task (q, m) of a list compares the searching vectors of block q with the members of block m.
    asking = searches.withColumn("q", block).withColumn("m", every).select(*shape, "q", "m", F.lit(False).alias("member"))
    asked = searches.where("list = own").withColumn("m", block).withColumn("q", every).select(*shape, "q", "m", F.lit(True).alias("member"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = matrix(group["embedding"], width)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        ids, copies, member = group["vec"].to_numpy(), group["copies"].to_numpy(), group["member"].to_numpy()
        own = np.flatnonzero(member)
        codes, off = index.codes(vectors[own] - index.centres[key[2]])
        vec, links, a, b = [], [], [], []
        asking = np.flatnonzero(~member)
        for at in range(0, len(asking), 512):
            part = asking[at : at + 512]
            i, j = index.candidates(vectors[part], codes, off, key[2])
            i, j = part[i], own[j]
            near = np.concatenate([np.einsum("ij,ij->i", vectors[i[k : k + 65536]], vectors[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.empty(0)])
            keep = (near >= least) & (ids[i] != ids[j])
            i, j = i[keep], j[keep]
            found, place = np.unique(i, return_inverse=True)
            vec.append(ids[found])
            links.append(np.bincount(place, copies[j], len(found)).astype(np.int64))
            x, y = spanning_links(ids[i], ids[j])
            a.append(x)
            b.append(y)
        n, s = sum(map(len, vec)), sum(map(len, a))
        none = [None]
        return pd.DataFrame({
            "vec": pd.array([*np.concatenate([*vec, []]).astype(np.int64), *none * s], "Int64"),
            "links": pd.array([*np.concatenate([*links, []]).astype(np.int64), *none * s], "Int64"),
            "a": pd.array([*none * n, *np.concatenate([*a, []]).astype(np.int64)], "Int64"),
            "b": pd.array([*none * n, *np.concatenate([*b, []]).astype(np.int64)], "Int64"),
        })

    found = asking.union(asked).groupBy(*key, "q", "m").applyInPandas(compare, "vec long, links long, a long, b long")
    found = saved(found, "vector-links")
    groups = components(found.where("a is not null"))
    groups = groups.join(groups.groupBy("component").agg(F.min("node").alias("least")), "component").select(F.col("node").alias("vec"), "least")
    counts = found.where("vec is not null").groupBy("vec").agg(F.sum("links").alias("links"))
    marks = distinct.join(counts, "vec", "left").join(groups, "vec", "left")
    marks = marks.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least", "vec").alias("component_id"))
    marks = saved(marks, "vector-marks")
    linked = usable.join(marks, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
