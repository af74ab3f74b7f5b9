"""Whitened principal components of embeddings, by shifted Cholesky QR over distributed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.saved import saved

STEPS_PER_UNIT = 64  # entries are rounded down to multiples of 1/64
OFFSET = 1_000_000
LARGEST = 2.0**40  # larger entries would not fit the whole-number sums
EPS = np.finfo(float).eps
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(rows: DataFrame, width: int, make: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``make(x)`` over blocks of the rows' vectors ``x``, flat.

    Every task adds up its own blocks, so one small table per task is shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + make(matrix(batch.column("x"), width)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.select("x").mapInArrow(add, f"cell long, value {kind}")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return sums["value"].to_numpy()


def upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """R with R'R = ``gram`` plus a shift of its diagonal, the least that makes it positive definite from ``shift`` on."""
    size = np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * size * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, EPS)


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """Every vector's values on the first principal components, scaled to unit variance.

    ``rows`` has vec_id and embedding.  Entries c become whole numbers x = floor(64c) + 1000000.  The
    components are fitted on each distinct x once: n vectors with sums S.  Result, per row and
    component (numbered by falling variance): vec_id, component, n, deviation (the sum of (nx - S)^2,
    exact; null if it exceeds a long), whitened (x - S/n on the component, over its standard
    deviation), explained (the component's share of all variance) and identity_error (the largest
    absolute difference between the whitened fit list's covariance and the identity).

    Three passes over the fit list make its centred rows orthogonal: each sums the products of columns,
    takes their Cholesky factor (shifted, so that near-dependent columns can not break it) and applies its
    inverse by a triangular solve.  The composed factor R has the singular values and right vectors of the rows.

    A vector that is null, or holds a null, an entry that is not finite or one of 2^40 or more, gives no row.  Shorter vectors are
    filled up with zeros.  Repeated rows give repeated results.  Directions without variance are no
    components, so equal vectors alone, like an empty table, give an empty result."""
    spark = rows.sparkSession
    v = F.col("embedding")
    fit = F.coalesce(F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)), F.lit(False))
    rows = rows.where(fit).select("vec_id", "embedding")
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return spark.createDataFrame([], RESULT)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + OFFSET)
    rows = rows.select("vec_id", F.concat(x, F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(width) - F.size("embedding"))).alias("x"))
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    n, *sums = summed(distinct, width, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long").tolist()
    sums = np.array(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    factor = np.eye(width)
    for turn in range(3):
        solve = lambda x, factor=factor: np.linalg.solve(factor.T, centred(x).T)
        gram = summed(distinct, width, lambda x: (q := solve(x)) @ q.T, "double").reshape(width, width)
        if not gram.any():
            return spark.createDataFrame([], RESULT)
        factor = upper_factor(gram, 0 if turn else 11 * width * (width + 1) * EPS) @ factor
    _, spread, directions = np.linalg.svd(factor)
    keep = int((spread[:components] > 1e-10 * spread[0]).sum())
    explained = (np.square(spread) / np.square(spread).sum())[:keep]
    project = directions[:keep].T / (spread[:keep] / np.sqrt(n))
    covariance = summed(distinct, width, lambda x: (w := centred(x) @ project).T @ w, "double").reshape(keep, keep) / n
    error = float(np.abs(covariance - np.eye(keep)).max())

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            off = n * x - sums
            exact = np.square(off).sum(1)
            fits = np.square(off.astype(float)).sum(1) < 2.0**62
            each = np.repeat(np.arange(len(x)), keep)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, keep + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    pa.array(exact[each], mask=~fits[each]),
                    pa.array((centred(x) @ project).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(values, RESULT)
