"""Shards cut from a Hilbert-curve order of document metadata.

Readers that filter on source, language or length then open few shards,
whichever of these they filter on, since the curve keeps documents that are
close in all three dimensions close in the order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.ordering import with_position

BITS = 5  # cells per dimension: 2 ** BITS


def hilbert_index(dimensions: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates (each from 0 to 2**bits - 1).

    Skilling's transform: the coordinates are rotated and reflected bit by bit,
    Gray-coded, and their bits interleaved.  Every step is an integer column
    expression.  The steps stand in nested structs, so that none is repeated."""
    n = len(dimensions)

    def step(at: int, bit: int) -> Callable[[Column], Column]:
        return lambda x: turned(x, at, bit)

    def turned(x: Column, at: int, bit: int) -> Column:
        low = (1 << bit) - 1
        own, first = x[at], x[0]
        is_set = own.bitwiseAND(1 << bit) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        new_first = F.when(is_set, first.bitwiseXOR(F.lit(low))).otherwise(first.bitwiseXOR(swap))
        new_own = new_first if at == 0 else F.when(is_set, own).otherwise(own.bitwiseXOR(swap))
        return F.array(*[new_first if i == 0 else new_own if i == at else x[i] for i in range(n)])

    steps = [(i, b) for b in range(bits - 1, 0, -1) for i in range(n)]
    x = F.array(*[d.cast("long") for d in dimensions])
    for at, bit in steps:
        x = F.transform(F.array(x), step(at, bit))[0]

    def interleave(x: Column) -> Column:
        coded = [x[0]]
        for i in range(1, n):
            coded.append(x[i].bitwiseXOR(coded[-1]))
        # Undo the excess of the Gray code: flip the bits below every set bit of the last coordinate.
        flips = F.lit(0).cast("long")
        for b in range(bits - 1, 0, -1):
            flips = flips.bitwiseXOR(F.when(coded[-1].bitwiseAND(1 << b) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        place = F.lit(0).cast("long")
        for i in range(n):
            flipped = coded[i].bitwiseXOR(flips)
            for b in range(bits):
                place = place.bitwiseOR(F.shiftleft(F.shiftright(flipped, b).bitwiseAND(1), b * n + n - 1 - i))
        return place

    return F.transform(F.array(x), interleave)[0]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` runs of the curve order, row counts at most one apart.

    Dimensions: source and language (hashed to cells, so that new values need no
    dictionary) and the logarithm of the text's size.  Returns doc_id, size
    (UTF-8 bytes of the text plus 1), text_crc32, curve (the curve index),
    shard and slot (place within the shard, from 0).  Within one cell, equal
    texts stand together.

    A null text has size 1 and a null text_crc32; null sources and languages have cell 0.
    Repeated rows each get a slot.  An empty table gives an empty result."""
    top = (1 << BITS) - 1
    cell = lambda c: F.coalesce(F.pmod(F.xxhash64(F.col(c)), F.lit(top)) + 1, F.lit(0))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = docs.select("doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), cell("source").alias("s"), cell("lang").alias("l"))
    length = F.least(F.floor(F.log2("size") * 1.5), F.lit(top))
    rows = rows.select("doc_id", "size", "text_crc32", hilbert_index([F.col("s"), F.col("l"), length], BITS).alias("curve"))
    placed = with_position(rows, "curve", "text_crc32", "doc_id")
    total = docs.count()
    # Shard k holds the positions from ceil(k * total / shards) on.
    shard = F.expr(f"cast(position * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("position") - first).drop("position")
