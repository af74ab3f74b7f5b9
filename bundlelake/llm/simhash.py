"""SimHash near-duplicates by a self-join of the binary trie of fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.components import components, spanning_links
from bundlelake.sources.tables import checkpointed

DIGIT = 6  # trie levels that one distributed step descends
CELL_ROWS = 2048  # fingerprints that a cell should hold
HEAVY_ROWS = 100_000  # a cell with more of its own is split further
BLOCK = 4096  # fingerprints whose node pairs a task follows at once
HASHES = 1 << 20  # shingles of a text whose bits a task counts at once


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """64-bit SimHash of a text: a bit is set if more than half of its shingles' hashes set it.

    Only A-Z are lower-cased, and only ASCII white space parts words, as
    ``bytes.lower`` and ``bytes.split`` do.  Repeated shingles count each time.  A
    text of fewer words is one shingle; one without words, or null, gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    n = len(words) - k + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES):
        octets = hashes[at : at + HASHES].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, bits) with the fingerprint of every text as a signed long."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, words_per_shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(of, "doc_id long, bits long")


def close_pairs(own: np.ndarray, others: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices (i, j) with own[i] and others[j] at ``most`` or fewer differing bits.

    Both are sorted arrays of unsigned 64-bit values, so a trie node is a range of
    either.  Pairs of nodes descend together, bit by bit, and carry the bits that
    differ so far; pairs over ``most`` are dropped with all that is below them.
    A pair of single values needs no further nodes and is compared at once."""
    found = []
    lo, hi = np.array([0]), np.array([len(own)])
    lo2, hi2, used = np.array([0]), np.array([len(others)]), np.array([0])
    for bit in range(63, -2, -1):
        single = (hi - lo == 1) & (hi2 - lo2 == 1) if bit >= 0 else np.ones(len(lo), bool)
        if single.any():
            i, j = lo[single], lo2[single]
            near = np.bitwise_count(own[i] ^ others[j]) <= most
            found.append((i[near], j[near]))
            lo, hi, lo2, hi2, used = (x[~single] for x in (lo, hi, lo2, hi2, used))
        if not len(lo):
            break
        # Within a node, values without the bit come first.
        ones, ones2 = (np.concatenate([[0], np.cumsum((v >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64) for v in (own, others))
        mid, mid2 = hi - (ones[hi] - ones[lo]), hi2 - (ones2[hi2] - ones2[lo2])
        lo = np.concatenate([lo, mid, lo, mid])
        hi = np.concatenate([mid, hi, mid, hi])
        lo2 = np.concatenate([lo2, mid2, mid2, lo2])
        hi2 = np.concatenate([mid2, hi2, hi2, mid2])
        used = np.concatenate([used, used, used + 1, used + 1])
        keep = (hi > lo) & (hi2 > lo2) & (used <= most)
        lo, hi, lo2, hi2, used = (x[keep] for x in (lo, hi, lo2, hi2, used))
    return tuple(np.concatenate([x[k] for x in found]) if found else np.empty(0, np.int64) for k in (0, 1))


def cell_links(most: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Links found below one trie node: its own fingerprints against all that were sent to it."""

    def of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        depth, cell = key
        bits = np.sort(rows["bits"].to_numpy().view(np.uint64))
        prefix = (bits >> np.uint64(64 - depth)) if depth else np.zeros_like(bits)
        own = bits[prefix == np.uint64(cell)]
        found = []
        for at in range(0, len(own), BLOCK):
            i, j = close_pairs(own[at : at + BLOCK], bits, most)
            a, b = own[at + i], bits[j]
            found.append(spanning_links(a[a < b], b[a < b]))
        a, b = (np.concatenate([x[k] for x in found] or [bits[:0]]) for k in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return of


def descend(visits: DataFrame, most: int) -> DataFrame:
    """The same visits, ``DIGIT`` levels further down the trie.

    A fingerprint visits its own node and every node before it whose path differs
    from its own in ``most`` bits at most."""
    masks = [m for m in range(1 << DIGIT) if m.bit_count() <= most]
    depth = F.col("depth") + DIGIT
    own = F.expr(f"shiftrightunsigned(bits, 64 - (depth + {DIGIT}))")
    turned = F.shiftleft("cell", DIGIT).bitwiseOR(own.bitwiseAND((1 << DIGIT) - 1).bitwiseXOR(F.col("mask")))
    down = visits.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
    down = down.select("bits", depth.alias("depth"), turned.alias("cell"), own.alias("own"))
    return down.where((F.bit_count(F.col("own").bitwiseXOR(F.col("cell"))) <= most) & (F.col("cell") <= F.col("own"))).drop("own")


def fingerprint_links(distinct: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join all fingerprints (column ``bits``, each once) at ``most`` or fewer differing bits.

    The upper trie levels are descended with joins: fingerprints are sent to the
    nodes they can still match, down to nodes of about ``CELL_ROWS``.  Nodes that
    hold many more are descended further, so a dense region is split as well.
    Within a node, tasks follow the trie in memory.  Only links that span each
    group are returned; every pair in reach is compared."""
    rows = distinct.count()
    visits = distinct.select("bits", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("cell"))
    depth, parts = 0, []
    while depth + DIGIT < 60 and rows > CELL_ROWS << depth:
        visits, depth = descend(visits, most), depth + DIGIT
    while True:
        path = F.expr(f"shiftrightunsigned(bits, {64 - depth})") if depth else F.lit(0).cast("long")
        heavy = distinct.groupBy(path.alias("cell")).count().where(F.col("count") > HEAVY_ROWS).select("cell")
        heavy = checkpointed(heavy)
        if depth + DIGIT >= 60 or heavy.isEmpty():
            parts.append(visits)
            break
        parts.append(visits.join(heavy, "cell", "left_anti"))
        visits, depth = descend(visits.join(heavy, "cell", "left_semi"), most), depth + DIGIT
    links = None
    for part in parts:
        found = part.select("depth", "cell", "bits").groupBy("depth", "cell").applyInPandas(cell_links(most), "a long, b long")
        links = found if links is None else links.union(found)
    return links


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, most: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints of ``most`` or fewer differing bits.

    ``component_id`` is the smallest doc_id that links reach, and ``fingerprint`` has
    16 lower-case hex digits.  Equal fingerprints are joined once, however many
    documents have them.  Null and empty texts have fingerprint 0 and link like
    any other.  Repeated rows stay.  An empty table gives an empty result."""
    rows = checkpointed(fingerprints(docs, words_per_shingle))
    least = checkpointed(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = components(fingerprint_links(least.select("bits"), most)).withColumnRenamed("node", "bits")
    marked = least.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    marked = checkpointed(marked)
    firsts = marked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = checkpointed(marked.join(firsts, "component").select("bits", "component_id"))
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(named, "bits").select("doc_id", hexed.alias("fingerprint"), "component_id")
