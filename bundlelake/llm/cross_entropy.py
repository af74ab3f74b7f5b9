"""Scores documents by how much better a target model predicts them than a background model.

Both are bigram models with the same smoothing, counted in the same pass, so that
their losses differ by the text they have seen alone.  Every word and word pair of
the corpus counts.  No task holds a whole model: documents are cut into blocks.  Each
block sends its own counts to the ranges of keys they belong to, packed into one row for each, and gets back
the sums of all blocks in the same order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.saved import saved

WORD_OR_END = re.compile(r"\w+|\n")
BLOCK_WORDS = 4_000_000  # words of a block, whose distinct words and pairs a task holds at once
CHUNK_WORDS = 250_000  # words scored at once
RANGE_KEYS = 4_000_000  # about as many counts meet in a task
READ_BYTES = 32_000_000  # text split into words at once
START = 1  # key of a text's beginning
MIXER = -7046029254386353131  # odd, so that pairs with different first words differ
PAIR_PRIOR = 100.0  # what single-word shares weigh against the counted followers of a word
WORD_PRIOR = 1000.0  # what a word's share in all texts weighs against a model's own count


def cuts_of(lengths: np.ndarray, most: int) -> list[tuple[int, int]]:
    """First and last end of runs of rows that are about ``most`` long together."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // most)) + 1), len(lengths)]
    return list(zip(cuts, cuts[1:]))


def word_keys(texts: pa.Array) -> list[np.ndarray]:
    """START and a 64-bit key for each word of every text, the same in every task.

    Python sees each different string between spaces once, however often it occurs."""
    strings = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = strings.flatten().dictionary_encode()
    lines = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), "\n")[0].as_py()
    found = np.array(WORD_OR_END.findall(lines.lower()), object)
    ends = found == "\n"
    keys = pd.util.hash_array(found[~ends], categorize=False).view(np.int64)
    n = np.bincount(np.cumsum(ends)[~ends], minlength=len(coded.dictionary))  # words of each string
    first, at = np.cumsum(n) - n, coded.indices.to_numpy()
    before = np.append(0, np.cumsum(n[at]))
    words = keys[np.arange(before[-1]) + np.repeat(first[at] - before[:-1], n[at])]
    starts = before[strings.offsets.to_numpy()[:-1]]
    return np.split(np.insert(words, starts, START), (starts + np.arange(len(starts)))[1:])


def packed(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed with their bytes of the same rank side by side: small ones take little room."""
    return pa.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


BLOCK_SCHEMA = """block long, doc_ids array<long>, sides array<boolean>, lengths array<long>,
    known long, vocabulary binary, places binary"""


def blocks_of(docs: DataFrame) -> DataFrame:
    """One row per block of documents.

    A text is the keys of its words, after that of its beginning, each stored as a place in the block's vocabulary."""

    def row(block: int, ids: list, sides: list[bool], texts: list[np.ndarray]) -> dict:
        coded = pa.array(np.concatenate(texts)).dictionary_encode()
        vocabulary, places = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(-np.bincount(places), kind="stable")  # frequent words get small places
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return dict(
            block=block, doc_ids=ids, sides=sides, lengths=[len(t) for t in texts],
            known=len(order), vocabulary=packed(vocabulary[order]), places=packed(rank[places]),
        )

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, words = TaskContext.get().partitionId() << 32, ([], [], []), 0
        schema = pa.schema([
            ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sides", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
            ("known", pa.int64()), ("vocabulary", pa.binary()), ("places", pa.binary()),
        ])
        for batch in batches:
            for a, b in cuts_of(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), READ_BYTES):
                part = batch.slice(a, b - a)
                for doc_id, side, keys in zip(part["doc_id"].to_pylist(), part["is_target"].to_pylist(), word_keys(part["text"])):
                    if words and words + len(keys) > BLOCK_WORDS:
                        yield pa.RecordBatch.from_pylist([row(block, *held)], schema)
                        block, held, words = block + 1, ([], [], []), 0
                    words += len(keys)
                    for column, value in zip(held, (doc_id, side, keys)):
                        column.append(value)
        if words:
            yield pa.RecordBatch.from_pylist([row(block, *held)], schema)

    return docs.mapInArrow(of, BLOCK_SCHEMA)


def labelled(blocks: DataFrame, labels: DataFrame, is_target: Column) -> DataFrame:
    """The blocks with their ``sides`` from a table of labels.  Only ids are joined with it, not texts."""
    ids = blocks.select("block", F.posexplode("doc_ids").alias("at", "doc_id"))
    found = ids.join(labels.select("doc_id", is_target.alias("side")), "doc_id", "left")
    side = F.struct("at", F.coalesce("side", F.lit(False)).alias("side"))
    sides = saved(found.groupBy("block").agg(F.sort_array(F.collect_list(side)).getField("side").alias("sides")), "block-sides")
    return blocks.drop("sides").join(sides, "block")


def numbered(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The different codes, which are below ``most``, in order, and which of them stands at each place."""
    bits = len(codes).bit_length()
    if int(most) << bits >= 2**63:
        return np.unique(codes, return_inverse=True)
    both = codes << bits  # one number holds a code and its place: these sort fastest
    both |= np.arange(len(codes))
    both.sort()
    order = both & ((1 << bits) - 1)
    both >>= bits
    new = np.diff(both, prepend=-1) > 0
    at = np.empty_like(order)
    at[order] = np.cumsum(new) - 1
    return both[new], at


def opened(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's texts as numbers of words and pairs.

    Returns the keys of its different words, then of its different pairs; the number of
    each word among them; that of each word with the one before it, 0 where a text begins;
    and the length of each text."""
    lengths, known = np.array(block["lengths"]), block["known"]
    vocabulary, words = unpacked(block["vocabulary"], known), unpacked(block["places"], lengths.sum())
    second = np.delete(np.arange(len(words)), np.cumsum(lengths) - lengths)
    different, at = numbered(words[second - 1] * known + words[second], known**2)
    pairs = np.zeros_like(words)
    pairs[second] = known + at
    before, after = np.divmod(different, known)
    return np.concatenate([vocabulary, vocabulary[before] * MIXER + vocabulary[after]]), words, pairs, lengths


def tally(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a block's words and pairs, in order, and how often background and target have each."""
    keys, words, pairs, lengths = opened(block)
    sides = np.repeat(np.array(block["sides"]), lengths)
    counts = [np.bincount(np.concatenate([words[sides == side], pairs[(sides == side) & (pairs > 0)]]), minlength=len(keys)) for side in (False, True)]
    order = np.argsort(keys)
    return keys[order], np.stack(counts)[:, order]


def block_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """(range, block, n, keys, counts): how often each block has its words and pairs, packed by range of keys."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                keys, counts = tally(block)
                place = ((keys >> 32) + 2**31) * ranges >> 32
                cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(keys)]
                for j in range(0, len(cuts) - 1, 1000):
                    parts = list(zip(cuts[j : j + 1000], cuts[j + 1 : j + 1001]))
                    yield pa.RecordBatch.from_pydict({
                        "range": [int(place[a]) for a, _ in parts], "block": [block["block"]] * len(parts), "n": [int(b - a) for a, b in parts],
                        "keys": [packed(np.diff(keys[a:b], prepend=0)) for a, b in parts], "counts": [packed(counts[:, a:b].ravel()) for a, b in parts],
                    })

    needed = blocks.select("block", "sides", "lengths", "known", "vocabulary", "places")
    return needed.mapInArrow(of, "range long, block long, n long, keys binary, counts binary")


def summed(parts: pa.Table) -> pa.Table:
    """The counts of one range of keys, for each block those of its own keys, summed over all blocks."""
    sizes = parts["n"].to_pylist()
    keys = np.concatenate([np.cumsum(unpacked(k, n)) for k, n in zip(parts["keys"].to_pylist(), sizes)])
    counts = np.concatenate([unpacked(c, 2 * n).reshape(2, n) for c, n in zip(parts["counts"].to_pylist(), sizes)], axis=1)
    _, at = np.unique(keys, return_inverse=True)
    sums = np.stack([np.bincount(at, side)[at] for side in counts]).astype(np.int64)
    cuts = np.cumsum(sizes)[:-1]
    return parts.select(["range", "block", "n"]).append_column("counts", pa.array([packed(c.ravel()) for c in np.split(sums, cuts, axis=1)], pa.binary()))


def repeats(texts: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """For each number, all of which are below ``size``, how often its text has it."""
    _, at = numbered(texts * size + numbers, (int(texts[-1]) + 1) * size if len(texts) else 1)
    return np.bincount(at)[at]


def losses(words: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, is_target: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Bits per word of each text by the background and the target model.

    The model that has counted a text is used without that text's own counts:
    otherwise it would predict itself."""
    starts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    own = repeats(text, words, counts.shape[1])
    second = np.delete(np.arange(len(words)), starts)
    text, first, pair = text[second], second - 1, pairs[second]
    own_pair = repeats(text, pair, counts.shape[1])

    seen = counts[:, words[second]].sum(0) - own[second]
    others = np.maximum(totals.sum() - (lengths - 1)[text], 1)
    out = []
    for side in (0, 1):
        mine = is_target[text] == side
        total = totals[side] - mine * (lengths - 1)[text]
        single = (counts[side, words[second]] - mine * own[second] + WORD_PRIOR * seen / others) / (total + WORD_PRIOR)
        single = np.where(seen > 0, single, 1 / others)  # a word of this text alone speaks for neither model
        before = counts[side, words[first]] - mine * own[first]
        together = counts[side, pair] - mine * own_pair
        bits = -np.log2((together + PAIR_PRIOR * single) / (before + PAIR_PRIOR))
        out.append(np.bincount(text, bits, len(lengths)) / np.maximum(lengths - 1, 1))
    return np.stack(out)


def score_documents(docs: DataFrame, is_target: Column, labels: DataFrame | None = None) -> DataFrame:
    """(doc_id, words, target_loss, background_loss, score) for every document.

    ``is_target`` marks the documents whose like is wanted; all others are the
    background.  It is a condition on ``docs``, or on ``labels`` if given, which has one row for a doc_id.
    Losses are bits per word, and ``score`` is background minus target loss:
    positive for texts that resemble the target.

    Counts cover all words and word pairs of all documents, however rare.  They stay
    distributed: a range of keys meets in one task, where a common word is one count for
    each block.  Null and empty texts
    have 0 words and null losses.  Repeated rows count and score each.  Without target
    documents both models still give finite losses."""
    known = F.coalesce(is_target, F.lit(False)) if labels is None else F.lit(False)
    docs = docs.select("doc_id", "text", known.alias("is_target"))
    blocks = saved(blocks_of(docs), "word-blocks")
    if labels is not None:
        blocks = labelled(blocks, labels, is_target)
    texts = blocks.select(F.explode(F.arrays_zip("sides", "lengths")).alias("text")).select("text.sides", (F.col("text.lengths") - 1).alias("words"))
    totals = np.array([n or 0 for n in texts.agg(F.sum(F.when(~F.col("sides"), F.col("words"))), F.sum(F.when(F.col("sides"), F.col("words")))).first()])
    counts = block_counts(blocks, 1 + 2 * int(totals.sum()) // RANGE_KEYS)
    sums = counts.groupBy("range").applyInArrow(summed, "range long, block long, n long, counts binary")

    def score(own: pa.Table, sums: pa.Table) -> pa.Table:
        block = own.to_pylist()[0]
        keys, words, pairs, lengths = opened(block)
        parts, is_target = sums.sort_by("range"), np.array(block["sides"])
        counts = np.empty((2, len(keys)), np.int64)
        counts[:, np.argsort(keys)] = np.concatenate([unpacked(c, 2 * n).reshape(2, n) for c, n in zip(parts["counts"].to_pylist(), parts["n"].to_pylist())], axis=1)
        ends = np.cumsum(lengths)
        bits = []
        for a, b in cuts_of(lengths, CHUNK_WORDS):
            chunk = slice(ends[a] - lengths[a], ends[b - 1])
            bits.append(losses(words[chunk], pairs[chunk], lengths[a:b], is_target[a:b], counts, totals))
        background, target = (pa.array(b, mask=lengths == 1) for b in np.concatenate(bits, axis=1))
        return pa.table({"doc_id": own["doc_ids"].combine_chunks().flatten(), "words": lengths - 1, "target_loss": target, "background_loss": background})

    scores = blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, "doc_id long, words long, target_loss double, background_loss double")
    return scores.withColumn("score", F.col("background_loss") - F.col("target_loss"))
