"""How the tokens of two tokenizers line up in the same text."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.saved import saved

BLOCK_CHARACTERS = 2 << 20  # text that a task aligns at once
RUN = 256  # words that are tokenised as one text
SLICE_WORDS = 1 << 17  # words whose pairs are told apart at once
# Where no token crosses from one side to the other: before a space between a sign that is no white space and any other.
BREAK = re.compile(r"(?<=[\w!-~])(?= .)", re.DOTALL)
SUMS = ["n_a", "n_b", "n_groups", "n_links"]


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The values that both rising arrays hold, found by divide and conquer; their last ones are equal.

    Each interval is cut at a common end near its middle, and both halves are cut in turn; an
    interval without one is left whole.  Bisecting both arrays by turns leads from the
    middle to the next common end after it, or else to the last one before it.  All intervals of a depth are
    searched together, in their order."""
    if not len(a):
        return a
    back_a, back_b, last = -a[::-1], -b[::-1], len(a) - 1
    low, high = np.array([-1]), np.array([last])  # places in ``a`` of neighbouring cuts
    cuts = [high]
    while len(low):
        wide = high - low > 1
        low, high = low[wide], high[wide]
        middle = (low + high) // 2
        at = next_shared(a, b, middle, high)
        none = at == high
        at[none] = last - next_shared(back_a, back_b, last - middle[none], last - low[none])
        found = at > low
        low, at, high = low[found], at[found], high[found]
        cuts.append(at)
        low, high = np.stack([low, at], 1).ravel(), np.stack([at, high], 1).ravel()
    return a[np.sort(np.concatenate(cuts))]


def next_shared(a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each start, the first place in ``a`` from there on whose value ``b`` holds too, or ``stop`` if none comes before it."""
    at = start.copy()
    moving = np.arange(len(at))
    while len(moving):
        here = at[moving]
        beyond = np.searchsorted(b, a[here])
        there = np.where(beyond < len(b), np.searchsorted(a, b[np.minimum(beyond, len(b) - 1)]), len(a))
        at[moving] = there = np.minimum(there, stop[moving])
        moving = moving[(there != here) & (there < stop[moving])]
    return at


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Tokenizers:
    """A byte-level BPE (a) and a SentencePiece model with byte fallback (b), from their files' contents."""

    def __init__(self, a: str, b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b)
        # Byte-level vocabularies write the bytes that are no printable Latin-1 character as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(byte.get(c, 0) for c in token)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        whole = json.loads(a).get("pre_tokenizer") or {}
        # Only then no token of either goes beyond a BREAK; other tokenizers get each text in one piece.
        self.by_word = whole.get("type") == "ByteLevel" and whole.get("use_regex", True) and not any(re.search("[^▁]▁", p) for _, p in pieces)
        longest = max(len(self.bytes_a), len(self.bytes_b))
        self.names = np.array([[f"{i}{mark}" for i in range(longest)] for mark in ",|;"], object)

    def words(self, text: str) -> list[str]:
        """Parts of a text that are tokenised alike in any text, each with its leading space."""
        return BREAK.split(" " + text) if self.by_word else [" " + text]

    def runs(self, words: list[str]) -> list[int]:
        """Bounds of runs of words that may be tokenised as one text."""
        if not self.by_word:
            return list(range(len(words) + 1))
        open_ = (i + 1 for i, w in enumerate(words) if not (w[-1].isalnum() or "!" <= w[-1] <= "~"))
        return sorted({*range(0, len(words), RUN), len(words), *open_})

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Tokens of both for each text, which has its leading space; None where they do not give back its bytes."""
        found = []
        for text in texts:
            a, b, raw = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:]), text.encode()
            same = b"".join([self.bytes_a[i] for i in a]) == raw == b"".join([self.bytes_b[i] for i in b])
            found.append((a, b) if same else None)
        return found


class Words:
    """The aligned tokens of distinct words; a word is a part of a text from :meth:`Tokenizers.words`.

    Per word: the four sums, the written groups, and the distinct pairs of linked tokens with their number of
    links.  ``good`` tells the words whose tokens give back their bytes."""

    def __init__(self, tools: Tokenizers, words: list[str]):
        self.good = np.ones(len(words), bool)
        runs = tools.runs(words)
        tokens = []
        for i, j, found in zip(runs, runs[1:], tools.encode(["".join(words[i:j]) for i, j in zip(runs, runs[1:])])):
            alone = [found] if found else tools.encode(words[i:j])
            tokens += [x for x in alone if x]
            if not found:
                self.good[i:j] = [x is not None for x in alone]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (zip(*tokens) if tokens else ([], [])))
        ends_a, ends_b = np.cumsum(tools.lengths_a[a]), np.cumsum(tools.lengths_b[b])
        word_ends = np.cumsum(np.array([len(w.encode()) for w in words], np.int64) * self.good)
        n_a, n_b = (np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (ends_a, ends_b))
        cuts = shared_ends(ends_a, ends_b)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        word_of = np.searchsorted(word_ends, cuts)  # of each group
        n_groups = np.bincount(word_of, minlength=len(words))
        size_a, size_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))
        n_links = np.zeros(len(words), np.int64)
        np.add.at(n_links, word_of, size_a * size_b)
        self.sums = np.stack([n_a, n_b, n_groups, n_links], 1)

        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.append(np.where(side[1:] == side[:-1], 0, np.where(side[1:] // 2 == side[:-1] // 2, 1, 2)), 2)[: len(side)]
        text = tools.names[mark, np.concatenate([a, b])[order]].tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        self.texts = ["".join(text[i:j]) for i, j in zip([0, *ends], ends)]

        # Each distinct token of a group once, with its number of places there.
        (key_a, times_a), (key_b, times_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((group_a, a), (group_b, b)))
        per_group = np.bincount(key_b >> 32, minlength=len(cuts))
        first = np.cumsum(per_group) - per_group
        left = np.repeat(np.arange(len(key_a)), per_group[key_a >> 32])
        right = spans(first[key_a >> 32], per_group[key_a >> 32])
        low = (1 << 32) - 1
        self.pairs, place = np.unique((key_a[left] & low) << 32 | key_b[right] & low, return_inverse=True)
        self.place, self.times = place, times_a[left] * times_b[right]
        self.n_pairs = np.bincount(word_of[key_a[left] >> 32], minlength=len(words))
        self.first_pair = np.cumsum(self.n_pairs) - self.n_pairs


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, places array<int>, times array<int>, pairs array<long>, held array<int>"


def align_block(tools: Tokenizers, ids: list, texts: list, block: int) -> Iterator[pa.RecordBatch]:
    """A row for each text with its linked pairs, as places in the block's list; then one row with that list
    and how many texts hold each pair."""
    index: dict = defaultdict(lambda: len(index))
    parts = [np.array([index[w] for w in tools.words(t)] if t else [], np.int64) for t in texts]
    words = Words(tools, list(index))
    parts = [p if words.good[p].all() else p[:0] for p in parts]
    held = np.zeros(len(words.pairs), np.int32)
    sizes = np.cumsum([len(p) for p in parts])
    at = 0
    while at < len(parts):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_WORDS, "right")))
        some = parts[at:to]
        flat = np.concatenate(some)
        doc = np.repeat(np.arange(len(some)), [len(p) for p in some])
        sums = np.zeros((len(some), 4), np.int64)
        for k in range(4):
            np.add.at(sums[:, k], doc, words.sums[flat, k])
        # The distinct words of each text, then the distinct pairs of these.
        once, repeats = np.unique(doc * len(words.texts) + flat, return_counts=True)
        doc, flat = np.divmod(once, max(1, len(words.texts)))
        entry = spans(words.first_pair[flat], words.n_pairs[flat])
        key = np.repeat(doc, words.n_pairs[flat]) * len(words.pairs) + words.place[entry]
        once, where = np.unique(key, return_inverse=True)
        times = np.zeros(len(once), np.int64)
        np.add.at(times, where, words.times[entry] * np.repeat(repeats, words.n_pairs[flat]))
        doc, place = np.divmod(once, max(1, len(words.pairs)))
        held += np.bincount(place, minlength=len(held)).astype(np.int32)
        digests = [hashlib.sha256("".join([words.texts[i] for i in p])[:-1].encode()).hexdigest() if len(p) else "" for p in some]
        offsets = pa.array(np.searchsorted(doc, np.arange(len(some) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (place, times)]
        rows = [pa.array(ids[at:to], pa.int64()), *map(pa.array, sums.T), pa.array(digests), pa.array(np.full(len(some), block)), *lists]
        yield batch_of([*rows, pa.nulls(len(some), pa.list_(pa.int64())), pa.nulls(len(some), pa.list_(pa.int32()))])
        at = to
    kinds = [pa.int64()] * 5 + [pa.string(), pa.int64()] + [pa.list_(pa.int32())] * 2
    last = [pa.nulls(1, k) for k in kinds]
    last[6] = pa.array([block])
    yield batch_of([*last, pa.array([words.pairs], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.int32()))])


def batch_of(columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])


def align_documents(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """How two tokenizers cut every text, per document.

    ``docs`` has doc_id and text.  ``a`` is the JSON of a byte-level BPE, given a space and the text; ``b`` a
    serialised SentencePiece model, which puts that space itself.  Byte offsets where tokens of both end cut them into
    groups, and two tokens are linked in each place where they share one.  Result: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose pair of ids no pair of that a id exceeds in documents, ties included), count_sum (over links, how many documents hold the pair
    linked) and groups_sha256 (of the groups written as ``a1,a2|b1;a3|b2``).

    Words are tokenised and aligned once per block of text.  A block then sends its distinct pairs with their document counts,
    not those of every text, and gets the counts of all documents back.

    Null and empty texts, and texts whose tokens do not give back their bytes, have no tokens: zeros and an empty digest.
    A text without spaces is one word.  A repeated row counts as a document.  An empty table gives an empty result.  A task holds one block
    of text, or one longer text."""
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((a, b))  # two vocabularies, of fixed size

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Tokenizers(*files.value)
        block = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(i.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARACTERS:
                    yield from align_block(tools, ids, texts, block)
                    block, ids, texts, size = block + 1, [], [], 0
        if ids:
            yield from align_block(tools, ids, texts, block)

    aligned = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED), "aligned-documents")
    listed = aligned.where("pairs is not null").select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "of"))
    listed = listed.select("of_block", "place", "of.pairs", "of.held")
    counts = saved(listed.groupBy("pairs").agg(F.sum("held").alias("count")), "pair-counts")
    from_a = F.shiftright("pairs", 32)
    most = counts.groupBy(from_a.alias("from_a")).agg(F.max("count").alias("most"))  # a row per id of a's vocabulary
    counts = counts.withColumn("from_a", from_a).join(most, "from_a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    replies = listed.join(counts, "pairs").select("of_block", "place", "count", "best")

    def weigh(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(replies), np.int64), np.zeros(len(replies), np.int64)
        count[replies["place"]], best[replies["place"]] = replies["count"], replies["best"]
        links = list(zip(texts.pop("places"), texts.pop("times")))
        texts["n_best"] = [int(best[place] @ times) for place, times in links]
        texts["count_sum"] = [int(count[place] @ times) for place, times in links]
        return texts

    texts = aligned.where("pairs is null").select("doc_id", *SUMS, "groups_sha256", "block", "places", "times")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, n_best long, count_sum long"
    found = texts.groupBy("block").cogroup(replies.groupBy("of_block")).applyInPandas(weigh, result)
    return found.select("doc_id", *SUMS, "n_best", "count_sum", "groups_sha256")
