"""Benchmark decontamination by latent semantic retrieval.

Passages of all documents and the benchmark items are TF-IDF vectors over the
benchmark's words.  A randomised SVD, summed over the passages where they lie,
gives a latent space in which passages near an item are looked up by cosine.
Passages that share a run of words with an item are looked up as well: where many
documents hold an item, its words weigh little, and the cosine may miss a copy.
Candidates count as leaks if they hold most of the item's words in order (their
longest common subsequence), and most of its ending, where the answer stands.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.sources.tables import run_dir

WORD = re.compile(r"\w+")
STEP = 16  # words from one passage to the next; a passage is three steps long
RANK = 64  # latent dimensions
CHUNK_WORDS = 200_000  # words that a task works on at once
COMMON = 0.03  # words in a larger share of the texts do not tell passages apart
BLOCK_ITEMS = 5_000  # benchmark items searched for at once
RUN = 4  # words in a row that make a passage a candidate, whatever its cosine
FEW = 3  # items that may share a run
MIN_COSINE = 0.55
MIN_SHARED = 0.6  # of the item's words, in order
MIN_ANSWER = 0.5  # of the words of the item's last fifth, in order


def common_length(item: list[int], words: np.ndarray) -> int:
    """Length of the longest common subsequence, bit-parallel over the item's words."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words.tolist():
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key for each run of ``length`` words, by its first word."""
    count = max(0, len(words) - length + 1)
    keys = np.zeros(count, np.int64)
    for i in range(length):
        keys = (keys + words[i : i + count] + 1) * -7046029254386353131
        keys ^= keys >> 29
    return keys


class Runs:
    """The runs of words by which copies of items are looked up.

    Runs that only a few items have serve for all of these; an item without any is looked up by
    those that the fewest others share.  So each item has a run, and each exact copy is found."""

    def __init__(self, items: list[list[int]]):
        self.tables = []
        for length in sorted({min(RUN, len(c)) for c in items}):
            own = [(k, run_keys(np.array(c), length)) for k, c in enumerate(items) if min(RUN, len(c)) == length]
            sharing = Counter(key for _, keys in own for key in set(keys.tolist()))
            rows = []
            for k, keys in own:
                most = max(FEW, min(sharing[key] for key in keys.tolist()))
                rows += [(key, k, at) for at, key in enumerate(keys.tolist()) if sharing[key] <= most]
            self.tables.append((length, *np.array(sorted(rows), np.int64).T))

    def find(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Steps at which copies of items would begin, and the items."""
        words = np.concatenate(chunk.texts)
        lengths = np.array([len(t) for t in chunk.texts])
        begins = np.cumsum(lengths) - lengths
        steps, found = [], []
        for length, keys, items, places in self.tables:
            here = run_keys(words, length)
            first = np.searchsorted(keys, here)
            at = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == here)
            n = np.searchsorted(keys, here[at], "right") - first[at]
            row = np.repeat(first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat(at, n)
            text = np.searchsorted(begins, at, "right") - 1
            steps.append(chunk.starts[text] + np.maximum(at - begins[text] - places[row], 0) // STEP)
            found.append(items[row])
        return np.concatenate(steps), np.concatenate(found)


class Chunk:
    """Texts laid end to end on one row of steps, with two blank steps after each,
    so that no passage holds words of two texts."""

    def __init__(self, doc_ids: list[int], texts: list[np.ndarray], weights: np.ndarray):
        self.doc_ids, self.texts = doc_ids, texts
        lengths = np.array([len(t) for t in texts])
        self.ends = np.cumsum(-(-lengths // STEP) + 2)
        starts = np.concatenate([[0], self.ends[:-1]])
        words = np.concatenate(texts)
        within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        known = np.flatnonzero(weights[words])
        self.words = words[known]
        self.steps = np.repeat(starts, lengths)[known] + within[known] // STEP
        self.starts = starts

    def passages(self, space: np.ndarray) -> np.ndarray:
        """Latent vector of the passage that begins at each step; ``space`` has a weighted row for each word."""
        sums = np.zeros((self.ends[-1], space.shape[1]), np.float32)
        if len(self.words):
            first = np.flatnonzero(np.diff(self.steps, prepend=-1))
            sums[self.steps[first]] = np.add.reduceat(space[self.words], first)
        out = sums.copy()
        out[:-1] += sums[1:]
        out[:-2] += sums[2:]
        return out


def chunks(batches: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[Chunk]:
    """The texts of a task in chunks of about ``CHUNK_WORDS`` words."""
    for batch in batches:
        doc_ids, texts, words = [], [], 0
        for doc_id, octets in zip(batch["doc_id"], batch["ids"]):
            doc_ids.append(doc_id)
            texts.append(np.frombuffer(octets, np.int32))
            words += len(texts[-1])
            if words >= CHUNK_WORDS:
                yield Chunk(doc_ids, texts, weights)
                doc_ids, texts, words = [], [], 0
        if texts:
            yield Chunk(doc_ids, texts, weights)


def latent_space(texts: DataFrame, weights: np.ndarray, seed: int = 5) -> np.ndarray:
    """The first ``RANK`` right singular vectors of the passages' TF-IDF matrix A over
    their singular values, a row for each word.  The division keeps directions that
    most passages share, such as their language, from deciding every cosine.

    Two passes over the data: one multiplies a random matrix by A'A, one finds the
    singular vectors within what that spans.  Tasks send sums of the size of the
    benchmark's vocabulary, not passages."""
    size = len(weights)
    rank = min(RANK, size)

    def summed(fold: Callable[[Chunk, np.ndarray], None], height: int) -> np.ndarray:
        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((height, rank))
            for chunk in chunks(batches, weights):
                fold(chunk, total)
            used = np.flatnonzero(total.any(1))
            yield pd.DataFrame({"row": used, **{f"c{i}": total[used, i] for i in range(rank)}})

        schema = "row long, " + ", ".join(f"c{i} double" for i in range(rank))
        rows = texts.mapInPandas(of, schema).groupBy("row").agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(rank)])
        rows = rows.toPandas().to_numpy()
        out = np.zeros((height, rank))
        out[rows[:, 0].astype(int)] = rows[:, 1:]
        return out

    start = np.random.default_rng(seed).standard_normal((size, rank)) * weights[:, None]
    start = start.astype(np.float32)

    def back(chunk: Chunk, total: np.ndarray) -> None:
        if len(chunk.words):
            at = chunk.passages(start)
            near = at.copy()  # a word lies in the passages that begin at its step or up to two before
            near[1:] += at[:-1]
            near[2:] += at[:-2]
            order = np.argsort(chunk.words, kind="stable")
            words = chunk.words[order]
            first = np.flatnonzero(np.diff(words, prepend=-1))
            total[words[first]] += np.add.reduceat(near[chunk.steps[order]], first) * weights[words[first]][:, None]

    base = np.linalg.qr(summed(back, size))[0]
    weighted = (base * weights[:, None]).astype(np.float32)

    def square(chunk: Chunk, total: np.ndarray) -> None:
        at = chunk.passages(weighted)
        total += at.T @ at

    squares, turn = np.linalg.eigh(summed(square, rank))
    return base @ turn / np.sqrt(np.maximum(squares, 1e-6 * squares[-1] + 1e-12))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = MIN_COSINE, min_shared: float = MIN_SHARED, min_answer: float = MIN_ANSWER) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded.

    Returns doc_id, item_id, cosine, shared and answer_shared (shares of the
    item's words, and of its ending, found in order) for the best passage, and word_at, where
    that begins.  Case and punctuation do not count.  Whole texts are searched.

    Benchmarks are small next to a corpus, but any size works: items are searched
    for in blocks of ``BLOCK_ITEMS``, which bounds what is sent to the tasks.  Null
    and empty texts and items match nothing.  Repeated rows are found alike."""
    spark = docs.sparkSession
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    found = []
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else benchmark
        items = [(r["item_id"], WORD.findall((r["text"] or "").lower())) for r in own.select("item_id", "text").distinct().collect()]
        items = [(i, words) for i, words in items if words]
        if items:
            found.append(find_block(docs, items, min_cosine, min_shared, min_answer))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, cosine double, shared double, answer_shared double, word_at long")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def find_block(docs: DataFrame, items: list[tuple[int, list[str]]], min_cosine: float, min_shared: float, min_answer: float) -> DataFrame:
    spark = docs.sparkSession
    numbers = {w: n for n, w in enumerate(sorted({w for _, words in items for w in words}), 1)}

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = numbers.get
        for batch in batches:
            ids = [np.array([get(w, 0) for w in WORD.findall((t or "").lower())], np.int32) for t in batch["text"]]
            keep = [bool(x.any()) for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"][keep], "ids": [x.tobytes() for x, k in zip(ids, keep) if k]})

    # Read three times below: written once, a few bits for each word.
    path = run_dir(spark, "benchmark-words")
    docs.select("doc_id", "text").mapInPandas(numbered, "doc_id long, ids binary").write.option("compression", "zstd").parquet(path)
    texts = spark.read.schema("doc_id long, ids binary").parquet(path)

    def holding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, rows = np.zeros(len(numbers) + 1, np.int64), 0
        for batch in batches:
            for octets in batch["ids"]:
                count[np.unique(np.frombuffer(octets, np.int32))] += 1
                rows += 1
        count[0] = rows
        yield pd.DataFrame({"word": np.arange(len(count)), "docs": count})

    counts = texts.select("ids").mapInPandas(holding, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).toPandas()
    held = np.ones(len(numbers) + 1)
    held[counts["word"]] += counts["docs"]
    coded = [(i, [numbers[w] for w in words]) for i, words in items]
    weights = np.square(np.log(held[0] / held + 1)).astype(np.float32)
    rare = held < COMMON * held[0]
    rare[[w for _, c in coded if rare[c].sum() < 4 for w in c]] = True  # items of common words only are found by these
    weights[~rare] = 0
    weights[0] = 0
    space = (latent_space(texts, weights) * weights[:, None]).astype(np.float32)
    latent = np.stack([space[c].sum(0) for _, c in coded])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    bags = [Counter(c) for _, c in coded]
    runs = Runs([c for _, c in coded])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(batches, weights):
            at = chunk.passages(space)
            cosines = at @ latent.T
            near = cosines >= min_cosine * np.linalg.norm(at, axis=1, keepdims=True) + 1e-9
            near[runs.find(chunk)] = True
            best: dict[tuple[int, int], tuple] = {}
            for step, k in zip(*map(np.ndarray.tolist, np.nonzero(near))):
                doc = int(np.searchsorted(chunk.ends, step, "right"))
                item = coded[k][1]
                begin = (step - int(chunk.starts[doc])) * STEP
                start = max(0, begin - len(item))  # the item may begin before the passage, or end after it
                words = chunk.texts[doc][start : begin + 3 * STEP + len(item)]
                words = words[words > 0]
                have = Counter(words.tolist())
                if sum(min(n, have[w]) for w, n in bags[k].items()) < min_shared * len(item):
                    continue
                shared = common_length(item, words) / len(item)
                answer = item[-max(3, len(item) // 5) :]
                answered = common_length(answer, words) / len(answer)
                cosine = float(cosines[step, k] / max(np.linalg.norm(at[step]), 1e-9))
                if shared >= min_shared and answered >= min_answer and (shared, cosine) > best.get((doc, k), (0,))[:2]:
                    best[doc, k] = (shared, cosine, answered, start)
            rows = [(chunk.doc_ids[d], coded[k][0], c, s, a, w) for (d, k), (s, c, a, w) in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "shared", "answer_shared", "word_at"])

    return texts.mapInPandas(search, "doc_id long, item_id long, cosine double, shared double, answer_shared double, word_at long")
