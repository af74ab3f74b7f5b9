"""Language of every word by a linear-chain conditional random field.

Words are scored by their beginnings and endings, the letter groups in them and
the words themselves, and transitions say how readily a text changes its language from one
word to the next.  Forward-backward gives each word a probability for every
language, which makes sense of texts that switch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.sources.tables import checkpointed

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")  # words, and what ends a sentence
ENDS = (".", "!", "?", ";", "\n")
BUCKETS = 1 << 17  # weights for letter groups and words, by hash
TRAIN_DOCS = 3_000  # labelled documents that the model is fitted on
TRAIN_WORDS = 150_000
CHUNK_WORDS = 300_000
UNKNOWN = "und"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words on end, and where each word's begin.

    A word is framed by marks, so that its groups of two to four letters include the
    beginnings and endings; one more feature stands for the word as a whole."""
    letters = np.frombuffer("".join(f"\x02{w}\x03\x00\x00" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 4 for w in words])
    starts = np.cumsum(sizes) - sizes
    powers = np.uint64(1_000_003) ** np.arange(sizes.max(), dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    whole = np.add.reduceat((letters + np.uint64(7)) * powers[place], starts)
    ahead = [np.concatenate([letters[k:], np.zeros(k, np.uint64)]) for k in range(4)]
    groups, key = [], np.zeros(len(letters), np.uint64)
    for k in range(4):
        key = key * np.uint64(0x9E3779B1) + ahead[k] + np.uint64(k + 1)
        # Groups that run over the end mark are worth nothing new: they share one bucket.
        groups.append(np.where((ahead[k] == 0) | (letters == 0), 0, key))
    groups[0] = np.zeros_like(key)
    groups[0][starts] = whole
    features = np.stack(groups, 1)
    mixed = (features ^ (features >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.where(features == 0, 0, (mixed >> np.uint64(40)) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int64).ravel(), starts * 4


class Sequences:
    """Sentences of many texts, ready to be worked on together: longest first, one word of each at a time."""

    def __init__(self, lengths: np.ndarray):
        self.starts = np.cumsum(lengths) - lengths
        self.first = np.zeros(lengths.sum(), bool)
        self.first[self.starts] = True
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        self.at = [self.starts[order[:n]] + t for t, n in enumerate(active)]

    def forward_backward(self, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Messages from the left (with the word's own score) and from the right, each scaled to sum to one."""
        left, right = np.empty_like(emission), np.empty_like(emission)
        for t, at in enumerate(self.at):
            m = emission[at] if t == 0 else emission[at] * (left[at - 1] @ transition)
            left[at] = m / m.sum(1, keepdims=True)
        for t in range(len(self.at) - 1, -1, -1):
            at = self.at[t]
            n = len(self.at[t + 1]) if t + 1 < len(self.at) else 0
            m = np.full((len(at), emission.shape[1]), 1 / emission.shape[1], emission.dtype)
            if n:
                m[:n] = (emission[at[:n] + 1] * right[at[:n] + 1]) @ transition.T
                m[:n] /= m[:n].sum(1, keepdims=True)
            right[at] = m
        return left, right


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """(word numbers, text of each word, lengths of sentences, distinct words)."""
    found = [TOKEN.findall((t or "").lower()) for t in texts]
    sizes = np.array([len(f) for f in found])
    numbers = dict.fromkeys(ENDS, -1)
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for f in found for w in f), np.int64, sizes.sum())
    text = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(flat < 0)
    distinct = list(numbers)[len(ENDS) :]
    keep = flat >= 0
    # Signs such as fractions and circled numbers count as word characters, but are no letters.
    keep[keep] = np.array([any(map(str.isalpha, w)) for w in distinct], bool)[flat[keep] - len(ENDS)]
    _, lengths = np.unique((text * (len(flat) + 1) + ends)[keep], return_counts=True)
    return flat[keep] - len(ENDS), text[keep], lengths, distinct


class Tagger:
    """The trained field: weights of features and of transitions for each language."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)))

    def emission(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        scores = np.add.reduceat(self.weights[features], starts)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))

    def marginals(self, words: np.ndarray, lengths: np.ndarray, distinct: list[str]) -> np.ndarray:
        """Probability of every language for each word."""
        emission = self.emission(*word_features(distinct))[words]
        left, right = Sequences(lengths).forward_backward(emission, np.exp(self.transitions).astype(np.float32))
        both = left * right
        return both / both.sum(1, keepdims=True)

    def fit(self, texts: list[str], langs: list[str], rounds: int = 60, rate: float = 0.15, seed: int = 11) -> None:
        """Maximises the likelihood of labelled sentences with Adam steps over all of them.

        The labels hold for whole documents.  To see changes of language as well, the
        field learns from sentences put together at random: every second one goes on in another document."""
        words, text, lengths, distinct = tokens(texts)
        labels = np.array([self.languages.index(x) for x in langs])
        starts = np.cumsum(lengths) - lengths
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(lengths))
        order = order[np.cumsum(lengths[order]) <= max(TRAIN_WORDS, lengths[order[:1]].sum())]
        places = np.concatenate([np.arange(starts[i], starts[i] + lengths[i]) for i in order])
        words, gold = words[places], labels[text[places]]
        used, words = np.unique(words, return_inverse=True)
        features, at = word_features([distinct[i] for i in used])
        owner = np.repeat(np.arange(len(used)), np.diff(at, append=len(features)))
        joined = lengths[order]
        joined = np.add.reduceat(joined, np.arange(0, len(joined), 2))
        chains, k = Sequences(joined), len(self.languages)
        after = np.flatnonzero(~chains.first)
        seen = np.bincount(gold[after - 1] * k + gold[after], minlength=k * k).reshape(k, k)
        moments = [np.zeros((2, *x.shape)) for x in (self.weights, self.transitions)]
        for turn in range(1, rounds + 1):
            emission = self.emission(features, at)[words]
            potential = np.exp(self.transitions)
            left, right = chains.forward_backward(emission, potential)
            both = left * right
            both /= both.sum(1, keepdims=True)
            pairs = left[after - 1][:, :, None] * potential * (emission * right)[after][:, None, :]
            expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
            both[np.arange(len(gold)), gold] -= 1
            by_word = np.stack([np.bincount(words, both[:, i], len(used)) for i in range(k)], 1)
            slope = np.stack([np.bincount(features, by_word[owner, i], BUCKETS) for i in range(k)], 1)
            slope[0] = 0
            for value, change, m in zip((self.weights, self.transitions), (slope + 0.1 * self.weights, expected - seen + 0.1 * self.transitions), moments):
                m[0] = 0.9 * m[0] + 0.1 * change
                m[1] = 0.99 * m[1] + 0.01 * change**2
                value -= rate * (m[0] / (1 - 0.9**turn)) / (np.sqrt(m[1] / (1 - 0.99**turn)) + 1e-8)


def identify_languages(docs: DataFrame, labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """(doc_id, lang_pred, score, shares) for every document of ``docs``; whole texts are read.

    ``labelled`` has doc_id, text and lang; of its rows with a language, ``train_docs`` at
    most are learned from, chosen by a hash of doc_id.  ``shares`` gives the share of the words that
    each language has, by word probabilities, and ``lang_pred`` is the largest.

    A text that is null or has no letter is ``und`` with score 0, as is every text if nothing is
    labelled.  Repeated rows are scored alike.  An empty table gives an empty result."""
    known = labelled.where("lang is not null and text is not null")
    chosen = checkpointed(known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs))
    # At most ``train_docs`` ids, then as many texts.
    sample = known.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "text", "lang").toPandas().sort_values("doc_id")
    sample = sample[np.array([any(map(str.isalpha, t)) for t in sample["text"]], bool)]
    tagger = Tagger(sorted(set(sample["lang"])))
    if len(tagger.languages):
        tagger.fit(sample["text"].tolist(), sample["lang"].tolist())

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.cumsum([len(t or "") // 6 for t in batch["text"]]) // CHUNK_WORDS
            for _, part in batch.groupby(sizes):
                yield tag_texts(part)

    def tag_texts(part: pd.DataFrame) -> pd.DataFrame:
        langs = np.array(tagger.languages, object)
        words, text, lengths, distinct = tokens(part["text"].tolist())
        total = np.bincount(text, minlength=len(part))
        shares = np.zeros((len(part), len(langs)))
        if len(words) and len(langs):
            each = tagger.marginals(words, lengths, distinct)
            shares = np.stack([np.bincount(text, each[:, i], len(part)) for i in range(len(langs))], 1) / np.maximum(total, 1)[:, None]
        some = (total > 0) & (len(langs) > 0)
        best = shares.argmax(1) if len(langs) else np.zeros(len(part), int)
        return pd.DataFrame({
            "doc_id": part["doc_id"].to_numpy(),
            "lang_pred": [langs[b] if s else UNKNOWN for b, s in zip(best, some)],
            "score": [min(1.0, float(row[b])) if s else 0.0 for row, b, s in zip(shares, best, some)],
            "shares": [{x: float(v) for x, v in zip(langs, row)} if s else {} for row, s in zip(shares, some)],
        })

    return docs.select("doc_id", "text").mapInPandas(tag, "doc_id long, lang_pred string, score double, shares map<string,double>")
