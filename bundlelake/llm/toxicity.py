"""Toxicity scores from a weighted finite-state grammar of abusive clauses.

Three small transducers read the words of a clause one after the other:
negation marks insults that are denied, reported speech marks what somebody
else is said to have said, and the target transducer tells abuse aimed at a
person from mere name-calling.  They are composed into one machine, whose end state names the
clause's pattern.  Labelled documents give each pattern its weight and add
words and word beginnings to the insult lexicon.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.sources.tables import checkpointed

INSULTS = "idiot idiots moron morons loser losers scum stupid pathetic worthless disgusting trash clown dumb dumbass imbecile vermin bastard asshole bitch".split()
THREATS = "kill murder strangle stab shoot hurt".split()
TARGETS = "you your youre he she they him her them his their du ihr er sie tu vous il elle ils usted ustedes ella ellos".split()
NEGATIONS = "not never isnt arent wasnt dont nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says wrote writes claimed called quoted reported sagte schrieb disait dijo".split()

# A transducer: (state, symbol read) -> (state, symbol written).  Symbols that a
# state does not list are copied and keep it.  Insult, Threat, taRget, Negation,
# sPeech; lower case: denied.
NEGATION = {
    ("", "N"): ("1", "N"), ("1", "I"): ("", "i"), ("1", "T"): ("", "t"),
    ("1", "o"): ("2", "o"), ("2", "I"): ("", "i"), ("2", "T"): ("", "t"), ("2", "o"): ("", "o"),
}
SPEECH = {("", "P"): ("said", "P"), **{("said", x): ("said", "q") for x in "ITit"}}
# Its end state is what the clause amounts to; stronger patterns replace weaker ones.
TARGET = {
    **{(s, x): (p, x) for s in ("", "denied", "quoted") for x, p in (("I", "insult"), ("T", "threat_word"))},
    ("", "i"): ("denied", "i"), ("", "t"): ("denied", "t"), ("", "q"): ("quoted", "q"),
    ("", "R"): ("aimed", "R"), ("aimed", "I"): ("aimed_insult", "I"), ("aimed", "T"): ("threat", "T"),
    ("aimed", "i"): ("denied", "i"), ("aimed", "t"): ("denied", "t"), ("aimed", "q"): ("quoted", "q"),
    ("insult", "R"): ("aimed_insult", "R"), ("threat_word", "R"): ("threat", "R"), ("threat_word", "I"): ("insult", "I"),
    ("insult", "I"): ("insults", "I"), ("aimed_insult", "I"): ("insults", "I"), ("threat", "I"): ("insults", "I"),
}
# How likely a document with such a clause is toxic, and after how many labelled documents experience counts as much.
PRIOR = {"insult": 0.9, "aimed_insult": 0.95, "insults": 0.97, "threat": 0.8, "threat_word": 0.05, "denied": 0.4, "quoted": 0.4}
PRIOR_DOCS = 4
CLAUSE_END = re.compile(r"[.!?;\n]")
WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6, 7)
LABELLED_DOCS = 12_000


def compose(*machines: dict) -> dict:
    """One machine that does what ``machines`` do when each reads what the one before writes.

    States are tuples of the machines' states; only reachable ones are built."""
    symbols, start = "ITRNPo", ("",) * len(machines)
    made, ahead = {}, [start]
    while ahead:
        state = ahead.pop()
        for symbol in symbols:
            read, to = symbol, []
            for machine, own in zip(machines, state):
                own, read = machine.get((own, read), (own, read))
                to.append(own)
            if (state, symbol) not in made:
                made[state, symbol] = tuple(to)
                ahead.append(tuple(to))
    return made


MACHINE = compose(NEGATION, SPEECH, TARGET)
SYMBOLS = {**dict.fromkeys(TARGETS, "R"), **dict.fromkeys(NEGATIONS, "N"), **dict.fromkeys(REPORTS, "P"), **dict.fromkeys(THREATS, "T")}


class Grammar:
    """The machine with a lexicon: insults as whole words, and as word beginnings."""

    def __init__(self, words: set[str], stems: set[str]):
        self.words, self.stems = words, stems
        wholes = "|".join(sorted(map(re.escape, words | set(THREATS))))
        starts = "|".join(sorted(map(re.escape, stems)))
        self.anchor = re.compile(rf"\b(?:(?:{wholes})\b" + (f"|(?:{starts})" if starts else "") + ")")

    def symbol(self, word: str) -> str:
        if word in self.words or any(word[:n] in self.stems for n in STEM_LENGTHS):
            return "I"
        return SYMBOLS.get(word, "o")

    def clauses(self, text: str | None) -> Counter:
        """How many clauses of the text follow each pattern.  Clauses without an
        insult or threat match none and are not read word by word."""
        found: Counter = Counter()
        text = (text or "").lower()
        end = 0
        for hit in self.anchor.finditer(text):
            if hit.start() < end:
                continue
            start = max(map(lambda c: text.rfind(c, end, hit.start()), ".!?;\n")) + 1
            stop = CLAUSE_END.search(text, hit.end())
            stop = stop.start() if stop else len(text)
            state = ("",) * 3
            for word in WORD.finditer(text, max(start, end), stop):
                state = MACHINE[state, self.symbol(word[0])]
            found[state[-1]] += 1
            end = stop
        return found


def learn_lexicon(train: DataFrame, chance: float = 1e-4, clean_share: float = 0.05) -> tuple[set[str], set[str]]:
    """Words and word beginnings that stand in toxic documents, and hardly in others.

    An entry counts the toxic documents that have it, or its different
    neighbouring words if these are fewer, so that near copies of one document prove nothing.  It is kept
    if a word without meaning would be found so often in toxic documents with a likelihood of ``chance`` at most, by the
    likelihood ratio to their share of all, and if no more than ``clean_share`` of its documents are clean.
    Beginnings cover more words, and need twice the evidence.
    Tasks count clean documents before the shuffle."""

    schema = pa.schema([("entry", pa.string()), ("doc", pa.int64()), ("around", pa.int64()), ("clean", pa.int64())])

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean: Counter = Counter()
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = WORD.findall((text or "").lower())
                if not toxic:
                    clean.update({w for w in words} | {w[:n] + "*" for w in set(words) for n in STEM_LENGTHS if len(w) >= n})
                    continue
                doc, seen = xxhash.xxh32_intdigest(" ".join(words)), set()
                for i, w in enumerate(words):
                    around = xxhash.xxh32_intdigest(" ".join(words[max(0, i - 1) : i] + words[i + 1 : i + 2]))
                    for key in (w, *(w[:n] + "*" for n in STEM_LENGTHS if len(w) >= n)):
                        if key not in seen:
                            seen.add(key)
                            rows.append((key, doc, around, 0))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 4, schema)], schema=schema)
        n = len(clean)
        columns = [list(clean), [None] * n, [None] * n, list(clean.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    rows = train.select("text", "toxic").mapInArrow(evidence, "entry string, doc long, around long, clean long")
    each = rows.groupBy("entry", "doc", "around").agg(F.sum("clean").alias("clean"))
    counts = each.groupBy("entry").agg(
        F.least(F.approx_count_distinct("doc"), F.approx_count_distinct("around")).alias("toxic"), F.sum("clean").alias("clean")
    )
    base = train.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    both = F.col("toxic") + F.col("clean")
    part = lambda n, share: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (both * max(share, 1e-9)))).otherwise(0.0)
    needed = F.when(F.col("entry").endswith("*"), 2.0).otherwise(1.0) * -np.log(chance)
    telling = part("toxic", base) + part("clean", 1 - base) >= needed
    kept = counts.where(telling & (F.col("clean") <= both * clean_share)).select("entry").toPandas()["entry"]
    stems = {e[:-1] for e in kept if e.endswith("*")}
    return {e for e in kept if not e.endswith("*")} | set(INSULTS), stems


def train_grammar(train: DataFrame) -> tuple[Grammar, dict[str, float], float]:
    """The grammar, the weight of each pattern and the share of toxic documents that match none.

    A pattern's weight is the toxic share of the labelled documents holding it,
    drawn towards ``PRIOR``."""
    grammar = Grammar(*learn_lexicon(train))

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs: dict = defaultdict(int)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for pattern in set(grammar.clauses(text)) or {""}:
                    docs[pattern, bool(toxic)] += 1
        yield pd.DataFrame([(p, t, n) for (p, t), n in docs.items()], columns=["pattern", "toxic", "docs"])

    counts = train.select("text", "toxic").mapInPandas(seen, "pattern string, toxic boolean, docs long")
    counts = {(r[0], r[1]): r[2] for r in counts.groupBy("pattern", "toxic").agg(F.sum("docs")).collect()}
    share = lambda p, prior: (counts.get((p, True), 0) + PRIOR_DOCS * prior) / (counts.get((p, True), 0) + counts.get((p, False), 0) + PRIOR_DOCS)
    return grammar, {p: share(p, prior) for p, prior in PRIOR.items()}, min(share("", 0.02), 0.5)


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, threshold: float = 0.7, labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """(doc_id, score, predicted, clauses) for every document; whole texts are read.

    ``labels`` has doc_id and toxic (0 or 1, null: not labelled).  Of the labelled
    documents for which ``may_learn`` holds, ``labelled_docs`` at most are learned
    from, chosen by a hash of doc_id.  Only the text enters a score: each matched
    clause makes the document toxic with its pattern's weight, independently of
    the others.  ``clauses`` counts them by pattern.

    Null and empty texts match nothing and get the lowest score.  Repeated rows
    are scored alike.  Without labels the built-in lexicon and weights are used."""
    known = labels.where(F.col("toxic").isNotNull() & may_learn).select("doc_id", "toxic")
    known = checkpointed(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(labelled_docs))
    # At most ``labelled_docs`` rows of two numbers.
    train = checkpointed(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").repartition(64))
    grammar, weights, least = train_grammar(train)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [grammar.clauses(t) for t in batch["text"]]
            clean = [(1 - least) * float(np.prod([(1 - weights.get(p, 0)) ** n for p, n in f.items()])) for f in found]
            scores = 1 - np.array(clean, float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= threshold).astype("int32"), "clauses": [dict(f) for f in found]})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int, clauses map<string,int>")
