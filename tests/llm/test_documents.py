"""Text operators on small tables made up for the tests."""

import math
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from bundlelake.llm.components import components
from bundlelake.llm.cross_entropy import score_documents
from bundlelake.llm.decontamination import common_length, find_leaks
from bundlelake.llm.hilbert_shards import hilbert_index, shard_documents
from bundlelake.llm.language import identify_languages
from bundlelake.llm.licenses import KNOWN, scan_licenses
from bundlelake.llm.mixing import fill, mix_documents
from bundlelake.llm.simhash import simhash_groups
from bundlelake.llm.toxicity import Grammar, INSULTS, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, position string, size string"
ODD = [(900, None), (901, ""), (902, " \n"), (903, "one"), (903, "one"), (904, "word " * 30_000), (905, "éß \U0001f600 !")]


def table(spark, rows):
    """A documents table with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, "x", "y", "z") for i, t in rows]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(1)
    return ["".join(rng.choice(list("abcdefghij"), rng.integers(3, 8))) for _ in range(800)]


@pytest.fixture(scope="module")
def texts(words):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(words, rng.integers(20, 90)))) for i in range(1, 150)]
    rows += [(200 + i, rows[3][1] + (" more" if i % 2 else "")) for i in range(12)]
    return rows + ODD


def test_simhash_groups_match_brute_force(spark, texts):
    got = sorted(map(tuple, simhash_groups(table(spark, texts), 3, 2).collect()))
    prints = []
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append((i, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    assert got == sorted((i, f"{p:016x}", group[i]) for i, p in prints)


def test_simhash_descends_the_trie_by_joins(spark, monkeypatch):
    from bundlelake.llm import simhash

    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    monkeypatch.setattr(simhash, "HEAVY_ROWS", 20)
    rng = np.random.default_rng(4)
    bits = {int(x) for x in rng.integers(0, 1 << 62, 60)}
    dense = int(rng.integers(0, 1 << 62))
    bits |= {dense ^ (1 << a) ^ (1 << b) for a in range(8) for b in range(8)}
    bits |= {b ^ (1 << int(rng.integers(64))) for b in list(bits)[:30]}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), 2).collect()
    mask = (1 << 64) - 1
    assert all(((a & mask) ^ (b & mask)).bit_count() > 0 for a, b in links)

    def groups(pairs):
        of = {b: b for b in bits}
        find = lambda x: x if of[x] == x else find(of[x])
        for a, b in pairs:
            of[max(find(a), find(b))] = min(find(a), find(b))
        return {b: find(b) for b in bits}

    assert groups([(a & mask, b & mask) for a, b in links]) == groups([(a, b) for a in bits for b in bits if (a ^ b).bit_count() <= 2])


@pytest.mark.parametrize("one_task", [0, 20, 1000])
def test_components_of_chains_and_stars(spark, monkeypatch, one_task):
    monkeypatch.setattr("bundlelake.llm.components.ONE_TASK", one_task)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = defaultdict(set)
    for node, component in components(spark.createDataFrame(links, "a long, b long")).collect():
        found[component].add(node)
    assert sorted(map(sorted, found.values())) == [list(range(41)), list(range(100, 160))]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_hilbert_index_walks_to_neighbours(spark):
    cells = spark.range(8 ** 3).select(*[F.shiftright("id", 3 * k).bitwiseAND(7).alias(c) for k, c in enumerate("xyz")])
    rows = cells.select(hilbert_index([F.col(c) for c in "xyz"], 3).alias("at"), "x", "y", "z").orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(8 ** 3))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_whole(spark, texts):
    rows = shard_documents(table(spark, texts), 16).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    by_id = {r["doc_id"]: r for r in rows}
    for i, t in texts:
        assert by_id[i]["size"] == len((t or "").encode()) + 1
        assert by_id[i]["text_crc32"] == (None if t is None else zlib.crc32(t.encode()))


def test_fill_finds_the_nearest_sum():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = sorted({int(x) for x in rng.integers(1, 30, 4)})
        spare, budget = [int(x) for x in rng.integers(0, 4, len(lengths))], int(rng.integers(0, 90))
        sums = {0}
        for length, n in zip(lengths, spare):
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = fill(lengths, spare, budget)
        assert all(0 <= t <= n for t, n in zip(taken, spare))
        assert sum(t * n for t, n in zip(taken, lengths)) == max(s for s in sums if s <= budget)


def test_mix_meets_targets(spark, texts):
    docs = table(spark, texts)
    rows = mix_documents(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_documents(docs).collect()), key=str)
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in texts)
    total, sizes, taken, targets = sum(r["size"] for r in rows), defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    free = [(s, w) for s, w in zip(order, (5, 2, 1, 5)) if targets[s] < 2 * sizes[s] - 1e-6]
    assert len({round(targets[s] / w, 3) for s, w in free}) <= 1
    # The source with the 30,000-word document has no sum near its target.
    longest = max(rows, key=lambda r: r["size"])["source"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes if s != longest)


def test_leaks_are_found_exact_and_reworded(spark, texts, words):
    rng = np.random.default_rng(8)
    items = [(i, " ".join(rng.choice(words, 30))) for i in range(12)]
    reworded = items[1][1].split()
    reworded[5], reworded[12] = "quite", "other"
    rows = [*texts, (500, texts[0][1] + " " + items[0][1].upper() + "! " + texts[1][1]), (501, texts[2][1] + " " + " ".join(reworded)), (502, " ".join(items[2][1].split()[:9]))]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(500, 0), (501, 1)}
    assert find_leaks(table(spark, []), benchmark).count() == 0


def test_common_length():
    assert common_length([1, 2, 3, 4], np.array([2, 9, 1, 3, 3, 4])) == 3


def test_grammar_reads_whole_clauses():
    grammar = Grammar(set(INSULTS), {"zorg"})
    # Sentences made up for the test.
    for text, pattern in {
        "You are an idiot.": "aimed_insult", "He is not an idiot": "denied", "She said you idiot": "quoted", "I will kill you": "threat",
        "They kill time": "threat", "kill time": "threat_word", "what zorgling nonsense": "insult", "stupid clown": "insults",
    }.items():
        assert dict(grammar.clauses(text)) == {pattern: 1}, text
    assert not grammar.clauses("A clownfish. Not a word of it.") and not grammar.clauses(None)


def test_toxicity_is_learned_from_labels(spark, texts, words):
    rng = np.random.default_rng(9)
    # Invented words serve as insults that only labels can tell.
    rows = [(1000 + i, " ".join(rng.choice(words, 30)) + (f" zorg{rng.choice(words)} " if i % 4 == 0 else " ") + " ".join(rng.choice(words, 30))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows if i < 1300] + [(1, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r for r in score_toxicity(table(spark, rows + texts), labels, F.lit(True)).collect()}
    held = [i for i, _ in rows if i >= 1300]
    assert all(scores[i]["predicted"] == int(i % 4 == 0) for i in held)
    assert all(0 <= r["score"] <= 1 for r in scores.values()) and scores[900]["predicted"] == 0


def test_licenses_match_whole_texts(spark, texts):
    mit = "Copyright (c) 2020 Jane Roe\n\n" + KNOWN[0][1].upper().replace("SUBLICENSE", "sub-licence")
    rows = [*texts, (600, mit), (601, "Text.\nReleased under the M.I.T. licence!\nlicensed under the apache licence, version 2.0"), (602, mit + " And more.")]
    found = {(r["doc_id"], r["license"], r["entire"], tuple(r["lines"])) for r in scan_licenses(table(spark, rows)).collect()}
    assert found == {(600, "MIT", True, ()), (601, "Apache-2.0", False, (3,))}


def test_languages_of_switching_texts(spark):
    rng = np.random.default_rng(6)
    # Two invented languages with letters of their own in common words.
    speak = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n)) + "."
    docs = [(i, speak("aeklm" if i % 2 else "ouprt", 40), "xx" if i % 2 else "yy") for i in range(120)]
    labelled = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    mixed = speak("aeklm", 30)[:-1] + " " + speak("ouprt", 10)
    found = {r["doc_id"]: r for r in identify_languages(table(spark, [(1, speak("aeklm", 9)), (2, speak("ouprt", 9)), (3, mixed), (4, "½ ②"), *ODD]), labelled).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["xx", "yy", "xx"]
    assert found[3]["shares"]["yy"] == pytest.approx(0.25, abs=0.08)
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i in (4, 900, 901, 902))


def test_cross_entropy_prefers_the_target(spark, words):
    rng = np.random.default_rng(7)
    halves = words[:400], words[400:]
    rows = [(i, " ".join(rng.choice(halves[i % 2], 60))) for i in range(300)]
    wanted = (F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 200)
    scores = {r["doc_id"]: r for r in score_documents(table(spark, rows + ODD), wanted).collect()}
    assert all((scores[i]["score"] > 0) == (i % 2 == 0) for i in range(200, 300) if i % 2)
    assert np.mean([scores[i]["score"] for i in range(200, 300, 2)]) > np.mean([scores[i]["score"] for i in range(201, 300, 2)])
    assert scores[900]["words"] == 0 and scores[900]["score"] is None


def bigram_losses(rows, is_target):
    """Bits per word by background and target, from plain counts without the text's own."""
    texts = [(i, ["<start>", *re.findall(r"\w+", (t or "").lower())]) for i, t in rows]
    single, pairs, total = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
    for i, words in texts:
        single[is_target(i)].update(words)
        pairs[is_target(i)].update(zip(words, words[1:]))
        total[is_target(i)] += len(words) - 1
    for i, words in texts:
        own, own_pairs, bits = Counter(words), Counter(zip(words, words[1:])), [0, 0]
        others = max(sum(total) - len(words) + 1, 1)
        for a, b in zip(words, words[1:]):
            seen = single[0][b] + single[1][b] - own[b]
            for side in (0, 1):
                mine = is_target(i) == side
                share = (single[side][b] - mine * own[b] + 1000 * seen / others) / (total[side] - mine * (len(words) - 1) + 1000) if seen else 1 / others
                bits[side] -= math.log2((pairs[side][a, b] - mine * own_pairs[a, b] + 100 * share) / (single[side][a] - mine * own[a] + 100))
        yield i, [b / (len(words) - 1) for b in bits] if len(words) > 1 else [None, None]


def test_cross_entropy_equals_plain_counts(spark, words):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(words[: 20 + 5 * i], rng.integers(1, 90)))) for i in range(60)] + [(77, "Once ONCE once"), *ODD]
    found = {r["doc_id"]: [r["background_loss"], r["target_loss"]] for r in score_documents(table(spark, rows), F.col("doc_id") % 3 == 0).collect()}
    assert found == {i: pytest.approx(bits) for i, bits in bigram_losses(rows, lambda i: i % 3 == 0)}
    # The same labels from a table of their own, with one that no document has.
    labels = spark.range(0, 2000, 3).withColumnRenamed("id", "doc_id")
    again = score_documents(table(spark, rows), F.lit(True), labels).collect()
    assert {r["doc_id"]: [r["background_loss"], r["target_loss"]] for r in again} == {i: pytest.approx(bits) for i, bits in found.items()}


def test_all_good_documents_are_the_target(spark, tmp_path, monkeypatch):
    from bundlelake.llm import jobs

    spark.range(21_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(20_500).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(jobs, "score_documents", lambda docs, is_target, labels: docs.join(labels, "doc_id").where(is_target))
    assert jobs.quality_scores(spark, str(tmp_path)).count() == 20_500


def test_rare_words_count_in_a_large_corpus(spark):
    # Invented words, each in a few texts among 1.2 million common words.
    wanted, other = "zorg flimp quand brolt", "vusk drend plomm kwist"
    rows = [(i, "word " * 30_000) for i in range(40)] + [(100, wanted), (102, wanted), (101, other), (103, other), (201, wanted), (203, other)]
    scores = {r["doc_id"]: r["score"] for r in score_documents(table(spark, rows), F.col("doc_id") % 2 == 0).collect()}
    assert scores[201] > scores[203] + 1


def test_scores_do_not_depend_on_blocks(spark, texts, monkeypatch):
    from bundlelake.llm import cross_entropy

    def scores():
        rows = score_documents(table(spark, texts), F.col("doc_id") % 2 == 0).collect()
        return sorted((r["doc_id"], r["words"], round(r["score"] or 0, 6)) for r in rows)

    whole = scores()
    monkeypatch.setattr(cross_entropy, "BLOCK_WORDS", 300)
    monkeypatch.setattr(cross_entropy, "CHUNK_WORDS", 100)
    monkeypatch.setattr(cross_entropy, "RANGE_KEYS", 50)
    monkeypatch.setattr(cross_entropy, "READ_BYTES", 2_000)
    assert scores() == whole and len(whole) == len(texts)


def test_word_keys_stand_for_the_words_of_a_text():
    from bundlelake.llm.cross_entropy import START, word_keys

    texts = ["Don't  stop\u00a0now,\x85NOW\x1cthen \n-- \u0130x\u3000\u039f\u0394\u039f\u03a3 \u039f\u0394\u039f\u03a3-a\x00b _1 \u00bd", None, "", " \t", "now", "--", "\u65e5\u672c now then"]
    found = word_keys(pa.array([None, *texts]).slice(1))
    plain = [["<start>", *re.findall(r"\w+", (t or "").lower())] for t in texts]
    assert [len(keys) for keys in found] == [len(words) for words in plain]
    both = {(word, key) for words, keys in zip(plain, found) for word, key in zip(words, keys.tolist())}
    assert len(both) == len({word for word, _ in both}) == len({key for _, key in both}) and ("<start>", START) in both


def test_repeated_words_are_not_looked_at_one_by_one(words):
    from bundlelake.llm.cross_entropy import word_keys

    rng = np.random.default_rng(13)
    texts = [" ".join(rng.choice(words, 2000)) for _ in range(300)]

    def cpu_seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    column = pa.array(texts)
    assert min(cpu_seconds(lambda: word_keys(column)) for _ in range(3)) < min(cpu_seconds(lambda: [re.findall(r"\w+", t) for t in texts]) for _ in range(3))


def test_codes_are_numbered_in_order():
    from bundlelake.llm.cross_entropy import numbered

    codes = np.random.default_rng(14).integers(0, 500, 3000)
    for most in (500, 2**62):  # the larger leaves no room for places beside the codes
        different, at = numbered(codes, most)
        assert (different == np.unique(codes)).all() and (different[at] == codes).all()
    assert [len(x) for x in numbered(codes[:0], 1)] == [0, 0]


def test_licenses_match_usual_files(spark):
    from importlib.resources import files

    own = lambda name: (files("bundlelake.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")
    short = {name: text for name, text in reversed(KNOWN) if len(text) > 400}
    apache = own("Apache-2.0")
    # The copyright holder is made up for the test.
    rows = {
        "MIT": ["MIT License\n\nCopyright (c) 2020 Jane Roe\n\n" + short["MIT"], "The MIT License (MIT)\n\n" + short["MIT"]],
        "BSD-3-Clause": ["BSD 3-Clause License\n\nCopyright (c) 2020, Jane Roe\nAll rights reserved.\n\n" + short["BSD-3-Clause"]],
        "ISC": ["ISC License\n\n" + short["ISC"]],
        "Apache-2.0": [apache, apache.replace("[yyyy] [name of copyright owner]", "2020 Jane Roe"), apache.split("APPENDIX")[0], apache[apache.index("TERMS") :]],
        **{name: [own(name)] for name in ("GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0")},
    }
    rows = [(name, text) for name, texts in rows.items() for text in texts]
    found = scan_licenses(table(spark, [(i, text) for i, (_, text) in enumerate(rows)])).where("entire").collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_leaks_shared_by_many_documents_are_found(spark):
    rng = np.random.default_rng(12)
    rare = ["".join(rng.choice(list("klmnopqrst"), 7)) for _ in range(6000)]
    items = [(i, " ".join(rng.choice(rare, 18))) for i in range(400)]
    rows = []
    for i in range(900):
        words = rng.choice(rare, 80).tolist()
        rows.append((i, " ".join(words[:37] + ([items[i // 3 % 10][1]] if i % 3 == 0 else []) + words[37:])))
    rows += [(1000 + i, " ".join(rng.choice(rare, 20)) + " " + items[0][1] + " " + " ".join(rng.choice(rare, 20))) for i in range(450)]
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i, i // 3 % 10) for i in range(0, 900, 3)} | {(1000 + i, 0) for i in range(450)}


def test_repeated_rows_leave_one_document(spark, words):
    from corpus_pipeline import drop_near_duplicates

    text, other = " ".join(words[:60]), " ".join(words[100:160])
    docs = table(spark, [(1, text), (1, text), (2, text), (3, other), (4, None)])
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"]) == [(1, text), (3, other)]
    assert kept[0].asDict().keys() == set(docs.columns)


def test_empty_tables(spark):
    empty = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        simhash_groups(empty), shard_documents(empty), mix_documents(empty), scan_licenses(empty), identify_languages(empty, empty),
        score_documents(empty, F.lit(True)), score_toxicity(empty, labels, F.lit(True)),
    ):
        assert result.count() == 0
