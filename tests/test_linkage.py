"""Linked patients against a comparison of all pairs, on records made up with misspellings, moves and new surnames."""

import datetime as dt
import random

import pytest

from bundlelake import jobs
from bundlelake.operators.groups import connected
from bundlelake.plans import linkage

NAMES = list(linkage.FACTS.values())


def near(a, b):
    if not a or not b:
        return False
    if a == b:
        return True
    if min(len(a), len(b)) < 4 or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def expected(rows):
    rows = {r[0]: [x.strip(" ") if isinstance(x, str) else x for x in r[1:]] for r in rows if r[0] is not None}
    person = {i: i for i in rows}

    def top(i):
        while person[i] != i:
            i = person[i]
        return i

    for i, (first, last, maiden, line, postal, birth) in rows.items():
        for j, (first2, last2, maiden2, line2, postal2, birth2) in rows.items():
            same = near(last, last2) + near(maiden, maiden2) + (near(line, line2) and near(postal, postal2)) + (birth is not None and birth == birth2)
            if i < j and near(first, first2) and same >= 3:
                a, b = sorted((top(i), top(j)))
                person[b] = a
    tops = [top(i) for i in rows]
    return {(i, top(i), tops.count(top(i))) for i in rows}


def misspelt(rng, text):
    i = rng.randrange(len(text))
    return rng.choice([text[:i] + text[i + 1 :], text[:i] + "é" + text[i:], text[:i] + "X" + text[i + 1 :]])


@pytest.mark.parametrize("piece", [3, 500])
def test_people_match_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(linkage, "PIECE", piece)
    rng = random.Random(piece)
    pick = lambda *values: rng.choice(values)
    rows = []
    for k in range(60):
        facts = [pick("ANNA", "BO", "CAROLA", "DMITRI"), pick("MEIER", "LI", "OKAFOR"), pick("SMITH", "ROSSI", "XU"), f"{k % 9} LONG ROAD", pick("12345", "999"), dt.date(1980, 1, 1 + k % 3)]
        for _ in range(rng.randrange(1, 4)):
            copy = list(facts)
            for i in rng.sample(range(6), rng.randrange(0, 3)):
                copy[i] = pick(None, dt.date(1999, 9, 9)) if i == 5 else pick(None, "", " " + copy[i] + " ", "ELSEWHERE", misspelt(rng, copy[i]), misspelt(rng, copy[i]))
            rows.append((f"p{len(rows):03}", *copy))
    rows += [(f"t{i}", *rows[0][1:]) for i in range(30)] + [(None, *rows[0][1:]), ("none", *[None] * 6)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'patient_birth_dt' else 'string'}" for c in ("patient_id", *NAMES)))
    got = {tuple(r) for r in linkage.linked_patients(frame).collect()}
    assert got == expected(rows) and 20 < len({r[1] for r in got}) < len(got) - 40


def test_people_of_the_tables(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in jobs.build_patients(spark, folder).select("patient_id", *NAMES).collect()]
    assert {tuple(r) for r in jobs.linked_patients(spark, folder).collect()} == expected(rows)


def test_chains_are_one_group(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(99, 50 + i) for i in range(5)]
    got = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 50 for i in (99, *range(50, 55))}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
