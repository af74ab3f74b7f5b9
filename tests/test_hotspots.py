"""Neighbourhoods of patients against all pairs, with boxes split as often as it takes and not at all."""

import math
import random
from collections import Counter, defaultdict

import bruteforce as bf
import pyarrow.parquet as pq
import pytest

from bundlelake import jobs


def distance(a, b):
    (la, oa), (lb, ob) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected(places, codes, km):
    """(code, patient) -> (near cases, near patients, relative risk), by all pairs."""
    total = Counter(c for p in places for c in codes[p])
    out = {}
    for p, at in places.items():
        near = [q for q, there in places.items() if distance(at, there) <= km]
        for c in codes[p]:
            cases = sum(c in codes[q] for q in near)
            out[c, p] = cases, len(near), cases / len(near) / (total[c] / len(places))
    return out


def found(df):
    rows = df.collect()
    assert len({(r.condition_cd, r.patient_id) for r in rows}) == len(rows)
    return {(r.condition_cd, r.patient_id): (r.near_cases, r.near_patients, pytest.approx(r.relative_risk)) for r in rows}


def test_hotspots_of_the_models(spark, data_root):
    t = pq.read_table(f"{data_root}/odd/bronze_bundles.parquet", columns=["source_file", "json_string"])
    raw = list(zip(*(t.column(c).to_pylist() for c in t.column_names)))
    inside = lambda lat, lon: lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180
    places = {p: row[28:30] for p, row in bf.patients(raw).items() if p is not None and inside(*row[28:30])}
    codes = defaultdict(set)
    for c in bf.conditions(raw):
        if c[2] is not None:
            codes[c[1]].add(c[2])
    want = expected(places, codes, 25)
    assert want and found(jobs.condition_hotspots(spark, f"{data_root}/odd")) == want
