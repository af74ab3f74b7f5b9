"""Patient history, published models and study data against plain Python, on the odd tables and on made-up rows."""

import datetime as dt
import hmac
import itertools
import json
import re
from collections import Counter, defaultdict

import bruteforce as bf
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bundlelake import jobs
from bundlelake.plans import conditions as cond
from bundlelake.plans import history, publish, studies
from bundlelake.sources import load
from bundlelake.sources.tables import run_dir

ASIDE = (5, 8, 12, 24, 25, 27)  # name, sex, marital status, city, state and postal code in the patients model


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def raw(folder):
    t = pq.read_table(f"{folder}/bronze_bundles.parquet", columns=["source_file", "json_string"])
    return list(zip(*(t.column(c).to_pylist() for c in t.column_names)))


@pytest.fixture(scope="module")
def models(raw):
    return bf.patients(raw), bf.conditions(raw)


def export_time(doc):
    text = doc.get("timestamp") if isinstance(doc, dict) else None
    m = isinstance(text, str) and re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d:\d\d)", text)
    try:
        return m and dt.datetime.fromisoformat(m[1] + (m[2] or "")[:7] + m[3]).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def expected_history(raw):
    by_time = defaultdict(list)
    for source, text in raw:
        if at := export_time(bf.loads(text, allow_duplicates=True)):
            by_time[at].append((source, text))
    states = defaultdict(dict)
    for at, rows in by_time.items():
        for pid, row in bf.patients(rows).items():
            if pid is not None:
                states[pid][at] = tuple(row[i] for i in ASIDE)
    found = set()
    for pid, seen in states.items():
        runs = [(s, next(times)) for s, times in itertools.groupby(sorted(seen), key=seen.get)]
        found |= {(pid, *s, at, after) for (s, at), after in zip(runs, [at for _, at in runs[1:]] + [None])}
    return found


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_history_with_new_files(spark, folder, raw):
    work = run_dir(spark, "test-history")
    got = rows_of(jobs.patient_history(spark, folder, work))
    loaded = [tuple(r) for r in spark.read.parquet(f"{work}/raw").select("source_file", "json_string").collect()]
    assert loaded and got == Counter(expected_history(raw + loaded))
    undated = {r[0] for r in spark.read.parquet(f"{work}/patient-history/undated").select("source_file").collect()}
    assert undated == {s for s, t in raw + loaded if not export_time(bf.loads(t, allow_duplicates=True))}
    assert rows_of(jobs.patient_history(spark, folder, work)) == got


def bundle(pid, day, name, city="X"):
    patient = {"resourceType": "Patient", "name": [{"family": name}], "identifier": [{}], "extension": [{}], "address": [{"city": city}]}
    stamp = f"2026-01-{day:02}T00:00:00.1234567+01:00" if day else "2026-01-01"
    return json.dumps({"resourceType": "Bundle", "timestamp": stamp, "entry": [{"fullUrl": pid, "resource": patient}]})


def test_history_is_the_same_in_any_order(spark):
    rows = [(f"f{i}", bundle("p", day, name), None) for i, (day, name) in enumerate([(1, "A"), (2, "A"), (3, "B"), (4, "A"), (5, "A"), (5, "a"), (9, "B"), (0, "Z")])]
    rows += [("q", bundle("q", 3, "Q"), None), rows[2]]
    want = Counter(expected_history([r[:2] for r in rows]))
    assert len(want) == 5
    for order in ([range(10)], [[6, 3], [0, 4, 7], [8, 2], [1, 5, 9]], [[2], [1], [0], [3, 4, 5], [6, 7, 8, 9]]):
        work = run_dir(spark, "test-order")
        for batch, part in enumerate(order):
            history.update_history(spark, spark.createDataFrame([rows[i] for i in part], load.RAW_SCHEMA), work, batch)
        assert rows_of(history.read_history(spark, work)) == want
    # The last batch did not touch q.
    assert {r.patient_id for r in spark.read.parquet(f"{work}/history/batch=3").collect()} == {"p"}


def test_published_models(spark, folder, models):
    patients, conditions = models
    work = run_dir(spark, "test-models")
    got = {r[0]: tuple(r)[1:] for r in jobs.publish_report_model(spark, folder, work=work).collect()}
    ids, used = set(patients) - {None}, {c[1] for c in conditions} - {None}
    assert got == {
        "stg_patients": (len(patients), int(None in patients), len(ids), len(ids - used)),
        "stg_condition": (len(conditions), sum(c[1] is None for c in conditions), len(used), len(used - ids)),
    }
    for name in publish.TABLES:
        spark.sql(f"DROP TABLE {name}")
    publish.open_models(spark, f"{work}/models")
    assert rows_of(spark.table("stg_patients")) == rows_of(jobs.read_patients_as_role(spark, folder))
    assert spark.table("stg_condition").count() == len(conditions)
    # A patient id with two patients stops the publication and leaves the last version.
    twice = jobs.build_patients(spark, folder)
    with pytest.raises(ValueError, match="has 2 patients"):
        publish.publish_models(twice.union(twice), jobs.build_conditions(spark, folder), *jobs._mask_config(spark, folder), "PUBLIC", f"{work}/models")
    publish.open_models(spark, f"{work}/models")
    assert spark.table("stg_patients").count() == len(patients)


@pytest.mark.parametrize("secret", ["s", "é" * 40])
def test_extract_without_identities(spark, folder, models, secret):
    patients, conditions = models
    want = Counter()
    for c in conditions:
        if c[1] is not None and (p := patients.get(c[1])):
            told = p[13] and p[13] > dt.date(1936, 12, 31)
            key = hmac.digest(secret.encode(), c[1].encode(), "sha256").hex()
            want[key, p[8], p[10], p[25], told and p[13].year or None, c[2], c[3], c[6].year if told and c[6] else None] += 1
    assert rows_of(jobs.deidentified_conditions(spark, folder, secret=secret)) == want


def months(a, b):
    return range(a.year * 12 + a.month - 1, b.year * 12 + b.month)


def active(patients, conditions, until):
    held = defaultdict(set)
    for c in conditions:
        if c[1] is None or c[1] not in patients or c[2] is None or c[6] is None:
            continue
        end = min([d for d in (c[7], patients[c[1]][18]) if d], default=until)
        if end >= c[6]:
            for m in months(c[6], min(end, until)) if c[6] <= until else ():
                held[m, c[2]].add(c[1])
    return Counter((dt.date(m // 12, m % 12 + 1, 1), code, len(ids), len(ids - held.get((m - 1, code), set()))) for (m, code), ids in list(held.items()))


def test_active_conditions(spark, folder, models):
    patients, conditions = models
    assert rows_of(jobs.active_conditions_by_month(spark, folder)) == active(patients, conditions, dt.date(2026, 12, 31))


def test_episodes_that_touch_and_overlap(spark):
    day = lambda m, d=15: dt.date(2020, m, d)
    rows = [("a", "x", day(1), day(3)), ("a", "x", day(2), day(2)), ("a", "x", day(4), day(4)), ("a", "x", day(7), None), ("b", "x", day(3), day(2)), ("b", "x", day(8), day(12)), ("b", "x", day(11), None), ("c", "x", day(1), None), ("a", None, day(1), None)]
    conditions = [(None, p, c, None, None, None, start, end, None, None, 1) for p, c, start, end in rows]
    patients = {"a": day(10), "b": None}
    frame = spark.createDataFrame(list(patients.items()), "patient_id string, patient_death_dt date")
    got = studies.active_conditions_by_month(frame, spark.createDataFrame(conditions, cond.CONDITION_SCHEMA), dt.date(2020, 11, 20))
    assert rows_of(got) == active({p: [None] * 18 + [d] for p, d in patients.items()}, conditions, dt.date(2020, 11, 20))


@pytest.mark.parametrize("percent", [1.0, 7.5])
def test_pairs_of_conditions(spark, folder, models, percent):
    codes = defaultdict(set)
    for c in models[1]:
        if c[1] is not None and c[2] is not None:
            codes[c[1]].add(c[2])
    single = Counter(c for s in codes.values() for c in s)
    pairs = Counter(p for s in codes.values() for p in itertools.combinations(sorted(s, key=str.encode), 2))
    want = {(a, b): (single[a], single[b], k, k * len(codes) / (single[a] * single[b])) for (a, b), k in pairs.items() if 100 * k >= percent * len(codes)}
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.co_occurring_conditions(spark, folder, percent).collect()}
    assert want and got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
