"""Erasing a patient, and the fields that feeds send, against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import bruteforce as bf
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bundlelake import jobs
from bundlelake.plans import fields
from bundlelake.sources import erasure, load
from bundlelake.sources.tables import run_dir


def without(doc, pid):
    """(whether anything is left, what is left)"""

    def bundle(b):
        if not isinstance(b, dict) or not isinstance(b.get("entry"), list):
            return True, b
        url = lambda e: bf.string(bf.get(e, "fullUrl"))
        if any(url(e) == pid for e in b["entry"]) and not any(bf.is_patient(e) and url(e) not in (None, pid) for e in b["entry"]):
            return False, None
        return True, b | {"entry": [e for e in b["entry"] if url(e) != pid and bf.string(bf.get(e, "resource", "subject", "reference")) != pid]}

    if not isinstance(doc, list):
        return bundle(doc)
    left = [b for stays, b in map(bundle, doc) if stays]
    return bool(left) or not doc, left


def expected(rows, pid):
    after = [(s, *without(bf.loads(t, allow_duplicates=True), pid), at) for s, t, at in rows]
    return Counter((s, bf.canonical(doc), at) for s, stays, doc, at in after if stays)


def found(df):
    return Counter((s, bf.canonical(bf.loads(t)), at) for s, t, at in df.select("source_file", F.to_json("json_string"), "loaded_at").collect())


def raw_rows(folder):
    t = pq.read_table(f"{folder}/bronze_bundles.parquet", columns=["source_file", "json_string", "loaded_at"])
    return [(s, j, at.replace(tzinfo=None)) for s, j, at in zip(*(t.column(c).to_pylist() for c in t.column_names))]


def test_erased_patient(spark, data_root):
    folder, work = f"{data_root}/odd", run_dir(spark, "test-erasure")
    rows = raw_rows(folder)
    ids = Counter(pid for pid in (bf.string(bf.get(bf.loads(t, allow_duplicates=True), "entry", 0, "fullUrl")) for _, t, _ in rows) if pid is not None)
    pid = min(ids, key=lambda p: (-ids[p], p.encode()))
    want = expected(rows, pid)
    assert want != expected(rows, "nobody")
    assert found(jobs.erase_patient(spark, folder, work=work)) == want
    assert spark.read.parquet(f"{work}/files-to-delete").count() == 1
    assert spark.table("stg_condition").where(F.col("patient_id") == pid).isEmpty()
    # Neither a second run nor an unknown id changes anything.
    versions = lambda: spark.read.parquet(f"{work}/versions/log").select("version").distinct().count()
    assert versions() == 1
    assert found(jobs.erase_patient(spark, folder, pid, work=work)) == found(jobs.erase_patient(spark, folder, "nobody", work=work)) == want
    assert versions() == 1
    # Later loads do not bring the patient's files back.
    jobs.load_landed_bundles(spark, folder, work)
    gone = {s for s, _, _ in rows} - {s for s, _, _ in want}
    assert gone and not gone & {r[0] for r in jobs.raw_table(spark, folder, work).select("source_file").collect()}


def entry(url=None, kind="Condition", subject=None):
    resource = {"resourceType": kind} | ({"subject": {"reference": subject}} if subject else {})
    return {"resource": resource} | ({"fullUrl": url} if url else {})


@pytest.mark.parametrize("parsed", [False, True])
def test_what_is_left_of_documents(spark, parsed):
    own, other, about = entry("p'1", "patient"), entry("q", "Patient"), entry("c", subject="p'1")
    bundle = lambda *entries, **more: {"id": 1.50, "none": None, "entry": list(entries), **more}
    docs = [
        bundle(own, about, entry("d")), bundle(own, other, about), bundle(about, entry("d", subject="q")), bundle(about), bundle(other), bundle(),
        bundle(None, 3, about), [bundle(own), bundle(other, own)], [bundle(own), bundle(own)], [], [None, bundle(own)], {"entry": {"fullUrl": "p'1"}}, "p'1", None,
        bundle(own, entry(None, "Patient")), bundle({"fullUrl": ["p'1"]}, own, other),
    ]
    at = dt.datetime(2026, 1, 1)
    rows = [(f"f{i}", json.dumps(d), at) for i, d in enumerate(docs)]
    rows += [("f0", json.dumps(bundle(other)), at), ("escaped", json.dumps(bundle(own)).replace("p'1", "\\u0070'1"), at)]
    table = spark.createDataFrame(rows, load.RAW_SCHEMA)
    if parsed:
        table = table.withColumn("json_string", F.parse_json("json_string"))
    left = erasure.edited(table, "p'1").where("left is not null")
    assert found(left.select("source_file", F.col("left").alias("json_string"), "loaded_at")) == expected(rows, "p'1")
    changed = Counter(s for s, t, a in rows if expected([(s, t, a)], "p'1") != expected([(s, t, a)], "nobody"))
    assert Counter(r.source_file for r in erasure.holding(table, "p'1").collect()) == changed


def inside(value, path=None):
    if path is not None:
        kind = "boolean" if isinstance(value, bool) else {dict: "object", list: "array", str: "string", type(None): "null"}.get(type(value), "number")
        yield path, kind
    if isinstance(value, dict):
        for k, v in value.items():
            yield from inside(v, k if path is None else path + "." + k)
    if isinstance(value, list):
        for v in value:
            yield from inside(v, (path or "") + "[]")


def profile(rows):
    seen = defaultdict(list)
    for source, text, at in rows:
        folders = [f[5:] for f in source.split("/")[:-1] if f.startswith("feed=")]
        for *_, e in bf.entries([(source, text)]):
            kind = bf.upper(bf.string(bf.get(e, "resource", "resourceType")))
            for field in set(inside(bf.get(e, "resource"))):
                seen[folders[0] if folders else None, kind, *field].append(at)
    return Counter((*k, len(v), min(v), max(v)) for k, v in seen.items())


def test_fields_of_feeds(spark, data_root):
    got = Counter(map(tuple, jobs.feed_field_profile(spark, f"{data_root}/odd").collect()))
    assert got and got == profile(raw_rows(f"{data_root}/odd"))


def test_odd_fields(spark):
    resources = [{"a": [1, "x", [None, {"b": True}]], "": {"": 1.5}}, {"resourceType": 5, "a.b": {}, "é": []}, [{"a": 1}, 2], "text", None, {"a": 10**30}]
    rows = [(path, json.dumps({"entry": [{"resource": r} for r in resources] + [{}, 7]}), dt.datetime(2026, 1, day)) for day, path in enumerate(["x/feed=north/f", "feed=north", "feed=north/g", "f"], 1)]
    table = spark.createDataFrame(rows, load.RAW_SCHEMA)
    assert Counter(map(tuple, fields.feed_field_profile(table).collect())) == profile(rows)
    assert fields.feed_field_profile(table.where("false")).isEmpty()
