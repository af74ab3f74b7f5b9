"""Resent documents, recorded rejects and the patient timeline, against plain Python on made-up bundles."""

import datetime as dt
import json

from pyspark.sql import functions as F

from bundlelake import jobs
from bundlelake.operators.entries import entries
from bundlelake.plans.reports import patient_timeline
from bundlelake.sources import load
from bundlelake.sources.tables import run_dir


def test_resent_documents_collapse(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [("b", '{"a":1e2,"b":[1]}', day(2)), ("a", '{ "b":[1.0], "a":100 }', day(4)), ("a", '{"a":100,"b":[1]}', day(3)), ("a", '{"a":null}', day(1)), ("c", "{}", day(1))]
    work = run_dir(spark, "test-resent")
    out = load.drop_resent_documents(spark.createDataFrame(rows, load.RAW_SCHEMA), f"{work}/t", f"{work}/p")
    got = {(r[0], r[1], r[2]): json.loads(r[3]) for r in out.select("source_file", "loaded_at", "copies", F.to_json("json_string")).collect()}
    assert got == {("a", day(3), 3): {"a": 100, "b": [1]}, ("a", day(1), 1): {"a": None}, ("c", day(1), 1): {}}
    assert sorted(r[0] for r in spark.read.parquet(f"{work}/p").collect()) == ["a", "b", "c"]
    again = load.drop_resent_documents(out, f"{work}/t2", f"{work}/p2")
    assert again.count() == 3


def test_rejected_files_match_the_report(spark, data_root):
    tables = f"{data_root}/sf0.001"
    report = jobs.load_report(spark, tables).where("status = 'rejected'")
    want = sorted(map(tuple, report.select("file_path", "reason").collect()))
    work = run_dir(spark, "test-rejected")
    got = jobs.rejected_files(spark, tables, work)
    assert sorted(map(tuple, got.select("file_path", "reason").collect())) == want and want
    assert jobs.rejected_files(spark, tables, work).count() == len(want)


def test_timeline_of_all_kinds(spark):
    entry = lambda url, kind, request=None, **resource: {"fullUrl": url, "resource": {"resourceType": kind, **resource}, "request": {"url": request or kind}}
    bundle = {"resourceType": "Bundle", "entry": [
        entry("p", "Patient"),
        entry("c", "Condition", code={"text": "straße"}, onsetDateTime="2020-02"),
        entry("e", "encounter", type=[{"text": "visit"}], period={"start": "2021-03-04T05:06:07Z"}),
        entry("o", "Observation", code={"text": "bmi"}, effectiveDateTime="2021-02-30", valueQuantity={"value": 1.5e1, "unit": "kg"}),
        entry("s", "Observation", valueQuantity={"value": "7"}),
        entry("x", "Observation", request="condition", code={"text": "Odd"}, effectiveDateTime="2021-01-01", valueQuantity={"value": 3}),
    ]}
    raw = spark.createDataFrame([(f, json.dumps(bundle), None) for f in "ab"], load.RAW_SCHEMA)
    got = {r["event_id"]: tuple(r)[1:3] + tuple(r)[4:] for r in patient_timeline(entries(raw)).collect()}
    assert got == {
        "c": (dt.date(2020, 2, 1), "CONDITION", "STRASSE", None, None), "e": (dt.date(2021, 3, 4), "ENCOUNTER", "VISIT", None, None),
        "o": (None, "OBSERVATION", "BMI", 15.0, "kg"), "s": (None, "OBSERVATION", None, None, None), "x": (None, "CONDITION", "ODD", None, None),
    }
