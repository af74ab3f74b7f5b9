"""Scalar helpers and the two-way filter between the models."""

from __future__ import annotations

from pyspark.sql import functions as F

from bundlelake.functions.json import json_date, json_text
from bundlelake.functions.scalar import KEEP, presence_flag, recode
from bundlelake.plans.reports import cross_filter


def test_recode_is_null_safe_and_keeps_or_replaces(spark):
    # Values made up for the test.
    df = spark.createDataFrame([("M",), ("S",), ("m",), (None,), ("Never Married",)], "v string")
    rows = df.select(
        recode(F.col("v"), {"M": "MARRIED", "S": "SINGLE"}, KEEP).alias("kept"),
        recode(F.col("v"), {"M": "MALE", None: "MISSING"}, "UNKNOWN").alias("labelled"),
        presence_flag(F.col("v"), "TRUE", "UNKNOWN").alias("flag"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("MARRIED", "MALE", "TRUE"),
        ("SINGLE", "UNKNOWN", "TRUE"),
        ("m", "UNKNOWN", "TRUE"),
        (None, "MISSING", "UNKNOWN"),
        ("Never Married", "UNKNOWN", "TRUE"),
    ]


def test_json_readers_on_odd_values(spark):
    # Small documents made up for the test, with odd dates and number spellings.
    docs = [
        '{"d":"2010-03-01T23:30:00-05:00"}', '{"d":"2010-03"}', '{"d":"2010"}', '{"d":"2010-02-30"}',
        '{"d":20100301}', '{"d":null}', '{}', '{"d":"03/01/2010"}',
        '{"d":1.50}', '{"d":1e2}', '{"d":true}', '{"d":[1]}', '{"d":{"x":1}}', '{"d":"012"}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "t string").select(F.try_parse_json("t").alias("v"))
    got = [tuple(r) for r in df.select(json_date("v", "$.d"), json_text("v", "$.d")).collect()]
    import datetime as dt

    assert got == [
        (dt.date(2010, 3, 1), "2010-03-01T23:30:00-05:00"),
        (dt.date(2010, 3, 1), "2010-03"),
        (dt.date(2010, 1, 1), "2010"),
        (None, "2010-02-30"),
        (None, "20100301"),
        (None, None),
        (None, None),
        (None, "03/01/2010"),
        (None, "1.5"),
        (None, "100"),
        (None, "true"),
        (None, None),
        (None, None),
        (None, "012"),
    ]


def test_cross_filter_narrows_both_ways(spark):
    # Invented rows, made up for the test.
    patients = spark.createDataFrame(
        [("p1", "A"), ("p2", "B"), ("p3", "A"), (None, "A")], "patient_id string, patient_city string"
    )
    conditions = spark.createDataFrame(
        [("c1", "p1", "X"), ("c2", "p1", "Y"), ("c3", "p2", "X"), ("c4", None, "X"), ("c5", "p9", "X")],
        "condition_id string, patient_id string, condition_desc string",
    )
    p, c = cross_filter(patients, conditions, patient_pred=F.col("patient_city") == "A")
    assert sorted(r.patient_id for r in p.collect()) == ["p1"]
    assert sorted(r.condition_id for r in c.collect()) == ["c1", "c2"]
    p, c = cross_filter(patients, conditions, condition_pred=F.col("condition_desc") == "X")
    assert sorted(r.patient_id for r in p.collect()) == ["p1", "p2"]
    assert sorted(r.condition_id for r in c.collect()) == ["c1", "c3"]
