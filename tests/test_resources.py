"""The latest version of every resource against plain Python on the odd tables."""

from collections import defaultdict

import bruteforce as bf
from pyspark.sql import functions as F
from test_history_and_studies import export_time

from bundlelake import jobs
from bundlelake.plans import resources
from bundlelake.sources.tables import run_dir


def expected(raw):
    found, contents = {}, defaultdict(set)
    for source, text in raw:
        doc = bf.loads(text, allow_duplicates=True)
        at = export_time(doc)
        for _, pos, pid, entry in bf.entries([(source, text)]):
            key = bf.upper(bf.string(bf.get(entry, "resource", "resourceType"))), bf.string(bf.get(entry, "fullUrl"))
            if None not in key:
                resource = bf.canonical(bf.get(entry, "resource"))
                contents[key].add(resource)
                place = (-at.timestamp() if at else float("inf"), source, pos)
                found[key] = min(found.get(key, (place, at, pid)), (place, at, pid), key=lambda x: x[0])
    return {(*k, pid, at, len(contents[k])) for k, (_, at, pid) in found.items()}


def rows_of(df):
    return sorted((tuple(r) for r in df.drop("resource").collect()), key=repr)


def test_latest_resources(spark, data_root):
    folder, work = f"{data_root}/odd", run_dir(spark, "test-resources")
    got = jobs.latest_resources(spark, folder, work)
    raw = [tuple(r) for r in jobs.raw_table(spark, folder, work).select("source_file", "json_string").collect()]
    want = sorted(expected(raw), key=repr)
    assert rows_of(got) == want and any(r[4] > 1 for r in want)
    patients = [r for r in want if r[0] == "PATIENT"]
    assert rows_of(spark.table("resource_patient")) == patients
    assert spark.table("resource_patient").where(F.expr("variant_get(resource, '$.resourceType', 'string') ilike 'patient'")).count() == len(patients)
    # Run again, nothing is new; another session opens the tables by name.
    assert rows_of(jobs.latest_resources(spark, folder, work)) == want
    spark.sql("DROP TABLE resource_patient")
    resources.open_resources(spark, f"{work}/resources")
    assert spark.table("resource_patient").count() == len(patients)
