"""Loading from a real landing folder with Spark's binaryFile source, as a
batch and as a stream."""

from __future__ import annotations

import gzip
import json
import os

from bundlelake.sources import landing, load
from bundlelake.streaming import streams


def _bundle(i):
    # A small bundle made up for the test.
    return json.dumps({"resourceType": "Bundle", "entry": [{"fullUrl": f"urn:p{i}", "resource": {"resourceType": "Patient"}}]})


def _land(root, day, name, data: bytes):
    folder = os.path.join(root, "feed=test", f"dt={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_folder_listing_and_load(spark, tmp_path):
    root = str(tmp_path / "landing")
    _land(root, "2026-05-01", "a.json", _bundle(1).encode())
    _land(root, "2026-05-01", "b.json.gz", gzip.compress(_bundle(2).encode()))
    _land(root, "2026-05-02", "with space.json", _bundle(3).encode())
    _land(root, "2026-05-02", "bad.json", b"{oops")
    _land(root, "2026-05-02", "_temp.json", _bundle(4).encode())
    _land(root, "2026-05-02", "empty.json", b"")
    landed = landing.read_landing_dir(spark, root)
    listing = {r.file_path: (r.feed, str(r.landing_date), r.compressed) for r in landing.stage_listing(landed).collect()}
    assert listing["landing/feed=test/dt=2026-05-01/b.json.gz"] == ("test", "2026-05-01", True)
    assert "landing/feed=test/dt=2026-05-02/with space.json" in listing
    report = {r.file_path.rsplit("/", 1)[1]: r.status for r in load.load_report(landed, None).collect()}
    assert report["a.json"] == report["b.json.gz"] == report["with space.json"] == "loaded"
    assert report["bad.json"] == "rejected"
    assert "_temp.json" not in report and report.get("empty.json", "ignored") == "ignored"


def test_folder_stream_loads_each_file_once(spark, tmp_path):
    root = str(tmp_path / "landing")
    raw, rejects, ck = str(tmp_path / "raw"), str(tmp_path / "rejects"), str(tmp_path / "ck")
    empty_raw = spark.createDataFrame([], load.RAW_SCHEMA)
    _land(root, "2026-05-01", "a.json", _bundle(1).encode())
    _land(root, "2026-05-01", "b.json", b"[1,2]")
    streams.stream_load(landing.read_landing_stream(spark, root, max_files=1), empty_raw, raw, rejects, ck)
    _land(root, "2026-05-03", "c.json.gz", gzip.compress(_bundle(3).encode()))
    _land(root, "2026-04-01", "late.json", _bundle(4).encode())
    streams.stream_load(landing.read_landing_stream(spark, root, max_files=1), empty_raw, raw, rejects, ck)
    streams.stream_load(landing.read_landing_stream(spark, root, max_files=1), empty_raw, raw, rejects, ck)
    loaded = sorted(r.source_file.rsplit("/", 1)[1] for r in spark.read.parquet(raw).collect())
    assert loaded == ["a.json", "b.json", "c.json.gz", "late.json"]
