"""Loading landed files: verdicts, reports and the raw-table jobs, against
plain-Python versions of the rules and hand-made files."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from bundlelake import jobs
from bundlelake.sources import landing, load


def _landed_rows(folder):
    t = pq.read_table(f"{folder}/landed_files.parquet", columns=["file_path", "file_size", "content"])
    return list(zip(t.column("file_path").to_pylist(), t.column("file_size").to_pylist(), t.column("content").to_pylist()))


def _raw_paths(folder):
    return set(pq.read_table(f"{folder}/bronze_bundles.parquet", columns=["source_file"]).column("source_file").to_pylist())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_load_report_matches_rules(spark, folder):
    want = bf.load_report(_landed_rows(folder), _raw_paths(folder))
    got = {r.file_path: (r.status, r.rows_loaded, r.reason) for r in jobs.load_report(spark, folder).collect()}
    assert got == want


def test_validate_bundle_files_matches_rules(spark, folder):
    want = {}
    for path, size, content in _landed_rows(folder):
        if bf.ignored(path, size):
            continue
        reason, value = bf.verdict(bf.file_name(path), bytes(content))
        kind = count = None
        if reason is None:
            if isinstance(value, list):
                kind = "array"
            elif isinstance(value, dict) and value.get("resourceType") == "Bundle":
                kind = "bundle"
                count = len(value["entry"]) if isinstance(value.get("entry"), list) else 0
            else:
                kind = "other"
        want[path] = (reason is None, reason, kind, count)
    got = {r.file_path: (r.valid, r.reason, r.doc_kind, r.entry_count) for r in jobs.validate_bundle_files(spark, folder).collect()}
    assert got == want


def test_loaded_rows_are_the_valid_new_files(spark, folder):
    loaded = set(_raw_paths(folder))
    want = {}
    for path, size, content in _landed_rows(folder):
        if bf.ignored(path, size) or path in loaded:
            continue
        reason, value = bf.verdict(bf.file_name(path), bytes(content))
        if reason is None:
            want[path] = bf.canonical(value)
    got = {}
    for r in jobs.load_landed_bundles(spark, folder).collect():
        got[r.source_file] = bf.canonical(bf.loads(r.json_string.toJson()))
    assert got == want


def test_split_outer_array_matches_rules(spark, folder):
    want = Counter()
    for path, size, content in _landed_rows(folder):
        if bf.ignored(path, size):
            continue
        reason, value = bf.verdict(bf.file_name(path), bytes(content))
        if reason is not None:
            continue
        items = value if isinstance(value, list) else [value]
        for i, v in enumerate(items):
            want[(path, i, bf.canonical(v))] += 1
    got = Counter(
        (r.source_file, r.element_pos, bf.canonical(bf.loads(r.json_string.toJson())))
        for r in jobs.split_outer_array_bundles(spark, folder).collect()
    )
    assert got == want


def test_duplicate_and_edited_files(spark, folder):
    t = pq.read_table(f"{folder}/bronze_bundles.parquet")
    raw = list(zip(t.column("source_file").to_pylist(), t.column("json_string").to_pylist(), t.column("loaded_at").to_pylist()))
    groups = {}
    for sf, js, _ in raw:
        v = bf.loads(js, allow_duplicates=True)
        g = groups.setdefault(bf.canonical(v), {"paths": set(), "rows": 0, "id": v.get("id") if isinstance(v, dict) else None})
        g["paths"].add(sf)
        g["rows"] += 1
    want = {
        min(g["paths"]): (g["id"] if isinstance(g["id"], str) else None, len(g["paths"]), g["rows"])
        for g in groups.values()
        if len(g["paths"]) >= 2
    }
    got = {r.first_source_file: (r.bundle_id, r.file_count, r.row_count) for r in jobs.duplicate_bundle_files(spark, folder).collect()}
    assert got == want

    held, last = {}, {}
    for sf, js, at in raw:
        held.setdefault(sf, set()).add(bf.canonical(bf.loads(js, allow_duplicates=True)))
        last[sf] = max(last.get(sf, at), at)
    want_edit = {}
    for path, size, content in _landed_rows(folder):
        if bf.ignored(path, size) or path not in held:
            continue
        reason, value = bf.verdict(bf.file_name(path), bytes(content))
        if reason is not None or bf.canonical(value) not in held[path]:
            want_edit[path] = reason is None
    got_edit = {r.file_path: r.valid for r in jobs.edited_in_place_files(spark, folder).collect()}
    assert got_edit == want_edit


def _frame(spark, files):
    """A landed-files frame from (name, bytes) pairs made up by a test."""
    now = datetime(2026, 5, 1, tzinfo=timezone.utc)
    rows = [(f"landing/feed=t/dt=2026-05-01/{n}", "t", len(b), now, bytearray(b)) for n, b in files]
    return spark.createDataFrame(rows, "file_path string, feed string, file_size bigint, modified_at timestamp, content binary")


def test_hand_made_file_cases(spark):
    # Every file below is made up for the test, including the deliberately
    # corrupted ones (bad bytes, truncations, duplicate keys).
    bundle = json.dumps({"resourceType": "Bundle", "entry": [{"fullUrl": "urn:p1"}]}, indent=2).encode()
    files = [
        ("pretty.json", bundle),
        ("packed.json.gz", gzip.compress(bundle)),
        ("bom.json", "\ufeff".encode() + bundle),
        ("nulls.json", b'{"a":null}'),
        ("zero_text.json", b'{"a":"012"}'),
        ("zero_number.json", b'{"a":012}'),
        ("dup.json", b'{"a":1,"a":2}'),
        ("nested_dup.json", b'{"a":[{"b":1,"b":1}]}'),
        ("bad_byte.json", b'{"a":"\xff"}'),
        ("truncated.json", bundle[:-3]),
        ("truncated.json.gz", gzip.compress(bundle)[:-6]),
        ("two_roots.json", b'{"a":1}{"a":2}'),
        ("trailing.json", b'{"a":1} x'),
        ("gzip_named_plain.json", gzip.compress(bundle)),
        ("array.json", b'[{"a":1},{"b":2}]'),
        ("empty_array.json", b"[]"),
        ("_temp.json", bundle),
        ("empty.json", b""),
    ]
    report = {r.file_path.rsplit("/", 1)[1]: (r.status, r.reason) for r in load.load_report(_frame(spark, files), None).collect()}
    assert report == {
        "pretty.json": ("loaded", None),
        "packed.json.gz": ("loaded", None),
        "bom.json": ("loaded", None),
        "nulls.json": ("loaded", None),
        "zero_text.json": ("loaded", None),
        "zero_number.json": ("rejected", "syntax"),
        "dup.json": ("rejected", "duplicate_key"),
        "nested_dup.json": ("rejected", "duplicate_key"),
        "bad_byte.json": ("rejected", "encoding"),
        "truncated.json": ("rejected", "syntax"),
        "truncated.json.gz": ("rejected", "compression"),
        "two_roots.json": ("rejected", "syntax"),
        "trailing.json": ("rejected", "syntax"),
        "gzip_named_plain.json": ("rejected", "encoding"),
        "array.json": ("loaded", None),
        "empty_array.json": ("loaded", None),
        "_temp.json": ("ignored", None),
        "empty.json": ("ignored", None),
    }
    split = Counter(r.source_file.rsplit("/", 1)[1] for r in load.split_outer_array(_frame(spark, files)).collect())
    assert split["array.json"] == 2 and "empty_array.json" not in split and split["pretty.json"] == 1


def test_load_twice_appends_nothing_new(spark, tmp_path):
    # Files made up for the test, one of them deliberately broken.
    files = [("a.json", b'{"resourceType":"Bundle","entry":[]}'), ("b.json", b"{bad")]
    landed = _frame(spark, files)
    raw = spark.createDataFrame([], load.RAW_SCHEMA)
    target, rejects = str(tmp_path / "raw"), str(tmp_path / "rejects")
    first = load.load_landed_bundles(landed, raw, target, rejects)
    assert [r.source_file.rsplit("/", 1)[1] for r in first.collect()] == ["a.json"]
    second = load.load_landed_bundles(landed, spark.read.parquet(target), target, rejects)
    assert second.count() == 0
    assert spark.read.parquet(target).count() == 1
    more = _frame(spark, files + [("c.json", b"[1]")])
    third = load.load_landed_bundles(more, spark.read.parquet(target), target, rejects)
    assert [r.source_file.rsplit("/", 1)[1] for r in third.collect()] == ["c.json"]
    assert {r.reason for r in spark.read.parquet(rejects).collect()} == {"syntax"}


def test_stage_listing_matches_its_sql(spark, folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW landed_files AS SELECT * FROM '{folder}/landed_files.parquet'")
    want = Counter(tuple(r) for r in con.execute(landing.STAGE_LISTING_SQL).fetchall())
    got = Counter(tuple(r) for r in jobs.stage_listing(spark, folder).collect())
    assert got == want


def test_feed_health_and_lateness(spark, folder):
    from datetime import datetime

    t = pq.read_table(f"{folder}/landed_files.parquet")
    cols = {c: t.column(c).to_pylist() for c in ("file_path", "feed", "file_size", "modified_at", "content")}
    report = bf.load_report(list(zip(cols["file_path"], cols["file_size"], cols["content"])), _raw_paths(folder))
    want = Counter()
    size = Counter()
    late = {}
    for path, feed, fsize, at, content in zip(*cols.values()):
        status, _, reason = report[path]
        want[(feed, status, reason)] += 1
        size[(feed, status, reason)] += fsize
        if bf.ignored(path, fsize):
            continue
        err, value = bf.verdict(bf.file_name(path), bytes(content))
        if err is None and isinstance(value, dict) and value.get("resourceType") == "Bundle" and isinstance(value.get("timestamp"), str):
            try:
                stamp = datetime.fromisoformat(value["timestamp"].replace("Z", "+00:00"))
            except ValueError:
                continue
            hours = (at - stamp).total_seconds() / 3600
            f = late.setdefault(feed, [0, 0, None])
            f[0] += 1
            f[1] += hours > 24 * 7
            f[2] = hours if f[2] is None else max(f[2], hours)
    got = {(r.feed, r.status, r.reason): (r.files, r.bytes) for r in jobs.feed_load_health(spark, folder).collect()}
    assert got == {k: (n, size[k]) for k, n in want.items()}
    got_late = {r.feed: [r.bundles, r.late_bundles, round(r.max_hours_late, 6)] for r in jobs.late_landed_bundles(spark, folder).collect()}
    assert got_late == {k: [v[0], v[1], round(v[2], 6)] for k, v in late.items()}
