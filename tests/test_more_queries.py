"""The remaining jobs against plain-Python versions of their rules."""

from __future__ import annotations

from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from bundlelake import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(folder):
    t = pq.read_table(f"{folder}/bronze_bundles.parquet", columns=["source_file", "json_string"])
    return list(zip(t.column("source_file").to_pylist(), t.column("json_string").to_pylist()))


def test_bundle_entries_and_census(spark, folder, raw):
    want = Counter(
        (sf, pos, pid, bf.string(bf.get(e, "fullUrl")), bf.string(bf.get(e, "resource", "resourceType")),
         bf.string(bf.get(e, "request", "url")), 1)
        for sf, pos, pid, e in bf.entries(raw)
    )
    assert Counter(tuple(r) for r in jobs.bundle_entries(spark, folder).collect()) == want

    census = {}
    for sf, _, _, e in bf.entries(raw):
        k = bf.upper(bf.string(bf.get(e, "resource", "resourceType")))
        c = census.setdefault(k, [0, set(), 0])
        c[0] += 1
        c[1].add(sf)
        c[2] += bf.is_condition(e)
    got = {r.resource_type: (r.entries, r.files, r.condition_requests) for r in jobs.resource_type_census(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in census.items()}


def test_json_path_text(spark, folder, raw):
    want = Counter(
        (sf, pos, bf.text(bf.get(e, "resource", "name", 0, "family")))
        for sf, pos, _, e in bf.entries(raw)
        if bf.is_patient(e)
    )
    assert Counter(tuple(r) for r in jobs.json_path_text(spark, folder).collect()) == want


def test_subject_link_mismatch_and_conflicts(spark, folder, raw):
    want = {}
    for sf, pos, pid, e in bf.entries(raw):
        if bf.is_condition(e):
            subject = bf.string(bf.get(e, "resource", "subject", "reference"))
            if subject != pid:
                want[(sf, pos)] = (bf.string(bf.get(e, "fullUrl")), pid, subject)
    got = {(r.source_file, r.entry_pos): (r.condition_id, r.patient_id, r.subject_reference) for r in jobs.subject_link_mismatch(spark, folder).collect()}
    assert got == want

    per = {}
    for sf, pos, pid, e in bf.entries(raw):
        r = bf.get(e, "resource")
        if pid is None or not bf.is_patient(e):
            continue
        if not all(bf.as_list(bf.get(r, k)) for k in ("identifier", "extension", "address")):
            continue
        p = per.setdefault(pid, [set(), set(), set()])
        p[0].add(sf)
        g = bf.upper(bf.string(bf.get(r, "gender")))
        if g is not None:
            p[1].add(g)
        b = bf.string(bf.get(r, "birthDate"))
        if b is not None:
            p[2].add(b)
    want = {pid: (len(f), len(g), len(b)) for pid, (f, g, b) in per.items() if len(g) > 1 or len(b) > 1}
    got = {r.patient_id: (r.files, r.genders, r.birth_dates) for r in jobs.patient_bundle_conflicts(spark, folder).collect()}
    assert got == want


def test_patient_extensions(spark, folder, raw):
    contrib = {}
    for sf, pos, pid, e in bf.entries(raw):
        r = bf.get(e, "resource")
        if not bf.is_patient(e):
            continue
        lists = [bf.as_list(bf.get(r, k)) for k in ("identifier", "extension", "address")]
        if all(lists):
            contrib.setdefault(pid, []).extend(lists[1])
    want = {
        pid: tuple(bf.dmin(bf.text(bf.get(x, *p)) for x in exts if bf.string(bf.get(x, "url")) == u) for u, p in bf.EXTS)
        for pid, exts in contrib.items()
    }
    got = {r.patient_id: tuple(r)[1:] for r in jobs.patient_extensions(spark, folder).collect()}
    order = [0, 1, 2, 3, 4, 5, 6, 7, 8]
    assert got == {pid: tuple(v[i] for i in order) for pid, v in want.items()}


def test_load_summary_by_day(spark, folder):
    t = pq.read_table(f"{folder}/landed_files.parquet")
    landed = list(zip(t.column("file_path").to_pylist(), t.column("file_size").to_pylist(), t.column("content").to_pylist()))
    when = dict(zip(t.column("file_path").to_pylist(), t.column("modified_at").to_pylist()))
    loaded = set(pq.read_table(f"{folder}/bronze_bundles.parquet", columns=["source_file"]).column("source_file").to_pylist())
    report = bf.load_report(landed, loaded)
    want = Counter()
    size = Counter()
    for path, s, _ in landed:
        key = (when[path].astimezone(timezone.utc).date(), report[path][0])
        want[key] += 1
        size[key] += s
    got = {(r.landing_date, r.status): (r.files, r.bytes) for r in jobs.load_summary_by_day(spark, folder).collect()}
    assert got == {k: (n, size[k]) for k, n in want.items()}


def test_compaction_and_reload_keep_rows(spark, folder, raw):
    got = Counter((r.source_file, bf.canonical(bf.loads(r.json_string.toJson()))) for r in jobs.compact_bronze(spark, folder).collect())
    assert got == Counter((sf, bf.canonical(bf.loads(js, allow_duplicates=True))) for sf, js in raw)

    t = pq.read_table(f"{folder}/landed_files.parquet")
    want = {}
    for path, size, content in zip(t.column("file_path").to_pylist(), t.column("file_size").to_pylist(), t.column("content").to_pylist()):
        if bf.ignored(path, size):
            continue
        reason, value = bf.verdict(bf.file_name(path), bytes(content))
        if reason is None:
            want[path] = bf.canonical(value)
    got = {r.source_file: bf.canonical(bf.loads(r.json_string.toJson())) for r in jobs.full_reload_from_landing(spark, folder).collect()}
    assert got == want


def test_preview_and_city_counts(spark, folder, raw):
    pats = bf.patients(raw)
    ids = sorted((p for p in pats if p is not None))
    ids = (ids + [None])[:5] if None in pats else ids[:5]
    assert [r.patient_id for r in jobs.preview_patients(spark, folder).collect()] == ids

    conds = bf.conditions(raw)
    with_c = {c[1] for c in conds if c[1] is not None}
    want = {}
    for pid, row in pats.items():
        w = want.setdefault(row[24], [0, 0, 0])
        w[0] += 1
        w[1] += row[19] == "TRUE"
        w[2] += pid in with_c
    got = {r.patient_city: [r.patients, r.deceased, r.with_conditions] for r in jobs.patient_counts_by_city(spark, folder).collect()}
    assert got == want


def test_models_read_the_compacted_raw_table_alike(spark, folder, tmp_path):
    from bundlelake.plans import conditions as cond
    from bundlelake.plans import patients as pat
    from bundlelake.sources import load

    text_raw = spark.read.parquet(f"{folder}/bronze_bundles.parquet")
    compact = load.compact_raw(text_raw, str(tmp_path / "compact"))
    assert compact.schema["json_string"].dataType.typeName() == "variant"

    def rows(df):
        return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())

    assert rows(pat.build_patients(compact)) == rows(pat.build_patients(text_raw))
    assert rows(cond.build_conditions(compact)) == rows(cond.build_conditions(text_raw))


def test_patient_id_collisions(spark, folder, raw):
    per = {}
    for sf, pos, pid, e in bf.entries(raw):
        r = bf.get(e, "resource")
        if pid is None or not bf.is_patient(e):
            continue
        if not all(bf.as_list(bf.get(r, k)) for k in ("identifier", "extension", "address")):
            continue
        p = per.setdefault(pid, [set(), set()])
        rid = bf.string(bf.get(r, "id"))
        if rid is not None:
            p[0].add(rid)
        p[1].add(sf)
    want = {pid: (len(r), len(f)) for pid, (r, f) in per.items() if len(r) > 1}
    got = {r.patient_id: (r.resource_ids, r.files) for r in jobs.patient_id_collisions(spark, folder).collect()}
    assert got == want
