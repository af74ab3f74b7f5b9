"""The models and reports against plain-Python versions, on the small
scale and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from bundlelake import jobs

FOLDERS = ["sf0.01", "odd"]


def _raw_rows(folder):
    t = pq.read_table(f"{folder}/bronze_bundles.parquet", columns=["source_file", "json_string"])
    return list(zip(t.column("source_file").to_pylist(), t.column("json_string").to_pylist()))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(folder):
    return _raw_rows(folder)


def test_build_patients_matches_rules(spark, folder, raw):
    got = _rows(jobs.build_patients(spark, folder))
    want = Counter(tuple(_norm(x) for x in row) for row in bf.patients(raw).values())
    assert got == want


def test_patients_keep_incomplete_matches_rules(spark, folder, raw):
    got = _rows(jobs.patients_keep_incomplete(spark, folder))
    want = Counter(tuple(_norm(x) for x in row) for row in bf.patients(raw, keep_incomplete=True).values())
    assert got == want


def test_build_conditions_matches_rules(spark, folder, raw):
    got = _rows(jobs.build_conditions(spark, folder))
    assert got == Counter(bf.conditions(raw))


def test_conditions_by_subject_matches_rules(spark, folder, raw):
    got = _rows(jobs.conditions_by_subject(spark, folder))
    assert got == Counter(bf.conditions(raw, link="subject"))


def test_conditions_by_sex_matches_rules(spark, folder, raw):
    df = jobs.conditions_by_sex(spark, folder)
    rows = df.collect()
    got = {(r.patient_sex, r.condition_desc): r.patient_count for r in rows}
    want = bf.conditions_by_sex(bf.patients(raw), bf.conditions(raw))
    assert got == dict(want)
    counts = [r.patient_count for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_reports_agree_with_joined_rows(spark, folder, raw):
    pats, conds = bf.patients(raw), bf.conditions(raw)
    joined = [(c, pats[c[1]]) for c in conds if c[1] is not None and c[1] in pats]

    got = {r.condition_desc: (r.patients, r.joined_rows) for r in jobs.distinct_patients_by_condition(spark, folder).collect()}
    want = {}
    for c, p in joined:
        ids, n = want.get(c[3], (set(), 0))
        ids.add(p[0])
        want[c[3]] = (ids, n + 1)
    assert got == {k: (len(v[0]), v[1]) for k, v in want.items()}

    approx = {r.condition_desc: r.patients_est for r in jobs.approx_distinct_patients_by_condition(spark, folder).collect()}
    assert set(approx) == set(got)
    for k, est in approx.items():
        assert abs(est - got[k][0]) <= 0.05 * got[k][0]

    pc = _rows(jobs.patient_conditions(spark, folder))
    assert pc == Counter((p[0], p[8], p[24], p[13], c[0], c[2], c[3], c[6], c[9]) for c, p in joined)


def test_top_conditions_by_city_ranks_with_ties(spark, folder, raw):
    pats, conds = bf.patients(raw), bf.conditions(raw)
    counts = Counter((pats[c[1]][24], c[3]) for c in conds if c[1] is not None and c[1] in pats)
    want = set()
    for (city, desc), n in counts.items():
        rank = 1 + len({d for (ci, d), m in counts.items() if ci == city and m > n})
        if rank <= 2:
            want.add((city, desc, n, rank))
    got = set(tuple(r) for r in jobs.top_conditions_by_city(spark, folder, n=2).collect())
    assert got == want


def test_orphans_and_per_patient_counts(spark, folder, raw):
    pats, conds = bf.patients(raw), bf.conditions(raw)
    want = Counter(
        (c[0], c[1], c[2], c[3], "no_patient_id" if c[1] is None else "no_patient_row")
        for c in conds
        if c[1] is None or c[1] not in pats
    )
    assert _rows(jobs.orphan_conditions(spark, folder)) == want

    per = {}
    for pid in pats:
        if pid is None:
            continue
        mine = [c for c in conds if c[1] == pid]
        onsets = [c[6] for c in mine if c[6] is not None]
        per[pid] = (len(mine), len({c[2] for c in mine if c[2] is not None}), max(onsets) if onsets else None)
    got = {r.patient_id: (r.condition_rows, r.distinct_codes, r.last_onset) for r in jobs.conditions_per_patient(spark, folder).collect()}
    assert got == per


def test_condition_catalogs(spark, folder, raw):
    conds = bf.conditions(raw)
    status = Counter((c[9], c[8]) for c in conds)
    ids = {}
    for c in conds:
        if c[0] is not None:
            ids.setdefault((c[9], c[8]), set()).add(c[0])
    got = {(r.clinical_status, r.verification_status): (r.condition_rows, r.distinct_conditions) for r in jobs.condition_status_counts(spark, folder).collect()}
    assert got == {k: (n, len(ids.get(k, ()))) for k, n in status.items()}

    by_code = {}
    for c in conds:
        by_code.setdefault(c[2], Counter())[c[3]] += 1
    want = {}
    for code, descs in by_code.items():
        named = [(-n, d) for d, n in descs.items() if d is not None]
        want[code] = (sum(descs.values()), len(named), min(named)[1] if named else None)
    got = {r.condition_cd: (r.condition_rows, r.description_count, r.top_desc) for r in jobs.condition_code_catalog(spark, folder).collect()}
    assert got == want


def test_patient_pivots(spark, folder, raw):
    pats = bf.patients(raw)
    got = {r.patient_id: tuple(r)[1:5] for r in jobs.patient_identifiers(spark, folder).collect()}
    assert got == {pid: row[1:5] for pid, row in pats.items()}
    coords = {r.patient_id: (_norm(r.patient_latitude), _norm(r.patient_longitude)) for r in jobs.patient_coordinates(spark, folder).collect()}
    assert coords == {pid: (_norm(row[28]), _norm(row[29])) for pid, row in pats.items()}


def test_sibling_flatten_is_the_literal_product(spark, folder, raw):
    want = Counter()
    for sf, pos, pid, e in bf.entries(raw):
        if not bf.is_patient(e):
            continue
        r = bf.get(e, "resource")
        ids, exts, addrs = (bf.as_list(bf.get(r, k)) or [] for k in ("identifier", "extension", "address"))
        for i in range(len(ids)):
            for j in range(len(exts)):
                for k in range(len(addrs)):
                    want[(pid, sf, pos, i, j, k)] += 1
    assert _rows(jobs.patient_sibling_flatten(spark, folder)) == want


def test_unparseable_dates(spark, folder, raw):
    fields = {"birthDate": bf.is_patient, "deceasedDateTime": bf.is_patient, "assertedDate": bf.is_condition,
              "onsetDateTime": bf.is_condition, "abatementDateTime": bf.is_condition}
    want = {f: [0, 0] for f in fields}
    for _, _, _, e in bf.entries(raw):
        for f, sel in fields.items():
            v = bf.get(e, "resource", f)
            if sel(e) and v is not None:
                want[f][0] += 1
                if bf.date(v) is None:
                    want[f][1] += 1
    got = {r.field: [r.present, r.unparseable] for r in jobs.unparseable_dates(spark, folder).collect()}
    assert got == want


def test_hll_estimate_is_within_bounds(spark, folder, raw):
    from bundlelake.plans import conditions as cond
    from bundlelake.plans import patients as pat
    from bundlelake.plans import reports as rep

    base = spark.read.parquet(f"{folder}/bronze_bundles.parquet")
    exact = {r.condition_desc: r.patients for r in jobs.distinct_patients_by_condition(spark, folder).collect()}
    est = rep.approx_distinct_patients_by_condition(pat.build_patients(base), cond.build_conditions(base), method="hll")
    got = {r.condition_desc: r.patients_est for r in est.collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_models_from_saved_entries_are_the_same(spark, data_root, monkeypatch):
    """A large raw table is parsed once for both models."""
    folder = f"{data_root}/odd"
    want = [_rows(m) for m in jobs._models(spark, folder)]
    monkeypatch.setattr("bundlelake.sources.tables.SMALL_TABLE", 0)
    models = jobs._models(spark, folder)
    assert [_rows(m) for m in models] == want
    assert all("bronze_bundles" not in f for m in models for f in m.inputFiles())
