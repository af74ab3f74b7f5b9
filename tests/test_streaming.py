"""Streams and incremental updates end where a batch rebuild ends, whatever
the batching, order and restarts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from bundlelake import jobs
from bundlelake.plans import conditions as cond
from bundlelake.plans import incremental as inc
from bundlelake.plans import patients as pat
from bundlelake.plans import reports as rep
from bundlelake.sources import load
from bundlelake.streaming import streams


def _norm(v):
    return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v


def _rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/bronze_bundles.parquet")


def _split_into_files(raw, folder, parts):
    """Write the raw rows as ``parts`` files in shuffled order, so a file
    stream delivers them in several batches, late rows included."""
    rows = raw.collect()
    random.Random(7).shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        raw.sparkSession.createDataFrame(chunk, raw.schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return [f"{folder}/part={i:03d}" for i in range(parts)]


def _stream(spark, folder):
    return streams.table_stream(spark, f"{folder}/*/*.parquet", max_files=1)


def test_streams_match_batch_build_across_batches_and_restart(spark, raw, tmp_path):
    src = tmp_path / "src"
    parts = _split_into_files(raw, str(src), 6)
    early = tmp_path / "early"
    for p in parts[:3]:
        spark.read.parquet(p).write.mode("append").parquet(str(early / p.rsplit("/", 1)[1]))
    work = tmp_path / "work"

    def run(folder):
        streams.stream_conditions(_stream(spark, folder), str(work / "conditions"), str(work / "ck_c"))
        streams.stream_patients(_stream(spark, folder), str(work / "patients"), str(work / "ck_p"))
        streams.stream_sex_report(_stream(spark, folder), str(work / "report"), str(work / "ck_r"))

    run(str(early))
    for p in parts[3:]:
        spark.read.parquet(p).write.mode("append").parquet(str(early / p.rsplit("/", 1)[1]))
    run(str(early))
    run(str(early))

    assert _rows(spark.read.parquet(str(work / "conditions"))) == _rows(cond.build_conditions(raw))
    assert _rows(inc.read_patients(spark, str(work / "patients"))) == _rows(pat.build_patients(raw))
    want = {(r.patient_sex, r.condition_desc): r.patient_count for r in rep.conditions_by_sex(pat.build_patients(raw), cond.build_conditions(raw)).collect()}
    got = {(r.patient_sex, r.condition_desc): r.patient_count for r in inc.read_sex_report(spark, str(work / "report")).collect()}
    assert got == want


def _halves(spark, raw):
    rows = raw.collect()
    return [spark.createDataFrame(part, raw.schema) for part in (rows[: len(rows) // 2], rows[len(rows) // 2:])]


@pytest.mark.parametrize("steps", [0, 1, 2, 3])
def test_report_batch_that_stopped_at_any_step_can_be_replayed(spark, raw, tmp_path, monkeypatch, steps):
    work = str(tmp_path / "w")
    first, second = _halves(spark, raw)
    inc.update_sex_report(spark, first, work, 0)
    write, done = inc.write_batch, []

    def stop_after(*args):
        if len(done) == steps:
            raise InterruptedError
        write(*args)
        done.append(args)

    with monkeypatch.context() as patch:
        patch.setattr(inc, "write_batch", stop_after)
        if steps < 3:
            with pytest.raises(InterruptedError):
                inc.update_sex_report(spark, second, work, 1)
        else:
            inc.update_sex_report(spark, second, work, 1)
    got = _rows(inc.update_sex_report(spark, second, work, 1))
    assert got == _rows(rep.conditions_by_sex(pat.build_patients(raw), cond.build_conditions(raw)))


def test_patient_merge_equals_rebuild_and_leaves_written_files(spark, raw, tmp_path):
    old, new = _halves(spark, raw)
    log = str(tmp_path / "patients")
    inc.write_batch(inc.patient_changes(old), log, 0)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "patients").rglob("*.parquet")}
    inc.write_batch(inc.patient_changes(new), log, 1)
    assert files and all(f.stat().st_mtime_ns == at for f, at in files.items())
    want = _rows(pat.build_patients(raw))
    assert _rows(inc.read_patients(spark, log)) == want
    compacted = str(tmp_path / "compacted")
    inc.write_batch(inc.patient_changes(new), log, 2)
    inc.compact(inc.read_log(spark, log, pat.STATE_SCHEMA), pat.merge_state, compacted)
    inc.write_batch(inc.patient_changes(new), compacted, 2)
    assert _rows(inc.read_patients(spark, compacted)) == want
    assert len(list((tmp_path / "compacted").glob("batch=*"))) == 2


def test_merge_applies_what_a_stopped_run_loaded(spark, data_root, tmp_path, monkeypatch):
    tables = f"{data_root}/sf0.001"
    clean = _rows(jobs.incremental_patients_merge(spark, tables, str(tmp_path / "clean")))
    work = str(tmp_path / "stopped")
    with monkeypatch.context() as patch:
        patch.setattr(streams, "stream_log", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.incremental_patients_merge(spark, tables, work)
    assert _rows(jobs.incremental_patients_merge(spark, tables, work)) == clean
    files = sorted((tmp_path / "stopped" / "patients").rglob("*.parquet"))
    assert _rows(jobs.incremental_patients_merge(spark, tables, work)) == clean
    everything = spark.read.parquet(f"{tables}/bronze_bundles.parquet").unionByName(spark.read.parquet(f"{work}/raw"))
    assert clean == _rows(pat.build_patients(everything))
    assert {f.parent for f in files} <= {f.parent for f in (tmp_path / "stopped" / "patients").rglob("*.parquet")}


def test_stream_load_matches_one_load(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    landed = spark.read.parquet(f"{folder}/landed_files.parquet")
    rows = landed.collect()
    random.Random(1).shuffle(rows)
    for i in range(4):
        spark.createDataFrame(rows[i::4], landed.schema).coalesce(1).write.parquet(str(tmp_path / "landing" / f"part={i}"))
    bronze = spark.read.parquet(f"{folder}/bronze_bundles.parquet")
    stream = streams.table_stream(spark, str(tmp_path / "landing" / "*" / "*.parquet"), max_files=1)
    target = str(tmp_path / "raw")
    streams.stream_load(stream, bronze, target, str(tmp_path / "rejects"), str(tmp_path / "ck"))
    streams.stream_load(
        streams.table_stream(spark, str(tmp_path / "landing" / "*" / "*.parquet"), max_files=1),
        bronze, target, str(tmp_path / "rejects"), str(tmp_path / "ck"),
    )
    got = Counter(r.source_file for r in spark.read.parquet(target).collect())
    want = Counter(r.source_file for r in load.load_rows(landed, bronze).collect())
    assert got == want and max(got.values()) == 1


def test_refresh_rerun_loads_and_rebuilds_nothing(spark, data_root, tmp_path):
    from bundlelake.plans import refresh

    folder = f"{data_root}/sf0.01"
    landed = spark.read.parquet(f"{folder}/landed_files.parquet")
    bronze = spark.read.parquet(f"{folder}/bronze_bundles.parquet")
    policies = spark.read.parquet(f"{folder}/mask_policies.parquet")
    bindings = spark.read.parquet(f"{folder}/mask_bindings.parquet")
    work = str(tmp_path / "refresh")
    first = {tuple(r) for r in refresh.refresh(spark, landed, bronze, work, policies, bindings, ["PUBLIC"]).collect()}
    raw_rows = spark.read.parquet(f"{work}/raw").count()
    versions = spark.read.parquet(f"{work}/current").first()
    second = {tuple(r) for r in refresh.refresh(spark, landed, bronze, work, policies, bindings, ["PUBLIC"]).collect()}
    assert second == first
    assert spark.read.parquet(f"{work}/raw").count() == raw_rows
    assert spark.read.parquet(f"{work}/current").first() == versions
    everything = bronze.unionByName(spark.read.parquet(f"{work}/raw"))
    want = {tuple(r) for r in rep.conditions_by_sex(pat.build_patients(everything), cond.build_conditions(everything)).collect()}
    assert first == want
    assert spark.table("stg_patients_as_public").count() == pat.build_patients(everything).count()
