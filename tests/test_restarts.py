"""Numbers in any spelling, and jobs that stopped half-way, on made-up files."""

import datetime as dt
import json
import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from bundlelake.functions.json import canonical_json, text_sql
from bundlelake.operators.masking import role_view_name
from bundlelake.plans import refresh
from bundlelake.sources import load
from bundlelake.sources.tables import read_table, run_dir


@pytest.mark.parametrize("written, plain", [
    ("1e-13", "0.0000000000001"), ("1e30", "1" + "0" * 30), ("1e7", "10000000"), ("10000000", "10000000"),
    ("1.2345678901234567e-3", "0.0012345678901234567"), ("-2.50", "-2.5"), ("12345678901234567", "12345678901234567"),
])
def test_numbers_keep_all_digits(spark, written, plain):
    row = spark.range(1).select(F.parse_json(F.lit(f'{{"a":{written},"s":"1e5 \\" 2.50"}}')).alias("v"))
    got = row.select(F.expr(text_sql("v", "$.a")), canonical_json("v")).first()
    assert got[0] == plain
    assert got[1] == f'{{"a":{plain},"s":"1e5 \\" 2.50"}}'


def test_every_role_has_its_own_view():
    roles = ["SYS-ADMIN", "SYS_ADMIN", "SYS ADMIN", None, "NULL_ROLE", "PUBLIC", "ÄDMIN", "_DMIN"]
    names = [role_view_name("p", r) for r in roles]
    assert len(set(names)) == len(roles) and "p_public" in names
    assert role_view_name("p", role_view_name("", "SYS-ADMIN")[1:]) not in names


def landed_files(spark, contents):
    at = dt.datetime(2026, 1, 1)
    rows = [(f"landing/feed=f/dt=2026-01-01/{n}.json", "f", len(c), at, c) for n, c in contents.items()]
    return spark.createDataFrame(rows, "file_path string, feed string, file_size long, modified_at timestamp, content binary")


def test_rejects_are_recorded_once(spark):
    work = run_dir(spark, "test-rejects")
    landed = landed_files(spark, {"a": b'{"resourceType":"Bundle"}', "b": b"{broken"})
    raw = spark.createDataFrame([], load.RAW_SCHEMA)
    assert load.load_landed_bundles(landed, raw, f"{work}/raw", f"{work}/rejects").count() == 1
    again = spark.read.parquet(f"{work}/raw")
    load.load_landed_bundles(landed, again, f"{work}/raw", f"{work}/rejects")
    assert spark.read.parquet(f"{work}/rejects").count() == 1


def test_refresh_after_a_failed_run_uses_what_it_loaded(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    landed, raw, policies, bindings = (read_table(spark, tables, t) for t in ("landed_files", "bronze_bundles", "mask_policies", "mask_bindings"))
    run = lambda work, files: refresh.refresh(spark, files, raw, work, policies, bindings, ["PUBLIC"]).collect()
    clean = run(run_dir(spark, "test-clean"), landed)
    work = run_dir(spark, "test-failed")
    run(work, landed.limit(0))
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_version", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(work, landed)
    assert run(work, landed) == clean


def test_package_runs_from_a_zip(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(load.__file__)))
    packed = shutil.make_archive(str(tmp_path / "lib"), "zip", os.path.dirname(root), os.path.basename(root))
    code = f"import sys; sys.path.insert(0, {json.dumps(packed)}); from bundlelake import jobs; print(jobs.__file__)"
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True)
    assert packed in out.stdout, out.stderr
