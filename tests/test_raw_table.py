"""The raw table under reloads, repairs, clean-ups and rewrites that follow each other."""

import bz2
import datetime as dt
import gzip
import itertools
import json
import zlib

import pytest
import zstandard
from pyspark.sql import functions as F

from bundlelake import jobs
from bundlelake.sources import load
from bundlelake.sources.tables import run_dir

DAY = dt.datetime(2026, 1, 1)


def landed(spark, files, folder):
    """A landing area with these contents, made up for the test."""
    rows = [(p, "f", len(c), DAY, bytearray(c)) for p, c in files.items()]
    schema = "file_path string, feed string, file_size long, modified_at timestamp, content binary"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/landed_files.parquet")


def in_order(rows):
    return sorted(rows, key=repr)


def rows_of(df, *columns):
    parsed = [F.to_json(c) if t == "variant" else F.col(c) for c, t in df.select(*columns).dtypes]
    read = lambda c, v: json.loads(v) if c == "json_string" else v
    return in_order(tuple(map(read, columns, r)) for r in df.select(*parsed).collect())


def test_edited_files_replace_their_rows_only(spark):
    folder, work = run_dir(spark, "test-tables"), run_dir(spark, "test-edits")
    old = [(f"d/{i}", json.dumps({"id": i}), DAY) for i in range(12)] + [("d/3", '{"id":33}', DAY), ("d/3", '{"id":33}', DAY)]
    spark.createDataFrame(old, load.RAW_SCHEMA).repartitionByRange(4, "source_file").write.parquet(f"{folder}/bronze_bundles.parquet")
    same = {f"d/{i}": json.dumps({"id": i}).encode() for i in range(8)}
    landed(spark, same | {"d/3": b'{"id": 4e1}', "d/5": b'{"id":5.0}', "d/6": b"{oops", "d/new": b"{}"}, folder)
    got = jobs.reload_edited_files(spark, folder, work)
    assert rows_of(got, "source_file", "json_string", "replaced_rows") == [("d/3", {"id": 40}, 3)]
    after = jobs.raw_table(spark, folder, work)
    want = in_order([(s, json.loads(j)) for s, j, _ in old if s != "d/3"] + [("d/3", {"id": 40})])
    assert rows_of(after, "source_file", "json_string") == want
    # Of the four files only the one with the changed rows is replaced.
    first = spark.read.parquet(f"{folder}/bronze_bundles.parquet").inputFiles()
    assert len(first) == 4 and len(set(first) & set(after.inputFiles())) == 3
    assert [tuple(r) for r in spark.read.parquet(f"{work}/rejects").select("file_path", "reason").collect()] == [("d/6", "syntax")]
    # Again: nothing to replace.  Then an edit of a row that a reload wrote, and of one that a load wrote.
    assert jobs.reload_edited_files(spark, folder, work).count() == 0
    assert rows_of(jobs.load_landed_bundles(spark, folder, work), "source_file") == [("d/new",)]
    landed(spark, same | {"d/3": b'{"id":41}', "d/new": b"[1]"}, folder)
    got = jobs.reload_edited_files(spark, folder, work)
    assert rows_of(got, "source_file", "json_string", "replaced_rows") == [("d/3", {"id": 41}, 1), ("d/new", [1], 1)]
    after = in_order([r for r in want if r[0] != "d/3"] + [("d/3", {"id": 41}), ("d/new", [1])])
    assert rows_of(jobs.raw_table(spark, folder, work), "source_file", "json_string") == after
    assert jobs.load_landed_bundles(spark, folder, work).count() == 0


def test_reload_agrees_with_the_list_of_edited_files(spark, data_root):
    folder = f"{data_root}/odd"
    want = jobs.edited_in_place_files(spark, folder).where("valid").select("file_path")
    got = jobs.reload_edited_files(spark, folder)
    assert rows_of(got, "source_file") == rows_of(want, "file_path") and got.count()


def test_compressed_files_are_recovered_once(spark):
    doc = json.dumps({"resourceType": "Bundle", "id": "é" * 200}).encode()
    zstd = zstandard.ZstdCompressor().compress
    good = {
        "a/gzip.json": ("gzip", gzip.compress(doc[:50]) + gzip.compress(doc[50:])), "a/bz.json": ("bzip2", bz2.compress(doc)), "a/zstd.json": ("zstd", zstd(doc)),
        "a/zlib.json": ("zlib", zlib.compress(doc)), "a/plain.json.gz": ("none", b"\xef\xbb\xbf" + doc), "a/bz.json.gz": ("bzip2", bz2.compress(doc)),
    }
    bad = {
        "b/cut.json": gzip.compress(doc)[:-9], "b/cut.zst": zstd(doc)[:-5], "b/cut.bz2": bz2.compress(doc)[:-5], "b/twice.json": gzip.compress(gzip.compress(doc)),
        "b/left.json": zlib.compress(doc) + b"x", "b/left.gz": gzip.compress(doc) + b"x", "b/syntax.json": bz2.compress(b"{012}"), "b/x": b"\x28\xb5\x2f\xfd", "b/_": b"{", "b/_x": gzip.compress(doc),
    }
    folder, work = run_dir(spark, "test-tables"), run_dir(spark, "test-recovery")
    landed(spark, {p: c for p, (_, c) in good.items()} | bad | {"c/ok.json.gz": gzip.compress(doc), "c/ok": doc}, folder)
    spark.createDataFrame([], load.RAW_SCHEMA).write.parquet(f"{folder}/bronze_bundles.parquet")
    jobs.load_landed_bundles(spark, folder, work)
    got = rows_of(jobs.recover_compressed_files(spark, folder, work), "source_file", "compression", "json_string")
    assert got == in_order((p, kind, json.loads(doc)) for p, (kind, _) in good.items())
    assert jobs.recover_compressed_files(spark, folder, work).count() == 0
    assert rows_of(jobs.raw_table(spark, folder, work), "source_file") == in_order((p,) for p in [*good, "c/ok.json.gz", "c/ok"])


def test_long_content_is_not_expanded(spark):
    from bundlelake.sources.recovery import _expand_udf

    zeros = bytes(5000)
    packed = [("gzip", gzip.compress(zeros)), ("bzip2", bz2.compress(zeros)), ("zlib", zlib.compress(zeros)), ("zstd", zstandard.ZstdCompressor().compress(zeros))]
    df = spark.createDataFrame([(k, bytearray(c)) for k, c in packed], "kind string, content binary")
    sizes = lambda most: [r[0] for r in df.select(F.octet_length(_expand_udf(most)("kind", "content"))).collect()]
    assert sizes(4999) == [None] * 4 and sizes(5000) == [5000] * 4


@pytest.mark.parametrize("order", list(itertools.permutations(["compact_bronze", "full_reload_from_landing", "drop_resent_documents"], 2)))
def test_published_raw_table_stays_readable(spark, data_root, order):
    folder = f"{data_root}/sf0.001"
    for name in order:
        rows = getattr(jobs, name)(spark, folder).count()
        table = spark.table("raw_bundles")
        assert table.columns == load.RAW_SCHEMA_COLUMNS and dict(table.dtypes)["json_string"] == "variant"
        assert table.where("json_string is not null").count() == rows


def test_loads_skip_paths_that_a_clean_up_dropped(spark, data_root):
    folder, work = f"{data_root}/sf0.001", run_dir(spark, "test-clean-up")
    cleaned = jobs.drop_resent_documents(spark, folder, work)
    raw = jobs.read_table(spark, folder, "bronze_bundles")
    assert cleaned.count() < raw.count() == cleaned.agg(F.sum("copies")).first()[0]
    paths = {r[0] for r in raw.select("source_file").distinct().collect()}
    loaded = {r[0] for r in jobs.load_landed_bundles(spark, folder, work).select("source_file").collect()}
    assert loaded and not loaded & paths
