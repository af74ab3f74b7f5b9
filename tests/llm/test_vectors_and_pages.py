"""Vector links against brute force, and archives against their round trip, on made-up rows."""

import hashlib

import numpy as np

from bundlelake.llm.vectors import link_vectors
from bundlelake.llm.warc import read_pages, write_pages
from bundlelake.sources.tables import run_dir


def test_vector_links_match_brute_force(spark, monkeypatch):
    from bundlelake.llm import vectors

    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(5)
    near = rng.standard_normal(12)
    rows = [(i, (rng.standard_normal(12) if i % 3 else near + 0.08 * rng.standard_normal(12)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[5][1], 1) for i in range(4)] + [(310, [2 * x for x in rows[5][1]], 1), (311, rows[5][1], None)]
    rows += [(320, None, 1), (321, [0.0] * 12, 1), (322, [None] + [1.0] * 11, 1), (323, [float("nan")] * 12, 1), (324, [], 1), (325, [1.0, 2.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, list string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(df).collect()}
    good = lambda v: v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)
    links = {i: set() for i, _, _ in rows}
    for i, a, x in rows:
        for j, b, y in rows:
            if i != j and x is not None and x == y and good(a) and good(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    least = {i: i for i in links}
    for _ in links:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    assert max(map(len, links.values())) > 5
    assert got == {i: (len(links[i]), least[i], least[i] == i) for i in links}
    assert link_vectors(df.limit(0)).count() == 0


def test_archives_give_back_every_page(spark):
    long = "über " * 400
    # Content made up to look like records of its own.
    fake = "<p>WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    pages = [(i, f"http://x/{i}", f"<html>{i}</html>" * (i % 7)) for i in range(60)]
    pages += [(100, None, None), (101, "u\r\nv", ""), (102, "u", long), (103, "u", long), (104, "u", long), (105, "u", fake), (106, "u", "short"), (107, "u", "short"), (108, "u", fake * 30)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    path = run_dir(spark, "test-archives")
    write_pages(df.coalesce(2), path)
    got = {r["page_id"]: tuple(r)[1:] for r in read_pages(spark, path).collect()}
    expected = {}
    for i, _, html in pages:
        raw = (html or "").encode()
        revisit = i in (102, 103)
        expected[i] = (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", 104 if revisit else None)
    assert got == expected


def test_archives_are_read_in_small_splits(spark):
    pages = spark.range(300).selectExpr("id as page_id", "'u' as url", "repeat(concat('WARC/1.0\\r\\n', id), 1 + id % 40) as html")
    path = run_dir(spark, "test-splits")
    write_pages(pages.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_pages(spark, path).selectExpr("page_id", "payload_bytes", "payload_digest").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, pages.selectExpr("page_id", "cast(octet_length(html) as bigint)", "sha1(cast(html as binary))").collect()))
