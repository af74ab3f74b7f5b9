"""Each stage of the corpus pipeline on a small collection made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from bundlelake.sources.tables import run_dir

# ``copies``, ``rows`` and ``good`` are names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, rows int, good string"
ITEM = "the seventh comet of the northern winter returned to the valley only after eleven silent years had passed over it"


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(3, 8))) for _ in range(600)]
    text = lambda: " ".join(rng.choice(words, rng.integers(30, 80)))
    rows = [(i, text(), "en", f"s{i % 3}") for i in range(1, 90)]
    rows += [(100 + i, rows[3][1], "en", None) for i in range(5)] + [(120, f"{text()} {ITEM} {text()}", "en", "s1")]
    rows += [(130 + i, f"you are a worthless idiot and everyone hates you {i} {text()[:40]}", "en", "s2") for i in range(40)]
    rows += [(200, None, None, None), (201, "", "de", "s1"), (202, "word " * 30_000, None, "s0"), rows[5], rows[5]]
    folder = run_dir(spark, "test-pipeline")
    spark.createDataFrame([(*r, None, "x", 1, "y") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), int(130 <= i < 170)) for i in range(1, 170)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_filters_drop_what_they_name(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = sorted(r[0] for r in rows)
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == [i for i in every if not 130 <= i < 170]
    least = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    # 4 has the copies 100 to 104, 6 two repeated rows, and neither 200 nor 201 has a word.
    assert least.columns == docs.columns and ids(least) == [*range(1, 90), 120, 200, 202]
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert left.columns == docs.columns and ids(left) == [i for i in every if i != 120]


def test_mix_takes_what_is_planned(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    planned = {r[0]: r[1] for r in corpus_pipeline.mix_documents(docs).groupBy("doc_id").sum("copies").collect() if r[1]}
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert {r[0]: r[1] for r in mixed.groupBy("doc_id").count().collect()} == planned
    assert corpus_pipeline.shard(spark, mixed, folder).count() == sum(planned.values())


def test_stages_take_an_empty_table(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
