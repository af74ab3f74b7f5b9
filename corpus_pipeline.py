"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps.
``run`` writes every stage's result to the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.llm.decontamination import find_leaks
from bundlelake.llm.hilbert_shards import shard_documents
from bundlelake.llm.jobs import held_out
from bundlelake.llm.mixing import mix_documents
from bundlelake.llm.saved import saved
from bundlelake.llm.simhash import simhash_groups
from bundlelake.llm.toxicity import score_toxicity
from bundlelake.sources.tables import checkpointed, read_table, run_dir


def one_row_each(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``kept`` (doc_id, rows), which tells how many rows have that id.

    If several have it, as after a repeated write, the first in the order of their columns stays."""
    single = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1"), "doc_id", "left_semi")
    return single.union(repeated.groupBy("doc_id").agg(F.min(F.struct(docs.columns)).alias("row")).select("row.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7.

    Null and empty texts score low and stay, as do all repeated rows of a document that stays.
    Without documents the result is empty."""
    scores = score_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out(), threshold=0.7)
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Texts without words, null ones among them, are one group.  Of repeated rows one stays.
    Without documents the result is empty."""
    groups = simhash_groups(docs, words_per_shingle=3, most=2).groupBy("doc_id")
    least = F.bool_or(F.col("doc_id") == F.col("component_id"))
    return one_row_each(docs, saved(groups.agg(least.alias("kept"), F.count("*").alias("rows")).where("kept"), "kept-documents"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts hold none and stay, as do all repeated rows of a document that stays.
    Without documents the result is empty."""
    leaks = checkpointed(find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, one row per copy taken.

    Null is a source of its own.  Documents without words are taken as often as their source's share.
    Repeated rows count as documents, and the copies of all of them are made from the
    first in the order of their columns.  Without documents the result is empty."""
    mix = mix_documents(docs).groupBy("doc_id").agg(F.sum("copies").cast("int").alias("__copies"), F.count("*").alias("rows"))
    mix = saved(mix.where("__copies > 0"), "mixed-documents")
    taken = one_row_each(docs, mix).join(mix.select("doc_id", "__copies"), "doc_id")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every row, repeated ones included; a null text counts one byte."""
    return shard_documents(docs, 16)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
