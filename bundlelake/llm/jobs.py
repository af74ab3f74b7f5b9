"""One function per job over the document tables: (spark, tables_dir) -> DataFrame.

``tables_dir`` holds documents, labels, benchmark, embeddings and pages as
``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.llm.cross_entropy import score_documents
from bundlelake.llm.decontamination import find_leaks
from bundlelake.llm.hilbert_shards import shard_documents
from bundlelake.llm.language import identify_languages
from bundlelake.llm.licenses import scan_licenses
from bundlelake.llm.mixing import mix_documents
from bundlelake.llm.simhash import simhash_groups
from bundlelake.llm.token_alignment import align_documents
from bundlelake.llm.toxicity import score_toxicity
from bundlelake.llm.url_rules import judge_urls
from bundlelake.llm.vectors import link_vectors
from bundlelake.llm.warc import read_pages, write_pages
from bundlelake.llm.whitening import whiten
from bundlelake.sources.tables import read_table, run_dir

# Hosts and paths that a crawl leaves out, and the parts of them that it takes.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def held_out() -> Column:
    """A third of the documents, chosen by doc_id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or reworded, with the item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, cut from a Hilbert curve over their metadata."""
    shards = shard_documents(read_table(spark, tables_dir, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, fingerprints within 2 bits."""
    return simhash_groups(read_table(spark, tables_dir, "documents"), words_per_shingle=3, most=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by the clause grammar, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scores = score_toxicity(docs, labels, ~held_out(), threshold=0.7)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted", "clauses")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, to meet every source's target."""
    mix = mix_documents(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are a known licence or hold its notice."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    path = run_dir(spark, "pages-warc")
    write_pages(read_table(spark, tables_dir, "pages"), path)
    records = read_pages(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding: equal labels, cosine of 0.98 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), least=0.98)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document resembles those labelled as good than the rest.

    The target model learns from all good documents, the background from all others."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    good = labels.where("quality = 1").select("doc_id").distinct()
    return score_documents(docs, F.lit(True), good)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, word by word, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a crawl takes every page's address, by the longest rule that fits."""
    return judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up in every document.

    Their files lie in ``tokenizers``, by default the folder that TOKENIZER_DIR names; only the driver reads them."""
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    a, b = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    return align_documents(read_table(spark, tables_dir, "documents"), a, b)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its table's first 16 principal components, scaled to unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"), 16)
