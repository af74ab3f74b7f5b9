"""The landing area: bundle files as they arrive, before any load.

A landed-files frame has one row per file: ``file_path``, ``feed``,
``file_size``, ``modified_at`` and ``content`` (the bytes as landed).  It
comes from :func:`read_landing_dir`, Spark's ``binaryFile`` source over a
landing directory, or from a table that already holds files that way.

Validation is strict JSON, checked in this order, the first failure being
the file's reason:

1. ``compression``: a name ending ``.gz`` must gunzip completely;
2. ``encoding``: the bytes must be UTF-8;
3. ``syntax``: after at most one leading byte-order mark the text must be
   exactly one JSON value with only white space around it (no leading-zero
   numbers, no text after the root);
4. ``duplicate_key``: no object may repeat a key.

Everything but gunzip runs as built-in expressions.  Spark SQL has no gzip
function, so decompression is one Arrow-batched pandas UDF that receives
bytes only for ``.gz`` names (NULL otherwise, so no other content crosses
into Python).
"""

from __future__ import annotations

import gzip
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundlelake.functions.json import STRICT_JSON_OPTIONS, first_char, json_string
from bundlelake.sources.tables import spread

LANDED_COLUMNS = ["file_path", "feed", "file_size", "modified_at", "content"]

# Rows of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Outcomes of a load, per landed file.
IGNORED = "ignored"
ALREADY_LOADED = "already_loaded"
REJECTED = "rejected"
LOADED = "loaded"

# Unicode byte-order mark, allowed once before a document.
_BOM = "\ufeff"

# URI scheme and authority, e.g. "file:" or "s3a://bucket".
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(uri: str) -> str:
    return re.sub(_SCHEME, "", uri)


def read_landing_dir(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Landed-files frame of every file under ``root`` (recursively).

    ``file_path`` is the path relative to ``root``'s parent, so a root
    ``.../landing`` yields ``landing/feed=<feed>/dt=<day>/<name>``.  The
    ``content`` column is read only when a later step selects it.  Note that
    Hadoop listing skips empty files and names starting with ``_`` or ``.``;
    such files never reach the frame."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return landed_frame(df, root)


def read_landing_stream(spark: SparkSession, root: str, glob: str = "*", max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of newly arriving files, as a
    landed-files frame (see :func:`read_landing_dir`)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return landed_frame(reader.load(root), root)


def landed_frame(df: DataFrame, root: str) -> DataFrame:
    """Spark's ``binaryFile`` rows as a landed-files frame, paths relative
    to the parent of ``root``."""
    parent = _strip_scheme(root.rstrip("/")).rsplit("/", 1)[0] + "/"
    local = F.regexp_replace(F.col("path"), _SCHEME, "")
    rel = F.when(local.startswith(F.lit(parent)), F.substring(local, len(parent) + 1, 1 << 30)).otherwise(local)
    return df.select(
        rel.alias("file_path"),
        folder_value(rel, "feed").alias("feed"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def folder_value(path: Column, key: str) -> Column:
    """Value of a ``key=value`` folder in a path, NULL when there is none."""
    v = F.regexp_extract(path, f"(?:^|/){key}=([^/]*)/", 1)
    return F.when(path.rlike(f"(?:^|/){key}=[^/]*/"), v)


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def is_ignored(landed: DataFrame) -> Column:
    """Files no load reads: names starting with ``_`` (temporary copies) and
    empty files."""
    return file_name(F.col("file_path")).startswith("_") | (F.col("file_size") == F.lit(0))


def stage_listing(landed: DataFrame) -> DataFrame:
    """Directory of the landing area: one row per listed file (names starting
    with ``_`` are not listed; empty files are), without content."""
    name = file_name(F.col("file_path"))
    return landed.where(~name.startswith("_")).select(
        "file_path",
        name.alias("file_name"),
        folder_value(F.col("file_path"), "feed").alias("feed"),
        F.try_to_date(folder_value(F.col("file_path"), "dt"), "yyyy-MM-dd").alias("landing_date"),
        name.endswith(".gz").alias("compressed"),
        "file_size",
        "modified_at",
    )


def _gunzip_udf():
    """The gunzip UDF.  Its function is local to this factory, so it is
    shipped to Python workers by value and they need not import this
    package.  Declared non-deterministic only so that the optimizer never
    copies the call into pushed-down filters: each file is decompressed
    once."""

    def gunzip_batch(data: pd.Series) -> pd.Series:
        def one(b):
            if b is None:
                return None
            try:
                return gzip.decompress(bytes(b))
            except (OSError, EOFError, zlib.error, ValueError):
                return None

        return data.map(one)

    return F.pandas_udf(gunzip_batch, T.BinaryType()).asNondeterministic()


# Decompress gzip bytes; NULL when they are not complete gzip data.
gunzip = _gunzip_udf()


# A VARIANT holds 128 MiB at most.
MAX_DOCUMENT_BYTES = 128 << 20


def decode(landed: DataFrame) -> DataFrame:
    """Add the strict-JSON verdict of each file.

    Added columns: ``valid`` (boolean), ``reason`` (NULL when valid) and
    ``doc`` (the parsed VARIANT when valid), plus ``text`` (the decoded
    document text, byte-order mark removed).

    The text must be exactly one JSON value: it is wrapped as
    ``[text, "md5(text)"]`` and parsed; any trailing content breaks the
    wrapper, and only the whole text followed by its own digest passes.  The
    strict VARIANT parser rejects syntax errors and duplicate keys alike, so
    only for the rejected rows a strict JSON reader that tolerates duplicate
    keys decides which of the two it was.  A document that a VARIANT can not
    hold for its size is rejected as ``too_large``."""
    if not landed.isStreaming:
        landed = spread(landed)
    name = file_name(F.col("file_path"))
    gz = name.endswith(".gz")
    unzipped = gunzip(F.when(gz, F.col("content")))
    raw_bytes = F.when(gz, unzipped).otherwise(F.col("content"))
    return check_text(landed.withColumn("_bytes", raw_bytes).withColumn("_gz_ok", ~gz | F.col("_bytes").isNotNull()))


def check_text(df: DataFrame) -> DataFrame:
    """The verdict columns of :func:`decode` for files whose expanded content is in ``_bytes``, if ``_gz_ok``."""
    text0 = F.col("_bytes").cast("string")
    df = df.withColumn("_utf8", F.coalesce(F.is_valid_utf8(text0), F.lit(False)))
    text = F.when(text0.startswith(_BOM), F.substring(text0, 2, 1 << 30)).otherwise(text0)
    df = df.withColumn("text", F.when(F.col("_gz_ok") & F.col("_utf8"), text))
    digest = F.md5(F.col("text"))
    wrapped = F.concat(F.lit("["), F.col("text"), F.lit(',"'), digest, F.lit('"]'))
    v = F.try_parse_json(wrapped)
    whole = (F.try_variant_get(v, "$[1]", "string") == digest) & F.try_variant_get(v, "$[2]", "variant").isNull()
    df = df.withColumn("_v", v).withColumn("_parsed", F.coalesce(whole, F.lit(False)))
    lenient = F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS)
    syntax_ok = F.coalesce((F.size(lenient) == 2) & (F.get(lenient, 1) == digest), F.lit(False))
    df = df.withColumn(
        "reason",
        F.when(~F.col("_gz_ok"), F.lit("compression"))
        .when(~F.col("_utf8"), F.lit("encoding"))
        .when(F.col("_parsed"), F.lit(None).cast("string"))
        .when(F.octet_length("text") > MAX_DOCUMENT_BYTES, F.lit("too_large"))
        .when(~syntax_ok, F.lit("syntax"))
        .otherwise(F.lit("duplicate_key")),
    )
    df = df.withColumn("valid", F.col("reason").isNull())
    df = df.withColumn("doc", F.when(F.col("valid"), F.try_variant_get(F.col("_v"), "$[0]", "variant")))
    return df.drop("_bytes", "_gz_ok", "_utf8", "_v", "_parsed")


def doc_kind(valid: Column, doc: str, text: Column) -> Column:
    """'bundle' for an object whose resourceType is the string 'Bundle',
    'array' for a top-level array, 'other' otherwise; NULL when invalid.
    ``doc`` names the parsed VARIANT column."""
    first = first_char(text)
    return (
        F.when(~valid, F.lit(None).cast("string"))
        .when(first == F.lit("["), F.lit("array"))
        .when((first == F.lit("{")) & (json_string(doc, "$.resourceType") == F.lit("Bundle")), F.lit("bundle"))
        .otherwise(F.lit("other"))
    )


def validate_bundle_files(landed: DataFrame) -> DataFrame:
    """Strict-JSON verdict and content kind of every listed, non-empty file,
    independent of what was loaded before."""
    d = decode(landed.where(~is_ignored(landed)))
    kind = doc_kind(F.col("valid"), "doc", F.col("text"))
    entries = F.try_variant_get(F.col("doc"), "$.entry", "array<variant>")
    return d.select(
        "file_path",
        "valid",
        "reason",
        kind.alias("doc_kind"),
        F.when(kind == F.lit("bundle"), F.coalesce(F.size(entries), F.lit(0)).cast("int")).alias("entry_count"),
    )


# DuckDB SQL stating what :func:`stage_listing` returns over a table
# ``landed_files``; used to test the job.
STAGE_LISTING_SQL = """
SELECT
  file_path,
  regexp_extract(file_path, '[^/]*$') AS file_name,
  CASE WHEN regexp_matches(file_path, '(^|/)feed=[^/]*/')
       THEN regexp_extract(file_path, '(^|/)feed=([^/]*)/', 2) END AS feed,
  CASE WHEN regexp_matches(file_path, '(^|/)dt=[^/]*/')
       THEN TRY_CAST(regexp_extract(file_path, '(^|/)dt=([^/]*)/', 2) AS DATE) END AS landing_date,
  ends_with(regexp_extract(file_path, '[^/]*$'), '.gz') AS compressed,
  file_size,
  timezone('UTC', modified_at) AS modified_at
FROM landed_files
WHERE NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
"""
