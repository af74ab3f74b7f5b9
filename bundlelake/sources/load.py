"""Loading landed files into the raw table, and checks on the raw table.

The raw table holds one JSON document per loaded file: ``source_file``
(the landed path), ``json_string`` and ``loaded_at``.  A load copies every
*eligible* landed file (name not starting with ``_``, size above zero, path
not loaded before) that passes strict validation; a loaded path is never
read again, even when its content changes later.  A top-level array stays
one document unless the outer-array option splits it.

Restart safety: a load decides what to copy by an anti join against the
raw table as it stands and appends in one Spark write, which commits all of
its files or none.  Rerunning a load that stopped midway therefore copies
exactly the files the stopped run did not commit; a rerun with nothing new
appends nothing.

Scale: the landed-files frame carries file contents, by far its widest
column.  Eligibility is decided on paths alone; contents are then taken
only for the candidate paths, by a broadcast semi join when the candidate
set is small (see :func:`~bundlelake.sources.tables.within`), so a routine
incremental load never shuffles file contents.  They are written once, to the
raw table; rejects are told by reading again the few candidates missing there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.functions.json import as_array, canonical_json, json_string
from bundlelake.sources.landing import (
    ALREADY_LOADED,
    IGNORED,
    LOADED,
    REJECTED,
    decode,
    is_ignored,
)
from bundlelake.sources import versions
from bundlelake.sources.recovery import recover
from bundlelake.sources.tables import checkpointed, key_set, read_written, spread, within

RAW_SCHEMA = "source_file string, json_string string, loaded_at timestamp"
# The published raw table, with documents stored parsed.
PARSED_SCHEMA = "source_file string, json_string variant, loaded_at timestamp"
RAW_SCHEMA_COLUMNS = ["source_file", "json_string", "loaded_at"]
REJECTS_SCHEMA = "file_path string, reason string, modified_at timestamp, rejected_at timestamp"


def loaded_paths(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct ``file_path`` values that are both landed and in the raw table.

    With a small landed set (an incremental run, a stream batch) the raw table's
    paths are scanned but not shuffled."""
    landed_paths = key_set(landed, "file_path")
    return within(raw.select(F.col("source_file").alias("file_path")), landed_paths, "file_path").distinct()


def classify(landed: DataFrame, raw: DataFrame | None) -> DataFrame:
    """Per landed file, without content: ``ignored``, ``already_loaded`` or
    NULL (a candidate that must be validated)."""
    meta = landed.select("file_path", "feed", "file_size", "modified_at")
    if raw is None:
        meta = meta.withColumn("_loaded", F.lit(False))
    else:
        meta = meta.join(loaded_paths(landed, raw).withColumn("_loaded", F.lit(True)), "file_path", "left")
    pre = F.when(is_ignored(meta), F.lit(IGNORED)).when(F.col("_loaded"), F.lit(ALREADY_LOADED))
    return meta.select("file_path", "feed", "file_size", "modified_at", pre.alias("pre_status"))


def new_paths(classified: DataFrame) -> DataFrame:
    """The candidate paths of :func:`classify`, as a key set."""
    return key_set(classified.where(F.col("pre_status").isNull()), "file_path")


def candidates(landed: DataFrame, raw: DataFrame | None) -> DataFrame:
    """Decoded landed files that a load would copy or reject."""
    if raw is None:
        return decode(landed.where(~is_ignored(landed)))
    return decode(within(landed, new_paths(classify(landed, raw)), "file_path"))


def load_rows(landed: DataFrame, raw: DataFrame | None) -> DataFrame:
    """(source_file, json_string VARIANT, text) of the files a load copies.
    ``raw=None`` means an empty raw table (a full reload)."""
    d = candidates(landed, raw).where(F.col("valid"))
    return d.select(F.col("file_path").alias("source_file"), F.col("doc").alias("json_string"), "text")


def load_report(landed: DataFrame, raw: DataFrame | None) -> DataFrame:
    """What a load does with every landed file: status, rows loaded and the
    first failed check of a rejected file."""
    return _outcomes(landed, raw).drop("feed")


def feed_load_health(landed: DataFrame, raw: DataFrame | None) -> DataFrame:
    """Load outcomes per sending feed: files and bytes per (feed, status,
    reason), to spot a feed whose files start failing validation."""
    return _outcomes(landed, raw).groupBy("feed", "status", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("file_size").cast("bigint").alias("bytes"),
    )


def _outcomes(landed: DataFrame, raw: DataFrame | None) -> DataFrame:
    pre = checkpointed(classify(landed, raw))
    verdicts = decode(within(landed, new_paths(pre), "file_path")).select("file_path", "reason")
    j = pre.join(verdicts, "file_path", "left")
    status = F.coalesce(
        F.col("pre_status"),
        F.when(F.col("reason").isNotNull(), F.lit(REJECTED)).otherwise(F.lit(LOADED)),
    )
    return j.select(
        "file_path",
        "feed",
        "file_size",
        "modified_at",
        status.alias("status"),
        F.when(status == F.lit(LOADED), 1).otherwise(0).cast("int").alias("rows_loaded"),
        F.when(status == F.lit(REJECTED), F.col("reason")).alias("reason"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def load_summary_by_day(report: DataFrame) -> DataFrame:
    """Files and bytes per (UTC landing day, load status)."""
    return report.groupBy(utc_date(F.col("modified_at")).alias("landing_date"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("file_size").cast("bigint").alias("bytes"),
    )


def late_landed_bundles(landed: DataFrame, late_after_hours: float = 24.0 * 7) -> DataFrame:
    """How late bundles land, per feed: valid bundle files whose own
    ``timestamp`` reads as a time, how many landed more than
    ``late_after_hours`` after it, and the largest delay in hours.  Sizes
    the late-arrival window a stream over the landing area must accept."""
    d = decode(landed.where(~is_ignored(landed))).where(F.col("valid"))
    stamped = d.select(
        "feed",
        "modified_at",
        F.try_to_timestamp(json_string("doc", "$.timestamp")).alias("bundle_time"),
        (json_string("doc", "$.resourceType") == F.lit("Bundle")).alias("is_bundle"),
    ).where(F.col("is_bundle") & F.col("bundle_time").isNotNull())
    hours = (F.unix_micros("modified_at") - F.unix_micros("bundle_time")) / F.lit(3_600_000_000)
    return stamped.withColumn("hours_late", hours).groupBy("feed").agg(
        F.count(F.lit(1)).cast("bigint").alias("bundles"),
        F.count_if(F.col("hours_late") > F.lit(late_after_hours)).cast("bigint").alias("late_bundles"),
        F.max("hours_late").cast("double").alias("max_hours_late"),
    )


def split_outer_array(landed: DataFrame) -> DataFrame:
    """Valid, non-ignored files with the outer-array option on: a top-level
    array gives one document per element (none for an empty array), any
    other value one document at position 0."""
    d = decode(landed.where(~is_ignored(landed))).where(F.col("valid"))
    elements = F.coalesce(as_array("doc"), F.array(F.col("doc")))
    return d.select(
        F.col("file_path").alias("source_file"),
        F.posexplode(elements).alias("element_pos", "json_string"),
    ).select("source_file", F.col("element_pos").cast("int").alias("element_pos"), "json_string")


def document_hash(doc: str) -> Column:
    """SHA-256 of the canonical JSON text: equal exactly for equal JSON
    values (key order, white space and number spelling ignored)."""
    return F.sha2(canonical_json(doc), 256)


def raw_docs(raw: DataFrame, *, keep: str | None = None) -> DataFrame:
    """(source_file, loaded_at, doc) with ``doc`` the parsed document, and the column ``keep``."""
    js = raw.schema["json_string"].dataType.typeName()
    doc = F.col("json_string") if js == "variant" else F.try_parse_json("json_string")
    return spread(raw.select("source_file", "loaded_at", "json_string")).select(
        "source_file", "loaded_at", doc.alias("doc"), *([keep] if keep else [])
    )


def edited_in_place_files(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed files at an already loaded path whose current content is
    invalid or equals no document the raw table holds for that path.

    Loaded files are decoded where they lie and reduced to a content hash, so
    only (path, hash) pairs are joined."""
    loaded = key_set(loaded_paths(landed, raw), "file_path")
    d = decode(within(landed.where(~is_ignored(landed)), loaded, "file_path")).select(
        "file_path", "modified_at", "valid", document_hash("doc").alias("h")
    )
    held = raw_docs(raw).select(
        F.col("source_file").alias("file_path"), "loaded_at", document_hash("doc").alias("h")
    )
    last = held.groupBy("file_path").agg(F.max("loaded_at").alias("last_loaded_at"))
    same = held.select("file_path", "h").distinct().withColumn("_same", F.lit(True))
    j = d.join(last, "file_path", "inner").join(same, ["file_path", "h"], "left")
    changed = ~F.col("valid") | F.col("_same").isNull()
    return j.where(changed).select("file_path", "modified_at", "last_loaded_at", "valid")


def duplicate_bundle_files(raw: DataFrame) -> DataFrame:
    """Documents the raw table holds under two or more paths.

    Grouped by content hash in two levels, (hash, path) then hash: the first
    level combines repeated rows map-side and spreads a much-copied document
    over many tasks; the second sees one row per path."""
    docs = raw_docs(raw).select(
        "source_file", document_hash("doc").alias("h"), json_string("doc", "$.id").alias("bundle_id")
    )
    per_path = docs.groupBy("h", "source_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("bundle_id").alias("_id")
    )
    per_doc = per_path.groupBy("h").agg(
        F.min("source_file").alias("first_source_file"),
        F.min("_id").alias("bundle_id"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )
    return per_doc.where(F.col("file_count") >= 2).select("first_source_file", "bundle_id", "file_count", "row_count")


# --- jobs that write -------------------------------------------------------


def raw_rows(files: DataFrame, document: str = "text") -> DataFrame:
    """Raw-table rows of decoded files, with the valid ones' ``text`` or parsed ``doc``."""
    return files.where(F.col("valid")).select(
        F.col("file_path").alias("source_file"), F.col(document).alias("json_string"), F.current_timestamp().alias("loaded_at")
    )


def record_rejects(landed: DataFrame, paths: DataFrame, rejects_target: str) -> None:
    """Record why the files at ``paths`` were not loaded, each version of a file once."""
    files = decode(within(landed, key_set(paths, "file_path"), "file_path")).where(~F.col("valid"))
    rejects = files.select("file_path", "reason", "modified_at", F.current_timestamp().alias("rejected_at"))
    known = read_written(landed.sparkSession, rejects_target, REJECTS_SCHEMA)
    if known is not None:
        rejects = checkpointed(rejects.join(known, ["file_path", "modified_at"], "left_anti").select(*known.columns))
    if known is None or not rejects.isEmpty():
        rejects.write.mode("append").parquet(rejects_target)


def load_landed_bundles(
    landed: DataFrame, raw: DataFrame, raw_target: str, rejects_target: str
) -> DataFrame:
    """Append newly landed valid files to the raw table and record rejects.

    ``raw`` is the raw table as it stands (what was loaded before);
    ``raw_target`` is where this load appends.  Rejected files are appended
    to ``rejects_target`` with their reason, unless another copy at the same
    path was loaded.  Returns the appended rows as a reader of what was
    written (source_file, json_string text, loaded_at)."""
    spark = landed.sparkSession
    new = new_paths(classify(landed, raw))
    before = read_written(spark, raw_target, RAW_SCHEMA)
    if before is not None:
        before = key_set(before, "source_file")
    raw_rows(decode(within(landed, new, "file_path"))).write.mode("append").parquet(raw_target)
    written = spark.read.schema(RAW_SCHEMA).parquet(raw_target)
    loaded = written.select(F.col("source_file").alias("file_path"))
    record_rejects(landed, new.join(loaded, "file_path", "left_anti"), rejects_target)
    return written if before is None else written.join(before, "source_file", "left_anti")


def full_reload(landed: DataFrame, raw_target: str, rejects_target: str) -> DataFrame:
    """Rebuild the raw table from every landed file, ignoring what was
    loaded before; ``raw_target`` must be a new location, which then
    replaces the old table.  Documents are stored parsed.  Returns a reader of the rebuilt table."""
    raw_rows(candidates(landed, None), "doc").write.mode("errorifexists").parquet(raw_target)
    rebuilt = landed.sparkSession.read.schema(PARSED_SCHEMA).parquet(raw_target)
    loaded = rebuilt.select(F.col("source_file").alias("file_path"))
    missing = landed.where(~is_ignored(landed)).select("file_path").join(loaded, "file_path", "left_anti")
    record_rejects(landed, missing, rejects_target)
    return rebuilt


def drop_resent_documents(raw: DataFrame, target: str, paths_target: str) -> DataFrame:
    """Write the raw table with one row per distinct document to ``target``.

    The least path that holds a document stays, with its earliest load there, and
    ``copies`` counts the rows that held it.  ``paths_target`` gets every path of the
    old table, so that later loads still skip the files whose rows went.  ``target`` must be a new
    location; switch readers afterwards.  Returns a reader of the new table."""
    text = F.col("json_string") if raw.schema["json_string"].dataType.typeName() != "variant" else F.to_json("json_string")
    docs = raw_docs(raw.withColumn("json_string", text), keep="json_string")
    # Text that is no JSON is a document of its own.
    docs = docs.withColumn("h", F.coalesce(document_hash("doc"), F.sha2("json_string", 256))).drop("doc")
    per_path = docs.groupBy("h", "source_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("_rows"), F.any_value("json_string").alias("json_string")
    )
    kept = per_path.groupBy("h").agg(
        F.min(F.struct("source_file", "loaded_at")).alias("first"),
        F.sum("_rows").cast("bigint").alias("copies"),
        F.any_value("json_string").alias("json_string"),
    )
    kept = kept.select("first.source_file", F.parse_json("json_string").alias("json_string"), "first.loaded_at", "copies")
    raw.select("source_file").distinct().write.mode("append").parquet(paths_target)
    kept.write.mode("errorifexists").parquet(target)
    return raw.sparkSession.read.parquet(target)


def rejected_files(landed: DataFrame, rejects: DataFrame) -> DataFrame:
    """Recorded rejects with the feed to ask for each file again."""
    feeds = landed.select("file_path", "modified_at", "feed")
    return rejects.join(feeds, ["file_path", "modified_at"]).select("feed", "file_path", "modified_at", "reason", "rejected_at")


def compact_raw(raw: DataFrame, target: str) -> DataFrame:
    """Rewrite the raw table as Parquet with documents stored parsed
    (VARIANT), every row kept as often as it occurs.  ``target`` must be a
    new location; switch readers to it afterwards (see
    :func:`~bundlelake.plans.refresh.swap_table`), so they see the old or the
    new table, never a mix.  Returns a reader of the new table."""
    out = raw.select(
        "source_file",
        # Fails on a row that is no JSON, rather than losing its text.
        F.parse_json("json_string").alias("json_string")
        if raw.schema["json_string"].dataType.typeName() != "variant"
        else F.col("json_string"),
        "loaded_at",
    )
    out.write.mode("errorifexists").parquet(target)
    return raw.sparkSession.read.parquet(target)


def reload_edited_files(landed: DataFrame, raw: DataFrame, versions_root: str, rejects_target: str) -> DataFrame:
    """Replace the raw rows of files that were edited after their load by their present content.

    ``raw`` is the raw table in its last version (see :mod:`~bundlelake.sources.versions`).  Only its data files
    that hold such rows are written anew.  Edited files that are not valid keep their rows and are
    recorded at ``rejects_target``.  Returns (source_file, json_string VARIANT, replaced_rows), one row per
    replaced file: none when run again."""
    edited = checkpointed(edited_in_place_files(landed, raw))
    record_rejects(landed, edited.where(~F.col("valid")).select("file_path"), rejects_target)
    paths = key_set(edited.where("valid"), "file_path")
    files = key_set(paths.withColumnRenamed("file_path", "source_file"), "source_file")
    counts = within(raw.select("source_file"), files, "source_file").groupBy("source_file").agg(F.count("*").alias("replaced_rows"))
    fresh = checkpointed(raw_rows(decode(within(landed, paths, "file_path"))))
    result = checkpointed(fresh.join(counts, "source_file").select("source_file", F.parse_json("json_string").alias("json_string"), "replaced_rows"))
    if not fresh.isEmpty():
        if raw.schema["json_string"].dataType.typeName() == "variant":
            fresh = fresh.withColumn("json_string", F.parse_json("json_string"))
        versions.replace_rows(raw, versions_root, "source_file", files, fresh)
    return result


def recover_compressed_files(landed: DataFrame, raw: DataFrame, raw_target: str) -> DataFrame:
    """Append to the raw table the rejected files that are valid once expanded as their leading bytes tell.

    ``raw`` is the raw table as it stands, rows at ``raw_target`` included, so a repeated run recovers nothing.
    Returns (source_file, compression, json_string VARIANT) of the recovered files."""
    rejected = key_set(load_report(landed, raw).where(F.col("status") == REJECTED), "file_path")
    found = checkpointed(recover(within(landed, rejected, "file_path")).select("file_path", "valid", "text", "compression"))
    if not found.isEmpty():
        raw_rows(found).write.mode("append").parquet(raw_target)
    return found.select(F.col("file_path").alias("source_file"), "compression", F.parse_json("text").alias("json_string"))
