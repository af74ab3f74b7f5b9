"""Writing web pages to WARC archives, and reading archives back in parallel.

The reader splits archives at every place where a record could begin.  Page
content may hold such a place too, so the split alone proves nothing: each
candidate only says where its successor would begin.  Following these links from
the start of the file, in doubling steps, reaches the true records alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bundlelake.llm.saved import saved
from bundlelake.sources.tables import checkpointed

MAGIC = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
HEADER = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)")
SEGMENT = "file string, block long, line long, size long, head long, content long, whole boolean, type string, page_id long, refers_to long, payload_bytes long, digest string"


def write_pages(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """One WARC record per row of ``pages`` (page_id, url, html), in files under ``path``.

    Of pages with equal content of ``MIN_REVISIT_BYTES`` or more, the one with the
    largest page_id is stored as a response, and the others as revisits that refer to
    it.  Null content is stored as empty, and a null url is left out."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    kept = rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    # Repeated content alone is listed here; the pages themselves are shuffled only if that list is long.
    rows = rows.join(saved(kept.select("digest", "kept"), "repeated-pages"), "digest", "left")
    revisit = F.col("kept").isNotNull() & (F.col("kept") != F.col("page_id"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">")), line("X-Payload-Length", F.col("bytes").cast("string")))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    rows.select(record).write.option("lineSep", RECORD_END).text(path)


def parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the header after each magic says, and the digest of the content if the
    segment holds all of it."""
    number = lambda raw: int(raw) if raw and raw.isdigit() else None
    page = lambda raw: number(raw.removeprefix(b"<urn:page:").removesuffix(b">")) if raw else None
    for batch in batches:
        rows = []
        for file, block, line, value in zip(*(batch[c].to_pylist() for c in ("file", "block", "line", "value"))):
            end = value.find(b"\r\n\r\n")
            fields = {k.lower(): v for k, v in HEADER.findall(value, 0, end + 2)} if end >= 0 else {}
            content, head = number(fields.get(b"content-length")), end + 4
            whole = content is not None and value[head + content :] == RECORD_END.encode()
            payload_bytes, digest = content, None
            if fields.get(b"warc-type") == b"revisit":
                payload_bytes = number(fields.get(b"x-payload-length"))
                digest = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha1:").decode()
            elif whole:
                digest = hashlib.sha1(memoryview(value)[head : head + content]).hexdigest()
            kind = fields.get(b"warc-type", b"").decode("utf-8", "replace")
            rows.append((file, block, line, len(value), head, content, whole, kind, page(fields.get(b"warc-record-id")), page(fields.get(b"warc-refers-to")), payload_bytes, digest))
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        names = [c.split()[0] for c in SEGMENT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types)], names)


def leave_split(group: pd.DataFrame) -> pd.DataFrame:
    """For the candidates of one split of a file, where the chain from each leaves the split (``exit``)."""
    group = group.sort_values("start")
    ahead: dict[int, int] = {}
    for start, following in zip(group["start"].tolist()[::-1], group["next"].tolist()[::-1]):
        ahead[start] = ahead.get(following, following)
    return group.assign(exit=group["start"].map(ahead))


def walk_split(group: pd.DataFrame) -> pd.DataFrame:
    """The records of one split that the chain entering it reaches."""
    group = group.sort_values("start")
    reached = set(group["start"][group["entry"]])
    for start, following in zip(group["start"].tolist(), group["next"].tolist()):
        if start in reached:
            reached.add(following)
    return group[group["start"].isin(reached)][["file", "start"]]


def true_records(candidates: DataFrame) -> DataFrame:
    """(file, start) of the candidates (file, block, start, next) that the chain from their file's start reaches.

    A split's own part of the chain is followed in one task, so pointer jumping only
    has to link splits."""
    links = candidates.select("file", "block", "start", "next").groupBy("file", "block")
    links = saved(links.applyInPandas(leave_split, "file string, block long, start long, next long, exit long"), "warc-links")
    entries = reachable(links.select("file", "start", F.col("exit").alias("next"))).withColumn("entry", F.lit(True))
    marked = links.drop("exit").join(entries, ["file", "start"], "left").withColumn("entry", F.coalesce("entry", F.lit(False)))
    return marked.groupBy("file", "block").applyInPandas(walk_split, "file string, start long")


def reachable(links: DataFrame) -> DataFrame:
    """(file, start) of the records that a chain of ``links`` (file, start, next) from offset 0 reaches.

    Pointer jumping: in each round the links are joined with themselves and so skip twice as
    many records, and the records found so far find as many again."""
    jumps = checkpointed(links.select("file", "start", "next"))
    found = checkpointed(jumps.where("start = 0").select("file", "start"))
    known = jumps.select("file", "start")
    jumps = checkpointed(jumps.join(known.withColumnRenamed("start", "next"), ["file", "next"], "left_semi"))
    while not jumps.isEmpty():
        ahead = found.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        found = checkpointed(found.union(ahead))
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = checkpointed(jumps.join(further, ["file", "next"]).select("file", "start", F.col("beyond").alias("next")))
    return found


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the records in the archives under ``path``.

    Files are read in splits, whatever their size, through Spark's own readers.
    The digest is taken of the content as read; a revisit has that of the page it refers to."""
    lines = (
        spark.read.option("lineSep", MAGIC).text(path)
        .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        .withColumn("line", F.monotonically_increasing_id())
    )
    segments = saved(lines.mapInArrow(parse_segments, SEGMENT), "warc-segments")

    # A segment begins where the ones before it end: those of earlier blocks, then those of its own.
    spread = F.col("size") + len(MAGIC)
    blocks = segments.groupBy("file", "block").agg(F.sum(spread).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.withColumn("within", F.coalesce(F.sum(spread).over(earlier), F.lit(0))).join(blocks, ["file", "block"])
    start = F.col("base") + F.col("within") - len(MAGIC)
    placed = saved(placed.withColumn("start", start).drop("base", "within"), "warc-candidates")
    # The segment before the first magic has a start below 0 and is no candidate.
    candidates = placed.where("start >= 0 and content is not null")
    following = F.col("start") + len(MAGIC) + F.col("head") + F.col("content") + len(RECORD_END)
    true = true_records(candidates.withColumn("next", following))
    records = saved(candidates.join(true, ["file", "start"], "left_semi"), "warc-records")

    split = records.where("not whole and type <> 'revisit'")
    if not split.isEmpty():
        joined = join_split(lines, placed, records.select("file", "start"), split)
        records = records.join(joined, ["file", "start"], "left").withColumn("digest", F.coalesce("joined", "digest")).drop("joined")
    return records.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def join_split(lines: DataFrame, placed: DataFrame, starts: DataFrame, split: DataFrame) -> DataFrame:
    """(file, start, joined): the digest of records whose content holds the magic and so lies in several segments."""
    files = split.select("file").distinct()
    marked = placed.join(files, "file", "left_semi").join(starts.withColumn("own", F.col("start")), ["file", "start"], "left")
    upto = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.select("line", "file", F.col("start").alias("at"), F.last("own", ignorenulls=True).over(upto).alias("start"))
    wanted = saved(marked.join(split.select("file", "start", "head", "content"), ["file", "start"]), "warc-split")
    parts = lines.select("line", "value").join(wanted, "line").groupBy("file", "start", "head", "content").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    glued = F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, F.lit(MAGIC.encode()), part["value"]))
    payload = F.substring(glued, F.col("head") + len(MAGIC) + 1, F.col("content").cast("int"))
    return parts.select("file", "start", F.sha1(payload).alias("joined"))
