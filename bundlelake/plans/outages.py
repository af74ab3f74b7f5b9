"""When sending feeds fell silent, kept current while files arrive in any order.

Time is cut into slots as long as the shortest outage.  Files of one slot are never an outage apart, so a slot needs only
its first and last time and its number of files, whatever the size of the feed.  Slots are kept in a log with one
partition per batch (see :mod:`bundlelake.plans.incremental`) and merged on reading: a late file then
shortens, splits or ends the outage that it falls into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bundlelake.plans import incremental as inc

SLOT_SCHEMA = "feed string, slot bigint, first timestamp, last timestamp, files bigint"
MICROS_PER_HOUR = 3_600_000_000


def slots(landed: DataFrame, hours: float) -> DataFrame:
    """First and last time and number of files per feed and slot."""
    slot = F.floor(F.unix_micros("modified_at") / F.lit(int(hours * MICROS_PER_HOUR)))
    rows = landed.groupBy("feed", slot.cast("bigint").alias("slot"))
    return rows.agg(F.min("modified_at").alias("first"), F.max("modified_at").alias("last"), F.count("*").alias("files"))


def outages(parts: DataFrame, hours: float) -> DataFrame:
    """Gaps of more than ``hours`` between files of a feed, from :func:`slots` of any batches.

    Returns feed, silent_from, silent_until and files_before (the feed's files since its previous gap).  A feed whose last file
    is that much older than the last of all feeds is silent still: its silent_until is NULL."""
    apart = lambda a, b: F.unix_micros(b) - F.unix_micros(a) > int(hours * MICROS_PER_HOUR)
    merged = parts.groupBy("feed", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("files").alias("files"))
    feed = Window.partitionBy("feed").orderBy("slot")
    starts = merged.withColumn("starts", F.coalesce(apart(F.lag("last").over(feed), "first"), F.lit(False)).cast("int"))
    spells = starts.withColumn("spell", F.sum("starts").over(feed)).groupBy("feed", "spell")
    spells = spells.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("files").alias("files"))
    after = F.lead("first").over(Window.partitionBy("feed").orderBy("spell"))
    latest = parts.agg(F.max("last")).first()[0]
    found = spells.withColumn("silent_until", after).withColumn("latest", F.lit(latest).cast("timestamp"))
    found = found.where(F.col("silent_until").isNotNull() | apart("last", "latest"))
    return found.select("feed", F.col("last").alias("silent_from"), "silent_until", F.col("files").alias("files_before"))


def read_outages(spark: SparkSession, log: str, hours: float) -> DataFrame:
    """The outages as of the last batch."""
    return outages(inc.read_log(spark, log, SLOT_SCHEMA), hours)
