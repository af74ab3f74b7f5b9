"""Each patient's name, sex, marital status and residence over successive exports.

Every bundle says when it was exported.  What it says of a patient is a *state*; neighbouring
states that agree form a *version*.  Both are kept in logs with one partition per batch of raw rows
(see :mod:`bundlelake.plans.incremental`).  A batch adds its states and writes the whole history of its
own patients anew, and readers take each patient's history from the last batch that wrote it.  So a late export falls into its
place between earlier ones, whatever the order of arrival, and other patients are not touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bundlelake.functions.json import json_string
from bundlelake.operators.entries import parse_raw
from bundlelake.plans import incremental as inc
from bundlelake.plans import patients as pat
from bundlelake.sources.tables import checkpointed, key_set, within

FIELDS = ["patient_last_nm", "patient_sex", "patient_marital_status", "patient_city", "patient_state", "patient_postal_cd"]
_VALUES = ", ".join(f"{c} string" for c in FIELDS)
STATE_SCHEMA = f"patient_id string, exported timestamp, pick_key struct<source_file:string,entry_pos:int>, {_VALUES}"
HISTORY_SCHEMA = f"patient_id string, {_VALUES}, valid_from timestamp, valid_to timestamp"
UNDATED_SCHEMA = "source_file string, timestamp string"

# A full date, a time to the second or finer, and an offset.
_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)\d*(Z|[+-]\d{2}:\d{2})$"


def export_time(text: Column) -> Column:
    """The moment an ISO 8601 text names, cut to microseconds; NULL unless it has a date, a time and an offset."""
    return F.when(text.rlike(_TIME), F.regexp_replace(text, _TIME, "$1$2").try_cast("timestamp"))


def undated(raw: DataFrame) -> DataFrame:
    """Documents without a valid export time, which have no part in the history: (source_file, timestamp)."""
    docs = parse_raw(raw).select("source_file", json_string("doc", "$.timestamp").alias("timestamp"))
    return docs.where(export_time(F.col("timestamp")).isNull()).distinct()


def states(raw: DataFrame) -> DataFrame:
    """One row per patient id and export time, from the entry that the patients model would choose among these alone."""
    ents = pat.patient_entries(raw, document={"timestamp": "$.timestamp"}).withColumn("exported", export_time(F.col("timestamp")))
    ents = ents.where(F.col("exported").isNotNull() & F.col("patient_id").isNotNull())
    return merge_states(pat.finish(pat.entry_state(ents, ("exported",)), ("exported", "pick_key")))


def merge_states(rows: DataFrame) -> DataFrame:
    least = rows.groupBy("patient_id", "exported").agg(F.min(F.struct("pick_key", *FIELDS)).alias("s"))
    return least.select("patient_id", "exported", "s.*")


def versions(rows: DataFrame) -> DataFrame:
    """Merge neighbouring equal states of each patient into versions.

    States are dealt by ranges of patient and time, so that one patient's many exports may lie in
    several partitions.  Each is worked on alone; what crosses their borders is one row per patient and partition."""
    placed = rows.repartitionByRange("patient_id", "exported").withColumn("part", F.spark_partition_id())
    placed = checkpointed(placed.select("patient_id", "part", "exported", F.struct(*FIELDS).alias("state")))
    before = Window.partitionBy("patient_id", "part").orderBy("exported")
    steps = placed.withColumn("last", F.lag(F.struct("state")).over(before))
    ends = placed.groupBy("patient_id", "part").agg(F.max_by("state", "exported").alias("state"))
    carried = ends.withColumn("carried", F.lag(F.struct("state")).over(Window.partitionBy("patient_id").orderBy("part")))
    steps = steps.join(_crossing(carried, "carried"), ["patient_id", "part"], "left")
    last = F.coalesce("last", "carried")
    starts = checkpointed(steps.where(last.isNull() | ~F.col("state").eqNullSafe(last["state"])).select("patient_id", "part", "exported", "state"))

    firsts = starts.groupBy("patient_id", "part").agg(F.min("exported").alias("first"))
    following = firsts.withColumn("following", F.lead("first").over(Window.partitionBy("patient_id").orderBy("part")))
    ended = starts.withColumn("next", F.lead("exported").over(before))
    ended = ended.join(_crossing(following, "following"), ["patient_id", "part"], "left")
    return ended.select("patient_id", "state.*", F.col("exported").alias("valid_from"), F.coalesce("next", "following").alias("valid_to"))


def _crossing(ends: DataFrame, column: str) -> DataFrame:
    """What a patient's states in one partition take from another: at most one row per partition."""
    return ends.where(F.col(column).isNotNull()).select("patient_id", "part", column)


def update_history(spark: SparkSession, new_raw: DataFrame, work: str, batch: int) -> None:
    """Fold new raw rows into the history kept under ``work``, and record the undated among them."""
    inc.write_batch(undated(new_raw), f"{work}/undated", batch)
    inc.write_batch(states(new_raw), f"{work}/states", batch)
    known = inc.read_log(spark, f"{work}/states", STATE_SCHEMA).where(F.col("batch") <= batch)
    touched = key_set(known.where(F.col("batch") == batch), "patient_id")
    inc.write_batch(versions(merge_states(within(known, touched, "patient_id"))), f"{work}/history", batch)


def read_history(spark: SparkSession, work: str) -> DataFrame:
    """The history as of the last batch."""
    log = inc.read_log(spark, f"{work}/history", HISTORY_SCHEMA)
    last = log.groupBy("patient_id").agg(F.max("batch").alias("batch"))
    return log.join(last, ["patient_id", "batch"], "left_semi").drop("batch")
