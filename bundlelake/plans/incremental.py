"""Keeping the models current as new raw rows arrive, without rebuilding.

Every table kept here is a *log*: a Parquet table with one partition per batch of raw
rows (``batch=<id>``).  A batch is computed from its raw rows and from the partitions
before it, and overwrites only its own partition.  So rows of earlier batches are
never rewritten, and a batch that stopped at any step can be run again.

Readers merge a log when they read it.  Patients merge through minimums
(:mod:`bundlelake.plans.patients`), so their log holds one state row per id and batch,
and the batches may come in any order.  :func:`compact` merges a log that has grown
many partitions into a new one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.plans import conditions as cond
from bundlelake.plans import patients as pat
from bundlelake.sources.tables import key_set, read_written, within

# Condition rows per patient and description.
COUNT_SCHEMA = "patient_id string, condition_desc string, n bigint"
# Changes of the report's counts.
REPORT_SCHEMA = "patient_sex string, condition_desc string, n bigint"


def write_batch(rows: DataFrame, log: str, batch: int) -> None:
    """Make ``rows`` the partition of ``batch``, in place of what an earlier try left."""
    rows.write.mode("overwrite").parquet(f"{log}/batch={batch}")


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All rows of a log with their ``batch``; none if nothing has been written yet."""
    schema += ", batch bigint"
    written = read_written(spark, log, schema)
    return spark.createDataFrame([], schema) if written is None else written


def compact(rows: DataFrame, merge: Callable[[DataFrame], DataFrame], target: str) -> None:
    """Write the log ``rows`` to ``target``, a new folder, with all batches but the last merged.

    The last one keeps its partition, since a stream may still have to run it again."""
    last = rows.agg(F.max("batch")).first()[0]
    if last is None:
        rows.write.mode("errorifexists").parquet(target)
        return
    old = merge(rows.where(F.col("batch") < last)).withColumn("batch", F.lit(-1).cast("bigint"))
    old.unionByName(rows.where(F.col("batch") == last)).write.mode("errorifexists").partitionBy("batch").parquet(target)


# --- patients -----------------------------------------------------------------


def patient_changes(new_raw: DataFrame) -> DataFrame:
    """One state row per patient id of the new raw rows."""
    return pat.patient_state(new_raw)


def read_patients(spark: SparkSession, log: str) -> DataFrame:
    """The patients model, merged from its log."""
    return pat.finish(pat.merge_state(read_log(spark, log, pat.STATE_SCHEMA)))


# --- the condition-by-sex report ------------------------------------------------


def condition_counts(conditions: DataFrame) -> DataFrame:
    """Condition rows per patient and description."""
    return conditions.groupBy("patient_id", "condition_desc").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("patient_id", "condition_desc").agg(F.sum("n").cast("bigint").alias("n"))


def _terms(counts: DataFrame, state: DataFrame) -> DataFrame:
    patients = pat.finish(pat.merge_state(state)).select("patient_id", "patient_sex")
    return merge_counts(counts).join(patients, "patient_id").select("patient_sex", "condition_desc", "n")


def update_sex_report(spark: SparkSession, new_raw: DataFrame, work: str, batch: int) -> DataFrame:
    """Fold new raw rows into the condition-by-sex report kept under ``work``; returns the report.

    The report is a sum over patients of their condition rows per description, under
    the patient's sex.  Only patients of the new rows can change their terms, so the
    batch writes the difference between their new and their old ones.  A condition
    whose patient arrives later is counted when it does."""
    counts_log, state_log = f"{work}/condition_counts", f"{work}/patient_state"
    write_batch(condition_counts(cond.build_conditions(new_raw)), counts_log, batch)
    write_batch(patient_changes(new_raw), state_log, batch)

    known = F.col("patient_id").isNotNull() & (F.col("batch") <= batch)
    counts = read_log(spark, counts_log, COUNT_SCHEMA).where(known)
    state = read_log(spark, state_log, pat.STATE_SCHEMA).where(known)
    this, before = F.col("batch") == batch, F.col("batch") < batch
    ids = counts.where(this).select("patient_id").union(state.where(this).select("patient_id"))
    touched = key_set(ids, "patient_id")
    counts, state = within(counts, touched, "patient_id"), within(state, touched, "patient_id")
    old = _terms(counts.where(before), state.where(before)).withColumn("n", -F.col("n"))
    write_batch(merge_report(_terms(counts, state).unionByName(old)), f"{work}/report", batch)
    return read_sex_report(spark, work)


def merge_report(changes: DataFrame) -> DataFrame:
    merged = changes.groupBy("patient_sex", "condition_desc").agg(F.sum("n").cast("bigint").alias("n"))
    return merged.where(F.col("n") != 0)


def read_sex_report(spark: SparkSession, work: str) -> DataFrame:
    """The report as of the last batch."""
    return merge_report(read_log(spark, f"{work}/report", REPORT_SCHEMA)).withColumnRenamed("n", "patient_count")
