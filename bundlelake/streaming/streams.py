"""Structured Streaming jobs that keep the raw table and models current.

Every stream reads a file source (new files of a table or landing folder
become micro-batches in any order), keeps its progress in a checkpoint
folder, and writes each batch idempotently:

* the raw-table load decides per batch by an anti join against the raw
  table as it stands, so a batch replayed after a crash appends nothing
  twice, and files that land late still count (there is no watermark:
  nothing is dropped for lateness);
* the conditions stream is stateless and uses the exactly-once file sink;
* the patients and report streams write each batch to its own partition of a
  log (see :mod:`bundlelake.plans.incremental`), which a replayed batch overwrites.

``run_until_caught_up`` runs a stream with ``availableNow``: every file
present at start is processed, in as many batches as the source limits
allow, and then the stream stops; started again, it resumes from its
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bundlelake.plans import conditions as cond
from bundlelake.plans import incremental as inc
from bundlelake.sources import load
from bundlelake.sources.tables import read_written


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files appearing under ``path`` (a
    folder or a glob).  The schema is taken from the files already there."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_load(
    landed_stream: DataFrame, existing_raw: DataFrame, raw_target: str, rejects_target: str, checkpoint: str
) -> None:
    """Load landed files as they arrive into the raw table.

    ``existing_raw`` is the raw table before the stream started;
    ``raw_target`` receives the appended rows (so the raw table is their
    union) and ``rejects_target`` the rejected files with reasons."""
    spark = landed_stream.sparkSession

    def batch(df: DataFrame, epoch: int) -> None:
        appended = read_written(spark, raw_target, load.RAW_SCHEMA)
        raw_now = existing_raw if appended is None else existing_raw.unionByName(appended.select(existing_raw.columns))
        load.load_landed_bundles(df, raw_now, raw_target, rejects_target)

    run_until_caught_up(landed_stream.writeStream.foreachBatch(batch), checkpoint)


def stream_conditions(raw_stream: DataFrame, conditions_target: str, checkpoint: str) -> None:
    """Append the conditions of every raw row that arrives (exactly-once
    file sink; no state)."""
    rows = cond.build_conditions(raw_stream)
    run_until_caught_up(rows.writeStream.format("parquet").option("path", conditions_target), checkpoint)


def stream_log(
    raw_stream: DataFrame, build: Callable[[DataFrame], DataFrame], log: str, checkpoint: str
) -> None:
    """Write ``build`` of every batch of raw rows to the batch's partition of ``log``."""

    def batch(df: DataFrame, epoch: int) -> None:
        inc.write_batch(build(df), log, epoch)

    run_until_caught_up(raw_stream.writeStream.foreachBatch(batch), checkpoint)


def stream_patients(raw_stream: DataFrame, log: str, checkpoint: str) -> None:
    """Upsert the patients by id as bundles arrive; read them with
    :func:`~bundlelake.plans.incremental.read_patients`."""
    stream_log(raw_stream, inc.patient_changes, log, checkpoint)


def stream_sex_report(raw_stream: DataFrame, work: str, checkpoint: str) -> None:
    """Keep the condition-by-sex report current as bundles arrive."""
    spark = raw_stream.sparkSession

    def batch(df: DataFrame, epoch: int) -> None:
        inc.update_sex_report(spark, df, work, epoch)

    run_until_caught_up(raw_stream.writeStream.foreachBatch(batch), checkpoint)


def stream_batches(raw_stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Call ``update`` with every batch of raw rows and its number; a batch may come again after a stop."""
    run_until_caught_up(raw_stream.writeStream.foreachBatch(update), checkpoint)
