"""A table whose rows can be replaced: every version is a list of data files.

Rows are added as new files, without a new version.  To replace rows, only the files that hold
them are written anew, and a new version then leaves out the old files and takes in the new
ones.  A version is one small file, so it is there or not: readers see the rows before or after
the change, and a run that stops before it leaves the table as it was.  Old files stay where they are.

Only one run at a time may replace rows.  The driver holds the names of files, not their rows.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.sources.tables import read_written, within

VERSION_SCHEMA = "file string, live boolean, version bigint"


def last_version(spark: SparkSession, root: str) -> tuple[int, dict[str, bool]]:
    """Number of the last version (0 if there is none) and what it says of files: True for one that it
    adds, False for one that it leaves out."""
    log = read_written(spark, f"{root}/log", VERSION_SCHEMA)
    last = None if log is None else log.agg(F.max("version")).first()[0]
    if last is None:
        return 0, {}
    return last, {r.file: r.live for r in log.where(F.col("version") == last).collect()}


def read_files(spark: SparkSession, files: list[str], schema) -> DataFrame:
    # Spark names files by their encoded addresses, but reads plain ones.
    return spark.read.schema(schema).parquet(*map(unquote, files)) if files else spark.createDataFrame([], schema)


def current(base: list[DataFrame], root: str) -> DataFrame:
    """The table in its last version: the files of the ``base`` tables that it does not leave out, and those it adds."""
    spark = base[0].sparkSession
    _, known = last_version(spark, root)
    files = [f for table in base for f in table.inputFiles() if f not in known] + [f for f, live in known.items() if live]
    return read_files(spark, files, base[0].schema)


def left_out(base: list[DataFrame], root: str) -> DataFrame:
    """The rows of all data files that lie where the table's files lie but are not in its last version."""
    spark = base[0].sparkSession
    written = read_written(spark, f"{root}/data/*", base[0].schema)
    files = {f for table in [*base, *([] if written is None else [written])] for f in table.inputFiles()}
    return read_files(spark, sorted(files - set(current(base, root).inputFiles())), base[0].schema)


def replace_rows(table: DataFrame, root: str, key: str, changed: DataFrame, rows: DataFrame) -> None:
    """Make a version of ``table`` (from :func:`current`) in which ``rows`` stand in place of
    all rows whose ``key`` is in ``changed``, a key set."""
    spark = table.sparkSession
    version, known = last_version(spark, root)
    places = within(table.select(key, F.input_file_name().alias("file")), changed, key)
    touched = {r.file for r in places.select("file").distinct().collect()}
    kept = read_files(spark, sorted(touched), table.schema).join(changed, key, "left_anti")
    path = f"{root}/data/{uuid.uuid4().hex}"
    kept.select(table.columns).unionByName(rows.select(table.columns)).write.parquet(path)
    files = {f: live for f, live in known.items() if not (live and f in touched)}
    files |= {f: False for f in touched if f not in known} | {f: True for f in spark.read.parquet(path).inputFiles()}
    log = spark.createDataFrame(sorted(files.items()), "file string, live boolean")
    log.coalesce(1).write.mode("errorifexists").parquet(f"{root}/log/version={version + 1}")
