"""Reading input tables, the shared work folder, and publishing outputs.

Jobs that write (loads, rebuilds, streams) put their output under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``, read from the
session.  Only a local session without that setting gets a private folder
of its own, so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in bytes, that :func:`spread` deals out and that reports read twice.
SMALL_TABLE = 256 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other fault is raised: a table that can not be read is not an empty one."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``).  A local-mode session without one
    gets a fresh private folder; any other session without one is an error,
    since executors on other machines could not see a local folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server-side setting is used.
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    configured = configured or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bundlelake-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder; later
    steps read the saved copy (lineage cut, safe against lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def key_set(keys: DataFrame, key: str) -> DataFrame:
    """The distinct ``key`` values of ``keys``, written once to the shared folder.

    Spark then knows their size in bytes, and broadcasts them or not by that.
    Restrict any number of tables by the set with :func:`within`."""
    path = run_dir(keys.sparkSession, "keys")
    keys.select(key).distinct().write.parquet(path)
    return keys.sparkSession.read.parquet(path)


def within(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` is in a :func:`key_set` (a semi join).

    With a small set, as in an incremental run over a few new files, ``big`` is
    filtered where it lies and its wide columns (file contents) are not shuffled."""
    return big.join(keys, key, "left_semi")


def is_small(df: DataFrame) -> bool:
    """Whether Spark estimates ``df`` at ``SMALL_TABLE`` bytes at most; nothing runs for it."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString()) <= SMALL_TABLE
    except AttributeError:
        # A remote (Spark Connect) session has no estimate at hand.
        return False


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a small table over the session's cores.

    A table held in one unsplittable file (one Parquet row group) scans as a
    single task, and parsing it would use one core.  A larger table,
    which has splits of its own, is never shuffled."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if is_small(df) else df


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for SQL and BI readers (a temporary
    view in the session catalog); returns ``df``."""
    df.createOrReplaceTempView(name)
    return df
